"""Look up keys from documents in a table that is too large to broadcast, without shuffling a row per token.

Documents are hash-partitioned into blocks of bounded size. Each block emits one lookup request per
distinct key in its texts, and the results are cogrouped with its documents. Even a hot key is therefore
looked up at most once per block.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType

from barspark.session import get_shuffle_partitions

# Per-row overhead on top of the text size, so that blocks of empty texts are bounded too.
_ROW_BYTES = 64

# Cap on the task count, unless the session has more shuffle partitions. Above it, tasks process several groups each.
_DEFAULT_MAX_TASKS = 10_000


def one_per_task(rows: DataFrame, number: str, count: int) -> GroupedData:
    """Group by the INT column ``number``, whose values are below ``count``, using it as the partition id.

    Hash partitioning would assign several groups to some tasks and none to others.
    """
    num_partitions = min(
        count, max(_DEFAULT_MAX_TASKS, get_shuffle_partitions(rows.sparkSession))
    )
    return rows.repartitionById(num_partitions, number).groupBy(number)


class TextBlocks:
    """The ``carried`` and ``text`` columns of ``rows``, hash-partitioned into blocks of about ``block_bytes``."""

    def __init__(self, rows: DataFrame, block_bytes: int) -> None:
        self.total_bytes = rows.selectExpr(
            f"coalesce(sum(octet_length(text) + {_ROW_BYTES}), 0)"
        ).first()[0]
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        self._count = max(parallelism, math.ceil(self.total_bytes / block_bytes))
        block_expr = f"pmod(hash(string(carried), text), {self._count}) AS block"
        self._groups = one_per_task(
            rows.selectExpr(block_expr, "carried", "text"), "block", self._count
        )

    def ask(
        self,
        build_requests: Callable[[Iterator[pa.RecordBatch]], pa.Table],
        request_schema: str,
    ) -> DataFrame:
        """Apply ``build_requests`` to each block and return ``block`` plus the ``request_schema`` columns."""

        def process_block(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            requests = build_requests(batches)
            yield from requests.add_column(
                0, "block", pa.repeat(key[0], requests.num_rows)
            ).to_batches()

        return self._groups.applyInArrow(process_block, f"block INT, {request_schema}")

    def deliver(
        self,
        lookup_results: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup the rows with ``lookup_results`` on ``block`` and apply ``func`` to each pair of groups."""
        return self._groups.cogroup(
            one_per_task(lookup_results, "block", self._count)
        ).applyInArrow(func, schema)
