"""Text scoring with count-based language models. Counts stay in a distributed table regardless of model size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.llm.batches import (
    TextFunction,
    select_text_and_passthrough,
    compute_slices,
    result_schema,
    text_slices,
    expand_passthrough_columns,
)
from barspark.llm.blocks import TextBlocks
from barspark.llm.inputs import CLEAN_TEXT_SQL

DEFAULT_BLOCK_BYTES = 32 << 20
_PARTIAL_COUNTS_PER_MERGE = 5


class EventSpec(NamedTuple):
    """The events a model counts: their column name, SQL type and a function that extracts them from texts."""

    name: str
    kind: str
    in_texts: Callable[[pa.Array], Iterable[pa.Array]]

    def tally(self, batches: Iterable[pa.RecordBatch]) -> pa.Table:
        """Return each distinct event in the batches' texts with its ``count``."""
        partial_counts = []
        for batch in text_slices(batches):
            for events in self.in_texts(batch["text"]):
                partial_counts.append(pc.value_counts(events).flatten())
                if len(partial_counts) == _PARTIAL_COUNTS_PER_MERGE:
                    partial_counts = [_merge_counts(partial_counts)]
        return pa.table(_merge_counts(partial_counts), [self.name, "count"])


class ScoringModel(NamedTuple):
    """``look_up`` adds model values to event rows, and ``scorer`` builds a text scoring function from those rows."""

    events: EventSpec
    look_up: Callable[[DataFrame], DataFrame]
    scorer: Callable[[pa.Table], TextFunction]
    outputs: Mapping[str, str]


def count_events(docs: DataFrame, spec: EventSpec) -> DataFrame:
    """Return each distinct event in ``docs`` with its ``count``. Each batch is pre-aggregated before the shuffle."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from spec.tally([batch]).to_batches()

    partial_counts = docs.selectExpr(f"{CLEAN_TEXT_SQL} AS text").mapInArrow(
        count_batches, f"{spec.name} {spec.kind}, count BIGINT"
    )
    return partial_counts.groupBy(spec.name).agg(F.sum("count").alias("count"))


def score_texts(
    docs: DataFrame,
    models: Sequence[ScoringModel],
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns and the outputs of all ``models``, which must be of different types.

    Texts are shuffled into blocks, and each block fetches only the model rows for its own events.
    A model that materialises the blocks' lookup keys first incurs one extra shuffle. See the package
    docstring for input edge cases.
    """
    outputs = {
        name: sql_type for model in models for name, sql_type in model.outputs.items()
    }
    input_df = select_text_and_passthrough(docs, keep, outputs)
    blocks = TextBlocks(input_df, block_bytes)
    lookups = [
        model.look_up(_get_distinct_events(blocks, model.events)) for model in models
    ]
    scorers = {model.events.name: model.scorer for model in models}

    def score_block(block: pa.Table, model_rows: pa.Table) -> pa.Table:
        score_fns = [
            scorer(model_rows.filter(model_rows[name].is_valid()))
            for name, scorer in scorers.items()
        ]

        def score_batch(texts: pa.Array) -> dict:
            return {
                name: values
                for score_fn in score_fns
                for name, values in score_fn(texts).items()
            }

        return pa.Table.from_batches(compute_slices(block.to_batches(), score_batch))

    combined_lookups = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), lookups
    )
    return expand_passthrough_columns(
        blocks.deliver(combined_lookups, score_block, result_schema(input_df, outputs))
    )


def _get_distinct_events(blocks: TextBlocks, spec: EventSpec) -> DataFrame:
    return blocks.ask(
        lambda batches: spec.tally(batches).select([spec.name]),
        f"{spec.name} {spec.kind}",
    )


def _merge_counts(partial_counts: Sequence[list[pa.Array]]) -> list[pa.Array]:
    """Merge partial ``[events, counts]`` pairs, summing the counts for each event."""
    events, counts = map(pa.chunked_array, zip(*partial_counts))
    events = events.dictionary_encode().combine_chunks()
    return [
        events.dictionary,
        pa.array(np.bincount(events.indices, counts).astype(np.int64)),
    ]
