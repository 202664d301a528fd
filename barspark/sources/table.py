"""A partitioned Parquet or JSON table with atomic commits.

Overwriting partitions in place loses rows if a job fails midway, and a job cannot read the files
it overwrites. Each change is therefore a regular partitioned write to a new directory::

    <table>/write=<id>/timeframe_dir=5m/month=2025-06/part-....parquet
    <table>/versions/0000000002.json

A version is a small metadata file that maps each partition to its writes, and publishing it commits
the change. Readers get snapshot isolation: a DataFrame stays pinned to the version it was opened
on. Per-symbol directories are nested inside a partition and discovered by Spark, so the metadata does
not grow with the number of symbols. Files are never deleted. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barspark.functions.columns import ddl
from barspark.operators.merge import upsert
from barspark.schemas import require_columns
from barspark.session import get_shuffle_partitions
from barspark.sources.files import HadoopFileStore
from barspark.sources.layouts import SYMBOL_PARTITION_COLUMN, partition_value_sql

_FORMAT_OPTIONS = {
    # The Parquet v2 writer delta-encodes sorted timestamps and IDs.
    "parquet": {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        "parquet.writer.version": "v2",
    },
    "json": {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "ignoreNullFields": "false",
    },
}


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Partitions are identified by their values, such as ``5m/2025-06``.

    ``partitions`` maps each partition to the IDs of the writes that contain its data. For a derived table,
    ``derived_from`` is the source table version that it reflects; otherwise it is 0.
    """

    number: int
    schema: str | None
    folders: Sequence[str]
    partitions: Mapping[str, list[str]] = field(default_factory=dict)
    derived_from: int = 0

    @property
    def levels(self) -> list[str]:
        """The partition columns tracked in version metadata, which exclude the per-symbol column."""
        return [column for column in self.folders if column != SYMBOL_PARTITION_COLUMN]

    def with_write(self, write_id: str, partitions: Collection[str]) -> TableVersion:
        updated = {
            name: [*self.partitions.get(name, []), write_id] for name in partitions
        }
        return replace(self, partitions={**self.partitions, **updated})

    def without(self, partitions: Collection[str]) -> TableVersion:
        remaining = {
            name: write_ids
            for name, write_ids in self.partitions.items()
            if name not in partitions
        }
        return replace(self, partitions=remaining)

    def month(self, partition: str) -> str:
        return partition.split("/")[self.folders.index("month")]

    def in_months(self, predicate: Callable[[str], bool]) -> set[str]:
        return {name for name in self.partitions if predicate(self.month(name))}

    def changed_since(self, earlier_version: TableVersion) -> set[str]:
        current = self.partitions
        previous = earlier_version.partitions
        return {
            name
            for name in {*current, *previous}
            if current.get(name) != previous.get(name)
        }

    def months_changed_since(self, earlier_version: TableVersion) -> set[str]:
        return set(map(self.month, self.changed_since(earlier_version)))


class Table:
    """A versioned table stored at ``path``.

    ``folders`` sets the partition columns on the first write. If ``schema`` is omitted, any schema is accepted.
    Files are sorted by ``key``, so a filter on its leading columns skips most of each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: str | None = None,
        folders: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._unwritten = TableVersion(0, schema, folders)
        self._format = file_format
        self._files = HadoopFileStore(spark, path)

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the latest by default. Version 0 is the state before table creation."""
        if number is None:
            number = int(
                next(self._files.find("versions", "*.json"), "0").removesuffix(".json")
            )
        return (
            TableVersion(**json.loads(self._files.read_text(_version_file(number))))
            if number
            else self._unwritten
        )

    def is_empty(self) -> bool:
        return not self.version().partitions

    def create(self) -> bool:
        """Create an empty table if none exists, and return whether it was created."""
        current = self.version()
        if current.number == 0:
            self._commit(current)
        return current.number == 0

    def read(
        self,
        partitions: Collection[str] | None = None,
        with_month: bool = False,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read the table, or only the given partitions, as of ``version`` (the latest by default)."""
        version = version or self.version()
        columns_to_drop = [
            name for name in version.folders if not (with_month and name == "month")
        ]
        return self._scan(version, partitions).drop(*columns_to_drop)

    def read_with_folders(
        self,
        partitions: Collection[str] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Like ``read``, but include the partition columns, which ``RangeTable.rows_for`` uses for partition pruning."""
        return self._scan(version or self.version(), partitions)

    def folders_of(self, df: DataFrame, up_to: str) -> set[str]:
        """Return the distinct partition paths for ``df``, up to and including the partition column ``up_to``."""
        partition_cols = self.version().levels
        values_sql = ", ".join(
            partition_value_sql(column)
            for column in partition_cols[: partition_cols.index(up_to) + 1]
        )
        return {
            row[0]
            for row in df.selectExpr(f"concat_ws('/', {values_sql})")
            .distinct()
            .collect()
        }

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that the rows of ``df`` map to."""
        current = self.version()
        existing = set(current.partitions)
        return (
            existing & self.folders_of(df, current.levels[-1])
            if existing and current.levels
            else existing
        )

    def months_of(self, df: DataFrame) -> set[str]:
        """Like ``partitions_of``, but include all of a month's partitions if the table is partitioned by day."""
        current = self.version()
        depth = current.folders.index("month") + 1
        month_prefixes = (
            self.folders_of(df, up_to="month") if current.partitions else set()
        )
        return {
            name
            for name in current.partitions
            if "/".join(name.split("/")[:depth]) in month_prefixes
        }

    def overwrite(
        self,
        df: DataFrame,
        keep_partitions: Collection[str] = (),
        derived_from: int = 0,
        by_series: bool = False,
    ) -> None:
        """Overwrite the table with ``df``, preserving ``keep_partitions``. See ``rewrite`` for ``by_series``."""
        current = self.version()
        self._write(
            current.without(current.partitions.keys() - keep_partitions),
            df,
            by_series,
            derived_from,
        )

    def recreate(
        self, df: DataFrame, derived_from: int = 0, by_series: bool = False
    ) -> None:
        """Overwrite the table with ``df``, replacing the stored partition layout with this instance's."""
        self._write(
            replace(self._unwritten, number=self.version().number),
            df,
            by_series,
            derived_from,
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. The caller must ensure that their keys are not already in the table."""
        self._write(self.version(), df)

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        by_series: bool = False,
        derived_from: int = 0,
    ) -> None:
        """Replace the rows in ``partitions`` with the result of applying ``transform`` to them.

        Set ``by_series`` if the result is already distributed by series or by the partition columns. This
        avoids shuffling wide rows, at the cost of one file per task and partition directory.
        """
        current = self.version()
        transformed_df = transform(self.read(partitions, version=current))
        self._write(
            current.without(partitions), transformed_df, by_series, derived_from
        )

    def upsert(
        self, batch: DataFrame, keys: DataFrame | None = None, by_series: bool = False
    ) -> None:
        """Upsert ``batch``, updating only the columns that it contains.

        Pass ``keys`` if the batch's keys are cheaper to compute than the batch itself. If the batch has
        every column and is already distributed by series (``by_series``), only its keys are shuffled.
        """
        keys = batch if keys is None else keys
        affected_partitions = self.partitions_of(keys)
        folders = self.version().folders

        def replace_matching_rows(existing_df: DataFrame) -> DataFrame:
            unmatched_df = _with_partition_columns(
                existing_df.join(keys.select(*self.key), self.key, "left_anti"), folders
            )
            return (
                unmatched_df.hint("rebalance", *folders)
                .select(*existing_df.columns)
                .unionByName(batch)
            )

        if by_series and set(batch.columns) == set(self.read(partitions=()).columns):
            self.rewrite(affected_partitions, replace_matching_rows, by_series)
        else:
            self.rewrite(
                affected_partitions,
                lambda existing_df: upsert(existing_df, batch, self.key),
            )

    def clear(self) -> None:
        self._commit(replace(self.version(), partitions={}))

    def mark_derived_from(self, source_version: int) -> None:
        """Mark the table as up to date with ``source_version`` of its source table, without rewriting data."""
        if (current := self.version()).derived_from != source_version:
            self._commit(current, source_version)

    def _scan(
        self, version: TableVersion, partitions: Collection[str] | None
    ) -> DataFrame:
        """Read the rows of a version, including its partition columns."""
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = ", ".join(
            [version.schema, *(f"{name} STRING" for name in version.folders)]
        )
        paths = [
            "/".join(
                [
                    self.path,
                    f"write={write_id}",
                    *map("=".join, zip(version.levels, name.split("/"))),
                ]
            )
            for name, write_ids in version.partitions.items()
            if partitions is None or name in partitions
            for write_id in write_ids
        ]
        if not paths:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0"
            )
        reader = self.spark.read.format(self._format).schema(f"{schema}, write STRING")
        return (
            reader.options(basePath=self.path, **_FORMAT_OPTIONS[self._format])
            .load(paths)
            .drop("write")
        )

    def _arranged(
        self, df: DataFrame, folders: Sequence[str], by_series: bool
    ) -> DataFrame:
        """Repartition and sort keyed rows to limit files per partition while splitting large ones across tasks."""
        if not self.key:
            return df
        if SYMBOL_PARTITION_COLUMN not in folders:
            df = df.hint("rebalance", *folders) if folders and not by_series else df
        elif not by_series:
            # With per-symbol directories, opening files dominates the cost; a fixed task count keeps it parallel.
            repartition_cols = [*folders, *(name for name in self.key if name != "ts")]
            df = df.repartition(get_shuffle_partitions(self.spark), *repartition_cols)
        return df.sortWithinPartitions(*folders, *self.key)

    def _write(
        self,
        base: TableVersion,
        df: DataFrame,
        by_series: bool = False,
        derived_from: int = 0,
    ) -> None:
        """Write ``df`` to a new directory and commit it on top of the partitions listed in ``base``."""
        schema = self._unwritten.schema or ddl(dict(df.dtypes))
        struct_type = StructType.fromDDL(schema)
        require_columns(df, struct_type.names, f"the input for {self.path}")
        df = self._arranged(
            _with_partition_columns(df.to(struct_type), base.folders),
            base.folders,
            by_series,
        )

        write_id = f"v{base.number + 1}-{uuid.uuid4().hex[:12]}"
        writer = df.write.format(self._format).options(**_FORMAT_OPTIONS[self._format])
        writer.partitionBy(*base.folders).save(f"{self.path}/write={write_id}")
        pending_version = base.with_write(
            write_id, self._partitions_made(write_id, base.levels)
        )
        self._commit(replace(pending_version, schema=schema), derived_from)

    def _partitions_made(
        self, write_id: str, partition_cols: Sequence[str]
    ) -> list[str]:
        paths = (
            self._files.find(
                f"write={write_id}",
                "/".join(f"{column}=*" for column in partition_cols),
            )
            if partition_cols
            else [""]
        )
        return [
            "/".join(segment.partition("=")[2] for segment in path.split("/"))
            for path in paths
        ]

    def _commit(self, pending_version: TableVersion, derived_from: int = 0) -> None:
        """Publish ``pending_version`` with its version number incremented."""
        next_version = replace(
            pending_version,
            number=pending_version.number + 1,
            derived_from=derived_from,
        )
        self._files.publish_text(
            _version_file(next_version.number), json.dumps(asdict(next_version))
        )


def _with_partition_columns(df: DataFrame, folders: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{partition_value_sql(name)} AS {name}" for name in folders)
    )


def _version_file(number: int) -> str:
    return f"versions/{number:010d}.json"
