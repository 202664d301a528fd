"""The tables that the jobs maintain under one root directory."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import SparkSession

from barspark.schemas import (
    BAR_FIELDS,
    BAR_KEY,
    INDICATOR_FIELDS,
    INDICATOR_KEY,
    INPUT_SCHEMAS,
)
from barspark.session import new_scratch_path
from barspark.sources.layouts import BY_MONTH, with_symbol_buckets
from barspark.sources.table import Table

# row_id identifies the bar's source row in the feed, and is null for bars from other sources.
_BAR_SCHEMA = f"{BAR_FIELDS}, row_id BIGINT"
_INDICATOR_SCHEMA = f"{_BAR_SCHEMA}, {INDICATOR_FIELDS}, month_end_state STRING"
_EXTENSIONS_SCHEMA = (
    "symbol STRING, timeframe STRING, ts TIMESTAMP_NTZ, payload STRING, update_ids ARRAY<BIGINT>, "
    "updated_at TIMESTAMP_NTZ"
)
_MANIFEST_SCHEMA = "symbol STRING, timeframe STRING, ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ, bars BIGINT"
_CATALOG_SCHEMA = (
    "slug STRING, display_name STRING, category STRING, indicator_type STRING, description STRING, "
    "default_params STRING, precompute BOOLEAN, implementation_status STRING, sort_order BIGINT"
)
_RULE_TEMPLATES_SCHEMA = (
    "slug STRING, purpose STRING, rule_name STRING, left_operand STRING, operator STRING, "
    "right_operand STRING, right_value DOUBLE, logic_notes STRING, priority INT"
)


class Warehouse:
    """Provides access to the tables under ``root``. Opening a table does not write anything.

    ``layout`` sets the partitioning of the monthly bar and indicator files on their first write:

    * ``BY_MONTH`` partitions by timeframe and month, with files sorted by symbol. It scales to any number of symbols.
    * ``BY_SYMBOL_AND_MONTH`` also partitions each month by symbol, for exporting files per symbol.
    * ``BY_MONTH_AND_DAY`` also partitions by day, so that a live feed rewrites days instead of months.

    New partitioned tables keyed by symbol are also hashed into ``symbol_buckets``, so that updating a few
    symbols rewrites only their buckets within a month. Use about one bucket per gigabyte of monthly bar data.
    A table keeps the layout and bucket count that it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: Sequence[str] = BY_MONTH,
        symbol_buckets: int = 1,
    ) -> None:
        if symbol_buckets < 1:
            raise ValueError("there must be at least one symbol bucket")
        self.spark = spark
        self.root = root
        self._layout = layout
        self._buckets = symbol_buckets

    @classmethod
    def scratch(
        cls, spark: SparkSession, layout: Sequence[str] = BY_MONTH
    ) -> Warehouse:
        """Return a new, empty warehouse in the session's shared directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"), layout)

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        schema: str | None = None,
        folders: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> Table:
        if folders and "symbol" in key:
            folders = with_symbol_buckets(folders, self._buckets)
        return Table(
            self.spark, f"{self.root}/{name}", key, schema, folders, file_format
        )

    def rejects(
        self, name: str, schema: str | None = None, folders: Sequence[str] = ()
    ) -> Table:
        """Return the quarantine table for a job's rejected input rows."""
        return self.table(f"rejects/{name}", schema=schema, folders=folders)

    @cached_property
    def instruments(self) -> Table:
        return self.table("instruments", ["symbol"], INPUT_SCHEMAS["instruments"])

    @cached_property
    def bars(self) -> Table:
        """The keyed bar table, which supports upserts and deletes."""
        return self.table("ohlc_bars", BAR_KEY, INPUT_SCHEMAS["ohlc_bars"], BY_MONTH)

    @cached_property
    def indicators(self) -> Table:
        """The keyed indicator table for spot series."""
        return self.table(
            "indicator_bars", INDICATOR_KEY, INPUT_SCHEMAS["indicator_bars"], BY_MONTH
        )

    @cached_property
    def extensions(self) -> Table:
        """One JSON payload of custom fields per bar."""
        return self.table("bar_extensions", INDICATOR_KEY, _EXTENSIONS_SCHEMA, BY_MONTH)

    @cached_property
    def imported_bars(self) -> Table:
        """The bars from the latest CSV import."""
        return self.table("imported_bars", BAR_KEY, BAR_FIELDS, BY_MONTH)

    @cached_property
    def bar_files(self) -> Table:
        """The monthly bar store that backtests read."""
        return self.table("bar_files", BAR_KEY, _BAR_SCHEMA, self._layout)

    @cached_property
    def indicator_files(self) -> Table:
        """The monthly bar store enriched with precomputed indicators."""
        return self.indicator_files_with(())

    def indicator_files_with(self, operands: Collection[str]) -> Table:
        """Return the ``indicator_files`` table with its write schema extended by one column per operand."""
        schema = ", ".join(
            [_INDICATOR_SCHEMA, *(f"{name} DOUBLE" for name in sorted(operands))]
        )
        return self.table("indicator_files", BAR_KEY, schema, self._layout)

    @cached_property
    def operands(self) -> Table:
        """The registered custom operands, with their parameters as JSON."""
        return self.table(
            "operands", ["name"], "name STRING, family STRING, parameters STRING"
        )

    @cached_property
    def manifest(self) -> Table:
        """Per-symbol statistics for each partition of the monthly bar store, as JSON Lines with the same partitioning."""
        partition_cols = self.bar_files.version().levels
        return Table(
            self.spark,
            f"{self.root}/manifest",
            INDICATOR_KEY,
            _MANIFEST_SCHEMA,
            partition_cols,
            "json",
        )

    @cached_property
    def catalog(self) -> Table:
        return self.table("indicator_catalog", ["slug"], _CATALOG_SCHEMA)

    @cached_property
    def rule_templates(self) -> Table:
        return self.table(
            "rule_templates", ["slug", "purpose", "rule_name"], _RULE_TEMPLATES_SCHEMA
        )

    def create_tables(self) -> list[str]:
        """Create any missing core tables and return their paths."""
        core_tables = [
            self.instruments,
            self.bars,
            self.indicators,
            self.extensions,
            self.bar_files,
            self.indicator_files,
            self.manifest,
            self.catalog,
            self.rule_templates,
        ]
        return [table.path for table in core_tables if table.create()]
