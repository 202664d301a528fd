"""Queries that run a warehouse job on the tables in ``data_dir`` and return its output.

Inputs are never modified: each job that writes uses a scratch warehouse in the session's shared directory.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barspark.backtest.requests import ACCEPTED, validate, with_range
from barspark.functions.clock import time_literal
from barspark.functions.columns import named_columns
from barspark.indicators.standard import simple_averages
from barspark.operators.merge import with_upsert_outcome
from barspark.plans import bar_store, extensions
from barspark.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    INDICATOR_KEY,
    OHLCV,
    RANGE_COLUMNS,
    SERIES_KEY,
    STANDARD_INDICATORS,
)
from barspark.settings import RUN_DATE
from barspark.sources.inputs import read_bars, read_checked_input, read_input
from barspark.sources.layouts import BY_MONTH, BY_SYMBOL_AND_MONTH
from barspark.sources.warehouse import Warehouse

# Incremental refresh watermark: bars ingested at or after this time are treated as new.
LAST_REFRESH = datetime(2025, 7, 1)


def _create_warehouse_with_monthly_store(
    bars: DataFrame, layout: Sequence[str] = BY_MONTH
) -> Warehouse:
    warehouse = Warehouse.scratch(bars.sparkSession, layout)
    warehouse.bar_files.overwrite(bar_store.to_monthly_store_schema(bars))
    return warehouse


def csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import one-minute CSV lines into a month-partitioned table of five-minute bars."""
    warehouse = Warehouse.scratch(spark)
    bar_store.import_csv(warehouse, read_input(spark, data_dir, "csv_lines"))
    return warehouse.imported_bars.read(with_month=True).drop("series")


def nightly_export(
    spark: SparkSession, data_dir: str, run_date: datetime = RUN_DATE
) -> DataFrame:
    """Export five years of the feed's five-minute bars, partitioned by symbol, timeframe and month."""
    warehouse = Warehouse.scratch(spark, BY_SYMBOL_AND_MONTH)
    bar_store.export_bars(
        warehouse, read_checked_input(spark, data_dir, "upstream_bars"), run_date
    )
    return warehouse.bar_files.read(with_month=True).drop("row_id")


def store_init(
    spark: SparkSession, data_dir: str, run_date: datetime = RUN_DATE
) -> DataFrame:
    """Create any missing tables and register every symbol referenced by the feed or an extension update."""
    warehouse = Warehouse.scratch(spark)
    warehouse.instruments.overwrite(read_input(spark, data_dir, "instruments"))
    warehouse.create_tables()
    referencing_dfs = [
        read_input(spark, data_dir, name)
        for name in ("upstream_bars", "extension_updates")
    ]
    return bar_store.register_symbols(warehouse, referencing_dfs, run_date)


def bar_upsert(
    spark: SparkSession, data_dir: str, run_date: datetime = RUN_DATE
) -> DataFrame:
    """Upsert the feed into the keyed bar table and return each table row with its upsert outcome."""
    warehouse = Warehouse.scratch(spark)
    original_bars = read_bars(spark, data_dir)
    warehouse.bars.overwrite(original_bars)
    feed, instruments = (
        read_input(spark, data_dir, name) for name in ("upstream_bars", "instruments")
    )
    upserted = bar_store.upsert_bars(warehouse, feed, instruments, run_date)
    return with_upsert_outcome(warehouse.bars.read(), original_bars, upserted, BAR_KEY)


def bar_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the keyed bars for each symbol and timeframe in the feed, and return deleted and remaining counts."""
    warehouse = Warehouse.scratch(spark)
    key_columns = ["symbol", "timeframe"]
    warehouse.bars.overwrite(read_bars(spark, data_dir))
    deleted_counts = bar_store.delete_bars(
        warehouse, read_input(spark, data_dir, "upstream_bars").select(*key_columns)
    )
    remaining_counts = (
        warehouse.bars.read()
        .groupBy(*key_columns)
        .agg(*named_columns(remaining_rows="count(*)"))
    )
    return deleted_counts.join(remaining_counts, key_columns, "full").fillna(0)


def extension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the JSON updates into one stored payload per bar and return the resulting fields."""
    warehouse = Warehouse.scratch(spark)
    extensions.merge_updates(
        warehouse, read_input(spark, data_dir, "extension_updates")
    )
    return extensions.explode_extension_fields(warehouse.extensions.read())


def month_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing months from the feed and return summary statistics per series and month."""
    warehouse = _create_warehouse_with_monthly_store(read_bars(spark, data_dir))
    bar_store.fill_missing_months(
        warehouse, read_input(spark, data_dir, "upstream_bars")
    )
    by_series_month = warehouse.bar_files.read(with_month=True).groupBy(
        *SERIES_KEY, "month"
    )
    return by_series_month.agg(
        *named_columns(
            tier="IF(count(row_id) > 0, 'upstream', 'store')",
            bars="count(*)",
            first_ts="min(ts)",
            last_ts="max(ts)",
            volume="sum(volume)",
        )
    )
