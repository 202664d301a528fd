"""Data-quality reports over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from barspark.quality import bars, sources
from barspark.sources.inputs import read_bars, read_input


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV file's valid, invalid and superseded line counts and the time range it covers."""
    return sources.audit_csv_files(read_input(spark, data_dir, "csv_lines"))


def store_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count per symbol and timeframe, flagging unlisted symbols."""
    table_names = [
        "upstream_bars",
        "ohlc_bars",
        "indicator_bars",
        "extension_updates",
        "instruments",
    ]
    return sources.count_rows_by_table(
        *(read_input(spark, data_dir, name) for name in table_names)
    )


def upstream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored bars against the feed per series and day."""
    return sources.reconcile(
        read_input(spark, data_dir, "upstream_bars"), read_bars(spark, data_dir)
    )


def bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars with invalid or suspicious values."""
    return bars.find_anomalies(read_bars(spark, data_dir))


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs of five-minute bars missing from each series within trading hours."""
    return bars.find_gaps(read_bars(spark, data_dir))


def native_vs_resampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor's five-minute candles that do not match its resampled one-minute bars."""
    return bars.find_resampling_mismatches(read_bars(spark, data_dir))
