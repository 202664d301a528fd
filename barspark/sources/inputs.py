"""Reads the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barspark.schemas import INPUT_SCHEMAS, require_columns


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_checked_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_input``, but fail if the files lack a declared column instead of reading nulls."""
    expected_columns = StructType.fromDDL(INPUT_SCHEMAS[name]).names
    require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), expected_columns, name
    )
    return read_input(spark, data_dir, name)


def read_input_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 2**30
) -> DataFrame:
    """Stream files from a table's directory, oldest first, in micro-batches of about ``batch_bytes``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ohlc_bars")


def filter_spot_bars(bars: DataFrame, timeframe: str = "5m") -> DataFrame:
    """Filter to the spot bars of one timeframe, leaving one series per symbol."""
    return bars.where("series = 'spot'").where(bars.timeframe == timeframe)
