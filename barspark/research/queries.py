"""Research queries over the tables in ``data_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barspark.backtest.requests import with_range
from barspark.research import correlation, direction, distributions, regimes
from barspark.session import new_scratch_path
from barspark.settings import RUN_DATE
from barspark.sources.inputs import read_bars, read_input, filter_spot_bars
from barspark.sources.warehouse import Warehouse

# Bars at or after this time form the direction model's test set and are excluded from training.
HOLDOUT_START = datetime(2025, 7, 1)


def _read_priced_spot_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_spot_bars(read_bars(spark, data_dir)).where("close > 0")


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tail quantiles and median of each series' bar-to-bar returns."""
    return distributions.compute_return_quantiles(read_bars(spark, data_dir))


def slice_demand(
    spark: SparkSession, data_dir: str, run_date: datetime = RUN_DATE
) -> DataFrame:
    """Count the distinct bar slices requested, per symbol and overall."""
    return distributions.compute_slice_demand(
        with_range(read_input(spark, data_dir, "backtest_requests"), run_date)
    )


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbol pairs whose hourly returns have a correlation of at least 0.85 over 18 or more common hours."""
    return correlation.correlated_pairs(_read_priced_spot_bars(spark, data_dir))


def correlated_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into the connected components formed by highly correlated pairs."""
    bars = _read_priced_spot_bars(spark, data_dir)
    return correlation.assign_correlation_groups(
        bars, correlation.correlated_pairs(bars)
    )


def direction_model(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train the model and predict, per five-minute spot bar, the probability of a higher close six bars later."""
    bars = filter_spot_bars(read_bars(spark, data_dir))
    return direction.train_direction_model(
        bars, holdout_start, new_scratch_path(spark, "direction-model")
    )


def session_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the trading days of all symbols into four regimes by return and range."""
    centroids_table = Warehouse.scratch(spark).table("regime_centres", ["regime"])
    return regimes.assign_session_regimes(
        filter_spot_bars(read_bars(spark, data_dir)), centroids_table
    )
