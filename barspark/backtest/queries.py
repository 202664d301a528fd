"""Backtest queries for the requests, grids and front-end payloads in ``data_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barspark.backtest import (
    builder,
    engine,
    entry_counts,
    formulas,
    operand_series,
    results,
    signals,
)
from barspark.backtest.options import trade_through_options
from barspark.backtest.positions import (
    SHORT,
    follow_signal,
    hold_to_limits,
    build_ledger,
    volatility_limits,
)
from barspark.backtest.requests import ACCEPTED, validate, with_range
from barspark.backtest.rules import BENCHMARK_RULES
from barspark.functions.clock import trailing_days
from barspark.plans.bar_store import to_monthly_store_schema, export_bars
from barspark.schemas import SERIES_KEY
from barspark.session import checkpoint
from barspark.settings import DEFAULT_RANGE_DAYS, RUN_DATE
from barspark.sources.inputs import read_bars, read_input
from barspark.sources.warehouse import Warehouse


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "backtest_requests")


def _read_accepted_requests(
    spark: SparkSession, data_dir: str, run_date: datetime
) -> DataFrame:
    return validate(_read_requests(spark, data_dir), run_date).where(ACCEPTED)


def _load_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.bar_files.overwrite(to_monthly_store_schema(read_bars(spark, data_dir)))
    return warehouse


def _read_payloads_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "builder_payloads"), read_input(
        spark, data_dir, "catalog_entries"
    )


def benchmark_strategy_backtest(
    spark: SparkSession, data_dir: str, run_date: datetime = RUN_DATE
) -> DataFrame:
    """Backtest the benchmark strategy (close above EMA 20 and RSI above 50) on the trailing year of every series."""
    start, end = trailing_days(run_date, DEFAULT_RANGE_DAYS)
    summary = engine.summarize_every_series(
        read_bars(spark, data_dir), BENCHMARK_RULES, start.date(), end.date()
    )
    return summary.select(*SERIES_KEY, "bars", *results.METRIC_COLUMNS)


def backtest_short(
    spark: SparkSession, data_dir: str, run_date: datetime = RUN_DATE
) -> DataFrame:
    """Return the closed short trades for the front end's bearish strategies."""
    requests = builder.to_requests(
        *_read_payloads_and_catalog(spark, data_dir), run_date
    )
    bearish_requests = requests.where(f"{ACCEPTED} AND trade_direction = 'bearish'")
    return results.trades(
        engine.trade(
            read_bars(spark, data_dir),
            bearish_requests,
            ["payload_id"],
            follow_signal(SHORT),
        )
    )


def option_execution(
    spark: SparkSession, data_dir: str, run_date: datetime = RUN_DATE
) -> DataFrame:
    """Backtest the front end's spot strategies with options, using the nearest call per trade, or put if bearish."""
    requests = builder.to_requests(
        *_read_payloads_and_catalog(spark, data_dir), run_date
    )
    spot_requests = requests.where(f"{ACCEPTED} AND series = 'spot'")
    runs = spot_requests.selectExpr("*", "trade_direction <=> 'bearish' AS is_short")
    return trade_through_options(read_bars(spark, data_dir), runs, ["payload_id"])


def on_demand_indicators(
    spark: SparkSession, data_dir: str, run_date: datetime = RUN_DATE
) -> DataFrame:
    """Compute the custom-period indicators that requests reference but that are not stored."""
    validated_requests = validate(_read_requests(spark, data_dir), run_date)
    return operand_series.on_demand_indicators(
        read_bars(spark, data_dir), validated_requests
    )


def indicator_resolve(
    spark: SparkSession, data_dir: str, run_date: datetime = RUN_DATE
) -> DataFrame:
    """Resolve each request's standard indicators by reading them from the indicator table or computing them."""
    bars = read_bars(spark, data_dir)
    stored_indicators = read_input(spark, data_dir, "indicator_bars")
    return operand_series.resolve_indicators(
        bars, stored_indicators, _read_accepted_requests(spark, data_dir, run_date)
    )


def formula_signals(
    spark: SparkSession, data_dir: str, run_date: datetime = RUN_DATE
) -> DataFrame:
    """Evaluate each request's formula over its date range and count the bars where it is positive."""
    return formulas.formula_signals(
        read_bars(spark, data_dir),
        with_range(_read_requests(spark, data_dir), run_date),
    )
