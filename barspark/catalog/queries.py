"""Reports on the indicator catalog, built from the source list in ``data_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barspark.catalog import basket_trading, entries, strategies, template_trading
from barspark.functions.clock import trailing_days
from barspark.indicators.context_operands import ALERT_OPERANDS, OPEN_INTEREST_OPERANDS
from barspark.plans.bar_store import to_monthly_store_schema
from barspark.settings import DEFAULT_RANGE_DAYS, RUN_DATE
from barspark.signals.webhooks import with_alert_flags
from barspark.sources.inputs import read_bars, read_input, filter_spot_bars
from barspark.sources.warehouse import Warehouse


def _read_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries.indicators(read_input(spark, data_dir, "catalog_entries"))


def _read_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries.templates(read_input(spark, data_dir, "catalog_entries"))


def _read_legs_and_bars(
    spark: SparkSession, data_dir: str, kind: str
) -> tuple[DataFrame, DataFrame]:
    legs = read_input(spark, data_dir, "basket_legs")
    return legs.where(legs.kind == kind), read_bars(spark, data_dir).where(
        "timeframe = '5m'"
    )


def catalog_seed(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    """Seed the catalog and rule-template tables, and return the indicators with their rule counts."""
    warehouse = Warehouse.scratch(spark)
    entries.seed_catalog(warehouse, read_input(spark, data_dir, "catalog_entries"))
    return entries.summary(
        warehouse.catalog.read(), warehouse.rule_templates.read(), category
    )


def catalog_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's rule templates with its display name, numbered by priority."""
    return entries.list_templates(
        _read_indicators(spark, data_dir), _read_templates(spark, data_dir)
    )


def catalog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count indicators, implemented indicators and rule templates, per category and in total."""
    return entries.statistics(
        _read_indicators(spark, data_dir), _read_templates(spark, data_dir)
    )


def operand_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the operands used by templates and requests, and flag whether each is computable."""
    return entries.operand_coverage(
        _read_templates(spark, data_dir),
        read_input(spark, data_dir, "backtest_requests"),
    )


def template_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each computable template's historical matches per series, and whether it matches the latest bar."""
    return template_trading.scan(
        read_bars(spark, data_dir), _read_templates(spark, data_dir)
    )


def template_backtest(
    spark: SparkSession, data_dir: str, run_date: datetime = RUN_DATE
) -> DataFrame:
    """Backtest computable long-entry templates on the trailing year of five-minute spot bars, by segment."""
    bars = filter_spot_bars(read_bars(spark, data_dir))
    instruments = read_input(spark, data_dir, "instruments")
    start, end = trailing_days(run_date, DEFAULT_RANGE_DAYS)
    return template_trading.compare_long_entries(
        bars, _read_templates(spark, data_dir), instruments, start, end
    )


def catalog_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each indicator's full template set as one strategy on every series, or report why it was skipped."""
    catalog_tables = _read_indicators(spark, data_dir), _read_templates(spark, data_dir)
    return template_trading.backtest_strategies(
        read_bars(spark, data_dir), *catalog_tables
    )


def registered_indicator_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and precompute supertrend, ADX, CCI, VWAP, stochastic and a pattern, then backtest on the stored values."""
    warehouse = Warehouse.scratch(spark)
    warehouse.bar_files.overwrite(to_monthly_store_schema(read_bars(spark, data_dir)))
    return template_trading.strategy_trades(
        warehouse, strategies.to_template_df(spark, strategies.TEXTBOOK_STRATEGIES)
    )


def higher_timeframe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hourly trend and five-day breakout strategies in a single pass over the five-minute bars."""
    bars = read_bars(spark, data_dir).where("timeframe = '5m'")
    templates = strategies.to_template_df(spark, strategies.HIGHER_TIMEFRAME_STRATEGIES)
    return template_trading.strategy_trades_from_bars(
        bars, templates, strategies.HIGHER_TIMEFRAME_OPERANDS
    ).drop("pnl_pct")


def open_interest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the open interest strategies (high-volume buildup and unwinding) on every future and option."""
    bars = read_bars(spark, data_dir).where("open_interest IS NOT NULL")
    templates = strategies.to_template_df(spark, strategies.OPEN_INTEREST_STRATEGIES)
    return template_trading.strategy_trades_from_bars(
        bars, templates, OPEN_INTEREST_OPERANDS
    ).drop("pnl_pct")


def confirmed_alert_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest webhook alerts confirmed by the trend, a signal candle breakout or the VWAP anchored at the alert."""
    bars = with_alert_flags(
        filter_spot_bars(read_bars(spark, data_dir)),
        read_input(spark, data_dir, "external_signals"),
    )
    templates = strategies.to_template_df(spark, strategies.ALERT_STRATEGIES)
    return template_trading.strategy_trades_from_bars(
        bars, templates, ALERT_OPERANDS
    ).drop("pnl_pct")


def pair_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest mean reversion of each pair's price ratio: enter beyond two standard deviations, exit at the mean."""
    templates = strategies.to_template_df(spark, strategies.PAIR_STRATEGIES)
    return basket_trading.pair_trades(
        *_read_legs_and_bars(spark, data_dir, "pair"), templates
    )


def option_basket_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the premium expansion and net delta strategies, treating each option basket as one instrument."""
    templates = strategies.to_template_df(spark, strategies.OPTION_BASKET_STRATEGIES)
    return basket_trading.option_basket_trades(
        *_read_legs_and_bars(spark, data_dir, "options"), templates
    )
