"""Webhook and basket reports over the tables in ``data_dir``, using five-minute bars."""

from pyspark.sql import DataFrame, SparkSession

from barspark.signals import baskets, webhooks
from barspark.sources.inputs import read_bars, read_input, filter_spot_bars


def _read_five_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bars(spark, data_dir).where("timeframe = '5m'")


def external_signal_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each webhook signal with the candle it fired in and its fill bar."""
    raw_signals = read_input(spark, data_dir, "external_signals")
    return webhooks.match_signals_to_bars(
        raw_signals, filter_spot_bars(read_bars(spark, data_dir))
    ).drop("provider")


def external_signal_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed trades built from each provider's entry and exit webhooks."""
    raw_signals = read_input(spark, data_dir, "external_signals")
    return webhooks.build_signal_trades(
        raw_signals, filter_spot_bars(read_bars(spark, data_dir))
    )


def option_basket_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined premium and net delta of each option basket per bar."""
    legs = read_input(spark, data_dir, "basket_legs").where("kind = 'options'")
    return baskets.option_basket_premium(legs, _read_five_minute_bars(spark, data_dir))


def pair_ratio_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's price ratio, with a signal beyond two standard deviations from its rolling mean."""
    legs = read_input(spark, data_dir, "basket_legs").where("kind = 'pair'")
    return baskets.pair_ratio_zscore(legs, _read_five_minute_bars(spark, data_dir))


def basket_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the bars where every leg of a basket closes above its 20-bar EMA."""
    return baskets.basket_signal(
        read_input(spark, data_dir, "basket_legs"),
        _read_five_minute_bars(spark, data_dir),
    )
