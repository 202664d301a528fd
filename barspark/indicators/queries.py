"""Indicator reports for every series in the bar table under ``data_dir``, using standard parameters."""

from pyspark.sql import DataFrame, SparkSession

from barspark.indicators import (
    momentum,
    operands,
    patterns,
    sessions,
    standard,
    trailing_levels,
    trend,
    volume,
)
from barspark.signals.webhooks import filter_valid_signals
from barspark.sources.inputs import read_bars, read_input, filter_spot_bars

# Registered operands, some with parameter overrides.
_OPERAND_CALLS = [
    ("current_close", {}),
    ("rsi_14", {}),
    ("rsi_14", {"period": 21}),
    ("ema_20", {"span": 34}),
    ("sma_50", {"window": 100}),
    ("atr_14", {"period": 7}),
    ("bb_upper_20", {"std": 3}),
    ("bb_lower_20", {"window": 30}),
    ("macd_line", {"fast": 5, "slow": 35}),
    ("macd_signal", {"signal": 5}),
]


def aroon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Aroon up, down and oscillator over 14 bars."""
    return trend.aroon(read_bars(spark, data_dir))


def adx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar average directional index (ADX), +DI and -DI."""
    return trend.adx(read_bars(spark, data_dir))


def weighted_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar linearly weighted and Hull moving averages of the close."""
    return trend.weighted_averages(read_bars(spark, data_dir))


def smoothed_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar smoothed and 14-bar Wilder moving averages of the close."""
    return trend.smoothed_averages(read_bars(spark, data_dir))


def supertrend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Supertrend line and direction using a 10-bar ATR and a multiplier of 3."""
    return trailing_levels.supertrend(read_bars(spark, data_dir))


def half_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HalfTrend level, direction and volatility channel."""
    return trailing_levels.half_trend(read_bars(spark, data_dir))


def ichimoku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Ichimoku lines over 9, 26 and 52 bars, and the close's position relative to the cloud."""
    return trend.ichimoku(read_bars(spark, data_dir))


def parabolic_sar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the parabolic stop-and-reverse (SAR) level and direction."""
    return trailing_levels.parabolic_sar(read_bars(spark, data_dir))


def trend_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-bar trend intensity index."""
    return trend.trend_intensity(read_bars(spark, data_dir))


def price_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar Keltner, Donchian and mean-reversion channels."""
    return trend.price_channels(read_bars(spark, data_dir))


def stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stochastic %K, %D and slow %D, and Williams %R, over 14 bars."""
    return momentum.stochastic(read_bars(spark, data_dir))


def stochastic_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar stochastic RSI, smoothed twice over 3 bars."""
    return momentum.stochastic_rsi(read_bars(spark, data_dir))


def cci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar commodity channel index."""
    return momentum.cci(read_bars(spark, data_dir))


def momentum_oscillators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-bar rate of change, the Coppock curve and the Awesome Oscillator."""
    return momentum.momentum_oscillators(read_bars(spark, data_dir))


def fisher_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-bar Fisher transform of the mid price and its signal line."""
    return momentum.fisher_transform(read_bars(spark, data_dir))


def qqe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute QQE: the smoothed RSI with its trailing level and direction."""
    return trailing_levels.qqe(read_bars(spark, data_dir))


def derived_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages of RSI and ATR, the MACD histogram, the price ratio and the previous RSI."""
    return standard.derived_indicators(read_bars(spark, data_dir))


def money_flow_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar money flow index."""
    return volume.money_flow_index(read_bars(spark, data_dir))


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative volume and volume-weighted average price (VWAP) within each trading day."""
    return volume.session_vwap(read_bars(spark, data_dir))


def anchored_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VWAP over five-minute spot bars, anchored at each symbol's latest entry webhook."""
    entries = filter_valid_signals(
        read_input(spark, data_dir, "external_signals")
    ).where("kind = 'entry'")
    anchors = entries.selectExpr("symbol", "fired_at AS ts")
    return volume.anchored_vwap(filter_spot_bars(read_bars(spark, data_dir)), anchors)


def pivot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's pivot, support and resistance levels and central pivot range."""
    return sessions.pivot_levels(read_bars(spark, data_dir))


def opening_range_breakout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's 15-minute opening range and the first close that breaks out of it."""
    return sessions.opening_range_breakout(
        read_bars(spark, data_dir).where("timeframe IN ('1m', '5m', '15m')")
    )


def range_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars that close outside the range of the preceding 20 bars."""
    return trend.range_breakouts(read_bars(spark, data_dir))


def single_candle_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect doji, hammer, inverted hammer, marubozu and spinning top patterns."""
    return patterns.single_candle_patterns(read_bars(spark, data_dir))


def multi_candle_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect engulfing, piercing line, dark cloud cover, star, three white soldiers and three black crows patterns."""
    return patterns.multi_candle_patterns(read_bars(spark, data_dir))


def heikin_ashi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Heikin Ashi candles and classify them into six bullish and bearish patterns."""
    return patterns.heikin_ashi(read_bars(spark, data_dir))


def candle_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's reference prices from the current and previous sessions, earlier bars and the 09:30 bar."""
    return sessions.candle_references(read_bars(spark, data_dir))


def open_interest_buildup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify futures and option bars as buildup, unwinding or covering."""
    return volume.open_interest_buildup(read_bars(spark, data_dir))


def multi_timeframe_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-minute trend signal, confirmed by the trend of completed hourly bars."""
    return sessions.multi_timeframe_signals(
        read_bars(spark, data_dir).where("timeframe = '5m'")
    )


def pattern_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candlestick pattern's holding period and P&L until a close breaches its stop."""
    return patterns.pattern_outcomes(read_bars(spark, data_dir))


def registry_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten named operands for every bar, merging each call's overrides into the registered defaults."""
    return operands.compute_operands(read_bars(spark, data_dir), _OPERAND_CALLS)
