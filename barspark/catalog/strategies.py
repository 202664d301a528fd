"""Textbook strategies built on catalog indicators, defined as template sets."""

from pyspark.sql import DataFrame, SparkSession

from barspark.indicators.composition import earlier, highest, lowest
from barspark.indicators.operands import CATALOG_OPERANDS, resolve
from barspark.indicators.timeframes import DAY, HOUR, on_timeframe

# Each template is a tuple of (purpose, left operand, operator, right operand or numeric constant).
TEXTBOOK_STRATEGIES = {
    "supertrend": [
        ("entry_long", "close", "greater_than", "supertrend"),
        ("entry_short", "close", "less_than", "supertrend"),
        ("exit_long", "close", "crosses_below", "supertrend"),
        ("stop_loss", "close", "less_than", "supertrend"),
    ],
    "adx": [
        ("entry_long", "di_plus", "greater_than", "di_minus"),
        ("entry_short", "di_minus", "greater_than", "di_plus"),
        ("exit_long", "adx", "less_than", 20),
        ("filter", "adx", "greater_than", 25),
    ],
    "cci": [
        ("entry_long", "cci", "less_than", -100),
        ("entry_short", "cci", "greater_than", 100),
        ("exit_long", "cci", "crosses_below", 0),
    ],
    "vwap": [
        ("entry_long", "close", "greater_than", "vwap"),
        ("entry_short", "close", "less_than", "vwap"),
        ("exit_long", "close", "crosses_below", "vwap"),
    ],
    "stochastic": [
        ("entry_long", "stoch_k", "crosses_above", "stoch_d"),
        ("entry_short", "stoch_k", "crosses_below", "stoch_d"),
        ("exit_long", "stoch_k", "greater_than", 80),
    ],
    "bullish_engulfing": [
        ("entry_long", "bullish_engulfing", "equal", 1),
        ("stop_loss", "close", "less_than", "bullish_engulfing_low"),
    ],
}

TEXTBOOK_OPERANDS = {
    operand: CATALOG_OPERANDS[operand]
    for templates in TEXTBOOK_STRATEGIES.values()
    for _, left, _, right in templates
    for operand in (left, right)
    if operand in CATALOG_OPERANDS
}

PRICE_ACTION_STRATEGIES = {
    "central_pivot_range": [
        ("entry_long", "close", "crosses_above", "cpr_tc"),
        ("entry_short", "close", "crosses_below", "cpr_bc"),
        ("exit_long", "close", "greater_than", "r1"),
    ],
    "opening_range": [
        ("entry_long", "close", "greater_than", "orb_high"),
        ("entry_short", "close", "less_than", "orb_low"),
        ("stop_loss", "close", "less_than", "orb_mid"),
    ],
    "heikin_ashi": [
        ("entry_long", "ha_very_bullish", "equal", 1),
        ("entry_short", "ha_very_bearish", "equal", 1),
        ("exit_long", "ha_close", "less_than", "ha_open"),
        ("filter", "previous_indecision", "equal", 1),
    ],
    "aroon": [
        ("entry_long", "aroon_up", "crosses_above", "aroon_down"),
        ("entry_short", "aroon_up", "crosses_below", "aroon_down"),
        ("exit_long", "aroon_oscillator", "less_than", 0),
    ],
    "hull_slope": [
        ("entry_long", "hma_20", "greater_than", "previous_hma_20"),
        ("entry_short", "hma_20", "less_than", "previous_hma_20"),
        ("exit_long", "close", "less_than", "wma_20"),
    ],
    "morning_star": [
        ("entry_long", "morning_star", "equal", 1),
        ("stop_loss", "close", "less_than", "morning_star_low"),
    ],
}

# Operands used by the price action strategies that are not in the catalog.
PRICE_ACTION_OPERANDS = {"previous_hma_20": earlier(CATALOG_OPERANDS["hma_20"])}

HIGHER_TIMEFRAME_STRATEGIES = {
    "hourly_trend": [
        ("entry_long", "close", "crosses_above", "ema_20"),
        ("exit_long", "close", "less_than", "ema_20"),
        ("filter", "hour_close", "greater_than", "hour_ema_20"),
    ],
    "daily_breakout": [
        ("entry_long", "close", "crosses_above", "five_day_high"),
        ("entry_short", "close", "crosses_below", "five_day_low"),
        ("exit_long", "close", "less_than", "hour_ema_20"),
        ("exit_short", "close", "greater_than", "hour_ema_20"),
    ],
}

HIGHER_TIMEFRAME_OPERANDS = {
    **{
        f"hour_{name}": on_timeframe(resolve(name), HOUR)
        for name in ("close", "ema_20")
    },
    "five_day_high": on_timeframe(highest(resolve("high"), 5), DAY),
    "five_day_low": on_timeframe(lowest(resolve("low"), 5), DAY),
}

OPEN_INTEREST_STRATEGIES = {
    "buildup": [
        ("entry_long", "long_buildup", "equal", 1),
        ("entry_short", "short_buildup", "equal", 1),
        ("exit_long", "long_unwinding", "equal", 1),
        ("exit_short", "short_covering", "equal", 1),
        ("filter", "volume", "greater_than", "volume_sma"),
    ],
    "unwinding": [
        ("entry_long", "short_covering", "equal", 1),
        ("entry_short", "long_unwinding", "equal", 1),
        ("exit_long", "oi_change", "greater_than", 0),
        ("exit_short", "oi_change", "greater_than", 0),
    ],
}

ALERT_STRATEGIES = {
    "alert_with_trend": [
        ("entry_long", "external_signal", "equal", 1),
        ("exit_long", "external_signal_exit", "equal", 1),
        ("filter", "close", "greater_than", "sma_20"),
    ],
    "signal_candle": [
        ("entry_long", "close", "greater_than", "signal_candle_high"),
        ("stop_loss", "close", "less_than", "signal_candle_low"),
        ("filter", "bars_since_signal", "less_than", 12),
    ],
    "anchored_vwap": [
        ("entry_long", "close", "crosses_above", "avwap"),
        ("entry_short", "close", "crosses_below", "avwap"),
        ("exit_long", "close", "less_than", "avwap"),
        ("exit_short", "close", "greater_than", "avwap"),
    ],
}

PAIR_STRATEGIES = {
    "ratio_reversion": [
        ("entry_long", "ratio_zscore", "less_than", -2),
        ("entry_short", "ratio_zscore", "greater_than", 2),
        ("exit_long", "ratio_zscore", "greater_than", 0),
        ("exit_short", "ratio_zscore", "less_than", 0),
    ],
}

OPTION_BASKET_STRATEGIES = {
    "premium_expansion": [
        ("entry_long", "combined_premium", "greater_than", "premium_ma"),
        ("exit_long", "combined_premium", "less_than", "premium_ma"),
    ],
    "delta_bias": [
        ("entry_long", "basket_delta", "greater_than", 0),
        ("entry_short", "basket_delta", "less_than", 0),
    ],
}


def to_template_df(
    spark: SparkSession, strategies: dict[str, list[tuple]]
) -> DataFrame:
    """Convert template sets in the ``TEXTBOOK_STRATEGIES`` format to a DataFrame with rule-template columns."""
    rows = [
        (
            slug,
            purpose,
            left,
            operator,
            *((right, None) if isinstance(right, str) else (None, float(right))),
        )
        for slug, templates in strategies.items()
        for purpose, left, operator, right in templates
    ]
    string_fields = ", ".join(
        f"{name} STRING"
        for name in ("slug", "purpose", "left_operand", "operator", "right_operand")
    )
    return spark.createDataFrame(rows, f"{string_fields}, right_value DOUBLE")
