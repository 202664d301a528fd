"""Indicator registry that lets callers select indicators by name and set their parameters at runtime."""

from collections.abc import Callable

from pyspark.sql import DataFrame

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
from barspark.operators.timeline import Timeline, has_oversized_key
from barspark.schemas import BAR_KEY

Indicator = Callable[..., DataFrame]

_ROW_KEYS = [*BAR_KEY, "session_date"]


def _select_indicator_columns(indicator: Indicator, prefix: str) -> Indicator:
    """Wrap a multi-output indicator to return only key columns and columns starting with ``prefix``."""

    def compute_and_select(bars: DataFrame, **parameters) -> DataFrame:
        df = indicator(bars, **parameters)
        return df.select(
            [
                name
                for name in df.columns
                if name in _ROW_KEYS or name.startswith(prefix)
            ]
        )

    return compute_and_select


def _filter_by_label(indicator: Indicator, column: str, label: str) -> Indicator:
    """Wrap an indicator to return only rows where ``column`` equals ``label``."""
    return lambda bars, **parameters: indicator(bars, **parameters).where(
        f"{column} = '{label}'"
    )


INDICATORS: dict[str, Indicator] = {
    "ema": standard.ema,
    "sma": standard.sma,
    "rsi": standard.rsi,
    "atr": standard.atr,
    "bollinger": standard.bollinger,
    "macd": standard.macd,
    "standard": standard.standard_indicators,
    "derived": standard.derived_indicators,
    "aroon": trend.aroon,
    "adx": trend.adx,
    "weighted_averages": trend.weighted_averages,
    "smoothed_averages": trend.smoothed_averages,
    "ichimoku": trend.ichimoku,
    "trend_intensity": trend.trend_intensity,
    "price_channels": trend.price_channels,
    "range_breakouts": trend.range_breakouts,
    "supertrend": trailing_levels.supertrend,
    "half_trend": trailing_levels.half_trend,
    "parabolic_sar": trailing_levels.parabolic_sar,
    "qqe": trailing_levels.qqe,
    "stochastic": momentum.stochastic,
    "stochastic_rsi": momentum.stochastic_rsi,
    "cci": momentum.cci,
    "momentum_oscillators": momentum.momentum_oscillators,
    "fisher_transform": momentum.fisher_transform,
    "money_flow_index": volume.money_flow_index,
    "session_vwap": volume.session_vwap,
    "open_interest_buildup": volume.open_interest_buildup,
    "pivot_levels": sessions.pivot_levels,
    "opening_range_breakout": sessions.opening_range_breakout,
    "candle_references": sessions.candle_references,
    "single_candle_patterns": patterns.single_candle_patterns,
    "multi_candle_patterns": patterns.multi_candle_patterns,
    "heikin_ashi": patterns.heikin_ashi,
    "aroon_oscillator": _select_indicator_columns(trend.aroon, "aroon_oscillator"),
    "wma": _select_indicator_columns(trend.weighted_averages, "wma"),
    "hma": _select_indicator_columns(trend.weighted_averages, "hma"),
    "smma": _select_indicator_columns(trend.smoothed_averages, "smma"),
    "wilder_smoothing": _select_indicator_columns(trend.smoothed_averages, "wilder"),
    "keltner_channel": _select_indicator_columns(trend.price_channels, "keltner"),
    "donchian_channel": _select_indicator_columns(trend.price_channels, "donchian"),
    "mean_reversion_channel": _select_indicator_columns(trend.price_channels, "mrc"),
    "williams_r": _select_indicator_columns(momentum.stochastic, "williams_r"),
    "roc": _select_indicator_columns(momentum.momentum_oscillators, "roc"),
    "coppock_curve": _select_indicator_columns(
        momentum.momentum_oscillators, "coppock_curve"
    ),
    "awesome_oscillator": _select_indicator_columns(
        momentum.momentum_oscillators, "awesome_oscillator"
    ),
    "moving_avg_rsi": _select_indicator_columns(
        standard.derived_indicators, "moving_avg_rsi"
    ),
    "moving_avg_atr": _select_indicator_columns(
        standard.derived_indicators, "moving_avg_atr"
    ),
    "macd_histogram": _select_indicator_columns(
        standard.derived_indicators, "macd_histogram"
    ),
    "price_ratio": _select_indicator_columns(
        standard.derived_indicators, "price_ratio"
    ),
    "central_pivot_range": _select_indicator_columns(sessions.pivot_levels, "cpr"),
    **{
        name: _filter_by_label(patterns.single_candle_patterns, "pattern", name)
        for name in patterns.ONE_BAR_PATTERNS
    },
    **{
        name: _filter_by_label(patterns.multi_candle_patterns, "pattern", name)
        for name in patterns.MULTI_BAR_PATTERNS
    },
    **{
        f"heikin_ashi_{name}": _filter_by_label(patterns.heikin_ashi, "pattern", name)
        for name in patterns.SENTIMENT_LABELS
    },
    **{
        name: _filter_by_label(volume.open_interest_buildup, "buildup", name)
        for name in volume.BUILDUPS
    },
}


def register(name: str, indicator: Indicator) -> None:
    """Make ``indicator(bars, **parameters)`` available to ``compute`` under a new name."""
    if name in INDICATORS:
        raise ValueError(f"an indicator named {name!r} is already registered")
    INDICATORS[name] = indicator


def compute(bars: DataFrame, name: str, **parameters) -> DataFrame:
    """Compute a registered indicator, or a single operand, with ``parameters`` overriding its defaults.

    Operand names use the same format as in rules (``Current Close``, ``macd_signal``, ``EMA 21``).
    """
    key = name if name in INDICATORS else name.strip().lower().replace(" ", "_")
    if key in INDICATORS:
        return INDICATORS[key](bars, **parameters)
    return operands.compute_operands(bars, [(key, parameters)]).selectExpr(
        *BAR_KEY, f"indicator_value AS `{key}`"
    )


def previous_value(
    bars: DataFrame, of: str = "close", bars_back: int = 1, **parameters
) -> DataFrame:
    """Lag an indicator's columns by ``bars_back`` bars. The indicator must return one row per bar."""
    indicator_df = compute(bars, of, **parameters)
    timeline = Timeline.of(
        indicator_df, lookback=bars_back, split=has_oversized_key(bars)
    )
    value_cols = [name for name in indicator_df.columns if name not in BAR_KEY]
    return timeline.select(
        **{f"previous_{name}": timeline.lag(name, bars_back) for name in value_cols}
    )


register("previous_value", previous_value)
