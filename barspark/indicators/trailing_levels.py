"""Trailing stop indicators, whose level follows the price and reverses when the price crosses it.

Each bar's level depends on the previous bar's trend state, so these are computed as folds. ``direction``
is 1 in an uptrend and -1 in a downtrend; multiplying by it lets one expression handle both cases.
"""

from collections.abc import Callable
from functools import partial
from math import isnan

import numpy as np
from pyspark.sql import DataFrame

from barspark.functions.compare import TOLERANCE
from barspark.functions.recurrences import (
    lag_values,
    span_alpha,
    trailing_windows,
    weighted_mean,
)
from barspark.indicators.standard import HIGH_LOW_CLOSE, relative_strength, true_range
from barspark.operators.kernels import Columns, Kernel
from barspark.operators.timeline import Timeline


def _compute_trailing_levels(
    update: Callable, state: dict, *columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``update(trend, *bar)`` to each bar in order and return the directions and levels.

    ``trend`` is a ``(direction, level, ...)`` tuple, or None until it is initialized.
    """
    trend = state.get("trend")
    trends = [
        trend := update(trend, *bar)
        for bar in zip(*(column.tolist() for column in columns))
    ]
    state["trend"] = trend
    directions, levels = np.array(
        [trend[:2] if trend else (np.nan, np.nan) for trend in trends], float
    ).T
    return directions, levels


def supertrend_step(bars: Columns, state: dict, multiplier: float) -> Columns:
    """Compute ``supertrend`` for the next batch of bars, which must include an ``atr`` column."""

    def update(trend, basic_upper, basic_lower, close, prev_close):
        if trend is None:
            return 1, basic_lower, basic_upper, basic_lower
        direction, _, upper, lower = trend
        if upper - basic_upper >= TOLERANCE or prev_close - upper >= TOLERANCE:
            upper = basic_upper
        if basic_lower - lower >= TOLERANCE or lower - prev_close >= TOLERANCE:
            lower = basic_lower
        if (lower - close if direction == 1 else close - upper) >= TOLERANCE:
            direction = -direction
        return direction, lower if direction == 1 else upper, upper, lower

    close = bars["close"]
    hl2 = (bars["high"] + bars["low"]) / 2
    offset = multiplier * bars["atr"]
    direction, level = _compute_trailing_levels(
        update,
        state,
        hl2 + offset,
        hl2 - offset,
        close,
        lag_values(close, state, "close"),
    )
    return {"supertrend": level, "direction": direction}


def supertrend(bars: DataFrame, period: int = 10, multiplier: float = 3.0) -> DataFrame:
    """Compute Supertrend: a stop ``multiplier`` ATRs from the price that only tightens until the close crosses it."""

    def step(columns: Columns, state: dict) -> Columns:
        atr = weighted_mean(true_range(columns, state), 1 / period, state, "atr")
        return supertrend_step({**columns, "atr": atr}, state, multiplier)

    kernel = Kernel(step, HIGH_LOW_CLOSE, {"supertrend": "double", "direction": "int"})
    return Timeline.of(bars).fold(kernel).select(*kernel.outputs)


def half_trend_step(bars: Columns, state: dict) -> Columns:
    def update(trend, high, low, close, prev_high, prev_low):
        if trend is None:
            return 1, low
        highest = max(high, prev_high)
        lowest = min(low, prev_low)
        if trend[0] == 1:
            level = max(trend[1], lowest)
            is_reversal = (
                level - (high + prev_high) / 2 >= TOLERANCE
                and prev_low - close >= TOLERANCE
            )
            return (-1, highest) if is_reversal else (1, level)
        level = min(trend[1], highest)
        is_reversal = (
            low + prev_low
        ) / 2 - level >= TOLERANCE and close - prev_high >= TOLERANCE
        return (1, lowest) if is_reversal else (-1, level)

    high, low, close = (bars[name] for name in HIGH_LOW_CLOSE)
    prev_high_low = lag_values(high, state, "high"), lag_values(low, state, "low")
    direction, level = _compute_trailing_levels(
        update, state, high, low, close, *prev_high_low
    )
    return {"direction": direction, "level": level}


def half_trend(
    bars: DataFrame, deviations: float = 2.0, atr_period: int = 14
) -> DataFrame:
    """Compute HalfTrend: a level trailing the two-bar high or low, with bands ``deviations`` half-ATRs from it."""

    def step(columns: Columns, state: dict) -> Columns:
        atr = weighted_mean(true_range(columns, state), 1 / atr_period, state, "atr")
        return {**half_trend_step(columns, state), "atr": atr}

    kernel = Kernel(
        step, HIGH_LOW_CLOSE, {"direction": "int", "level": "double", "atr": "double"}
    )
    offset = f"{deviations} * atr / 2"
    timeline = Timeline.of(bars).fold(kernel)
    return timeline.select(
        "direction",
        "level",
        channel_upper=f"level + {offset}",
        channel_lower=f"level - {offset}",
    )


def parabolic_sar_step(
    bars: Columns, state: dict, increment: float, maximum: float
) -> Columns:
    def update(trend, high, low, recent_high, recent_low):
        if trend is None:
            return 1, low, high, increment
        direction, level, extreme_point, acceleration = trend
        level += acceleration * (extreme_point - level)
        if direction == 1:
            level = min(level, recent_low)
            favorable_price = high
            adverse_price = low
        else:
            level = max(level, recent_high)
            favorable_price = low
            adverse_price = high
        if direction * (level - adverse_price) >= TOLERANCE:
            return -direction, extreme_point, adverse_price, increment
        if direction * (favorable_price - extreme_point) >= TOLERANCE:
            return (
                direction,
                level,
                favorable_price,
                min(acceleration + increment, maximum),
            )
        return direction, level, extreme_point, acceleration

    high, low = bars["high"], bars["low"]
    highs = trailing_windows(high, 3, state, "highs")
    lows = trailing_windows(low, 3, state, "lows")
    recent_high_low = np.fmax(highs[:, 0], highs[:, 1]), np.fmin(lows[:, 0], lows[:, 1])
    direction, level = _compute_trailing_levels(
        update, state, high, low, *recent_high_low
    )
    return {"sar": level, "direction": direction}


def parabolic_sar(
    bars: DataFrame, increment: float = 0.02, maximum: float = 0.2
) -> DataFrame:
    """Compute Parabolic SAR: a trailing stop that accelerates with each new extreme and reverses when hit."""
    step = partial(parabolic_sar_step, increment=increment, maximum=maximum)
    kernel = Kernel(step, ["high", "low"], {"sar": "double", "direction": "int"})
    return Timeline.of(bars).fold(kernel).select(*kernel.outputs)


def qqe_step(
    rsi: np.ma.MaskedArray, state: dict, period: int, smooth: int, factor: float
) -> Columns:
    def update(trend, smoothed_rsi, band_width):
        if isnan(band_width):
            return None
        if trend is None:
            return 1, smoothed_rsi - band_width
        direction, level = trend
        if direction * (level - smoothed_rsi) >= TOLERANCE:
            return -direction, smoothed_rsi + direction * band_width
        return direction, direction * max(
            direction * level, direction * smoothed_rsi - band_width
        )

    filled_rsi = np.where(
        np.ma.getmaskarray(rsi), np.nan, np.nan_to_num(rsi.data, nan=50)
    )
    smoothed_rsi = weighted_mean(filled_rsi, span_alpha(smooth), state, "qqe")
    rsi_atr = weighted_mean(
        abs(smoothed_rsi - lag_values(smoothed_rsi, state, "value")),
        1 / period,
        state,
        "swing",
    )
    band_width = factor * weighted_mean(rsi_atr, 1 / period, state, "width")
    direction, level = _compute_trailing_levels(update, state, smoothed_rsi, band_width)
    return {"qqe": smoothed_rsi, "qqe_signal": level, "direction": direction}


def qqe(
    bars: DataFrame, period: int = 14, smooth: int = 5, factor: float = 4.236
) -> DataFrame:
    """Compute QQE: a smoothed RSI with a signal line that trails it at a distance based on its volatility."""

    def step(columns: Columns, state: dict) -> Columns:
        return qqe_step(
            relative_strength(columns["close"], period, state),
            state,
            period,
            smooth,
            factor,
        )

    kernel = Kernel(
        step, ["close"], {"qqe": "double", "qqe_signal": "double", "direction": "int"}
    )
    return Timeline.of(bars).fold(kernel).select(*kernel.outputs)
