"""Momentum oscillators that measure the price's rate of change and its position within the recent range."""

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from barspark.functions.compare import TOLERANCE, above
from barspark.functions.recurrences import (
    decayed_sum,
    memory,
    lag_values,
    ratio_lookback,
    trailing_windows,
)
from barspark.indicators.standard import relative_strength
from barspark.operators.kernels import Columns, Kernel, double_outputs
from barspark.operators.timeline import Timeline

TYPICAL_PRICE = "(high + low + close) / 3"
MID_PRICE = "(high + low) / 2"


def stochastic(bars: DataFrame, period: int = 14, smooth: int = 3) -> DataFrame:
    """Compute the stochastic oscillator (%K, %D and slow %D) and Williams %R."""
    timeline = Timeline.of(bars, lookback=period + 2 * smooth)
    timeline = timeline.add(
        top=timeline.rolling("max", "high", period),
        bottom=f"min(low) {timeline.last_rows(period)}",
    )
    timeline = timeline.add(
        stoch_k="try_divide(100 * (close - bottom), top - bottom)",
        williams_r="try_divide(100 * (close - top), top - bottom)",
    )
    timeline = timeline.add(stoch_d=timeline.rolling("avg", "stoch_k", smooth))
    timeline = timeline.add(stoch_slow_d=timeline.rolling("avg", "stoch_d", smooth))
    return timeline.select("stoch_k", "stoch_d", "stoch_slow_d", "williams_r")


def stochastic_rsi_step(
    rsi: np.ma.MaskedArray, state: dict, period: int, smooth: int
) -> Columns:
    rsi_windows = trailing_windows(rsi.filled(np.nan), period, state, "recent")
    min_rsi = rsi_windows.min(axis=1)
    rsi_range = np.ptp(rsi_windows, axis=1)
    stoch_rsi = np.where(
        rsi_range >= TOLERANCE, (rsi_windows[:, -1] - min_rsi) / rsi_range, np.nan
    )
    stoch_rsi_k = trailing_windows(stoch_rsi, smooth, state, "places").mean(axis=1)
    stoch_rsi_d = trailing_windows(stoch_rsi_k, smooth, state, "fast").mean(axis=1)
    return {
        "stoch_rsi": stoch_rsi,
        "stoch_rsi_k": stoch_rsi_k,
        "stoch_rsi_d": stoch_rsi_d,
    }


def stochastic_rsi(bars: DataFrame, period: int = 14, smooth: int = 3) -> DataFrame:
    """Compute the stochastic RSI, scaled from 0 to 1, and its smoothed %K and %D lines."""

    def step(columns: Columns, state: dict) -> Columns:
        return stochastic_rsi_step(
            relative_strength(columns["close"], period, state), state, period, smooth
        )

    kernel = Kernel(
        step, ["close"], double_outputs("stoch_rsi", "stoch_rsi_k", "stoch_rsi_d")
    )
    timeline = Timeline.of(
        bars, lookback=ratio_lookback(1 / period) + period + 2 * smooth
    )
    return timeline.apply(kernel).select(*kernel.outputs)


def cci(bars: DataFrame, period: int = 20) -> DataFrame:
    """Compute the commodity channel index: the typical price's distance from its mean, scaled by mean absolute deviation."""
    timeline = Timeline.of(bars, lookback=period - 1).add(typical_price=TYPICAL_PRICE)
    lagged_prices = {
        f"price_{offset}": timeline.lag("typical_price", offset)
        for offset in range(period)
    }
    timeline = timeline.add(**lagged_prices).add(
        middle=f"({' + '.join(lagged_prices)}) / {period}"
    )
    timeline = timeline.add(
        deviation=f"({' + '.join(f'abs({price} - middle)' for price in lagged_prices)}) / {period}"
    )
    cci_expr = f"IF(deviation >= {TOLERANCE}, (typical_price - middle) / (0.015 * deviation), NULL)"
    return timeline.select("typical_price", cci=cci_expr)


def momentum_oscillators(bars: DataFrame, roc_period: int = 12) -> DataFrame:
    """Compute the rate of change, the Coppock curve (14, 11, 10) and the awesome oscillator (5, 34)."""
    timeline = Timeline.of(bars, lookback=max(roc_period, 34)).add(middle=MID_PRICE)
    roc_col = f"roc_{roc_period}"

    def build_roc_expr(bars_back: int) -> str:
        return f"100 * (try_divide(close, {timeline.lag('close', bars_back)}) - 1)"

    timeline = timeline.add(
        **{roc_col: build_roc_expr(roc_period)},
        both_changes=f"{build_roc_expr(14)} + {build_roc_expr(11)}",
        awesome_oscillator=f"avg(middle) {timeline.last_rows(5)} - {timeline.rolling('avg', 'middle', 34)}",
    )
    timeline = timeline.add(coppock_curve=timeline.linear_mean("both_changes", 10))
    return timeline.select(roc_col, "coppock_curve", "awesome_oscillator")


def fisher_step(columns: Columns, state: dict) -> Columns:
    """Compute ``fisher_transform`` for the next batch of bars from ``place``, the price normalized to [-0.5, 0.5]."""

    def smooth_and_clip(level: float, normalized_price: float) -> float:
        return max(-0.999, min(0.999, 0.66 * normalized_price + 0.67 * level))

    is_valid = ~np.isnan(columns["place"])
    fisher = np.full(len(is_valid), np.nan)
    if is_valid.any():
        prev_level, prev_fisher = state.get("fisher", (0.0, 0.0))
        levels = np.fromiter(
            accumulate(
                columns["place"][is_valid].tolist(), smooth_and_clip, initial=prev_level
            ),
            float,
        )
        fisher[is_valid] = decayed_sum(np.arctanh(levels[1:]), 0.5, prev_fisher)
        state["fisher"] = [levels[-1], fisher[-1]]
    return {"fisher": fisher, "fisher_signal": lag_values(fisher, state, "signal")}


def fisher_lookback(period: int) -> int:
    return period + memory(0.33) + memory(0.5)


def fisher_transform(bars: DataFrame, period: int = 10) -> DataFrame:
    """Compute the Fisher transform of the range-normalized mid price, and its signal line (lagged by one bar)."""
    timeline = Timeline.of(bars, lookback=fisher_lookback(period)).add(middle=MID_PRICE)
    timeline = timeline.add(
        top=timeline.rolling("max", "middle", period),
        bottom=f"min(middle) {timeline.last_rows(period)}",
    )
    timeline = timeline.add(
        place=f"""CASE WHEN {above("top", "bottom")} THEN (middle - bottom) / (top - bottom) - 0.5
                       WHEN top IS NOT NULL THEN 0 END"""
    )
    kernel = Kernel(fisher_step, ["place"], double_outputs("fisher", "fisher_signal"))
    return timeline.apply(kernel).select(*kernel.outputs)
