"""Trend indicators and price channels."""

import math

import numpy as np
from pyspark.sql import DataFrame

from barspark.functions.compare import TOLERANCE, above, below
from barspark.functions.recurrences import (
    memory,
    lag_values,
    ratio_lookback,
    recursive_mean,
    span_alpha,
    weighted_mean,
)
from barspark.indicators.standard import (
    HIGH_LOW_CLOSE,
    smoothing_kernel,
    true_range,
    true_range_sql,
)
from barspark.operators.kernels import Columns, Kernel, double_outputs
from barspark.operators.timeline import Timeline


def aroon(bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute Aroon: the recency of the highest high and lowest low, from 100 (now) to 0 (``period`` bars ago)."""
    timeline = Timeline.of(bars, lookback=period)
    timeline = timeline.add(bar_no=f"row_number() {timeline.over()}")
    timeline = timeline.add(peak="struct(high, bar_no)", trough="struct(-low, bar_no)")

    def recency_sql(extreme_col: str) -> str:
        bars_since = (
            f"bar_no - (max({extreme_col}) {timeline.last_rows(period + 1)}).bar_no"
        )
        return (
            f"IF(bar_no > {period}, 100 * ({period} - ({bars_since})) / {period}, NULL)"
        )

    timeline = timeline.add(
        aroon_up=recency_sql("peak"), aroon_down=recency_sql("trough")
    )
    return timeline.select(
        "aroon_up", "aroon_down", aroon_oscillator="aroon_up - aroon_down"
    )


def adx_step(bars: Columns, state: dict, period: int) -> Columns:
    """Compute ``adx`` for the next batch of bars, which must include a ``true_range`` column.

    Directional movement is undefined for the first bar of a series.
    """
    up = bars["high"] - lag_values(bars["high"], state, "high")
    down = lag_values(bars["low"], state, "low") - bars["low"]
    moves = {
        "up": up * (up - np.maximum(down, 0) >= TOLERANCE),
        "down": down * (down - np.maximum(up, 0) >= TOLERANCE),
        "span": np.where(np.isnan(up), np.nan, bars["true_range"]),
    }
    plus_dm, minus_dm, atr = (
        weighted_mean(move, 1 / period, state, name) for name, move in moves.items()
    )
    atr[atr == 0] = np.nan
    dx = np.where(
        plus_dm + minus_dm == 0, 0, 100 * abs(plus_dm - minus_dm) / (plus_dm + minus_dm)
    )
    adx_values = weighted_mean(dx, 1 / period, state, "adx")
    return {
        "di_plus": 100 * plus_dm / atr,
        "di_minus": 100 * minus_dm / atr,
        "adx": adx_values,
    }


def adx_lookback(period: int) -> int:
    return ratio_lookback(1 / period) + memory(1 / period)


def adx(bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute the average directional index (trend strength) with the +DI and -DI lines (trend direction)."""

    def step(columns: Columns, state: dict) -> Columns:
        return adx_step(
            {**columns, "true_range": true_range(columns, state)}, state, period
        )

    kernel = Kernel(step, HIGH_LOW_CLOSE, double_outputs("di_plus", "di_minus", "adx"))
    return (
        Timeline.of(bars, lookback=adx_lookback(period))
        .apply(kernel)
        .select(*kernel.outputs)
    )


def weighted_averages(bars: DataFrame, period: int = 20) -> DataFrame:
    """Compute the linearly weighted moving average of the close and the lower-lag Hull moving average."""
    wma_col = f"wma_{period}"
    sqrt_period = math.isqrt(period)
    timeline = Timeline.of(bars, lookback=period + sqrt_period)
    timeline = timeline.add(
        half=timeline.linear_mean("close", period // 2),
        **{wma_col: timeline.linear_mean("close", period)},
    )
    timeline = timeline.add(ahead=f"2 * half - {wma_col}")
    return timeline.select(
        wma_col, **{f"hma_{period}": timeline.linear_mean("ahead", sqrt_period)}
    )


def smoothed_averages(
    bars: DataFrame, smoothed: int = 20, wilder: int = 14
) -> DataFrame:
    """Compute the smoothed (SMMA) and Wilder moving averages of the close, each with ``alpha = 1 / period``."""
    averages = {
        f"smma_{smoothed}": ("close", 1 / smoothed),
        f"wilder_{wilder}": ("close", 1 / wilder),
    }
    timeline = Timeline.of(bars, lookback=memory(1 / max(smoothed, wilder)))
    return timeline.apply(smoothing_kernel(recursive_mean, **averages)).select(
        *averages
    )


def ichimoku(
    bars: DataFrame, short: int = 9, medium: int = 26, long: int = 52
) -> DataFrame:
    """Compute the Ichimoku lines, with the cloud shifted forward by ``medium`` bars."""
    min_period = min(short, medium, long)
    timeline = Timeline.of(bars, lookback=max(short, medium, long) + medium)
    timeline = timeline.add(
        top=timeline.rolling("max", "high", min_period),
        bottom=f"min(low) {timeline.last_rows(min_period)}",
    )

    def midpoint_sql(length: int, shift: int = 0) -> str:
        """Build the midpoint from lagged ``min_period`` windows, which is far cheaper than a full sliding window."""
        lags = [
            shift + lag
            for lag in (*range(0, length - min_period, min_period), length - min_period)
        ]
        highs, lows = (
            ", ".join(timeline.lag(column, lag) for lag in lags)
            for column in ("top", "bottom")
        )
        midpoint = f"(greatest({highs}, NULL) + least({lows}, NULL)) / 2"
        return f"IF({timeline.lag('top', lags[-1])} IS NULL, NULL, {midpoint})"

    timeline = timeline.add(
        tenkan=midpoint_sql(short),
        kijun=midpoint_sql(medium),
        senkou_span_a=f"({midpoint_sql(short, medium)} + {midpoint_sql(medium, medium)}) / 2",
        senkou_span_b=midpoint_sql(long, medium),
    )
    side = f"""CASE WHEN senkou_span_a + senkou_span_b IS NULL THEN NULL
                    WHEN {above("close", "greatest(senkou_span_a, senkou_span_b)")} THEN 'above'
                    WHEN {below("close", "least(senkou_span_a, senkou_span_b)")} THEN 'below'
                    ELSE 'inside' END"""
    return timeline.select(
        "tenkan", "kijun", "senkou_span_a", "senkou_span_b", cloud_side=side
    )


def trend_intensity(bars: DataFrame, period: int = 30) -> DataFrame:
    """Compute the trend intensity index: the percentage of recent deviation from the SMA that is positive."""
    timeline = Timeline.of(bars, lookback=2 * period)
    timeline = timeline.add(
        deviation=f"close - {timeline.rolling('avg', 'close', period)}"
    )
    timeline = timeline.add(
        upward=f"sum(greatest(deviation, 0)) {timeline.last_rows(period)}",
        total=timeline.rolling("sum", "abs(deviation)", period),
    )
    return timeline.select(
        tii=f"IF(total >= {TOLERANCE}, 100 * (upward / total), NULL)"
    )


def price_channels(bars: DataFrame, period: int = 20, width: float = 2.0) -> DataFrame:
    """Compute Keltner (true range), Donchian (high/low) and mean-reversion (standard deviation) channels."""
    timeline = Timeline.of(bars, lookback=period + memory(1 / period))
    aggregates = {
        "top": "max(high)",
        "bottom": "min(low)",
        "middle": "avg(close)",
        "deviation": "stddev_samp(close)",
    }
    has_full_window = f"{timeline.lag('close', period - 1)} IS NOT NULL"
    timeline = timeline.add(
        true_range=true_range_sql(timeline),
        **{
            name: f"IF({has_full_window}, {expr} {timeline.last_rows(period)}, NULL)"
            for name, expr in aggregates.items()
        },
    )
    kernel = smoothing_kernel(
        keltner_mid=("close", span_alpha(period)),
        usual_range=("true_range", 1 / period),
    )
    return timeline.apply(kernel, keep=list(aggregates)).select(
        "keltner_mid",
        keltner_upper=f"keltner_mid + {width} * usual_range",
        keltner_lower=f"keltner_mid - {width} * usual_range",
        donchian_upper="top",
        donchian_lower="bottom",
        donchian_mid="(top + bottom) / 2",
        mrc_upper=f"middle + {width} * deviation",
        mrc_lower=f"middle - {width} * deviation",
    )


def range_breakouts(bars: DataFrame, period: int = 20) -> DataFrame:
    """Return the bars that close outside the high-low range of the preceding ``period`` bars."""
    timeline = Timeline.of(bars, lookback=period)
    prior_window = timeline.over(f"ROWS BETWEEN {period} PRECEDING AND 1 PRECEDING")
    timeline = timeline.add(
        range_high=f"max(high) {prior_window}",
        range_low=f"min(low) {prior_window}",
        known=f"count(*) {prior_window}",
    )
    timeline = timeline.add(
        direction="CASE WHEN close > range_high THEN 'up' WHEN close < range_low THEN 'down' END"
    )
    return timeline.where(f"known = {period} AND direction IS NOT NULL").select(
        "direction",
        "close",
        "range_high",
        "range_low",
        range_mid="(range_high + range_low) / 2",
    )
