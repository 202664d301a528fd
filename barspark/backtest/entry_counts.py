"""Fast entry-signal counts based on recursively smoothed averages, without simulating positions."""

import numpy as np
from pyspark.sql import DataFrame

from barspark.functions.columns import named_columns
from barspark.functions.compare import TOLERANCE
from barspark.functions.recurrences import (
    lag_values,
    ratio_lookback,
    recursive_mean,
    span_alpha,
)
from barspark.indicators.standard import relative_strength
from barspark.operators.kernels import Columns, Kernel, double_outputs
from barspark.operators.timeline import Timeline


def trend_with_momentum(close: np.ndarray, indicators: Columns) -> np.ndarray:
    """Evaluate the benchmark entry rule: the close is above ``ema_20`` and ``rsi_14`` is above 50."""
    return (close - indicators["ema_20"] >= TOLERANCE) & (
        np.ma.getdata(indicators["rsi_14"]) - 50 >= TOLERANCE
    )


def _entry_signal_step(bars: Columns, state: dict) -> Columns:
    close = bars["close"]
    indicators = {
        f"ema_{span}": recursive_mean(close, span_alpha(span), state, f"ema_{span}")
        for span in (20, 50)
    }
    indicators["rsi_14"] = relative_strength(close, 14, state, recursive_mean)
    signal = trend_with_momentum(close, indicators).astype(float)
    return {**indicators, "signal_change": signal - lag_values(signal, state, "signal")}


def count_entries(bars: DataFrame) -> DataFrame:
    """Count the benchmark rule's transitions to true per symbol, with the latest indicators. Assumes one series per symbol."""
    indicator_names = ["ema_20", "ema_50", "rsi_14"]
    timeline = Timeline.of(bars, ["symbol"], lookback=ratio_lookback(1 / 14))
    timeline = timeline.apply(
        Kernel(
            _entry_signal_step,
            ["close"],
            double_outputs(*indicator_names, "signal_change"),
        )
    )
    latest_exprs = {f"last_{name}": f"max_by({name}, ts)" for name in indicator_names}
    aggregations = named_columns(
        bars="count(*)", entries="count_if(signal_change > 0)", **latest_exprs
    )
    return timeline.trimmed().rows.groupBy("symbol").agg(*aggregations)
