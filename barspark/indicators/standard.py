"""The six standard indicator families and the twelve indicator columns stored for each bar."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from barspark.functions.compare import approx_equal
from barspark.functions.recurrences import (
    memory,
    lag_values,
    ratio_lookback,
    recursive_mean,
    span_alpha,
    trailing_windows,
    weighted_mean,
)
from barspark.functions.windows import rolling_deviation, rolling_mean
from barspark.operators.kernels import Columns, Kernel, double_outputs
from barspark.operators.timeline import Timeline
from barspark.schemas import BAR_KEY, STANDARD_INDICATORS, require_columns

HIGH_LOW_CLOSE = ["high", "low", "close"]

# Maximum number of preceding bars that can affect any of the twelve stored columns.
STANDARD_LOOKBACK = max(memory(span_alpha(200)), ratio_lookback(1 / 14))


def true_range(bars: Columns, state: dict) -> np.ndarray:
    """Return each bar's true range: its high-low range extended to include the previous close."""
    high = bars["high"]
    low = bars["low"]
    prev_close = lag_values(bars["close"], state, "range_close")
    return np.fmax(
        high - low, np.maximum(abs(high - prev_close), abs(low - prev_close))
    )


def true_range_sql(timeline: Timeline) -> str:
    prev_close = timeline.lag("close")
    return f"greatest(high - low, abs(high - {prev_close}), abs(low - {prev_close}))"


def relative_strength(
    close: np.ndarray, period: int, state: dict, mean_fn: Callable = weighted_mean
) -> np.ma.MaskedArray:
    """Return RSI (gains as a percentage of total movement): null on the first bar, NaN until the close changes."""
    change = close - lag_values(close, state, "strength_close")
    is_first_bar = np.isnan(change)
    rsi_values = np.full(len(close), np.nan)
    if not is_first_bar.all():
        avg_gain = mean_fn(
            np.maximum(change[~is_first_bar], 0), 1 / period, state, "rise"
        )
        avg_loss = mean_fn(
            np.maximum(-change[~is_first_bar], 0), 1 / period, state, "fall"
        )
        rsi_values[~is_first_bar] = 100 * avg_gain / (avg_gain + avg_loss)
    return np.ma.array(rsi_values, mask=is_first_bar)


def macd_lines(
    close: np.ndarray, fast: int, slow: int, signal: int, state: dict
) -> Columns:
    fast_ema = weighted_mean(close, span_alpha(fast), state, "macd_fast")
    macd_line = fast_ema - weighted_mean(close, span_alpha(slow), state, "macd_slow")
    return {
        "macd_line": macd_line,
        "macd_signal": weighted_mean(
            macd_line, span_alpha(signal), state, "macd_signal"
        ),
    }


def bollinger_bands(bars: Columns, state: dict, window: int, std: float) -> Columns:
    middle = rolling_mean(bars["close"], window, state, "mean")
    offset = std * rolling_deviation(bars["close"], window, state, "deviation")
    return {"upper": middle + offset, "middle": middle, "lower": middle - offset}


def standard_step(
    bars: Columns, state: dict, wanted: Sequence[str] = STANDARD_INDICATORS
) -> Columns:
    """Compute at least the ``wanted`` indicator columns (all twelve by default) for a series' next batch of bars."""
    close = bars["close"]
    families = {name.partition("_")[0] for name in wanted}
    spans = {
        name: int(name.removeprefix("ema_"))
        for name in wanted
        if name.startswith("ema_")
    }
    values = {
        name: weighted_mean(close, span_alpha(span), state, name)
        for name, span in spans.items()
    }
    if families & {"sma", "bb"}:
        last_50 = trailing_windows(close, 50, state, "closes")
        last_20 = last_50[:, -20:]
        middle = last_20.mean(axis=1)
        offset = 2 * last_20.std(axis=1, ddof=1)
        values.update(
            sma_20=middle,
            sma_50=last_50.mean(axis=1),
            bb_upper_20=middle + offset,
            bb_lower_20=middle - offset,
        )
    if "rsi" in families:
        values["rsi_14"] = relative_strength(close, 14, state)
    if "atr" in families:
        values["atr_14"] = weighted_mean(true_range(bars, state), 1 / 14, state, "atr")
    if "macd" in families:
        values.update(macd_lines(close, 12, 26, 9, state))
    return values


STANDARD_KERNEL = Kernel(
    standard_step, HIGH_LOW_CLOSE, double_outputs(*STANDARD_INDICATORS)
)


def smoothing_kernel(
    mean_fn: Callable = weighted_mean, **averages: tuple[str, float]
) -> Kernel:
    """Return a kernel that adds one exponential moving average per ``name=(column, alpha)``."""

    def step(columns: Columns, state: dict) -> Columns:
        return {
            name: mean_fn(columns[column], alpha, state, name)
            for name, (column, alpha) in averages.items()
        }

    return Kernel(
        step,
        sorted({column for column, _ in averages.values()}),
        double_outputs(*averages),
    )


def standard_indicators(
    bars: DataFrame, keep: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Return the ``keep`` columns and the twelve standard indicators, computed over each series' full history."""
    require_columns(bars, [*BAR_KEY, *HIGH_LOW_CLOSE, *keep], "the bar table")
    timeline = Timeline.of(bars, lookback=STANDARD_LOOKBACK)
    return (
        (timeline.spread(tasks) if tasks else timeline)
        .apply(STANDARD_KERNEL, keep)
        .select(*keep, *STANDARD_INDICATORS)
    )


def ema(bars: DataFrame, span: int = 20, adjust: bool = True) -> DataFrame:
    """Compute the EMA of the close: a weighted mean of all closes if ``adjust``, otherwise the recursive form."""
    name, alpha = f"ema_{span}", span_alpha(span)
    kernel = smoothing_kernel(
        weighted_mean if adjust else recursive_mean, **{name: ("close", alpha)}
    )
    return Timeline.of(bars, lookback=memory(alpha)).apply(kernel).select(name)


def sma(bars: DataFrame, window: int = 20) -> DataFrame:
    """Compute the simple moving average of the last ``window`` closes; null until the window is full."""
    name = f"sma_{window}"

    def step(columns: Columns, state: dict) -> Columns:
        return {name: rolling_mean(columns["close"], window, state, name)}

    return (
        Timeline.of(bars, lookback=window - 1)
        .apply(Kernel(step, ["close"], double_outputs(name)))
        .select(name)
    )


def simple_averages(bars: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Compute ``sma_N`` columns in one pass without Python UDFs. Spark re-sums each frame, so keep windows short."""
    timeline = Timeline.of(bars, lookback=max(windows) - 1)
    return timeline.select(
        **{
            f"sma_{window}": timeline.rolling("avg", "close", window)
            for window in windows
        }
    )


def rsi(bars: DataFrame, period: int = 14, adjust: bool = True) -> DataFrame:
    """Compute the relative strength index, from 0 (only losses) to 100 (only gains)."""
    name = f"rsi_{period}"
    mean_fn = weighted_mean if adjust else recursive_mean

    def step(columns: Columns, state: dict) -> Columns:
        return {name: relative_strength(columns["close"], period, state, mean_fn)}

    timeline = Timeline.of(bars, lookback=ratio_lookback(1 / period))
    return timeline.apply(Kernel(step, ["close"], double_outputs(name))).select(name)


def atr(bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute the average true range, a measure of per-bar volatility."""
    name = f"atr_{period}"
    timeline = Timeline.of(bars, lookback=memory(1 / period))
    kernel = smoothing_kernel(**{name: ("true_range", 1 / period)})
    return timeline.add(true_range=true_range_sql(timeline)).apply(kernel).select(name)


def bollinger(bars: DataFrame, window: int = 20, deviations: float = 2.0) -> DataFrame:
    """Compute Bollinger Bands at ``deviations`` sample standard deviations around the moving average of the close."""
    upper_col = f"bb_upper_{window}"
    lower_col = f"bb_lower_{window}"

    def step(columns: Columns, state: dict) -> Columns:
        bands = bollinger_bands(columns, state, window, deviations)
        return {upper_col: bands["upper"], lower_col: bands["lower"]}

    kernel = Kernel(step, ["close"], double_outputs(upper_col, lower_col))
    return (
        Timeline.of(bars, lookback=window - 1)
        .apply(kernel)
        .select(upper_col, lower_col)
    )


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Compute the MACD line (fast EMA minus slow EMA) and its signal line (an EMA of the MACD line)."""

    def step(columns: Columns, state: dict) -> Columns:
        return macd_lines(columns["close"], fast, slow, signal, state)

    kernel = Kernel(step, ["close"], double_outputs("macd_line", "macd_signal"))
    lookback = memory(span_alpha(max(fast, slow))) + memory(span_alpha(signal))
    return Timeline.of(bars, lookback=lookback).apply(kernel).select(*kernel.outputs)


def derived_indicators(bars: DataFrame, window: int = 14) -> DataFrame:
    """Compute moving averages of RSI and ATR, the MACD histogram, the price ratio and the previous RSI."""

    def step(columns: Columns, state: dict) -> Columns:
        values = standard_step(columns, state)
        rsi_values = values["rsi_14"].filled(np.nan)
        return {
            **values,
            "moving_avg_rsi": trailing_windows(
                rsi_values, window, state, "last_rsi"
            ).mean(axis=1),
            "moving_avg_atr": trailing_windows(
                values["atr_14"], window, state, "last_atr"
            ).mean(axis=1),
            "previous_rsi": lag_values(rsi_values, state, "previous_rsi"),
        }

    avg_cols = ["moving_avg_rsi", "moving_avg_atr"]
    kernel = Kernel(
        step,
        HIGH_LOW_CLOSE,
        double_outputs(*avg_cols, "previous_rsi", "sma_20", "macd_line", "macd_signal"),
    )
    timeline = Timeline.of(bars, lookback=STANDARD_LOOKBACK + window).apply(
        kernel, ["close"]
    )
    timeline = timeline.add(
        macd_histogram="macd_line - macd_signal",
        price_ratio=f"IF({approx_equal('sma_20', '0')}, NULL, close / sma_20)",
    )
    return timeline.select(*avg_cols, "macd_histogram", "price_ratio", "previous_rsi")
