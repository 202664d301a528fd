"""Built-in operand families and their dependencies.

Each returns the same values as the indicator of the same name. Unlike Spark window functions, they can resume
from saved state, which the nightly run requires, and can be skipped for series whose rules do not reference them.
"""

from itertools import pairwise
from math import isqrt

import numpy as np

from barspark.functions.compare import TOLERANCE
from barspark.functions.recurrences import (
    forward_fill,
    memory,
    lag_values,
    ratio_lookback,
    recursive_mean,
    span_alpha,
    trailing_windows,
    weighted_mean,
)
from barspark.functions.windows import (
    rolling_extreme,
    rolling_linear_mean,
    rolling_mean,
    rolling_peak_age,
    rolling_sum,
)
from barspark.indicators.candle_families import CANDLE_FAMILIES
from barspark.indicators.composition import COMPOSED_FAMILIES, linear_average
from barspark.indicators.graph import Family, Operand
from barspark.indicators.momentum import (
    fisher_lookback,
    fisher_step,
    stochastic_rsi_step,
)
from barspark.indicators.session_families import SESSION_FAMILIES
from barspark.indicators.standard import (
    HIGH_LOW_CLOSE,
    bollinger_bands,
    macd_lines,
    relative_strength,
    true_range,
)
from barspark.indicators.timeframes import TIMEFRAME_FAMILIES
from barspark.indicators.trailing_levels import (
    half_trend_step,
    parabolic_sar_step,
    qqe_step,
    supertrend_step,
)
from barspark.indicators.trend import adx_lookback, adx_step
from barspark.operators.kernels import Columns, day_end_mask
from barspark.operators.timeline import UNBOUNDED
from barspark.schemas import PRICES

_TRUE_RANGE = {"true_range": Operand("true_range", {})}
_TYPICAL_PRICE = {"typical_price": Operand("typical_price", {})}


def _atr_inputs(period: int) -> dict[str, Operand]:
    return {"atr": Operand("atr", {"period": period})}


def _rsi_inputs(period: int, **_: object) -> dict[str, Operand]:
    return {"rsi": Operand("rsi", {"period": period})}


def _donchian_operand(period: int, line: str) -> Operand:
    return Operand("donchian", {"period": period, "line": line})


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return dividend / np.where(divisor == 0, np.nan, divisor)


def _macd(bars: Columns, state: dict, fast: int, slow: int, signal: int) -> Columns:
    macd_line, signal_line = macd_lines(
        bars["close"], fast, slow, signal, state
    ).values()
    return {
        "line": macd_line,
        "signal": signal_line,
        "histogram": macd_line - signal_line,
    }


def _donchian(bars: Columns, state: dict, period: int) -> Columns:
    upper = rolling_extreme(np.maximum, bars["high"], period, state, "highs")
    lower = rolling_extreme(np.minimum, bars["low"], period, state, "lows")
    return {"upper": upper, "mid": (upper + lower) / 2, "lower": lower}


def _keltner(bars: Columns, _: dict, period: int, width: float) -> Columns:
    return {
        "upper": bars["ema"] + width * bars["atr"],
        "mid": bars["ema"],
        "lower": bars["ema"] - width * bars["atr"],
    }


def _ichimoku(
    bars: Columns, state: dict, short: int, medium: int, long: int
) -> Columns:
    cloud = {
        "senkou_span_a": (bars["short"] + bars["medium"]) / 2,
        "senkou_span_b": bars["long"],
    }
    shifted_cloud = {
        name: trailing_windows(span, medium + 1, state, name)[:, 0]
        for name, span in cloud.items()
    }
    return {"tenkan": bars["short"], "kijun": bars["medium"], **shifted_cloud}


def _stochastic(bars: Columns, state: dict, period: int, smooth: int) -> Columns:
    stoch_k = _safe_divide(
        100 * (bars["close"] - bars["lower"]), bars["upper"] - bars["lower"]
    )
    stoch_d = rolling_mean(stoch_k, smooth, state, "places")
    stoch_slow_d = rolling_mean(stoch_d, smooth, state, "averages")
    return {
        "stoch_k": stoch_k,
        "stoch_d": stoch_d,
        "stoch_slow_d": stoch_slow_d,
        "williams_r": stoch_k - 100,
    }


def _cci(bars: Columns, state: dict, period: int) -> np.ndarray:
    price_windows = trailing_windows(bars["typical_price"], period, state, "prices")
    mean_price = price_windows.mean(axis=1)
    mean_deviation = (
        sum(abs(prices - mean_price) for prices in price_windows.T) / period
    )
    return (bars["typical_price"] - mean_price) / np.where(
        mean_deviation >= TOLERANCE, 0.015 * mean_deviation, np.nan
    )


def _roc(bars: Columns, state: dict, period: int) -> np.ndarray:
    return 100 * (
        _safe_divide(
            bars["close"],
            trailing_windows(bars["close"], period + 1, state, "closes")[:, 0],
        )
        - 1
    )


def _aroon(bars: Columns, state: dict, period: int) -> Columns:
    signed_prices = {"highs": bars["high"], "lows": -bars["low"]}
    peak_ages = (
        rolling_peak_age(prices, period + 1, state, name)
        for name, prices in signed_prices.items()
    )
    up, down = (100 * (period - age) / period for age in peak_ages)
    return {"up": up, "down": down, "oscillator": up - down}


def _hull_inputs(period: int) -> dict[str, Operand]:
    close = Operand("close", {})
    return {
        "half": linear_average(close, period // 2),
        "whole": linear_average(close, period),
    }


def _trend_intensity(bars: Columns, state: dict, period: int) -> np.ndarray:
    deviation = bars["close"] - bars["sma"]
    positive_sum = rolling_sum(np.maximum(deviation, 0), period, state, "upward")
    absolute_sum = rolling_sum(abs(deviation), period, state, "total")
    return (
        100 * positive_sum / np.where(absolute_sum >= TOLERANCE, absolute_sum, np.nan)
    )


def _fisher(bars: Columns, state: dict, period: int) -> Columns:
    mid_price = bars["mid_price"]
    min_price = rolling_extreme(np.minimum, mid_price, period, state, "bottom")
    price_range = (
        rolling_extreme(np.maximum, mid_price, period, state, "top") - min_price
    )
    return fisher_step(
        {
            "place": np.where(
                price_range < TOLERANCE,
                0,
                _safe_divide(mid_price - min_price, price_range) - 0.5,
            )
        },
        state,
    )


def _money_flow(bars: Columns, state: dict, period: int) -> np.ndarray:
    price = bars["typical_price"]
    change = price - lag_values(price, state, "price")
    raw_flow = np.where(np.isnan(change), np.nan, price * np.fmax(bars["volume"], 0))
    positive_flow = rolling_sum(
        raw_flow * (change >= TOLERANCE), period, state, "bought"
    )
    return _safe_divide(
        100 * positive_flow,
        positive_flow
        + rolling_sum(raw_flow * (change <= -TOLERANCE), period, state, "sold"),
    )


def _vwap(bars: Columns, state: dict) -> np.ndarray:
    volume = np.fmax(bars["volume"], 0.0)
    days = bars["ts"].astype("datetime64[D]")
    totals = np.column_stack([bars["typical_price"] * volume, volume])
    if state.get("day") == str(days[0]):
        totals[0] += state["totals"]
    for start, end in pairwise([0, *np.flatnonzero(day_end_mask(days)) + 1]):
        totals[start:end] = totals[start:end].cumsum(axis=0)
    state.update(day=str(days[-1]), totals=totals[-1].tolist())
    return _safe_divide(*totals.T)


def _engulfing(bars: Columns, state: dict, side: int) -> np.ndarray:
    """Return 1 on bars that complete an engulfing pattern, else 0. ``side=-1`` negates prices for the bearish pattern."""
    open_ = side * bars["open"]
    close = side * bars["close"]
    prev_open = lag_values(open_, state, "open")
    prev_close = lag_values(close, state, "close")
    body = close - open_
    prev_body = prev_open - prev_close
    is_engulfing = (open_ - prev_close < TOLERANCE) & (prev_open - close < TOLERANCE)
    return (
        is_engulfing & (prev_body >= TOLERANCE) & (body - prev_body >= TOLERANCE)
    ).astype(float)


def _engulfing_stop(bars: Columns, state: dict, side: int) -> np.ndarray:
    """Return the lowest low (highest high on the short side) of the latest engulfing pattern's two bars."""
    signed_price = side * bars["low" if side > 0 else "high"]
    stop_level = side * np.minimum(
        signed_price, lag_values(signed_price, state, "edge")
    )
    return forward_fill(
        np.where(bars["completed"] > 0, stop_level, np.nan), state, "level"
    )


BUILT_IN_FAMILIES = {
    **{
        price: Family(
            lambda bars, _, price=price: bars[price], lambda: 0, columns=[price]
        )
        for price in PRICES
    },
    "typical_price": Family(
        lambda bars, _: (bars["high"] + bars["low"] + bars["close"]) / 3,
        lambda: 0,
        columns=HIGH_LOW_CLOSE,
    ),
    "mid_price": Family(
        lambda bars, _: (bars["high"] + bars["low"]) / 2,
        lambda: 0,
        columns=["high", "low"],
    ),
    "true_range": Family(true_range, lambda: 1, columns=HIGH_LOW_CLOSE),
    "ema": Family(
        lambda bars, state, span: weighted_mean(
            bars["close"], span_alpha(span), state, "mean"
        ),
        lambda span: memory(span_alpha(span)),
        columns=["close"],
    ),
    "sma": Family(
        lambda bars, state, window: rolling_mean(
            bars["close"], window, state, "closes"
        ),
        lambda window: window - 1,
        columns=["close"],
    ),
    "smma": Family(
        lambda bars, state, period: recursive_mean(
            bars["close"], 1 / period, state, "mean"
        ),
        lambda period: memory(1 / period),
        columns=["close"],
    ),
    "hma": Family(
        lambda bars, state, period: rolling_linear_mean(
            2 * bars["half"] - bars["whole"], isqrt(period), state, "lead"
        ),
        lambda period: isqrt(period) - 1,
        columns=[],
        inputs=_hull_inputs,
    ),
    "rsi": Family(
        lambda bars, state, period: relative_strength(bars["close"], period, state),
        lambda period: ratio_lookback(1 / period),
        columns=["close"],
    ),
    "atr": Family(
        lambda bars, state, period: weighted_mean(
            bars["true_range"], 1 / period, state, "mean"
        ),
        lambda period: memory(1 / period),
        columns=[],
        inputs=lambda period: _TRUE_RANGE,
    ),
    "bollinger": Family(
        bollinger_bands, lambda window, std: window - 1, "band", ["close"]
    ),
    "macd": Family(
        _macd,
        lambda fast, slow, signal: memory(span_alpha(max(fast, slow)))
        + memory(span_alpha(signal)),
        selector="component",
        columns=["close"],
    ),
    "supertrend": Family(
        lambda bars, state, period, multiplier: supertrend_step(
            bars, state, multiplier
        ),
        lambda period, multiplier: UNBOUNDED,
        selector="line",
        columns=HIGH_LOW_CLOSE,
        inputs=lambda period, multiplier: _atr_inputs(period),
    ),
    "half_trend": Family(half_trend_step, lambda: UNBOUNDED, "line", HIGH_LOW_CLOSE),
    "parabolic_sar": Family(
        parabolic_sar_step,
        lambda increment, maximum: UNBOUNDED,
        "line",
        ["high", "low"],
    ),
    "qqe": Family(
        lambda bars, state, **params: qqe_step(bars["rsi"], state, **params),
        lambda period, smooth, factor: UNBOUNDED,
        selector="line",
        columns=[],
        inputs=_rsi_inputs,
    ),
    "adx": Family(
        adx_step, adx_lookback, "line", ["high", "low"], lambda period: _TRUE_RANGE
    ),
    "donchian": Family(_donchian, lambda period: period - 1, "line", ["high", "low"]),
    "keltner": Family(
        _keltner,
        lambda period, width: 0,
        selector="line",
        columns=[],
        inputs=lambda period, width: {
            "ema": Operand("ema", {"span": period}),
            **_atr_inputs(period),
        },
    ),
    "ichimoku": Family(
        _ichimoku,
        lambda short, medium, long: medium,
        selector="line",
        columns=[],
        inputs=lambda **periods: {
            name: _donchian_operand(period, "mid") for name, period in periods.items()
        },
    ),
    "stochastic": Family(
        _stochastic,
        lambda period, smooth: 2 * smooth,
        selector="line",
        columns=["close"],
        inputs=lambda period, smooth: {
            line: _donchian_operand(period, line) for line in ("upper", "lower")
        },
    ),
    "stochastic_rsi": Family(
        lambda bars, state, **params: stochastic_rsi_step(bars["rsi"], state, **params),
        lambda period, smooth: period + 2 * smooth,
        selector="line",
        columns=[],
        inputs=_rsi_inputs,
    ),
    "cci": Family(
        _cci,
        lambda period: period - 1,
        columns=[],
        inputs=lambda period: _TYPICAL_PRICE,
    ),
    "roc": Family(_roc, lambda period: period, columns=["close"]),
    "aroon": Family(_aroon, lambda period: period, "line", ["high", "low"]),
    "trend_intensity": Family(
        _trend_intensity,
        lambda period: period - 1,
        columns=["close"],
        inputs=lambda period: {"sma": Operand("sma", {"window": period})},
    ),
    "fisher": Family(
        _fisher,
        fisher_lookback,
        "line",
        [],
        lambda period: {"mid_price": Operand("mid_price", {})},
    ),
    "money_flow": Family(
        _money_flow,
        lambda period: period,
        columns=["volume"],
        inputs=lambda period: _TYPICAL_PRICE,
    ),
    # Series are only split at day boundaries, so any positive lookback covers the whole day.
    "vwap": Family(
        _vwap, lambda: 1, columns=["ts", "volume"], inputs=lambda: _TYPICAL_PRICE
    ),
    "engulfing": Family(_engulfing, lambda side: 1, columns=["open", "close"]),
    "engulfing_stop": Family(
        _engulfing_stop,
        lambda side: UNBOUNDED,
        columns=["high", "low"],
        inputs=lambda side: {"completed": Operand("engulfing", {"side": side})},
    ),
    **CANDLE_FAMILIES,
    **SESSION_FAMILIES,
    **COMPOSED_FAMILIES,
    **TIMEFRAME_FAMILIES,
}
