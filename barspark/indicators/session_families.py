"""Operand families for session levels: current and previous session OHLC, pivots and the opening range.

To avoid lookahead bias, each bar uses only levels that were known at its close.
"""

import numpy as np

from barspark.functions.recurrences import forward_fill, lag_values
from barspark.indicators.composition import earlier, value_when
from barspark.indicators.graph import Family, Operand
from barspark.indicators.sessions import SESSION_OPEN
from barspark.indicators.standard import HIGH_LOW_CLOSE
from barspark.operators.kernels import Columns


def today(output_name: str) -> Operand:
    """Return an operand for a running session OHLC price, or ``starts``, which is 1 on the session's first bar."""
    return Operand("today", {"line": output_name})


def previous_session_value(operand: Operand) -> Operand:
    """Return an operand for the previous session's final value, forward-filled from earlier sessions if missing."""
    return value_when(earlier(operand), today("starts"))


def _days(bars: Columns) -> np.ndarray:
    return bars["ts"].astype("datetime64[D]").astype(float)


def _minutes_since_midnight(bars: Columns) -> np.ndarray:
    return (bars["ts"] - bars["ts"].astype("datetime64[D]")) / np.timedelta64(1, "m")


def _session_running_max(
    days: np.ndarray, values: np.ndarray, state: dict, state_key: str
) -> np.ndarray:
    # NumPy orders complex numbers by real part first, so storing the day there resets the running maximum daily.
    prev_day, prev_max = state.get(state_key, (days[0], np.nan))
    day_value_pairs = np.append(prev_day, days).astype(complex)
    day_value_pairs.imag = np.fmax(np.append(prev_max, values), -np.inf)
    running_max = np.maximum.accumulate(day_value_pairs).imag[1:]
    running_max = np.where(running_max > -np.inf, running_max, np.nan)
    state[state_key] = [days[-1], running_max[-1]]
    return running_max


def _session_range(bars: Columns, state: dict, mask: np.ndarray | bool) -> Columns:
    """Return the running session high and low over the bars selected by ``mask``."""
    days = _days(bars)
    return {
        price: sign
        * _session_running_max(
            days, np.where(mask, sign * bars[price], np.nan), state, price
        )
        for price, sign in (("high", 1), ("low", -1))
    }


def _session_ohlc(bars: Columns, state: dict) -> Columns:
    days = _days(bars)
    is_start = days != lag_values(days, state, "day")
    opens = forward_fill(np.where(is_start, bars["open"], np.nan), state, "open")
    return {
        "starts": is_start.astype(float),
        "open": opens,
        **_session_range(bars, state, True),
        "close": bars["close"],
    }


def _opening_range(bars: Columns, state: dict, minutes: int) -> Columns:
    """Return the range of bars starting in the session's first ``minutes``; NaN until that period ends."""
    elapsed = _minutes_since_midnight(bars) - SESSION_OPEN
    high, low = _session_range(
        bars, state, (elapsed >= 0) & (elapsed < minutes)
    ).values()
    levels = {"high": high, "low": low, "mid": (high + low) / 2}
    return {
        name: np.where(elapsed >= minutes, level, np.nan)
        for name, level in levels.items()
    }


def _candle_at_time(bars: Columns, state: dict, clock: str) -> Columns:
    """Return the high and low of the bar at ``clock`` (``hhmm``), forward-filled within the session."""
    return _session_range(
        bars,
        state,
        _minutes_since_midnight(bars) == int(clock[:2]) * 60 + int(clock[2:]),
    )


def _pivots(bars: Columns, _: dict) -> Columns:
    high, low, close = (bars[f"last_{price}"] for price in HIGH_LOW_CLOSE)
    pivot = (high + low + close) / 3
    midpoint = (high + low) / 2
    top, bottom = (
        ufunc(midpoint, 2 * pivot - midpoint) for ufunc in (np.maximum, np.minimum)
    )
    resistances = {
        "r1": 2 * pivot - low,
        "r2": pivot + (high - low),
        "r3": high + 2 * (pivot - low),
    }
    supports = {
        "s1": 2 * pivot - high,
        "s2": pivot - (high - low),
        "s3": low - 2 * (high - pivot),
    }
    return {
        "pivot_point": pivot,
        **resistances,
        **supports,
        "cpr_tc": top,
        "cpr_bc": bottom,
        "cpr_width": top - bottom,
    }


# Series are split only at day boundaries, so any positive lookback covers the whole day.
SESSION_FAMILIES = {
    "today": Family(_session_ohlc, lambda: 1, "line", ["ts", "open", *HIGH_LOW_CLOSE]),
    "opening_range": Family(
        _opening_range, lambda minutes: 1, "line", ["ts", "high", "low"]
    ),
    "clock_candle": Family(
        _candle_at_time, lambda clock: 1, "line", ["ts", "high", "low"]
    ),
    "pivots": Family(
        _pivots,
        lambda: 0,
        selector="line",
        columns=[],
        inputs=lambda: {
            f"last_{price}": previous_session_value(today(price))
            for price in HIGH_LOW_CLOSE
        },
    ),
}
