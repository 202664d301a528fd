"""Candlestick patterns and Heikin Ashi candles as operands. A pattern is 1 on the bars that complete it, else 0."""

import numpy as np

from barspark.functions.compare import TOLERANCE
from barspark.functions.recurrences import memory, trailing_windows
from barspark.indicators.graph import Family
from barspark.indicators.patterns import heikin_ashi_step
from barspark.operators.kernels import Columns
from barspark.schemas import PRICES


def _above(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left - right >= TOLERANCE


def _at_most(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left - right < TOLERANCE


def _flags_to_floats(flags: Columns) -> Columns:
    return {name: mask.astype(float) for name, mask in flags.items()}


def _one_bar_patterns(bars: Columns, _: dict) -> Columns:
    open_, high, low, close = (bars[price] for price in PRICES)
    bar_range = high - low
    body = abs(close - open_)
    is_bullish = _above(close, open_)
    upper_wick = high - np.maximum(open_, close)
    lower_wick = np.minimum(open_, close) - low
    is_doji, no_upper_wick, no_lower_wick = (
        _at_most(size, 0.1 * bar_range) for size in (body, upper_wick, lower_wick)
    )
    shape_masks = {
        "hammer": _at_most(2 * body, lower_wick) & no_upper_wick,
        "inverted_hammer": _at_most(2 * body, upper_wick) & no_lower_wick,
        "marubozu": _at_most(0.9 * bar_range, body),
        "spinning_top": _at_most(body, 0.3 * bar_range)
        & _at_most(body, np.minimum(upper_wick, lower_wick)),
    }
    patterns = {
        "doji": is_doji,
        "dragon_fly_doji": is_doji & no_upper_wick,
        "grave_stone_doji": is_doji & no_lower_wick,
        "long_legged_doji": is_doji
        & _at_most(0.3 * bar_range, np.minimum(upper_wick, lower_wick)),
        **{
            f"bullish_{name}": mask & ~is_doji & is_bullish
            for name, mask in shape_masks.items()
        },
        **{
            f"bearish_{name}": mask & ~is_doji & ~is_bullish
            for name, mask in shape_masks.items()
        },
    }
    return _flags_to_floats(
        {name: mask & _above(high, low) for name, mask in patterns.items()}
    )


def _reversal_patterns(bars: Columns, state: dict, side: int) -> Columns:
    """Detect reversals over candles 0, 1 and 2 (the latest). ``side=-1`` negates prices for the bearish patterns."""
    open_, close = (
        trailing_windows(side * bars[price], 3, state, price).T
        for price in ("open", "close")
    )
    bar_range = trailing_windows(bars["high"] - bars["low"], 3, state, "span").T
    body = abs(close - open_)
    midpoint = (open_ + close) / 2
    is_bullish = _above(close, open_)
    is_bearish = _above(open_, close)
    is_long_bearish = is_bearish[0] & _at_most(0.5 * bar_range[0], body[0])
    is_star = _at_most(body[1], 0.3 * body[0]) & _at_most(midpoint[1], close[0])
    closes_in_upper_half = _above(close[2], midpoint[1]) & _above(open_[1], close[2])
    is_rising = _above(open_[1:], open_[:-1]) & _above(close[1:], close[:-1])
    patterns = {
        "piercing": is_bearish[1] & _above(close[1], open_[2]) & closes_in_upper_half,
        "star": is_long_bearish
        & is_star
        & is_bullish[2]
        & _above(close[2], midpoint[0]),
        "march": is_bullish.all(axis=0) & is_rising.all(axis=0),
    }
    return _flags_to_floats(patterns)


def _sentiment_flags(candles: Columns, prefix: str) -> Columns:
    open_, high, low, close = (candles[f"{prefix}_{price}"] for price in PRICES)
    has_small_body = _at_most(abs(close - open_), 0.3 * (high - low))
    flags = {}
    for sentiment, matches_direction, wick_price in (
        ("bullish", _above(close, open_), low),
        ("bearish", _above(open_, close), high),
    ):
        has_wick = abs(wick_price - open_) >= TOLERANCE
        flags[f"very_{sentiment}"] = matches_direction & ~has_wick
        flags[f"{sentiment}_indecision"] = matches_direction & has_wick & has_small_body
        flags[sentiment] = matches_direction & has_wick & ~has_small_body
    return flags


def _heikin_ashi(bars: Columns, state: dict) -> Columns:
    candles = heikin_ashi_step(bars, state)
    prev_flags = _sentiment_flags(candles, "last")
    prev_indecision = (
        prev_flags["bullish_indecision"] | prev_flags["bearish_indecision"]
    )
    flags = _flags_to_floats(
        {**_sentiment_flags(candles, "ha"), "previous_indecision": prev_indecision}
    )
    return {**{price: candles[f"ha_{price}"] for price in PRICES}, **flags}


CANDLE_FAMILIES = {
    "one_bar_pattern": Family(_one_bar_patterns, lambda: 0, "line"),
    "reversal": Family(_reversal_patterns, lambda side: 2, "line"),
    "heikin_ashi": Family(_heikin_ashi, lambda: memory(0.5) + 2, "line"),
}
