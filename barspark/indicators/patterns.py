"""Candlestick pattern detection for OHLC bars and Heikin Ashi candles."""

import numpy as np
from pyspark.sql import DataFrame

from barspark.functions.columns import explode_matching_labels, named_columns
from barspark.functions.compare import approx_equal, above, at_least, at_most, below
from barspark.functions.recurrences import memory, lag_values, recursive_mean
from barspark.operators.breach import find_first_breach
from barspark.operators.kernels import Columns, Kernel, double_outputs
from barspark.operators.timeline import Timeline
from barspark.schemas import BAR_KEY, PRICES, SERIES_KEY


def _all(*conditions: str) -> str:
    return " AND ".join(conditions)


_SHAPES = {
    "hammer": _all(at_least("lower", "2 * body"), "no_upper"),
    "inverted_hammer": _all(at_least("upper", "2 * body"), "no_lower"),
    "marubozu": at_least("body", "0.9 * span"),
    "spinning_top": _all(
        at_most("body", "0.3 * span"), at_least("least(upper, lower)", "body")
    ),
}
ONE_BAR_PATTERNS = {
    "doji": "doji",
    "dragon_fly_doji": "doji AND no_upper",
    "grave_stone_doji": "doji AND no_lower",
    "long_legged_doji": _all("doji", at_least("least(upper, lower)", "0.3 * span")),
    **{
        f"bullish_{name}": _all("NOT doji", "rises", shape)
        for name, shape in _SHAPES.items()
    },
    **{
        f"bearish_{name}": _all("NOT doji", "NOT rises", shape)
        for name, shape in _SHAPES.items()
    },
}
_CANDLE_MEASUREMENTS = {
    "span": "high - low",
    "body": "abs(close - open)",
    "upper": "high - greatest(open, close)",
    "lower": "least(open, close) - low",
    "rises": above("close", "open"),
    "doji": at_most("body", "0.1 * span"),
    "no_upper": at_most("upper", "0.1 * span"),
    "no_lower": at_most("lower", "0.1 * span"),
}
_HAS_RANGE = above("high", "low")


def single_candle_patterns(bars: DataFrame) -> DataFrame:
    """Return one row per bar and matching single-bar pattern, based on body and wick sizes relative to the range."""
    candles = bars.where(_HAS_RANGE).select(
        *BAR_KEY, *named_columns(**_CANDLE_MEASUREMENTS)
    )
    return candles.selectExpr(
        *BAR_KEY, explode_matching_labels(ONE_BAR_PATTERNS, "pattern")
    )


def _reversal_patterns(sign: str, names: tuple[str, str, str, str]) -> dict[str, str]:
    """Build four reversal conditions over candles a, b and c (latest); a minus ``sign`` gives the bearish variants."""

    def gt(left: str, right: str) -> str:
        return above(sign + left, sign + right)

    def le(left: str, right: str) -> str:
        return f"NOT {gt(left, right)}"

    rises = {candle: gt(f"{candle}_close", f"{candle}_open") for candle in "abc"}
    falls = {candle: gt(f"{candle}_open", f"{candle}_close") for candle in "abc"}
    engulfing = _all(
        falls["b"],
        rises["c"],
        le("c_open", "b_close"),
        le("b_open", "c_close"),
        above("c_body", "b_body"),
    )
    piercing = _all(
        falls["b"],
        gt("b_close", "c_open"),
        gt("c_close", "b_mid"),
        gt("b_open", "c_close"),
    )
    star = _all(
        falls["a"],
        at_least("a_body", "0.5 * a_span"),
        at_most("b_body", "0.3 * a_body"),
        le("b_mid", "a_close"),
        rises["c"],
        gt("c_close", "a_mid"),
    )
    trend_conditions = [
        gt(f"{b}_{price}", f"{a}_{price}")
        for a, b in ("ab", "bc")
        for price in ("open", "close")
    ]
    return dict(
        zip(
            names, (engulfing, piercing, star, _all(*rises.values(), *trend_conditions))
        )
    )


MULTI_BAR_PATTERNS = {
    **_reversal_patterns(
        "",
        ("bullish_engulfing", "piercing_line", "morning_star", "three_white_soldiers"),
    ),
    **_reversal_patterns(
        "-",
        ("bearish_engulfing", "dark_cloud_cover", "evening_star", "three_black_crows"),
    ),
}


def _with_lagged_candles(timeline: Timeline) -> Timeline:
    offsets = {"a": 2, "b": 1, "c": 0}
    timeline = timeline.add(
        a_span=timeline.lag("high - low", 2),
        **{
            f"{candle}_open": timeline.lag("open", offset)
            for candle, offset in offsets.items()
        },
        **{
            f"{candle}_close": timeline.lag("close", offset)
            for candle, offset in offsets.items()
        },
    )
    return timeline.add(
        **{
            f"{candle}_body": f"abs({candle}_close - {candle}_open)"
            for candle in offsets
        },
        **{
            f"{candle}_mid": f"({candle}_open + {candle}_close) / 2"
            for candle in offsets
        },
    )


def multi_candle_patterns(bars: DataFrame) -> DataFrame:
    """Return one row per bar and two-bar or three-bar pattern ending on that bar."""
    return _with_lagged_candles(Timeline.of(bars, lookback=2)).select(
        explode_matching_labels(MULTI_BAR_PATTERNS, "pattern")
    )


_THREE_BAR_PATTERNS = (
    "morning_star",
    "evening_star",
    "three_white_soldiers",
    "three_black_crows",
)
_OTHER_BEARISH_PATTERNS = (
    "grave_stone_doji",
    "evening_star",
    "dark_cloud_cover",
    "three_black_crows",
)


def pattern_outcomes(bars: DataFrame) -> DataFrame:
    """Simulate a trade per pattern from the next bar's open until a close breaches the pattern low (high if bearish).

    Trades that are never stopped out end at the series' last bar. ``pnl`` is the final profit and
    ``best_pnl`` is the profit at the most favorable close. Overlapping patterns are evaluated independently.
    """
    conditions = {
        **{name: _all(_HAS_RANGE, cond) for name, cond in ONE_BAR_PATTERNS.items()},
        **MULTI_BAR_PATTERNS,
    }
    label_exprs = ", ".join(
        f"IF({cond}, '{name}', NULL)" for name, cond in conditions.items()
    )
    timeline = _with_lagged_candles(
        Timeline.of(bars, lookback=3).add(**_CANDLE_MEASUREMENTS)
    )
    timeline = timeline.add(shown=f"nullif(concat_ws(',', {label_exprs}), '')")
    entries = timeline.select(
        "open",
        patterns=timeline.lag("shown"),
        formed_at=timeline.lag("ts"),
        **{
            f"{price}s": f"array({', '.join(timeline.lag(price, n) for n in (1, 2, 3))})"
            for price in ("low", "high")
        },
    )
    length = f"1 + int(pattern IN {tuple(MULTI_BAR_PATTERNS)}) + int(pattern IN {_THREE_BAR_PATTERNS})"
    trades = entries.selectExpr(
        "*", "explode(split(patterns, ',')) AS pattern"
    ).selectExpr(
        *BAR_KEY,
        f"IF(startswith(pattern, 'bearish_') OR pattern IN {_OTHER_BEARISH_PATTERNS}, -1, 1) AS side",
        f"IF(side > 0, array_min(slice(lows, 1, {length})), array_max(slice(highs, 1, {length}))) AS level",
        "struct(formed_at, pattern, open) AS trade",
    )
    return find_first_breach(bars, trades).selectExpr(
        *SERIES_KEY,
        "trade.formed_at AS ts",
        "trade.pattern",
        "IF(side > 0, 'long', 'short') AS side",
        "level AS stop_price",
        "ts AS entry_time",
        "trade.open AS entry_price",
        "end_time",
        "breached AS stopped",
        "bars AS bars_held",
        "side * (end_close - trade.open) AS pnl",
        "side * (best_close - trade.open) AS best_pnl",
    )


# Classification labels for Heikin Ashi candles.
SENTIMENT_LABELS = [
    template.format(direction)
    for direction in ("bullish", "bearish")
    for template in ("very_{}", "{}_indecision", "{}")
]


def heikin_ashi_step(bars: Columns, state: dict) -> Columns:
    """Return each bar's Heikin Ashi candle as ``ha_*`` and the previous candle as ``last_*``."""
    closes = sum(bars[price] for price in PRICES) / 4
    prev_closes = lag_values(closes, state, "pull")
    if np.isnan(prev_closes[0]):
        prev_closes[0] = (bars["open"][0] + bars["close"][0]) / 2
    opens = recursive_mean(prev_closes, 0.5, state, "mean")
    candle = {
        "open": opens,
        "high": np.maximum.reduce([bars["high"], opens, closes]),
        "low": np.minimum.reduce([bars["low"], opens, closes]),
        "close": closes,
    }
    return {
        **{f"ha_{price}": values for price, values in candle.items()},
        **{
            f"last_{price}": lag_values(values, state, price)
            for price, values in candle.items()
        },
    }


def _heikin_ashi_pattern(prefix: str) -> str:
    open_col, high_col, low_col, close_col = (f"{prefix}_{price}" for price in PRICES)
    is_indecision = at_most(
        f"abs({close_col} - {open_col})", f"0.3 * ({high_col} - {low_col})"
    )

    def build_label_expr(direction: str, wick_col: str) -> str:
        return f"""CASE WHEN {approx_equal(wick_col, open_col)} THEN 'very_{direction}'
                        WHEN {is_indecision} THEN '{direction}_indecision' ELSE '{direction}' END"""

    return f"""CASE WHEN {above(close_col, open_col)} THEN {build_label_expr("bullish", low_col)}
                    WHEN {below(close_col, open_col)} THEN {build_label_expr("bearish", high_col)} END"""


def heikin_ashi(bars: DataFrame) -> DataFrame:
    """Compute Heikin Ashi candles, which smooth price noise, and classify each by direction and strength."""
    candle_cols, prev_candle_cols = (
        [f"{prefix}_{price}" for price in PRICES] for prefix in ("ha", "last")
    )
    timeline = Timeline.of(bars, lookback=memory(0.5) + 2)
    return timeline.apply(
        Kernel(
            heikin_ashi_step, PRICES, double_outputs(*candle_cols, *prev_candle_cols)
        )
    ).select(
        *candle_cols,
        pattern=_heikin_ashi_pattern("ha"),
        previous_indecision=f"coalesce(endswith({_heikin_ashi_pattern('last')}, 'indecision'), false)",
    )
