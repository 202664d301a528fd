"""Catalog indicators as operands with standard parameters, ready to be registered.

Each operand returns the same values as the corresponding indicator query. Pattern flags are 1 on a match, else 0.
"""

from barspark.indicators.composition import (
    average,
    earlier,
    linear_average,
    plus,
    ratio,
    value_when,
)
from barspark.indicators.graph import Operand
from barspark.indicators.patterns import SENTIMENT_LABELS, ONE_BAR_PATTERNS
from barspark.indicators.session_families import today, previous_session_value
from barspark.schemas import PRICES

_CLOSE = Operand("close", {})
_MID_PRICE = Operand("mid_price", {})
_RSI = Operand("rsi", {"period": 14})
_ATR = Operand("atr", {"period": 14})
_HALF_TREND = Operand("half_trend", {"line": "level"})


def _lines(
    family: str, lines: str, prefix: str = "", **params: object
) -> dict[str, Operand]:
    return {
        prefix + line: Operand(family, {**params, "line": line})
        for line in lines.split()
    }


def _reversal_operands(
    line: str, length: int, bullish_name: str, bearish_name: str
) -> dict[str, Operand]:
    """Return bullish and bearish operands for a ``length``-bar pattern, each with its latest invalidation level."""
    bullish, bearish = (
        Operand("reversal", {"side": side, "line": line}) for side in (1, -1)
    )
    channel = _lines("donchian", "upper lower", period=length)
    return {
        bullish_name: bullish,
        bearish_name: bearish,
        f"{bullish_name}_low": value_when(channel["lower"], bullish),
        f"{bearish_name}_high": value_when(channel["upper"], bearish),
    }


_TREND_OPERANDS = {
    **_lines("supertrend", "supertrend", period=10, multiplier=3),
    **_lines("supertrend", "direction", "supertrend_", period=10, multiplier=3),
    **_lines("half_trend", "level direction", "half_trend_"),
    **_lines("parabolic_sar", "sar", increment=0.02, maximum=0.2),
    **_lines("adx", "adx di_plus di_minus", period=14),
    **_lines("aroon", "up down oscillator", "aroon_", period=14),
    **_lines(
        "ichimoku",
        "tenkan kijun senkou_span_a senkou_span_b",
        short=9,
        medium=26,
        long=52,
    ),
    "wma_20": linear_average(_CLOSE, 20),
    "hma_20": Operand("hma", {"period": 20}),
    "smma_20": Operand("smma", {"period": 20}),
    "wilder_14": Operand("smma", {"period": 14}),
    "tii": Operand("trend_intensity", {"period": 30}),
    "typical_price": Operand("typical_price", {}),
    "price_ratio": ratio(_CLOSE, Operand("sma", {"window": 20})),
}

_CHANNEL_OPERANDS = {
    **_lines("donchian", "upper mid lower", "donchian_", period=20),
    **_lines("keltner", "upper mid lower", "keltner_", period=20, width=2),
    **{
        f"mrc_{band}": Operand("bollinger", {"window": 20, "std": 2, "band": band})
        for band in ("upper", "lower")
    },
    **{
        f"range_{name}": earlier(Operand("donchian", {"period": 20, "line": line}))
        for name, line in (("high", "upper"), ("mid", "mid"), ("low", "lower"))
    },
    "half_trend_upper": plus(_HALF_TREND, _ATR),
    "half_trend_lower": plus(_HALF_TREND, _ATR, times=-1),
    "moving_avg_atr": average(_ATR, 14),
}

_MOMENTUM_OPERANDS = {
    **_lines("qqe", "qqe qqe_signal", period=14, smooth=5, factor=4.236),
    **_lines(
        "stochastic", "stoch_k stoch_d stoch_slow_d williams_r", period=14, smooth=3
    ),
    **_lines(
        "stochastic_rsi", "stoch_rsi stoch_rsi_k stoch_rsi_d", period=14, smooth=3
    ),
    **_lines("fisher", "fisher fisher_signal", period=10),
    "macd_histogram": Operand(
        "macd", {"fast": 12, "slow": 26, "signal": 9, "component": "histogram"}
    ),
    "cci": Operand("cci", {"period": 20}),
    "roc_12": Operand("roc", {"period": 12}),
    "mfi": Operand("money_flow", {"period": 14}),
    "coppock_curve": linear_average(
        plus(Operand("roc", {"period": 14}), Operand("roc", {"period": 11})), 10
    ),
    "awesome_oscillator": plus(
        average(_MID_PRICE, 5), average(_MID_PRICE, 34), times=-1
    ),
    "moving_avg_rsi": average(_RSI, 14),
    "previous_rsi": earlier(_RSI),
}

_SESSION_OPERANDS = {
    "vwap": Operand("vwap", {}),
    **_lines("today", "open high low", "today_"),
    **{
        f"yesterday_{price}": previous_session_value(today(price))
        for price in ("high", "low", "close")
    },
    **_lines("pivots", "pivot_point r1 r2 r3 s1 s2 s3 cpr_tc cpr_bc cpr_width"),
    **_lines("opening_range", "high low mid", "orb_", minutes=15),
    **_lines("clock_candle", "high low", "at_0930_", clock="0930"),
}

_CANDLE_OPERANDS = {
    **{f"previous_{price}": earlier(Operand(price, {})) for price in ("high", "low")},
    "nth_close": earlier(_CLOSE, 2),
    **_lines("one_bar_pattern", " ".join(ONE_BAR_PATTERNS)),
    "bullish_engulfing": Operand("engulfing", {"side": 1}),
    "bearish_engulfing": Operand("engulfing", {"side": -1}),
    "bullish_engulfing_low": Operand("engulfing_stop", {"side": 1}),
    "bearish_engulfing_high": Operand("engulfing_stop", {"side": -1}),
    **_reversal_operands("piercing", 2, "piercing_line", "dark_cloud_cover"),
    **_reversal_operands("star", 3, "morning_star", "evening_star"),
    **_reversal_operands("march", 3, "three_white_soldiers", "three_black_crows"),
    **_lines("heikin_ashi", " ".join([*PRICES, *SENTIMENT_LABELS]), "ha_"),
    **_lines("heikin_ashi", "previous_indecision"),
}

CATALOG_OPERANDS: dict[str, Operand] = (
    _TREND_OPERANDS
    | _CHANNEL_OPERANDS
    | _MOMENTUM_OPERANDS
    | _SESSION_OPERANDS
    | _CANDLE_OPERANDS
)
