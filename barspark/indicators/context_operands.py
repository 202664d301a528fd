"""Operands that need data not stored in the monthly files: contract open interest and webhook alerts.

They are not precomputed. ``template_trading.strategy_trades_from_bars`` computes them in the rule evaluation pass.
"""

from barspark.indicators.composition import (
    average,
    bars_since,
    change,
    column,
    earlier,
    exceeds,
    product,
    value_when,
    vwap_since,
)
from barspark.indicators.graph import Operand

_CLOSE = Operand("close", {})
_OPEN_INTEREST = column("open_interest")
_ALERT = column("external_signal")


def _is_rising(operand: Operand) -> Operand:
    return exceeds(operand, earlier(operand))


def _is_falling(operand: Operand) -> Operand:
    return exceeds(earlier(operand), operand)


# For futures and options bars. Buildup flags are 1 on a match, else 0.
OPEN_INTEREST_OPERANDS = {
    "price_change": change(_CLOSE),
    "oi_change": change(_OPEN_INTEREST),
    "volume_sma": average(column("volume"), 20),
    "long_buildup": product(_is_rising(_CLOSE), _is_rising(_OPEN_INTEREST)),
    "short_buildup": product(_is_falling(_CLOSE), _is_rising(_OPEN_INTEREST)),
    "long_unwinding": product(_is_falling(_CLOSE), _is_falling(_OPEN_INTEREST)),
    "short_covering": product(_is_rising(_CLOSE), _is_falling(_OPEN_INTEREST)),
}

# For bars from ``webhooks.with_alert_flags``. Each refers to the latest entry signal, and is missing before the first.
ALERT_OPERANDS = {
    **{
        f"signal_candle_{price}": value_when(earlier(Operand(price, {})), _ALERT)
        for price in ("high", "low")
    },
    "bars_since_signal": bars_since(_ALERT),
    "avwap": vwap_since(_ALERT),
}
