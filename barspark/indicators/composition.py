"""Compose operands from other operands, to any depth: ``average(earlier(resolve("rsi_14")), 5)``.

The inner operand is a plain parameter of the outer one, so a composed operand is registered and stored
like any other, and the dependency graph deduplicates shared inputs. Missing inputs propagate to the output.
"""

from collections.abc import Callable
from functools import partial

import numpy as np

from barspark.functions.compare import TOLERANCE
from barspark.functions.recurrences import (
    forward_fill,
    cumsum_with_resets,
    trailing_windows,
)
from barspark.functions.windows import (
    rolling_deviation,
    rolling_extreme,
    rolling_linear_mean,
    rolling_mean,
)
from barspark.indicators.graph import Family, Operand
from barspark.operators.kernels import Columns
from barspark.operators.timeline import UNBOUNDED


def column(name: str) -> Operand:
    """Reference a numeric column of the bars, such as open interest or a joined flag."""
    return Operand("column", {"name": name})


def constant(value: float) -> Operand:
    """Return an operand with the same value on every bar."""
    return Operand("constant", {"value": value})


def earlier(of: Operand, bars_back: int = 1) -> Operand:
    """Lag an operand by ``bars_back`` bars."""
    return Operand("earlier", {"of": of._asdict(), "bars_back": bars_back})


def average(of: Operand, window: int) -> Operand:
    """Return the simple moving average over ``window`` bars."""
    return Operand("average", {"of": of._asdict(), "window": window})


def linear_average(of: Operand, window: int) -> Operand:
    """Return the linearly weighted moving average, with weights from 1 (oldest) to ``window`` (latest)."""
    return Operand("linear_average", {"of": of._asdict(), "window": window})


def highest(of: Operand, window: int) -> Operand:
    """Return the rolling maximum over ``window`` bars; for a flag, whether it was set on any of them."""
    return Operand("highest", {"of": of._asdict(), "window": window})


def lowest(of: Operand, window: int) -> Operand:
    """Return the rolling minimum over ``window`` bars; for a flag, whether it was set on all of them."""
    return Operand("lowest", {"of": of._asdict(), "window": window})


def deviation(of: Operand, window: int) -> Operand:
    """Return the rolling sample standard deviation over ``window`` bars."""
    return Operand("deviation", {"of": of._asdict(), "window": window})


def plus(of: Operand, other: Operand, times: float = 1) -> Operand:
    """Return ``of + times * other``, such as a band around a line or, with ``times=-1``, a difference."""
    return Operand(
        "plus", {"of": of._asdict(), "other": other._asdict(), "times": times}
    )


def ratio(of: Operand, to: Operand) -> Operand:
    """Return ``of / to``, or a missing value where the denominator is within tolerance of zero."""
    return Operand("ratio", {"of": of._asdict(), "to": to._asdict()})


def product(of: Operand, other: Operand) -> Operand:
    """Return ``of * other``; for two flags, their logical AND."""
    return Operand("product", {"of": of._asdict(), "other": other._asdict()})


def exceeds(of: Operand, other: Operand) -> Operand:
    """Return a flag that is 1 where ``of > other``, else 0, using the same tolerance as rule comparisons."""
    return Operand("exceeds", {"of": of._asdict(), "other": other._asdict()})


def change(of: Operand, bars_back: int = 1) -> Operand:
    """Return the current value minus the value ``bars_back`` bars ago."""
    return plus(of, earlier(of, bars_back), times=-1)


def value_when(of: Operand, when: Operand) -> Operand:
    """Forward-fill the latest non-missing value from a bar where ``when`` was positive, such as a pattern's low."""
    return Operand("value_when", {"of": of._asdict(), "when": when._asdict()})


def sum_since(of: Operand, when: Operand) -> Operand:
    """Return a cumulative sum that restarts on each bar where ``when`` is positive; missing before the first."""
    return Operand("sum_since", {"of": of._asdict(), "when": when._asdict()})


def bars_since(when: Operand) -> Operand:
    """Return the number of bars since ``when`` was last positive, or 0 if it is positive on the current bar."""
    return plus(sum_since(constant(1), when), constant(1), times=-1)


def vwap_since(when: Operand) -> Operand:
    """Return the volume-weighted average price, anchored at the latest bar where ``when`` was positive."""
    volume = column("volume")
    clipped_volume = product(volume, exceeds(volume, constant(0)))
    return ratio(
        sum_since(product(Operand("typical_price", {}), clipped_volume), when),
        sum_since(clipped_volume, when),
    )


def _extreme(pick: np.ufunc, state: dict, of: np.ndarray, window: int) -> np.ndarray:
    return rolling_extreme(pick, of, window, state, "last")


def _exceeds(_: dict, of: np.ndarray, other: np.ndarray) -> np.ndarray:
    diff = of - other
    return np.where(np.isnan(diff), np.nan, diff >= TOLERANCE)


def _build_composed_family(
    operand_params: str, step: Callable[..., np.ndarray], lookback: Callable[..., float]
) -> Family:
    """Build a family with the input operands named in ``operand_params``. ``step`` takes the state, then their values."""
    input_names = operand_params.split()

    def get_scalar_params(params: dict) -> dict:
        return {
            name: value for name, value in params.items() if name not in input_names
        }

    def run_step(bars: Columns, state: dict, **params: object) -> np.ndarray:
        return step(
            state,
            *(np.ma.filled(bars[name], np.nan) for name in input_names),
            **get_scalar_params(params)
        )

    return Family(
        run_step,
        lambda **params: lookback(**get_scalar_params(params)),
        columns=[],
        inputs=lambda **params: {name: Operand(**params[name]) for name in input_names},
    )


COMPOSED_FAMILIES = {
    "column": Family(
        lambda bars, _, name: bars[name].astype(float),
        lambda name: 0,
        columns=lambda name: [name],
    ),
    "constant": Family(
        lambda bars, _, value: np.full(len(bars["ts"]), float(value)),
        lambda value: 0,
        columns=["ts"],
    ),
    "earlier": _build_composed_family(
        "of",
        lambda state, of, bars_back: trailing_windows(of, bars_back + 1, state, "last")[
            :, 0
        ],
        lambda bars_back: bars_back,
    ),
    "average": _build_composed_family(
        "of",
        lambda state, of, window: rolling_mean(of, window, state, "last"),
        lambda window: window - 1,
    ),
    "linear_average": _build_composed_family(
        "of",
        lambda state, of, window: rolling_linear_mean(of, window, state, "last"),
        lambda window: window - 1,
    ),
    "highest": _build_composed_family(
        "of", partial(_extreme, np.maximum), lambda window: window - 1
    ),
    "lowest": _build_composed_family(
        "of", partial(_extreme, np.minimum), lambda window: window - 1
    ),
    "deviation": _build_composed_family(
        "of",
        lambda state, of, window: rolling_deviation(of, window, state, "last"),
        lambda window: window - 1,
    ),
    "product": _build_composed_family(
        "of other", lambda _, of, other: of * other, lambda: 0
    ),
    "exceeds": _build_composed_family("of other", _exceeds, lambda: 0),
    "plus": _build_composed_family(
        "of other", lambda _, of, other, times: of + times * other, lambda times: 0
    ),
    "ratio": _build_composed_family(
        "of to",
        lambda _, of, to: of / np.where(abs(to) < TOLERANCE, np.nan, to),
        lambda: 0,
    ),
    "sum_since": _build_composed_family(
        "of when",
        lambda state, of, when: cumsum_with_resets(of, when > 0, state, "sum"),
        lambda: UNBOUNDED,
    ),
    "value_when": _build_composed_family(
        "of when",
        lambda state, of, when: forward_fill(
            np.where(when > 0, of, np.nan), state, "value"
        ),
        lambda: UNBOUNDED,
    ),
}
