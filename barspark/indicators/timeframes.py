"""Evaluate any operand on a higher timeframe, aligned to the input bars: ``on_timeframe(resolve("ema_20"), HOUR)``.

Candles are aggregated in the same pass as the input bars, so an extra timeframe needs no resampling job,
shuffle or as-of join. The incomplete candle is kept in the state between runs.
"""

import numpy as np

from barspark.indicators.graph import Family, Operand, OperandGraph
from barspark.operators.kernels import Columns
from barspark.operators.timeline import UNBOUNDED

HOUR, DAY = 60, 24 * 60

# Columns not listed here take the last bar's value, except for open, which takes the first bar's.
_CANDLE_AGGREGATIONS = {"high": np.maximum, "low": np.minimum, "volume": np.add}


def on_timeframe(of: Operand, minutes: int) -> Operand:
    """Return an operand that evaluates ``of`` on the latest completed candle of length ``minutes``.

    The value is missing throughout a series' first candle. Candles are aligned to each midnight, as in
    ``resample``, and intervals without bars produce no candle. A bar never uses the candle it belongs to,
    even when it is that candle's last bar.
    """
    return Operand("on_timeframe", {"of": of._asdict(), "minutes": minutes})


def _aggregate_candles(bars: Columns) -> Columns:
    """Aggregate consecutive bars with the same ``ts`` into one candle."""
    first_indices = np.flatnonzero(np.append(True, np.diff(bars["ts"])))
    last_indices = np.append(first_indices[1:], len(bars["ts"])) - 1

    def aggregate_column(name: str, values: np.ndarray) -> np.ndarray:
        if name in _CANDLE_AGGREGATIONS:
            return _CANDLE_AGGREGATIONS[name].reduceat(values, first_indices)
        return values[first_indices if name == "open" else last_indices]

    return {name: aggregate_column(name, values) for name, values in bars.items()}


def _step(bars: Columns, state: dict, of: OperandGraph, minutes: int) -> np.ndarray:
    epoch_minutes = bars["ts"].astype("datetime64[m]").astype(np.int64)
    candle_starts = epoch_minutes - epoch_minutes % DAY % minutes
    inputs = {
        "ts": candle_starts,
        **{name: bars[name].astype(float) for name in of.columns - {"ts"}},
    }
    inputs = {
        name: np.append(state["forming"][name], values) if state else values
        for name, values in inputs.items()
    }
    candles = _aggregate_candles(inputs)

    results = np.array([state.get("value", np.nan)])
    if len(candles["ts"]) > 1:
        completed = {name: values[:-1] for name, values in candles.items()}
        completed["ts"] = (
            completed["ts"].astype("datetime64[m]").astype(bars["ts"].dtype)
        )
        results = np.append(
            results,
            np.ma.filled(
                of.compute(completed, state.setdefault("of", {}))["of"], np.nan
            ),
        )
    state.update(
        forming={name: values[-1].item() for name, values in candles.items()},
        value=results[-1].item(),
    )
    return results[np.searchsorted(candles["ts"], candle_starts)]


def _lookback(of: OperandGraph, minutes: int) -> float:
    """Validate ``minutes`` and return an unbounded lookback, as the bar count per candle is not known in advance."""
    if not isinstance(minutes, int) or not 0 < minutes <= DAY:
        raise ValueError(
            "a candle must last a whole, positive number of minutes, and a day at most"
        )
    return UNBOUNDED


TIMEFRAME_FAMILIES = {
    "on_timeframe": Family(_step, _lookback, columns=["ts"], nested="of")
}
