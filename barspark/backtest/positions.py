"""Converts entry and exit signals into positions.

Spark computes each run's entry and exit signals, but it cannot express the sequential dependency between
positions: a stop or target depends on the entry price, which depends on when the previous position closed.
The fold here resolves only that dependency and outputs a *ledger* with one row per segment of bars.
A segment ends at each position exit and at the last bar.

Ledger columns that are null when no position is held:

* ``side``, ``entry_time``, ``entry_price``, ``stop_price``, ``target_price``: the position;
* ``exit_reason``: why it was closed on this bar, if it was.

Non-null columns:

* ``worth``: the value at this bar of one unit invested in the position; 1 when flat;
* ``bars``, ``best``, ``worst``: the segment's length and its maximum and minimum ``worth``;
* ``dip``: the minimum ratio of ``worth`` to its running maximum within the segment.

A *detailed* ledger also ends a segment at the end of each day, and stores per-bar values in the arrays
``times``, ``worths`` and ``peaks`` (the running maximum of ``worths``).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import NamedTuple

import numpy as np

from barspark.functions.compare import TOLERANCE
from barspark.operators.kernels import (
    ROWS,
    Columns,
    Kernel,
    day_end_mask,
    double_outputs,
    to_array_types,
)
from barspark.operators.timeline import Timeline

LONG, SHORT = 1, -1

# Exit codes: 0 means no exit, and strategy-specific reasons are numbered after the stop and target.
_STOP, _TARGET = 1, 2


@dataclass(frozen=True)
class Limits:
    """Stop and target distances, in multiples of the entry bar's ``unit`` column or in points if it is unset.

    The price must pass a limit by ``margin`` to trigger it. ``target_unit`` overrides ``unit`` for the target.
    An infinite unit disables the corresponding limit.
    """

    stop: float
    target: float
    unit: str | None = None
    margin: float = 0.0
    target_unit: str | None = None

    @property
    def columns(self) -> list[str]:
        return [name for name in (self.unit, self.target_unit) if name]


def percent_limits(stop_pct: float = 1.0, target_pct: float = 2.0) -> Limits:
    """Return limits as percentages of the entry price. A price exactly at a limit triggers it despite rounding."""
    epsilon = 1e-9
    return Limits((stop_pct - epsilon) / 100, (target_pct - epsilon) / 100, "close")


def volatility_limits(
    stop_atr_multiple: float = 2.0, target_atr_multiple: float = 3.0
) -> Limits:
    """Return limits as multiples of the average true range (ATR) at entry. The price must close beyond them."""
    return Limits(stop_atr_multiple, target_atr_multiple, "atr_14", TOLERANCE)


@dataclass(frozen=True)
class Strategy:
    """Entry and exit logic for a run, defined by bitmap columns with one flag per bar.

    ``enter`` maps each side, ``LONG`` or ``SHORT``, to its entry flag; if both are set, they cancel out.
    Exits are checked in priority order: the limits, then the first reason in ``leave[side]`` whose flag
    is set, then, with ``needs_signal``, the entry flag no longer being set.
    """

    enter: Mapping[int, str]
    limits: Limits
    leave: Mapping[int, Mapping[str, str]] = field(default_factory=dict)
    needs_signal: bool = False

    @property
    def reasons(self) -> list[str]:
        """The exit reasons ordered by exit code, starting at 1."""
        custom_reasons = [reason for flags in self.leave.values() for reason in flags]
        return list(dict.fromkeys(["stop", "target", *custom_reasons, "signal_lost"]))

    @property
    def flags(self) -> list[str]:
        return [
            *self.enter.values(),
            *(flag for flags in self.leave.values() for flag in flags.values()),
        ]

    def exit_codes(self, side: int, bars: Columns) -> np.ndarray:
        """Return each bar's exit code for a position that has not hit its stop or target."""
        reasons = self.reasons
        codes = np.where(
            bars[self.enter[side]], 0, len(reasons) if self.needs_signal else 0
        )
        for reason, flag in reversed(self.leave.get(side, {}).items()):
            codes[bars[flag]] = reasons.index(reason) + 1
        return codes


def follow_signal(side: int = LONG, limits: Limits | None = None) -> Strategy:
    """Enter on ``signal``, and hold until a limit is reached or the signal is lost."""
    return Strategy({side: "signal"}, limits or percent_limits(), needs_signal=True)


def hold_to_limits(limits: Limits) -> Strategy:
    """Enter long on ``signal``, and hold until a limit is reached, regardless of the signal."""
    return Strategy({LONG: "signal"}, limits)


def build_ledger(
    days: Timeline,
    strategy: Strategy,
    detailed: bool = False,
    keep: Sequence[str] = (),
    listing: Sequence[str] = (),
) -> Timeline:
    """Build each run's ledger, passing through the ``keep`` columns.

    A detailed ledger also includes the price columns in ``listing`` as per-bar arrays.
    Positions open and close at a bar's close. No position opens on a run's first bar, on an exit bar
    or on a bar without a positive close.
    """
    return _with_exit_reason(
        days.fold(position_kernel(strategy, detailed, listing), keep), strategy
    )


def build_series_ledger(
    series: Timeline, signal_kernel: Kernel, strategy: Strategy, start: date
) -> Timeline:
    """Like ``build_ledger``, but treat each series as one run from ``start``, with flags from ``signal_kernel``.

    Signals and positions are computed in a single pass, so the bars are shuffled once and only the ledger is output.
    """
    ledger_kernel = position_kernel(strategy)
    dtypes = {
        name: "datetime64[us]" if sql_type == "timestamp_ntz" else int
        for name, sql_type in ledger_kernel.outputs.items()
    }
    empty_result = {
        name: np.empty(0, dtype) for name, dtype in {**dtypes, ROWS: int}.items()
    }

    def step(bars: Columns, state: dict) -> Columns:
        signal_bars = {**signal_kernel.step(bars, state), "times": bars["ts"]}
        start_idx = np.searchsorted(bars["ts"], np.datetime64(start, "us"))
        if start_idx == len(bars["ts"]):
            return empty_result
        segments = ledger_kernel.step(
            {name: signal_bars[name][start_idx:] for name in ledger_kernel.inputs},
            state,
        )
        return {**segments, ROWS: segments[ROWS] + start_idx}

    inputs = list(dict.fromkeys(["ts", *signal_kernel.inputs]))
    return _with_exit_reason(
        series.fold(Kernel(step, inputs, ledger_kernel.outputs)), strategy
    )


def _with_exit_reason(ledger: Timeline, strategy: Strategy) -> Timeline:
    return ledger.add(exit_reason=f"get(array{tuple(strategy.reasons)}, exit_code - 1)")


def position_kernel(
    strategy: Strategy, detailed: bool = False, listing: Sequence[str] = ()
) -> Kernel:
    outputs = {
        "ts": "timestamp_ntz",
        "side": "int",
        "entry_time": "timestamp_ntz",
        "exit_code": "int",
        "bars": "bigint",
        **double_outputs(
            "close",
            "entry_price",
            "stop_price",
            "target_price",
            "worth",
            "best",
            "worst",
            "dip",
        ),
    }
    if detailed:
        outputs |= to_array_types(
            {"times": "timestamp_ntz", **double_outputs("worths", "peaks", *listing)}
        )
    inputs = dict.fromkeys(
        ["times", "close", *strategy.limits.columns, *strategy.flags, *listing]
    )
    step = partial(_ledger_step, strategy, detailed)
    return Kernel(step, list(inputs), outputs, bitmaps=strategy.flags, resumable=True)


class _EntryCandidates(NamedTuple):
    """The candidate position for each bar, with ``side`` 0 where there is no entry.

    Index 0 is not a bar: it holds the open position carried over from earlier bars, or a placeholder if there is none.
    """

    side: np.ndarray
    micros: np.ndarray
    price: np.ndarray
    stop: np.ndarray
    target: np.ndarray


def _build_entry_candidates(
    strategy: Strategy, bars: Columns, state: dict
) -> _EntryCandidates:
    limits, close = strategy.limits, bars["close"]
    side = sum(side * bars[flag] for side, flag in strategy.enter.items()) * (close > 0)
    if "open_position" not in state:
        side[0] = 0
    unit = bars[limits.unit] if limits.unit else 1
    target_unit = bars[limits.target_unit] if limits.target_unit else unit
    micros = bars["times"].astype("datetime64[us]").view(np.int64)
    bar_candidates = (
        side,
        micros,
        close,
        close - limits.stop * side * unit,
        close + limits.target * side * target_unit,
    )
    open_position = state.get("open_position") or (0, 0, 1.0, 1.0, 1.0)
    return _EntryCandidates(
        *(
            np.concatenate([[first], rest])
            for first, rest in zip(open_position, bar_candidates)
        )
    )


def _ledger_step(
    strategy: Strategy, detailed: bool, bars: Columns, state: dict
) -> Columns:
    candidates = _build_entry_candidates(strategy, bars, state)
    exit_codes_by_side = {
        side: np.concatenate([[0], strategy.exit_codes(side, bars)])
        for side in strategy.enter
    }
    entries, exits, codes = _find_entries_and_exits(
        candidates, exit_codes_by_side, strategy.limits.margin
    )
    still_open = bool(codes) and codes[-1] == 0
    state["open_position"] = (
        [column[entries[-1]].item() for column in candidates] if still_open else None
    )

    # Forward-fill the positions to find which candidate each bar holds, and mark the exit bars.
    entry_idx, exit_idx, exit_code = np.zeros(
        (3, len(candidates.price) + 1), dtype=np.int64
    )
    entry_idx[entries], exit_idx[entries], exit_code[exits] = entries, exits, codes
    entry_idx, exit_code = np.maximum.accumulate(entry_idx)[1:-1], exit_code[1:-1]
    in_position = (
        np.arange(1, len(candidates.price)) <= np.maximum.accumulate(exit_idx)[1:-1]
    )
    position_values = 1 + np.where(
        in_position,
        candidates.side[entry_idx] * (bars["close"] / candidates.price[entry_idx] - 1),
        0,
    )

    is_segment_end = exit_code > 0
    is_segment_end[day_end_mask(bars["times"]) if detailed else -1] = True
    segment_ends = np.flatnonzero(is_segment_end)

    def get_position_field(values: np.ndarray, default: object = np.nan) -> np.ndarray:
        return np.where(
            in_position[segment_ends], values[entry_idx[segment_ends]], default
        )

    return {
        **bars,
        **_stretches(position_values, segment_ends),
        ROWS: segment_ends,
        "ts": bars["times"][segment_ends],
        "close": bars["close"][segment_ends],
        "exit_code": exit_code[segment_ends],
        "side": get_position_field(candidates.side),
        "entry_time": get_position_field(
            candidates.micros.view("datetime64[us]"), np.datetime64("NaT")
        ),
        "entry_price": get_position_field(candidates.price),
        "stop_price": get_position_field(candidates.stop),
        "target_price": get_position_field(candidates.target),
    }


def _next_flagged_indices(flags: np.ndarray) -> memoryview:
    """Return the first flagged index at or after each index, or ``len(flags)`` if none. Includes two padding entries."""
    indices = np.full(len(flags) + 2, len(flags))
    flagged_indices = np.flatnonzero(flags)
    indices[flagged_indices] = flagged_indices
    return memoryview(np.minimum.accumulate(indices[::-1])[::-1])


def _find_entries_and_exits(
    candidates: _EntryCandidates,
    exit_codes_by_side: Mapping[int, np.ndarray],
    margin: float,
) -> tuple[list[int], list[int], list[int]]:
    """Return the entry indices, exit indices and exit codes, skipping from each exit to the next entry candidate.

    A position that is still open gets exit code 0 and an exit index one past the last bar. Prices are
    multiplied by the side so that the same limit comparisons work for long and short positions.
    """
    num_candidates = len(candidates.price)
    next_entry = _next_flagged_indices(candidates.side)
    next_exit = {
        side: _next_flagged_indices(codes) for side, codes in exit_codes_by_side.items()
    }
    signed_prices = {
        side: memoryview(side * candidates.price) for side in exit_codes_by_side
    }
    entries, exits, codes = [], [], []
    start = next_entry[0]
    while start < num_candidates:
        side = candidates.side.item(start)
        lower = side * candidates.stop.item(start) - margin
        upper = side * candidates.target.item(start) + margin
        prices = signed_prices[side]
        end = start + 1
        signal_exit_idx = next_exit[side][start + 1]
        while end < signal_exit_idx and lower < prices[end] < upper:
            end += 1
        if end == num_candidates:
            codes.append(0)
        elif lower < prices[end] < upper:
            codes.append(exit_codes_by_side[side].item(end))
        else:
            codes.append(_STOP if prices[end] <= lower else _TARGET)
        entries.append(start)
        exits.append(end)
        start = next_entry[end + 1]
    return entries, exits, codes


def _stretches(position_values: np.ndarray, ends: np.ndarray) -> Columns:
    starts = np.concatenate([[0], ends[:-1] + 1])
    lengths = ends + 1 - starts
    # Complex numbers are ordered by their real part first, so the running maximum resets at each segment.
    peaks = np.maximum.accumulate(
        np.repeat(starts, lengths) + 1j * position_values
    ).imag
    return {
        "bars": lengths,
        "worths": position_values,
        "peaks": peaks,
        "worth": position_values[ends],
        "best": peaks[ends],
        "worst": np.minimum.reduceat(position_values, starts),
        "dip": np.minimum.reduceat(position_values / np.maximum(peaks, 1), starts),
    }
