"""Vectorised, stateful recurrences that process a series one chunk at a time.

Each step stores the state it needs to resume under ``state[name]``, as JSON-serialisable values.
Processing a series in chunks with a shared ``state`` gives the same result as processing it all at once,
so batch, incremental and streaming jobs can share one implementation. NaN represents a missing value.
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Natural logarithms of the weights below which a past value has no effect in double precision:
# negligible relative to newer values of similar magnitude (1e-24), or lost to underflow (the smallest double).
_LOG_NEGLIGIBLE = -55.3
_LOG_UNDERFLOW = -745.2


def span_alpha(span: int) -> float:
    """Return the smoothing factor of an exponential moving average over ``span`` bars."""
    return 2 / (span + 1)


def memory(alpha: float) -> int:
    """Return the lookback, in bars, beyond which a value no longer affects an exponential average of prices."""
    return 1 if alpha >= 1 else math.ceil(_LOG_NEGLIGIBLE / math.log1p(-alpha))


def ratio_lookback(alpha: float) -> int:
    """Like ``memory``, but for a ratio of two averages, which persists through flat periods until both underflow."""
    return 1 if alpha >= 1 else math.ceil(_LOG_UNDERFLOW / math.log1p(-alpha))


def decayed_sum(values: np.ndarray, decay: float, initial_sum: float) -> np.ndarray:
    """Compute ``y[i] = decay * y[i - 1] + values[i]`` with a prefix scan that doubles its stride on each pass."""
    sums = values.astype(np.float64)
    sums[:1] += decay * initial_sum
    stride = 1
    while stride < len(sums) and (weight := decay**stride) > 0:
        sums[stride:] += weight * sums[:-stride]
        stride *= 2
    return sums


def cumsum_with_resets(
    values: np.ndarray, reset_mask: np.ndarray, state: dict, name: str
) -> np.ndarray:
    """Compute the cumulative sum since the latest reset with a prefix scan that doubles its stride on each pass.

    Unlike subtracting two running totals, this is unaffected by outliers or NaNs before the reset.
    """
    sums = np.concatenate([[state.get(name, np.nan)], values])
    indices = np.arange(len(sums))
    bars_since_reset = indices - np.maximum.accumulate(
        indices * np.append(True, reset_mask)
    )
    stride, max_stride = 1, bars_since_reset.max()
    while stride <= max_stride:
        sums[stride:] += np.where(
            bars_since_reset[stride:] >= stride, sums[:-stride], 0
        )
        stride *= 2
    state[name] = float(sums[-1])
    return sums[1:]


def weighted_mean(
    values: np.ndarray, alpha: float, state: dict, name: str
) -> np.ndarray:
    """Return the exponentially weighted running mean, with weights ``(1 - alpha) ** age``, skipping NaNs."""
    means = np.full(len(values), np.nan)
    valid_mask = ~np.isnan(values)
    if valid_mask.any():
        previous_total, previous_weight = state.get(name, (0.0, 0.0))
        totals = decayed_sum(values[valid_mask], 1 - alpha, previous_total)
        weights = np.full(len(totals), 1 / alpha)
        warmup_length = min(len(totals), memory(alpha))
        weights[:warmup_length] = decayed_sum(
            np.ones(warmup_length), 1 - alpha, previous_weight
        )
        state[name] = [totals[-1], weights[-1]]
        means[valid_mask] = totals / weights
    return means


def recursive_mean(
    values: np.ndarray, alpha: float, state: dict, name: str
) -> np.ndarray:
    """Return the recursive exponential moving average with smoothing factor ``alpha``, seeded with the first value."""
    means = decayed_sum(alpha * values, 1 - alpha, state.get(name, values[0]))
    state[name] = means[-1]
    return means


def lag_values(values: np.ndarray, state: dict, name: str) -> np.ndarray:
    """Return the values lagged by one bar."""
    shifted = np.concatenate([[state.get(name, np.nan)], values[:-1]])
    state[name] = float(values[-1])
    return shifted


def trailing_windows(
    values: np.ndarray, window_size: int, state: dict, name: str
) -> np.ndarray:
    """Return a sliding window view with one row per bar, containing its last ``window_size`` values."""
    padded = np.concatenate([state.get(name, np.full(window_size - 1, np.nan)), values])
    state[name] = padded[len(values) :].tolist()
    return sliding_window_view(padded, window_size)


def forward_fill(values: np.ndarray, state: dict, name: str) -> np.ndarray:
    """Replace each NaN with the most recent non-NaN value, if there is one."""
    padded = np.concatenate([[state.get(name, np.nan)], values])
    filled = padded[np.maximum.accumulate(np.arange(len(padded)) * ~np.isnan(padded))][
        1:
    ]
    state[name] = float(filled[-1])
    return filled
