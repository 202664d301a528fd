"""Incremental rolling aggregates over the last ``length`` values, with a per-bar cost independent of window length.

Values are split into window-sized blocks. Every window is a suffix of one block followed by a prefix
of the next, so two cumulative aggregates per block cover all windows. Nothing is ever subtracted
from a running total, so an outlier or missing value affects only the windows that contain it. The result
is NaN if the window is incomplete or has missing values. ``state`` works as in ``recurrences``.
"""

import numpy as np


def rolling_extreme(
    ufunc: np.ufunc, values: np.ndarray, length: int, state: dict, name: str
) -> np.ndarray:
    """Return the rolling maximum or minimum, given ``np.maximum`` or ``np.minimum`` as ``ufunc``."""
    blocks, output_slice = _split_into_blocks(values, length, state, name)
    return _merge_block_aggregates(ufunc, blocks[:-1], blocks[1:]).ravel()[output_slice]


def rolling_sum(values: np.ndarray, length: int, state: dict, name: str) -> np.ndarray:
    blocks, output_slice = _split_into_blocks(values, length, state, name)
    return _merge_block_aggregates(np.add, blocks[:-1], blocks[1:]).ravel()[
        output_slice
    ]


def rolling_mean(values: np.ndarray, length: int, state: dict, name: str) -> np.ndarray:
    blocks, output_slice = _split_into_blocks(values, length, state, name)
    baseline = blocks[1:, :1]
    return (
        baseline
        + _merge_block_aggregates(np.add, blocks[:-1] - baseline, blocks[1:] - baseline)
        / length
    ).ravel()[output_slice]


def rolling_linear_mean(
    values: np.ndarray, length: int, state: dict, name: str
) -> np.ndarray:
    """Return the linearly weighted moving average, with weights from 1 (oldest) to ``length`` (latest)."""
    blocks, output_slice = _split_into_blocks(values, length, state, name)
    baseline = blocks[1:, :1]
    positions = np.arange(length)
    prev_blocks = blocks[:-1] - baseline
    curr_blocks = blocks[1:] - baseline
    weighted_sum = _merge_block_aggregates(
        np.add, prev_blocks * positions, curr_blocks * (positions + length)
    ) - positions * _merge_block_aggregates(np.add, prev_blocks, curr_blocks)
    return (baseline + weighted_sum / (length * (length + 1) / 2)).ravel()[output_slice]


def rolling_peak_age(
    values: np.ndarray, length: int, state: dict, name: str
) -> np.ndarray:
    """Return the number of bars since the latest occurrence of each window's maximum."""
    blocks, output_slice = _split_into_blocks(values, length, state, name)
    # Complex numbers compare by real part first, so an index in the imaginary part tracks the argmax and breaks ties.
    indexed_blocks = blocks + 1j * np.arange(blocks.size).reshape(blocks.shape)
    peaks = _merge_block_aggregates(np.maximum, indexed_blocks[:-1], indexed_blocks[1:])
    return np.where(
        np.isnan(peaks), np.nan, indexed_blocks[1:].imag - peaks.imag
    ).ravel()[output_slice]


def rolling_deviation(
    values: np.ndarray, length: int, state: dict, name: str
) -> np.ndarray:
    """Return the rolling sample standard deviation.

    Each window is centered on the value at its block boundary. Because that value is inside the window,
    squaring loses no precision at high price levels, and a constant window gives exactly zero.
    """
    blocks, output_slice = _split_into_blocks(values, length, state, name)
    prev_blocks = blocks[:-1] - blocks[1:, :1]
    curr_blocks = blocks[1:] - blocks[1:, :1]
    sum_sq_deviations = (
        _merge_block_aggregates(np.add, prev_blocks**2, curr_blocks**2)
        - _merge_block_aggregates(np.add, prev_blocks, curr_blocks) ** 2 / length
    )
    return np.sqrt(
        np.maximum(sum_sq_deviations, 0).ravel()[output_slice] / (length - 1)
    )


def _split_into_blocks(
    values: np.ndarray, length: int, state: dict, name: str
) -> tuple[np.ndarray, slice]:
    """Return a NaN padding block plus blocks of buffered and new values, and the new values' slice after the padding."""
    all_values = np.concatenate([state.get(name, []), values])
    state[name] = all_values[max(len(all_values) - length + 1, 0) :].tolist()
    blocks = np.full((len(all_values) // length + 2, length), np.nan)
    blocks[1:].reshape(-1)[: len(all_values)] = all_values
    return blocks, slice(len(all_values) - len(values), len(all_values))


def _merge_block_aggregates(
    ufunc: np.ufunc, prev_blocks: np.ndarray, curr_blocks: np.ndarray
) -> np.ndarray:
    aggregates = ufunc.accumulate(curr_blocks, axis=1)
    suffixes = ufunc.accumulate(prev_blocks[:, :0:-1], axis=1)[:, ::-1]
    aggregates[:, :-1] = ufunc(aggregates[:, :-1], suffixes)
    return aggregates
