"""Vectorises a recurrence over one long sequence, for recurrences that converge quickly from any initial state."""

import math
from collections.abc import Callable

import numpy as np


def run_recurrence(
    step: Callable[[np.ndarray, slice | np.ndarray], np.ndarray],
    length: int,
    initial: np.ndarray,
    states_differ: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.not_equal,
    redo_alone: Callable[[np.ndarray, int], None] | None = None,
) -> np.ndarray:
    """Return the states satisfying ``states[i] == step(states[i - 1], i)``, starting from ``initial``.

    The sequence is split into lanes that are evaluated in lockstep, each starting from ``initial``. Each
    lane is then recomputed from the previous lane's actual final state until it matches the stored states.
    The speed of convergence affects only the running time, not the result.

    Slowly converging lanes would cost one vectorised step per position. If given, the scalar fallback
    ``redo_alone(states, position)`` continues the recomputation from ``position`` for each lane that has
    not converged within one lane length.
    """
    # Use an odd stride to avoid cache conflicts between lanes.
    stride = math.isqrt(length) // 4 | 31
    states = np.empty((length, *initial.shape), initial.dtype)
    lane_states = np.broadcast_to(initial, states[::stride].shape)
    for offset in range(min(stride, length)):
        positions = slice(offset, None, stride)
        states[positions] = lane_states = step(
            lane_states[: len(states[positions])], positions
        )

    positions = np.arange(stride, length, stride)
    for _ in range(stride if redo_alone else length):
        if not len(positions):
            break
        recomputed = step(states[positions - 1], positions)
        changed = states_differ(recomputed, states[positions])
        states[positions] = recomputed
        positions = positions[changed & (positions + 1 < length)] + 1
    for position in positions.tolist():
        redo_alone(states, position)
    return states
