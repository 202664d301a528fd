"""SuperMinHash signatures (Ertl, 2017) and LSH banding for candidate pair generation.

In standard MinHash, each element draws an independent value per slot. In SuperMinHash, it randomly
permutes the slots and assigns the slot of rank j the value j plus a random fraction. This keeps any one
element from supplying many slot minima by chance, reducing the variance of the Jaccard estimate by up to
half. It also allows early termination: once all slots of a set are filled, no later rank can lower them,
so a set of n elements takes about max(n, m log m) steps for m slots instead of n * m.
"""

import math
from typing import NamedTuple

import numpy as np

from barspark.llm.ragged import iter_bounded_slices, offsets_to_row_indices

EMPTY_SLOT = np.iinfo(np.uint64).max

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB

_PERMUTED_SLOTS_PER_BATCH = 1 << 23


class Banding(NamedTuple):
    """LSH parameters. Two sets are candidates if their signatures match in all ``rows`` slots of any band."""

    bands: int
    rows: int

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a hash of each band of each signature, salted so that different bands hash differently."""
        salted = draw(
            signatures ^ draw(np.arange(signatures.shape[1], dtype=np.uint64), 0), 0
        )
        return salted.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)


def choose_banding(threshold: float, miss_rate: float, max_slots: int) -> Banding:
    """Return the most selective banding whose false negative rate at the threshold is at most ``miss_rate``."""
    if not 0 < miss_rate < 1:
        raise ValueError("the miss rate must lie between 0 and 1")
    for rows in range(max_slots, 0, -1):
        band_miss_rate = 1 - threshold**rows
        if band_miss_rate ** (max_slots // rows) <= miss_rate:
            return Banding(
                math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate else 1,
                rows,
            )
    raise ValueError(f"{max_slots} slots are too few for this threshold and miss rate")


def draw(seeds: np.ndarray, index: int) -> np.ndarray:
    """Return the 64-bit value at ``index`` in each seed's SplitMix64 sequence."""
    values = seeds + np.uint64((index + 1) * _GAMMA % 2**64)
    values = (values ^ values >> 30) * np.uint64(_FIRST_MIX)
    values = (values ^ values >> 27) * np.uint64(_SECOND_MIX)
    return values ^ values >> 31


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return ``num_slots`` values per set, each with the rank in the high 32 bits and the fraction in the low 32.

    All slots of an empty set are ``EMPTY_SLOT``.
    """
    signatures = np.full((len(offsets) - 1, num_slots), EMPTY_SLOT)
    for batch in iter_bounded_slices(
        np.diff(offsets), _PERMUTED_SLOTS_PER_BATCH // num_slots
    ):
        batch_offsets = offsets[batch.start : batch.stop + 1]
        _fill_signatures(
            signatures[batch],
            elements[batch_offsets[0] : batch_offsets[-1]].view(np.uint64),
            offsets_to_row_indices(batch_offsets),
        )
    return signatures


def _fill_signatures(
    signatures: np.ndarray, seeds: np.ndarray, set_ids: np.ndarray
) -> None:
    """Fill ``signatures`` in place with one vectorised Fisher-Yates step per rank, skipping completed sets."""
    num_slots = signatures.shape[1]
    is_incomplete = np.bincount(set_ids, minlength=len(signatures)) > 0
    permutations = starts = None
    for rank in range(num_slots):
        random_bits = draw(seeds, rank)
        swap_indices = rank + (
            (random_bits >> 32) * np.uint64(num_slots - rank) >> 32
        ).view(np.int64)
        if rank == 0:
            target_slots = swap_indices
        else:
            target_slots = permutations[starts + swap_indices]
            permutations[starts + swap_indices] = permutations[starts + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * num_slots + target_slots,
            random_bits & 0xFFFFFFFF | np.uint64(rank << 32),
        )

        is_incomplete[is_incomplete] = (
            signatures[is_incomplete].max(axis=1) == EMPTY_SLOT
        )
        active_indices = np.flatnonzero(is_incomplete[set_ids])
        if not len(active_indices):
            return
        seeds = seeds[active_indices]
        set_ids = set_ids[active_indices]
        if rank == 0:
            # Large sets are complete after the first rank, so only elements of small sets need a permutation.
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)),
                len(seeds),
            )
            starts = np.arange(len(seeds)) * num_slots
            permutations[starts + swap_indices[active_indices]] = 0
        else:
            starts = starts[active_indices]
