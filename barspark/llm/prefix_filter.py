"""PPJoin+ filters (Xiao, Wang, Lin and Yu, 2008) for one bounded tile of a Jaccard self-join.

If two sets meet the similarity threshold, their first common token lies within a short prefix of both. A pair
is verified only when joined on that token, so it is verified once regardless of how many tokens it shares.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barspark.llm.ragged import (
    list_values,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    row_sums,
)
from barspark.llm.thresholds import ceiling

_SUFFIX_PARTS = 8


class Candidates(NamedTuple):
    """Smaller sets that may match a probe set, with the first matching token's position in both and the required overlap."""

    rows: np.ndarray
    our_places: np.ndarray
    their_places: np.ndarray
    needed: np.ndarray

    def where(self, mask: np.ndarray) -> "Candidates":
        return Candidates(*(values[mask] for values in self))


class Tile:
    """Sets with their ``size``, sorted shared ``tokens``, and the prefix positions (``places``) joined in this tile.

    Only sets marked ``indexed`` can be the smaller of a pair. Sets are paired if the tile has a single partition
    or their ``part`` values differ, unless ``earlier_part`` shows that they have already been compared.
    """

    def __init__(self, sets: pa.Table, threshold: Fraction) -> None:
        self.sets = sets = sets.sort_by(
            [("size", "ascending"), ("set_id", "ascending")]
        )
        self._threshold = threshold
        self.sizes = np.asarray(sets["size"])
        self._parts = np.asarray(sets["part"])
        self._within_part = sets["low"][0] == sets["high"][0]
        self._earlier_parts = np.asarray(sets["earlier_part"], float)

        tokens, self._offsets = list_values(sets["tokens"].combine_chunks())
        unique_tokens, self._ranks = np.unique(tokens, return_inverse=True)
        self._lengths = np.diff(self._offsets)
        self._marks = np.zeros(len(unique_tokens), bool)
        self._row_then_rank = offsets_to_row_indices(self._offsets) << 32 | self._ranks

        self._places, self._place_offsets = list_values(sets["places"].combine_chunks())
        rows = offsets_to_row_indices(self._place_offsets)
        min_overlap = ceiling(self.sizes, 2 * threshold / (1 + threshold))
        is_indexed = np.asarray(sets["indexed"])[rows] & (
            self._lengths[rows] - self._places >= min_overlap[rows]
        )
        rows = rows[is_indexed]
        positions = self._places[is_indexed]
        self._index, order = np.unique(
            self._ranks[self._offsets[rows] + positions] << 32 | rows, return_index=True
        )
        self._index_places = positions[order]

    def candidates(self) -> Iterator[tuple[int, Candidates]]:
        """Yield each row with the preceding rows that pass the prefix, length and positional filters."""
        min_rows = np.searchsorted(self.sizes, ceiling(self.sizes, self._threshold))
        overlap_ratio = self._threshold / (1 + self._threshold)
        for row in range(1, len(self.sizes)):
            positions = self._places[
                self._place_offsets[row] : self._place_offsets[row + 1]
            ]
            probe_keys = self._tokens(row)[positions] << 32
            starts, ends = np.searchsorted(
                self._index, [probe_keys | min_rows[row], probe_keys | row]
            )
            posting_indices = ranges(starts, ends - starts)
            rows, first_hits = np.unique(
                self._index[posting_indices] & 0xFFFFFFFF, return_index=True
            )
            probe_positions = np.repeat(positions, ends - starts)[first_hits]
            candidate_positions = self._index_places[posting_indices[first_hits]]
            candidates = Candidates(
                rows,
                probe_positions,
                candidate_positions,
                ceiling(self.sizes[row] + self.sizes[rows], overlap_ratio),
            )

            already_compared = (
                np.abs(self._earlier_parts[rows] - self._earlier_parts[row]) <= 1
            )
            should_compare = (
                self._within_part | (self._parts[rows] != self._parts[row])
            ) & ~already_compared
            passes_positional = (
                np.minimum(
                    self._lengths[row] - probe_positions,
                    self._lengths[rows] - candidate_positions,
                )
                >= candidates.needed
            )
            yield row, candidates.where(should_compare & passes_positional)

    def matches(
        self, row: int, candidates: Candidates
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that pass the suffix filter and verification, with their exact overlaps."""
        if not len(candidates.rows):
            return candidates.rows, candidates.rows
        candidates = candidates.where(
            self._suffix_bounds(row, candidates) >= candidates.needed
        )
        self._marks[self._tokens(row)] = True
        candidates = candidates.where(
            self._marked(candidates.rows, 0, candidates.their_places) == 0
        )
        overlaps = self._marked(
            candidates.rows, candidates.their_places, self._lengths[candidates.rows]
        )
        self._marks[self._tokens(row)] = False
        return (
            candidates.rows[overlaps >= candidates.needed],
            overlaps[overlaps >= candidates.needed],
        )

    def _suffix_bounds(self, row: int, candidates: Candidates) -> np.ndarray:
        """Upper-bound each overlap by splitting both suffixes at the same pivots and summing the shorter segment lengths."""
        probe_splits = (
            np.arange(1, _SUFFIX_PARTS + 1) * self._lengths[row] // _SUFFIX_PARTS
        )
        pivots = np.append(self._tokens(row), self._tokens(row)[-1] + 1)[probe_splits]
        candidate_splits = np.searchsorted(
            self._row_then_rank, candidates.rows[:, None] << 32 | pivots
        )
        candidate_splits -= self._offsets[candidates.rows, None]
        probe_lengths, candidate_lengths = (
            np.diff(np.maximum(ends, start[:, None]), prepend=start[:, None])
            for ends, start in (
                (probe_splits, candidates.our_places),
                (candidate_splits, candidates.their_places),
            )
        )
        return np.minimum(probe_lengths, candidate_lengths).sum(axis=1)

    def _marked(
        self, rows: np.ndarray, starts: np.ndarray | int, ends: np.ndarray
    ) -> np.ndarray:
        tokens = self._ranks[ranges(self._offsets[rows] + starts, ends - starts)]
        return row_sums(self._marks[tokens], lengths_to_offsets(ends - starts))

    def _tokens(self, row: int) -> np.ndarray:
        return self._ranks[self._offsets[row] : self._offsets[row + 1]]


def all_links(tile: Tile) -> pa.Table:
    """Return every matching pair of set ids ``a`` and ``b`` with its ``jaccard`` similarity."""
    matches = [np.empty((3, 0), np.int64)]
    for row, candidates in tile.candidates():
        matched_rows, overlaps = tile.matches(row, candidates)
        matches.append(
            np.stack([np.full_like(matched_rows, row), matched_rows, overlaps])
        )
    rows, matched_rows, overlaps = np.concatenate(matches, axis=1)
    set_ids = tile.sets["set_id"]
    union_sizes = tile.sizes[rows] + tile.sizes[matched_rows] - overlaps
    return pa.table(
        {
            "a": set_ids.take(rows),
            "b": set_ids.take(matched_rows),
            "jaccard": overlaps / union_sizes,
        }
    )


def count_links(tile: Tile) -> pa.Table:
    """Return each ``set_id`` with ``links``, the sum of ``copies`` over its matching sets."""
    copy_counts = np.asarray(tile.sets["copies"])
    link_counts = np.zeros_like(copy_counts)
    for row, candidates in tile.candidates():
        matched_rows, _ = tile.matches(row, candidates)
        link_counts[row] += copy_counts[matched_rows].sum()
        link_counts[matched_rows] += copy_counts[row]
    return pa.table({"set_id": tile.sets["set_id"], "links": link_counts})


def connecting_links(tile: Tile) -> pa.Table:
    """Return links from each ``label`` ``a`` to the minimum label ``b`` in its connected component.

    Sets already in the same component are not compared. Checking one member of each component first
    avoids nearly all comparisons among near-duplicates.
    """
    initial_labels = np.asarray(tile.sets["label"])
    labels = initial_labels.copy()
    for row, candidates in tile.candidates():
        is_representative = np.zeros(len(candidates.rows), bool)
        is_representative[np.unique(labels[candidates.rows], return_index=True)[1]] = (
            True
        )
        for mask in is_representative, ~is_representative:
            matched_rows, _ = tile.matches(
                row, candidates.where(mask & (labels[candidates.rows] != labels[row]))
            )
            if len(matched_rows):
                labels_to_merge = labels[np.append(matched_rows, row)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return pa.table(
        {
            "a": initial_labels[initial_labels != labels],
            "b": labels[initial_labels != labels],
        }
    )
