"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the BPE encoding of a word if and only if BPE would leave each adjacent pair
unchanged (Berglund and van der Merwe, 2023). The encoder therefore proposes longest matches from left to
right, validates all adjacent pairs at once, and merges iteratively only for words with an invalid pair.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from barspark.llm.ragged import (
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    run_offsets,
)

# Vectorized loops run about one iteration per byte of the longest word, so longer words are handled separately.
_SHORT_WORD_THRESHOLD = 96
_NO_MERGE_RANK = 1 << 30
_NO_TOKEN = -1


class BytePairEncoder:
    """A BPE encoder. ``tokens`` holds the bytes of each id, and ``merges`` the (left, right, result) ids by rank.

    Intermediate encodings are stored in ``token_at``: the token starting at each byte position, or ``_NO_TOKEN``.
    """

    def __init__(self, tokens: Sequence[bytes], merges: np.ndarray) -> None:
        left_ids, right_ids, self._results = merges.T
        ranks = np.arange(len(merges))
        self._lengths = np.array([len(token) for token in tokens])
        self._pairs = pd.Index(left_ids << 32 | right_ids)
        self._made_at, self._left_half, self._right_half = np.full((3, len(tokens)), -1)
        self._made_at[self._results] = ranks
        self._left_half[self._results], self._right_half[self._results] = (
            left_ids,
            right_ids,
        )
        max_child_ranks = np.maximum(self._made_at[left_ids], self._made_at[right_ids])
        if (self._made_at[self._results] != ranks).any() or (
            max_child_ranks >= ranks
        ).any():
            raise ValueError(
                "each token must be made by one merge, ranked after those that make its halves"
            )

        self._byte_tokens = np.array(
            [tokens.index(bytes([byte])) for byte in range(256)]
        )
        self._edges, self._node_tokens = _build_trie(
            {tokens[token]: token for token in self._reachable_tokens()}
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, given as bytes and offsets, and return their token ids and token offsets."""
        token_at = self._propose(data, offsets)
        positions = np.flatnonzero(token_at != _NO_TOKEN)
        tokens = token_at[positions]
        word_ids = offsets_to_row_indices(np.searchsorted(positions, offsets))
        pair_idx = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        failed_words = np.unique(
            word_ids[
                pair_idx[~self._stay_apart(tokens[pair_idx], tokens[pair_idx + 1])]
            ]
        )

        starts = offsets[failed_words]
        lengths = np.diff(offsets)[failed_words]
        reset_positions = ranges(starts, lengths)
        token_at[reset_positions] = self._byte_tokens[data[reset_positions]]
        is_short = lengths <= _SHORT_WORD_THRESHOLD
        self._merge_in_lockstep(token_at, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            self._merge_by_heap(token_at[start : start + length])

        positions = np.flatnonzero(token_at != _NO_TOKEN)
        return token_at[positions], np.searchsorted(positions, offsets)

    def _propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize by greedy longest match. The result is verified later, so long words can be split into chunks."""
        chunk_counts = -(-np.diff(offsets) // _SHORT_WORD_THRESHOLD)
        starts = (
            np.repeat(offsets[:-1], chunk_counts)
            + ranges(0, chunk_counts) * _SHORT_WORD_THRESHOLD
        )
        ends = np.append(starts[1:], len(data))
        token_at = np.full(len(data), _NO_TOKEN)
        while len(starts):
            token_at[starts] = tokens = self._longest_matches(data, starts, ends)
            starts = starts + self._lengths[tokens]
            starts, ends = starts[starts < ends], ends[starts < ends]
        return token_at

    def _longest_matches(
        self, data: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        longest = np.empty_like(positions)
        active_idx = np.arange(len(positions))
        nodes = np.zeros_like(positions)
        while len(active_idx):
            nodes = self._edges.get_indexer(nodes << 8 | data[positions]) + 1
            tokens = self._node_tokens[nodes]
            matched = np.flatnonzero(tokens != _NO_TOKEN)
            longest[active_idx[matched]] = tokens[matched]
            pending = np.flatnonzero((nodes > 0) & (positions + 1 < ends[active_idx]))
            active_idx = active_idx[pending]
            nodes = nodes[pending]
            positions = positions[pending] + 1
        return longest

    def _stay_apart(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return True for each token pair whose boundary is not crossed by a merge ranked before ``rank_limit``.

        The tokens' merges are undone in reverse rank order. At each step, the two subtokens at the boundary must
        not have a merge that takes priority over the one that consumed either of them. Ties go to the leftmost merge.
        """
        is_valid = np.ones(len(left), bool)
        active_idx = np.arange(len(left))
        while len(active_idx):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_valid[active_idx[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right_half[left], left)
            right = np.where(undo_left, right, self._left_half[right])
            pending = np.flatnonzero(~crosses_boundary & (right != _NO_TOKEN))
            active_idx = active_idx[pending]
            left = left[pending]
            right = right[pending]
            rank_limit = rank_limit[pending]
        return is_valid

    def _merge_in_lockstep(
        self, token_at: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply each word's lowest-rank merge in one vectorized step, repeating until no merges remain."""
        positions = ranges(starts, lengths)
        word_ids = offsets_to_row_indices(lengths_to_offsets(lengths))
        while len(positions):
            tokens = token_at[positions]
            offsets = run_offsets(word_ids)
            ranks = self._ranks(tokens, np.roll(tokens, -1))
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
            best_rank, best_idx = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), offsets[:-1]),
                1 << 32,
            )
            has_merge = best_rank < _NO_MERGE_RANK
            best_idx = best_idx[has_merge]
            token_at[positions[best_idx]], token_at[positions[best_idx + 1]] = (
                self._results[best_rank[has_merge]],
                _NO_TOKEN,
            )
            is_active = np.repeat(has_merge, np.diff(offsets))
            is_active[best_idx + 1] = False
            positions = positions[is_active]
            word_ids = word_ids[is_active]

    def _merge_by_heap(self, token_at: np.ndarray) -> None:
        """Apply the merges for one long word in place, using a min-heap to run in O(n log n)."""
        size, tokens = len(token_at), token_at.tolist()
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def rank_at(pos: int) -> int:
            if pos < 0 or tokens[pos] == _NO_TOKEN or next_pos[pos] == size:
                return _NO_MERGE_RANK
            pair = tokens[pos] << 32 | tokens[next_pos[pos]]
            return self._pairs.get_loc(pair) if pair in self._pairs else _NO_MERGE_RANK

        heap = sorted(
            zip(self._ranks(token_at[:-1], token_at[1:]).tolist(), range(size))
        )
        while heap and heap[0][0] < _NO_MERGE_RANK:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self._results[rank]), _NO_TOKEN
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for neighbour in prev_pos[pos], pos:
                    heapq.heappush(heap, (rank_at(neighbour), neighbour))
        token_at[:] = tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _reachable_tokens(self) -> set[int]:
        """Return the tokens whose bytes encode back to that token. No others can occur, so only these are proposed."""
        left_ids = self._left_half[self._results]
        right_ids = self._right_half[self._results]
        is_valid = self._stay_apart(left_ids, right_ids, self._made_at[self._results])
        reachable = set(self._byte_tokens.tolist())
        for left, right, result in np.column_stack(
            [left_ids, right_ids, self._results]
        )[is_valid].tolist():
            if left in reachable and right in reachable:
                reachable.add(result)
        return reachable


def _build_trie(tokens: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Return the trie's edges, encoded as ``node << 8 | byte``, and each node's token. Edge n leads to node n + 1."""
    nodes = {b"": 0}
    for token in tokens:
        for length in range(1, len(token) + 1):
            nodes.setdefault(token[:length], len(nodes))
    edges = [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
    return pd.Index(edges), np.array(
        [tokens.get(prefix, _NO_TOKEN) for prefix in nodes]
    )
