"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barspark.llm.lanes import run_recurrence
from barspark.llm.ragged import offsets_to_row_indices
from barspark.llm.words import decode_code_points

_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_FEATURE_HASH_BITS = 17
_LEARNING_RATE = 0.1

# The odd number nearest to 2**64 divided by the golden ratio, as in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class LabelledSequences(NamedTuple):
    """A batch of words, their labels and the offsets that delimit each sequence."""

    words: pa.Array
    labels: np.ndarray
    offsets: np.ndarray


class WordTagger:
    """A CRF tagger with per-label feature weights and transition weights between adjacent labels.

    A word's features are its character n-grams, prefixes and suffixes, which are hashed into a fixed
    number of buckets, and its entry in the ``lexicon`` if it has one.
    """

    def __init__(self, labels: int, lexicon: pa.Array) -> None:
        self.lexicon = lexicon
        self.weights = np.zeros(
            (labels, 2**_FEATURE_HASH_BITS + len(lexicon)), np.float32
        )
        self.transitions = np.zeros((labels, labels))

    def marginals(self, words: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of each label for each word, given its whole sequence."""
        words = words.dictionary_encode()
        potentials = self._potentials(*self._features(words.dictionary))[
            words.indices.to_numpy()
        ]
        return forward_backward(potentials, np.exp(self.transitions), offsets)[0]

    def fit(self, batches: Iterable[LabelledSequences]) -> None:
        """Maximise the conditional likelihood, taking one AdaGrad step per batch."""
        parameters = self.weights, self.transitions
        accumulators = [np.ones_like(parameter) for parameter in parameters]
        for batch in batches:
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, self._gradients(batch)
            ):
                accumulator += gradient**2
                parameter += _LEARNING_RATE * gradient / np.sqrt(accumulator)

    def _gradients(self, batch: LabelledSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature and transition gradients, computed as observed minus expected counts."""
        words = batch.words.dictionary_encode()
        dictionary_indices, (word_ids, feature_ids) = (
            words.indices.to_numpy(),
            self._features(words.dictionary),
        )
        potentials = self._potentials(word_ids, feature_ids)[dictionary_indices]
        expected, expected_transitions = forward_backward(
            potentials, np.exp(self.transitions), batch.offsets
        )

        observed = np.eye(len(self.weights))[batch.labels]
        word_errors = (
            np.bincount(dictionary_indices, errors)
            for errors in (observed - expected).T
        )
        feature_gradients = [
            np.bincount(feature_ids, errors[word_ids], self.weights.shape[1])
            for errors in word_errors
        ]
        next_positions = np.setdiff1d(np.arange(len(observed)), batch.offsets)
        return (
            np.array(feature_gradients, np.float32),
            observed[next_positions - 1].T @ observed[next_positions]
            - expected_transitions,
        )

    def _potentials(self, word_ids: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
        scores = np.array(
            [np.bincount(word_ids, weights[feature_ids]) for weights in self.weights]
        )
        return np.exp(scores - scores.max(axis=0)).T.copy()

    def _features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word ids and feature ids. Every word has at least one feature."""
        chars = decode_code_points(words)
        char_word_ids = offsets_to_row_indices(chars.offsets)
        starts = np.arange(len(char_word_ids))
        remaining_chars = chars.offsets[1:][char_word_ids] - np.arange(
            len(char_word_ids)
        )
        lexicon_ids = pc.index_in(words, self.lexicon).fill_null(-1).to_numpy()
        word_ids = [np.flatnonzero(lexicon_ids >= 0)]
        feature_ids = [lexicon_ids[lexicon_ids >= 0] + 2**_FEATURE_HASH_BITS]

        hashes = np.zeros(len(starts), np.uint64)
        for length in range(1, _MAX_AFFIX_LENGTH + 1):
            in_bounds = remaining_chars >= length
            starts = starts[in_bounds]
            remaining_chars = remaining_chars[in_bounds]
            char_word_ids = char_word_ids[in_bounds]
            hashes = (
                hashes[in_bounds] + chars.points[starts + length - 1]
            ) * _HASH_MULTIPLIER
            is_prefix = starts == chars.offsets[char_word_ids]
            is_suffix = remaining_chars == length
            ngram_slice = slice(None if length <= _MAX_NGRAM_LENGTH else 0)
            for feature_type, selector in enumerate(
                [is_prefix, is_suffix, ngram_slice]
            ):
                word_ids.append(char_word_ids[selector])
                feature_ids.append(
                    (
                        (hashes[selector] + feature_type) * _HASH_MULTIPLIER
                        >> np.uint64(64 - _FEATURE_HASH_BITS)
                    ).view(np.int64)
                )
        return np.concatenate(word_ids), np.concatenate(feature_ids)


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected transition counts summed over all sequences.

    ``potentials`` (position by label) and ``transitions`` (label to label) are exponentiated scores.
    """
    is_boundary = np.zeros(len(potentials) + 1, bool)
    is_boundary[offsets] = True
    forward = _forward_pass(potentials, transitions, is_boundary[:-1])
    backward = _forward_pass(potentials[::-1], transitions.T, is_boundary[:0:-1])[::-1]

    next_backward = np.roll(backward, -1, axis=0)
    backward_messages = next_backward @ transitions.T
    backward_messages[is_boundary[1:]], next_backward[is_boundary[1:]] = 1, 0
    forward /= _fast_sum(forward * backward_messages)
    return forward * backward_messages, transitions * (forward.T @ next_backward)


def _forward_pass(
    potentials: np.ndarray, transitions: np.ndarray, is_sequence_start: np.ndarray
) -> np.ndarray:
    """Return the label probabilities at each position, given the sequence up to and including that position."""

    def advance(beliefs: np.ndarray, positions: slice | np.ndarray) -> np.ndarray:
        beliefs = beliefs @ transitions
        beliefs[is_sequence_start[positions]] = 1
        beliefs *= potentials[positions]
        return beliefs / _fast_sum(beliefs)

    def beliefs_differ(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return _fast_sum(np.abs(left - right))[:, 0] > 1e-14

    return run_recurrence(
        advance, len(potentials), np.ones(len(transitions)), beliefs_differ
    )


def _fast_sum(matrix: np.ndarray) -> np.ndarray:
    """Sum each row using a matrix product, which is much faster than ``sum`` for short rows."""
    return matrix @ np.ones((matrix.shape[1], 1))
