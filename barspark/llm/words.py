"""Functions that split texts into words. Each returns a flat array of words and per-text offsets into it."""

import re
import sys
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barspark.llm.ragged import (
    binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    string_bytes,
)

OTHER, LETTER, NUMBER, SPACE = range(4)

# The characters with Unicode's White_Space property.
_WHITE_SPACE = np.r_[
    0x09:0x0E,
    0x20,
    0x85,
    0xA0,
    0x1680,
    0x2000:0x200B,
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

# English contraction suffixes that byte-level tokenizers keep attached to their apostrophe.
_CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]


class DecodedTexts(NamedTuple):
    """Code points with per-text ``offsets``. ``byte_offsets`` locates each code point in the UTF-8 ``data``."""

    points: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    byte_offsets: np.ndarray

    def cut(self, offsets: np.ndarray) -> pa.Array:
        return binary_array(self.data, self.byte_offsets[offsets])


def decode_code_points(texts: pa.Array) -> DecodedTexts:
    data, offsets = string_bytes(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    return DecodedTexts(
        code_points, np.searchsorted(byte_offsets, offsets), data, byte_offsets
    )


def build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, using Arrow's Unicode tables."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    decoded = decode_code_points(
        pa.array([str(code_points.astype("<u4"), "utf-32-le")])
    )
    chars = decoded.cut(np.arange(len(code_points) + 1)).cast(pa.string())
    class_table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    class_table[code_points[np.asarray(pc.utf8_is_alpha(chars))]] = LETTER
    class_table[code_points[np.asarray(pc.utf8_is_numeric(chars))]] = NUMBER
    class_table[_WHITE_SPACE] = SPACE
    return class_table


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_non_empty),
        lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()],
    )


def extract_alphabetic_words(
    texts: pa.Array, class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased runs of letters, the per-text offsets, and each run's (start, end) span in its text.

    Runs adjacent to a digit, as in hashes and serial numbers, are dropped unless the text has no other words.
    """
    chars = decode_code_points(pc.utf8_lower(texts))
    classes = class_table[chars.points]
    boundaries = np.flatnonzero(_find_class_boundaries(classes, chars.offsets))
    classes = classes[boundaries[:-1]]
    text_idx = offsets_to_row_indices(np.searchsorted(boundaries, chars.offsets))
    is_word = classes == LETTER
    same_text = text_idx[1:] == text_idx[:-1]
    is_word[1:] &= ~(same_text & (classes[:-1] == NUMBER))
    is_word[:-1] &= ~(same_text & (classes[1:] == NUMBER))
    has_words = np.bincount(text_idx[is_word], minlength=len(texts)) > 0
    run_idx = np.flatnonzero(np.where(has_words[text_idx], is_word, classes == LETTER))
    offsets = np.searchsorted(boundaries[run_idx], chars.offsets)
    spans = np.stack([boundaries[run_idx], boundaries[run_idx + 1]]) - np.repeat(
        chars.offsets[:-1], np.diff(offsets)
    )
    return chars.cut(boundaries).take(run_idx), offsets, spans


def pretokenize_byte_level(
    texts: pa.Array, class_table: np.ndarray, added_tokens: Sequence[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words using byte-level BPE pre-tokenization rules. Every byte is preserved.

    A word is a run of letters, of digits or of other symbols, with an optional leading space; a
    contraction such as ``'ll``; or the remainder of a whitespace run. Each occurrence of one of the
    ``added_tokens`` becomes a single word and acts as a text boundary.
    """
    chars = decode_code_points(texts)
    added_spans = _find_all(chars, added_tokens)
    text_boundaries = np.concatenate([chars.offsets, added_spans.ravel()])
    is_text_boundary = np.zeros(len(chars.points) + 1, bool)
    is_text_boundary[text_boundaries] = True

    classes = class_table[chars.points]
    is_word_boundary = _find_class_boundaries(classes, text_boundaries)
    last_spaces = np.flatnonzero(
        (classes == SPACE) & is_word_boundary[1:] & ~is_text_boundary[1:]
    )
    is_word_boundary[last_spaces] = True
    is_word_boundary[last_spaces + 1] = chars.points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((chars.points == ord("'")) & is_word_boundary[:-1])
    for suffix in _CONTRACTIONS:
        ends = apostrophes + 1
        for letter in suffix:
            ends = ends[~is_text_boundary[ends]]
            ends = ends[chars.points[ends] == ord(letter)] + 1
        is_word_boundary[ends - len(suffix)] = False
        is_word_boundary[ends] = True

    is_word_boundary[
        ranges(added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1)
    ] = False
    word_offsets = np.flatnonzero(is_word_boundary)
    return chars.cut(word_offsets), np.searchsorted(word_offsets, chars.offsets)


def _find_class_boundaries(
    classes: np.ndarray, text_boundaries: np.ndarray
) -> np.ndarray:
    is_boundary = np.zeros(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_boundaries] = True
    return is_boundary


def _find_all(chars: DecodedTexts, strings: Sequence[bytes]) -> np.ndarray:
    """Return the (start, end) span of each leftmost-longest match of ``strings``. Matches never cross texts."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(strings, key=len, reverse=True))) or b"(?!)"
    )
    text_spans = pairwise(chars.byte_offsets[chars.offsets].tolist())
    match_spans = [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(chars.data, start, end)
    ]
    return np.searchsorted(
        chars.byte_offsets, np.array(match_spans, np.int64).reshape(-1, 2)
    )
