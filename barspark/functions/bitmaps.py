"""Daily bitmaps of per-bar flags, packed 64 per ``BIGINT``, and SQL expressions for word-level operations on them.

A bitmap is an array of words. Bit ``n % 64`` of word ``n DIV 64`` corresponds to ``times[n]``, and the
padding bits after the day's last bar are zero.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_WORD_INDICES = "sequence(0, shiftright(size(times) - 1, 6))"
_VALID_BITS_MASK = (
    "shiftrightunsigned(-1L, greatest(64 * word_no + 64 - size(times), 0))"
)

ALL_ONES = f"transform({_WORD_INDICES}, word_no -> {_VALID_BITS_MASK})"
ALL_ZEROS = "array_repeat(0L, shiftright(size(times) + 63, 6))"


def bitmap_and(left: str, right: str) -> str:
    return f"zip_with({left}, {right}, (word, other_word) -> word & other_word)"


def bitmap_or(left: str, right: str) -> str:
    return f"zip_with({left}, {right}, (word, other_word) -> word | other_word)"


def all_of(bitmaps: str) -> str:
    return f"aggregate({bitmaps}, {ALL_ONES}, (so_far, bitmap) -> {bitmap_and('so_far', 'bitmap')})"


def any_of(bitmaps: str) -> str:
    return f"aggregate({bitmaps}, {ALL_ZEROS}, (so_far, bitmap) -> {bitmap_or('so_far', 'bitmap')})"


def bit_at(bitmap: str, bar_index: str) -> str:
    return f"bit_get({bitmap}[shiftright({bar_index}, 6)], {bar_index} & 63)"


def count_set_bits(bitmap: str) -> str:
    return f"aggregate({bitmap}, 0L, (so_far, word) -> so_far + bit_count(word))"


def first_time(bitmap: str) -> str:
    """Return SQL for the timestamp of the first flagged bar, or null if no bit is set."""
    return _flagged_time(
        bitmap,
        "array_min",
        "length(bin(word)) - length(trim(TRAILING '0' FROM bin(word)))",
    )


def last_flagged_time(bitmap: str) -> str:
    return _flagged_time(bitmap, "array_max", "length(bin(word)) - 1")


def extract_bitmap(
    bitmaps: str, bitmap_index: str, day_bar_count: str, bar_offset: str
) -> str:
    """Return SQL that extracts one of a day's packed bitmaps, sliced to the ``times`` starting at ``bar_offset``."""
    num_words = f"shiftright({day_bar_count} + 63, 6)"
    word_index = f"{bitmap_index} * {num_words} + shiftright({bar_offset}, 6) + word_no"
    # Shift amounts are taken modulo 64.
    carry_bits = f"IF({bar_offset} & 63 = 0, 0L, shiftleft(coalesce(get({bitmaps}, {word_index} + 1), 0L), -{bar_offset}))"
    shifted_word = f"(shiftrightunsigned({bitmaps}[{word_index}], {bar_offset}) | {carry_bits}) & {_VALID_BITS_MASK}"
    full_bitmap = f"slice({bitmaps}, {bitmap_index} * {num_words} + 1, {num_words})"
    return f"IF(size(times) = {day_bar_count}, {full_bitmap}, transform({_WORD_INDICES}, word_no -> {shifted_word}))"


def pack_bitmaps(
    flag_arrays: Iterable[np.ndarray], num_bitmaps: int, day_offsets: np.ndarray
) -> pa.Array:
    """Pack ``num_bitmaps`` arrays of per-bar flags into one list of concatenated bitmaps per day."""
    words_per_day = (np.diff(day_offsets) + 63) // 64
    word_offsets = np.concatenate([[0], np.cumsum(words_per_day)])
    bit_indices = _bit_offsets(day_offsets, word_offsets)
    strides = np.repeat(words_per_day, words_per_day)
    target_indices = np.arange(word_offsets[-1]) + (num_bitmaps - 1) * np.repeat(
        word_offsets[:-1], words_per_day
    )
    bits = np.zeros(64 * word_offsets[-1], bool)
    words = np.empty(num_bitmaps * word_offsets[-1], np.int64)
    for bitmap_index, flags in enumerate(flag_arrays):
        bits[bit_indices] = flags
        words[target_indices + bitmap_index * strides] = np.packbits(
            bits, bitorder="little"
        ).view("<i8")
    return pa.ListArray.from_arrays(
        pa.array(num_bitmaps * word_offsets, pa.int32()), words
    )


def unpack_bitmaps(
    words: np.ndarray, num_bitmaps: int, day_offsets: np.ndarray
) -> list[np.ndarray]:
    """Unpack words in the ``pack_bitmaps`` layout into ``num_bitmaps`` arrays of per-bar flags."""
    bars_per_day = np.diff(day_offsets)
    words_per_day = (bars_per_day + 63) // 64
    bits = np.unpackbits(words.astype("<i8").view(np.uint8), bitorder="little").view(
        bool
    )
    bit_indices = _bit_offsets(
        day_offsets, num_bitmaps * np.concatenate([[0], np.cumsum(words_per_day)])
    )
    strides = np.repeat(64 * words_per_day, bars_per_day)
    return [
        bits[bit_indices + bitmap_index * strides]
        for bitmap_index in range(num_bitmaps)
    ]


def iter_unpacked_bitmaps(
    words: np.ndarray,
    num_bitmaps: int,
    day_offsets: np.ndarray,
    bar_indices: np.ndarray,
) -> Iterator[np.ndarray]:
    """Like ``unpack_bitmaps``, but unpack one bitmap at a time and yield only the flags at ``bar_indices``."""
    words_per_day = (np.diff(day_offsets) + 63) // 64
    word_offsets = np.concatenate([[0], np.cumsum(words_per_day)])
    bit_indices = _bit_offsets(day_offsets, word_offsets)[bar_indices]
    strides = np.repeat(words_per_day, words_per_day)
    source_indices = np.arange(word_offsets[-1]) + (num_bitmaps - 1) * np.repeat(
        word_offsets[:-1], words_per_day
    )
    for bitmap_index in range(num_bitmaps):
        bitmap_words = words[source_indices + bitmap_index * strides].astype("<i8")
        yield np.unpackbits(bitmap_words.view(np.uint8), bitorder="little").view(bool)[
            bit_indices
        ]


def unpack_daily_bitmap(
    words: np.ndarray, word_offsets: np.ndarray, day_offsets: np.ndarray
) -> np.ndarray:
    """Unpack one bitmap per day into a single array of per-bar flags."""
    bits = np.unpackbits(words.astype("<i8").view(np.uint8), bitorder="little").view(
        bool
    )
    return bits[_bit_offsets(day_offsets, word_offsets)]


def _bit_offsets(day_offsets: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    return np.arange(day_offsets[-1]) + np.repeat(
        (64 * word_offsets - day_offsets)[:-1], np.diff(day_offsets)
    )


def _flagged_time(bitmap: str, agg_func: str, bit_index: str) -> str:
    bar_index = f"IF(word = 0, NULL, 64 * word_no + {bit_index})"
    return (
        f"get(times, {agg_func}(transform({bitmap}, (word, word_no) -> {bar_index})))"
    )
