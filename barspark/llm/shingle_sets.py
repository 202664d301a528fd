"""Word shingle sets, ordered by ascending document frequency across the corpus.

Each shingle is identified by a 58-bit fingerprint. Document frequencies are aggregated on a shorter
hash key, the *slot*, which halves the largest shuffle. Slot collisions only overestimate frequencies:
the ordering stays consistent across documents, which is all that prefix filtering requires.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from barspark.llm.batches import (
    select_text_and_passthrough,
    compute_slices,
    result_schema,
    text_slices,
    expand_passthrough_columns,
)
from barspark.llm.blocks import TextBlocks, one_per_task
from barspark.llm.inputs import ROW_KEY_SQL
from barspark.llm.ragged import (
    binary_array,
    list_array,
    lengths_to_offsets,
    ranges,
    row_sums,
    run_offsets,
    string_bytes,
)
from barspark.llm.thresholds import ceiling
from barspark.llm.words import split_on_whitespace
from barspark.session import get_shuffle_partitions

BLOCK_BYTES = 16 << 20

_FINGERPRINT_BITS = 58
_MAX_LEVEL = 31
_OUTPUTS = {"size": "bigint", "digest": "binary", "tokens": "array<bigint>"}


def build_frequency_ordered_sets(
    docs: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``row_key`` with the ``size``, ``digest`` and ordered ``tokens`` of its shingle set.

    A token packs the log2 document frequency into its high bits and the fingerprint into its low bits.
    Shingles unique to one row would sort first and are omitted. Most rows have too many unique shingles
    to reach ``threshold`` with any other row; these get no tokens and a null digest.
    """
    input_df = select_text_and_passthrough(
        docs.selectExpr(f"{ROW_KEY_SQL} AS row_key", "text"), ["row_key"], _OUTPUTS
    )
    blocks = TextBlocks(input_df, block_bytes)
    num_buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(blocks.total_bytes / block_bytes),
    )

    def compute_slots(fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints >> 32) % num_buckets << 32 | fingerprints & 0xFFFFFFFF

    def count_block_slots(batches: Iterator[pa.RecordBatch]) -> pa.Table:
        slot_batches = (
            compute_slots(compute_fingerprint_sets(batch["text"], shingle_size)[0])
            for batch in text_slices(batches)
        )
        return _count_slots_by_bucket(slot_batches)

    def build_block_sets(block: pa.Table, repeated_slots: pa.Table) -> pa.Table:
        keys, _ = _unpack_binary(repeated_slots["keys"], np.uint32)
        log_freqs, offsets = _unpack_binary(repeated_slots["levels"], np.uint8)
        slot_index = pd.Index(
            np.repeat(np.asarray(repeated_slots["bucket"], np.int64), np.diff(offsets))
            << 32
            | keys
        )
        log_freqs = np.append(log_freqs, 0)

        def build_batch_sets(texts: pa.Array) -> dict:
            fingerprints, set_offsets = compute_fingerprint_sets(texts, shingle_size)
            positions = slot_index.get_indexer(compute_slots(fingerprints))
            return _build_ordered_sets(
                fingerprints, log_freqs[positions], set_offsets, threshold
            )

        return pa.Table.from_batches(
            compute_slices(block.to_batches(), build_batch_sets)
        )

    partial_counts = blocks.ask(
        count_block_slots, "bucket INT, keys BINARY, counts BINARY"
    )
    by_bucket = one_per_task(partial_counts, "bucket", num_buckets)
    repeated_slots = by_bucket.applyInArrow(
        _find_repeated_slots, "block INT, bucket INT, keys BINARY, levels BINARY"
    )
    return expand_passthrough_columns(
        blocks.deliver(
            repeated_slots, build_block_sets, result_schema(input_df, _OUTPUTS)
        )
    )


def compute_fingerprint_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle fingerprints of each text as flat values and row offsets."""
    words, offsets = split_on_whitespace(texts)
    words = words.cast(pa.binary()).dictionary_encode()
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(word) for word in words.dictionary.to_pylist()],
        np.uint64,
    )
    padded = np.insert(
        hashes[words.indices.to_numpy()], np.repeat(offsets[1:], shingle_size - 1), 0
    )
    num_windows = len(padded) - shingle_size + 1
    factors = (
        np.uint64(xxhash.xxh3_64_intdigest(b"", seed=position) | 1)
        for position in range(shingle_size)
    )
    window_hashes = sum(
        padded[position : position + num_windows] * factor
        for position, factor in enumerate(factors)
    )
    window_hashes = (window_hashes >> np.uint64(64 - _FINGERPRINT_BITS)).view(np.int64)

    lengths = np.diff(offsets)
    lengths = np.maximum(lengths - shingle_size + 1, lengths > 0)
    fingerprints = window_hashes[
        ranges(offsets[:-1] + np.arange(len(texts)) * (shingle_size - 1), lengths)
    ]
    offsets = lengths_to_offsets(lengths)
    _sort_within_rows(fingerprints, offsets)
    is_first_occurrence = np.zeros(len(fingerprints) + 1, bool)
    is_first_occurrence[run_offsets(fingerprints)] = is_first_occurrence[offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return fingerprints[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _count_slots_by_bucket(slot_batches: Iterable[np.ndarray]) -> pa.Table:
    """Count slot occurrences in a block and pack the counts into one row per aggregation bucket."""
    slots = np.concatenate(list(slot_batches))
    slots.sort()
    runs = run_offsets(slots)
    slots = slots[runs[:-1]]
    counts = np.diff(runs).astype(np.uint32)
    offsets = run_offsets(slots >> 32)
    buckets = (slots[offsets[:-1]] >> 32).astype(np.int32)
    keys = binary_array(slots.astype(np.uint32), offsets)
    return pa.table(
        {"bucket": buckets, "keys": keys, "counts": binary_array(counts, offsets)}
    )


def _find_repeated_slots(packets: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return each block's slots that occur more than once in the corpus."""
    keys, offsets = _unpack_binary(packets["keys"], np.uint32)
    key_codes = pd.factorize(keys)[0]
    totals = np.bincount(key_codes, _unpack_binary(packets["counts"], np.uint32)[0])
    log_freqs = np.minimum(np.log2(totals), _MAX_LEVEL).astype(np.uint8)[key_codes]
    repeated = np.flatnonzero(log_freqs)
    offsets = np.searchsorted(repeated, offsets)
    columns = {
        "keys": binary_array(keys[repeated], offsets),
        "levels": binary_array(log_freqs[repeated], offsets),
    }
    return pa.table(
        {"block": packets["block"], "bucket": packets["bucket"], **columns}
    ).filter(np.diff(offsets) > 0)


def _build_ordered_sets(
    fingerprints: np.ndarray,
    log_freqs: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
) -> dict:
    sizes = np.diff(offsets)
    shared_counts = row_sums(log_freqs > 0, offsets)
    candidate_mask = (sizes > 0) & (shared_counts >= ceiling(sizes, threshold))
    token_mask = (log_freqs > 0) & np.repeat(candidate_mask, sizes)
    tokens = log_freqs[token_mask] << _FINGERPRINT_BITS | fingerprints[token_mask]
    token_offsets = lengths_to_offsets(shared_counts * candidate_mask)
    _sort_within_rows(tokens, token_offsets)
    digests = [
        xxhash.xxh3_128_digest(fingerprints[start:end]) if is_candidate else None
        for (start, end), is_candidate in zip(pairwise(offsets), candidate_mask)
    ]
    return {
        "size": sizes,
        "digest": pa.array(digests, pa.binary()),
        "tokens": list_array(tokens, token_offsets),
    }


def _sort_within_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def _unpack_binary(
    packed: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = string_bytes(packed.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
