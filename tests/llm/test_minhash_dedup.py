import random
from itertools import combinations

import numpy as np
import pytest

from barspark.llm.minhash_dedup import MinHashDedup, union_find
from barspark.llm.queries import minhash_groups
from barspark.llm.ragged import lengths_to_offsets
from barspark.llm.super_minhash import (
    EMPTY_SLOT,
    choose_banding,
    draw,
    compute_signatures,
)
from barspark.operators import lookup
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    generate_text,
    run_reference_sql,
    table,
)
from tests.support import assert_same_rows, values


def reference_signature(elements, num_slots):
    """Compute a SuperMinHash signature by shuffling all slots for each element, without early stopping."""
    signature = [EMPTY_SLOT] * num_slots
    for element in elements:
        permutation = list(range(num_slots))
        for rank in range(num_slots):
            random_bits = int(draw(np.array([element], np.uint64), rank)[0])
            swap_index = rank + ((random_bits >> 32) * (num_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | random_bits % 2**32
            )
    return signature


def brute_force_groups(texts, threshold_percent=80, width=4):
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in ((text or "").encode().lower().split() for text in texts)
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= threshold_percent * len(shingle_sets[i] | shingle_sets[j]):
            merged = {labels[i], labels[j]}
            labels = [min(merged) if label in merged else label for label in labels]
    return [
        (len(shingles), label, label == doc_id)
        for doc_id, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def collect_groups(dedup):
    return collect_by_doc_id(dedup.groups(), "n_shingles", "component_id", "kept")


@pytest.mark.parametrize("slots", [1, 16, 300])
def test_early_stopping_does_not_change_signatures(slots):
    sizes = [0, 1, 2, 7, 0, 90]
    elements = np.random.default_rng(1).integers(2**58, size=sum(sizes))
    offsets = lengths_to_offsets(sizes)
    expected = [
        reference_signature(set_elements, slots)
        for set_elements in np.split(elements, offsets[1:-1])
    ]
    assert compute_signatures(elements, offsets, slots).tolist() == expected


def test_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    unions = np.random.default_rng(2).integers(2**58, size=(3000, 30))
    left_signatures, right_signatures = (
        compute_signatures(sets.ravel(), np.arange(3001) * 24, 128)
        for sets in (unions[:, :24], unions[:, 6:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.6, abs=0.002)
    assert estimates.var() < 0.6 * (0.6 * 0.4 / 128)


@pytest.mark.parametrize("size", [9, 900])
def test_band_collision_rate_matches_theoretical_probability(size):
    banding = choose_banding(0.8, 1e-7, 256)
    unions = np.random.default_rng(3).integers(2**58, size=(2000, size * 10 // 9))
    left_keys, right_keys = (
        banding.keys(compute_signatures(sets.ravel(), np.arange(2001) * size, 205))
        for sets in (unions[:, :size], unions[:, -size:])
    )
    assert banding == (41, 5)
    assert (left_keys == right_keys).mean() == pytest.approx(0.8**5, abs=0.01) and (
        left_keys == right_keys
    ).any(axis=1).all()


def test_banding_depends_on_threshold():
    assert choose_banding(1, 1e-7, 64) == (1, 64)
    assert choose_banding(0.5, 1e-7, 256) == (57, 2)
    with pytest.raises(ValueError, match="too few"):
        choose_banding(0.01, 1e-7, 256)


def test_union_find_merges_shuffled_chain_into_one_component():
    chain = np.random.default_rng(4).permutation(np.arange(2, 500))
    assert union_find(501, chain[:-1], chain[1:]).tolist() == [0, 1, *[2] * 498, 500]


@pytest.mark.parametrize(
    ("percent", "width", "part_sets", "broadcast_rows"),
    [(80, 4, 256, 10**6), (80, 4, 3, 0), (50, 2, 8, 10**6)],
)
def test_groups_match_brute_force(
    spark, monkeypatch, percent, width, part_sets, broadcast_rows
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(5)
    original = generate_text(1, 100)
    shared_prefix = generate_text(2, 60)
    words = generate_text(3, 400).split()
    texts = [apply_random_edits(original, rng.randrange(5), rng) for _ in range(80)]
    texts += [apply_random_edits(text, 1, rng) for text in texts[:40]]
    texts += [
        f"{shared_prefix} {generate_text(-i, rng.randrange(3, 40))}" for i in range(80)
    ]
    texts += [" ".join(words[start : start + 93]) for start in range(0, 300, 10)]
    texts += [
        None,
        "",
        " \t",
        "",
        "One two",
        "one\nTWO",
        "one two three",
        "É",
        "é",
        generate_text(4, 3000),
        generate_text(4, 2500),
    ]
    rng.shuffle(texts)
    dedup = MinHashDedup(
        documents(spark, texts), percent / 100, width, part_sets=part_sets
    )
    assert collect_groups(dedup) == brute_force_groups(texts, percent, width)


def test_links_pair_at_threshold_but_not_below(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [
        " ".join(doc_words)
        for doc_words in (words[:103], words[:83], words[150:253], words[150:232])
    ]
    expected = [(100, 0, True), (80, 0, False), (100, 2, True), (79, 3, True)]
    assert collect_groups(MinHashDedup(documents(spark, texts))) == expected


def test_skewed_buckets_use_few_tiles_per_set(spark, monkeypatch):
    """Each edited copy matches only the original, and the texts with a shared prefix have no near duplicates."""
    rng = random.Random(6)
    original = generate_text(1, 200)
    shared_prefix = generate_text(2, 150)
    texts = [apply_random_edits(original, 5, rng) for _ in range(1000)] + [original]
    texts += [f"{shared_prefix} {generate_text(-i, 30)}" for i in range(1000)]
    tile_row_counts = []
    original_verified = MinHashDedup._verified
    monkeypatch.setattr(
        MinHashDedup,
        "_verified",
        lambda dedup, df: tile_row_counts.append(df.count())
        or original_verified(dedup, df),
    )
    actual = collect_by_doc_id(
        MinHashDedup(documents(spark, texts), part_sets=16).groups(), "component_id"
    )
    assert actual == [0] * 1001 + list(range(1001, 2001))
    assert sum(tile_row_counts) < 2 * len(texts)


def test_deduplication_preserves_columns_and_is_independent_of_row_order(spark):
    text = generate_text(1, 100)
    rows = [
        (None, text, "a"),
        (7, text + " more", "b"),
        (7, text + " more", "c"),
        (9, text, "d"),
        (None, None, "e"),
    ]
    input_dfs = (
        table(spark, "doc_id INT, text STRING, label STRING", ordering)
        for ordering in (rows, rows[::-1])
    )
    forward, reverse = (
        values(MinHashDedup(docs).survivors(), *docs.columns) for docs in input_dfs
    )
    assert forward == reverse and forward in ([rows[4], rows[1]], [rows[4], rows[2]])


def test_report_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        minhash_groups(spark, sample_dir),
        run_reference_sql(sample_dir, "minhash_groups"),
    )
