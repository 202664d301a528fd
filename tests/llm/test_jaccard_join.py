import random
import re
from itertools import combinations

import pytest

from barspark.llm.jaccard_join import JaccardJoin
from tests.llm.support import collect_by_doc_id, documents, generate_text, table
from tests.support import values


def shingles(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_jaccard_join(texts, threshold_percent, width):
    """Return each text's component ID and degree, plus the edges between first occurrences of each shingle set."""
    shingle_sets = [shingles(text, width) for text in texts]
    components, degrees, edges = (
        list(range(len(shingle_sets))),
        [0] * len(shingle_sets),
        [],
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            merged = components[i], components[j]
            components = [
                min(merged) if label in merged else label for label in components
            ]
            if (shingle_sets.index(left), shingle_sets.index(right)) == (i, j):
                edges.append(
                    (i, j, pytest.approx(len(left & right) / len(left | right)))
                )
    return components, degrees, edges


def generate_near_duplicates(seed, count):
    """Generate texts by applying small edits to earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(i, size).split()
        for i, size in enumerate([3, 20, 34, 66, 70, 130])
    ]
    while len(texts) < count:
        words = list(rng.choice([rng.choice(texts), texts[4]]))
        for _ in range(rng.randint(0, 2)):
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randint(0, 2)] = generate_text(
                rng.randint(0, 9), rng.randint(0, 3), "bb"
            ).split()
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, count)]


@pytest.mark.parametrize(
    "percent, width, part_sets", [(75, 5, 256), (75, 5, 3), (40, 2, 12)]
)
def test_groups_and_pairs_match_brute_force(spark, percent, width, part_sets):
    texts = generate_near_duplicates(part_sets, 220)
    components, degrees, edges = brute_force_jaccard_join(texts, percent, width)
    join = JaccardJoin(
        documents(spark, texts), percent / 100, width, part_sets, block_bytes=8000
    )
    shingle_counts = [len(shingles(text, width)) for text in texts]
    assert collect_by_doc_id(join.groups(), "n_shingles", "component_id") == list(
        zip(shingle_counts, components)
    )
    assert values(join.pairs(), "doc_id", "other_id", "jaccard") == edges
    assert collect_by_doc_id(join.link_counts(), "n_links") == degrees


def test_handles_short_empty_and_near_threshold_texts(spark):
    words = generate_text(1, 8).split()
    texts = [
        "a B",
        " A\t\x0bb\n",
        "a b c",
        "É",
        "é",
        None,
        "",
        " ",
        *(" ".join(words[:n]) for n in (8, 7, 6)),
    ]
    actual = collect_by_doc_id(
        JaccardJoin(documents(spark, texts)).groups(), "n_shingles", "component_id"
    )
    assert actual == [
        (1, 0),
        (1, 0),
        (1, 2),
        (1, 3),
        (1, 4),
        (0, 5),
        (0, 6),
        (0, 7),
        (4, 8),
        (3, 8),
        (2, 10),
    ]


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 60) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a + " x"),
        (None, text_a),
        (5, text_b),
        (None, text_c),
    ]
    rows += [(None, text_c + " y"), (9, None)]
    deduplicated = (
        JaccardJoin(table(spark, "doc_id BIGINT, text STRING", rows))
        .survivors()
        .collect()
    )
    assert len(deduplicated) == 4
    assert {
        (row.doc_id, row.text and row.text.removesuffix(" y")) for row in deduplicated
    } == {*rows[4:6], rows[0], rows[7]}


def test_join_cost_is_linear_for_large_groups_near_threshold(spark, monkeypatch):
    tile_row_counts = []
    original_join_tiles = JaccardJoin._join_tiles

    def spy_join_tiles(join, tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_join_tiles(join, tiles_df, *args)

    monkeypatch.setattr(JaccardJoin, "_join_tiles", spy_join_tiles)
    above_threshold = [f"{generate_text(1, 80)} copy{i}" for i in range(1200)]
    below_threshold = [
        f"{generate_text(2, 68)} {' '.join(f'own{i}-{j}' for j in range(13))}"
        for i in range(600)
    ]
    groups = JaccardJoin(
        documents(spark, above_threshold + below_threshold), part_sets=20
    ).groups()
    assert collect_by_doc_id(groups, "component_id") == [0] * 1200 + list(
        range(1200, 1800)
    )
    assert sum(tile_row_counts) <= 3 * len(above_threshold)


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark):
    schema = "doc_id BIGINT, text STRING, source STRING"
    rows = [(1, "the same text", source) for source in "abcd"]
    input_dfs = (
        table(spark, schema, ordering).coalesce(1) for ordering in (rows, rows[::-1])
    )
    forward, reverse = (
        collect_by_doc_id(JaccardJoin(docs).survivors(), "source") for docs in input_dfs
    )
    assert forward == reverse and len(forward) == 1
