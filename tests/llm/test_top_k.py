import math
import random

import numpy as np
import pytest

from barspark.llm import top_k
from barspark.llm.top_k import _iter_partial_scores, quantise, top_k_search
from tests.llm.support import table
from tests.support import values

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_top_k(queries, vectors, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in vectors
            if id_ != query_id
        ]
        results += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def run_top_k_search(spark, queries, vectors, **options):
    result_df = top_k_search(
        table(spark, VECTORS_SCHEMA, queries),
        table(spark, VECTORS_SCHEMA, vectors),
        **options,
    )
    return values(result_df, "query_id", "rank", "vec_id", "score")


@pytest.mark.parametrize("spread, slices", [(2, 2), (1000, 3), (2**28, 2)])
def test_tiled_search_matches_brute_force_with_ties_and_duplicate_vectors(
    spark, spread, slices
):
    rng = random.Random(spread)
    rows = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(7)])
        for vec_id in range(400)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in range(400, 600)]
    options = {"k": 5, "slices": slices, "block_components": 200}
    assert run_top_k_search(spark, rows[::10], rows, **options) == brute_force_top_k(
        rows[::10], rows, 5
    )


def test_handles_fewer_than_k_results_ragged_vectors_and_negative_scores(spark):
    rows = [(1, [-1, -2, -3]), (2, [-5]), (3, []), (4, [1, 1])]
    dirty_rows = [(None, [9]), (5, None), (6, [None, 1]), (4, [1, 1]), (4, [0, 7])]
    assert run_top_k_search(spark, [rows[3], *dirty_rows], rows + dirty_rows) == [
        (4, 1, 3, 0),
        (4, 2, 1, -3),
        (4, 3, 2, -5),
    ]
    assert run_top_k_search(spark, [], rows) == run_top_k_search(spark, rows, []) == []


def test_pruning_skips_most_scores_without_losing_results(spark, monkeypatch):
    score_count = spark.sparkContext.accumulator(0)
    original_score = top_k._score
    monkeypatch.setattr(
        top_k,
        "_score",
        lambda *args: score_count.add(int(args[1].sum())) or original_score(*args),
    )
    rows = list(
        enumerate(np.random.default_rng(1).integers(-300, 300, (10_000, 32)).tolist())
    )
    assert run_top_k_search(spark, rows[:20], rows) == brute_force_top_k(
        rows[:20], rows, 10
    )
    assert 0 < score_count.value < 0.04 * 2 * 20 * len(rows)


def test_returns_lowest_ids_when_all_scores_tie(spark):
    rows = [(i, [i, -i, 0]) for i in range(3000)]
    queries = [(-1, [1, 1]), rows[0], (-2, [0, 0, 0, 0, 9])]
    assert run_top_k_search(spark, queries, rows, k=2) == sorted(
        brute_force_top_k(queries, rows, 2)
    )


def test_raises_on_potential_score_overflow():
    with pytest.raises(OverflowError):
        list(_iter_partial_scores(np.array([[2**40]]), np.array([[2**40]]), 2))


def test_quantise_floors_values_and_drops_invalid_vectors(spark):
    rows = enumerate([[0.5, -0.0001], None, [None, 1.0], [math.nan], [-math.inf], []])
    quantised_df = quantise(
        table(spark, "vec_id BIGINT, embedding ARRAY<FLOAT>, vector STRING", rows)
    )
    assert values(quantised_df, "vec_id", "vector") == [(0, [512, -1]), (5, [])]
