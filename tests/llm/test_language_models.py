import math
import re
import statistics
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from barspark.llm import context_tree
from barspark.llm.context_tree import context_tree_model, count_grams
from barspark.llm.queries import language_model_scores
from barspark.llm.scoring import score_texts
from barspark.llm.unigram import count_tokens, unigram_model
from tests.llm.support import collect_by_doc_id, documents, read_sample_rows


def iter_bit_contexts(text, depth):
    """Yield ``(prefix, context, bit)`` for each bit, with its in-byte prefix and preceding bytes, most recent first."""
    data = b"\xff" * depth + text.encode().lower() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[pos - depth : pos][::-1], int(bits[bit_index])


def weighted(observations, level=0):
    """Compute the exact context tree weighting (CTW) probability of ``(context, bit)`` pairs from its definition."""
    kt_estimate = Fraction(1)
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in observations:
        kt_estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
        children[context[level : level + 1]].append((context, bit))
    if not observations or b"" in children:
        return kt_estimate
    return (
        kt_estimate
        + math.prod(weighted(child, level + 1) for child in children.values())
    ) / 2


@pytest.mark.parametrize(
    ("depth", "shard_grams"), [(2, 1 << 16), (4, 1 << 16), (3, 5), (6, 5)]
)
def test_context_tree_scores_match_reference(spark, monkeypatch, depth, shard_grams):
    monkeypatch.setattr(context_tree, "_GRAMS_PER_SHARD", shard_grams)
    training_texts = ["abab Abé", "abab Abé", "bba", "", None]
    texts = ["abab", "ba z€", "", None, "abab Abé"]
    observations = defaultdict(list)
    for text in training_texts:
        for prefix, context, bit in iter_bit_contexts(text or "", depth):
            observations[prefix].append((context, bit))
    expected = [
        sum(
            math.log10(
                weighted([*observations[prefix], (context, bit)])
                / weighted(observations[prefix])
            )
            for prefix, context, bit in iter_bit_contexts(text or "", depth)
        )
        for text in texts
    ]
    model = context_tree_model(
        count_grams(documents(spark, training_texts), depth), depth
    )
    assert collect_by_doc_id(
        score_texts(documents(spark, texts), [model]), "score"
    ) == pytest.approx(expected, rel=1e-10)


def test_skewed_two_byte_context_is_split_across_shards(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "_GRAMS_PER_SHARD", 1000)
    max_shard_sizes = []
    original_one_per_task = context_tree.one_per_task

    def spy_one_per_task(df, shard_id, num_shards):
        max_shard_sizes.append(
            df.groupBy(shard_id).count().selectExpr("max(count)").first()[0]
        )
        return original_one_per_task(df, shard_id, num_shards)

    monkeypatch.setattr(context_tree, "one_per_task", spy_one_per_task)
    skewed_df = spark.range(10_000).selectExpr(
        f"id * {256**3} + {int.from_bytes(b'e t')} AS gram", "1L AS count"
    )
    probabilities_df, size = context_tree._compute_mixture_probabilities(skewed_df, 4)
    assert probabilities_df.where("array_min(chance) > 0.99").count() == size == 10_000
    assert len(max_shard_sizes) == 3 and max(max_shard_sizes) < 2000


def test_extracts_ngrams_once_per_block(spark):
    texts_processed = spark.sparkContext.accumulator(0)
    docs = documents(spark, [f"text {i}" for i in range(20)])
    model = context_tree_model(count_grams(docs))
    original_in_texts = model.events.in_texts
    spy_events = model.events._replace(
        in_texts=lambda texts: texts_processed.add(len(texts))
        or original_in_texts(texts)
    )
    assert (
        len(
            collect_by_doc_id(
                score_texts(docs, [model._replace(events=spy_events)]), "score"
            )
        )
        == texts_processed.value
        == 20
    )


def test_chunked_ngram_extraction_matches_unchunked(monkeypatch):
    texts = pa.array(["abcdefgh", "", "é", "xyz" * 9])
    ((expected_ngrams, expected_offsets),) = context_tree._iter_grams(texts, 4)
    monkeypatch.setattr(context_tree, "_GRAMS_AT_ONCE", 5)
    chunks = list(context_tree._iter_grams(texts, 4))
    assert (
        np.concatenate([ngrams for ngrams, _ in chunks]).tolist()
        == expected_ngrams.tolist()
    )
    assert sum(offsets for _, offsets in chunks).tolist() == expected_offsets.tolist()


def test_models_are_uniform_without_training_data(spark):
    empty_df = documents(spark, [])
    models = [
        unigram_model(count_tokens(empty_df)),
        context_tree_model(count_grams(empty_df)),
    ]
    scored_df = score_texts(documents(spark, ["a b", None]), models)
    assert collect_by_doc_id(
        scored_df, "n_tokens", "n_known", "base_score", "bits_per_byte"
    ) == [(3, 0, 0, 8), (1, 0, 0, 8)]


def test_scores_are_independent_of_block_size(spark):
    docs = documents(
        spark, [f"A\x0b{'word ' * i}É\x1c{i}" for i in range(60)] + ["same"] * 30
    )
    models = [unigram_model(count_tokens(docs.where("doc_id % 2 = 0")))]
    columns = "n_tokens", "n_known", "base_score"
    large_block_scores, small_block_scores = (
        collect_by_doc_id(score_texts(docs, models, block_bytes=size), *columns)
        for size in (10**9, 300)
    )
    assert large_block_scores == small_block_scores and large_block_scores[1][:2] == (
        4,
        3,
    )


def test_report_matches_reference_counts_and_context_tree_compresses_held_out_text(
    spark, sample_dir
):
    rows = read_sample_rows(sample_dir)
    tokens_by_doc = [
        [*re.findall(rb"[^\x20\x09-\x0D]+", row["text"].encode().lower()), None]
        for row in rows
    ]
    held_out = [zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1 for row in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokens_by_doc, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()

    scored_rows = (
        language_model_scores(spark, sample_dir).toArrow().sort_by("doc_id").to_pylist()
    )
    for actual, tokens, is_held_out in zip(
        scored_rows, tokens_by_doc, held_out, strict=True
    ):
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        assert list(actual.values())[1:6] == [
            is_held_out,
            len(tokens),
            n_known,
            total,
            pytest.approx(base_score),
        ]
    assert (
        statistics.median(
            actual["bits_per_byte"] for actual in scored_rows if actual["held_out"]
        )
        < 2.6
    )
