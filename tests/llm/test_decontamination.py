import random

import pytest

from barspark.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    apply_bloom_filter,
)
from barspark.operators import lookup
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    generate_text,
    uses_python_udf,
    table,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def is_contaminated(text, item):
    ngram_size = min(5, len(item.split()))
    text_ngrams, item_ngrams = (
        {*zip(*(words[i:] for i in range(ngram_size)))}
        for words in (text.split(), item.split())
    )
    return 4 * len(text_ngrams & item_ngrams) >= 3 * len(item_ngrams)


@pytest.mark.parametrize("broadcast_rows", [lookup.MAX_BROADCAST_ROWS, 0])
def test_report_matches_brute_force_across_item_lengths(
    spark, broadcast_rows, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(5)
    items = [
        generate_text(size, size)
        for size in (1, 2, 4, 5, 6, 8, 12, 13, 20, 21, 36, 37, 70, 300)
    ]
    texts = []
    for i in range(250):
        words = rng.choice(items).split()
        excerpt = words[: max(3, round(len(words) * rng.uniform(0.7, 1.05)))]
        texts.append(
            " ".join(
                [generate_text(-i, rng.choice([0, 3, 200, 3000])), *excerpt]
            ).strip()
        )
    expected = [
        [item_id for item_id, item in enumerate(items) if is_contaminated(text, item)]
        for text in texts
    ]
    report = contamination_report(
        documents(spark, texts), table(spark, ITEMS_SCHEMA, enumerate(items))
    )
    assert collect_by_doc_id(report, "item_ids") == expected
    assert 20 < expected.count([]) < 200 and not uses_python_udf(report)


def test_ignores_case_and_punctuation_and_handles_edge_case_items(spark):
    item = "Which of these is the odd one out?"
    null_id_item = generate_text(1, 9)
    items = table(
        spark,
        ITEMS_SCHEMA,
        [(1, item), (1, item), (2, "yes"), (3, None), (4, "?!"), (None, null_id_item)],
    )
    texts = [
        "so: WHICH, of these -- is\nthe odd one out",
        "which of these is the odd one",
        "oh yes",
        "Yes.",
        null_id_item,
    ]
    docs = documents(spark, [*texts, "", None, "?!"])
    assert collect_by_doc_id(
        contamination_report(docs, items), "contaminated", "item_ids", "containment"
    ) == [
        (True, [1], 1),
        (True, [1], 0.75),
        (True, [2], 1),
        (True, [2], 1),
        (True, [], 1),
        *[(False, [], 0)] * 3,
    ]
    assert collect_by_doc_id(drop_contaminated(docs, items), "text") == ["", None, "?!"]
    assert drop_contaminated(docs, items.limit(0)).count() == 8


def test_detects_short_and_cjk_items_in_long_texts(spark):
    question = "世界上最高的山峰叫什么名字在哪里"
    items = table(
        spark, ITEMS_SCHEMA, [(1, "Who wrote Moby Dick?"), (2, question), (3, "富士山")]
    )
    excerpts = [
        "who wrote moby dick",
        "who wrote moby",
        f"他问{question}呢",
        f"x{question[:9]}y",
        "あの富士山は",
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(1, 2000)} {excerpt} {generate_text(2, 2000)}"
            for excerpt in excerpts
        ],
    )
    report = contamination_report(docs, items)
    assert collect_by_doc_id(report, "item_ids") == [
        [1],
        [],
        [2],
        [],
        [3],
    ] and not uses_python_udf(report)


def test_bloom_filter_at_capacity_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(100_000).selectExpr(
        "id < 40 * 256 AS is_wanted", "xxhash64(id) AS hash"
    )
    hit_counts = dict(
        apply_bloom_filter(hashes_df, hashes_df.where("is_wanted"), blocks=256)
        .groupBy("is_wanted")
        .count()
        .collect()
    )
    assert hit_counts[True] == 40 * 256
    assert hit_counts[False] < 0.02 * (100_000 - 40 * 256)
