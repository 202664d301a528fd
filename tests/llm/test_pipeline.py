import pytest

import corpus_pipeline
from barspark.llm import queries
from barspark.llm.context_tree import context_tree_model, count_grams
from barspark.llm.inputs import CORPUS_SCHEMAS
from barspark.llm.jaccard_join import JaccardJoin
from barspark.llm.scoring import score_texts
from barspark.llm.sharding import assign_shards, write_shards
from barspark.llm.tokenization import decode_tokens, load_tokenizer
from tests.llm.support import collect_by_doc_id, documents, generate_text, table


def test_pipeline_applies_all_stages(spark, tmp_path):
    benchmark_item = generate_text(1, 20)
    # The password is a dummy test value.
    texts = [
        generate_text(2, 100),
        generate_text(2, 100) + " again",
        f"{generate_text(3, 100)} {benchmark_item}",
        f"{generate_text(4, 100)} password=not-a-real-one-123 {generate_text(5, 9)}",
        "1 2 3",
    ]
    rows = [(i, text, "aa", "web", len(text)) for i, text in enumerate(texts)]
    for name, table_rows in {
        "documents": rows,
        "benchmark": [(0, benchmark_item)],
    }.items():
        table(spark, CORPUS_SCHEMAS[name], table_rows).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )

    result = corpus_pipeline.run(spark, str(tmp_path))
    expected_texts = {
        0: texts[0],
        3: f"{generate_text(4, 100)} [REDACTED] {generate_text(5, 9)}",
    }
    decoded_df = decode_tokens(result, load_tokenizer(), keep=result.columns)
    expected = [
        (doc_id, text, len(text), True) for doc_id, text in expected_texts.items()
    ]
    assert (
        collect_by_doc_id(decoded_df, "doc_id", "text", "n_chars", "round_trips")
        == expected
    )


def test_operators_can_be_chained_without_intermediate_writes(spark, tmp_path):
    docs = documents(
        spark,
        [
            generate_text(1, 200),
            generate_text(1, 200),
            generate_text(2, 200),
            generate_text(3, 200, "cc"),
        ],
    )
    deduplicated_df = JaccardJoin(docs).survivors()
    scored_df = score_texts(
        deduplicated_df,
        [context_tree_model(count_grams(deduplicated_df.where("doc_id < 3")))],
        keep=deduplicated_df.columns,
    )
    written_df = write_shards(
        assign_shards(scored_df.where("bits_per_byte < 3"), [1, 1, 2]),
        str(tmp_path / "shards"),
    )
    assert collect_by_doc_id(written_df, "doc_id", "text") == [
        (0, generate_text(1, 200)),
        (2, generate_text(2, 200)),
    ]
