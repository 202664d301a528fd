"""Test every document operator and pipeline stage on nulls, duplicates, long texts, column conflicts and empty input."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from barspark.llm.context_tree import context_tree_model, count_grams
from barspark.llm.decontamination import contamination_report
from barspark.llm.inputs import CORPUS_SCHEMAS, read_corpus_table
from barspark.llm.jaccard_join import JaccardJoin
from barspark.llm.language_id import fit_language_model, identify_languages
from barspark.llm.licenses import find_licenses
from barspark.llm.scoring import score_texts
from barspark.llm.secret_scan import find_secrets
from barspark.llm.sharding import assign_shards
from barspark.llm.tokenization import encode_texts, load_tokenizer
from barspark.llm.unigram import count_tokens, unigram_model
from corpus_pipeline import STAGES
from tests.llm.support import generate_text, table

# These rows, including the corrupt text, are synthetic test data.
ROWS = [
    (1, generate_text(1, 30), "aa", "web", 5),
    (1, generate_text(1, 30), "aa", "web", 5),
    (2, generate_text(2, 350_000), "aa", None, None),
    (3, None, "aa", "web", 0),
    (4, "", None, "web", 0),
    (5, "replaced below by bytes that are not UTF-8", None, None, None),
    (None, generate_text(3, 30), None, None, None),
    (None, None, None, None, None),
]
CONFLICTING_COLUMNS = """row_key doc carried block size digest hash words at count score spans lines token_ids secrets redacted
    record stretch start turn Shard a.b x`y""".split()

OPERATORS = {
    "licenses": lambda spark, docs, _: find_licenses(docs),
    "secrets": lambda spark, docs, _: find_secrets(docs, keep=docs.columns),
    "encoding": lambda spark, docs, _: encode_texts(
        docs, load_tokenizer(), keep=docs.columns
    ),
    "scores": lambda spark, docs, _: score_texts(
        docs,
        [unigram_model(count_tokens(docs)), context_tree_model(count_grams(docs))],
        keep=docs.columns,
    ),
    "leaks": lambda spark, docs, data_dir: contamination_report(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ),
    "groups": lambda spark, docs, _: JaccardJoin(docs).groups(),
    "shards": lambda spark, docs, _: assign_shards(docs, 3),
    "languages": lambda spark, docs, _: identify_languages(
        docs, fit_language_model(docs), keep=docs.columns
    ),
    **dict(STAGES),
}

# Expected doc IDs for operators that do not return one output row per input row.
EXPECTED_IDS = {
    "licenses": [1, 2, 3, 4, 5, None, None],
    "near_duplicates": [1, 2, 3, 4, 5, None, None],
    "language_id": [1, 1, 2, 5, None],
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    docs = table(spark, CORPUS_SCHEMAS["documents"], ROWS)
    docs = docs.withColumn(
        "text", F.expr("IF(doc_id = 5, string(X'6B61FFC3206C6F80'), text)")
    )
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


@pytest.fixture(scope="module")
def results(spark, odd_docs, sample_dir):
    """Submit all cases to a thread pool up front, since Spark is mostly idle on small inputs."""
    inputs = {"odd": odd_docs, "empty": odd_docs.where("rand() > 2")}
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, case): pool.submit(
                lambda run, docs: run(spark, docs, sample_dir).toArrow(), operator, docs
            )
            for case, docs in inputs.items()
            for name, operator in OPERATORS.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_input_returns_expected_ids_and_unique_columns(results, name):
    result = results[name, "odd"].result()
    assert Counter(result["doc_id"].to_pylist()) == Counter(
        EXPECTED_IDS.get(name, [row[0] for row in ROWS])
    )
    assert len({column.lower() for column in result.column_names}) == result.num_columns


def test_long_text_is_not_truncated(results):
    def get_long_text_row(name):
        result = results[name, "odd"].result()
        return result.take([result["doc_id"].to_pylist().index(2)]).to_pylist()[0]

    text = ROWS[2][1]
    words = text.lower().split()
    scores = get_long_text_row("scores")
    assert scores["n_tokens"] == scores["n_known"] == len(words) + 1
    assert scores["score"] == pytest.approx(
        -scores["bits_per_byte"] * (len(text.encode()) + 1) * math.log10(2), 1e-9
    )
    assert get_long_text_row("groups")["n_shingles"] == len(
        set(zip(*(words[start:] for start in range(5))))
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows_and_same_columns(results, name):
    result = results[name, "empty"].result()
    assert (result.num_rows, result.column_names) == (
        0,
        results[name, "odd"].result().column_names,
    )


@pytest.mark.parametrize("name", [name for name, _ in STAGES[:-1]])
def test_stages_preserve_passthrough_columns(results, odd_docs, name):
    result = results[name, "odd"].result()
    assert result.column_names == odd_docs.columns
    assert all(
        set(result[column].to_pylist()) == {column} for column in CONFLICTING_COLUMNS
    )
