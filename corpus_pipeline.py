"""Turns raw documents into token ids for training: identify, deduplicate, decontaminate, redact, encode.

Each stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input columns.
The first stage drops documents that are null, empty or contain no letters; later stages do not filter them out.
Texts are never truncated, ids may be null or duplicated, extra columns are passed through
regardless of name, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.llm.decontamination import drop_contaminated
from barspark.llm.inputs import read_corpus_table
from barspark.llm.jaccard_join import JaccardJoin
from barspark.llm.language_id import fit_language_model, keep_identified
from barspark.llm.secret_scan import redact_secrets
from barspark.llm.tokenization import encode_texts, load_tokenizer
from barspark.session import build_session, new_scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their words in one language, using a model fitted on the corpus labels."""
    return keep_identified(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id from each group."""
    return JaccardJoin(docs).survivors()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and update ``n_chars`` for the modified texts."""
    return redact_secrets(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; ``round_trips`` flags whether the ids decode back to it."""
    hashed = docs.withColumn("round_trips", F.expr("xxhash64(coalesce(text, ''))"))
    encoded = encode_texts(
        hashed, load_tokenizer(), keep=hashed.drop("text").columns, round_trip=True
    )
    derived_columns = {
        "round_trips": F.xxhash64("decoded") == encoded.round_trips,
        "n_tokens": F.size("token_ids").cast("long"),
    }
    return encoded.withColumns(derived_columns).drop("decoded")


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_redaction", remove_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = new_scratch_path(spark, name)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the tokenized documents"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
