"""Predefined reports that run each corpus operator on a full table with its default settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.llm.context_tree import context_tree_model, count_grams
from barspark.llm.decontamination import contamination_report
from barspark.llm.inputs import read_corpus_table
from barspark.llm.jaccard_join import JaccardJoin
from barspark.llm.language_id import fit_language_model, identify_languages
from barspark.llm.licenses import find_licenses
from barspark.llm.minhash_dedup import MinHashDedup
from barspark.llm.scoring import score_texts
from barspark.llm.secret_scan import BASE_RULES, find_secrets
from barspark.llm.sharding import assign_shards, compute_shard, write_shards
from barspark.llm.tokenization import encode_texts, load_tokenizer
from barspark.llm.top_k import quantise, top_k_search
from barspark.llm.unigram import count_tokens, unigram_model
from barspark.session import new_scratch_path

SHARDS = 16


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, either as full text or as a notice."""
    return find_licenses(_documents(spark, data_dir))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest for the three base rules."""
    kinds = [rule.kind for rule in BASE_RULES]

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return find_secrets(_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans_sql(f'filter(secrets, span -> span.kind IN {tuple(kinds)})')}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    return encode_texts(
        _documents(spark, data_dir), load_tokenizer(), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding by quantised inner product, excluding itself."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors.where("vec_id % 100 = 0"), vectors)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a unigram baseline and a context tree trained on an 80% split."""
    docs = _with_fold(_documents(spark, data_dir), folds=5, held_out=1)
    train_docs = docs.where("NOT held_out")
    models = [
        unigram_model(count_tokens(train_docs)),
        context_tree_model(count_grams(train_docs)),
    ]
    return score_texts(docs, models, keep=["doc_id", "held_out"])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and list the matching items."""
    return contamination_report(
        _documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, identified by the group's minimum id."""
    return JaccardJoin(_documents(spark, data_dir)).groups()


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates by MinHash over four-word shingles, and flag the document retained from each group."""
    return MinHashDedup(_documents(spark, data_dir)).groups()


def shard_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 shards, read them back, and return each document's shard and slot, plus its shard if there were 17."""
    sharded_docs = write_shards(
        assign_shards(_documents(spark, data_dir), SHARDS),
        new_scratch_path(spark, "shards"),
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded_docs.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        compute_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and language switch count, using a model trained on a 75% split."""
    docs = _with_fold(_documents(spark, data_dir), folds=4, held_out=2)
    predictions = identify_languages(
        docs, fit_language_model(docs.where("NOT held_out")), ["doc_id", "held_out"]
    )
    switch_count_sql = "greatest(size(spans) - 1, 0) AS n_switches"
    return predictions.selectExpr(
        "doc_id", "held_out", "lang_pred", "score", switch_count_sql
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _with_fold(docs: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Assign folds by CRC32 of the id and flag one as ``held_out``. Rows with a null id are never held out."""
    return docs.withColumn(
        "held_out", F.expr(f"crc32(string(doc_id)) % {folds} <=> {held_out}")
    )
