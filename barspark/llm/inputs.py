"""Schemas of the corpus tables, stored as ``<data_dir>/<name>.parquet``, and shared helpers for reading documents."""

from pyspark.sql import DataFrame, SparkSession

from barspark.functions.columns import named_columns
from barspark.session import checkpoint_narrow

CORPUS_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

# Text cleanup shared by all operators: nulls become empty strings and invalid UTF-8 is replaced.
CLEAN_TEXT_SQL = "make_valid_utf8(coalesce(text, ''))"

# Join key that identifies a row across scans. Unlike doc_id alone, it works with null or duplicate ids.
ROW_KEY_SQL = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text))"

# The minimum row key in a group, with null ids sorted last.
MIN_ROW_KEY_SQL = "min(struct(row_key.doc_id IS NULL, row_key)).row_key"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each row's ``row_key``, with the original columns nested in a ``doc`` struct to avoid name collisions."""
    return docs.selectExpr(f"{ROW_KEY_SQL} AS row_key", "struct(*) AS doc")


def select_one_row_per_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``row_key`` in ``selected_keys``.

    Ties between rows with the same id and text are broken by a hash of all columns, so row order does not matter.
    """
    keys = checkpoint_narrow(selected_keys.select("row_key"))
    matched_rows = to_keyed_rows(docs).join(keys.hint("merge"), "row_key", "left_semi")
    return (
        matched_rows.groupBy("row_key")
        .agg(*named_columns(doc="min_by(doc, xxhash64(string(doc)))"))
        .select("doc.*")
    )


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
