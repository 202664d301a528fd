"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barspark.llm.inputs import CORPUS_SCHEMAS
from barspark.plain_sql import load_plain_sql

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "tu", "ra", "an"],
    "bb": ["sch", "ung", "ei", "ber", "tz", "ü", "an"],
    "cc": ["жи", "ло", "вот", "ра", "ски", "да"],
}


def table(spark, schema, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def documents(spark, texts):
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return table(spark, "doc_id BIGINT, text STRING", enumerate(texts))


def collect_by_doc_id(df, *columns):
    """Collect values ordered by ``doc_id``: single values for one column, tuples for several."""
    sorted_rows = sorted(df.toArrow().to_pylist(), key=lambda row: row["doc_id"])
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in sorted_rows
    ]


def generate_text(seed, num_words, language="aa"):
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def read_sample_rows(sample_dir, table_name="documents"):
    return (
        pq.read_table(f"{sample_dir}/{table_name}.parquet")
        .sort_by(CORPUS_SCHEMAS[table_name].split()[0])
        .to_pylist()
    )


def run_reference_sql(data_dir, query_name):
    with duckdb.connect() as connection:
        for corpus_table in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {corpus_table} AS FROM '{data_dir}/{corpus_table}.parquet'"
            )
        return connection.sql(load_plain_sql(query_name)).to_arrow_table()


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow"))
