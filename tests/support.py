"""Helpers for building small tables and comparing results."""

import io
import math
import re
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barspark.indicators.standard import standard_indicators
from barspark.plain_sql import load_plain_sql
from barspark.schemas import INPUT_SCHEMAS
from barspark.sources.files import HadoopFileStore

MONDAY = datetime(2025, 6, 2, 9, 15)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the named input schema. Missing fields are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    )


def make_input_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def bar(ts, close, **fields):
    close = float(close)
    defaults = {
        "symbol": "A",
        "timeframe": "5m",
        "series": "spot",
        "source": "csv",
        "ingested_at": ts,
        "volume": 10,
    }
    return {
        **defaults,
        "ts": ts,
        "open": close,
        "high": close + 1,
        "low": close - 1,
        "close": close,
        **fields,
    }


def make_bars_from_closes(closes, start=MONDAY, step=timedelta(minutes=5), **fields):
    return [bar(start + i * step, close, **fields) for i, close in enumerate(closes)]


def make_feed_row(row_id, ts, close, **fields):
    return {"row_id": row_id, "received_at": ts, **bar(ts, close), **fields}


def rule(left, operator, right=None, case_id=1):
    right_field = "right_indicator" if isinstance(right, str) else "right_value"
    return {
        "left_indicator": left,
        "operator": operator,
        right_field: right,
        "case_id": case_id,
    }


def make_request(request_id, *entry_rules, **fields):
    defaults = {
        "symbol": "A",
        "timeframe": "5m",
        "series": "spot",
        "initial_capital": 1e5,
        "submitted_at": MONDAY,
    }
    return {
        "request_id": request_id,
        "entry_rules": list(entry_rules),
        "exit_rules": [],
        **defaults,
        **fields,
    }


def ranges(spark, specs):
    """Build a DataFrame of numbered time ranges on five-minute spot series from (symbol, start, end) tuples."""
    return spark.createDataFrame(
        [
            (request_id, symbol, "5m", "spot", start, end)
            for request_id, (symbol, start, end) in enumerate(specs)
        ],
        "request_id LONG, symbol STRING, timeframe STRING, series STRING, "
        "range_start TIMESTAMP_NTZ, range_end TIMESTAMP_NTZ",
    )


class SimulatedCrash(Exception):
    pass


def run_with_crash_and_retry(
    job, commit_index, monkeypatch, expected_exception=SimulatedCrash
):
    """Crash a job just before the given commit (zero-based), then rerun it from the start and return its result."""
    allowed_commits = iter(range(commit_index))
    publish = HadoopFileStore.publish_text

    def publish_or_crash(*args):
        if next(allowed_commits, None) is None:
            raise SimulatedCrash
        publish(*args)

    with monkeypatch.context() as patch, pytest.raises(expected_exception):
        patch.setattr(HadoopFileStore, "publish_text", publish_or_crash)
        job()
    return job()


def run_reference_sql(data_dir, query_name):
    """Run the named reference SQL query in DuckDB against the input tables in ``data_dir``."""
    return run_sql(data_dir, load_plain_sql(query_name))


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def capture_shuffle_columns(spark, job):
    """Run a job and return the column names of each shuffle in the DataFrames it checkpoints, writes or returns."""
    df_class, plans = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df: plans.append(get_query_plan(df)) or checkpoint(df),
        )
        patch.setattr(
            df_class,
            "write",
            property(lambda df: plans.append(get_query_plan(df)) or write(df)),
        )
        if isinstance(result := job(), df_class):
            plans.append(get_query_plan(result))
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", "\n".join(plans), re.MULTILINE
    )
    assert exchange_inputs
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def list_data_files(folder):
    return set(Path(folder).rglob("part-*"))


def records(data):
    """Return the rows of a DataFrame or Arrow table as dicts. Lists are returned unchanged."""
    if isinstance(data, list):
        return data
    return (data if isinstance(data, pa.Table) else data.toArrow()).to_pylist()


def values(df, *columns):
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected, tolerance=1e-6):
    """Assert that rows match, ignoring order. Floats may differ by ``tolerance``; null and NaN are distinct."""
    actual, expected = records(actual), records(expected)
    approx_columns = {
        name
        for row in (*actual, *expected)
        for name, value in row.items()
        if isinstance(value, (float, list))
    }

    def row_key(row):
        return repr([row[name] for name in sorted(row) if name not in approx_columns])

    actual_keys, expected_keys = (
        {row_key(row) for row in rows} for rows in (actual, expected)
    )
    assert (
        not actual_keys ^ expected_keys
    ), f"extra: {sorted(actual_keys - expected_keys)[:3]}, missing: {sorted(expected_keys - actual_keys)[:3]}"
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=row_key), sorted(expected, key=row_key)
    ):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def _values_match(left, right, tolerance):
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_match(left[name], right[name], tolerance) for name in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-13, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right
