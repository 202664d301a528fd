"""Tests that wide rows are not shuffled and that per-task work stays bounded as the input grows."""

import re
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from barspark.backtest import signals
from barspark.operators.kernels import ROWS, Kernel, run_kernel
from barspark.operators.range_join import RangeTable
from barspark.plans import bar_store
from barspark.settings import RUN_DATE
from tests.support import (
    MONDAY,
    assert_same_rows,
    make_bars_from_closes,
    list_data_files,
    make_input_df,
    ranges,
    capture_shuffle_columns,
    values,
)

HOUR = timedelta(hours=1)


@pytest.fixture
def bars(spark):
    return make_input_df(
        spark,
        "ohlc_bars",
        make_bars_from_closes([100 + i % 7 for i in range(300)], step=8 * HOUR),
    )


def filter_shuffles_with_columns(shuffles, *column_names):
    return [columns for columns in shuffles if columns.intersection(column_names)]


def test_days_between_requested_ranges_are_filtered_out(spark, bars):
    requested_ranges = [
        ("A", datetime(1900, 1, 20), datetime(2025, 6, 4)),
        ("A", datetime(2025, 7, 31, 9), datetime(2025, 8, 1)),
    ]
    range_table = RangeTable(
        ranges(
            spark,
            [*requested_ranges, ("A", datetime(2025, 9, 10), datetime(9000, 1, 2))],
        ),
        ["request_id"],
    )
    days = (
        range_table.in_asked_days(bars)
        .selectExpr("month(ts) AS month", "day(ts) AS day")
        .distinct()
    )
    assert values(days, "month", "day") == [(6, 2), (6, 3), (7, 31), (9, 10)]


def test_small_rule_set_on_stored_columns_is_evaluated_before_shuffle_with_same_flags(
    spark, bars, monkeypatch
):
    edge_case_expr = "element_at(array(NULL, double('nan'), double('inf'), 103D, 101D), day(ts) % 5 + 1) AS slow"
    rules = [
        "fast crosses_above slow",
        "slow crosses_below 102.0",
        "fast equal slow",
        "slow greater_than -Infinity",
    ]
    runs = ranges(spark, [("A", MONDAY, RUN_DATE)]).selectExpr(
        "*", f"array{tuple(rules)} AS held"
    )

    def build_flags_df():
        stored_df = bars.selectExpr("*", "close AS fast", edge_case_expr)
        return signals.build_run_days(stored_df, runs, ["request_id"], ["held"]).select(
            "held"
        )

    pre_shuffle_flags_df = build_flags_df()
    assert not filter_shuffles_with_columns(
        capture_shuffle_columns(spark, build_flags_df), "fast", "slow"
    )
    monkeypatch.setattr(signals, "MAX_VERDICTS", 0)
    assert_same_rows(pre_shuffle_flags_df, build_flags_df())


def test_kernel_processes_packed_rows_in_bounded_batches(spark):
    def step(days, state):
        return {
            ROWS: np.array([0]),
            "bars_at_hand": np.array([len(days["close"].base)]),
        }

    days = (
        spark.range(4000)
        .selectExpr("id DIV 4 AS run", "id AS day", "array_repeat(1D, 1440) AS close")
        .coalesce(1)
    )
    batch_sizes = values(
        run_kernel(
            days, ["run"], ["day"], Kernel(step, ["close"], {"bars_at_hand": "int"})
        ),
        "bars_at_hand",
    )
    assert len(batch_sizes) == 1000 and max(batch_sizes) < 200_000


def test_evenly_spaced_timestamps_compress_to_under_one_byte_each(spark, warehouse):
    bar_store.store_months(
        warehouse, make_input_df(spark, "ohlc_bars", make_bars_from_closes(range(5000)))
    )
    (path,) = list_data_files(warehouse.bar_files.path)
    footer = pq.read_metadata(path)
    assert (
        footer.row_group(0)
        .column(footer.schema.names.index("ts"))
        .total_compressed_size
        < 5000
    )


@pytest.fixture
def small_tasks(spark):
    """Return enough two-bar series for four tasks per core, and the task count, in a session with two rows per task."""
    session = spark.newSession()
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    session.conf.set("spark.barspark.taskRows", "2")
    rows = [
        row
        for i in range(num_tasks)
        for row in make_bars_from_closes([1, 2], symbol=str(i))
    ]
    return make_input_df(session, "ohlc_bars", rows), num_tasks
