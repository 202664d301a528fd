"""Tests that Python worker memory stays bounded regardless of the length or number of series and runs."""

import gc
import weakref
from dataclasses import replace
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest

from barspark.backtest import engine, positions, results, signals
from barspark.backtest.rules import BENCHMARK_RULES
from barspark.indicators import operands
from barspark.indicators.graph import Family, Operand
from barspark.operators import kernels
from barspark.operators.kernels import ROWS, Kernel, run_kernel
from tests.support import assert_same_rows, ranges, records, values

BAR_COUNT = 100_000
SMALL_BAR_COUNT = 35_000
ID_COLUMNS = ["request_id"]


@pytest.fixture
def bars(spark):
    return spark.range(BAR_COUNT).selectExpr(
        "'A' AS symbol",
        "'5m' AS timeframe",
        "'spot' AS series",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 5 MINUTES AS ts",
        "round(100 + 5 * sin(id / 700) + sin(id / 31) / 10, 2) AS close",
    )


@pytest.fixture
def runs(spark):
    year_range_df = ranges(spark, [("A", datetime(2024, 1, 1), datetime(2025, 1, 1))])
    return year_range_df.selectExpr(
        "*", f"{BENCHMARK_RULES} AS entry_rules", "1e5 AS initial_capital"
    )


def test_position_kernel_processes_long_run_in_bounded_batches(bars, runs):
    kernel = positions.position_kernel(positions.follow_signal())

    def step(days, state):
        ledger = kernel.step(days, state)
        return {**ledger, "at_hand": np.full(len(ledger[ROWS]), len(days["times"]))}

    instrumented_kernel = replace(
        kernel, step=step, outputs={"bars": "bigint", "at_hand": "int"}
    )
    segments = values(
        signals.build_signal_days(bars, runs, ID_COLUMNS)
        .fold(instrumented_kernel)
        .rows,
        "at_hand",
        "bars",
    )
    assert (
        sum(length for _, length in segments) == BAR_COUNT
        and max(segments)[0] < SMALL_BAR_COUNT
    )


def test_batch_size_does_not_affect_trades_or_metrics(bars, runs, monkeypatch):
    def run_backtest():
        return records(results.trades(engine.trade(bars, runs, ID_COLUMNS))), records(
            engine.summarize(bars, runs)
        )

    monkeypatch.setattr(kernels, "STINT_BARS", BAR_COUNT)
    single_batch_results = run_backtest()
    monkeypatch.setattr(kernels, "STINT_BARS", 500)
    assert len(single_batch_results[0]) > 100
    for actual, expected in zip(run_backtest(), single_batch_results):
        assert_same_rows(actual, expected, tolerance=1e-9)


def test_long_series_operands_are_computed_in_day_aligned_batches(
    bars, runs, monkeypatch
):
    counting_family = Family(
        lambda batch, _: np.full(len(batch["close"]), len(batch["close"]), float),
        lambda: 0,
    )
    monkeypatch.setitem(
        operands.FAMILIES, "counting", counting_family._replace(columns=["close"])
    )
    days = signals.build_run_days(
        bars,
        runs,
        ID_COLUMNS,
        also=["at_hand"],
        defined={"at_hand": Operand("counting", {})},
    )
    daily_stats = values(
        days.select(most="array_max(at_hand)", bars="size(times)"), "bars", "most"
    )
    assert [length for length, _ in daily_stats] == [
        BAR_COUNT % 288,
        *[288] * (BAR_COUNT // 288),
    ]
    assert max(batch_size for _, batch_size in daily_stats) < SMALL_BAR_COUNT


def test_large_outputs_of_small_groups_are_emitted_incrementally(spark):
    output_refs = []

    def step(batch, state):
        large_array = np.zeros(2**16)
        output_refs.append(weakref.ref(large_array))
        list_array = pa.ListArray.from_arrays([0, len(large_array)], large_array)
        return {
            "wide": list_array,
            "held": np.array([sum(ref() is not None for ref in output_refs)]),
        }

    df = (
        spark.range(100).selectExpr("id AS run", "id AS day", "1D AS close").coalesce(1)
    )
    kernel = Kernel(step, ["close"], {"wide": "array<double>", "held": "int"})
    live_array_counts = values(run_kernel(df, ["run"], ["day"], kernel), "held")
    assert len(live_array_counts) == 100 and max(live_array_counts) < 10


def test_series_and_operands_are_freed_without_garbage_collection():
    graph = operands.build_operand_graph(
        {name: operands.resolve(name) for name in operands.OPERANDS}
    )
    series = {
        column: np.arange(1.0, 500.0) for column in ("open", "high", "low", "close")
    }
    gc.disable()
    try:
        array_refs = [
            weakref.ref(array)
            for array in (*series.values(), *graph.compute(series, {}).values())
        ]
        del series
        assert all(ref() is None for ref in array_refs)
    finally:
        gc.enable()
