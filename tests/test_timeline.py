import json
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barspark.backtest.engine import trade
from barspark.backtest.positions import Limits, hold_to_limits
from barspark.backtest.requests import validate
from barspark.backtest.results import positions, totals, with_growth
from barspark.functions.recurrences import recursive_mean, weighted_mean
from barspark.indicators.standard import (
    STANDARD_LOOKBACK,
    standard_indicators,
    standard_step,
)
from barspark.indicators.trend import adx
from barspark.operators import timeline
from barspark.operators.kernels import Kernel, double_outputs, dump_state
from barspark.operators.timeline import CHUNK_ROWS_CONF_KEY, Timeline, has_oversized_key
from barspark.schemas import SERIES_KEY, STANDARD_INDICATORS
from barspark.settings import RUN_DATE
from tests.support import (
    assert_same_rows,
    make_bars_from_closes,
    make_input_df,
    records,
    make_request,
    rule,
    values,
)

prices = st.lists(
    st.integers(1, 400_000).map(lambda ticks: ticks / 20), min_size=2, max_size=300
).map(np.array)


def session_with_conf(spark, conf):
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


@settings(deadline=None, database=None)
@given(prices, st.sampled_from([1.0, 2 / 3, 1 / 14, 1 / 9999]))
def test_exponential_moving_averages_match_pandas(closes, alpha):
    for mean_fn, adjust in ((weighted_mean, True), (recursive_mean, False)):
        expected = pd.Series(closes).ewm(alpha=alpha, adjust=adjust).mean()
        np.testing.assert_allclose(
            mean_fn(closes, alpha, {}, "mean"), expected, rtol=1e-11
        )


@settings(deadline=None, database=None)
@given(prices, st.data())
def test_resuming_from_serialized_state_matches_single_pass(closes, data):
    split_index = data.draw(st.integers(1, len(closes) - 1))

    def run_step(chunk, state):
        with np.errstate(invalid="ignore"):
            return standard_step(
                {"high": chunk + 1, "low": chunk - 1, "close": chunk}, state
            )

    state = {}
    single_pass = run_step(closes, {})
    first = run_step(closes[:split_index], state)
    second = run_step(closes[split_index:], json.loads(dump_state(state)))
    for name in STANDARD_INDICATORS:
        combined = np.concatenate(
            [np.ma.getdata(first[name]), np.ma.getdata(second[name])]
        )
        np.testing.assert_allclose(
            combined, np.ma.getdata(single_pass[name]), atol=1e-8
        )


def test_only_oversized_series_are_split_and_chunk_size_is_bounded(chunking_spark):
    bar_kwargs = {"step": timedelta(hours=2)}
    short_rows = make_bars_from_closes(range(40), symbol="SHORT", **bar_kwargs)
    assert not has_oversized_key(make_input_df(chunking_spark, "ohlc_bars", short_rows))

    bar_timeline = Timeline.of(
        make_input_df(
            chunking_spark,
            "ohlc_bars",
            short_rows + make_bars_from_closes(range(1000), **bar_kwargs),
        ),
        lookback=5,
    )
    chunk_sizes = bar_timeline.rows.groupBy(*bar_timeline.group).count()
    assert values(chunk_sizes.where("symbol = 'SHORT'"), "count") == [40]
    assert chunk_sizes.count() > 25
    assert max(values(chunk_sizes, "count")) <= 40 + 5 + 2 * 12
    assert bar_timeline.select("close").count() == 1040


def test_oversized_series_is_split_regardless_of_compression_ratio(spark, tmp_path):
    columns = "'A' AS symbol", "'1m' AS timeframe", "'spot' AS series", "1D AS close"
    ts_expr = "TIMESTAMP_NTZ '2020-01-01' + id * INTERVAL 1 MINUTE AS ts"
    spark.range(900_000).selectExpr(*columns, ts_expr).write.parquet(
        str(tmp_path / "bars"), compression="zstd"
    )
    bar_timeline = Timeline.of(spark.read.parquet(str(tmp_path / "bars")))
    assert (
        max(values(bar_timeline.rows.groupBy(*bar_timeline.group).count(), "count"))
        <= 250_000 + 1440
    )


def test_only_runs_on_chunked_series_are_checkpointed(
    spark, chunking_spark, monkeypatch
):
    checkpoints = []
    original_checkpoint = timeline.checkpoint
    rng = random.Random(2)
    monkeypatch.setattr(
        timeline,
        "checkpoint",
        lambda df: checkpoints.append(original_checkpoint(df)) or checkpoints[-1],
    )
    closes = [rng.uniform(99, 103) for _ in range(150)]
    rows = make_bars_from_closes(
        closes, step=timedelta(hours=6)
    ) + make_bars_from_closes(closes[:30], symbol="SHORT")
    requests = [make_request(1), make_request(2, symbol="SHORT")]

    def collect_summaries(session):
        runs = validate(make_input_df(session, "backtest_requests", requests), RUN_DATE)
        return records(
            totals(
                with_growth(
                    trade(
                        make_input_df(session, "ohlc_bars", rows), runs, ["request_id"]
                    )
                )
            )
        )

    assert_same_rows(collect_summaries(chunking_spark), collect_summaries(spark))
    assert {row.request_id for df in checkpoints for row in df.collect()} == {1}


def test_cumulative_state_propagates_across_all_chunks(chunking_spark):
    def compute_running_total(bars, state):
        sums = state.get("sum", 0) + np.cumsum(bars["close"])
        state["sum"] = sums[-1]
        return {"total": sums}

    bars = make_input_df(
        chunking_spark,
        "ohlc_bars",
        make_bars_from_closes([1] * 200, step=timedelta(days=1)),
    )
    bar_timeline = Timeline.of(bars).fold(
        Kernel(compute_running_total, ["close"], double_outputs("total"))
    )
    assert bar_timeline.split
    assert values(bar_timeline.rows, "total") == list(range(1, 201))


def test_position_spanning_100_chunks_takes_logarithmic_number_of_passes(
    spark, monkeypatch
):
    """Only the first position has wide exit limits, so no chunk can infer from its own rows that it is still open."""
    passes = []
    original_final_states = timeline.final_states
    monkeypatch.setattr(
        timeline,
        "final_states",
        lambda *args: passes.append(1) or original_final_states(*args),
    )
    rows = make_bars_from_closes(
        [100, 110] * 100 + [900, 0] * 10, datetime(2024, 8, 1), timedelta(days=1)
    )
    rows = [{**row, "low": 500.0 if i == 1 else 1.0} for i, row in enumerate(rows)]

    def collect_positions(session):
        runs = validate(
            make_input_df(
                session,
                "backtest_requests",
                [make_request(1, rule("close", "greater_than", 0.0))],
            ),
            RUN_DATE,
        )
        strategy = hold_to_limits(Limits(1, 1, "low"))
        return records(
            positions(
                trade(
                    make_input_df(session, "ohlc_bars", rows),
                    runs,
                    ["request_id"],
                    strategy,
                )
            )
        )

    expected = collect_positions(spark)
    assert_same_rows(
        collect_positions(session_with_conf(spark, {CHUNK_ROWS_CONF_KEY: 2})), expected
    )
    assert [row["pnl"] for row in expected if row["trade_no"] == 1] == [790]
    assert len(passes) <= 12


@pytest.mark.parametrize("indicator", [standard_indicators, adx])
def test_chunked_indicators_with_limited_lookback_match_full_history(spark, indicator):
    rng = random.Random(1)
    random_walk = 20_000 + np.cumsum(
        [rng.randint(-200, 200) / 20 for _ in range(2 * STANDARD_LOOKBACK)]
    )
    rows = make_bars_from_closes(
        [*random_walk, *[random_walk[-1]] * 6000, *random_walk[:500]],
        step=timedelta(minutes=1),
    )
    chunked_df = make_input_df(
        session_with_conf(spark, {CHUNK_ROWS_CONF_KEY: 8000}), "ohlc_bars", rows
    )
    assert has_oversized_key(chunked_df)
    assert_same_rows(
        indicator(chunked_df),
        indicator(make_input_df(spark, "ohlc_bars", rows)),
        tolerance=1e-9,
    )


@pytest.mark.parametrize("batch_rows", [1, 7, 21])
def test_group_results_are_independent_of_arrow_batch_boundaries(spark, batch_rows):
    rows = [
        row
        for length in (1, 7, 14, 21, 60)
        for row in make_bars_from_closes(range(length), symbol=f"S{length}")
    ]
    conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    expected = standard_indicators(make_input_df(spark, "ohlc_bars", rows))
    assert_same_rows(
        standard_indicators(
            make_input_df(session_with_conf(spark, conf), "ohlc_bars", rows)
        ),
        expected,
    )


def test_groups_are_not_split_when_aqe_switches_to_broadcast_join(spark):
    aqe_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "1m",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    session = session_with_conf(spark, aqe_broadcast_conf)
    rows = [
        row
        for symbol in "ABCDEFGHIJKL"
        for row in make_bars_from_closes(range(60), symbol=symbol)
    ]
    bars = make_input_df(session, "ohlc_bars", sorted(rows, key=lambda row: row["ts"]))
    keys_df = make_input_df(session, "ohlc_bars", rows[::60])
    joined_df = bars.join(keys_df.select(*SERIES_KEY), SERIES_KEY)
    assert_same_rows(standard_indicators(joined_df), standard_indicators(bars))
