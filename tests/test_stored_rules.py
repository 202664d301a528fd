"""Tests that any number of rules on stored indicators are evaluated map-side, before the shuffle."""

from datetime import timedelta

import pytest

from barspark.backtest import signals
from barspark.operators.timeline import CHUNK_ROWS_CONF_KEY
from tests.support import (
    MONDAY,
    assert_same_rows,
    make_bars_from_closes,
    make_input_df,
    ranges,
    records,
    capture_shuffle_columns,
)

HOUR = timedelta(hours=1)


@pytest.mark.parametrize("chunk_rows", [200, 250_000])
def test_map_side_rule_evaluation_matches_shuffle_fallback(
    spark, monkeypatch, chunk_rows
):
    session = spark.newSession()
    session.conf.set(CHUNK_ROWS_CONF_KEY, chunk_rows)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    monkeypatch.setattr(signals, "BOOK_RULES", 50)
    closes = [100 + i % 7 for i in range(700)]
    bars = make_input_df(
        session,
        "ohlc_bars",
        [
            *make_bars_from_closes(closes),
            *make_bars_from_closes(closes[3:], symbol="B"),
        ],
    )
    edge_case_expr = "element_at(array(NULL, double('nan'), double('inf'), 103D, 101D), minute(ts) % 7 % 5 + 1) AS slow"
    indicators_df = (
        bars.repartition(3)
        .checkpoint()
        .selectExpr("*", "close + 1 AS fast", edge_case_expr)
    )
    run_ranges = [
        (symbol, MONDAY + hour * HOUR, MONDAY + (hour + 30) * HOUR)
        for symbol in "ABC"
        for hour in (-5, 3, 20)
    ]
    rules = (
        "fast equal slow",
        "current_close less_than slow",
        *(f"fast less_than {100 + n / 4}" for n in range(30)),
    )
    runs = ranges(session, run_ranges).selectExpr(
        "*", f"slice(array{rules}, 1, 8 * int(request_id)) AS held"
    )

    def evaluate_rules():
        run_days = signals.build_run_days(
            indicators_df, runs, ["request_id"], ["held"]
        ).rows
        return run_days.selectExpr(
            "request_id", "times[0] AS first_time", "times", "close", "held"
        )

    map_side_rows = records(evaluate_rules())
    assert map_side_rows and not set().union(
        *capture_shuffle_columns(session, evaluate_rules)
    ) & {"fast", "slow"}
    monkeypatch.setattr(signals, "MAX_BROADCAST_BOOK_BYTES", 0)
    assert_same_rows(map_side_rows, evaluate_rules())
