"""Small backtests with hand-calculated expected results."""

import json
from datetime import date, timedelta

import numpy as np
import pytest
from barspark.backtest.engine import summarize, summarize_every_series
from barspark.backtest.positions import follow_signal
from barspark.backtest.requests import validate
from barspark.backtest.signals import signal_report
from barspark.indicators.standard import standard_indicators, standard_step
from barspark.schemas import PRICES, RULES_TYPE, STANDARD_INDICATORS
from barspark.settings import RUN_DATE
from tests.support import (
    make_bars_from_closes,
    make_input_df,
    make_request,
    rule,
    values,
)

ALWAYS_TRUE_RULE = rule("close", "greater_than", 0.0)


@pytest.mark.parametrize(
    ("closes", "peak", "trough"),
    [
        ([1, 100, 101, -50], 1.01, -0.5),
        ([1, 100, 90, 100, -50], 1, -0.45),
        ([1, 100, -50, 100, 110], 1, -0.55),
    ],
)
def test_drawdown_with_negative_equity_uses_running_peak(spark, closes, peak, trough):
    runs = validate(
        make_input_df(spark, "backtest_requests", [make_request(1, ALWAYS_TRUE_RULE)]),
        RUN_DATE,
    )
    summary = summarize(
        make_input_df(spark, "ohlc_bars", make_bars_from_closes(closes)), runs
    ).first()
    assert summary.max_drawdown_pct == pytest.approx(100 * (peak - trough) / peak)


def test_precomputed_indicators_are_not_recomputed(spark):
    bars = standard_indicators(
        make_input_df(spark, "ohlc_bars", make_bars_from_closes([10, 11, 12])),
        keep=PRICES,
    )
    modified_bars = bars.selectExpr(
        "* EXCEPT (rsi_14)", "IF(close = 11, 5D, double('NaN')) AS rsi_14"
    )
    runs = validate(
        make_input_df(
            spark,
            "backtest_requests",
            [make_request(1, rule("rsi_14", "greater_than", 0.0))],
        ),
        RUN_DATE,
    )
    assert [
        rules_held
        for _, rules_held in values(
            signal_report(modified_bars, runs, ["request_id"]), "ts", "rules_held"
        )
    ] == [0, 1, 0]


@pytest.mark.parametrize("name", STANDARD_INDICATORS)
def test_single_indicator_matches_full_computation(name):
    close = 100 + np.arange(80.0) * 7 % 13
    bars = {"high": close + 1, "low": close - 2, "close": close}
    np.testing.assert_array_equal(
        standard_step(bars, {}, [name])[name], standard_step(bars, {})[name]
    )


@pytest.mark.parametrize("precomputed", [False, True])
def test_summarize_every_series_uses_warmup_history_but_trades_only_in_date_range(
    spark, precomputed
):
    daily_bars = make_bars_from_closes(
        [50, 100, 100, 103, 103, 200], step=timedelta(days=1)
    )
    bars = make_input_df(
        spark,
        "ohlc_bars",
        [*daily_bars, *make_bars_from_closes([1, 2], symbol="ENDED")],
    )
    bars = standard_indicators(bars, PRICES) if precomputed else bars
    rules = f"CAST(array(struct('close', 'greater_than', NULL, 'EMA 9', 1)) AS {RULES_TYPE})"
    summary_df = summarize_every_series(bars, rules, date(2025, 6, 3), date(2025, 6, 7))
    assert values(summary_df, "symbol", "bars", "total_trades", "total_pnl") == [
        ("A", 4, 1, 3),
        ("ENDED", 0, 0, 0),
    ]
    with pytest.raises(ValueError, match="known operands"):
        summarize_every_series(
            bars, rules.replace("EMA 9", "moon"), date(2025, 6, 3), date(2025, 6, 7)
        )
