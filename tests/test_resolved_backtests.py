"""Tests for backtests on indicator values that are stored or computed from the start of the range."""

from datetime import timedelta

from barspark.backtest.operand_series import summarize_on_resolved
from barspark.backtest.requests import validate
from barspark.settings import RUN_DATE
from tests.support import (
    MONDAY,
    make_bars_from_closes,
    make_input_df,
    make_request,
    rule,
    values,
)


def test_forward_fill_only_uses_values_aligned_with_bars_in_range(spark):
    def make_ts(minutes):
        return MONDAY + timedelta(minutes=minutes)

    rsi_by_minute = {0: 60.0, 5: None, 12: 70.0, 20: float("nan")}
    indicator_rows = [
        {"symbol": "A", "timeframe": "5m", "ts": make_ts(minute), "rsi_14": rsi}
        for minute, rsi in rsi_by_minute.items()
    ]
    rsi_above_50 = rule("rsi_14", "greater_than", 50.0)
    requests = [
        make_request(start, rsi_above_50, start_ts=make_ts(start), end_ts=make_ts(60))
        for start in (0, 5)
    ]
    summary = summarize_on_resolved(
        make_input_df(
            spark,
            "ohlc_bars",
            make_bars_from_closes([1000, 1001, 1002, 1003, 1004, 1005]),
        ),
        make_input_df(spark, "indicator_bars", indicator_rows),
        validate(make_input_df(spark, "backtest_requests", requests), RUN_DATE),
    )
    assert values(summary, "request_id", "total_trades", "total_pnl") == [
        (0, 1, 3),
        (5, 0, 0),
    ]
