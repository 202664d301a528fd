"""Tests for operands on extra columns, webhook alerts and higher timeframes, and for trading them without precomputation."""

import json
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from barspark.catalog.basket_trading import option_basket_trades
from barspark.catalog.strategies import to_template_df
from barspark.catalog.template_trading import strategy_trades_from_bars
from barspark.functions.recurrences import cumsum_with_resets
from barspark.indicators import composition as compose
from barspark.indicators.context_operands import ALERT_OPERANDS, OPEN_INTEREST_OPERANDS
from barspark.indicators.operands import (
    CATALOG_OPERANDS,
    OPERANDS,
    build_operand_graph,
    resolve,
)
from barspark.indicators.timeframes import DAY, HOUR, on_timeframe
from barspark.operators.kernels import dump_state
from barspark.signals.webhooks import ALERT_FLAGS, with_alert_flags
from barspark.sources.inputs import read_bars, read_input, filter_spot_bars
from tests.support import (
    MONDAY,
    make_bars_from_closes,
    make_input_df,
    run_reference_sql,
    values,
)
from tests.test_operand_graph import random_series

CANDLE_AGGREGATIONS = {
    "open": "first",
    "high": "max",
    "low": "min",
    "close": "last",
    "volume": "sum",
    "open_interest": "last",
}
FIVE_MINUTES = timedelta(minutes=5)


def random_contract_series(count):
    """Generate random bars at irregular intervals, with open interest and occasional alerts."""
    rng = np.random.default_rng(5)
    gaps = rng.choice([5, 5, 5, 10, 45, 900], count) * np.timedelta64(1, "m")
    return random_series(count) | {
        "ts": np.datetime64("2025-05-20", "us") + np.cumsum(gaps),
        "open_interest": 1000 + np.cumsum(rng.integers(-2, 3, count)),
        "external_signal": (rng.random(count) < 0.06).astype(float),
    }


def compute_incrementally(operands, bars, cuts=()):
    """Compute operands in batches split at the ``cuts`` indices, resuming each batch from serialized state."""
    graph = build_operand_graph(operands)
    state = {}
    batches = []
    for start, end in pairwise([0, *cuts, len(bars["ts"])]):
        with np.errstate(all="ignore"):
            batches.append(
                pd.DataFrame(
                    graph.compute({name: bars[name][start:end] for name in bars}, state)
                )
            )
        state = json.loads(dump_state(state))
    return pd.concat(batches, ignore_index=True)


def test_additional_compositions_match_pandas():
    bars = random_contract_series(300)
    open_interest = compose.column("open_interest")
    alert = compose.column("external_signal")
    pdf = pd.DataFrame(bars)
    alert_groups = pdf.external_signal.cumsum().replace(0, np.nan)
    increased = (pdf.open_interest.diff() > 0).where(pdf.index > 0).astype(float)
    cases = [
        (compose.change(open_interest, 3), pdf.open_interest.diff(3)),
        (compose.highest(open_interest, 7), pdf.open_interest.rolling(7).max()),
        (
            compose.lowest(
                compose.exceeds(open_interest, compose.earlier(open_interest)), 2
            ),
            increased.rolling(2).min(),
        ),
        (compose.deviation(resolve("close"), 9), pdf.close.rolling(9).std()),
        (compose.product(open_interest, compose.constant(-2)), -2 * pdf.open_interest),
        (
            compose.sum_since(open_interest, alert),
            pdf.open_interest.groupby(alert_groups).cumsum(),
        ),
        (compose.bars_since(alert), pdf.groupby(alert_groups).cumcount()),
    ]
    for operand, expected in cases:
        assert expected.nunique() > 1
        np.testing.assert_allclose(
            compute_incrementally({"it": operand}, bars).it,
            expected,
            atol=1e-8,
            err_msg=operand.family,
        )


def test_cumsum_reset_discards_prior_values():
    amounts = np.array([5, 1e300, 1, np.nan, 1, 0.25, 0.5])
    resets = np.array([0, 1, 0, 0, 0, 1, 0], bool)
    expected = [np.nan, 1e300, 1e300, np.nan, np.nan, 0.25, 0.75]
    np.testing.assert_array_equal(
        cumsum_with_resets(amounts, resets, {}, "sum"), expected
    )


@pytest.mark.parametrize("minutes", [15, HOUR, 75, DAY])
def test_higher_timeframe_operands_use_last_completed_candle(minutes):
    bars = random_contract_series(1500)
    operands = OPERANDS | CATALOG_OPERANDS | OPEN_INTEREST_OPERANDS
    pdf = pd.DataFrame(bars)
    midnight = pdf.ts.dt.normalize()
    grouped = pdf.groupby(midnight + (pdf.ts - midnight).dt.floor(f"{minutes}min"))
    candles = {
        name: column.to_numpy()
        for name, column in grouped.agg(CANDLE_AGGREGATIONS).reset_index().items()
    }
    expected = compute_incrementally(operands, candles).shift().iloc[grouped.ngroup()]
    actual = compute_incrementally(
        {name: on_timeframe(operand, minutes) for name, operand in operands.items()},
        bars,
    )
    for name in operands:
        np.testing.assert_allclose(
            actual[name], expected[name], atol=1e-9, err_msg=name
        )


@pytest.mark.parametrize(
    "cuts", [[1], [57, 58, 140], range(1, 200)], ids=["first", "some", "bar_by_bar"]
)
def test_operands_are_independent_of_future_bars_and_batch_boundaries(cuts):
    bars = random_contract_series(200)
    hourly = {
        name: on_timeframe(resolve(name), HOUR) for name in ("rsi_14", "mfi", "doji")
    }
    operands = (
        ALERT_OPERANDS
        | OPEN_INTEREST_OPERANDS
        | hourly
        | {"nested": on_timeframe(hourly["mfi"], DAY)}
    )
    pd.testing.assert_frame_equal(
        compute_incrementally(operands, bars, cuts),
        compute_incrementally(operands, bars),
        atol=1e-8,
        rtol=0,
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_alert_flags_and_operands_match_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    flagged_df = with_alert_flags(
        filter_spot_bars(read_bars(spark, folder)),
        read_input(spark, folder, "external_signals"),
    )
    bars, expected = (
        table.to_pandas().sort_values(["symbol", "ts"], ignore_index=True)
        for table in (flagged_df.toArrow(), run_reference_sql(folder, "alert_operands"))
    )
    series = (
        {name: column.to_numpy() for name, column in group.items()}
        for _, group in bars.groupby("symbol")
    )
    actual = bars.join(
        pd.concat(
            [
                compute_incrementally(ALERT_OPERANDS, symbol_bars)
                for symbol_bars in series
            ],
            ignore_index=True,
        )
    )
    for name in (*ALERT_FLAGS, *ALERT_OPERANDS):
        assert expected[name].nunique() > 1
        np.testing.assert_allclose(
            actual[name], expected[name], atol=1e-7, err_msg=name
        )


def test_alerts_flag_next_bar_and_latest_alert_takes_precedence(spark):
    tuesday = MONDAY + timedelta(days=1)
    monday_night = MONDAY + timedelta(hours=12)
    bars = make_input_df(
        spark,
        "ohlc_bars",
        [*make_bars_from_closes([1, 2, 3]), *make_bars_from_closes([4, 5], tuesday)],
    )
    events = [
        (1, "entry", MONDAY),
        (1, "entry", MONDAY),
        (2, "exit", monday_night),
        (3, " Entry", monday_night),
        (4, "hold", monday_night),
    ]
    events += [
        (6, "entry", tuesday),
        (5, "exit", tuesday + timedelta(minutes=1)),
        (7, "entry", tuesday + FIVE_MINUTES),
    ]
    alerts = [
        {"signal_id": signal_id, "symbol": "A", "kind": kind, "fired_at": fired_at}
        for signal_id, kind, fired_at in events
    ]
    flagged_df = with_alert_flags(
        bars, make_input_df(spark, "external_signals", alerts)
    )
    assert values(flagged_df, "close", *ALERT_FLAGS) == [
        (1, 0, 0),
        (2, 1, 0),
        (3, 0, 0),
        (4, 1, 0),
        (5, 0, 1),
    ]


def test_rules_read_extra_columns_and_do_not_trigger_on_nulls(spark):
    deltas = [0.9, None, 0.6, None, 0.2, None]
    rows = [
        bar | {"delta": delta}
        for bar, delta in zip(make_bars_from_closes(np.arange(1000, 1006)), deltas)
    ]
    rule_sets = {
        "own": [
            ("entry_long", "delta", "greater_than", 0.5),
            ("exit_long", "delta", "less_than", 0.5),
        ]
    }
    trades = strategy_trades_from_bars(
        make_input_df(spark, "ohlc_bars", rows), to_template_df(spark, rule_sets)
    )
    assert values(trades, "entry_price", "exit_price", "exit_reason") == [
        (1002, 1004, "exit_rule")
    ]


def test_basket_stops_out_on_combined_premium_and_skips_net_credit_entries(spark):
    calls = make_bars_from_closes([50, 50, 70, 80], series="c")
    puts = make_bars_from_closes([50, 50, 35, 31], series="p")
    leg_specs = [(1, "c", 1), (1, "p", 1), (2, "c", -1), (2, "p", -1)]
    legs = [
        {
            "leg_id": leg_id,
            "basket_id": basket_id,
            "symbol": "A",
            "series": series,
            "quantity": quantity,
            "from_ts": MONDAY,
        }
        for leg_id, (basket_id, series, quantity) in enumerate(leg_specs)
    ]
    template_df = to_template_df(
        spark, {"sell": [("entry_short", "combined_premium", "less_than", 1000)]}
    )
    input_dfs = make_input_df(spark, "basket_legs", legs), make_input_df(
        spark, "ohlc_bars", calls + puts
    )
    trades = option_basket_trades(*input_dfs, template_df, stop_pct=10)
    assert values(trades, "basket_id", "side", "pnl", "exit_reason") == [
        (1, "short", -11, "stop")
    ]
