"""Tests for catalog indicators as operands: values, shared computation, pruning and registration."""

import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from barspark.backtest.engine import summarize
from barspark.catalog.strategies import to_template_df
from barspark.catalog.template_trading import strategy_trades
from barspark.indicators import operands
from barspark.indicators.composition import (
    average,
    earlier,
    linear_average,
    plus,
    ratio,
    value_when,
)
from barspark.indicators.graph import Family, Operand, OperandGraph
from barspark.indicators.operands import (
    CATALOG_OPERANDS,
    FAMILIES,
    build_operand_graph,
    resolve,
)
from barspark.indicators.patterns import (
    SENTIMENT_LABELS,
    MULTI_BAR_PATTERNS,
    ONE_BAR_PATTERNS,
)
from barspark.operators.kernels import dump_state
from barspark.operators.timeline import UNBOUNDED
from barspark.plain_sql import load_plain_sql
from tests.support import values

# Column-to-operand mappings, keyed by reference SQL query.
REFERENCE_SQL_COLUMNS = {
    "supertrend": {"supertrend": "supertrend", "direction": "supertrend_direction"},
    "half_trend": {
        **{line: f"half_trend_{line}" for line in ("level", "direction")},
        **{f"channel_{line}": f"half_trend_{line}" for line in ("upper", "lower")},
    },
    **dict.fromkeys(
        [
            "parabolic_sar",
            "qqe",
            "adx",
            "price_channels",
            "ichimoku",
            "stochastic",
            "stochastic_rsi",
        ]
    ),
    **dict.fromkeys(
        [
            "derived_indicators",
            "cci",
            "momentum_oscillators",
            "money_flow_index",
            "session_vwap",
        ]
    ),
    **dict.fromkeys(
        [
            "aroon",
            "weighted_averages",
            "smoothed_averages",
            "trend_intensity",
            "fisher_transform",
        ]
    ),
    "candle_references": None,
}

# These indicators' queries return sessions, breakouts or labels, so expand them to one row per bar.
PER_BAR_SQL = f"""
    SELECT * EXCLUDE (previous_indecision), previous_indecision::DOUBLE AS previous_indecision,
           {", ".join(f"coalesce(pattern = '{label}', false)::DOUBLE AS ha_{label}" for label in SENTIMENT_LABELS)},
           if(count(*) OVER earlier = 20, max(high) OVER earlier, NULL) AS range_high,
           if(count(*) OVER earlier = 20, min(low) OVER earlier, NULL) AS range_low,
           if(clock >= '09:30', max(high) FILTER (clock >= '09:15' AND clock < '09:30') OVER today, NULL) AS orb_high,
           if(clock >= '09:30', min(low) FILTER (clock >= '09:15' AND clock < '09:30') OVER today, NULL) AS orb_low,
           (range_high + range_low) / 2 AS range_mid, (orb_high + orb_low) / 2 AS orb_mid
    FROM (SELECT *, ts::DATE AS session_date, ts::TIME AS clock FROM ohlc_bars)
    JOIN ({load_plain_sql("heikin_ashi")}) USING (symbol, timeframe, series, ts)
    LEFT JOIN ({load_plain_sql("pivot_levels")}) USING (symbol, timeframe, series, session_date)
    WINDOW earlier AS (PARTITION BY symbol, timeframe, series ORDER BY ts ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING),
           today AS (PARTITION BY symbol, timeframe, series, session_date)
"""
THREE_BAR_PATTERNS = (
    "morning_star",
    "evening_star",
    "three_white_soldiers",
    "three_black_crows",
)


def random_series(count):
    rng = np.random.default_rng(3)
    close = 100 + np.cumsum(rng.integers(-4, 5, count)) / 20
    open_ = close + rng.integers(-4, 5, count) / 20
    ts = np.datetime64("2025-06-02", "us") + np.arange(count) * np.timedelta64(50, "m")
    prices = {
        "open": open_,
        "high": np.maximum(open_, close) + 0.1,
        "low": np.minimum(open_, close) - 0.1,
    }
    return {**prices, "close": close, "ts": ts, "volume": rng.integers(-5, 99, count)}


@pytest.mark.parametrize("cut", [1, 2, 13, 100, 199])
def test_every_operand_resumes_from_saved_state(cut):
    graph = build_operand_graph(operands.OPERANDS | CATALOG_OPERANDS)
    bars = random_series(200)
    state = {}
    with np.errstate(all="ignore"):
        expected = graph.compute(bars, {})
        graph.compute({name: column[:cut] for name, column in bars.items()}, state)
        resumed = graph.compute(
            {name: column[cut:] for name, column in bars.items()},
            json.loads(dump_state(state)),
        )
    for name in expected:
        np.testing.assert_allclose(
            np.ma.getdata(resumed[name]),
            np.ma.getdata(expected[name])[cut:],
            atol=1e-8,
            err_msg=name,
        )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in CATALOG_OPERANDS
        if build_operand_graph({name: resolve(name)}).lookback < 2000
    ],
)
def test_day_aligned_lookback_matches_full_history(name):
    graph = build_operand_graph({name: resolve(name)})
    bars = random_series(2200)
    days = bars["ts"].astype("datetime64[D]")
    output_start = np.searchsorted(days, days[2100])
    warmup_start = np.searchsorted(days, days[output_start - graph.lookback])
    with np.errstate(all="ignore"):
        expected = graph.compute(bars, {})[name]
        actual = graph.compute(
            {column: series[warmup_start:] for column, series in bars.items()}, {}
        )[name]
    np.testing.assert_allclose(
        actual[output_start - warmup_start :], expected[output_start:], atol=1e-8
    )


def test_composed_operands_match_pandas():
    base_operands = {
        "rsi": resolve("rsi_14"),
        "atr": resolve("atr_14"),
        "close": resolve("close"),
        "doji": resolve("doji"),
    }
    rsi, atr, close, doji = base_operands.values()
    composed_operands = {
        "smoothed": average(earlier(rsi, 3), 5),
        "weighted": linear_average(rsi, 7),
        "stretch": ratio(plus(close, value_when(close, doji), times=-1), atr),
        "per_doji": ratio(close, doji),
    }
    with np.errstate(all="ignore"):
        actual = build_operand_graph(base_operands | composed_operands).compute(
            random_series(99), {}
        )
    pdf = pd.DataFrame(actual)
    expected = {
        "smoothed": pdf.rsi.shift(3).rolling(5).mean(),
        "weighted": pdf.rsi.rolling(7).apply(
            lambda window: np.average(window, weights=range(1, 8))
        ),
        "stretch": (pdf.close - pdf.close.where(pdf.doji > 0).ffill()) / pdf.atr,
        "per_doji": pdf.close.where(pdf.doji > 0),
    }
    for name, column in expected.items():
        assert column.count() > 5
        np.testing.assert_allclose(actual[name], column, atol=1e-9, err_msg=name)


def test_shared_inputs_are_computed_once_and_unrequested_operands_are_skipped():
    call_counts = Counter()

    def with_call_counter(name, family):
        return family._replace(
            step=lambda *args, **kwargs: call_counts.update([name])
            or family.step(*args, **kwargs)
        )

    names = ["adx", "di_plus", "supertrend", "keltner_upper", "ema_20", "cci"]
    graph = OperandGraph(
        {name: resolve(name) for name in names},
        {n: with_call_counter(n, family) for n, family in FAMILIES.items()},
    )
    with np.errstate(all="ignore"):
        graph.compute(random_series(50), {}, wanted=names[:-1])
    assert call_counts == {
        "true_range": 1,
        "adx": 1,
        "atr": 2,
        "supertrend": 1,
        "ema": 1,
        "keltner": 1,
    }
    assert (graph.columns, graph.lookback) == ({"high", "low", "close"}, UNBOUNDED)
    assert build_operand_graph({"cloud": resolve("senkou_span_b")}).lookback == 51 + 26


def test_circular_dependency_is_rejected():
    cyclic_families = {
        "echo": Family(
            lambda bars, _: bars["echo"],
            lambda: 0,
            inputs=lambda: {"echo": Operand("echo", {})},
        )
    }
    with pytest.raises(ValueError, match="itself"):
        OperandGraph({"echo": Operand("echo", {})}, cyclic_families)
