import math

import numpy as np
import pytest

from barspark.indicators import operands, registry
from barspark.indicators.standard import standard_indicators
from barspark.schemas import BAR_KEY
from barspark.sources.inputs import read_bars
from tests.support import (
    assert_same_rows,
    make_bars_from_closes,
    make_input_df,
    records,
    run_reference_sql,
    values,
)


@pytest.mark.parametrize(
    ("name", "parameters", "column", "expected"),
    [
        ("sma", {"window": 1}, "sma_1", [2, 5, 3]),
        ("sma_50", {"window": 2}, "sma_50", [None, 3.5, 4]),
        ("sma_2", {}, "sma_2", [None, 3.5, 4]),
        ("ema", {"span": 3}, "ema_3", [2, 4, 24 / 7]),
        ("ema", {"span": 3, "adjust": False}, "ema_3", [2, 3.5, 3.25]),
        ("rsi", {"period": 2}, "rsi_2", [None, 100, 300 / 7]),
        ("rsi", {"period": 2, "adjust": False}, "rsi_2", [None, 100, 60]),
        ("atr", {"period": 1}, "atr_1", [2, 4, 3]),
        (
            "previous_value",
            {"of": "sma", "window": 2},
            "previous_sma_2",
            [None, None, 3.5],
        ),
        (" Current Close", {}, "current_close", [2, 5, 3]),
    ],
)
def test_parameters_override_the_defaults(spark, name, parameters, column, expected):
    result_df = registry.compute(
        make_input_df(spark, "ohlc_bars", make_bars_from_closes([2, 5, 3])),
        name,
        **parameters,
    )
    assert [value for _, value in values(result_df, "ts", column)] == pytest.approx(
        expected
    )


def test_every_registered_indicator_adds_a_column_with_default_parameters(
    spark, awkward_dir
):
    bars = read_bars(spark, awkward_dir)
    assert not [
        name
        for name in registry.INDICATORS
        if len(registry.compute(bars, name).columns) <= len(BAR_KEY)
    ]


def test_single_pattern_or_indicator_line_can_be_computed_by_name(spark, awkward_dir):
    bars = read_bars(spark, awkward_dir)
    expected_morning_stars = [
        row
        for row in records(run_reference_sql(awkward_dir, "multi_candle_patterns"))
        if row["pattern"] == "morning_star"
    ]
    assert expected_morning_stars
    assert_same_rows(registry.compute(bars, "Morning Star"), expected_morning_stars)
    expected_williams_r = run_reference_sql(awkward_dir, "stochastic").select(
        [*BAR_KEY, "williams_r"]
    )
    assert_same_rows(registry.compute(bars, "williams_r"), expected_williams_r)


def test_constant_close_gives_constant_averages_and_nan_rsi(spark):
    last_row = (
        standard_indicators(
            make_input_df(spark, "ohlc_bars", make_bars_from_closes([80.1] * 60))
        )
        .orderBy("ts")
        .tail(1)[0]
    )
    assert [
        last_row.ema_200,
        last_row.sma_50,
        last_row.bb_upper_20,
        last_row.bb_lower_20,
    ] == pytest.approx([80.1] * 4, abs=1e-9)
    assert math.isnan(last_row.rsi_14)


def test_registry_accepts_new_indicators_and_rejects_unknown_or_duplicate_names(
    spark, monkeypatch
):
    monkeypatch.setattr(registry, "INDICATORS", dict(registry.INDICATORS))
    bars = make_input_df(spark, "ohlc_bars", make_bars_from_closes([2]))
    with pytest.raises(KeyError):
        registry.compute(bars, "scaled")
    registry.register(
        "scaled", lambda bars, by=1: bars.selectExpr(f"close * {by} AS scaled")
    )
    assert values(registry.compute(bars, "scaled", by=3), "scaled") == [6]
    with pytest.raises(ValueError):
        registry.register("ema", standard_indicators)


def test_operands_and_families_can_be_registered_and_overrides_apply_per_call(
    spark, monkeypatch
):
    for name in ("FAMILIES", "OPERANDS"):
        monkeypatch.setattr(operands, name, dict(getattr(operands, name)))
    with pytest.raises(KeyError, match="family"):
        operands.register_operand("double_close", "scaled", by=2)
    operands.register_family(
        "scaled", operands.Family(lambda bars, _, by: by * bars["close"], lambda by: 0)
    )
    operands.register_operand("double_close", "scaled", by=2)

    calls = [
        ("double_close", {"by": 3}),
        ("double_close", {}),
        ("double_close", {"by": 2}),
    ]
    result_df = operands.compute_operands(
        make_input_df(spark, "ohlc_bars", make_bars_from_closes([5])), calls
    )
    assert values(result_df, "params", "indicator_value") == [
        ('{"by":2}', 10),
        ('{"by":3}', 15),
    ]
    for name, overrides in [("triple_close", {}), ("ema_20", {"period": 3})]:
        with pytest.raises(KeyError):
            operands.resolve(name, overrides)


def test_indicator_lines_in_same_family_share_computation():
    names = ["bb_upper_20", "bb_lower_20", "macd_line", "macd_signal"]
    state = {}
    operands.evaluate_operands(
        [operands.resolve(name) for name in names], {"close": np.arange(30.0)}, state
    )
    assert len(state) == 2
