"""Tests for physical plan properties that determine whether queries scale to large datasets."""

import re
from types import SimpleNamespace

import pytest

from barspark import session
from barspark.backtest.engine import summarize
from barspark.backtest.requests import validate
from barspark.backtest.rules import OPERANDS
from barspark.backtest.signals import build_signal_days
from barspark.indicators import operands
from barspark.operators import lookup
from barspark.plans.bar_store import to_monthly_store_schema
from barspark.queries import all_queries
from barspark.settings import RUN_DATE
from barspark.sources.inputs import read_bars
from barspark.sources.warehouse import Warehouse
from tests.support import MONDAY, bar, make_input_df, get_query_plan, make_request, rule


def get_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "aroon",
        "ichimoku",
        "stochastic",
        "cci",
        "candle_references",
        "opening_range_breakout",
        "bar_anomalies",
    ],
)
def test_window_indicators_use_one_shuffle_one_sort_and_no_python_udfs(
    spark, sample_dir, name
):
    operators = get_plan_operators(
        get_query_plan(all_queries()[name](spark, sample_dir))
    )
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)
    assert not [
        operator
        for operator in operators
        if "Python" in operator or "Arrow" in operator
    ]


@pytest.mark.parametrize(
    "name",
    ["adx", "supertrend", "price_channels", "fisher_transform", "derived_indicators"],
)
def test_recursive_indicators_use_one_shuffle_and_one_arrow_pass(
    spark, sample_dir, name
):
    operators = get_plan_operators(
        get_query_plan(all_queries()[name](spark, sample_dir))
    )
    assert (
        operators.count("Exchange"),
        operators.count("Sort"),
        operators.count("MapInArrow"),
    ) == (1, 1, 1)


MANY_TO_MANY = """grid_leaderboard portfolio_equity template_scan correlated_pairs external_signal_trades basket_signal
    pattern_outcomes option_execution registered_indicator_trades""".split()


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(all_queries()["multi_timeframe_signals"](spark, sample_dir))
    assert all(
        "EqualTo(timeframe,5m)" in filters
        for filters in re.findall(r"PushedFilters: (.*)", plan)
    )
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {
        "struct<symbol:string,timeframe:string,series:string,ts:timestamp_ntz,close:double>"
    }


def test_backtest_scan_is_pruned_by_symbol_and_time_range(spark, sample_dir, tmp_path):
    bar_files = Warehouse(spark, str(tmp_path), symbol_buckets=4).bar_files
    bar_files.overwrite(to_monthly_store_schema(read_bars(spark, sample_dir)))
    runs = validate(
        make_input_df(spark, "backtest_requests", [make_request(1, symbol="KAVRIX")]),
        RUN_DATE,
    )
    plan = get_query_plan(summarize(bar_files.read_with_folders(), runs))
    (partition_filters,), (pushed_filters,) = (
        re.findall(f"{kind}Filters: (.*)", plan) for kind in ("Partition", "Pushed")
    )
    assert (
        re.search(r"month#\d+ <= 2025-07", partition_filters)
        and "dynamicpruningexpression(symbol_bucket_of_4" in partition_filters
    )
    assert (
        "LessThanOrEqual(ts,2025-07-05" in pushed_filters
        and "GreaterThanOrEqual(symbol,KAVRIX)" in pushed_filters
    )


def test_operand_is_computed_only_for_series_that_need_it_and_excluded_from_output(
    spark, monkeypatch
):
    bars_processed = spark.sparkContext.accumulator(0)
    family = operands.FAMILIES["true_range"]
    counting_family = family._replace(
        step=lambda bars, state: bars_processed.add(len(bars["ts"]))
        or family.step(bars, state)
    )
    monkeypatch.setitem(operands.FAMILIES, "true_range", counting_family)
    bars = make_input_df(
        spark, "ohlc_bars", [bar(MONDAY, 1), bar(MONDAY, 5, symbol="B")]
    )
    requests = [
        make_request(1),
        make_request(2, rule("atr_14", "less_than", "high"), symbol="B"),
    ]
    days = build_signal_days(
        bars,
        validate(make_input_df(spark, "backtest_requests", requests), RUN_DATE),
        ["request_id"],
    ).rows
    assert {row.symbol: row.signal for row in days.collect()} == {"A": [0], "B": [1]}
    assert (bars_processed.value, set(OPERANDS) & set(days.columns)) == (1, {"close"})


def test_unused_price_columns_are_pruned(spark, sample_dir):
    runs = validate(
        make_input_df(
            spark,
            "backtest_requests",
            [make_request(1, rule("rsi_14", "less_than", 30.0))],
        ),
        RUN_DATE,
    )
    plan = get_query_plan(summarize(read_bars(spark, sample_dir), runs))
    assert re.findall(r"ReadSchema: .*ts:timestamp_ntz,(.*)>", plan) == ["close:double"]


def test_single_strategy_across_all_series_joins_only_aggregates(spark, sample_dir):
    plan = get_query_plan(
        all_queries()["benchmark_strategy_backtest"](spark, sample_dir)
    )
    assert (
        len(
            [
                operator
                for operator in get_plan_operators(plan)
                if operator.endswith("Join")
            ]
        )
        == 1
    )
    assert "LessThan(ts,2025-07-05" in plan and "ts:timestamp_ntz,close:double>" in plan
    assert get_plan_operators(plan).count("MapInArrow") == 1


@pytest.mark.parametrize("name", ["aroon", "adx", "registry_indicators"])
def test_chunked_series_with_bounded_lookback_use_one_scan_and_one_shuffle(
    chunking_spark, sample_dir, name
):
    plan = get_query_plan(all_queries()[name](chunking_spark, sample_dir))
    assert (plan.count("ReadSchema"), get_plan_operators(plan).count("Exchange")) == (
        1,
        1,
    )
    assert re.search(r"hashpartitioning\(.*_chunk", plan)


def test_broadcast_join_is_used_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 10)
    for row_count, expected_join in ((10, "BroadcastHashJoin"), (11, "SortMergeJoin")):
        assert expected_join in get_plan_operators(
            get_query_plan(
                spark.range(100).join(
                    lookup.with_join_hint(spark.range(row_count)), "id"
                )
            )
        )


def test_skew_join_splits_hot_key_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 10)
    skew_session = spark.newSession()
    skew_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skew_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = skew_session.range(0, 50_000, numPartitions=8).selectExpr(
        "IF(id % 10 > 0, -1, id) AS key", "hash(id) AS value"
    )
    joined_df = skewed_df.join(
        lookup.with_join_hint(skewed_df.groupBy("key").count()), "key"
    )
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    stub_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(stub_session)


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in session.new_scratch_path(
        spark, "anything"
    )
