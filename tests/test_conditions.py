"""Tests for shared rule bitmaps and the condition trees evaluated over them."""

import math
import operator
import random
from datetime import timedelta

import pytest

from barspark.backtest import results, rules, signals
from barspark.backtest.conditions import (
    CONDITIONS_TYPE,
    branch_report,
    trade_conditions,
    tree_validation_error,
)
from barspark.backtest.requests import validate
from barspark.settings import RUN_DATE
from tests.support import (
    MONDAY,
    assert_same_rows,
    make_bars_from_closes,
    make_input_df,
    make_request,
    rule,
    values,
)

MINUTE = timedelta(minutes=1)
COMPARISONS = {
    "greater_than": operator.gt,
    "less_than_or_equal": operator.le,
    "equal": operator.eq,
}

# One-minute bars across two days, so each day's bitmap spans multiple words.
CLOSES = random.Random(1).choices(range(1, 10), k=1100)


def make_runs_df(spark, trees, spans=None):
    rows = [
        (
            request_id,
            "A",
            "5m",
            "spot",
            MONDAY + start * MINUTE,
            MONDAY + end * MINUTE,
            nodes,
        )
        for request_id, (nodes, (start, end)) in enumerate(
            zip(trees, spans or [(0, 2000)] * len(trees))
        )
    ]
    key_schema = "request_id LONG, symbol STRING, timeframe STRING, series STRING"
    range_schema = "range_start TIMESTAMP_NTZ, range_end TIMESTAMP_NTZ"
    return spark.createDataFrame(
        rows, f"{key_schema}, {range_schema}, conditions {CONDITIONS_TYPE}"
    )


def make_leaf_node(path, comparison="greater_than", value=0, left="close"):
    return {
        "path": path,
        "kind": "rule",
        "left_indicator": left,
        "operator": comparison,
        "right_value": float(value),
    }


def group(path, kind="and"):
    return {"path": path, "kind": kind}


def random_tree(rng, depth, path="root"):
    """Recursively build a random tree as (node, boolean mask over ``CLOSES``) pairs, with the root last."""
    if depth == 0:
        name = rng.choice(list(COMPARISONS))
        value = rng.randint(0, 9)
        return [
            (
                make_leaf_node(path, name, value),
                [COMPARISONS[name](close, value) for close in CLOSES],
            )
        ]
    depths = [
        depth - 1,
        *(rng.randrange(min(depth, 3)) for _ in range(rng.randint(0, 3))),
    ]
    children = [
        random_tree(rng, child_depth, f"{path}.{i}")
        for i, child_depth in enumerate(depths)
    ]
    kind, combine = rng.choice([("and", all), ("or", any)])
    mask = list(map(combine, zip(*(child[-1][1] for child in children))))
    return [*(node for child in children for node in child), (group(path, kind), mask)]


@pytest.mark.parametrize(
    ("session", "book_rules"), [("spark", 2048), ("spark", 40), ("chunking_spark", 40)]
)
def test_branch_report_matches_recursive_evaluation_across_bitmap_word_boundaries(
    request, monkeypatch, session, book_rules
):
    monkeypatch.setattr(signals, "BOOK_RULES", book_rules)
    session = request.getfixturevalue(session)
    rng = random.Random(2)
    trees = [random_tree(rng, depth) for depth in (0, 1, 4, 4, 4, 4, 5, 6, 30, 2)]
    spans = [
        (0, 2000),
        (64, 128),
        (63, 129),
        (1, 64),
        (130, 949),
        (884, 886),
        (885, 950),
        (7, 8),
        (5, 1000),
        (9, 3),
    ]
    expected = []
    for request_id, (tree, span) in enumerate(zip(trees, spans)):
        for node, mask in tree:
            match_times = [
                MONDAY + i * MINUTE
                for i, is_match in enumerate(mask)
                if is_match and i in range(*span)
            ]
            metrics = {
                "held_bars": len(match_times),
                "first_ts": min(match_times, default=None),
                "last_ts": max(match_times, default=None),
            }
            expected.append(
                {
                    "request_id": request_id,
                    "path": node["path"],
                    "kind": node["kind"],
                    **metrics,
                }
            )

    runs = make_runs_df(
        session,
        [[node for node, _ in rng.sample(tree, len(tree))] for tree in trees],
        spans,
    )
    bars = make_input_df(
        session, "ohlc_bars", make_bars_from_closes(CLOSES, step=MINUTE)
    )
    assert_same_rows(branch_report(bars, runs, ["request_id"]), expected)


def test_root_is_entry_signal_and_empty_groups_evaluate_to_identity(spark):
    bars = make_input_df(
        spark,
        "ohlc_bars",
        make_bars_from_closes([1000, 1001, 1002, 1003, 1004, 1005, 1006]),
    )
    between_subtree = [
        group("1.2"),
        make_leaf_node("1.2.1", value=1003),
        make_leaf_node("1.2.2", "less_than", 1006),
        group("1.2.3"),
    ]
    tree = [
        group("1", "or"),
        make_leaf_node("1.1", "equal", 1001),
        *between_subtree,
        group("1.3", "or"),
    ]
    trades = results.trades(
        trade_conditions(bars, make_runs_df(spark, [tree]), ["request_id"])
    )
    assert values(trades, "entry_price", "exit_price") == [(1001, 1002), (1004, 1006)]

    crossing_runs = make_runs_df(
        spark, [[make_leaf_node("1", "crosses_above", 1003)], [group("1")]]
    )
    for detect_crossings, expected_counts in ((False, [3, 7]), (True, [1, 7])):
        assert (
            values(
                branch_report(bars, crossing_runs, ["request_id"], detect_crossings),
                "held_bars",
            )
            == expected_counts
        )


def test_invalid_trees_report_error_codes_and_are_rejected(spark):
    cases = [
        (None, [make_leaf_node("1")]),
        ("not_one_root", None),
        ("not_one_root", []),
        ("not_one_root", [make_leaf_node("1"), make_leaf_node("2")]),
        ("bad_path", [group("1"), make_leaf_node("1.1"), make_leaf_node("1.1")]),
        ("bad_path", [group("1"), make_leaf_node(None)]),
        ("bad_kind", [group("1", "xor")]),
        ("orphan", [make_leaf_node("1"), make_leaf_node("1.1")]),
        ("orphan", [group("1"), make_leaf_node("1.1.1")]),
        ("bad_rule", [make_leaf_node("1", "near")]),
        ("unknown_operand", [make_leaf_node("1", left="mood")]),
    ]
    runs = make_runs_df(spark, [tree for _, tree in cases])
    actual = values(
        runs.selectExpr("request_id", f"{tree_validation_error()} AS fault"),
        "request_id",
        "fault",
    )
    assert actual == list(enumerate(error for error, _ in cases))
    with pytest.raises(ValueError, match="cannot be evaluated"):
        branch_report(make_input_df(spark, "ohlc_bars", []), runs, ["request_id"])


def test_rule_shared_across_runs_is_evaluated_once(spark, monkeypatch):
    evaluation_count = spark.sparkContext.accumulator(0)
    original_holds = rules.holds
    monkeypatch.setattr(
        signals, "holds", lambda *args: evaluation_count.add(1) or original_holds(*args)
    )
    shared_rules = [
        rule("close", "greater_than", 2.0),
        rule("Close", "crosses_above", 2.0, case_id=7),
    ]
    requests = [
        make_request(n, shared_rules[n % 2], rule("close", "less_than", float(n % 10)))
        for n in range(1000)
    ]
    runs = validate(make_input_df(spark, "backtest_requests", requests), RUN_DATE)
    report = signals.signal_report(
        make_input_df(spark, "ohlc_bars", make_bars_from_closes(CLOSES[:99])),
        runs,
        ["request_id"],
    )
    assert report.where("signal").count() == sum(
        2 < close < n % 10 for close in CLOSES[:99] for n in range(1000)
    )
    assert evaluation_count.value == 1 + 10


def test_rules_handle_extreme_thresholds(spark):
    thresholds = [
        -math.inf,
        -1e300,
        5e-324,
        5 - 1e-5,
        5 - 1e-7,
        math.inf,
        math.nan,
        None,
    ]
    requests = [
        make_request(i, rule("close", "greater_than", threshold))
        for i, threshold in enumerate(thresholds)
    ]
    runs = validate(make_input_df(spark, "backtest_requests", requests), RUN_DATE)
    report = signals.signal_report(
        make_input_df(spark, "ohlc_bars", make_bars_from_closes([5])),
        runs,
        ["request_id"],
    )
    assert values(report.where("signal"), "request_id") == [0, 1, 2, 3, 7]
