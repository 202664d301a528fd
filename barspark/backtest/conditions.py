"""Declarative condition trees with arbitrarily nested AND and OR groups.

A run's ``conditions`` lists the nodes of one tree, in any order. A node's ``path`` is its parent's
path followed by a dot and its own label, such as ``1.2.1``; the root path has no dot. Its ``kind`` is
``and`` or ``or`` for a group with any number of children, and ``rule`` for a leaf, which has the same
fields as a request's rule. An empty ``and`` is always true and an empty ``or`` is always false.

Like all rules, a leaf is evaluated once for all runs that share it. Groups are then reduced
bottom-up, 64 bars per bitwise operation, so deeper nesting adds no extra pass or shuffle.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from barspark.backtest.positions import Strategy, follow_signal, build_ledger
from barspark.backtest.rules import bind_rules, has_invalid_rule, unknown_operands_of
from barspark.backtest.signals import build_run_days
from barspark.functions.bitmaps import (
    all_of,
    any_of,
    count_set_bits,
    first_time,
    last_flagged_time,
)
from barspark.functions.columns import named_columns
from barspark.operators.timeline import Timeline
from barspark.schemas import RANGE_COLUMNS
from barspark.session import checkpoint

CONDITIONS_TYPE = (
    "ARRAY<STRUCT<path STRING, kind STRING, left_indicator STRING, operator STRING, right_value DOUBLE, "
    "right_indicator STRING>>"
)

_LEAVES = "filter(conditions, node -> node.kind = 'rule')"
_GROUPS = "filter(conditions, other -> other.kind != 'rule')"

# Topological order: leaves first, then groups by descending path length, so each group follows its children.
_NODES = f"concat({_LEAVES}, array_sort({_GROUPS}, (one, other) -> length(other.path) - length(one.path)))"


def tree_validation_error(extra_operands: Collection[str] = ()) -> str:
    """Why a run's ``conditions`` cannot be evaluated, or null. Use it to set such runs aside beforehand."""
    has_parent = f"array_contains({_GROUPS}.path, {_parent_of('node.path')})"
    return f"""CASE
        WHEN NOT size(filter(conditions, node -> NOT contains(node.path, '.'))) <=> 1 THEN 'not_one_root'
        WHEN size(array_compact(array_distinct(conditions.path))) < size(conditions) THEN 'bad_path'
        WHEN exists(conditions, node -> (node.kind IN ('and', 'or', 'rule')) IS NOT TRUE) THEN 'bad_kind'
        WHEN exists(conditions, node -> contains(node.path, '.') AND NOT {has_parent}) THEN 'orphan'
        WHEN {has_invalid_rule(_LEAVES)} THEN 'bad_rule'
        WHEN size({unknown_operands_of(_LEAVES, extra_operands)}) > 0 THEN 'unknown_operand' END"""


def evaluate_conditions_by_day(
    bars: DataFrame,
    runs: DataFrame,
    ids: Sequence[str],
    extra_columns: Sequence[str] = (),
    crossings: bool = False,
) -> Timeline:
    """Like ``build_run_days``, adding ``held`` (the node bitmaps in bottom-up order) and ``signal`` (the root bitmap).

    Raises ``ValueError`` on any ``tree_validation_error``. Crossings are level comparisons unless ``crossings`` is set.
    """
    if (
        invalid_run := runs.selectExpr(
            *ids, f"{tree_validation_error(bars.columns)} AS fault"
        )
        .dropna(subset=["fault"])
        .first()
    ):
        raise ValueError(f"a condition tree cannot be evaluated: {invalid_run}")
    child_indices = f"filter(sequence(0, size(nodes) - 1), place -> {_parent_of('nodes[place].path')} = node.path)"
    group_struct = (
        f"struct(node.kind = 'and' AS needs_all, {child_indices} AS children)"
    )
    compiled = runs.selectExpr("*", f"{_NODES} AS nodes").selectExpr(
        *ids,
        *RANGE_COLUMNS,
        f"{bind_rules(_LEAVES, crossings)} AS leaves",
        f"transform(filter(nodes, node -> node.kind != 'rule'), node -> {group_struct}) AS groups",
    )
    child_bitmaps = "transform(next.children, child -> done[child])"
    group_bitmap = (
        f"IF(next.needs_all, {all_of(child_bitmaps)}, {any_of(child_bitmaps)})"
    )
    days = build_run_days(bars, compiled, ids, ["leaves"], extra_columns)
    days = days.add(
        held=f"aggregate(groups, leaves, (done, next) -> array_append(done, {group_bitmap}))"
    )
    return days.add(signal="element_at(held, -1)")


def branch_report(
    bars: DataFrame, runs: DataFrame, ids: Sequence[str], crossings: bool = False
) -> DataFrame:
    """Return the count and first and last timestamps of matching bars per run and node, independent of sibling nodes."""
    aggregations = {
        "held_bars": f"sum({count_set_bits('bitmap')})",
        "first_ts": f"min({first_time('bitmap')})",
        "last_ts": f"max({last_flagged_time('bitmap')})",
    }
    runs = checkpoint(runs.select(*ids, *RANGE_COLUMNS, "conditions"))
    days = evaluate_conditions_by_day(bars, runs, ids, crossings=crossings).rows
    grouped_by_node = days.selectExpr(
        *ids, "times", "posexplode(held) AS (place, bitmap)"
    ).groupBy(*ids, "place")
    return (
        runs.selectExpr(*ids, f"posexplode({_NODES}) AS (place, node)")
        .join(
            grouped_by_node.agg(*named_columns(**aggregations)), [*ids, "place"], "left"
        )
        .selectExpr(
            *ids,
            "node.path",
            "node.kind",
            "coalesce(held_bars, 0) AS held_bars",
            "first_ts",
            "last_ts",
        )
    )


def trade_conditions(
    bars: DataFrame,
    runs: DataFrame,
    ids: Sequence[str],
    strategy: Strategy | None = None,
    crossings: bool = False,
) -> Timeline:
    """Like ``engine.trade``, with the root of each run's tree as its entry signal."""
    strategy = strategy or follow_signal()
    return build_ledger(
        evaluate_conditions_by_day(
            bars, runs, ids, ["close", *strategy.limits.columns], crossings
        ),
        strategy,
    )


def _parent_of(path: str) -> str:
    return f"IF(contains({path}, '.'), left({path}, length({path}) - locate('.', reverse({path}))), NULL)"
