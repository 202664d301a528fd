"""Runs the catalog's rule templates over the stored bars."""

import math
import re
from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import NumericType

from barspark.backtest import results
from barspark.backtest.engine import trade
from barspark.backtest.positions import (
    LONG,
    SHORT,
    Limits,
    Strategy,
    build_ledger,
    percent_limits,
)
from barspark.backtest.rules import bind_rule, is_known_operand, is_operator
from barspark.backtest.signals import build_run_days
from barspark.catalog.entries import TEMPLATE_KEY
from barspark.functions.bitmaps import (
    ALL_ZEROS,
    all_of,
    any_of,
    bitmap_and,
    count_set_bits,
    last_flagged_time,
)
from barspark.functions.clock import in_time_range
from barspark.functions.columns import named_columns
from barspark.indicators.graph import Operand
from barspark.indicators.operands import OPERAND_NAME_PATTERN, validate_operand
from barspark.operators.lookup import with_join_hint
from barspark.operators.timeline import Timeline
from barspark.plans.operand_store import precomputed_operands
from barspark.schemas import BAR_KEY, RULES_TYPE, SERIES_KEY
from barspark.session import checkpoint, with_unique_id
from barspark.sources.warehouse import Warehouse

# Each task receives a copy of one page of templates at a time; a larger catalog requires more passes.
PAGE_ROWS = 1000

# Approximate size of a group (the ``crew`` column). Its rule sets run on a series in one task to share the shuffled bars.
RULE_SETS_PER_GROUP = 8

_BOUND_RULE = bind_rule(
    "left_operand", "operator", "right_operand", "right_value", crossings=True
)
_PURPOSES = [
    "entry_long",
    "entry_short",
    "exit_long",
    "exit_short",
    "stop_loss",
    "take_profit",
    "filter",
]
_RULE_LISTS = {
    f"{purpose}_rules": f"collect_list({_BOUND_RULE}) FILTER (WHERE purpose = '{purpose}')"
    for purpose in _PURPOSES
}


def _is_computable(extra_operands: Collection[str] = ()) -> str:
    left_known, right_known = (
        is_known_operand(column, extra_operands)
        for column in ("left_operand", "right_operand")
    )
    return f"({is_operator('operator')} AND {left_known} AND (right_operand IS NULL OR {right_known}))"


def filter_computable_templates(rules: DataFrame) -> DataFrame:
    """Return the templates whose operator and operands are all supported."""
    return rules.where(_is_computable())


def _paginate(df: DataFrame) -> list[Column]:
    """Hash-partition catalog rows into pages of about ``PAGE_ROWS`` or fewer, each an array-valued scalar subquery."""
    num_pages = max(1, math.ceil(df.count() / PAGE_ROWS))
    return [
        df.where(f"pmod(xxhash64(*), {num_pages}) = {page}")
        .selectExpr("collect_list(struct(*))")
        .scalar()
        for page in range(num_pages)
    ]


def _cross_join_pages(rows: DataFrame, pages: list[Column]) -> DataFrame:
    """Cross join ``rows`` with the records in each page and union the results."""
    page_dfs = [
        rows.withColumn("_page", page).selectExpr("* EXCEPT (_page)", "inline(_page)")
        for page in pages
    ]
    return reduce(DataFrame.unionByName, page_dfs)


def _get_series_ranges(bars: DataFrame) -> DataFrame:
    """Return the half-open time range covering all bars of each series."""
    return bars.groupBy(*SERIES_KEY).agg(
        *named_columns(range_start="min(ts)", range_end="max(ts) + INTERVAL 1 SECOND")
    )


def scan(bars: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the match count, last match time and whether the latest bar matches, per computable template and series."""
    pages = _paginate(
        checkpoint(
            filter_computable_templates(rules).selectExpr(
                *TEMPLATE_KEY, f"array({_BOUND_RULE}) AS held"
            )
        )
    )
    group_key = [*TEMPLATE_KEY, *SERIES_KEY]
    run_days = build_run_days(
        bars,
        _cross_join_pages(_get_series_ranges(bars), pages),
        group_key,
        ["held"],
        also=[],
    )
    return (
        run_days.rows.groupBy(*group_key)
        .agg(
            *named_columns(
                hits=f"sum({count_set_bits('held[0]')})",
                last_hit_ts=f"max({last_flagged_time('held[0]')})",
                latest="max(ts)",
            )
        )
        .selectExpr("* EXCEPT (latest)", "last_hit_ts <=> latest AS holds_now")
    )


def compare_long_entries(
    bars: DataFrame,
    rules: DataFrame,
    instruments: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Backtest each computable long-entry template independently on every instrument with bars in the range.

    ``bars`` must contain one series per symbol. Results are aggregated by template and market segment.
    """
    rules_expr = f"CAST(array(struct(left_operand, operator, right_value, right_operand, 1)) AS {RULES_TYPE})"
    long_entries = (
        filter_computable_templates(rules)
        .where("purpose = 'entry_long'")
        .select("slug", "rule_name", *named_columns(entry_rules=rules_expr))
    )
    series_ranges = _get_series_ranges(bars.where(in_time_range(start, end))).join(
        instruments.select("symbol", "segment"), "symbol"
    )
    runs = with_unique_id(
        _cross_join_pages(series_ranges, _paginate(checkpoint(long_entries))), "run_no"
    )

    run_metrics = results.totals(
        results.with_growth(trade(bars, runs, ["run_no"]))
    ).join(runs, "run_no")
    performance_exprs = {
        "mean_return_pct": "avg(equity_return_pct)",
        "worst_drawdown_pct": "max(max_drawdown_pct)",
    }
    group_key = ["slug", "rule_name", "segment"]
    return (
        run_metrics.groupBy(*group_key)
        .agg(
            *named_columns(
                symbols="count(*)",
                total_trades="sum(total_trades)",
                wins="sum(wins)",
                **performance_exprs,
            )
        )
        .selectExpr(
            *group_key,
            "symbols",
            "total_trades",
            f"{results.WIN_RATE} AS win_rate",
            *performance_exprs,
        )
    )


def backtest_strategies(
    bars: DataFrame,
    indicators: DataFrame,
    rules: DataFrame,
    stop_pct: float = 1.0,
    target_pct: float = 2.0,
) -> DataFrame:
    """Backtest each indicator's full template set as one strategy over the history of every series.

    A partial set would be a different strategy, so an indicator is only ``traded`` if all its templates
    are computable. A skipped indicator gets one row with null series and metric columns, and the reason
    in ``status``: ``unusable_templates``, ``no_entry`` or ``no_bars``.

    When flat, a strategy goes long if a long entry matches and no short entry does, and vice versa,
    provided that all its filters pass. It exits on the first of: a default limit, a ``stop_loss`` rule,
    a ``take_profit`` rule, an exit rule for its side. The default stop and target apply only to sets
    without the corresponding rule, and their exits are counted separately. Stop and target rules are
    directional, so they apply to the long side if the set has one. Crossing operators are evaluated as
    true crossovers.
    """
    skip_reason_expr = """CASE WHEN unusable_templates > 0 THEN 'unusable_templates'
                     WHEN size(entry_long_rules) + size(entry_short_rules) = 0 THEN 'no_entry' END"""
    rule_sets = checkpoint(
        indicators.select("slug")
        .join(rules.selectExpr("*", f"{_is_computable()} AS usable"), "slug", "left")
        .groupBy("slug")
        .agg(
            *named_columns(
                templates="count(purpose)",
                unusable_templates="count_if(NOT usable)",
                **_RULE_LISTS,
            )
        )
        .selectExpr("*", f"{skip_reason_expr} AS fault")
    )
    valid_rule_sets = rule_sets.where("fault IS NULL").select("slug", *_RULE_LISTS)
    run_metrics = _compute_run_metrics(
        *_trade_rule_sets(bars, valid_rule_sets, percent_limits(stop_pct, target_pct))
    )
    rule_set_metadata = with_join_hint(
        rule_sets.drop(*_RULE_LISTS), at_most=rule_sets.count()
    )
    traded = run_metrics.join(rule_set_metadata, "slug").selectExpr(
        "*", "'traded' AS status"
    )
    skipped = rule_sets if bars.isEmpty() else rule_sets.where("fault IS NOT NULL")
    skipped = skipped.drop(*_RULE_LISTS).selectExpr(
        "*", "coalesce(fault, 'no_bars') AS status"
    )
    return traded.unionByName(skipped, allowMissingColumns=True).select(
        "slug", "status", "templates", "unusable_templates", *run_metrics.columns[1:]
    )


def strategy_trades(
    warehouse: Warehouse,
    templates: DataFrame,
    stop_pct: float = 1.0,
    target_pct: float = 2.0,
) -> DataFrame:
    """Backtest template sets on the indicator files, as in ``backtest_strategies``, and return the closed trades.

    ``templates`` has the columns of the rule-template table, and each ``slug`` is one ``strategy``.
    Templates may reference any operand that was registered with the warehouse and then precomputed;
    nothing is recomputed. Raises ``ValueError`` for any other operand, or an unknown operator or purpose.
    """
    rule_sets = _build_validated_rule_sets(templates, precomputed_operands(warehouse))
    runs_and_ledger = _trade_rule_sets(
        warehouse.indicator_files.read(),
        rule_sets,
        percent_limits(stop_pct, target_pct),
    )
    return _list_closed_trades(*runs_and_ledger).drop("pnl_pct")


def strategy_trades_from_bars(
    bars: DataFrame,
    templates: DataFrame,
    operands: Mapping[str, Operand] | None = None,
    stop_pct: float = 1.0,
    target_pct: float = 2.0,
) -> DataFrame:
    """Return closed trades as in ``strategy_trades``, plus ``pnl_pct``, for any series with a ``close`` column.

    Besides the registered operands, templates may reference the numeric columns of ``bars`` and the
    given ``operands``, which may depend on those columns. Only referenced operands are computed, in the
    same pass that evaluates the rules. A rule does not match on null input. Also raises ``ValueError``
    if an operand's name collides with a column, or if it depends on a column missing from ``bars``.
    """
    operands = operands or {}
    numeric_columns = [
        field.name for field in bars.schema if isinstance(field.dataType, NumericType)
    ]
    for name, operand in operands.items():
        if name in bars.columns:
            raise ValueError(f"{name!r} is both an operand and a column of the bars")
        validate_operand(name, operand, numeric_columns)
    operand_columns = [
        name for name in numeric_columns if re.fullmatch(OPERAND_NAME_PATTERN, name)
    ]
    rule_sets = _build_validated_rule_sets(templates, [*operand_columns, *operands])
    series = bars.select(
        *BAR_KEY, *(bars[name].cast("double") for name in operand_columns)
    )
    return _list_closed_trades(
        *_trade_rule_sets(
            series, rule_sets, percent_limits(stop_pct, target_pct), operands
        )
    )


def _build_validated_rule_sets(
    templates: DataFrame, extra_operands: Collection[str]
) -> DataFrame:
    is_valid = f"{_is_computable(extra_operands)} AND purpose IN {tuple(_PURPOSES)}"
    if invalid_template := templates.where(f"({is_valid}) IS NOT TRUE").first():
        raise ValueError(
            f"a template needs a purpose, an operator and registered, available operands: {invalid_template}"
        )
    return checkpoint(templates.groupBy("slug").agg(*named_columns(**_RULE_LISTS)))


def _list_closed_trades(runs: DataFrame, traded: Timeline) -> DataFrame:
    return (
        results.trades(traded, ["side", "exit_reason"])
        .join(runs.select("run_no", "slug", *SERIES_KEY), "run_no")
        .selectExpr(
            "slug AS strategy",
            *SERIES_KEY,
            "trade_no",
            f"IF(side = {LONG}, 'long', 'short') AS side",
            *results.TRADE_COLUMNS,
            "exit_reason",
        )
    )


def _trade_rule_sets(
    bars: DataFrame,
    rule_sets: DataFrame,
    default_limits: Limits,
    operands: Mapping[str, Operand] | None = None,
) -> tuple[DataFrame, Timeline]:
    """Backtest each rule set on each series, and return the runs and their ledger, keyed by ``run_no``."""
    num_groups = max(1, math.ceil(rule_sets.count() / RULE_SETS_PER_GROUP))
    group_id_expr = (
        f"xxhash64({', '.join(SERIES_KEY)}, pmod(xxhash64(slug), {num_groups})) AS crew"
    )
    runs = with_unique_id(
        _cross_join_pages(_get_series_ranges(bars), _paginate(rule_sets)).selectExpr(
            "*", group_id_expr
        ),
        "run_no",
    )
    run_days = build_run_days(
        bars, runs, ["run_no", "crew"], list(_RULE_LISTS), defined=operands
    ).add(
        allowed=all_of("filter_rules"),
        **{
            purpose: any_of(f"{purpose}_rules")
            for purpose in _PURPOSES
            if purpose != "filter"
        },
    )
    limit_purposes = ["stop_loss", "take_profit"]
    no_limit_expr = "array_repeat(double('infinity'), size(times))"
    run_days = run_days.add(
        go_long=bitmap_and("entry_long", "allowed"),
        go_short=bitmap_and("entry_short", "allowed"),
        **{
            f"short_{purpose}": f"IF(size(entry_long_rules) = 0, {purpose}, {ALL_ZEROS})"
            for purpose in limit_purposes
        },
        **{
            f"{purpose}_unit": f"IF(size({purpose}_rules) = 0, close, {no_limit_expr})"
            for purpose in limit_purposes
        },
    )
    exit_signals = {
        LONG: {
            **{purpose: purpose for purpose in limit_purposes},
            "exit_rule": "exit_long",
        },
        SHORT: {
            **{purpose: f"short_{purpose}" for purpose in limit_purposes},
            "exit_rule": "exit_short",
        },
    }
    limits = replace(
        default_limits, unit="stop_loss_unit", target_unit="take_profit_unit"
    )
    return runs, build_ledger(
        run_days.together("crew"),
        Strategy({LONG: "go_long", SHORT: "go_short"}, limits, exit_signals),
    )


def _compute_run_metrics(runs: DataFrame, traded: Timeline) -> DataFrame:
    count_exprs = {
        "long_trades": f"count_if({results.CLOSED} AND side = {LONG})",
        "short_trades": f"count_if({results.CLOSED} AND side = {SHORT})",
        "stop_exits": "count_if(exit_reason = 'stop_loss')",
        "target_exits": "count_if(exit_reason = 'take_profit')",
        "rule_exits": "count_if(exit_reason = 'exit_rule')",
        "default_stop_exits": "count_if(exit_reason = 'stop')",
        "default_target_exits": "count_if(exit_reason = 'target')",
    }
    return (
        results.totals(results.with_growth(traded), **count_exprs)
        .join(runs, "run_no")
        .selectExpr(
            "slug",
            *SERIES_KEY,
            "bars",
            "total_trades",
            *count_exprs,
            f"{results.WIN_RATE} AS win_rate",
            "total_pnl",
            "max_drawdown_pct",
            "equity_return_pct",
        )
    )
