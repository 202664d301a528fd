"""End-to-end backtests for a table of accepted runs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from barspark.backtest import results
from barspark.backtest.positions import (
    LONG,
    SHORT,
    Limits,
    Strategy,
    follow_signal,
    build_ledger,
    build_series_ledger,
)
from barspark.backtest.rules import (
    bind_rules,
    has_invalid_rule,
    rules_or_default,
    unknown_operands_of,
)
from barspark.backtest.signals import build_run_days, build_signal_days, signal_kernel
from barspark.functions.bitmaps import ALL_ZEROS, all_of, any_of
from barspark.operators.lookup import with_join_hint
from barspark.operators.timeline import Timeline
from barspark.schemas import RANGE_COLUMNS, SERIES_KEY
from barspark.settings import DEFAULT_CAPITAL

RUN = ["run_key"]


@dataclass(frozen=True)
class BacktestResult:
    """Backtest outputs, each keyed by the runs' ID columns. ``equity_points`` is the equity curve packed into arrays."""

    summary: DataFrame
    trades: DataFrame
    equity: DataFrame
    equity_points: DataFrame


def trade(
    bars: DataFrame,
    runs: DataFrame,
    ids: Sequence[str],
    strategy: Strategy | None = None,
) -> Timeline:
    """Simulate each run's entry rules and return the ledger. Defaults to long with a 1% stop and a 2% target."""
    strategy = strategy or follow_signal()
    return build_ledger(
        build_signal_days(bars, runs, ids, also=strategy.limits.columns), strategy
    )


def trade_by_direction(
    bars: DataFrame, runs: DataFrame, ids: Sequence[str], limits: Limits | None = None
) -> Timeline:
    """Like ``trade``, but go short for runs where ``is_short`` is true."""
    strategy = replace(
        follow_signal(limits=limits), enter={LONG: "go_long", SHORT: "go_short"}
    )
    days = build_signal_days(bars, runs, ids, ["is_short"], strategy.limits.columns)
    days = days.add(
        go_long=f"IF(is_short, {ALL_ZEROS}, signal)",
        go_short=f"IF(is_short, signal, {ALL_ZEROS})",
    )
    return build_ledger(days, strategy)


def deduplicate_runs(
    runs: DataFrame, extra_key_columns: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Add ``run_key``, a hash of each run's parameters, and return both the full and the deduplicated runs."""
    # Adding zero normalizes -0.0 to 0.0, as ``distinct`` does.
    rule_struct = "struct(rule.left_indicator, rule.operator, rule.right_value + 0D, rule.right_indicator, rule.case_id)"
    key_fields = ", ".join(
        f"string({name})" for name in (*RANGE_COLUMNS, *extra_key_columns)
    )
    key_expr = f"unhex(sha2(to_json(struct({key_fields}, transform(entry_rules, rule -> {rule_struct}))), 224)) AS run_key"
    return runs.selectExpr("*", key_expr), runs.select(
        *RANGE_COLUMNS, "entry_rules", *extra_key_columns
    ).distinct().selectExpr("*", key_expr)


def trade_distinct_runs(
    bars: DataFrame, runs: DataFrame, strategy: Strategy | None = None
) -> tuple[DataFrame, Timeline]:
    """Like ``trade``, on deduplicated runs. Return all runs with their ``run_key``, and the ledger keyed by it."""
    runs, distinct_runs = deduplicate_runs(runs)
    return runs, trade(bars, distinct_runs, RUN, strategy)


def summarize(
    bars: DataFrame, runs: DataFrame, strategy: Strategy | None = None
) -> DataFrame:
    """Return the runs with their summary metrics. Cheaper than ``backtest`` because no equity curve is kept."""
    runs, ledger = trade_distinct_runs(bars, runs, strategy)
    return results.summary(runs, results.with_growth(ledger))


def summarize_every_series(
    bars: DataFrame,
    rules: str,
    start: date,
    end: date,
    strategy: Strategy | None = None,
    capital: float = DEFAULT_CAPITAL,
) -> DataFrame:
    """Return summary metrics per series over ``[start, end)``. ``rules`` is a SQL array of entry rules."""
    strategy = strategy or follow_signal()
    kernel, lookback = signal_kernel(bars, rules, strategy.limits.columns)
    start_filter = f"ts >= TIMESTAMP_NTZ '{start}'"
    end_filter = f"ts < TIMESTAMP_NTZ '{end}'"
    series = Timeline.of(
        bars.where(end_filter if lookback else f"{start_filter} AND {end_filter}")
    )
    runs = (
        bars.select(*SERIES_KEY)
        .distinct()
        .selectExpr("*", f"double({capital}) AS initial_capital")
    )
    return results.summary(
        runs, results.with_growth(build_series_ledger(series, kernel, strategy, start))
    )


def mark_to_market(
    bars: DataFrame,
    runs: DataFrame,
    ids: Sequence[str],
    strategy: Strategy | None = None,
) -> Timeline:
    """Like ``trade``, but return a detailed ledger that includes the growth of each run's ``initial_capital``."""
    capital_columns = ["initial_capital"]
    strategy = strategy or follow_signal()
    days = build_signal_days(bars, runs, ids, capital_columns, strategy.limits.columns)
    return results.with_growth(
        build_ledger(days, strategy, detailed=True, keep=capital_columns)
    )


def backtest(
    bars: DataFrame,
    runs: DataFrame,
    ids: Sequence[str],
    strategy: Strategy | None = None,
) -> BacktestResult:
    """Simulate each distinct run once, and return summaries, trades and equity curves for all runs."""
    runs, distinct_runs = deduplicate_runs(runs, ["initial_capital"])
    ledger = mark_to_market(bars, distinct_runs, RUN, strategy).checkpointed()
    id_lookup = with_join_hint(runs.select(*ids, *RUN))
    ledger_by_id = ledger.branch(lambda df: df.join(id_lookup, RUN), ids)
    trades = id_lookup.join(results.trades(ledger), RUN).drop(*RUN)
    return BacktestResult(
        results.summary(runs, ledger),
        trades,
        results.equity(ledger_by_id),
        results.equity_points(ledger_by_id),
    )


def trade_with_full_rules(
    bars: DataFrame, runs: DataFrame, ids: Sequence[str], limits: Limits | None = None
) -> Timeline:
    """Like ``trade``, but apply each run's ``logic`` and ``exit_rules`` and detect actual crossovers.

    Entry rules sharing a ``case_id`` form a group that is true when all its rules are; with ``or``
    logic, any one group triggers an entry. Runs whose exit rules cannot be evaluated are filtered out.
    """
    runs = runs.where(
        f"NOT {has_invalid_rule('exit_rules')} AND size({unknown_operands_of('exit_rules')}) = 0"
    )
    runs_with_defaults = runs.selectExpr(
        "*", f"{rules_or_default('entry_rules')} AS listed"
    )
    bound_runs = runs_with_defaults.selectExpr(
        *ids,
        *RANGE_COLUMNS,
        "transform(listed, rule -> IF(lower(logic) = 'or', rule.case_id, 0)) AS cases",
        f"{bind_rules('listed', crossings=True)} AS entry_rules",
        f"{bind_rules('exit_rules', crossings=True)} AS exit_rules",
    )
    strategy = replace(
        follow_signal(LONG, limits), leave={LONG: {"exit_rule": "told_to_leave"}}
    )
    case_bitmap = all_of(
        "filter(entry_rules, (held, place) -> cases[place] <=> case_id)"
    )
    days = build_run_days(
        bars,
        bound_runs,
        ids,
        ["entry_rules", "exit_rules"],
        ["close", *strategy.limits.columns],
    ).add(
        signal=any_of(f"transform(array_distinct(cases), case_id -> {case_bitmap})"),
        told_to_leave=any_of("exit_rules"),
    )
    return build_ledger(days, strategy)
