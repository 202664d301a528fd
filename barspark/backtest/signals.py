"""Evaluates the runs' rules on the bars and joins the results to the runs.

There are far more (run, bar) pairs than bars, and runs share most of their rules. Rules are therefore
evaluated per series, before the join:

1. The distinct rules for a series form a *rule batch*. A series with very many runs has several batches.
2. A single pass over the series computes only the operands the batch references, and evaluates each
   rule once. It outputs one row per day, with one bit per rule and bar.
3. Only those rows are joined to the runs, which select and combine the bitmaps for their own rules.

Stored indicators are wide and compress poorly. Rules that compare only stored indicators are pushed down to
the scan tasks, and the pass over the series just sorts the resulting bits by time.
"""

from collections.abc import Collection, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.backtest.rules import (
    MAX_VERDICTS,
    bind_rules,
    has_invalid_rule,
    holds,
    evaluate_rule_from_bitmask,
    collect_bound_operands,
    rules_or_default,
    get_rule_sides,
    unknown_operands_of,
    rule_results_bitmask,
)
from barspark.functions.bitmaps import (
    all_of,
    bit_at,
    iter_unpacked_bitmaps,
    extract_bitmap,
    pack_bitmaps,
)
from barspark.functions.columns import named_columns
from barspark.indicators.composition import column
from barspark.indicators.graph import Operand
from barspark.indicators.operands import build_operand_graph, resolve
from barspark.operators.kernels import (
    ROWS,
    STATE_COL,
    Columns,
    Kernel,
    day_end_mask,
    double_outputs,
    to_array_types,
    make_daily_kernel,
    pack_without_shuffle,
    run_kernel_without_shuffle,
)
from barspark.operators.lookup import broadcast_if_small, with_join_hint
from barspark.operators.range_join import (
    RangeTable,
    compute_range_stats,
    limit_partitions,
)
from barspark.operators.timeline import Timeline
from barspark.schemas import PRICES, RANGE_COLUMNS, SERIES_KEY
from barspark.session import checkpoint, checkpoint_narrow

# Approximate maximum number of rules across a batch's runs. Bounds the task size and row size.
BOOK_RULES = 2048

# Rule batches are broadcast to the tasks that scan stored indicators only if their total serialized size fits this limit.
MAX_BROADCAST_BOOK_BYTES = 64 * 2**20

_RULE_BATCH_KEY = [*SERIES_KEY, "_book"]
_RULE_BITMASK_COLUMN = "_verdicts"
_BOUND_ENTRY_RULES = f"{bind_rules(rules_or_default('entry_rules'))} AS entry_rules"


def build_run_days(
    bars: DataFrame,
    runs: DataFrame,
    ids: Sequence[str],
    rules: Sequence[str] = (),
    also: Sequence[str] = ("close",),
    defined: Mapping[str, Operand] | None = None,
) -> Timeline:
    """Return one row per run and day in its range, with the run's columns, the bar ``times`` and the operands in ``also``.

    ``rules`` names the array columns of bound rules. In the result, each rule is replaced by its bitmap.
    Operands that exist as columns of ``bars``, as in the indicator files, are read directly. Others are computed
    from the start of the series rather than the range, so that all runs see the same values. Operands
    supplied in ``defined`` do not need to be registered.
    """
    runs = checkpoint(runs)
    all_rules_expr = f"concat({', '.join(rules) or 'CAST(NULL AS ARRAY<STRING>)'})"
    explode_expr = f"explode_outer({all_rules_expr}) AS _rule"
    left, right = get_rule_sides("_rule")
    stats = compute_range_stats(
        runs.selectExpr(*RANGE_COLUMNS, explode_expr),
        operands=f"concat(collect_set({left}), collect_set({right}))",
        crossings="any(contains(_rule, ' crosses_')) IS TRUE",
    )
    pushed_rules, operands = _plan_rule_pushdown(
        runs.selectExpr(explode_expr), stats.operands, bars.columns
    )
    if pushed_rules:
        bars = bars.selectExpr(
            "*", f"{rule_results_bitmask(pushed_rules)} AS {_RULE_BITMASK_COLUMN}"
        )
    kernel, lookback = _rule_kernel(bars, operands, also, defined or {}, pushed_rules)
    lookback += stats.crossings

    batched_runs = _assign_rule_batches(
        limit_partitions(runs, stats.ranges), ids, all_rules_expr, stats.ranges
    )
    rule_batches = batched_runs.selectExpr(*_RULE_BATCH_KEY, explode_expr).groupBy(
        *_RULE_BATCH_KEY
    )
    rule_batches = rule_batches.agg(
        *named_columns(_rules="sort_array(collect_set(_rule))")
    )
    initial_states = rule_batches.selectExpr(
        *_RULE_BATCH_KEY, f"to_json(struct(_rules AS rules)) AS {STATE_COL}"
    )

    def get_requested_bars(keys: Sequence[str]) -> Timeline:
        requested_ranges = RangeTable(batched_runs, ids, keys, stats)
        required_bars = requested_ranges.rows_for(bars, with_history=lookback > 0)
        return Timeline.of(
            (
                required_bars
                if lookback
                else requested_ranges.in_asked_days(required_bars)
            ),
            keys,
            lookback=lookback,
        )

    all_pushed_down = set(operands) == {_RULE_BITMASK_COLUMN}
    source_columns = (
        {}
        if all_pushed_down or lookback
        else _get_stored_operand_columns(
            stats.operands, also, defined or {}, bars.columns
        )
    )
    if source_columns:
        initial_states = checkpoint_narrow(initial_states)
    if source_columns and _state_size_bytes(initial_states) <= MAX_BROADCAST_BOOK_BYTES:
        series = _evaluate_rules_before_shuffle(
            get_requested_bars(SERIES_KEY), initial_states, source_columns, also
        )
    else:
        series = (
            get_requested_bars(_RULE_BATCH_KEY)
            .apply(kernel, start=initial_states)
            .trimmed()
        )

    index_exprs = [
        f"transform({name}, rule -> int(array_position(_rules, rule)) - 1) AS {name}"
        for name in rules
    ]
    joined_runs = batched_runs.join(
        broadcast_if_small(rule_batches, stats.ranges), _RULE_BATCH_KEY, "left"
    )
    ranges = RangeTable(
        joined_runs.selectExpr(
            f"* EXCEPT ({', '.join(['_rules', *rules])})", *index_exprs
        ),
        ids,
        _RULE_BATCH_KEY,
        stats,
    )

    def join_runs(days: DataFrame) -> DataFrame:
        run_days = ranges.join_days(
            days.selectExpr("*", "size(times) AS day_bars"), uncut=["bitmaps"]
        )
        bitmap = extract_bitmap("bitmaps", "place", "day_bars", "skipped")
        drop_columns = ", ".join(["_book", "bitmaps", "day_bars", "skipped", *rules])
        bitmap_exprs = [
            f"transform({name}, place -> {bitmap}) AS {name}" for name in rules
        ]
        return run_days.selectExpr(f"* EXCEPT ({drop_columns})", *bitmap_exprs)

    return series.branch(join_runs, ids)


def build_signal_days(
    bars: DataFrame,
    runs: DataFrame,
    ids: Sequence[str],
    keep: Sequence[str] = (),
    also: Sequence[str] = (),
) -> Timeline:
    """Like ``build_run_days``, with the close and a ``signal`` bitmap of the bars where all entry rules are true."""
    bound_runs = runs.selectExpr(*ids, *RANGE_COLUMNS, *keep, _BOUND_ENTRY_RULES)
    return build_run_days(bars, bound_runs, ids, ["entry_rules"], ["close", *also]).add(
        signal=all_of("entry_rules")
    )


def signal_kernel(
    bars: DataFrame, rules: str, also: Sequence[str] = ()
) -> tuple[Kernel, float]:
    """Return a kernel that sets ``signal`` where all ``rules`` are true, along with its lookback.

    The kernel also outputs the close and the operands in ``also``. Rule batches are unnecessary when all series
    share one rule list.
    """
    invalid_expr = (
        f"{has_invalid_rule(rules)} OR size({unknown_operands_of(rules)}) > 0"
    )
    bound_rules, is_invalid = bars.sparkSession.sql(
        f"SELECT {bind_rules(rules_or_default(rules))}, {invalid_expr} FROM VALUES (0)"
    ).first()
    if is_invalid:
        raise ValueError("every rule needs known operands and a proper operator")
    names = sorted({*collect_bound_operands(bound_rules), "close", *also})
    graph = build_operand_graph(
        {
            name: column(name) if name in bars.columns else resolve(name)
            for name in names
        }
    )

    def step(inputs: Columns, state: dict) -> Columns:
        values = {
            name: np.ma.getdata(series)
            for name, series in graph.compute(inputs, state).items()
        }
        return {
            **values,
            "signal": np.all(
                [holds(rule, values, state) for rule in bound_rules], axis=0
            ),
        }

    return (
        Kernel(
            step,
            sorted(graph.columns),
            {**double_outputs("close", *also), "signal": "int"},
        ),
        graph.lookback,
    )


def signal_report(bars: DataFrame, runs: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Return, per run and bar, how many rules are true, whether all are, and whether that signal just turned on."""
    days = build_run_days(
        bars,
        runs.selectExpr(*ids, *RANGE_COLUMNS, _BOUND_ENTRY_RULES),
        ids,
        ["entry_rules"],
        also=[],
    )
    true_rule_count = f"aggregate(entry_rules, 0, (so_far, bitmap) -> so_far + {bit_at('bitmap', 'bar_no')})"
    days = days.add(
        held=f"transform(times, (time, bar_no) -> {true_rule_count})",
        rules="size(entry_rules)",
    )
    days = days.only("times", "held", "rules").running(
        before=True, held_overnight=("last", "element_at(held, -1)")
    )
    return days.rows.selectExpr(
        "*", "posexplode(held) AS (bar_no, rules_held)"
    ).selectExpr(
        *ids,
        "times[bar_no] AS ts",
        "rules_held",
        "rules_held = rules AS signal",
        "rules_held = rules AND coalesce(get(held, bar_no - 1), held_overnight, rules) < rules AS rising",
    )


def _assign_rule_batches(
    runs: DataFrame, ids: Sequence[str], listed: str, total_rules: int
) -> DataFrame:
    """Hash each run into a rule batch. The batch count per series depends on the number of rules in ``listed``."""
    if total_rules <= BOOK_RULES:
        return runs.selectExpr("*", "0L AS _book")
    batch_counts = runs.groupBy(*SERIES_KEY).agg(
        *named_columns(_books=f"greatest(ceil(sum(size({listed})) / {BOOK_RULES}), 1)")
    )
    batch_id_expr = f"pmod(hash({', '.join(ids)}), _books) AS _book"
    return runs.join(with_join_hint(batch_counts, total_rules), SERIES_KEY).selectExpr(
        "* EXCEPT (_books)", batch_id_expr
    )


def _plan_rule_pushdown(
    rules: DataFrame, operands: Collection[str], columns: Collection[str]
) -> tuple[list[str], Collection[str]]:
    """Return the rules to evaluate before the shuffle, and the operands the pass over the series still needs.

    When a small set of rules references several stored indicators, one result bitmask is shuffled instead of those columns.
    """
    if len(set(operands).intersection(columns).difference(PRICES)) < 2:
        return [], operands
    distinct_rules = sorted(
        rule for (rule,) in rules.dropna().distinct().head(MAX_VERDICTS + 1)
    )
    pushed_rules = [
        rule
        for rule in distinct_rules
        if collect_bound_operands([rule]).issubset(columns)
    ]
    if len(distinct_rules) > MAX_VERDICTS or not pushed_rules:
        return [], operands
    return pushed_rules, {
        _RULE_BITMASK_COLUMN,
        *collect_bound_operands(
            set(distinct_rules).difference(pushed_rules)
        ).intersection(operands),
    }


def _get_stored_operand_columns(
    operands: Collection[str],
    also: Sequence[str],
    defined: Mapping[str, Operand],
    columns: Collection[str],
) -> dict[str, str]:
    """Map each operand to its source column. Empty unless all are stored and at least two indicators are used only by rules."""
    names = sorted({*operands, *also})
    aliases = {
        name: (defined.get(name) or resolve(name)).family
        for name in names
        if name not in columns
    }
    if (
        not set(aliases.values()).issubset(PRICES)
        or len(set(operands).difference(PRICES, also, aliases)) < 2
    ):
        return {}
    return {name: aliases.get(name, name) for name in names}


def _state_size_bytes(states: DataFrame) -> int:
    return states.selectExpr(f"coalesce(sum(octet_length({STATE_COL})), 0)").first()[0]


def _evaluate_rules_before_shuffle(
    series: Timeline,
    initial_states: DataFrame,
    source_columns: Mapping[str, str],
    also: Sequence[str],
) -> Timeline:
    """Return daily rows per rule batch like ``_rule_kernel``, shuffling only timestamps, bitmaps and the operands in ``also``.

    The bars need no particular ordering or partitioning: each task evaluates whichever chunks of a series it reads.
    """

    def evaluate_chunk(chunk: Columns, state: dict) -> Columns:
        rules = state["rules"]
        offsets = np.array([0, len(chunk["times"])])
        return {
            _RULE_BITMASK_COLUMN: pack_bitmaps(
                (holds(rule, chunk, state) for rule in rules), len(rules), offsets
            )
        }

    def pack_and_evaluate(bars: DataFrame) -> DataFrame:
        operand_exprs = [
            f"double(`{source}`) AS `{name}`" for name, source in source_columns.items()
        ]
        inputs = ["times", *source_columns]
        chunks = pack_without_shuffle(
            bars.selectExpr(*series.group, "ts AS times", *operand_exprs),
            series.group,
            inputs,
        )
        kernel = Kernel(
            evaluate_chunk, inputs, to_array_types({_RULE_BITMASK_COLUMN: "bigint"})
        )
        passthrough_columns = [*series.group, "_book", "times", *dict.fromkeys(also)]
        evaluated = run_kernel_without_shuffle(
            chunks.join(F.broadcast(initial_states), SERIES_KEY),
            kernel,
            passthrough_columns,
        )
        return evaluated.selectExpr(
            "*", "times[0] AS ts", "array(size(times)) AS _lengths"
        )

    def regroup_by_day(chunks: Columns, state: dict) -> Columns:
        lengths = chunks["_lengths"]
        words = chunks[_RULE_BITMASK_COLUMN]
        num_rules = len(words) // ((lengths + 63) // 64).sum()
        order = np.argsort(chunks["times"], kind="stable")
        bars = {name: chunks[name][order] for name in ("times", *also)}
        day_ends = np.flatnonzero(day_end_mask(bars["times"]))
        flags = iter_unpacked_bitmaps(
            words, num_rules, np.concatenate([[0], np.cumsum(lengths)]), order
        )
        bitmaps = pack_bitmaps(flags, num_rules, np.concatenate([[0], day_ends + 1]))
        return {
            **bars,
            "bitmaps": bitmaps,
            "ts": bars["times"][day_ends],
            ROWS: day_ends,
        }

    ragged = ["_lengths", _RULE_BITMASK_COLUMN]
    outputs = {
        "ts": "timestamp_ntz",
        **to_array_types(
            {"times": "timestamp_ntz", **double_outputs(*also), "bitmaps": "bigint"}
        ),
    }
    regroup_kernel = Kernel(
        regroup_by_day, ["times", *also, *ragged], outputs, ragged=ragged
    )
    return series.branch(pack_and_evaluate, _RULE_BATCH_KEY).apply(regroup_kernel)


def _rule_kernel(
    bars: DataFrame,
    operands: Collection[str],
    also: Sequence[str],
    defined: Mapping[str, Operand],
    pushed_rules: Sequence[str],
) -> tuple[Kernel, float]:
    """Return a kernel that evaluates the ``rules`` in a series' state, along with its lookback."""
    stored_operands = {*operands, *also} & set(bars.columns)
    graph = build_operand_graph(
        {
            name: defined.get(name) or resolve(name)
            for name in sorted({*operands, *also} - stored_operands)
        }
    )

    def evaluate_rule(rule: str, values: Columns, state: dict) -> np.ndarray:
        if rule in pushed_rules:
            return evaluate_rule_from_bitmask(
                rule, pushed_rules.index(rule), values[_RULE_BITMASK_COLUMN], state
            )
        return holds(rule, values, state)

    def step(inputs: Columns, state: dict) -> Columns:
        rules = state.get("rules", ())
        computed = graph.compute(
            inputs, state, wanted={*collect_bound_operands(rules), *also}
        )
        values = {
            name: np.ma.getdata(series)
            for name, series in {**inputs, **computed}.items()
        }
        day_offsets = np.concatenate(
            [[0], np.flatnonzero(day_end_mask(inputs["ts"])) + 1]
        )
        bitmaps = pack_bitmaps(
            (evaluate_rule(rule, values, state) for rule in rules),
            len(rules),
            day_offsets,
        )
        return {**{name: values[name] for name in also}, "bitmaps": bitmaps}

    kernel = Kernel(
        step,
        sorted((stored_operands | graph.columns) - {"ts"}),
        {**double_outputs(*also), "bitmaps": "bigint"},
    )
    return make_daily_kernel(kernel, resumable=True), graph.lookback
