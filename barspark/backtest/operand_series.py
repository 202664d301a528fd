"""Resolve the indicator series referenced by each request, using only the bars in that request's range."""

from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from barspark.backtest import results
from barspark.backtest.engine import RUN, deduplicate_runs
from barspark.backtest.positions import follow_signal, position_kernel
from barspark.backtest.rules import (
    bind_rules,
    holds,
    collect_bound_operands,
    operands_of,
    rules_or_default,
)
from barspark.functions.clock import date_of
from barspark.functions.columns import named_columns
from barspark.indicators.graph import Operand
from barspark.indicators.operands import (
    CUSTOM_PERIOD_PATTERN,
    PERIOD_PARAMETERS,
    build_operand_graph,
    resolve,
    evaluate_operands,
)
from barspark.indicators.standard import HIGH_LOW_CLOSE
from barspark.operators.kernels import (
    ROWS,
    STATE_COL,
    Columns,
    Kernel,
    concatenate,
    double_outputs,
    make_daily_kernel,
)
from barspark.operators.range_join import RangeTable, pack_days
from barspark.operators.timeline import Timeline
from barspark.schemas import (
    INDICATOR_KEY,
    PRICES,
    RANGE_COLUMNS,
    SERIES_KEY,
    STANDARD_INDICATORS,
)
from barspark.session import checkpoint

_REQUEST_KEY = ["request_id"]
_INSTRUMENT_KEY = ["symbol", "timeframe"]
_STORED_FIELDS = {
    f"stored_{field}": f"stored.{field}" for field in ("slot", "ts", "value")
}


def _operands_step(bars: Columns, state: dict) -> Columns:
    """Emit one row per bar and requested operand."""
    names = bars["names"][0].split(",")
    num_bars = len(bars["close"])
    return {
        ROWS: np.tile(np.arange(num_bars), len(names)),
        "operand": np.repeat(np.array(names, dtype=object), num_bars),
        "indicator_value": concatenate(
            evaluate_operands([resolve(name) for name in names], bars, state)
        ),
    }


def _compute_request_operands(series: Timeline, requests: DataFrame) -> Timeline:
    """Compute each request's ``operands``, shuffling its bars once regardless of the number of operands."""
    ranges = requests.where("size(operands) > 0").selectExpr(
        *_REQUEST_KEY, *RANGE_COLUMNS, "array_join(operands, ',') AS names"
    )
    kernel = Kernel(
        _operands_step,
        ["names", *HIGH_LOW_CLOSE],
        {"operand": "string", "indicator_value": "double"},
    )
    return series.branch(RangeTable(ranges, _REQUEST_KEY).join, _REQUEST_KEY).fold(
        kernel
    )


def _join_stored_indicators(
    series: Timeline, stored: DataFrame, requests: DataFrame
) -> DataFrame:
    """Join the requests to their bars and the twelve ``stored`` indicator columns.

    Values are forward-filled once per series along with their source timestamp, so each request
    only has to ignore values from before its range.
    """
    ranges = RangeTable(requests, _REQUEST_KEY)

    def join_stored(bars: DataFrame) -> DataFrame:
        return ranges.rows_for(bars, with_history=False).join(
            stored, INDICATOR_KEY, "left"
        )

    forward_fills = {
        name: ("last", f"IF({name} IS NULL, NULL, struct(ts, {name} AS value))")
        for name in STANDARD_INDICATORS
    }
    timeline = series.branch(join_stored, series.keys).only(*PRICES, *forward_fills)
    in_range_exprs = [
        f"IF({name}.ts >= range_start, {name}.value, 0D) AS {name}"
        for name in forward_fills
    ]
    joined = ranges.join(timeline.running(**forward_fills).rows)
    return joined.selectExpr(*requests.columns, "ts", *PRICES, *in_range_exprs)


def _with_coverage(
    stored: DataFrame, requests: DataFrame, ids: Sequence[str]
) -> DataFrame:
    """Add ``covered``, which is true if ``stored`` has a row in the request's range and otherwise null."""
    requests = checkpoint(requests)
    matches = RangeTable(
        requests.where("series = 'spot'"), ids, _INSTRUMENT_KEY
    ).join_days(pack_days(stored, _INSTRUMENT_KEY))
    return checkpoint(
        requests.join(
            matches.selectExpr(*ids, "true AS covered").distinct(), list(ids), "left"
        )
    )


def _split_by_coverage(
    stored: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the requests into those with and without a ``stored`` row in their range."""
    flagged_requests = _with_coverage(stored, requests, _REQUEST_KEY)
    return flagged_requests.where("covered"), flagged_requests.where("covered IS NULL")


def on_demand_indicators(bars: DataFrame, validated: DataFrame) -> DataFrame:
    """Compute the custom-period operands, such as ``rsi_21``, that validation reported as unknown.

    ``param_id`` is a stable hash of the parameters that can be used as a cache key.
    """
    custom_operands = (
        rf"filter(unknown_operands, name -> name RLIKE r'\A{CUSTOM_PERIOD_PATTERN}\z')"
    )
    requests = checkpoint(
        validated.select(
            *_REQUEST_KEY, *RANGE_COLUMNS, *named_columns(operands=custom_operands)
        )
    )
    param_name = f"map{tuple(chain(*PERIOD_PARAMETERS.items()))}[left(operand, 3)]"
    params_json = f"""concat('{{"', {param_name}, '": ', substring(operand, 5), '}}')"""
    return _compute_request_operands(Timeline.of(bars), requests).rows.selectExpr(
        *_REQUEST_KEY,
        "operand",
        "ts",
        f"left(md5({params_json}), 12) AS param_id",
        "indicator_value",
    )


def resolve_indicators(
    bars: DataFrame, stored: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Read each referenced standard indicator from ``stored`` if it overlaps the range, otherwise compute it.

    Stored values apply only to the spot series. Gaps are forward-filled, and leading gaps default to 0.
    """
    standard_operands = f"array_intersect({operands_of(rules_or_default('entry_rules'))}, array{tuple(STANDARD_INDICATORS)})"
    covered, uncovered = _split_by_coverage(
        stored,
        accepted.select(
            *_REQUEST_KEY, *RANGE_COLUMNS, *named_columns(operands=standard_operands)
        ),
    )
    series = Timeline.of(bars)

    operand_cases = " ".join(
        f"WHEN '{name}' THEN {name}" for name in STANDARD_INDICATORS
    )
    stored_values = (
        _join_stored_indicators(series, stored, covered)
        .selectExpr("*", "explode(operands) AS operand")
        .selectExpr(
            *_REQUEST_KEY,
            "operand",
            "ts",
            "'stored' AS origin",
            f"CASE operand {operand_cases} END AS indicator_value",
        )
    )
    return stored_values.unionByName(
        _compute_request_operands(series, uncovered).select(
            "operand", "'computed' AS origin", "indicator_value"
        )
    )


def summarize_on_resolved(
    bars: DataFrame, stored: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Backtest each request on the values ``resolve_indicators`` would return, instead of full-history values.

    These values are request-specific, so they are never stored or shuffled. Each request's bars are packed
    by day with only the prices and stored values it needs, and its ledger is computed in a single pass.
    """
    runs, distinct_runs = deduplicate_runs(accepted)
    rules = rules_or_default("entry_rules")
    bound_runs = distinct_runs.select(
        *RUN,
        *RANGE_COLUMNS,
        *named_columns(rules=bind_rules(rules), operands=operands_of(rules)),
    )
    runs_with_coverage = _with_coverage(stored, bound_runs, RUN)
    operands = {
        name: resolve(name)
        for (name,) in sorted(
            runs_with_coverage.selectExpr("explode(operands)").distinct().collect()
        )
    }
    price_columns = sorted(build_operand_graph(operands).columns - {"ts", "close"})

    initial_state = runs_with_coverage.selectExpr(
        *RUN, f"to_json(struct(rules, covered IS TRUE AS covered)) AS {STATE_COL}"
    )
    days = _build_resolver_inputs(
        bars, stored, runs_with_coverage, operands, price_columns
    )
    return results.summary(
        runs,
        results.with_growth(
            days.fold(
                _build_resolver_kernel(operands, price_columns), start=initial_state
            )
        ),
    )


def _build_resolver_inputs(
    bars: DataFrame,
    stored: DataFrame,
    runs_with_coverage: DataFrame,
    operands: Mapping[str, Operand],
    price_columns: Sequence[str],
) -> Timeline:
    """Return each run's bars packed by day, with the close and only the ``price_columns`` and stored values it needs."""
    ranges = RangeTable(runs_with_coverage, RUN)
    columns = ["close", *price_columns]
    standard_names = f"array{tuple(STANDARD_INDICATORS)}"
    slot_exprs = (
        f"collect_list(struct({slot} AS slot, ts, {name} AS value)) FILTER (WHERE {name} IS NOT NULL)"
        for slot, name in enumerate(STANDARD_INDICATORS)
    )
    stored_days = stored.groupBy(
        *_INSTRUMENT_KEY, *named_columns(series="'spot'", _day=date_of())
    )
    stored_days = stored_days.agg(
        *named_columns(slots=f"array({', '.join(slot_exprs)})")
    ).hint("merge")
    stored_operands = (
        f"IF(covered, array_intersect(operands, {standard_names}), array())"
    )
    stored_values = f"flatten(transform({stored_operands}, name -> element_at(slots, int(array_position({standard_names}, name)))))"

    def null_if_unused(column: str) -> str:
        dependent_operands = (
            f"'{name}'"
            for name, operand in operands.items()
            if column in build_operand_graph({name: operand}).columns
        )
        is_required = f"arrays_overlap(array_except(operands, {stored_operands}), array({', '.join(dependent_operands)}))"
        return f"IF({is_required}, {column}, NULL) AS {column}"

    def join_runs(days: DataFrame) -> DataFrame:
        days = days.selectExpr("*", f"{date_of()} AS _day").join(
            stored_days, [*SERIES_KEY, "_day"], "left"
        )
        return ranges.join_days(days, uncut=["slots"]).selectExpr(
            f"* EXCEPT ({', '.join(['slots', *price_columns])})",
            f"IF(slots IS NULL, NULL, {stored_values}) AS stored",
            *map(null_if_unused, price_columns),
        )

    packing_kernel = make_daily_kernel(
        Kernel(lambda batch, state: batch, columns, double_outputs(*columns))
    )
    series = (
        Timeline.of(ranges.rows_for(bars, with_history=False))
        .separated()
        .apply(packing_kernel)
    )
    return series.branch(join_runs, RUN).add(**_STORED_FIELDS)


def _build_resolver_kernel(
    operands: Mapping[str, Operand], price_columns: Sequence[str]
) -> Kernel:
    """Return a kernel that resolves the operands of the ``rules`` in a run's state and trades the resulting signal."""
    graph = build_operand_graph(operands)
    trading_kernel = position_kernel(follow_signal())

    def step(days: Columns, state: dict) -> Columns:
        names = collect_bound_operands(state["rules"])
        stored_operands = names.intersection(
            STANDARD_INDICATORS if state["covered"] else ()
        )
        computed = graph.compute(
            {**days, "ts": days["times"]}, state, wanted=names - stored_operands
        )
        values = {name: np.ma.getdata(series) for name, series in computed.items()}
        values |= {
            name: _forward_fill_stored(name, days, state) for name in stored_operands
        }
        signal = np.all([holds(rule, values, state) for rule in state["rules"]], axis=0)
        return trading_kernel.step(
            {"times": days["times"], "close": days["close"], "signal": signal}, state
        )

    ragged_columns = [*price_columns, *_STORED_FIELDS]
    return Kernel(
        step,
        ["times", "close", *ragged_columns],
        trading_kernel.outputs,
        ragged=ragged_columns,
    )


def _forward_fill_stored(name: str, days: Columns, state: dict) -> np.ndarray:
    """Return each bar's stored value, forward-filling gaps within the run and using 0 for leading gaps."""
    times = days["times"]
    slot_mask = days["stored_slot"] == STANDARD_INDICATORS.index(name)
    stored_times = days["stored_ts"][slot_mask]
    bar_indices = np.searchsorted(times, stored_times).clip(max=len(times) - 1)
    matches_bar = times[bar_indices] == stored_times
    # Index 0 holds the last value from the previous batch.
    target_indices = bar_indices[matches_bar] + 1
    values = np.full(len(times) + 1, state.get(name, 0.0))
    source_indices = np.zeros(len(times) + 1, int)
    values[target_indices], source_indices[target_indices] = (
        days["stored_value"][slot_mask][matches_bar],
        target_indices,
    )
    values = values[np.maximum.accumulate(source_indices)[1:]]
    state[name] = values[-1].item()
    return values
