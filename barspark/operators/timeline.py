"""Ordered computation over row sequences of any length.

``Window.partitionBy(series)`` sends a whole series to one task. ``Timeline`` does the same when
every series is short, and otherwise splits the long ones into day-aligned chunks that are processed
in parallel. Three strategies keep the results correct across chunk boundaries:

* bounded lookback (``lag``, ``rolling``, ``apply``): each chunk is prefixed with a copy of the
  preceding rows, and these lookback rows are dropped from the result;
* running aggregates (``running``): each chunk is combined with the totals of the preceding chunks;
* state machines (``fold``): final states are propagated to the next chunk until they converge.

The last two read the chunked rows more than once, so unchunked sequences are separated out first
and keep their single-pass plan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from barspark.functions.clock import date_of
from barspark.operators.kernels import (
    STATE_COL,
    Partitioner,
    Kernel,
    final_states,
    run_kernel,
)
from barspark.operators.lookup import with_join_hint
from barspark.schemas import SERIES_KEY
from barspark.session import checkpoint, materialize_narrow

CHUNK_ROWS_CONF_KEY = "spark.barspark.chunkRows"
DEFAULT_CHUNK_ROWS = 250_000

TASK_ROWS_CONF_KEY = "spark.barspark.taskRows"
DEFAULT_TASK_ROWS = 600_000

# Lookback for computations that may depend on any earlier row.
UNBOUNDED = math.inf

# Chunk IDs start at 0; an unchunked sequence has ID -1.
_CHUNK_COL = "_chunk"
_UNCHUNKED_ID = "-1L"
_LOOKBACK_COL = "_lead_in"
_DAY = date_of("ts")

# SQL templates that combine the running aggregate of preceding chunks ({0}) with that of the current chunk ({1}).
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "product": "coalesce({0} * {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
    "last": "coalesce({1}, {0})",
}


def chunk_rows(spark: SparkSession) -> int:
    """Return the target rows per chunk. A chunk may exceed it by its lookback rows and up to one day."""
    return int(spark.conf.get(CHUNK_ROWS_CONF_KEY, str(DEFAULT_CHUNK_ROWS)))


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return the partition count for an operation that holds its rows in memory, such as a sort."""
    num_partitions = math.ceil(
        rows / int(spark.conf.get(TASK_ROWS_CONF_KEY, str(DEFAULT_TASK_ROWS)))
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def has_oversized_key(rows: DataFrame, keys: Sequence[str] = SERIES_KEY) -> bool:
    """Return whether any key has more rows than the configured chunk size."""
    return (
        not rows.groupBy(*keys)
        .count()
        .where(f"count > {chunk_rows(rows.sparkSession)}")
        .isEmpty()
    )


@dataclass(frozen=True)
class Timeline:
    """Rows that form one ordered sequence per key. Keys must be non-null, and the ordering must have no ties.

    ``parts`` is either one DataFrame with all rows, or two with the unchunked and the chunked sequences.
    ``split`` is true if some sequences are chunked, and ``costly`` if the rows are expensive to recompute.
    ``deal`` optionally overrides Spark's default partitioning for the next kernel.
    """

    parts: tuple[DataFrame, ...]
    keys: Sequence[str]
    order: Sequence[str]
    split: bool
    costly: bool = False
    lookback: float = 0
    deal: Partitioner | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str] = SERIES_KEY,
        *,
        lookback: float = 0,
        order: Sequence[str] = ("ts",),
        cell: str = _DAY,
        split: bool | None = None,
    ) -> Timeline:
        """Build a timeline from ``rows`` for computations that look back at most ``lookback`` rows.

        ``cell`` is SQL for the unit that is never split across chunks, and must be non-decreasing in ``order``.
        Pass ``split`` when it is cheaper to detect oversized sequences from another DataFrame.
        """
        if split is None:
            split = has_oversized_key(rows, keys)
        if split:
            rows = _with_chunks(
                rows, keys, cell, 0 if lookback == UNBOUNDED else lookback
            )
        return cls((rows,), keys, order, split, lookback=lookback)

    @property
    def rows(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.parts)

    @property
    def group(self) -> list[str]:
        """The partition columns: the keys, plus the chunk ID if sequences are chunked."""
        return [*self.keys, _CHUNK_COL] if self.split else list(self.keys)

    def over(self, frame: str = "") -> str:
        return f"OVER (PARTITION BY {', '.join(self.group)} ORDER BY {', '.join(self.order)} {frame})"

    def lag(self, value: str, offset: int = 1) -> str:
        return f"lag({value}, {offset}) {self.over()}" if offset else f"({value})"

    def last_rows(self, window_size: int) -> str:
        """Return the window clause for the last ``window_size`` rows, including the current row."""
        return self.over(f"ROWS {window_size - 1} PRECEDING")

    def rolling(self, aggregate: str, value: str, window_size: int) -> str:
        """Return SQL for a rolling aggregate, which is null unless the window has ``window_size`` non-null values."""
        window = self.last_rows(window_size)
        return f"IF(count({value}) {window} = {window_size}, {aggregate}({value}) {window}, NULL)"

    def linear_mean(self, value: str, window_size: int) -> str:
        """Return SQL for a linearly weighted moving average, with weights from ``window_size`` (newest) down to 1."""
        terms = " + ".join(
            f"{window_size - offset} * {self.lag(value, offset)}"
            for offset in range(window_size)
        )
        return f"(({terms}) / {window_size * (window_size + 1) // 2})"

    def add(self, **expressions: str) -> Timeline:
        """Add columns from SQL expressions."""
        aliased_exprs = [
            f"{expression} AS `{name}`" for name, expression in expressions.items()
        ]
        return self._each(lambda rows: rows.selectExpr("*", *aliased_exprs))

    def where(self, condition: str) -> Timeline:
        return self._each(lambda rows: rows.where(condition))

    def separated(self) -> Timeline:
        """Separate chunked from unchunked sequences. Call before expensive steps that feed ``fold`` or ``running``."""
        if not self.split or len(self.parts) == 2:
            return self
        return replace(
            self,
            parts=tuple(
                self.rows.where(f"{_CHUNK_COL} {op} {_UNCHUNKED_ID}")
                for op in ("=", "!=")
            ),
        )

    def branch(
        self, transform: Callable[[DataFrame], DataFrame], keys: Sequence[str]
    ) -> Timeline:
        """Derive a timeline with new ``keys`` and the same chunks. Each new key must stay within one source sequence."""
        return replace(
            self.separated()._each(transform), keys=keys, costly=True, deal=None
        )

    def together(self, key: str) -> Timeline:
        """Partition the next kernel's input by ``key`` and chunk, co-locating the sequences that share that key."""
        columns = [key, _CHUNK_COL] if self.split else [key]
        return replace(self, deal=lambda rows: rows.repartition(*columns))

    def spread(self, num_partitions: int) -> Timeline:
        """Run the next kernel on ``num_partitions`` partitions, since Spark sizes tasks by input, not by output."""
        group = self.group
        return replace(self, deal=lambda rows: rows.repartition(num_partitions, *group))

    def trimmed(self) -> Timeline:
        """Drop the lookback rows. Call after the last step that needs them."""
        return (
            self._each(
                lambda rows: rows.where(f"NOT {_LOOKBACK_COL}").drop(_LOOKBACK_COL)
            )
            if self._has_lead_in
            else self
        )

    def only(self, *columns: str) -> Timeline:
        """Drop the lookback rows and all value columns except ``columns``, ahead of a step that may checkpoint."""
        return self.trimmed()._each(
            lambda rows: rows.selectExpr(
                *dict.fromkeys([*self.group, *self.order, *columns])
            )
        )

    def checkpointed(self) -> Timeline:
        return replace(self, parts=(checkpoint(self.rows),), costly=False)

    def select(self, *columns: str, **expressions: str) -> DataFrame:
        """Return the keys, ``ts`` and the given columns, excluding the duplicated lookback rows."""
        timeline = self.add(**expressions) if expressions else self
        return timeline.trimmed().rows.selectExpr(
            *self.keys, "ts", *columns, *expressions
        )

    def apply(
        self, kernel: Kernel, keep: Sequence[str] = (), start: DataFrame | None = None
    ) -> Timeline:
        """Add the outputs of a kernel that depends on at most ``lookback`` preceding rows.

        ``start`` optionally provides a JSON ``state`` of settings per key, which initialises each of that key's chunks.
        """
        if self.lookback == UNBOUNDED:
            return self.fold(kernel, keep, start)
        timeline, states = self, [start] * len(self.parts)
        if self.split and start is not None:
            timeline = self.separated()
            states = [
                timeline._of_whole_sequences(start),
                timeline._of_each_chunk(start).dropna(subset=[STATE_COL]),
            ]
        return timeline._run(
            kernel, [*keep, _LOOKBACK_COL] if self._has_lead_in else keep, states
        )

    def fold(
        self, kernel: Kernel, keep: Sequence[str] = (), start: DataFrame | None = None
    ) -> Timeline:
        """Add the outputs of a stateful kernel with unbounded lookback.

        ``start`` optionally provides, per key, the final JSON ``state`` of a previous run to resume from.
        """
        timeline, states = self, [start]
        if timeline.split:
            timeline = timeline.only(*keep, *kernel.inputs)._with_cut_rows_stored()
            states = [
                start and timeline._of_whole_sequences(start),
                timeline._entering_states(kernel, start),
            ]
        return timeline._run(kernel, keep, states)

    def running(
        self, *, before: bool = False, **aggregates: tuple[str, str]
    ) -> Timeline:
        """Add cumulative aggregates, excluding the current row if ``before`` is true.

        Each is ``name=(kind, SQL)`` with kind ``sum``, ``product``, ``max`` or ``last``; nulls are ignored.
        """
        timeline = self.trimmed()._with_cut_rows_stored() if self.split else self
        timeline = timeline._each(
            lambda rows: rows.withColumns(
                {name: F.expr(sql) for name, (_, sql) in aggregates.items()}
            )
        )
        agg_kinds = {name: kind for name, (kind, _) in aggregates.items()}
        window = _cumulative_window(timeline.group, timeline.order, before)
        chunk_aggs = {
            name: _build_aggregate_expr(kind, name).over(window)
            for name, kind in agg_kinds.items()
        }
        parts = [rows.withColumns(chunk_aggs) for rows in timeline.parts]
        if timeline.split:
            chunked_df = timeline.parts[-1]
            combined = {
                name: F.expr(_COMBINE_TEMPLATES[kind].format(f"_{name}", name))
                for name, kind in agg_kinds.items()
            }
            with_totals_df = parts[-1].join(
                timeline._earlier_totals(chunked_df, agg_kinds), timeline.group, "left"
            )
            parts[-1] = with_totals_df.withColumns(combined).select(*chunked_df.columns)
        return replace(timeline, parts=tuple(parts), costly=True)

    def _each(self, change: Callable[[DataFrame], DataFrame]) -> Timeline:
        return replace(self, parts=tuple(map(change, self.parts)))

    def _run(
        self, kernel: Kernel, keep: Sequence[str], states: Sequence[DataFrame | None]
    ) -> Timeline:
        inputs = zip(self.parts, states)
        parts = (
            run_kernel(df, self.group, self.order, kernel, keep, states_df, self.deal)
            for df, states_df in inputs
        )
        return replace(self, parts=tuple(parts), costly=True, deal=None)

    def _of_whole_sequences(self, start: DataFrame) -> DataFrame:
        return start.selectExpr(
            *self.keys, f"{_UNCHUNKED_ID} AS {_CHUNK_COL}", STATE_COL
        )

    def _of_each_chunk(self, start: DataFrame | None) -> DataFrame:
        chunks_df = self.parts[-1].select(*self.group).distinct()
        if start is None:
            return chunks_df.selectExpr("*", f"string(NULL) AS {STATE_COL}")
        return chunks_df.join(
            start.select(*self.keys, STATE_COL), list(self.keys), "left"
        )

    @property
    def _has_lead_in(self) -> bool:
        return self.split and _LOOKBACK_COL in self.parts[0].columns

    def _with_cut_rows_stored(self) -> Timeline:
        unchunked_df, chunked_df = self.separated().parts
        return replace(
            self,
            parts=(unchunked_df, checkpoint(chunked_df) if self.costly else chunked_df),
        )

    def _earlier_totals(self, rows: DataFrame, agg_kinds: dict[str, str]) -> DataFrame:
        """Return, for each chunk, the aggregates over all preceding chunks as ``_<name>`` columns."""
        sort_key = f"({', '.join(self.order)})"

        def build_chunk_total(kind: str, name: str) -> Column:
            last_non_null = (
                f"max_by({name}, {sort_key}) FILTER (WHERE {name} IS NOT NULL)"
            )
            return (
                F.expr(last_non_null)
                if kind == "last"
                else _build_aggregate_expr(kind, name)
            ).alias(name)

        window = _cumulative_window(self.keys, [_CHUNK_COL], before=True)
        prior_totals = [
            _build_aggregate_expr(kind, name).over(window).alias(f"_{name}")
            for name, kind in agg_kinds.items()
        ]
        totals_df = rows.groupBy(*self.group).agg(
            *[build_chunk_total(kind, name) for name, kind in agg_kinds.items()]
        )
        return totals_df.select(*self.group, *prior_totals)

    def _entering_states(self, kernel: Kernel, start: DataFrame | None) -> DataFrame:
        """Compute the exact initial state of each chunk by fixed-point iteration.

        Chunks first run as if they started their sequence, then rerun whenever their estimated initial state
        changes. Each pass finalises at least one more chunk per sequence. Trading states quickly become
        independent of their initial value, so the second pass usually finds nothing to change.
        """
        chunk_window = (
            f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {_CHUNK_COL})"
        )
        chunks_df = self._of_each_chunk(start).selectExpr(
            "*",
            f"row_number() {chunk_window} AS _place",
            *(
                f"lead({_CHUNK_COL}) {chunk_window} IS NOT NULL AS {name}"
                for name in ("_has_next", "_stale")
            ),
            *(f"string(NULL) AS {name}" for name in ("_end", "_own_end")),
        )
        while (
            num_stale := (chunks_df := materialize_narrow(chunks_df))
            .where("_stale")
            .count()
        ):
            stale_df = chunks_df.where("_stale")
            input_df = self.parts[-1].join(
                with_join_hint(stale_df.select(*self.group), num_stale),
                self.group,
                "left_semi",
            )
            states_df = final_states(
                input_df,
                self.group,
                self.order,
                kernel,
                stale_df.dropna(subset=[STATE_COL]),
            )
            chunks_df = self._guessed_again(
                chunks_df.join(
                    states_df.withColumnRenamed(STATE_COL, "_new_end"),
                    self.group,
                    "left",
                )
            )
        return chunks_df.select(*self.group, STATE_COL).dropna(subset=[STATE_COL])

    def _guessed_again(self, chunks_df: DataFrame) -> DataFrame:
        """Re-estimate each chunk's initial state in one scan over the initial and final states of preceding chunks.

        Chunks have converged up to the *frontier*, the first whose initial state is not its predecessor's final state.
        If the state reaching it has passed unchanged through n chunks, as an open position does, it is applied
        speculatively to n more, so propagating it takes a logarithmic number of passes. Later chunks start
        from ``_own_end``, the last state that their predecessor produced rather than passed through unchanged.
        """
        partition_clause = f"PARTITION BY {', '.join(self.keys)}"
        next_state = f"""CASE WHEN _frontier IS NULL OR _place < _frontier._place THEN {STATE_COL}
                         WHEN _place < 2 * _frontier._place - _arose_in THEN _frontier._handed
                         ELSE _likely END"""
        is_unconverged = f"_place > 1 AND NOT _handed <=> {STATE_COL}"
        differs_from_frontier = (
            f"_place < _frontier._place AND NOT _frontier._handed <=> {STATE_COL}"
        )
        return (
            chunks_df.selectExpr(
                "* EXCEPT (_end, _own_end)",
                "coalesce(_new_end, _end) AS _end",
                f"coalesce(nullif(_new_end, {STATE_COL}), _own_end, _new_end) AS _own_end",
            )
            .selectExpr(
                "*",
                f"lag(_end) OVER ({partition_clause} ORDER BY _place) AS _handed",
                f"lag(_own_end) OVER ({partition_clause} ORDER BY _place) AS _likely",
            )
            .selectExpr(
                "*",
                f"min(IF({is_unconverged}, struct(_place, _handed), NULL)) OVER ({partition_clause}) AS _frontier",
            )
            .selectExpr(
                "*",
                f"max(IF({differs_from_frontier}, _place, 0)) OVER ({partition_clause}) AS _arose_in",
            )
            .selectExpr(
                *self.group,
                "_place",
                "_has_next",
                "_end",
                "_own_end",
                f"_has_next AND NOT {next_state} <=> {STATE_COL} AS _stale",
                f"{next_state} AS {STATE_COL}",
            )
        )


def _build_aggregate_expr(kind: str, column: str) -> Column:
    if kind == "product":
        return F.product(column)
    return F.expr(f"last({column}, true)" if kind == "last" else f"{kind}({column})")


def _cumulative_window(
    group: Sequence[str], order: Sequence[str], before: bool
) -> WindowSpec:
    window = Window.partitionBy(*group).orderBy(*order)
    return window.rowsBetween(
        Window.unboundedPreceding, -1 if before else Window.currentRow
    )


def _with_chunks(
    rows: DataFrame, keys: Sequence[str], cell: str, lookback: int
) -> DataFrame:
    """Assign chunk IDs within each sequence and copy into each chunk the preceding cells that cover its lookback."""
    chunk_size = chunk_rows(rows.sparkSession)
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    rows = rows.selectExpr("*", f"{cell} AS _cell")
    assignments_df = (
        rows.groupBy(*keys, "_cell")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({partition_clause} ORDER BY _cell) AS _through",
            f"sum(count) OVER ({partition_clause}) AS _total",
        )
        .where(f"_total > {chunk_size}")
        .selectExpr(
            *keys,
            "_cell",
            f"(_through - count) DIV {chunk_size} AS _own",
            f"greatest(_through DIV {chunk_size}, _own + 1) AS _first_led",
            f"(least(_through + {lookback}, _total) - 1) DIV {chunk_size} AS _last_led",
        )
    )
    joined_df = rows.join(with_join_hint(assignments_df), [*keys, "_cell"], "left")
    if lookback:
        later_chunks = (
            "IF(_first_led <= _last_led, sequence(_first_led, _last_led), array())"
        )
        joined_df = joined_df.selectExpr(
            "*",
            f"explode(array_append({later_chunks}, coalesce(_own, {_UNCHUNKED_ID}))) AS {_CHUNK_COL}",
        )
        joined_df = joined_df.selectExpr(
            "*", f"{_CHUNK_COL} != coalesce(_own, {_UNCHUNKED_ID}) AS {_LOOKBACK_COL}"
        )
    else:
        joined_df = joined_df.selectExpr(
            "*", f"coalesce(_own, {_UNCHUNKED_ID}) AS {_CHUNK_COL}"
        )
    return joined_df.drop("_cell", "_own", "_first_led", "_last_led")
