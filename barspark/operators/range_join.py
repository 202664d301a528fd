"""Joins rows to the time ranges that contain them, without a per-key cross product."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row

from barspark.functions.clock import date_of, month_number, month_of
from barspark.functions.columns import named_columns
from barspark.operators.lookup import with_join_hint
from barspark.schemas import SERIES_KEY
from barspark.session import get_shuffle_partitions
from barspark.sources.layouts import partition_value_sql, instrument_partition_columns

# Target number of ranges per salt bucket of a key and month. The bucket count is capped at the shuffle partition count.
RANGES_PER_BUCKET = 64
_RANGES_PER_TASK = 100_000
_NON_EMPTY_RANGE_SQL = "range_start < range_end"

# Month partition values have four-digit years.
_MAX_TIMESTAMP_SQL = "TIMESTAMP_NTZ '9999-12-31'"

_FIRST_MONTH, _LAST_MONTH = 1970 * 12, 2100 * 12


class RangeTable:
    """A table of ``[range_start, range_end)`` ranges, each belonging to one key and identified by ``ids``.

    Exploding each range by month turns the range join into an equi-join. When many ranges overlap a month,
    they are salted by their ids and the month's rows are replicated to every salt bucket, so a skewed key
    is spread across tasks in proportion to its range count. Months with no ranges are dropped first.

    ``extent`` holds the count and bounds of the ranges. Statistics for a superset of the ranges also work.
    """

    def __init__(
        self,
        ranges_df: DataFrame,
        ids: Sequence[str],
        keys: Sequence[str] = SERIES_KEY,
        extent: Row | None = None,
    ) -> None:
        self.rows = ranges_df.where(_NON_EMPTY_RANGE_SQL)
        self._ids = ids
        self._keys = list(keys)
        self._cell = [*keys, "_month"]
        self.extent = extent or compute_range_stats(ranges_df)

    def rows_for(self, df: DataFrame, with_history: bool) -> DataFrame:
        """Filter to rows within the overall span of their key's ranges, plus all earlier rows if ``with_history``.

        The global bounds are pushed down to the scan. If ``df`` includes its table's partition
        columns, Spark also prunes partitions by month and, dynamically through the join, by symbol.
        If ``df`` lacks a key column, its rows are replicated for each value of that column.
        """
        for name in ("symbol", "ts", "month"):
            if name in df.columns:
                lower, upper = self.extent[name]
                skip_lower_bound = with_history and name != "symbol"
                df = df.where(
                    df[name] <= upper
                    if skip_lower_bound
                    else df[name].between(lower, upper)
                )
        partition_exprs = {
            name: partition_value_sql(name)
            for name in instrument_partition_columns(df.columns)
        }
        grouped = limit_partitions(self.rows, self.extent.ranges).groupBy(
            *self._keys, *named_columns(**partition_exprs)
        )
        spans_df = grouped.agg(
            *named_columns(_start="min(range_start)", _end="max(range_end)")
        )
        join_keys = [
            name for name in (*self._keys, *partition_exprs) if name in df.columns
        ]
        joined_df = df.join(with_join_hint(spans_df, self.extent.ranges), join_keys)
        return joined_df.where(
            "ts < _end" if with_history else "_start <= ts AND ts < _end"
        ).drop("_start", "_end")

    def in_asked_days(self, df: DataFrame) -> DataFrame:
        """Filter to rows on days that overlap a range of their key, using a bitmask of days per key and month."""
        is_boundary_month = f"_month = {month_number('{0}')} AND _month BETWEEN {_FIRST_MONTH + 1} AND {_LAST_MONTH - 1}"
        inclusive_end = "range_end - INTERVAL 1 MICROSECOND"
        first_day = (
            f"IF({is_boundary_month.format('range_start')}, day(range_start), 1)"
        )
        last_day = (
            f"IF({is_boundary_month.format(inclusive_end)}, day({inclusive_end}), 31)"
        )
        months_expr = f"explode(sequence({month_bucket_sql('range_start')}, {month_bucket_sql(inclusive_end)})) AS _month"
        grouped = (
            limit_partitions(self.rows, self.extent.months)
            .selectExpr("*", months_expr)
            .groupBy(*self._cell)
        )
        day_masks_df = grouped.agg(
            *named_columns(
                _days=f"bit_or(shiftleft(2L, {last_day}) - shiftleft(1L, {first_day}))"
            )
        )
        with_month_df = df.selectExpr("*", f"{month_bucket_sql('ts')} AS _month")
        joined_df = with_month_df.join(
            with_join_hint(day_masks_df, self.extent.months), self._cell
        )
        return joined_df.where("bit_get(_days, day(ts)) = 1").drop("_month", "_days")

    def join(self, df: DataFrame) -> DataFrame:
        """Join each range to the rows with the same key and ``range_start <= ts < range_end``."""
        return self._join_months(df).where("range_start <= ts AND ts < range_end")

    def join_days(self, daily_df: DataFrame, uncut: Sequence[str] = ()) -> DataFrame:
        """Like ``join`` for rows packed by day, where ``ts`` is the last element of ``times``.

        Array columns not listed in ``uncut`` are sliced to the range, and ``skipped`` counts the leading bars removed.
        """
        array_cols = [
            name
            for name, dtype in daily_df.dtypes
            if dtype.startswith("array") and name not in uncut
        ]

        def count_bars_before(bound: str) -> str:
            count_expr = f"size(filter(times, time -> time < {bound}))"
            return f"CASE WHEN {bound} <= times[0] THEN 0 WHEN {bound} > ts THEN size(times) ELSE {count_expr} END"

        slice_bounds = f"struct({count_bars_before('range_start')}, {count_bars_before('range_end')})"
        slice_sql = "IF(_to - _from = size(times), {0}, slice({0}, _from + 1, _to - _from)) AS {0}"
        return (
            self._join_months(daily_df, copies_adjoin=True)
            .where("range_start <= ts AND times[0] < range_end")
            .selectExpr("*", f"inline(array({slice_bounds})) AS (_from, _to)")
            .where("_from < _to")
            .selectExpr(
                f"* EXCEPT (_from, _to, {', '.join(array_cols)})",
                "_from AS skipped",
                *map(slice_sql.format, array_cols),
            )
        )

    def _join_months(self, df: DataFrame, copies_adjoin: bool = False) -> DataFrame:
        """Join ranges to rows by month. ``copies_adjoin`` keeps a row's copies adjacent for better shuffle compression."""
        ranges_df, salt_counts_df = self._in_lanes
        replicated_df = (
            df.selectExpr("*", f"{month_bucket_sql('ts')} AS _month")
            .join(salt_counts_df, self._cell)
            .selectExpr(
                "* EXCEPT (_lanes)", "explode(sequence(0L, _lanes - 1)) AS _lane"
            )
        )
        left_df, right_df = (
            (replicated_df, ranges_df) if copies_adjoin else (ranges_df, replicated_df)
        )
        return (
            left_df.hint("merge")
            .join(right_df, [*self._cell, "_lane"])
            .drop("_month", "_lane")
        )

    @cached_property
    def _in_lanes(self) -> tuple[DataFrame, DataFrame]:
        """The ranges exploded by month with a salt (``_lane``), and the salt count (``_lanes``) per key and month."""
        months_expr = f"sequence({month_bucket_sql('range_start')}, {month_bucket_sql('range_end')})"
        exploded_df = self.rows.selectExpr("*", f"explode({months_expr}) AS _month")
        count_expr = f"least((count(*) - 1) DIV {RANGES_PER_BUCKET} + 1, {get_shuffle_partitions(exploded_df.sparkSession)})"
        grouped = limit_partitions(exploded_df, self.extent.months).groupBy(*self._cell)
        salt_counts_df = with_join_hint(
            grouped.agg(*named_columns(_lanes=count_expr)), self.extent.months
        )
        salt_expr = f"pmod(xxhash64({', '.join(self._ids)}), _lanes) AS _lane"
        return (
            exploded_df.join(salt_counts_df, self._cell).selectExpr(
                "* EXCEPT (_lanes)", salt_expr
            ),
            salt_counts_df,
        )


def compute_range_stats(ranges_df: DataFrame, **extra_aggregates: str) -> Row:
    """Compute the count and bounds of the non-empty ranges, along with any ``extra_aggregates``."""
    return (
        ranges_df.where(_NON_EMPTY_RANGE_SQL)
        .selectExpr(
            "count(*) AS ranges",
            f"coalesce(sum({month_bucket_sql('range_end')} - {month_bucket_sql('range_start')} + 1), 0) AS months",
            "array(min(symbol), max(symbol)) AS symbol",
            "array(string(min(range_start)), string(max(range_end))) AS ts",
            f"array({month_of('min(range_start)')}, {month_of(f'least(max(range_end), {_MAX_TIMESTAMP_SQL})')}) AS month",
            *(f"{aggregate} AS {name}" for name, aggregate in extra_aggregates.items()),
        )
        .first()
    )


def join_ranges(
    df: DataFrame,
    ranges_df: DataFrame,
    ids: Sequence[str],
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Join each range to the rows it contains. Call ``clamp_ranges`` first if ranges can be unbounded."""
    return RangeTable(ranges_df, ids, keys).join(df)


def pack_days(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key and day for ``RangeTable.join_days``, with ``times`` and ``columns`` as arrays."""
    agg_exprs = named_columns(
        bars=f"sort_array(collect_list(struct({', '.join(['ts', *columns])})))",
        ts="max(ts)",
    )
    daily_df = df.groupBy(*keys, *named_columns(_day=date_of())).agg(*agg_exprs)
    return daily_df.selectExpr(
        *keys, "ts", "bars.ts AS times", *(f"bars.{name}" for name in columns)
    )


def clamp_ranges(ranges_df: DataFrame, df: DataFrame) -> DataFrame:
    """Clamp each range to the overall time span of ``df``; a null bound means unbounded."""
    span = df.selectExpr(
        "struct(min(ts) AS first, max(ts) + INTERVAL 1 SECOND AS beyond)"
    ).scalar()
    return ranges_df.withColumn("_span", span).selectExpr(
        "* EXCEPT (range_start, range_end, _span)",
        "greatest(range_start, _span.first) AS range_start",
        "least(range_end, _span.beyond) AS range_end",
    )


def limit_partitions(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce to at most the partitions needed for ``row_count`` rows. Aggregating one partition needs no shuffle."""
    return df.coalesce(row_count // _RANGES_PER_TASK + 1)


def month_bucket_sql(ts: str) -> str:
    """Return SQL for the month number, clamped to 1970-01 through 2100-01 to limit the buckets of extreme ranges."""
    return f"greatest({_FIRST_MONTH}, least({_LAST_MONTH}, {month_number(ts)}))"
