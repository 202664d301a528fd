"""Find the first close that breaches each of any number of price levels, starting from a given bar.

The lookahead is unbounded, but no level is compared with every later bar and no task holds more
than one month of a series. The rest of a level's starting month is searched first. If there is no
breach, the series' monthly min and max closes identify the breach month, and only that month is searched.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barspark.functions.clock import month_number
from barspark.functions.columns import named_columns
from barspark.schemas import BAR_KEY, SERIES_KEY
from barspark.session import checkpoint

_SERIES_MONTH_KEY = [*SERIES_KEY, "month_no"]
_BREACH_OUTPUTS = {
    "breached": "boolean",
    "end_time": "timestamp_ntz",
    "end_close": "double",
    "bars": "bigint",
    "best_close": "double",
}


def find_first_breach(bars: DataFrame, levels: DataFrame) -> DataFrame:
    """Find the first close below (``side`` 1) or above (``side`` -1) each ``level``, starting at its ``ts``.

    Adds a ``breached`` flag; ``end_time`` and ``end_close`` of the breaching bar, or of the series' last
    bar if there is no breach; the number of ``bars`` from start to end, inclusive; and ``best_close``,
    the most favourable close in that range for the level's side.
    """
    closes = bars.selectExpr(*BAR_KEY, "close", f"{month_number()} AS month_no")
    first_pass = checkpoint(
        _search_months(closes, levels.selectExpr("*", f"{month_number()} AS month_no"))
    )
    aggregates = named_columns(
        bars="count(*)",
        low="min(close)",
        high="max(close)",
        last="max(struct(ts, close))",
    )
    monthly_stats = closes.groupBy(*_SERIES_MONTH_KEY).agg(*aggregates)
    stats_by_series = monthly_stats.groupBy(*SERIES_KEY).agg(
        *named_columns(months="collect_list(struct(month_no, bars, low, high, last))")
    )

    later_months_template = "filter(months, month -> month.month_no > month_no AND {})"
    breach_months_sql = later_months_template.format(
        "IF(side > 0, month.low < level, month.high > level)"
    )
    skipped_months_sql = later_months_template.format(
        "(month.month_no >= next_month) IS NOT TRUE"
    )
    pending_levels = (
        first_pass.where("NOT breached")
        .join(checkpoint(stats_by_series).hint("merge"), SERIES_KEY)
        .selectExpr(
            "*",
            f"array_min({breach_months_sql}.month_no) AS next_month",
            f"{skipped_months_sql} AS passed",
        )
        .selectExpr(
            *levels.columns,
            "next_month AS month_no",
            "array_max(months.last) AS last",
            "aggregate(passed, bars, (total, month) -> total + month.bars) AS earlier_bars",
            f"{_best_price_sql('best_close', 'IF(side > 0, array_max(passed.high), array_min(passed.low))')} AS earlier_best",
        )
    )
    level_columns = levels.columns
    best_close_sql = _best_price_sql("best_close", "earlier_best")
    never_breached = pending_levels.where("month_no IS NULL").selectExpr(
        *level_columns, "false", "last.*", "earlier_bars", "earlier_best"
    )
    breached_later = _search_months(
        closes, pending_levels.where("month_no IS NOT NULL").drop("last")
    )
    breached_later = breached_later.selectExpr(
        *level_columns,
        "breached",
        "end_time",
        "end_close",
        "earlier_bars + bars",
        best_close_sql,
    )
    return (
        first_pass.where("breached")
        .select(*level_columns, *_BREACH_OUTPUTS)
        .union(never_breached)
        .union(breached_later)
    )


def _best_price_sql(left: str, right: str) -> str:
    return f"side * greatest(side * {left}, side * {right})"


def _search_months(closes: DataFrame, levels: DataFrame) -> DataFrame:
    schema = levels.selectExpr(
        "*",
        *(
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in _BREACH_OUTPUTS.items()
        ),
    ).schema
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    left, right = (
        df.toDF(*df.columns).groupBy(*_SERIES_MONTH_KEY) for df in (levels, closes)
    )
    return left.cogroup(right).applyInArrow(_search_month, schema)


def _search_month(levels: pa.Table, bars: pa.Table) -> pa.Table:
    """Search one month for all levels at once, using binary lifting over a sparse table of minimum closes."""
    bars = bars.sort_by("ts")
    times, closes, sides = (
        np.asarray(column) for column in (bars["ts"], bars["close"], levels["side"])
    )
    # Negating the closes lets the short side use the same range-minimum search as the long side.
    sparse_table = [np.stack([closes, -closes])]
    while (stride := 1 << len(sparse_table) - 1) < sparse_table[-1].shape[1] and len(
        sides
    ):
        sparse_table.append(
            np.minimum(sparse_table[-1][:, :-stride], sparse_table[-1][:, stride:])
        )

    side_idx = (sides < 0).astype(int)
    thresholds = sides * np.asarray(levels["level"])
    starts = np.searchsorted(times, np.asarray(levels["ts"]))
    positions = starts.copy()
    best_closes = np.full(len(sides), -np.inf)
    for power, range_mins in reversed(list(enumerate(sparse_table))):
        in_bounds = np.flatnonzero(positions < range_mins.shape[1])
        unbreached = in_bounds[
            range_mins[side_idx[in_bounds], positions[in_bounds]]
            >= thresholds[in_bounds]
        ]
        best_closes[unbreached] = np.maximum(
            best_closes[unbreached],
            -range_mins[1 - side_idx[unbreached], positions[unbreached]],
        )
        positions[unbreached] += 1 << power

    ends = np.minimum(positions, len(closes) - 1)
    best_closes = sides * np.maximum(best_closes, sides * closes[ends])
    outputs = (
        positions < len(closes),
        times[ends],
        closes[ends],
        ends - starts + 1,
        best_closes,
    )
    return pa.table(
        [*levels.columns, *outputs], [*levels.column_names, *_BREACH_OUTPUTS]
    )
