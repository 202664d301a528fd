"""As-of join that matches each event to the nearest bars before and after its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barspark.functions.clock import date_of
from barspark.functions.columns import named_columns


def asof_join_bars(
    events: DataFrame,
    bars: DataFrame,
    keys: Sequence[str],
    event_time: str,
    fields: Sequence[str],
) -> DataFrame:
    """Join each event to its key's latest bar at or before ``event_time`` and the earliest bar after it.

    Adds ``bar_before`` and ``bar_after`` as structs of ``ts`` and ``fields``, or null if there is no such
    bar. There is no limit on the time gap. Bars are collected into one array per day, and each day is
    annotated with the last bar before it and the first bar after it. Events then need only an equi-join
    on key and day and are never sorted together, so any number of them may share a key or a timestamp.
    """
    join_keys = [*keys, "_day"]
    events = events.selectExpr("*", f"{date_of(event_time)} AS _day")
    bars_by_day = bars.groupBy(*keys, *named_columns(_day=date_of())).agg(
        *named_columns(
            _bars=f"sort_array(collect_list(struct(ts, {', '.join(fields)})))"
        )
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    day_lookup = bars_by_day.join(
        events.groupBy(*join_keys).count(), join_keys, "full"
    ).selectExpr(
        "*",
        f"last(try_element_at(_bars, -1), true) OVER ({partition_clause} ORDER BY _day {preceding_frame}) AS _earlier",
        f"last(try_element_at(_bars, 1), true) OVER ({partition_clause} ORDER BY _day DESC {preceding_frame}) AS _later",
    )
    return (
        events.join(day_lookup.where("count > 0").drop("count"), join_keys)
        .selectExpr(
            "*",
            f"array_size(filter(_bars.ts, start -> start <= {event_time})) AS _begun",
        )
        .selectExpr(
            "* EXCEPT (_day, _bars, _earlier, _later, _begun)",
            "coalesce(get(_bars, _begun - 1), _earlier) AS bar_before",
            "coalesce(get(_bars, _begun), _later) AS bar_after",
        )
    )
