"""Price levels and reference candles per trading session, defined as one calendar date.

Window partitions hold one session of one series, or one row per session, so their size is bounded by the calendar.
"""

from pyspark.sql import DataFrame

from barspark.functions.clock import at_minute, bucket_start, date_of, minute_of_day
from barspark.functions.columns import named_columns
from barspark.functions.compare import above
from barspark.functions.recurrences import memory, span_alpha
from barspark.indicators.standard import smoothing_kernel
from barspark.operators.timeline import Timeline
from barspark.schemas import SERIES_KEY

# Trading hours, in minutes after midnight.
SESSION_OPEN = 9 * 60 + 15
SESSION_CLOSE = 15 * 60 + 30

SESSION_KEY = [*SERIES_KEY, "session_date"]
_PARTITION_BY_SERIES = f"PARTITION BY {', '.join(SERIES_KEY)}"
RUNNING_SESSION_WINDOW = (
    f"OVER ({_PARTITION_BY_SERIES}, session_date ORDER BY ts ROWS UNBOUNDED PRECEDING)"
)


def with_session_date(bars: DataFrame) -> DataFrame:
    return bars.selectExpr("*", f"{date_of()} AS session_date")


def pivot_levels(bars: DataFrame) -> DataFrame:
    """Compute each session's pivot, support and resistance levels and central pivot range from the previous session."""
    sessions = with_session_date(bars).groupBy(*SESSION_KEY)
    daily_bars = sessions.agg(
        *named_columns(h="max(high)", l="min(low)", c="max_by(close, ts)")
    )
    lag_exprs = [
        f"lag({name}) OVER ({_PARTITION_BY_SERIES} ORDER BY session_date) AS {name}"
        for name in "hlc"
    ]
    return (
        daily_bars.selectExpr(*SESSION_KEY, *lag_exprs)
        .where("c IS NOT NULL")
        .selectExpr("*", "(h + l + c) / 3 AS p", "(h + l) / 2 AS b")
        .selectExpr(
            *SESSION_KEY,
            "p AS pivot_point",
            "2 * p - l AS r1",
            "p + (h - l) AS r2",
            "h + 2 * (p - l) AS r3",
            "2 * p - h AS s1",
            "p - (h - l) AS s2",
            "l - 2 * (h - p) AS s3",
            "greatest(b, 2 * p - b) AS cpr_tc",
            "least(b, 2 * p - b) AS cpr_bc",
            "abs(2 * p - b - b) AS cpr_width",
        )
    )


def opening_range_breakout(bars: DataFrame, minutes: int = 15) -> DataFrame:
    """Return each session's range over its first ``minutes`` and the first subsequent close outside it.

    The bar timeframe must not exceed the opening range duration.
    """
    in_opening_period = (
        f"{minute_of_day()} BETWEEN {SESSION_OPEN} AND {SESSION_OPEN + minutes - 1}"
    )
    session_window = f"OVER ({_PARTITION_BY_SERIES}, session_date)"
    is_breakout = f"{minute_of_day()} >= {SESSION_OPEN + minutes} AND (close > orb_high OR close < orb_low)"
    return (
        with_session_date(bars)
        .selectExpr(
            "*",
            f"max(IF({in_opening_period}, high, NULL)) {session_window} AS orb_high",
            f"min(IF({in_opening_period}, low, NULL)) {session_window} AS orb_low",
        )
        .where("orb_high IS NOT NULL")
        .selectExpr("*", f"IF({is_breakout}, ts, NULL) AS outside_ts")
        .groupBy(*SESSION_KEY, "orb_high", "orb_low")
        .agg(
            *named_columns(
                breakout_ts="min(outside_ts)",
                breakout_close="min_by(close, outside_ts)",
            )
        )
        .selectExpr(
            *SESSION_KEY,
            "orb_high",
            "orb_low",
            "(orb_high + orb_low) / 2 AS orb_mid",
            """CASE WHEN breakout_close > orb_high THEN 'up'
                    WHEN breakout_close < orb_low THEN 'down' END AS direction""",
            "breakout_ts",
            "breakout_close",
        )
    )


def candle_references(
    bars: DataFrame, nth: int = 2, run: int = 3, clock: str = "0930"
) -> DataFrame:
    """Return the reference values that rules compare each bar against.

    These cover the current session so far, the previous session, the previous bar, the close ``nth`` bars back,
    whether the last ``run`` bars all closed above their open, and the session's bar at ``clock`` (``hhmm``).
    """
    timeline = Timeline.of(
        with_session_date(bars), lookback=max(nth, run, 1), order=["session_date", "ts"]
    )
    window = f"OVER (PARTITION BY {', '.join(timeline.group)}, session_date ORDER BY ts ROWS UNBOUNDED PRECEDING)"
    is_clock_bar = (
        f"ts = {at_minute('session_date', str(int(clock[:2]) * 60 + int(clock[2:])))}"
    )
    clock_bar_exprs = {
        f"at_{clock}_{price}": f"max(IF({is_clock_bar}, {price}, NULL)) {window}"
        for price in ("high", "low")
    }
    session_exprs = {
        "today_open": f"first(open) {window}",
        "today_high": f"max(high) {window}",
        "today_low": f"min(low) {window}",
    }
    lookback_exprs = {
        "previous_high": timeline.lag("high"),
        "previous_low": timeline.lag("low"),
        "nth_close": timeline.lag("close", nth),
        f"last_{run}_rising": f"count_if(close > open) {timeline.last_rows(run)} = {run}",
    }
    # Warm-up rows cover whole days, so the bar preceding a session holds the previous session's full aggregates.
    timeline = timeline.add(**lookback_exprs, last_close=timeline.lag("close")).add(
        **session_exprs, **clock_bar_exprs
    )
    timeline = timeline.add(
        last_high=timeline.lag("today_high"), last_low=timeline.lag("today_low")
    )
    prev_day_exprs = {
        f"yesterday_{price}": f"first(last_{price}) {window}"
        for price in ("high", "low", "close")
    }
    return timeline.add(**prev_day_exprs).select(
        *session_exprs, *prev_day_exprs, *lookback_exprs, *clock_bar_exprs
    )


def multi_timeframe_signals(bars: DataFrame, span: int = 20) -> DataFrame:
    """Flag bars where the close is above its EMA on both the input timeframe and the last completed hourly bar.

    ``bars`` must contain a single timeframe shorter than one hour.
    """
    keys = ["symbol", "series"]
    alpha = span_alpha(span)
    ema_col = f"ema_{span}"
    hourly_ema_col = f"hour_ema_{span}"
    timeline = Timeline.of(bars, keys, lookback=memory(alpha))
    timeline = timeline.apply(
        smoothing_kernel(**{ema_col: ("close", alpha)}), ["close"]
    )

    closes = bars.groupBy(*keys, *named_columns(hour=bucket_start(60))).agg(
        *named_columns(close="max_by(close, ts)")
    )
    hourly = Timeline.of(
        closes.withColumnRenamed("hour", "ts"),
        keys,
        lookback=memory(alpha) + 1,
        split=timeline.split,
    )
    hourly = hourly.add(hour_ts=hourly.lag("ts"), hour_close=hourly.lag("close"))
    hourly = hourly.apply(
        smoothing_kernel(**{hourly_ema_col: ("hour_close", alpha)}),
        ["hour_ts", "hour_close"],
    )
    completed_hours = hourly.select(
        "hour_ts", "hour_close", hourly_ema_col
    ).withColumnRenamed("ts", "hour")

    signal_expr = f"coalesce({above('close', ema_col)} AND {above('hour_close', hourly_ema_col)}, false) AS signal"
    return (
        timeline.select("close", ema_col, hour=bucket_start(60))
        .join(completed_hours, [*keys, "hour"])
        .selectExpr(
            *keys, "ts", ema_col, "hour_ts", "hour_close", hourly_ema_col, signal_expr
        )
    )
