"""Data-quality checks on the bar table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.functions.clock import (
    at_minute,
    date_of,
    minute_of_day,
    timeframe_minutes,
)
from barspark.functions.columns import explode_matching_labels
from barspark.functions.compare import TOLERANCE
from barspark.indicators.sessions import SESSION_CLOSE, SESSION_OPEN
from barspark.operators.resample import resample
from barspark.operators.timeline import Timeline
from barspark.schemas import OHLCV

_CONTRACT_KEY = ["symbol", "series"]


def find_anomalies(bars: DataFrame, jump_threshold: float = 0.2) -> DataFrame:
    """Return one row per bar and ``issue``: an invalid value, or a relative change in close above ``jump_threshold``."""
    issue_conditions = {
        "non_positive_price": "least(open, high, low, close) <= 0",
        "bad_range": "high < greatest(open, close, low) OR low > least(open, close)",
        "negative_volume": "volume < 0",
        "jump": f"previous_close > 0 AND abs(close - previous_close) > {jump_threshold} * previous_close + {TOLERANCE}",
    }
    timeline = Timeline.of(bars, lookback=1)
    timeline = timeline.add(previous_close=timeline.lag("close"))
    return timeline.select(
        explode_matching_labels(issue_conditions, "issue"), "close", "previous_close"
    )


def find_gaps(bars: DataFrame, timeframe: str = "5m") -> DataFrame:
    """Return the runs of missing bars between each series' first and last bar, counting trading hours only.

    A trading day is a date on which any series has a bar.
    """
    slot_minutes = timeframe_minutes(timeframe)
    slots_per_day = len(range(SESSION_OPEN, SESSION_CLOSE, slot_minutes))
    # The calendar has one row per date, which bounds the size of both this array and the broadcasts.
    calendar = (
        bars.selectExpr(f"sort_array(collect_set({date_of()})) AS days")
        .selectExpr("days", "posexplode(days) AS (day_no, day)")
        .selectExpr(
            "day",
            "day_no",
            "get(days, day_no - 1) AS eve",
            "get(days, day_no + 1) AS morrow",
        )
    )

    def slot_time_sql(day: str, slot: str) -> str:
        return at_minute(day, f"{SESSION_OPEN} + {slot_minutes} * ({slot})")

    aligned_bars = (
        bars.where(bars.timeframe == timeframe)
        .selectExpr(
            *_CONTRACT_KEY,
            "ts",
            f"{date_of()} AS day",
            f"({minute_of_day()} - {SESSION_OPEN}) DIV {slot_minutes} AS slot",
        )
        .where(
            f"slot BETWEEN 0 AND {slots_per_day - 1} AND ts = {slot_time_sql('day', 'slot')}"
        )
    )
    timeline = Timeline.of(aligned_bars, _CONTRACT_KEY, lookback=1)
    timeline = timeline.add(
        last_day=timeline.lag("day"), last_slot=timeline.lag("slot")
    )
    gap_candidates = (
        timeline.where("day > last_day OR slot > last_slot + 1").trimmed().rows
    )
    gap_start_expr = f"IF(last_slot = {slots_per_day - 1}, {slot_time_sql('morrow', '0')}, {slot_time_sql('last_day', 'last_slot + 1')})"
    return (
        gap_candidates.join(F.broadcast(calendar.drop("morrow")), "day")
        .join(
            F.broadcast(
                calendar.selectExpr(
                    "day AS last_day", "day_no AS last_day_no", "morrow"
                )
            ),
            "last_day",
        )
        .selectExpr(
            *_CONTRACT_KEY,
            f"{gap_start_expr} AS gap_start",
            f"IF(slot = 0, {slot_time_sql('eve', str(slots_per_day - 1))}, {slot_time_sql('day', 'slot - 1')}) AS gap_end",
            f"(day_no - last_day_no) * {slots_per_day} + slot - last_slot - 1 AS missing_bars",
        )
        .where("missing_bars > 0")
    )


def find_resampling_mismatches(
    bars: DataFrame, source_timeframe: str = "1m", target_timeframe: str = "5m"
) -> DataFrame:
    """Return OHLCV differences where native ``target_timeframe`` bars disagree with resampled ``source_timeframe`` bars."""
    resampled = resample(
        bars.where(bars.timeframe == source_timeframe), _CONTRACT_KEY, target_timeframe
    ).alias("built")
    native = bars.where(bars.timeframe == target_timeframe).alias("delivered")
    diff_exprs = [f"delivered.{name} - built.{name} AS {name}_diff" for name in OHLCV]
    return (
        native.join(resampled, [*_CONTRACT_KEY, "ts"])
        .where(" OR ".join(f"delivered.{name} != built.{name}" for name in OHLCV))
        .selectExpr(*_CONTRACT_KEY, "ts", "source_bars AS minutes", *diff_exprs)
    )
