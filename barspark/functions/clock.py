"""Date and time SQL helpers in exchange-local time, independent of the session time zone."""

from datetime import datetime, time, timedelta

TIMEFRAME_UNITS = {"m": 1, "h": 60, "d": 1440}
MINUTES_PER_DAY = 1440


def time_literal(moment: datetime) -> str:
    return f"TIMESTAMP_NTZ '{moment.replace(tzinfo=None).isoformat(sep=' ')}'"


def in_time_range(start: datetime, end: datetime, ts: str = "ts") -> str:
    """Return a SQL predicate that checks whether ``ts`` is in the half-open range ``[start, end)``."""
    return f"({ts} >= {time_literal(start)} AND {ts} < {time_literal(end)})"


def trailing_days(run_date: datetime, days: int) -> tuple[datetime, datetime]:
    """Return the range of ``days`` full days ending at the start of the run date."""
    midnight = datetime.combine(run_date.date(), time.min)
    return midnight - timedelta(days=days), midnight


def expand_to_whole_months(start: datetime, end: datetime) -> tuple[datetime, datetime]:
    """Return the shortest range of whole calendar months that covers ``[start, end)``."""
    inclusive_end = end - timedelta(microseconds=1)
    return datetime(start.year, start.month, 1), datetime(
        inclusive_end.year + inclusive_end.month // 12, inclusive_end.month % 12 + 1, 1
    )


def timeframe_minutes(timeframe: str) -> int:
    """Parse a timeframe such as ``5m``, ``1h`` or ``1d`` into minutes. It must not exceed one day."""
    count, unit = timeframe[:-1], timeframe[-1:]
    minutes = int(count) * TIMEFRAME_UNITS.get(unit, 0) if count.isdecimal() else 0
    if not 0 < minutes <= MINUTES_PER_DAY:
        raise ValueError(
            f"not a timeframe between one minute and one day: {timeframe!r}"
        )
    return minutes


def date_of(ts: str = "ts") -> str:
    return f"CAST({ts} AS DATE)"


def minute_of_day(ts: str = "ts") -> str:
    return f"(hour({ts}) * 60 + minute({ts}))"


def at_minute(date: str, minute: str) -> str:
    """Return SQL for the timestamp ``minute`` minutes after midnight on ``date``."""
    return f"(CAST({date} AS TIMESTAMP_NTZ) + INTERVAL 1 MINUTE * ({minute}))"


def bucket_start(minutes: int | str, ts: str = "ts") -> str:
    """Return SQL that floors ``ts`` to a midnight-aligned bucket of the given length in minutes."""
    return at_minute(date_of(ts), f"{minute_of_day(ts)} DIV {minutes} * {minutes}")


def month_of(ts: str = "ts") -> str:
    """Return SQL that formats ``ts`` as ``YYYY-MM``."""
    return f"concat(lpad(year({ts}), 4, '0'), '-', lpad(month({ts}), 2, '0'))"


def month_start(ts: str = "ts") -> str:
    return f"CAST(trunc({date_of(ts)}, 'MM') AS TIMESTAMP_NTZ)"


def month_number(ts: str = "ts") -> str:
    """Return SQL for a month index that increases by one each calendar month."""
    return f"(year({ts}) * 12 + month({ts}))"


def iso_text(ts: str) -> str:
    """Return SQL that formats ``ts`` as ``YYYY-MM-DDThh:mm:ssZ``, appending ``Z`` without converting to UTC."""
    return f"concat(replace(substring(CAST({ts} AS STRING), 1, 19), ' ', 'T'), 'Z')"


def from_epoch_micros(micros: str) -> str:
    return (
        f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.000001' SECOND * {micros})"
    )


def epoch_micros(ts: str = "ts") -> str:
    return (
        f"(({ts} - TIMESTAMP_NTZ '1970-01-01 00:00:00') DIV INTERVAL '0.000001' SECOND)"
    )


def from_iso_text(text: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp, ignoring a trailing ``Z``. Invalid dates become null."""
    return f"try_cast(trim(TRAILING 'Z' FROM {text}) AS TIMESTAMP_NTZ)"
