"""Defaults shared by the jobs. Each one can be overridden by an argument where it is used."""

from datetime import datetime

# The date that reports and jobs treat as "today" unless they are given a run date.
RUN_DATE = datetime(2025, 7, 5)

DEFAULT_SYMBOL = "KAVRIX"
DEFAULT_TIMEFRAME = "5m"
DEFAULT_CAPITAL = 100_000.0

# A request's date range defaults to the trailing year and may not exceed five years.
DEFAULT_RANGE_DAYS = 365
MAX_RANGE_DAYS = 1825
