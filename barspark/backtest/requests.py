"""Resolves date ranges and validates backtest requests."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from barspark.backtest.rules import has_invalid_rule, unknown_operands_of
from barspark.functions.clock import time_literal, trailing_days
from barspark.settings import DEFAULT_RANGE_DAYS, MAX_RANGE_DAYS

RANGE_TOO_LONG = f"range_end - range_start > INTERVAL {MAX_RANGE_DAYS} DAYS"
ACCEPTED = "status = 'accepted'"

# Select these null bounds to make a request use the default range.
NO_RANGE = [
    "CAST(NULL AS TIMESTAMP_NTZ) AS start_ts",
    "CAST(NULL AS TIMESTAMP_NTZ) AS end_ts",
]


def with_range(requests: DataFrame, run_date: datetime) -> DataFrame:
    """Add ``range_start`` and ``range_end``, defaulting to the trailing year if either requested bound is null."""
    default_start, default_end = trailing_days(run_date, DEFAULT_RANGE_DAYS)
    has_range = "start_ts IS NOT NULL AND end_ts IS NOT NULL"
    return requests.selectExpr(
        "*",
        f"IF({has_range}, start_ts, {time_literal(default_start)}) AS range_start",
        f"IF({has_range}, end_ts, {time_literal(default_end)}) AS range_end",
    )


def validate(
    requests: DataFrame, run_date: datetime, extra_operands: Collection[str] = ()
) -> DataFrame:
    """Add the date range, ``unknown_operands`` and ``status``: ``accepted`` or the first validation error.

    An empty range or a symbol without bars is valid; such a request simply produces no trades.
    Rules may reference registered operands and ``extra_operands``, such as those stored in a warehouse.
    """
    status = f"""CASE WHEN {has_invalid_rule("entry_rules")} THEN 'bad_rule'
                      WHEN size(unknown_operands) > 0 THEN 'unknown_operand'
                      WHEN {RANGE_TOO_LONG} THEN 'range_too_long'
                      WHEN initial_capital > 0 AND initial_capital < double('inf') THEN 'accepted'
                      ELSE 'bad_capital' END"""
    return (
        with_range(requests, run_date)
        .selectExpr(
            "*",
            f"{unknown_operands_of('entry_rules', extra_operands)} AS unknown_operands",
        )
        .selectExpr("*", f"{status} AS status")
    )
