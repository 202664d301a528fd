"""Raw source audits and cross-table consistency checks."""

from functools import reduce

from pyspark.sql import DataFrame

from barspark.functions.columns import named_columns
from barspark.indicators.sessions import SESSION_KEY, with_session_date
from barspark.schemas import INDICATOR_KEY, OHLCV
from barspark.sources import csv_lines, upstream


def audit_csv_files(lines: DataFrame) -> DataFrame:
    """Return each file's time range and its counts of valid, header, invalid and superseded (earlier duplicate) lines."""
    parsed = csv_lines.parse_lines(lines)
    valid_filter = f"FILTER (WHERE {csv_lines.GOOD})"
    file_stats = parsed.groupBy("file_name").agg(
        *named_columns(
            total_lines="count(*)",
            good_lines=f"count(*) {valid_filter}",
            header_lines=f"count_if({csv_lines.HEADER})",
            span_start=f"min(ts) {valid_filter}",
            span_end=f"max(ts) {valid_filter} + INTERVAL 1 MINUTE",
        )
    )
    latest_lines = (
        parsed.where(csv_lines.GOOD)
        .groupBy("symbol", "ts")
        .agg(*named_columns(file_name="max_by(file_name, line_id)"))
    )
    return file_stats.join(
        latest_lines.groupBy("file_name").count(), "file_name", "left"
    ).selectExpr(
        "file_name",
        "total_lines",
        "good_lines",
        "header_lines",
        "total_lines - good_lines - header_lines AS bad_lines",
        "good_lines - coalesce(count, 0) AS superseded_lines",
        "span_start",
        "span_end",
    )


def count_rows_by_table(
    feed: DataFrame,
    bars: DataFrame,
    indicators: DataFrame,
    updates: DataFrame,
    instruments: DataFrame,
) -> DataFrame:
    """Return each table's row count per symbol and timeframe, and whether the symbol is a ``listed`` instrument."""
    key_columns = ["symbol", "timeframe"]
    tables = {
        "upstream_rows": feed.dropna(subset=key_columns),
        "ohlc_rows": bars,
        "indicator_rows": indicators,
        "extension_rows": updates.select(*INDICATOR_KEY).distinct(),
    }
    tagged_dfs = [
        df.selectExpr(*key_columns, f"{table_no} AS table_no")
        for table_no, df in enumerate(tables.values())
    ]
    count_exprs = {
        name: f"count_if(table_no = {table_no})" for table_no, name in enumerate(tables)
    }
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*key_columns)
        .agg(*named_columns(**count_exprs))
        .join(instruments.selectExpr("symbol", "true AS listed"), "symbol", "left")
        .fillna({"listed": False})
    )


def reconcile(feed: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare the feed's current bars with the stored bars for each series and day that the feed covers."""
    feed_bars = with_session_date(upstream.current_bars(feed)).alias("truth")
    feed_sessions = (
        with_session_date(feed.where(upstream.COMPLETE)).select(*SESSION_KEY).distinct()
    )
    stored_bars = (
        with_session_date(bars)
        .join(feed_sessions, SESSION_KEY, "left_semi")
        .alias("stored")
    )
    match_condition = " AND ".join(f"truth.{name} = stored.{name}" for name in OHLCV)
    metrics = named_columns(
        matching=f"count_if({match_condition})",
        differing=f"count_if(NOT ({match_condition}))",
        only_upstream="count_if(stored.close IS NULL)",
        only_stored="count_if(truth.close IS NULL)",
        max_close_diff="max(abs(truth.close - stored.close))",
    )
    return (
        feed_bars.join(stored_bars, [*SESSION_KEY, "ts"], "full")
        .groupBy(*SESSION_KEY)
        .agg(*metrics)
    )
