"""Streaming jobs that update tables from the live feed, handling late, duplicate and corrected rows.

Each micro-batch is merged into a table using ``row_id`` to resolve conflicts. The merge is idempotent
and order-independent, so a job can be restarted safely wherever it stopped.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from barspark.functions.clock import bucket_start, timeframe_minutes
from barspark.functions.columns import named_columns
from barspark.operators.merge import get_latest_records
from barspark.operators.resample import candle_aggregates
from barspark.plans.bar_store import to_monthly_store_schema
from barspark.plans.manifest import refresh_manifest
from barspark.schemas import BAR_KEY, INPUT_SCHEMAS, OHLCV, OHLCV_FIELDS
from barspark.session import get_shuffle_partitions
from barspark.signals.webhooks import filter_valid_signals
from barspark.sources import upstream
from barspark.sources.layouts import BY_BATCH, BY_DAY
from barspark.sources.table import Table
from barspark.sources.warehouse import Warehouse

_CANDLE_KEY = ["symbol", "series", "ts"]
_MINUTE_COLUMNS = ["ts", "row_id", *OHLCV]
_SIGNAL_COLUMNS = ["signal_id", "symbol", "kind", "ts"]
_REJECTED_ROWS_SCHEMA = (
    f"{INPUT_SCHEMAS['upstream_bars']}, reason STRING, batch_id BIGINT"
)
_BAR_OPENS_SCHEMA = "symbol STRING, ts TIMESTAMP_NTZ, row_id BIGINT, open DOUBLE"

# Stored bars from other sources have a null row_id and rank as older than any feed row.
_FEED_ORDER = f"coalesce(row_id, {-(2**63)}L)"


def checkpointed(
    writer: DataStreamWriter, warehouse: Warehouse, job_name: str
) -> DataStreamWriter:
    """Set the job's checkpoint location under the warehouse root, alongside the tables it writes."""
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/checkpoints/{job_name}"
    )


def live_candles(warehouse: Warehouse, timeframe: str = "5m") -> Table:
    """Return the table of candles resampled from the feed. Each retains its minute bars to support corrections."""
    schema = (
        f"symbol STRING, series STRING, ts TIMESTAMP_NTZ, {OHLCV_FIELDS}, minutes BIGINT, "
        f"minute_bars ARRAY<STRUCT<ts TIMESTAMP_NTZ, row_id BIGINT, {OHLCV_FIELDS}>>"
    )
    return warehouse.table(f"live_candles_{timeframe}", _CANDLE_KEY, schema, BY_DAY)


def signal_fills(warehouse: Warehouse) -> Table:
    """Return the table of signals, fired at ``ts``, and their fills. Fill columns are null until a fill exists."""
    schema = "signal_id BIGINT, symbol STRING, kind STRING, ts TIMESTAMP_NTZ, fill_ts TIMESTAMP_NTZ, fill_price DOUBLE"
    return warehouse.table("signal_fills", schema=schema, folders=BY_DAY)


def resample_minutes(
    warehouse: Warehouse, feed: DataFrame, timeframe: str = "5m"
) -> DataStreamWriter:
    """Return a stream writer that resamples the feed's complete one-minute rows into ``live_candles``."""
    table = live_candles(warehouse, timeframe)
    bucket = named_columns(bucket=bucket_start(timeframe_minutes(timeframe)))
    minute_aggs = named_columns(
        minutes="count(*)",
        minute_bars=f"sort_array(collect_list(struct({', '.join(_MINUTE_COLUMNS)})))",
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        def rebuild_candles(existing: DataFrame) -> DataFrame:
            minute_bars = existing.selectExpr(
                "symbol", "series", "inline(minute_bars)"
            ).unionByName(batch_df)
            grouped = get_latest_records(minute_bars, _CANDLE_KEY, "row_id").groupBy(
                "symbol", "series", *bucket
            )
            return grouped.agg(*candle_aggregates(), *minute_aggs).withColumnRenamed(
                "bucket", "ts"
            )

        table.rewrite(table.partitions_of(batch_df), rebuild_candles)

    minute_bars = feed.where(f"timeframe = '1m' AND {upstream.COMPLETE}").select(
        "symbol", "series", *_MINUTE_COLUMNS
    )
    return checkpointed(
        minute_bars.writeStream.foreachBatch(upsert_batch),
        warehouse,
        f"resample_{timeframe}",
    )


def store_bars(
    warehouse: Warehouse, feed: DataFrame, instruments: DataFrame
) -> DataStreamWriter:
    """Return a stream writer that upserts bars into the monthly store and refreshes its manifest.

    Incomplete rows and rows for unlisted instruments go to the rejects table.
    """
    store = warehouse.bar_files
    rejects = warehouse.rejects("upstream_stream", _REJECTED_ROWS_SCHEMA, BY_BATCH)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = upstream.screen(batch_df, instruments)
        rejects.rewrite(
            [str(batch_id)],
            lambda _existing: rejected_df.selectExpr("*", f"{batch_id}L AS batch_id"),
        )
        bars = to_monthly_store_schema(valid_df)
        store.rewrite(
            store.partitions_of(bars),
            lambda existing: get_latest_records(
                existing.unionByName(bars), BAR_KEY, _FEED_ORDER
            ),
        )
        refresh_manifest(warehouse)

    return checkpointed(
        feed.writeStream.foreachBatch(upsert_batch), warehouse, "store_bars"
    )


def fill_signals(
    warehouse: Warehouse, raw_signals: DataFrame, feed: DataFrame, minutes: int = 15
) -> DataStreamWriter:
    """Return a stream writer that upserts signals and their fills into ``signal_fills``.

    A signal is filled at the first five-minute spot open within ``minutes`` after it fires.
    Only the first version of a bar is used, so a correction never changes a fill.
    """
    fills = signal_fills(warehouse)
    opens = warehouse.table("bar_opens", ["symbol", "ts"], _BAR_OPENS_SCHEMA, BY_DAY)
    fill_window = f"INTERVAL {minutes} MINUTES"

    def get_partitions_for_days(days: set[str]) -> set[str]:
        return {
            name
            for name in opens.version().partitions
            if name.rpartition("/")[2] in days
        }

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_opens = batch_df.where("row_id IS NOT NULL").select(
            "symbol", "ts", "row_id", "open"
        )
        new_signals = batch_df.where("signal_id IS NOT NULL").select(*_SIGNAL_COLUMNS)
        days = fills.folders_of(
            batch_df.selectExpr(f"explode(array(ts - {fill_window}, ts)) AS ts"),
            up_to="day",
        )
        opens.rewrite(
            get_partitions_for_days(days),
            lambda existing: get_latest_records(
                existing.unionByName(new_opens), opens.key, "-row_id"
            ),
        )
        candidate_opens = opens.read(
            get_partitions_for_days({*days, *map(_day_after, days)})
        )
        fills.rewrite(
            days,
            lambda existing: _join_signal_fills(
                existing.select(*_SIGNAL_COLUMNS).unionByName(new_signals),
                candidate_opens,
                minutes,
            ),
        )

    signals = filter_valid_signals(raw_signals).selectExpr(
        "signal_id", "symbol", "kind", "fired_at AS ts"
    )
    bars = (
        feed.where("timeframe = '5m' AND series = 'spot'")
        .select("symbol", "ts", "row_id", "open")
        .dropna()
    )
    events = signals.unionByName(bars, allowMissingColumns=True)
    return checkpointed(
        events.writeStream.foreachBatch(upsert_batch), warehouse, "fill_signals"
    )


def _day_after(day: str) -> str:
    return str(
        min(date.fromisoformat(day), date.max - timedelta(days=1)) + timedelta(days=1)
    )


def _join_signal_fills(signals: DataFrame, opens: DataFrame, minutes: int) -> DataFrame:
    """Match signals to opens by an equi-join on time buckets: a fill is in the signal's bucket or the next."""
    deadline = f"(ts + INTERVAL {minutes} MINUTES)"
    buckets = f"explode(array({bucket_start(minutes)}, {bucket_start(minutes, deadline)})) AS bucket"
    bucketed_opens = opens.selectExpr(
        "symbol", f"{bucket_start(minutes)} AS bucket", "ts AS bar_ts", "open"
    )
    window_filter = f"FILTER (WHERE bar_ts > ts AND bar_ts <= {deadline})"
    return (
        signals.selectExpr("*", buckets)
        .join(bucketed_opens, ["symbol", "bucket"], "left")
        .groupBy(*_SIGNAL_COLUMNS)
        .agg(
            *named_columns(
                fill_ts=f"min(bar_ts) {window_filter}",
                fill_price=f"min_by(open, bar_ts) {window_filter}",
            )
        )
        .repartitionByRange(
            get_shuffle_partitions(signals.sparkSession), "ts", "signal_id"
        )
    )
