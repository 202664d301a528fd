"""Queries that replay the tables in ``data_dir`` through the streaming jobs and return the final output tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barspark.operators.timeline import chunk_rows
from barspark.schemas import BAR_COLUMNS, BAR_KEY, OHLCV
from barspark.sources.inputs import read_bars, read_input
from barspark.sources.layouts import BY_MONTH_AND_DAY
from barspark.sources.warehouse import Warehouse
from barspark.streaming import feed, live_series
from barspark.streaming.replay import (
    Replay,
    compute_quantile_boundaries,
    run_replays,
    compute_series_boundaries,
    stage_replay,
)


def _stage_by_arrival_time(
    spark: SparkSession, data_dir: str, table_name: str
) -> Replay:
    df = read_input(spark, data_dir, table_name)
    return stage_replay(
        df, "received_at", compute_quantile_boundaries(df, "received_at")
    )


def _replay_bars(
    spark: SparkSession,
    data_dir: str,
    sink_name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replay the bars in time order, using enough slices to keep the row count per series and batch small."""
    bars = read_bars(spark, data_dir).select(*BAR_COLUMNS)
    boundaries = [
        *compute_quantile_boundaries(bars, "ts"),
        *compute_series_boundaries(bars, chunk_rows(spark)),
    ]
    warehouse = Warehouse.scratch(spark)
    replay = stage_replay(bars, "ts", boundaries)
    output_df = transform(replay.stream)
    run_replays(live_series.append_stream(warehouse, sink_name, output_df), [replay])
    return live_series.read_results(warehouse, sink_name, output_df.schema)


def stream_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute candles resampled incrementally from the one-minute feed."""
    warehouse = Warehouse.scratch(spark)
    replay = _stage_by_arrival_time(spark, data_dir, "upstream_bars")
    run_replays(feed.resample_minutes(warehouse, replay.stream), [replay])
    return feed.live_candles(warehouse).read().drop("minute_bars")


def stream_bar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly bar store after upserting the live feed into it."""
    warehouse = Warehouse.scratch(spark, BY_MONTH_AND_DAY)
    replay = _stage_by_arrival_time(spark, data_dir, "upstream_bars")
    run_replays(
        feed.store_bars(
            warehouse, replay.stream, read_input(spark, data_dir, "instruments")
        ),
        [replay],
    )
    return warehouse.bar_files.read(with_month=True).select(
        *BAR_KEY, "row_id", *OHLCV, "month"
    )


def stream_signal_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each webhook signal with its fill from the live feed, if one occurs within 15 minutes."""
    warehouse = Warehouse.scratch(spark)
    signals, bars = (
        _stage_by_arrival_time(spark, data_dir, name)
        for name in ("external_signals", "upstream_bars")
    )
    run_replays(
        feed.fill_signals(warehouse, signals.stream, bars.stream), [signals, bars]
    )
    return feed.signal_fills(warehouse).read().withColumnRenamed("ts", "fired_at")


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve standard indicators, computed incrementally as bars arrive."""
    return _replay_bars(spark, data_dir, "live_indicators", live_series.live_indicators)


def stream_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark strategy's trades for every series, each emitted when it closes."""
    return _replay_bars(spark, data_dir, "live_trades", live_series.live_trades)
