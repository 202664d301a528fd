"""Tests for streaming restarts and replays. The final output tables are compared with SQL in another module."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from barspark.indicators.standard import standard_indicators
from barspark.schemas import BAR_COLUMNS, INPUT_SCHEMAS
from barspark.session import new_scratch_path
from barspark.streaming import feed, live_series
from barspark.streaming.replay import (
    run_available_now,
    run_replays,
    compute_series_boundaries,
    stage_replay,
)
from tests.support import (
    MONDAY,
    assert_same_rows,
    bar,
    make_bars_from_closes,
    make_feed_row,
    make_input_df,
    run_with_crash_and_retry,
    values,
)

MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)


class FileStreamInput:
    def __init__(self, spark, base_dir, name):
        self.spark = spark
        self.name = name
        self.path = base_dir / name
        self.path.mkdir()
        self.stream = spark.readStream.schema(INPUT_SCHEMAS[name]).parquet(
            str(self.path)
        )

    def add(self, rows):
        make_input_df(self.spark, self.name, rows).write.mode("append").parquet(
            str(self.path)
        )


def test_late_correction_can_lower_candle_high(spark, warehouse, tmp_path):
    source = FileStreamInput(spark, tmp_path, "upstream_bars")
    spike = make_feed_row(1, MONDAY, 90, timeframe="1m")
    normal = make_feed_row(2, MONDAY + MINUTE, 10, timeframe="1m")
    for rows, expected_high in [
        ([spike, normal], 91),
        ([make_feed_row(3, MONDAY, 11, timeframe="1m")], 12),
        ([spike], 12),
    ]:
        source.add(rows)
        run_available_now(feed.resample_minutes(warehouse, source.stream))
        assert values(feed.live_candles(warehouse).read(), "high", "minutes") == [
            (expected_high, 2)
        ]


def test_replay_batches_respect_per_series_row_limit_on_skewed_data(spark):
    hot_key_rows = make_bars_from_closes(
        range(600), MONDAY - 200 * DAY, step=timedelta(hours=2), symbol="HOT"
    )
    recent_rows = [
        row
        for i in range(60)
        for row in make_bars_from_closes(range(40), symbol=str(i))
    ]
    bars = make_input_df(spark, "ohlc_bars", hot_key_rows + recent_rows)
    replay = stage_replay(bars, "ts", compute_series_boundaries(bars, 100))
    symbol_counts = []
    writer = replay.stream.writeStream.foreachBatch(
        lambda rows, _: symbol_counts.extend(rows.groupBy("symbol").count().collect())
    )
    run_replays(
        writer.option("checkpointLocation", new_scratch_path(spark, "progress")),
        [replay],
    )
    sizes = [row["count"] for row in symbol_counts]
    assert max(sizes) <= 100 and sum(sizes) == 3000


def test_signal_fills_recover_from_crash_between_commits(
    spark, warehouse, tmp_path, monkeypatch
):
    signals = FileStreamInput(spark, tmp_path, "external_signals")
    bars = FileStreamInput(spark, tmp_path, "upstream_bars")
    signals.add([{"signal_id": 1, "symbol": "A", "kind": "entry", "fired_at": MONDAY}])
    bars.add([make_feed_row(1, MONDAY + 5 * MINUTE, 7)])
    writer = feed.fill_signals(warehouse, signals.stream, bars.stream)
    run_with_crash_and_retry(
        lambda: run_available_now(writer), 1, monkeypatch, StreamingQueryException
    )
    assert values(feed.signal_fills(warehouse).read(), "signal_id", "fill_price") == [
        (1, 7)
    ]


def test_late_arriving_earlier_bar_updates_signal_fill_across_midnight(
    spark, warehouse, tmp_path
):
    signals = FileStreamInput(spark, tmp_path, "external_signals")
    bars = FileStreamInput(spark, tmp_path, "upstream_bars")
    fired_at = MONDAY.replace(hour=23, minute=55)
    signals.add(
        [{"signal_id": 1, "symbol": "A", "kind": "entry", "fired_at": fired_at}] * 2
    )
    arrivals = [(1, 20, None), (2, 15, 2), (4, 5, 4), (5, 5, 4), (3, 5, 3)]
    for row_id, offset_minutes, expected_price in arrivals:
        bars.add([make_feed_row(row_id, fired_at + offset_minutes * MINUTE, row_id)])
        run_available_now(feed.fill_signals(warehouse, signals.stream, bars.stream))
        assert values(feed.signal_fills(warehouse).read(), "fill_price") == [
            expected_price
        ]


def test_indicator_and_position_state_survives_restarts_and_skipped_bars_are_recorded(
    spark, warehouse, tmp_path
):
    source = FileStreamInput(spark, tmp_path, "ohlc_bars")
    rows = make_bars_from_closes([99, 100, 100.5, 101, 103, 104])
    late_bar = bar(MONDAY + MINUTE, 50.05, volume=2**63 - 1)
    for batch in (rows[:2], rows[1:4], [late_bar, *rows[3:], rows[5]]):
        source.add(batch[::-1])
        run_available_now(
            live_series.append_stream(
                warehouse, "indicators", live_series.live_indicators(source.stream)
            )
        )
        run_available_now(
            live_series.append_stream(
                warehouse, "trades", live_series.live_trades(source.stream)
            )
        )

    expected = standard_indicators(make_input_df(spark, "ohlc_bars", rows))
    assert_same_rows(live_series.read_results(warehouse, "indicators"), expected)
    assert values(
        live_series.read_results(warehouse, "trades"), "entry_price", "exit_price"
    ) == [(100, 103)]
    expected_skipped = make_input_df(
        spark, "ohlc_bars", [late_bar, *rows[1::2]]
    ).select(*BAR_COLUMNS)
    for name in ("indicators", "trades"):
        assert_same_rows(live_series.read_skipped(warehouse, name), expected_skipped)
