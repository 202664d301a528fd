"""Tests for job side effects on the warehouse: rejected records, manifests, reruns and restarts."""

from datetime import datetime, timedelta

import pytest

from barspark.indicators.standard import standard_indicators
from barspark.plans import bar_store
from barspark.settings import RUN_DATE
from barspark.sources.layouts import (
    BY_MONTH,
    BY_MONTH_AND_DAY,
    BY_SYMBOL_AND_MONTH,
    with_symbol_buckets,
)
from tests.support import (
    MONDAY,
    bar,
    make_feed_row,
    make_input_df,
    ranges,
    values,
)

APRIL = datetime(2025, 4, 7, 10)
MAY = datetime(2025, 5, 5, 10)
DAY = timedelta(days=1)

LAYOUTS = [
    BY_MONTH,
    BY_SYMBOL_AND_MONTH,
    BY_MONTH_AND_DAY,
    with_symbol_buckets(BY_MONTH_AND_DAY, 3),
]
parametrize_layouts = pytest.mark.parametrize("layout", LAYOUTS, ids="-".join)


def lines(spark, *raw_lines):
    rows = [
        {"line_id": line_id, "file_name": "a.csv", "line": line}
        for line_id, line in enumerate(raw_lines)
    ]
    return make_input_df(spark, "csv_lines", rows)


def test_csv_import_overwrites_table_and_quarantines_invalid_lines(spark, warehouse):
    bar_store.import_csv(warehouse, lines(spark, "OLD,2025-05-02 09:15:00,1,1,1,1,1"))
    replacement_df = lines(
        spark,
        "symbol,timestamp",
        "A,2025-06-02 09:15:00,1,1,1,1,1",
        "A,2025-06-02 09:1",
    )
    assert [bar_store.import_csv(warehouse, replacement_df) for _ in range(2)] == [1, 1]
    assert values(warehouse.imported_bars.read(), "symbol") == ["A"]
    assert values(warehouse.rejects("csv_lines").read(), "line_id") == [2]


def test_invalid_line_does_not_replace_or_merge_with_valid_line_for_same_minute(
    spark, warehouse
):
    overflow_line = f"A,2025-06-02 09:15:00,9,9,9,9,{2**63}"
    bar_store.import_csv(
        warehouse,
        lines(
            spark,
            "A,2025-06-02 09:15:00,1,1,1,1,7",
            overflow_line,
            overflow_line,
            "",
            "",
        ),
    )
    assert values(warehouse.imported_bars.read(), "high", "volume") == [(1, 7)]
    assert values(warehouse.rejects("csv_lines").read(), "line_id") == [1, 2, 3, 4]
    assert warehouse.rejects("csv_candles").read().isEmpty()


@pytest.mark.parametrize(
    "chosen", [{"days_back": 3}, {"start": MONDAY + 9 * DAY}, {"end": MONDAY + 2 * DAY}]
)
def test_partial_month_export_preserves_existing_bars(spark, warehouse, chosen):
    rows = [make_feed_row(day, MONDAY + day * DAY, day) for day in range(25)]
    bar_store.store_months(warehouse, make_input_df(spark, "ohlc_bars", rows[:20]))
    bar_store.export_bars(
        warehouse,
        make_input_df(spark, "upstream_bars", rows),
        datetime(2025, 6, 22),
        **chosen,
    )
    assert values(warehouse.bar_files.read(), "row_id") == list(range(20))


def test_candle_with_volume_overflow_is_quarantined(spark, warehouse):
    max_long = 2**63 - 1
    volumes = {
        "09:15": max_long,
        "09:16": max_long,
        "09:20": max_long,
        "09:21": max_long,
        "09:22": -max_long,
        "09:25": -max_long,
        "09:26": -1,
    }
    csv_lines = (
        f"A,2025-06-02 {time}:00,1,1,1,1,{volume}" for time, volume in volumes.items()
    )
    assert bar_store.import_csv(warehouse, lines(spark, *csv_lines)) == 2
    assert values(warehouse.imported_bars.read(), "volume") == [-max_long - 1, max_long]
    assert values(warehouse.rejects("csv_candles").read(), "ts") == [MONDAY]


def test_upsert_is_idempotent_and_records_rejection_reasons(spark, warehouse):
    rows = [
        make_feed_row(1, MAY, 1),
        make_feed_row(2, MAY, 2),
        make_feed_row(3, MAY, 3, open=None),
        make_feed_row(4, MAY, 4, symbol="a"),
    ]
    instruments = make_input_df(spark, "instruments", [{"symbol": "A"}])
    for _ in range(2):
        bar_store.upsert_bars(
            warehouse,
            make_input_df(spark, "upstream_bars", rows),
            instruments,
            RUN_DATE,
        )
        assert values(warehouse.bars.read(), "close") == [2]
    rejected_df = warehouse.rejects("upstream_bars").read()
    assert values(rejected_df, "row_id", "reason") == [
        (3, "incomplete"),
        (4, "unlisted_symbol"),
    ]


def test_delete_is_idempotent_and_can_empty_a_month_or_the_whole_table(
    spark, warehouse
):
    warehouse.bars.overwrite(
        make_input_df(
            spark,
            "ohlc_bars",
            [bar(MAY, 1), bar(MONDAY, 2), bar(MONDAY, 3, symbol="B")],
        )
    )
    keys = spark.createDataFrame([("A", "5m")] * 2, "symbol STRING, timeframe STRING")
    assert values(bar_store.delete_bars(warehouse, keys), "deleted_rows") == [2]
    assert bar_store.delete_bars(warehouse, keys).isEmpty()
    assert values(bar_store.delete_bars(warehouse), "symbol") == ["B"]
    assert warehouse.bars.read().isEmpty()


def test_register_symbols_is_idempotent(spark, warehouse):
    feed = make_input_df(
        spark,
        "upstream_bars",
        [make_feed_row(1, MAY, 1), make_feed_row(2, MAY, 1, symbol=None)],
    )
    results = [
        values(
            bar_store.register_symbols(warehouse, [feed], run_date),
            "inserted",
            "created_at",
        )
        for run_date in (MAY, MONDAY)
    ]
    assert results == [[(True, MAY)], [(False, MAY)]]
