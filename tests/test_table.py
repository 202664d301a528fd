import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barspark.operators.range_join import RangeTable
from barspark.plans.bar_store import to_monthly_store_schema, replace_months
from barspark.sources.files import HadoopFileStore
from barspark.sources.layouts import BY_SYMBOL_AND_MONTH
from barspark.sources.warehouse import Warehouse
from tests.awkward_tables import EDGE_CASE_SYMBOLS
from tests.support import (
    MONDAY,
    bar,
    make_bars_from_closes,
    make_input_df,
    ranges,
    values,
)

MAY = datetime(2025, 5, 5, 10)
JULY = datetime(2025, 7, 1)


def read_range(table, start, end, symbols):
    ranges_df = ranges(table.spark, [(symbol, start, end) for symbol in symbols])
    return RangeTable(ranges_df, ["request_id"]).rows_for(
        table.read_with_folders(), with_history=False
    )


def test_upsert_rewrites_only_affected_partitions_with_snapshot_isolation(
    spark, warehouse
):
    table = warehouse.bars
    table.overwrite(make_input_df(spark, "ohlc_bars", [bar(MAY, 1), bar(MONDAY, 2)]))
    before = table.version().partitions
    snapshot_df = table.read()

    table.upsert(make_input_df(spark, "ohlc_bars", [bar(MONDAY, 3), bar(JULY, 4)]))
    after = table.version().partitions
    assert after["5m/2025-05"] == before["5m/2025-05"] != after["5m/2025-06"]
    assert values(table.read(), "close") == [1, 3, 4]
    assert values(snapshot_df, "close") == [1, 2]


def test_upsert_rewrites_only_affected_symbol_bucket(spark, tmp_path):
    rows = [
        bar(MONDAY, 1, symbol=symbol) for symbol in (*EDGE_CASE_SYMBOLS, *"ABCDEFGH")
    ]
    Warehouse(spark, str(tmp_path), symbol_buckets=4).bars.overwrite(
        make_input_df(spark, "ohlc_bars", rows)
    )
    table = Warehouse(spark, str(tmp_path)).bars
    before = table.version()
    table.upsert(make_input_df(spark, "ohlc_bars", [bar(MONDAY, 2, symbol="ÖL 30")]))

    assert (
        len(table.version().partitions),
        len(table.version().changed_since(before)),
    ) == (4, 1)
    assert table.read().count() == len(rows)
    assert values(read_range(table, MAY, JULY, ["ÖL 30", "it's"]), "close") == [1, 2]


def test_bucket_count_is_independent_of_shuffle_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2000)
    assert (
        Warehouse(session, str(tmp_path)).bars.version()
        == Warehouse(spark, str(tmp_path)).bars.version()
    )


def test_append_preserves_existing_files(spark, warehouse):
    table = warehouse.bars
    table.overwrite(make_input_df(spark, "ohlc_bars", [bar(MAY, 1), bar(MONDAY, 2)]))
    (existing_entry,) = table.version().partitions["5m/2025-06"]
    table.append(make_input_df(spark, "ohlc_bars", [bar(MONDAY, 3, symbol="B")]))
    assert table.version().partitions["5m/2025-06"][:-1] == [existing_entry]
    assert values(table.read(), "close") == [1, 2, 3]


def test_crash_before_commit_leaves_table_unchanged(spark, warehouse, monkeypatch):
    def simulate_crash(*_):
        raise KeyboardInterrupt

    table = warehouse.bars
    table.overwrite(make_input_df(spark, "ohlc_bars", [bar(MAY, 1), bar(MONDAY, 2)]))
    updates_df = make_input_df(spark, "ohlc_bars", [bar(MAY, 5), bar(MONDAY, 6)])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(HadoopFileStore, "rename", simulate_crash)
        table.upsert(updates_df)
    assert values(table.read(), "close") == [1, 2]

    table.upsert(updates_df)
    assert values(table.read(), "close") == [5, 6]


def test_concurrent_write_conflict_raises_and_preserves_first_commit(spark, warehouse):
    table = warehouse.bars
    df = make_input_df(spark, "ohlc_bars", [bar(MAY, 1)])

    def simulate_concurrent_write(_existing_df):
        table.overwrite(make_input_df(spark, "ohlc_bars", [bar(MAY, 2)]))
        return df

    with pytest.raises(FileExistsError):
        table.rewrite([], simulate_concurrent_write)
    assert values(table.read(), "close") == [2]


def test_create_tables_is_idempotent_and_overwrite_rejects_missing_columns(
    spark, warehouse
):
    df = make_input_df(spark, "ohlc_bars", [bar(MAY, 1)])
    assert warehouse.bars.read().dtypes == df.dtypes
    warehouse.bars.overwrite(df)
    assert warehouse.bars.path not in warehouse.create_tables()
    assert warehouse.create_tables() == []
    assert (
        warehouse.indicators.version().number == 1
        and warehouse.bars.read().count() == 1
    )
    with pytest.raises(ValueError, match="volume"):
        warehouse.bars.overwrite(df.drop("volume"))


def test_symbol_partitions_support_edge_case_symbols_and_are_sorted_and_pruned(
    spark, tmp_path
):
    rows = [
        row
        for symbol in EDGE_CASE_SYMBOLS
        for row in make_bars_from_closes(
            range(40), step=timedelta(days=1), symbol=symbol
        )
    ]
    unsorted_df = make_input_df(
        spark, "ohlc_bars", random.Random(3).sample(rows, len(rows))
    )
    Warehouse(spark, str(tmp_path), BY_SYMBOL_AND_MONTH).bar_files.overwrite(
        to_monthly_store_schema(unsorted_df)
    )

    files = list(
        Path(tmp_path).glob(
            "bar_files/*/timeframe_dir=5m/month=*/symbol_dir=*/*.parquet"
        )
    )
    assert len(files) == 2 * len(EDGE_CASE_SYMBOLS)
    for file in files:
        timestamps = pq.ParquetFile(file).read()["ts"].to_pylist()
        assert timestamps == sorted(timestamps)

    reopened_table = Warehouse(spark, str(tmp_path)).bar_files
    for symbol in EDGE_CASE_SYMBOLS:
        actual = read_range(
            reopened_table, MONDAY, MONDAY + timedelta(days=2), [symbol]
        )
        assert values(actual, "symbol", "close") == [(symbol, 0), (symbol, 1)]

    # Corrupt the files for other symbols and months so the read only succeeds if their partitions are pruned.
    for file in files:
        if "month=2025-06/symbol_dir=007/" not in str(file):
            file.write_bytes(b"damaged on purpose")
    assert (
        read_range(reopened_table, MONDAY, MONDAY + timedelta(days=5), ["007"]).count()
        == 5
    )


def test_version_metadata_and_partition_names_do_not_grow_with_symbol_count(
    spark, tmp_path
):
    metadata_sizes = []
    for symbol_count in (1, 2000):
        table = Warehouse(
            spark, str(tmp_path / f"of{symbol_count}"), BY_SYMBOL_AND_MONTH
        ).bar_files
        df = to_monthly_store_schema(
            make_input_df(
                spark,
                "ohlc_bars",
                [bar(MONDAY, 1, symbol=f"S{n}") for n in range(symbol_count)],
            )
        )
        replace_months(table, df)
        assert table.partitions_of(df) == table.months_of(df) == {"5m/2025-06"}
        metadata_sizes.append(
            sum(file.stat().st_size for file in Path(table.path, "versions").iterdir())
        )
    assert metadata_sizes[0] == metadata_sizes[1]
    assert values(read_range(table, MAY, JULY, ["S7", "S1999"]), "symbol") == [
        "S1999",
        "S7",
    ]
