import random
from datetime import timedelta

import pytest

from barspark.functions.clock import timeframe_minutes
from barspark.operators.components import connected_components
from barspark.operators.merge import upsert
from barspark.operators.range_join import RANGES_PER_BUCKET, join_ranges
from tests.support import MONDAY, make_bars_from_closes, make_input_df, values


def test_range_join_matches_nested_loop_when_hot_key_spans_many_buckets(spark):
    rng = random.Random(2)
    bars = [
        row
        for symbol in "AB"
        for row in make_bars_from_closes(
            range(30), step=timedelta(days=3), symbol=symbol
        )
    ]
    ranges = [
        (
            range_id,
            rng.choice("AAAAABC"),
            *(MONDAY + timedelta(days=rng.randrange(-10, 100)) for _ in range(2)),
        )
        for range_id in range(12 * RANGES_PER_BUCKET)
    ]
    schema = "id INT, symbol STRING, range_start TIMESTAMP_NTZ, range_end TIMESTAMP_NTZ"
    joined_df = join_ranges(
        make_input_df(spark, "ohlc_bars", bars),
        spark.createDataFrame(ranges, schema),
        ["id"],
        ["symbol"],
    )
    assert values(joined_df, "id", "ts") == [
        (range_id, row["ts"])
        for range_id, symbol, start, end in ranges
        for row in bars
        if row["symbol"] == symbol and start <= row["ts"] < end
    ]


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    edges = [(node, node + 1) for node in range(99)] + [
        (100, leaf) for leaf in range(101, 130)
    ]
    labels = connected_components(
        spark.range(131).toDF("node"), spark.createDataFrame(edges, "a LONG, b LONG")
    )
    components = labels.groupBy("component").agg({"node": "collect_list"}).collect()
    assert sorted(sorted(row[1]) for row in components) == [
        list(range(100)),
        list(range(100, 130)),
        [130],
    ]


@pytest.mark.parametrize("timeframe", ["", "m", "0m", "5x", "2d", "-5m"])
def test_invalid_timeframes_are_rejected(timeframe):
    with pytest.raises(ValueError):
        timeframe_minutes(timeframe)


def test_upsert_writes_supplied_columns_including_nulls_and_rejects_unknown_columns(
    spark,
):
    target_df = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "y")], "id INT, one STRING, two STRING"
    )
    source_df = spark.createDataFrame([(2, None), (3, "c")], "id INT, one STRING")
    assert values(upsert(target_df, source_df, ["id"]), "id", "one", "two") == [
        (1, "a", "x"),
        (2, None, "y"),
        (3, "c", None),
    ]
    with pytest.raises(ValueError, match="three"):
        upsert(target_df, source_df.toDF("id", "three"), ["id"])
