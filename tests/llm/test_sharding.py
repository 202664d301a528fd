import math
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from barspark.llm.queries import shard_listing
from barspark.llm.sharding import assign_shards, compute_shard, write_shards
from tests.llm.support import collect_by_doc_id, read_sample_rows, table
from tests.support import values


def has_contiguous_slots(assignments):
    sizes = Counter(shard for shard, _ in assignments)
    return sorted(assignments) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_compute_shard_matches_reference_rendezvous_hashing(spark):
    def rendezvous_score(key, shard):
        """Compute the weighted score. Spark seeds each argument's hash with the previous hash, starting from 42."""
        hashed = xxhash.xxh64_intdigest(
            shard.to_bytes(4, "little"), xxhash.xxh64_intdigest(str(key).encode(), 42)
        )
        return -weights[shard] / math.log(hashed / 2**64)

    weights = [1, 2.5, 0, 1, 4]
    actual = values(
        spark.range(-500, 500).withColumn("shard", compute_shard(F.col("id"), weights)),
        "id",
        "shard",
    )
    assert actual == [
        (key, max(range(5), key=lambda shard: rendezvous_score(key, shard)))
        for key in range(-500, 500)
    ]


def test_shard_sizes_match_weights_and_resharding_moves_minimal_keys(spark):
    layouts = [[1, 2, 1], [1, 2, 1, 4], [1, 0, 1]]
    rows = (
        spark.range(20_000)
        .select(*(compute_shard(F.col("id"), weights) for weights in layouts))
        .collect()
    )
    for i, weights in enumerate(layouts):
        sizes = Counter(row[i] for row in rows)
        fractions = [sizes[shard] / len(rows) for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.015
        )
    assert all(
        after_add in (before, 3) and (after_remove == before or before == 1)
        for before, after_add, after_remove in rows
    )


def test_slots_are_contiguous_and_deterministic_with_null_and_hot_keys(spark):
    input_df = table(
        spark,
        "source STRING, n BIGINT, slot STRING",
        [([None, "hot", str(n)][n % 3], n) for n in range(900)],
    )
    sharded_df, repartitioned_df = (
        assign_shards(df, 3, "source", ["n"])
        for df in (input_df, input_df.repartition(5))
    )
    assert sharded_df.columns == ["source", "n", "shard", "slot"]
    assignments = values(sharded_df, "n", "shard", "slot")
    assert assignments == values(repartitioned_df, "n", "shard", "slot")
    assert (
        has_contiguous_slots([row[1:] for row in assignments])
        and len({shard for _, shard, _ in assignments[::3]}) == 1
    )


def test_write_shards_splits_each_shard_into_files_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(5000), [3, 0, 1], "id"), str(tmp_path / "shards")
    )
    files_by_shard = {
        folder.name: sorted(folder.glob("*.parquet"))
        for folder in tmp_path.glob("shards/shard=*")
    }
    assert {name: len(files) for name, files in files_by_shard.items()} == {
        "shard=0": 6,
        "shard=2": 2,
    }
    for files in files_by_shard.values():
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_write_shards_accepts_empty_input_and_rejects_existing_path(spark, tmp_path):
    empty_df = assign_shards(spark.range(0), 4, "id")
    assert write_shards(empty_df, str(tmp_path / "new")).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_shards(empty_df, str(tmp_path))


@pytest.mark.parametrize("weights", [0, [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        compute_shard(F.col("id"), weights)


def test_shard_listing_round_trips_all_sample_texts(spark, sample_dir):
    listing = shard_listing(spark, sample_dir)
    texts = [row["text"].encode() for row in read_sample_rows(sample_dir)]
    assert collect_by_doc_id(listing, "size", "text_crc32", "law") == [
        (len(text) + 1, zlib.crc32(text), "key") for text in texts
    ]
    assert has_contiguous_slots(collect_by_doc_id(listing, "shard", "slot"))
    assert all(
        grown_shard in (shard, 16)
        for shard, grown_shard in collect_by_doc_id(listing, "shard", "grown_shard")
    )
