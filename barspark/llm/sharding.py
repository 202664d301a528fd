"""Weighted shard assignment using rendezvous hashing (Thaler and Ravishankar, 1998).

Each key is scored against every shard and assigned to the one with the highest score. A score depends
only on the key, the shard id and the shard's weight. Adding a shard therefore moves records only into
the new shard, and changing one weight moves records only into or out of that shard.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barspark.llm.inputs import quoted
from barspark.operators.lookup import with_join_hint
from barspark.session import get_shuffle_partitions


def compute_shard(key: Column, weights: int | Sequence[float]) -> Column:
    """Return the shard id for ``key``, given per-shard weights or a number of equally weighted shards.

    A weight of zero disables a shard without renumbering the others. Keys are hashed as strings, so
    widening their type does not change the assignment. Null is a valid key.
    """

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = _hash_to_unit_interval(F.xxhash64(key.cast("string"), shard))
        return F.struct((-weight / F.log(uniform)).alias("lot"), shard.alias("shard"))

    return F.array_max(F.transform(F.lit(_resolve_weights(weights)), score_shard))[
        "shard"
    ]


def assign_shards(
    df: DataFrame,
    weights: int | Sequence[float],
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key and ``tie_breakers``, giving each shard a deterministic
    pseudorandom order. Pass tie breakers if the key is not unique; rows that still tie get adjacent
    slots in arbitrary order. Existing ``shard`` or ``slot`` columns are replaced. Values in other
    columns, including null or large ones, do not affect the assignment. Empty input gives an empty
    result. Shards are split into hash ranges with one partition each, so a single task processes a
    whole shard only if it is small.
    """
    weights, key_cols = _resolve_weights(weights), [
        F.col(quoted(name)) for name in (key, *tie_breakers)
    ]
    partitions_per_weight = get_shuffle_partitions(df.sparkSession) / sum(weights)
    partition_counts = [math.ceil(weight * partitions_per_weight) for weight in weights]
    first_partition, shard_partitions = (
        F.lit(values)[F.col("shard")]
        for values in ([0, *accumulate(partition_counts)], partition_counts)
    )
    assigned_df = df.select(
        F.struct(*map(quoted, df.drop("shard", "slot").columns)).alias("record"),
        compute_shard(key_cols[0], weights).alias("shard"),
        F.struct(
            _hash_to_unit_interval(F.xxhash64(*key_cols)).alias("lot"),
            F.struct(*key_cols),
        ).alias("place"),
    ).withColumn(
        "stretch", first_partition + (F.col("place.lot") * shard_partitions).cast("int")
    )

    partition_offsets = (
        assigned_df.groupBy("shard", "stretch")
        .count()
        .selectExpr(
            "stretch",
            "sum(count) OVER (PARTITION BY shard ORDER BY stretch) - count AS start",
        )
    )
    row_in_partition = F.row_number().over(
        Window.partitionBy("stretch").orderBy("place")
    )
    return (
        assigned_df.join(
            with_join_hint(partition_offsets, at_most=sum(partition_counts)), "stretch"
        )
        .repartitionById(sum(partition_counts), "stretch")
        .select(
            "record.*", "shard", (F.col("start") + row_in_partition - 1).alias("slot")
        )
    )


def write_shards(df: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, and read it back.

    Reading a shard's files in name order yields its rows in slot order. Fails if ``path`` already exists.
    """
    df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted, df.columns))
    )


def _resolve_weights(weights: int | Sequence[float]) -> list[float]:
    weights = (
        [1.0] * weights
        if isinstance(weights, int)
        else [float(weight) for weight in weights]
    )
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    return weights


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash uniformly to the open interval (0, 1)."""
    return (F.shiftrightunsigned(hash_col, 16) + 0.5) / 2.0**48
