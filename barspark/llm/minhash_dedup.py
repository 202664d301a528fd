"""Clusters near-duplicate documents using SuperMinHash LSH banding, exact verification and union-find.

Text is tokenised on ASCII whitespace and A to Z are lowercased. Each text is represented by its set of
``width``-word shingles, or by a single shingle if it has fewer words. Text that is null or has no words
gives an empty set and never matches. Each row is compared on its own full text, even if its id is
null or duplicated. Other columns are ignored, and empty input gives empty results.

Identical sets are deduplicated first, and only sets that share a *bucket* (one hash value of one band)
are shuffled. The pairs in a bucket are never enumerated. A bucket's most central set is its *pivot*, and
buckets with the same pivot form a *cell*. Cells are verified in *tiles* of bounded size, in two passes:

1. Each set is compared with its best pivot and one partition of that pivot's cell. This resolves
   nearly all duplicates.
2. In cells that still contain several components, sets outside the largest are compared with the whole
   cell, unless too few of their shingles occur in other components to reach the threshold.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from barspark.functions.columns import named_columns
from barspark.llm.batches import map_texts
from barspark.llm.inputs import MIN_ROW_KEY_SQL, ROW_KEY_SQL, select_one_row_per_key
from barspark.llm.ragged import list_array, list_values, offsets_to_row_indices
from barspark.llm.shingle_sets import compute_fingerprint_sets
from barspark.llm.super_minhash import Banding, choose_banding, compute_signatures
from barspark.llm.thresholds import ceiling, threshold_to_fraction, sql_ceiling
from barspark.operators.components import connected_components
from barspark.operators.lookup import with_join_hint
from barspark.session import (
    checkpoint,
    checkpoint_narrow,
    with_unique_id,
    materialize_narrow,
)

SHINGLE_WORDS = 4
THRESHOLD = 0.8
MISS_RATE = 1e-7
MAX_SLOTS = 256

# Target number of sets per cell partition; partitions hold fewer if sets exceed the typical shingle count.
SETS_PER_PART = 256
_TYPICAL_SHINGLE_COUNT = 1024
_SHINGLES_PER_PRODUCT = 4096


class MinHashDedup:
    """Clusters the near-duplicates in ``docs`` once and exposes the results through ``groups`` and ``survivors``.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. Links are
    verified on the full sets, so there are no false positives. Banding is chosen, within ``max_slots``, for a
    false negative rate of ``miss_rate`` exactly at the threshold; the rate is far lower for more similar pairs.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        width: int = SHINGLE_WORDS,
        miss_rate: float = MISS_RATE,
        max_slots: int = MAX_SLOTS,
        part_sets: int = SETS_PER_PART,
    ) -> None:
        self._docs = docs
        self._threshold = threshold_to_fraction(threshold)
        self._part_sets = part_sets
        texts = docs.selectExpr(f"{ROW_KEY_SQL} AS row_key", "text")
        rows = checkpoint(
            _compute_lsh_buckets(
                texts, width, choose_banding(threshold, miss_rate, max_slots)
            )
        )
        rows_by_digest = rows.where("size > 0").groupBy("digest", "size")
        distinct_sets = rows_by_digest.agg(
            *named_columns(
                row_key=MIN_ROW_KEY_SQL, buckets="first(buckets)", copies="count(*)"
            )
        )
        sets = with_unique_id(distinct_sets, "set_id", free_shuffles=True)

        members = self._cell_members(sets)
        candidates = members.where("cell = home").select("set_id")
        self._shingles = _recompute_shingles(
            sets.join(candidates, "set_id"), texts, width
        )
        labels = materialize_narrow(
            connected_components(
                candidates.toDF("node"), self._links_around_pivots(members)
            )
        )
        labelled_members = members.join(labels.toDF("set_id", "label"), "set_id")
        labels = connected_components(labels, self._remaining_links(labelled_members))
        self._rows = _with_group_representatives(
            rows, sets.join(labels.toDF("set_id", "label"), "set_id", "left")
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

        ``component_id`` is the minimum id in the connected component, and is null only if all its ids are.
        The row with that id is kept; if several texts share the id, only one of them is kept.
        """
        return self._rows.selectExpr(
            "row_key.doc_id",
            "size AS n_shingles",
            "leader.doc_id AS component_id",
            "row_key = leader AS kept",
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated rows with all columns, resolving duplicate keys with ``select_one_row_per_key``."""
        return select_one_row_per_key(self._docs, self._rows.where("row_key = leader"))

    def _cell_members(self, sets: DataFrame) -> DataFrame:
        """Return one row per set and ``cell`` for sets that share a bucket; ``home`` is the cell of the best pivot.

        A set's centrality is the total size of its shared buckets. Among many edited copies of one text,
        this selects the original, since the copies are more similar to it than to each other.
        """
        postings = sets.selectExpr("set_id", "explode(buckets) AS bucket")
        shared_buckets = checkpoint(
            postings.groupBy("bucket").count().where("count > 1"), free_shuffles=True
        )
        candidates = postings.join(shared_buckets.hint("merge"), "bucket").groupBy(
            "set_id"
        )
        candidates = checkpoint_narrow(
            candidates.agg(
                *named_columns(buckets="collect_list(bucket)", centrality="sum(count)")
            )
        )
        candidate_postings = candidates.selectExpr(
            "set_id", "centrality", "explode(buckets) AS bucket"
        )
        pivots = checkpoint_narrow(
            candidate_postings.groupBy("bucket").agg(
                *named_columns(pivot="max(struct(centrality, set_id))")
            )
        )
        return checkpoint_narrow(
            candidate_postings.join(pivots.hint("merge"), "bucket")
            .groupBy("set_id")
            .agg(*named_columns(pivots="collect_set(pivot)"))
            .join(sets.select("set_id", "size"), "set_id")
            .selectExpr(
                "set_id",
                "size",
                f"least(ceil(size / {_TYPICAL_SHINGLE_COUNT}), {self._part_sets}) AS weight",
                "array_max(pivots).set_id AS home",
                "explode(pivots.set_id) AS cell",
            )
        )

    def _links_around_pivots(self, members: DataFrame) -> DataFrame:
        primary_members = members.where("cell IN (home, set_id)")
        cells = (
            primary_members.groupBy("cell")
            .agg(*named_columns(parts=self._parts("sum(weight)"), sets="count(*)"))
            .where("sets > 1")
        )
        tile_sql = "explode(IF(set_id = cell, sequence(0L, parts - 1), array(pmod(xxhash64(set_id), parts)))) AS tile"
        members_with_counts = primary_members.join(with_join_hint(cells), "cell")
        return self._verified(
            members_with_counts.selectExpr(
                "cell", "set_id", "set_id AS label", tile_sql
            )
        )

    def _remaining_links(self, members: DataFrame) -> DataFrame:
        """Compare each partition of the sets outside a cell's largest component with every other partition of the cell."""
        unresolved_cells = (
            members.groupBy("cell", "label")
            .agg(*named_columns(weight="sum(weight)", size="min(size)"))
            .groupBy("cell")
            .agg(
                *named_columns(
                    labels="count(*)",
                    largest="max(struct(weight, label))",
                    least_size="min(size)",
                )
            )
            .where("labels > 1")
        )
        members = checkpoint_narrow(
            members.join(with_join_hint(unresolved_cells), "cell")
        )
        candidates = checkpoint_narrow(
            self._able_to_link(members.where("label != largest.label"), members)
        )
        cells = candidates.groupBy("cell").agg(
            *named_columns(outer_parts=self._parts("sum(weight)"))
        )
        largest_parts_sql = self._parts("largest.weight")
        in_largest_sql = "label = largest.label"
        part_sql = f"IF({in_largest_sql}, outer_parts, 0) + pmod(xxhash64(set_id), IF({in_largest_sql}, {largest_parts_sql}, outer_parts))"
        other_part_sql = f"explode(sequence(0L, outer_parts + IF({in_largest_sql}, 0, {largest_parts_sql}) - 1))"
        return self._verified(
            members.where(in_largest_sql)
            .unionByName(candidates)
            .join(with_join_hint(cells), "cell")
            .select(
                "cell",
                "set_id",
                "label",
                *named_columns(part=part_sql, other_part=other_part_sql),
            )
            .where("part != other_part")
            .selectExpr(
                "cell", "set_id", "label", "sort_array(array(part, other_part)) AS tile"
            )
        )

    def _able_to_link(self, candidates: DataFrame, members: DataFrame) -> DataFrame:
        """Keep candidates with enough shingles in other components to match the smallest eligible set in their cell."""

        def explode_shingles(sets: DataFrame) -> DataFrame:
            with_shingles = (
                sets.select("set_id", "label")
                .distinct()
                .join(self._shingles.hint("merge"), "set_id")
            )
            return with_shingles.selectExpr(
                "set_id", "label", "explode(shingles) AS shingle"
            )

        shared_shingles = (
            explode_shingles(members)
            .groupBy("shingle")
            .agg(*named_columns(is_spread="min(label) < max(label)"))
        )
        shared_shingles = with_join_hint(
            shared_shingles.where("is_spread").select("shingle")
        )
        shared_counts = (
            explode_shingles(candidates)
            .join(shared_shingles, "shingle")
            .groupBy("set_id")
            .count()
        )
        min_match_size_sql = (
            f"greatest(least_size, {sql_ceiling('size', self._threshold)})"
        )
        min_overlap_sql = sql_ceiling(
            f"size + {min_match_size_sql}", self._threshold / (1 + self._threshold)
        )
        return (
            candidates.join(shared_counts, "set_id")
            .where(f"count >= {min_overlap_sql}")
            .drop("count")
        )

    def _verified(self, tiles: DataFrame) -> DataFrame:
        """Compare the sets within each ``cell`` and ``tile``, and return the verified links ``a``-``b`` between labels."""
        threshold = self._threshold
        sets_by_tile = tiles.join(self._shingles.hint("merge"), "set_id").groupBy(
            "cell", "tile"
        )
        links = sets_by_tile.applyInArrow(
            lambda sets: link_similar_sets(sets, threshold), "a BIGINT, b BIGINT"
        )
        return checkpoint_narrow(links.distinct())

    def _parts(self, weight_sql: str) -> str:
        return f"ceil({weight_sql} / {self._part_sets})"


def _compute_lsh_buckets(texts: DataFrame, width: int, banding: Banding) -> DataFrame:
    """Return each ``row_key`` with its shingle set's ``size``, ``digest`` and LSH ``buckets``, one per band."""

    def hash_batch(batch: pa.Array) -> dict:
        shingles, offsets = compute_fingerprint_sets(batch, width)
        band_keys = banding.keys(
            compute_signatures(shingles, offsets, banding.bands * banding.rows)
        )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        buckets = list_array(band_keys.ravel(), np.arange(len(offsets)) * banding.bands)
        return {
            "size": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "buckets": buckets,
        }

    return map_texts(
        texts,
        hash_batch,
        {"size": "bigint", "digest": "binary", "buckets": "array<bigint>"},
        ["row_key"],
    )


def _recompute_shingles(sets: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Return each ``set_id`` with its ``shingles``. Rereading these texts is cheaper than storing every shingle set."""
    candidate_texts = texts.join(
        with_join_hint(sets.select("row_key", "set_id")), "row_key"
    ).dropDuplicates(["set_id"])

    def shingle_batch(batch: pa.Array) -> dict:
        return {"shingles": list_array(*compute_fingerprint_sets(batch, width))}

    return checkpoint(
        map_texts(
            candidate_texts, shingle_batch, {"shingles": "array<bigint>"}, ["set_id"]
        ),
        free_shuffles=True,
    )


def _with_group_representatives(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the minimum row key of each row's component as ``leader``. Non-candidate sets have a null ``label``."""
    possible_duplicates = sets.where("copies > 1 OR label IS NOT NULL")
    labelled_sets = checkpoint_narrow(
        possible_duplicates.selectExpr(
            "digest", "row_key", "coalesce(label, set_id) AS label"
        )
    )
    representatives = labelled_sets.groupBy("label").agg(
        *named_columns(leader=MIN_ROW_KEY_SQL)
    )
    representatives_by_digest = labelled_sets.join(
        with_join_hint(representatives), "label"
    ).select("digest", "leader")
    joined_rows = rows.join(with_join_hint(representatives_by_digest), "digest", "left")
    return joined_rows.selectExpr(
        "row_key", "size", "coalesce(leader, row_key) AS leader"
    )


def link_similar_sets(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Cluster sets with similar ``shingles`` and link each ``label`` ``a`` to its component's minimum label ``b``."""
    shingles, offsets = list_values(sets["shingles"].combine_chunks())
    sizes = np.diff(offsets)
    labels, nodes = np.unique(np.asarray(sets["label"]), return_inverse=True)
    is_similar = _count_shared_shingles(shingles, offsets) >= ceiling(
        sizes[:, None] + sizes, threshold / (1 + threshold)
    )
    left, right = np.nonzero(is_similar & (nodes[:, None] < nodes))
    roots = labels[union_find(len(labels), nodes[left], nodes[right])]
    return pa.table({"a": labels[labels != roots], "b": roots[labels != roots]})


def _count_shared_shingles(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using blocked products of the incidence matrix."""
    codes = pd.factorize(shingles)[0]
    is_shared = np.bincount(codes) > 1
    shared_indices = np.flatnonzero(is_shared[codes])
    rows = offsets_to_row_indices(offsets)[shared_indices]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_indices]]
    n_sets = len(offsets) - 1
    n_shared = is_shared.sum()
    overlaps = np.zeros((n_sets, n_sets))
    for block_start in range(0, n_shared, _SHINGLES_PER_PRODUCT):
        incidence = np.zeros(
            (n_sets, min(n_shared - block_start, _SHINGLES_PER_PRODUCT)), np.float32
        )
        in_block = (columns >= block_start) & (
            columns < block_start + _SHINGLES_PER_PRODUCT
        )
        incidence[rows[in_block], columns[in_block] - block_start] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node of each node's connected component, given the edges ``left``-``right``."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return parents
