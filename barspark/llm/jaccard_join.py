"""An exact self-join of documents on the Jaccard similarity of their word shingles, using prefix filtering.

Texts are ASCII-lowercased and split on ASCII whitespace. Each text becomes a set of distinct shingles of
``width`` words, or a single shingle of all its words if it is shorter. A text that is null or has no words
has an empty set and matches nothing. Each row is compared on its own full text, even if its id is null or
duplicated. Other columns are ignored, and empty input produces empty results.

Identical sets are deduplicated first, and the distinct sets are joined on their rarest shingles. Prefix
shingles with the same minimum set id are grouped into one *cell*, so two near-duplicates are co-located
once rather than once per shingle. Each cell is hash-partitioned into *parts* of bounded size. A task
filters and verifies a *tile*: the candidate pairs within one part or between two parts.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.functions.columns import named_columns
from barspark.llm.inputs import select_one_row_per_key
from barspark.llm.prefix_filter import Tile, all_links, connecting_links, count_links
from barspark.llm.shingle_sets import BLOCK_BYTES, build_frequency_ordered_sets
from barspark.llm.thresholds import threshold_to_fraction, sql_ceiling
from barspark.operators.components import connected_components
from barspark.operators.lookup import with_join_hint
from barspark.session import checkpoint, checkpoint_narrow, with_unique_id

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# Target number of sets per part. A part holds fewer when its sets exceed the typical token count.
SETS_PER_PART = 256
_TYPICAL_TOKEN_COUNT = 1024

_MIN_ROW_KEY_SQL = "min(struct(row_key.doc_id IS NULL, row_key)).row_key"


class JaccardJoin:
    """Prepares the self-join of ``docs`` once for reuse by ``groups``, ``survivors``, ``pairs`` and ``link_counts``.

    Shingles are counted in blocks of ``block_bytes`` of text, and each block needs ten times that much memory.
    Every block sends a message to every other block, so increase the block size for inputs over a terabyte.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        width: int = SHINGLE_WORDS,
        part_sets: int = SETS_PER_PART,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        self._docs = docs
        self._threshold = threshold_to_fraction(threshold)
        self._part_sets = part_sets
        self._rows = checkpoint(
            build_frequency_ordered_sets(docs, width, self._threshold, block_bytes),
            free_shuffles=True,
        )
        distinct_sets = (
            self._rows.where("digest IS NOT NULL")
            .groupBy("digest", "size")
            .agg(
                *named_columns(
                    row_key=_MIN_ROW_KEY_SQL, tokens="first(tokens)", copies="count(*)"
                )
            )
        )
        self._sets = with_unique_id(distinct_sets, "set_id", free_shuffles=True)
        self._members = self._cell_members()

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each row.

        ``component_id`` is the minimum id in the row's connected component of matches, and ``class_id`` is the
        minimum id among rows with an identical set. Both ignore null ids unless all the ids are null.
        """
        return self._grouped_rows().selectExpr(
            "row_key.doc_id",
            "size AS n_shingles",
            "leader.doc_id AS component_id",
            "first_equal.doc_id AS class_id",
        )

    def survivors(self) -> DataFrame:
        """Deduplicate by keeping the row with the minimum id in each group, with ties broken by ``select_one_row_per_key``."""
        return select_one_row_per_key(
            self._docs, self._grouped_rows().where("row_key = leader")
        )

    def pairs(self) -> DataFrame:
        """Return one row per matching pair of distinct sets, with their class ids (``doc_id``, ``other_id``) and ``jaccard``.

        Unlike ``groups``, this is quadratic in the number of near-duplicates in a group.
        """
        links = self._join_tiles(
            self._all_tiles(), all_links, "a BIGINT, b BIGINT, jaccard DOUBLE"
        )
        class_ids = self._sets.select("set_id", "row_key.doc_id")
        return (
            links.join(class_ids.toDF("a", "one"), "a")
            .join(class_ids.toDF("b", "other"), "b")
            .selectExpr(
                "IF(other < one, other, one) AS doc_id",
                "IF(other < one, one, other) AS other_id",
                "jaccard",
            )
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows that it matches.

        This makes as many comparisons as ``pairs``, but aggregates the counts within each tile.
        """
        partial_counts = self._join_tiles(
            self._all_tiles(), count_links, "set_id BIGINT, links BIGINT"
        )
        counts_by_set = (
            partial_counts.union(self._sets.selectExpr("set_id", "copies - 1"))
            .groupBy("set_id")
            .sum("links")
        )
        counts_by_digest = (
            counts_by_set.toDF("set_id", "n_links")
            .join(self._sets, "set_id")
            .select("digest", "n_links")
        )
        counts_by_row = self._rows.join(
            with_join_hint(counts_by_digest), "digest"
        ).select("row_key.doc_id", "n_links")
        return counts_by_row.union(
            self._rows.where("digest IS NULL").selectExpr("row_key.doc_id", "0L")
        )

    def _all_tiles(self) -> DataFrame:
        return _with_initial_labels(
            self._members.selectExpr(
                "*", "explode(sequence(0L, parts - 1)) AS other_part"
            )
        )

    def _cell_members(self) -> DataFrame:
        """Return the sets in each ``cell`` with their prefix positions (``places``), ``part`` and part count (``parts``).

        Size and positional filtering start here. A pair is compared only in the size band of its smaller set,
        and a posting is pruned if too few tokens remain to match even the smallest candidate for that token.
        """
        threshold = self._threshold
        overlap_ratio = self._threshold / (1 + self._threshold)
        min_overlap_sql = sql_ceiling("size", threshold)
        bands_sql = f"explode(sequence(length(bin({min_overlap_sql})), length(bin(size)))) AS band"
        postings = self._sets.selectExpr("*", bands_sql).selectExpr(
            "set_id",
            "size",
            "band",
            "band = length(bin(size)) AS indexed",
            "size(tokens) AS shared",
            f"posexplode(slice(tokens, 1, int(size(tokens) - {min_overlap_sql}) + 1)) AS (place, token)",
        )
        min_size_sql = f"min(size) FILTER (WHERE indexed AND shared - place >= {sql_ceiling('2 * size', overlap_ratio)})"
        cells = (
            postings.groupBy("token", "band")
            .agg(
                *named_columns(
                    holder="min(set_id)", holders="count(*)", smallest=min_size_sql
                )
            )
            .where("holders > 1 AND smallest IS NOT NULL")
        )
        members = checkpoint_narrow(
            postings.join(checkpoint_narrow(cells).hint("merge"), ["token", "band"])
            .where(f"shared - place >= {sql_ceiling('size + smallest', overlap_ratio)}")
            .withColumn(
                "weight",
                F.expr(
                    f"least(ceil(shared / {_TYPICAL_TOKEN_COUNT}), {self._part_sets})"
                ),
            )
            .groupBy(
                F.struct("holder", "band").alias("cell"), "set_id", "indexed", "weight"
            )
            .agg(F.sort_array(F.collect_list("place")).alias("places"))
        )
        oversized_cells = (
            members.groupBy("cell")
            .agg(*named_columns(parts=self._parts("sum(weight)")))
            .where("parts > 1")
        )
        with_part_counts = members.join(
            with_join_hint(oversized_cells), "cell", "left"
        ).fillna({"parts": 1})
        return with_part_counts.withColumn(
            "part", F.expr("pmod(xxhash64(set_id), parts)")
        )

    def _components(self) -> DataFrame:
        """Label each set (``node``) with its ``component``, avoiding an all-pairs comparison in large cells.

        The first pass compares each part only with itself and adjacent parts. This fully covers most cells and
        connects nearly all near-duplicates in the rest. A second pass makes the result exact: sets outside a
        cell's largest component are compared with every set in the cell that the first pass skipped.
        """
        adjacent_parts_sql = "explode(sequence(greatest(part - 1, 0), least(part + 1, parts - 1))) AS other_part"
        links = self._connect(
            _with_initial_labels(self._members.selectExpr("*", adjacent_parts_sql))
        )
        labels = checkpoint_narrow(
            connected_components(self._sets.selectExpr("set_id AS node"), links)
        )

        pending_members = checkpoint_narrow(
            self._members.where("parts > 2").join(
                labels.toDF("set_id", "label"), "set_id"
            )
        )
        if pending_members.isEmpty():
            return labels
        largest_components = (
            pending_members.groupBy("cell", "label")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("cell")
            .agg(
                *named_columns(
                    largest="max(struct(weight, label)).label",
                    inner_parts=self._parts("max(weight)"),
                    outer_parts=self._parts("sum(weight) - max(weight)"),
                )
            )
            .where("outer_parts > 0")
        )
        inner_part_sql, outer_part_sql = (
            f"pmod(xxhash64(set_id), {column})"
            for column in ("inner_parts", "outer_parts")
        )
        reassigned_parts = {
            "earlier_part": F.col("part"),
            "part": F.expr(
                f"IF(label = largest, outer_parts + {inner_part_sql}, {outer_part_sql})"
            ),
            "other_part": F.expr(
                "explode(sequence(0L, outer_parts + IF(label = largest, 0, inner_parts) - 1))"
            ),
        }
        links = self._connect(
            pending_members.join(
                with_join_hint(largest_components), "cell"
            ).withColumns(reassigned_parts)
        )
        return connected_components(labels, links)

    def _grouped_rows(self) -> DataFrame:
        """Return each row with the minimum row key among identical sets (``first_equal``) and in its component (``leader``)."""
        sets = self._sets.selectExpr("set_id AS node", "digest", "row_key")
        sets = checkpoint_narrow(sets.join(self._components(), "node"))
        representatives = sets.groupBy("component").agg(
            *named_columns(leader=_MIN_ROW_KEY_SQL)
        )
        classes = sets.join(with_join_hint(representatives), "component").selectExpr(
            "digest", "row_key AS first_equal", "leader"
        )
        non_empty_rows = self._rows.join(with_join_hint(classes), "digest").select(
            "row_key", "size", "first_equal", "leader"
        )
        return non_empty_rows.union(
            self._rows.where("digest IS NULL").select(
                "row_key", "size", "row_key", "row_key"
            )
        )

    def _connect(self, tiles: DataFrame) -> DataFrame:
        return checkpoint_narrow(
            self._join_tiles(tiles, connecting_links, "a BIGINT, b BIGINT").distinct()
        )

    def _join_tiles(
        self, tiles: DataFrame, link_fn: Callable[[Tile], pa.Table], schema: str
    ) -> DataFrame:
        """Join members to their tokens, group them into tiles by ``part`` and ``other_part``, and apply ``link_fn`` to each tile."""
        threshold = self._threshold
        return (
            tiles.withColumns(
                {
                    "low": F.least("part", "other_part"),
                    "high": F.greatest("part", "other_part"),
                }
            )
            .select(
                "cell",
                "low",
                "high",
                "part",
                "earlier_part",
                "set_id",
                "label",
                "indexed",
                "places",
            )
            .join(
                self._sets.select("set_id", "size", "tokens", "copies").hint("merge"),
                "set_id",
            )
            .groupBy("cell", "low", "high")
            .applyInArrow(lambda sets: link_fn(Tile(sets, threshold)), schema)
        )

    def _parts(self, weight_sql: str) -> str:
        return f"ceil(({weight_sql}) / {self._part_sets})"


def _with_initial_labels(tiles: DataFrame) -> DataFrame:
    return tiles.withColumns(
        {"label": F.col("set_id"), "earlier_part": F.lit(None).cast("long")}
    )
