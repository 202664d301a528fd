"""Detects benchmark items in documents using size-partitioned MinHash, in pure Spark SQL.

A document contains an item if it has at least a ``threshold`` fraction of the item's word shingles. As in
LSH Ensemble (Zhu, Nargesian, Pu and Miller, 2016), sets are partitioned by size and each partition's
signature is tuned to its upper bound. Signatures use bottom-k MinHash, because banded MinHash would
almost never produce a collision between a set of ten shingles and a set of twenty thousand.

* A match for an item of up to u shingles may miss ``u - ceil(threshold * u)`` of them, so the partition's
  k is that number plus one. A containing document must have one of the item's k smallest hashes.
* A document keeps all its hashes up to the largest signature hash in any partition whose items it is
  long enough to contain. There are therefore no false negatives, regardless of document length.
* An item with fewer words than the shingle width becomes a single shorter shingle, and documents are
  also shingled at every such width found among the items.
* Candidate pairs whose signatures share enough hashes are verified against the actual shingles.

Document hashes are prefiltered with a Bloom filter of the item hashes, which avoids shuffling them all
even when the items are too large to broadcast.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barspark.functions.columns import named_columns
from barspark.llm.inputs import ROW_KEY_SQL, CLEAN_TEXT_SQL, to_keyed_rows
from barspark.llm.thresholds import threshold_to_fraction, sql_ceiling
from barspark.operators.lookup import broadcast_if_small, with_join_hint
from barspark.session import checkpoint_narrow

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# Maximum number of Bloom filter blocks. Each has a few 64-bit lanes, for 12 MB in total.
FILTER_BLOCKS = 1 << 18
_LANES = 6

# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and the blocks of Han characters.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}"
)


def contamination_report(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the sorted matching ``item_ids`` and the maximum ``containment`` per row.

    ``items`` must have ``item_id`` and ``text`` columns. Words are lowercased runs of letters and digits, so
    matching ignores case and punctuation; in scripts without spaces, each character is a word. An item with
    fewer than ``width`` words matches wherever they appear consecutively, so exclude trivial items such as
    "yes". Texts that are null or have no words match nothing. Duplicate items count once, and an item with a
    null id still counts as contamination. ``containment`` is 0 for clean documents, and all documents are clean
    if ``items`` is empty. Texts are searched in full, duplicate rows each get a result, and other columns are ignored.
    """
    contaminated = checkpoint_narrow(
        _find_contamination(docs, items, threshold_to_fraction(threshold), width)
        .groupBy("row_key")
        .agg(
            *named_columns(
                item_ids="sort_array(collect_set(item_id))",
                containment="max(containment)",
            )
        )
    )
    num_entries = contaminated.selectExpr(
        "count(*) + coalesce(sum(size(item_ids)), 0)"
    ).first()[0]
    return (
        to_keyed_rows(docs)
        .join(broadcast_if_small(contaminated, num_entries), "row_key", "left")
        .selectExpr(
            "row_key.doc_id",
            "containment IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(containment, 0D) AS containment",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the rows of ``docs`` that ``contamination_report`` considers clean, preserving all columns."""
    contaminated_keys = (
        _find_contamination(docs, items, threshold_to_fraction(threshold), width)
        .select("row_key")
        .distinct()
    )
    return (
        to_keyed_rows(docs)
        .join(with_join_hint(contaminated_keys), "row_key", "left_anti")
        .select("doc.*")
    )


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, blocks: int = FILTER_BLOCKS
) -> DataFrame:
    """Keep rows of ``probe_df`` whose ``hash`` is in ``build_df``, plus a few false positives, without shuffling them.

    Uses a split-block Bloom filter stored as a table of at most ``blocks`` rows, where ``blocks`` is a power of
    two. At 40 hashes per block (ten million in total by default), the false positive rate is about 1%.
    The filter uses the low bits of each hash, because the smallest hashes in a signature share their high bits.
    """
    block = F.expr(f"shiftright(hash, {6 * _LANES}) & {blocks - 1}")
    lane_masks = {
        f"lane_{lane}": f"shiftleft(1L, int(shiftright(hash, {6 * lane}) & 63))"
        for lane in range(_LANES)
    }
    bloom_filter = build_df.groupBy(block.alias("block")).agg(
        *named_columns(**{lane: f"bit_or({mask})" for lane, mask in lane_masks.items()})
    )
    joined = probe_df.withColumn("block", block).join(
        F.broadcast(bloom_filter), "block"
    )
    return joined.where(
        " AND ".join(f"({lane} & {mask}) != 0" for lane, mask in lane_masks.items())
    ).select(*probe_df.columns)


def _find_contamination(
    docs: DataFrame, items: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return ``row_key``, ``item_id`` and ``containment`` for each item found in each document."""
    texts = docs.selectExpr(f"{ROW_KEY_SQL} AS row_key", "text")
    items = items.selectExpr("item_id", f"unhex(md5({CLEAN_TEXT_SQL})) AS item", "text")
    item_shingles = checkpoint_narrow(
        _shingles(items, "item", [width])
        .select("item", "hash", "shingle")
        .distinct()
        .selectExpr(
            "*",
            "count(*) OVER (PARTITION BY item) AS size",
            "row_number() OVER (PARTITION BY item ORDER BY hash) AS rank",
        )
        .withColumn("may_lack", F.expr(f"size - {sql_ceiling('size', threshold)}"))
    )
    widths = item_shingles.selectExpr("collect_set(size(split(shingle, ' ')))").first()[
        0
    ] or [width]
    candidates = checkpoint_narrow(
        _find_candidate_pairs(texts, item_shingles, threshold, widths)
    )

    candidate_docs = texts.join(
        with_join_hint(candidates.select("row_key").distinct()), "row_key", "left_semi"
    )
    matched_shingles = apply_bloom_filter(
        _shingles(candidate_docs, "row_key", widths), item_shingles
    ).join(with_join_hint(item_shingles.select("hash").distinct()), "hash", "left_semi")
    verified = (
        candidates.join(item_shingles, "item")
        .join(
            matched_shingles.select("row_key", "shingle").distinct(),
            ["row_key", "shingle"],
            "left_semi",
        )
        .groupBy("row_key", "item", "size", "may_lack")
        .count()
        .where("count >= size - may_lack")
    )
    with_item_ids = verified.join(
        with_join_hint(items.select("item", "item_id").distinct()), "item"
    )
    return with_item_ids.selectExpr("row_key", "item_id", "count / size AS containment")


def _find_candidate_pairs(
    texts: DataFrame,
    item_shingles: DataFrame,
    threshold: Fraction,
    widths: Sequence[int],
) -> DataFrame:
    """Return the (``row_key``, ``item``) pairs whose signatures share enough hashes to be a possible match."""
    signatures = (
        item_shingles.withColumn(
            "upper_size", F.expr("shiftleft(1L, int(ceil(log2(size))))")
        )
        .withColumn(
            "k",
            F.expr(
                f"least(size, upper_size - {sql_ceiling('upper_size', threshold)} + 1)"
            ),
        )
        .where("rank <= k")
    )
    # Safe to collect: one size partition per power of two gives a few dozen rows at most.
    size_partitions = signatures.groupBy("upper_size").agg(
        *named_columns(needed="min(size - may_lack)", ceiling="max(hash)")
    )
    hash_bounds = [
        F.when(F.col("length") >= row.needed, F.lit(row.ceiling))
        for row in size_partitions.collect()
    ]
    max_hash = F.greatest(F.lit(None).cast("long"), F.lit(None), *hash_bounds)
    return (
        apply_bloom_filter(
            _shingles(texts, "row_key", widths).where(F.col("hash") <= max_hash),
            signatures,
        )
        .join(
            with_join_hint(
                signatures.selectExpr("hash", "item", "rank", "k - may_lack AS needed")
            ),
            "hash",
        )
        .groupBy("row_key", "item", "needed")
        .agg(F.count_distinct("rank").alias("shared"))
        .where("shared >= needed")
        .select("row_key", "item")
    )


def _shingles(texts: DataFrame, key_column: str, widths: Sequence[int]) -> DataFrame:
    """Return one row per ``shingle``, with its ``hash`` and the text's shingle count at that width as ``length``.

    A text with fewer words than the width yields one shingle of all its words. Hashing and concatenation skip the null padding.
    """
    words = [
        F.expr(f"IF({offset} < width, get(words, at + {offset}), NULL)")
        for offset in range(max(widths))
    ]
    return (
        texts.select(key_column, _extract_words().alias("words"))
        .select(key_column, "words", F.explode(F.lit(list(widths))).alias("width"))
        .selectExpr("*", "explode(sequence(0, greatest(size(words) - width, 0))) AS at")
        .where("at < size(words)")
        .select(
            key_column,
            F.expr("greatest(size(words) - width + 1, 1) AS length"),
            F.xxhash64(*words).alias("hash"),
            F.concat_ws(" ", *words).alias("shingle"),
        )
    )


def _extract_words() -> Column:
    word_chars = r"\p{L}\p{N}\p{M}"
    return F.regexp_extract_all(
        F.lower(F.expr(CLEAN_TEXT_SQL)),
        F.lit(f"[a-z[{word_chars}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[{word_chars}]"),
        0,
    )
