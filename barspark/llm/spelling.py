"""Maps rare spellings to a frequent word at edit distance 1, using a permuterm index in pure Spark SQL.

Each word gets a terminator and is indexed under all its rotations. For any edited character, one
rotation puts that character last, so the rest of the rotation is a prefix common to both words:

    colour  ->  r$colo|u
    colorr  ->  r$colo|r     substitution: same prefix, different last character
    color   ->  r$colo       deletion: the prefix is the whole rotation

Sorting by this prefix makes neighbours adjacent, so one scan of each prefix group finds them. A group
has at most one word per letter of the alphabet plus one, regardless of corpus size.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from barspark.functions.columns import named_columns
from barspark.llm.inputs import CLEAN_TEXT_SQL, quoted
from barspark.operators.lookup import with_join_hint
from barspark.session import checkpoint_narrow, with_unique_id

MIN_LENGTH = 6
MIN_COUNT = 5
DOMINANCE_RATIO = 5

# Rotations take space quadratic in word length, so prefixes with more letters than this are hashed.
LONGEST_SPELLED_PREFIX = 64

_LETTER_RUN = "[A-Za-zÀ-ÿ]+"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def extract_words(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Explode each full text into one row per ``word`` with the ``keep`` columns. Null or empty texts yield no rows.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF. Only A-Z are lowercased.
    """
    keep_cols = [quoted(name) for name in keep if name.lower() != "word"]
    words = docs.selectExpr(
        *keep_cols,
        f"explode(regexp_extract_all({CLEAN_TEXT_SQL}, '{_LETTER_RUN}', 0)) AS word",
    )
    ascii_lower_sql = f"translate(word, '{ascii_uppercase}', '{ascii_lowercase}')"
    return words.selectExpr(
        *keep_cols,
        f"IF(octet_length(word) = length(word), lower(word), {ascii_lower_sql}) AS word",
    )


def group_spelling_variants(
    words: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
) -> DataFrame:
    """Map spelling variants to their dominant form, given one input row per occurrence of a ``word``.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word of at least
    ``min_length`` code points that occurs ``n`` >= ``min_count`` times. ``n_near`` is the number of such
    words one code point insertion, deletion or substitution away. The most frequent of these neighbours
    (ties broken by code point order) is the word's ``form`` if its count ``form_n`` is at least
    ``dominance`` times ``n``; otherwise both are null. ``root`` is the last word in the chain of forms.
    Null words and other columns are ignored, duplicate rows are all counted, word length is unbounded,
    and empty input gives an empty result.
    """
    if dominance <= 1:
        raise ValueError(
            "the dominance must be above 1, or two words could be each other's form"
        )
    counts = (
        words.where(f"length(word) >= {min_length}")
        .groupBy("word")
        .agg(*named_columns(n="count(*)"))
    )
    # Assign ids by descending count, then by word, so the best candidate always has the minimum id.
    vocabulary = with_unique_id(
        counts.where(f"n >= {min_count}").orderBy(-counts.n, "word"),
        "id",
        free_shuffles=True,
    )

    form_sql = f"IF(best.n >= {dominance} * n, best, NULL)"
    form_cols = named_columns(form_id=f"{form_sql}.id", form_n=f"{form_sql}.n")
    neighbours = checkpoint_narrow(
        _find_neighbours(vocabulary).select("id", "n_near", *form_cols)
    )
    word_lookup = vocabulary.select("id", "word").hint("merge")
    variants = (
        _with_roots(neighbours.where("form_id IS NOT NULL").select("id", "form_id"))
        .join(word_lookup.toDF("form_id", "form"), "form_id")
        .join(word_lookup.toDF("root_id", "root"), "root_id")
    )
    return (
        vocabulary.join(neighbours, "id", "left")
        .join(variants.select("id", "form", "root"), "id", "left")
        .selectExpr(
            "word",
            "form",
            "coalesce(root, word) AS root",
            "n",
            "coalesce(n_near, 0) AS n_near",
            "form_n",
        )
    )


def _find_neighbours(vocabulary: DataFrame) -> DataFrame:
    """Return ``n``, the neighbour count ``n_near`` and the ``best`` neighbour for each ``id`` that has neighbours.

    All entries in a prefix group are mutual neighbours, so only the group size and top two entries are
    needed. Deleting any letter of a run such as ``ll`` gives the same word, so that pair is counted only
    at the run's first letter.
    """
    prefix_window = (
        f"OVER (PARTITION BY prefix, edit_at ORDER BY id {_UNBOUNDED_FRAME})"
    )
    prefixes = _build_literal_prefixes(vocabulary).unionByName(
        _build_hashed_prefixes(vocabulary)
    )
    prefix_stats = prefixes.repartitionByRange("prefix", "edit_at").selectExpr(
        "*",
        f"count(*) {prefix_window} - 1 AS others",
        f"count_if(skipped = 0) {prefix_window} AS shorter",
        f"count_if(is_doubled) {prefix_window} AS doubled",
        *(
            f"nth_value(struct(id, n), {rank}) {prefix_window} AS best_{rank}"
            for rank in (1, 2)
        ),
    )
    duplicate_count_sql = (
        "CASE WHEN skipped = 0 THEN doubled WHEN is_doubled THEN shorter ELSE 0 END"
    )
    agg_cols = named_columns(
        n_near=f"sum(others - {duplicate_count_sql})",
        best="min(IF(best_1.id = id, best_2, best_1))",
    )
    return prefix_stats.where("others > 0").groupBy("id", "n").agg(*agg_cols)


def _build_literal_prefixes(vocabulary: DataFrame) -> DataFrame:
    """Emit each rotation in full and with its last letter ``skipped``. ``edit_at`` is the zero-based edit position."""
    rotation_sql = (
        "substring(concat(word, '$', word), start + 1, length(word) + 1) AS rotation"
    )
    return (
        vocabulary.where(f"length(word) <= {LONGEST_SPELLED_PREFIX + 1}")
        .selectExpr("*", "explode(sequence(0, length(word))) AS start")
        .selectExpr(
            "*", rotation_sql, "explode(sequence(0, least(start, 1))) AS skipped"
        )
        .where(f"length(word) - skipped <= {LONGEST_SPELLED_PREFIX}")
        .selectExpr(
            "id",
            "n",
            "skipped",
            "start - skipped AS edit_at",
            "left(rotation, length(rotation) - skipped) AS prefix",
            "skipped = 1 AND start > 1 AND substring(word, start, 1) = substring(word, start - 1, 1) AS is_doubled",
        )
    )


def _build_hashed_prefixes(vocabulary: DataFrame) -> DataFrame:
    """Like ``_build_literal_prefixes``, but hashes long prefixes in linear time.

    Letters after the edit position are hashed with their offset from the end of the word, and letters
    before it with their offset from the start. Cumulative XORs of these give a 128-bit hash for each side.
    """
    letters = (
        vocabulary.where(f"length(word) > {LONGEST_SPELLED_PREFIX}")
        .selectExpr(
            "id", "n", "regexp_extract_all(concat('$', word), '(?s).', 0) AS marked"
        )
        .selectExpr(
            "id",
            "n",
            "size(marked) - 1 AS size",
            "posexplode(marked) AS (start, letter)",
        )
    )

    def build_digest_sql(offset_sql: str, sort_order: str, frame_end: str) -> str:
        window = f"OVER (PARTITION BY id ORDER BY start {sort_order} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
        hash_parts = (
            f"hex(coalesce(bit_xor(xxhash64({salt}, {offset_sql}, letter)) {window}, 0))"
            for salt in (0, 1)
        )
        return f"concat_ws('.', {', '.join(hash_parts)})"

    window_cols = named_columns(
        after=build_digest_sql("size - start", "DESC", "1 PRECEDING"),
        before=build_digest_sql("start", "ASC", "1 PRECEDING"),
        through=build_digest_sql("start", "ASC", "CURRENT ROW"),
        repeats="start > 1 AND letter = lag(letter) OVER (PARTITION BY id ORDER BY start)",
    )
    return (
        letters.select("*", *window_cols)
        .selectExpr("*", "explode(sequence(0, least(start, 1))) AS skipped")
        .where(f"size - skipped > {LONGEST_SPELLED_PREFIX}")
        .selectExpr(
            "id",
            "n",
            "skipped",
            "start - skipped AS edit_at",
            "concat(after, '$', IF(skipped = 1, before, through)) AS prefix",
            "skipped = 1 AND repeats AS is_doubled",
        )
    )


def _with_roots(variants: DataFrame) -> DataFrame:
    """Add the ``root_id`` of each ``form_id`` chain by pointer jumping, doubling the hops covered per iteration."""
    variants = variants.selectExpr("id", "form_id", "form_id AS root_id")
    while True:
        ancestors = with_join_hint(
            variants.selectExpr("id AS root_id", "root_id AS further_id")
        )
        joined_df = checkpoint_narrow(variants.join(ancestors, "root_id", "left"))
        variants = joined_df.selectExpr(
            "id", "form_id", "coalesce(further_id, root_id) AS root_id"
        )
        if joined_df.where("further_id IS NOT NULL").isEmpty():
            return variants
