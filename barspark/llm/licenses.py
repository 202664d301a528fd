"""Detects licences by the digest of their normalised text, using only Spark SQL.

Following the SPDX matching guidelines, normalisation ignores case, whitespace, punctuation, comment
markers, list numbering, copyright statements and equivalent spellings. Any other change produces a
different digest, so a modified licence does not match the original.

A copyright statement starts a line and lists years and holders. It ends at the end of the sentence or line,
or before the first keyword in ``LICENSE_TERMS_KEYWORDS``. Any text after it is processed normally.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.functions.columns import named_columns
from barspark.llm.inputs import ROW_KEY_SQL, CLEAN_TEXT_SQL
from barspark.llm.license_texts import LONG_TEXT_DIGESTS, known_license_texts
from barspark.operators.lookup import with_join_hint

# Maps spelling variants, or their stems, to the canonical form used for matching.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Keywords that occur in licence terms but not in copyright holder names.
LICENSE_TERMS_KEYWORDS = [
    "all rights",
    "allowed",
    "are",
    "commercial",
    "distributed",
    "do",
    "forbidden",
    "granted",
    "is",
    "licence",
    "licenced",
    "license",
    "licensed",
    "must",
    "no",
    "non-commercial",
    "not",
    "only",
    "permission",
    "permitted",
    "prohibited",
    "redistribution",
    "released",
    "some rights",
    "spdx-license-identifier",
    "this",
    "use",
    "you",
]

# Abbreviations in copyright holder names whose full stop does not end the sentence.
ABBREVIATIONS = [
    "al",
    "co",
    "corp",
    "dr",
    "inc",
    "jr",
    "ltd",
    "prof",
    "pty",
    "sr",
    "st",
]

_LINE_START = r"(?md)^[^\p{L}\p{N}\n©]*+"
_LIST_NUMBER = r"(?:\d\d?|[a-z]|[ivx]{2,4})[.)]\h"
_COPYRIGHT_MARK = r"(?:copyright\h*(?:\(c\)|[©\d\[<{])|©|c\)\h*\d{4})"
_ALL_RIGHTS_RESERVED = r"all rights reserved\."

# A full stop after an initial, year or abbreviation is not a sentence boundary. Also matches a trailing email or URL.
_SENTENCE_END = rf"(?<![\h.]\p{{L}}|\d|\h(?:{'|'.join(ABBREVIATIONS)}))[.!]\h++(?:<[^>\n]*>|https?://\S+)?"
_TERMS_START = rf"(?<=[\h(])(?=(?:{'|'.join(LICENSE_TERMS_KEYWORDS)})(?![\w@-]))"
_COPYRIGHT_STATEMENT = (
    rf"{_COPYRIGHT_MARK}.{{0,300}}?(?:{_SENTENCE_END}|{_TERMS_START}|$)"
)


def compute_license_digests(licenses: DataFrame) -> DataFrame:
    """Return each ``license`` with the ``digest`` of its normalised ``text``, skipping rows with no name or no words."""
    normalised = licenses.select("license", _normalise_lines().alias("lines"))
    return normalised.where("license IS NOT NULL AND btrim(lines, '\n') != ''").select(
        "license", _compute_digest("lines")
    )


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the ``license`` and ``digest`` of every entry in ``license_texts``."""
    texts, digests = (
        spark.createDataFrame(pa.table(list(zip(*pairs)), ["license", column]))
        for pairs, column in (
            (known_license_texts(), "text"),
            (LONG_TEXT_DIGESTS, "digest"),
        )
    )
    return compute_license_digests(texts).union(digests)


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``license`` and ``digest`` of each ``<license>.txt`` in a directory, such as the SPDX License List."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    return compute_license_digests(
        files.select(
            *named_columns(
                license="regexp_replace(_metadata.file_name, '[.]txt$', '')",
                text="value",
            )
        )
    )


def find_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, its ``whole_text_license`` if the full text matches, and all its ``licenses``.

    The full text is matched against the digests in ``known_licenses``, as is each paragraph and line, to
    detect embedded notices. ``licenses`` is sorted; if several match the full text, ``whole_text_license``
    is the first of them. Null or empty text has no matches. Rows are deduplicated by id and text; see the
    package documentation for other edge cases. Only ids and matches are shuffled.
    """
    digests = (
        (
            load_builtin_licenses(docs.sparkSession)
            if known_licenses is None
            else known_licenses
        )
        .select("license", "digest")
        .distinct()
    )
    segments_sql = "concat(array(lines), split(lines, '\n\n+'), split(lines, '\n'))"
    segments = (
        docs.select(
            F.expr(ROW_KEY_SQL).alias("row_key"), _normalise_lines().alias("lines")
        )
        .selectExpr("row_key", f"posexplode({segments_sql}) AS (at, unit)")
        .select("row_key", F.expr("at = 0 AS is_whole"), _compute_digest("unit"))
    )
    return (
        segments.join(with_join_hint(digests), "digest", "left")
        .where("is_whole OR license IS NOT NULL")
        .groupBy("row_key")
        .agg(
            *named_columns(
                whole_text_license="min(IF(is_whole, license, NULL))",
                licenses="sort_array(collect_set(license))",
            )
        )
        .select("row_key.doc_id", "whole_text_license", "licenses")
    )


def _normalise_lines() -> Column:
    """Normalise ``text`` to the letters and digits used for matching, preserving line breaks."""
    copyright_pattern = f"{_LINE_START}{_COPYRIGHT_STATEMENT}({_ALL_RIGHTS_RESERVED})?"
    text = F.regexp_replace(
        F.regexp_replace(F.lower(F.expr(CLEAN_TEXT_SQL)), copyright_pattern, "$1\n"),
        _LINE_START + _LIST_NUMBER,
        "",
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    # Deduplicate consecutive "All rights reserved" notices, since each copyright holder may have one.
    return F.regexp_replace(
        F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", ""),
        r"(allrightsreserved)\n++(?=\1)",
        "",
    )


def _compute_digest(column: str) -> Column:
    return F.sha2(F.replace(column, F.lit("\n")), 256).alias("digest")
