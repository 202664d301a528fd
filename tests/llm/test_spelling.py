"""Tests for spelling variant grouping. The misspellings are synthetic."""

import random
import re
from collections import Counter
from os.path import commonprefix

import pytest

from barspark.llm import spelling
from barspark.llm.inputs import read_corpus_table
from barspark.llm.spelling import extract_words, group_spelling_variants
from tests.llm.support import documents, uses_python_udf, read_sample_rows, table
from tests.support import values

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def one_edit_apart(left, right):
    prefix_len = len(commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    return left != right and (left[1:] in (right, right[1:]) or left == right[1:])


def brute_force_groups(counts, dominance=5):
    neighbours = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    most_frequent = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form
        for word, form in most_frequent.items()
        if counts[form] >= dominance * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    rows = (
        (word, forms.get(word), find_root(word), n, len(neighbours[word]))
        for word, n in counts.items()
    )
    return sorted((*row, counts.get(row[1])) for row in rows)


def make_occurrences_df(spark, counts):
    return table(spark, "word STRING, n INT", counts.items()).selectExpr(
        "explode(array_repeat(word, n)) AS word", "n"
    )


@pytest.mark.parametrize("longest_spelled", [64, 3, 0])
def test_dense_vocabulary_groups_match_brute_force(spark, monkeypatch, longest_spelled):
    monkeypatch.setattr(spelling, "LONGEST_SPELLED_PREFIX", longest_spelled)
    rng = random.Random(1)
    words = {"".join(rng.choices("aab$é😀", k=rng.randint(1, 6))) for _ in range(900)}
    counts = {word: 2 ** int(rng.expovariate(0.8)) for word in sorted(words)}
    expected = brute_force_groups(counts, dominance=2)
    groups = group_spelling_variants(
        make_occurrences_df(spark, counts), min_length=1, min_count=1, dominance=2
    )
    assert values(groups, *COLUMNS) == expected
    assert any(
        form not in (None, root) for _, form, root, *_ in expected
    ) and not uses_python_udf(groups)


def test_handles_thresholds_ties_doubled_letters_and_long_chains(spark):
    chain = {"x" * (10 - step): 5 ** (step + 1) for step in range(5)}
    counts = {
        "colour": 25,
        "colorr": 25,
        "colorur": 5,
        "coluor": 5,
        "color": 99,
        "colours": 4,
        "colourr": 6,
        None: 9,
    }
    assert values(
        group_spelling_variants(make_occurrences_df(spark, counts | chain)), *COLUMNS
    ) == [
        ("colorr", None, "colorr", 25, 3, None),
        ("colorur", "colorr", "colorr", 5, 2, 25),
        ("colour", None, "colour", 25, 3, None),
        ("colourr", None, "colourr", 6, 2, None),
        ("coluor", None, "coluor", 5, 0, None),
        ("xxxxxx", None, "xxxxxx", 3125, 1, None),
        ("xxxxxxx", "xxxxxx", "xxxxxx", 625, 2, 3125),
        ("xxxxxxxx", "xxxxxxx", "xxxxxx", 125, 2, 625),
        ("xxxxxxxxx", "xxxxxxxx", "xxxxxx", 25, 2, 125),
        ("xxxxxxxxxx", "xxxxxxxxx", "xxxxxx", 5, 1, 25),
    ]


def test_finds_neighbours_of_very_long_words(spark):
    word = "".join(random.Random(2).choices("acgt", k=60_000))
    counts = {
        word: 25,
        word[:40_000] + word[40_001:]: 5,
        "x" + word[1:]: 5,
        word[:-2] + "xx": 5,
    }
    assert values(
        group_spelling_variants(make_occurrences_df(spark, counts)), *COLUMNS
    ) == brute_force_groups(counts)


def test_extract_words_matches_latin_1_letters_and_lowercases_only_ascii(spark):
    docs = documents(spark, ["ÉCOLE d'Été×2 Łódź", None, "", "42"]).selectExpr(
        "*", "'clash' AS Word"
    )
    words = extract_words(docs, keep=docs.columns)
    assert words.columns == ["doc_id", "text", "word"]
    assert [row.word for row in words.collect()] == ["École", "d", "Été×", "ód"]


def test_empty_input_returns_no_groups_and_invalid_dominance_raises(spark):
    words = extract_words(documents(spark, []))
    groups = group_spelling_variants(words)
    assert groups.columns == COLUMNS and groups.isEmpty()
    with pytest.raises(ValueError, match="dominance"):
        group_spelling_variants(words, dominance=1)


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    tokens = (
        token
        for row in read_sample_rows(sample_dir)
        for token in re.findall("[A-Za-zÀ-ÿ]{6,}", row["text"])
    )
    counts = {
        word: n
        for word, n in Counter(
            token.encode().lower().decode() for token in tokens
        ).items()
        if n >= 5
    }
    groups = group_spelling_variants(
        extract_words(read_corpus_table(spark, sample_dir, "documents"))
    )
    assert values(groups, *COLUMNS) == brute_force_groups(counts)
