from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from barspark.llm.crf import LabelledSequences, forward_backward
from barspark.llm.language_id import (
    generate_code_switched_batches,
    fit_language_model,
    identify_languages,
    keep_identified,
)
from barspark.llm.queries import language_predictions
from tests.llm.support import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
    read_sample_rows,
    table,
)

LABELLED_SCHEMA = "text STRING, lang STRING"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 60, language), language)
        for language in SYLLABLES
        for seed in range(20)
    ]
    return fit_language_model(
        table(
            spark,
            LABELLED_SCHEMA,
            [*rows, (None, "xx"), ("123", "yy"), ("words", None)],
        )
    )


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(2)
    potentials = rng.random((7, 3))
    transitions = rng.random((3, 3))
    offsets = np.array([0, 0, 1, 5, 7, 7])
    marginals = np.zeros((7, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = list(product(range(3), repeat=end - start))
        weights = [
            potentials[range(start, end), path].prod()
            * transitions[path[:-1], path[1:]].prod()
            for path in paths
        ]
        for path, weight in zip(paths, np.array(weights) / sum(weights)):
            marginals[range(start, end), path] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    actual = forward_backward(potentials, transitions, offsets)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_forward_backward_propagates_evidence_across_lanes():
    potentials = np.ones((2000, 2))
    potentials[0] = 1, 0
    marginals, _ = forward_backward(
        potentials, np.array([[0.999, 0.001], [0.001, 0.999]]), np.array([0, 2000])
    )
    assert marginals[:, 0] == pytest.approx((1 + 0.998 ** np.arange(2000)) / 2)


def test_batches_cover_each_word_of_large_sample_once_per_epoch():
    word_ids = np.arange(700_000)
    batches = list(
        generate_code_switched_batches(
            LabelledSequences(
                pa.array(word_ids), word_ids // 100, np.arange(0, 700_001, 100)
            ),
            epochs=2,
        )
    )
    assert (
        np.bincount(
            np.concatenate([batch.words for batch in batches]), minlength=len(word_ids)
        )
        == 2
    ).all()
    for words, labels, offsets in batches:
        assert (np.asarray(words) // 100 == labels).all() and (
            offsets[0],
            offsets[-1],
        ) == (0, len(words))


def test_locates_language_switches_and_resolves_ambiguous_words_from_context(
    spark, model
):
    segments = [
        f"{generate_text(90, 9)} anan {generate_text(91, 9)}",
        f"{generate_text(92, 4, 'bb')} anan {generate_text(93, 4, 'bb')}".upper(),
    ]
    ((language, score, spans),) = collect_by_doc_id(
        identify_languages(documents(spark, ["😀 " + ", ".join(segments)]), model),
        "lang_pred",
        "score",
        "spans",
    )
    assert (language, score) == ("aa", pytest.approx(19 / 28, abs=0.02))
    end = 2 + len(segments[0])
    assert [tuple(span.values()) for span in spans] == [
        ("aa", 2, end),
        ("bb", end + 2, end + 2 + len(segments[1])),
    ]


def test_scores_long_texts_in_full_and_marks_letterless_texts_undetermined(
    spark, model
):
    docs = documents(
        spark,
        [
            f"{generate_text(1, 10_000)} {generate_text(2, 30_000, 'cc')}",
            None,
            "",
            "12 + 3!",
        ],
    )
    actual = collect_by_doc_id(identify_languages(docs, model), "lang_pred", "score")
    assert model.languages == list(SYLLABLES)
    assert actual == [("cc", pytest.approx(0.75, abs=0.01)), *[("und", 0)] * 3]


def test_falls_back_to_alphanumeric_tokens_only_when_text_has_no_words(spark, model):
    docs = documents(spark, ["ka1lo2mi3na4tu schung 1", "ungber", "1", "ka1lo"])
    actual = collect_by_doc_id(identify_languages(docs, model), "lang_pred", "n_words")
    assert actual == [("bb", 1), ("bb", 1), ("und", 0), ("aa", 2)]


def test_filter_drops_letterless_mixed_and_excluded_language_texts(spark, model):
    docs = documents(
        spark,
        [
            generate_text(1, 30),
            generate_text(1, 30, "bb"),
            " ".join(generate_text(1, 20, language) for language in SYLLABLES),
            "42",
        ],
    )
    assert collect_by_doc_id(keep_identified(docs, model), "doc_id") == [0, 1]
    assert collect_by_doc_id(
        keep_identified(docs, model, languages=["bb"]), "doc_id"
    ) == [1]

    untrained_model = fit_language_model(table(spark, LABELLED_SCHEMA, []))
    assert set(
        collect_by_doc_id(
            identify_languages(docs, untrained_model), "lang_pred", "score"
        )
    ) == {("und", 0)}
    assert collect_by_doc_id(keep_identified(docs, untrained_model), "doc_id") == [
        0,
        1,
        2,
    ]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions_with_rows = zip(
        collect_by_doc_id(
            language_predictions(spark, sample_dir), "held_out", "lang_pred"
        ),
        read_sample_rows(sample_dir),
    )
    is_correct = [
        language == row["lang"]
        for (held_out, language), row in predictions_with_rows
        if held_out
    ]
    assert len(is_correct) > 30 and np.mean(is_correct) >= 0.95
