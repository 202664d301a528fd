"""Word-level language identification for documents that may contain code-switching.

A conditional random field is fitted on a bounded sample of labelled documents. Labels are per document,
so language transitions are learned from synthetic sequences built by concatenating spans of their words.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barspark.functions.columns import named_columns
from barspark.llm.batches import map_documents, map_texts
from barspark.llm.crf import LabelledSequences, WordTagger
from barspark.llm.inputs import CLEAN_TEXT_SQL
from barspark.llm.ragged import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    row_sums,
    run_offsets,
    struct_array,
)
from barspark.llm.words import build_character_class_table, extract_alphabetic_words
from barspark.operators.lookup import with_join_hint

UNDETERMINED = "und"

PASSAGES_PER_LANGUAGE = 800
MAX_PASSAGES = 40_000
PASSAGE_CHARS = 600
LEXICON_WORDS = 20_000
EPOCHS = 2
MIN_STEPS = 120
MIN_SCORE = 0.5

_RUNS_PER_STEP = 256
_RUNS_PER_SEQUENCE = 4
_MEAN_RUN_WORDS = 16

_OUTPUTS = {
    "lang_pred": "string",
    "score": "double",
    "n_words": "bigint",
    "spans": "array<struct<lang: string, start: bigint, end: bigint>>",
}


class LanguageModel(NamedTuple):
    """A word tagger and its language labels. Uses 0.6 MB per language, regardless of training set size."""

    languages: list[str]
    tagger: WordTagger
    classes: np.ndarray

    def identify(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        words, offsets, (starts, ends) = extract_alphabetic_words(texts, self.classes)
        marginals = self.tagger.marginals(words, offsets)
        word_counts = np.diff(offsets)
        scores = row_sums(marginals, offsets) / np.maximum(word_counts, 1)[:, None]
        label_names = pa.array([*self.languages, UNDETERMINED])
        predictions = label_names.take(
            np.where(word_counts > 0, scores.argmax(axis=1), len(self.languages))
        )

        labels = marginals.argmax(axis=1)
        span_offsets = np.union1d(run_offsets(labels), offsets)
        spans = struct_array(
            lang=label_names.take(labels[span_offsets[:-1]]),
            start=starts[span_offsets[:-1]],
            end=ends[span_offsets[1:] - 1],
        )
        return {
            "lang_pred": predictions,
            "score": pc.if_else(
                pc.equal(predictions, UNDETERMINED),
                0.0,
                np.minimum(scores.max(axis=1), 1),
            ),
            "n_words": word_counts,
            "spans": list_array(spans, np.searchsorted(span_offsets, offsets)),
        }


def fit_language_model(
    labelled_docs: DataFrame,
    passages_per_language: int = PASSAGES_PER_LANGUAGE,
    max_passages: int = MAX_PASSAGES,
    passage_chars: int = PASSAGE_CHARS,
    lexicon_words: int = LEXICON_WORDS,
    epochs: int = EPOCHS,
    min_steps: int = MIN_STEPS,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Samples passages of ``passage_chars`` characters: at most ``passages_per_language`` for each language
    and ``max_passages`` in total. Documents and passage offsets are selected by hashing the text, so the
    model is independent of ids and row order. With no training data, it predicts ``und`` for every text.

    Each epoch trains on every sampled word once. For small samples, ``epochs`` is increased to reach
    ``min_steps`` gradient steps. The ``lexicon_words`` most frequent words get a dedicated feature;
    out-of-vocabulary words are represented by their affixes and n-grams.
    """
    sample = (
        _sample_passages(labelled_docs, passages_per_language, passage_chars)
        .orderBy("turn", "lang")
        .limit(max_passages)
        .collect()
    )
    char_classes = build_character_class_table()
    words, offsets, _ = extract_alphabetic_words(
        pa.array([row.passage for row in sample], pa.string()), char_classes
    )
    if not len(words):
        return LanguageModel([UNDETERMINED], WordTagger(1, words), char_classes)

    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    unique_words, word_counts = pc.value_counts(words).flatten()
    lexicon = unique_words.take(
        pc.array_sort_indices(word_counts, order="descending")[:lexicon_words]
    )
    tagger = WordTagger(len(languages), lexicon)
    steps_per_epoch = math.ceil(len(words) / (_RUNS_PER_STEP * _MEAN_RUN_WORDS))
    passages = LabelledSequences(
        words, labels[offsets_to_row_indices(offsets)], offsets
    )
    tagger.fit(
        generate_code_switched_batches(
            passages, max(epochs, math.ceil(min_steps / steps_per_epoch))
        )
    )
    return LanguageModel(languages.tolist(), tagger, char_classes)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns with ``lang_pred``, ``score``, ``n_words`` and ``spans``. Only ``text`` is read.

    Words are runs of letters. ``lang_pred`` is the language with the highest expected fraction of words,
    with ties broken alphabetically, and ``score`` is that fraction. ``spans`` holds the code point offsets
    of consecutive words with the same predicted language. Text that is null or has no letters gets
    ``und`` with score 0. Requires no shuffle. See the package documentation for other edge cases.
    """
    return map_texts(docs, model.identify, _OUTPUTS, keep)


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Filter to rows that contain letters and score at least ``min_score``, optionally restricted to ``languages``.

    Rows are returned unchanged. An untrained model always predicts ``und``, so the score threshold is skipped.
    """
    predictions = map_documents(docs, model.identify, _OUTPUTS)
    filtered = predictions.where(
        f"n_words > 0 AND (score >= {min_score} OR lang_pred = '{UNDETERMINED}')"
    )
    return (
        filtered
        if languages is None
        else filtered.where(filtered.lang_pred.isin(*languages))
    ).select("doc.*")


def _sample_passages(
    labelled_docs: DataFrame, passages_per_language: int, passage_chars: int
) -> DataFrame:
    """Return each language's distinct passages with the lowest text hashes (``lot``), ranked in ``turn``.

    A hash cutoff first reduces each language to about twice the sample size, to keep window partitions small.
    """
    valid_docs = labelled_docs.where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    hashed_docs = valid_docs.selectExpr(
        "lang", "text", f"shiftrightunsigned(xxhash64(text), 11) / {2**53} AS lot"
    )
    cutoffs = hashed_docs.groupBy("lang").agg(
        *named_columns(
            cutoff=f"{2 * passages_per_language} / approx_count_distinct(lot)"
        )
    )
    start_sql = f"1 + pmod(hash(text), greatest(length(text) - {passage_chars}, 0) + 1)"
    return (
        hashed_docs.join(with_join_hint(cutoffs), "lang")
        .where("lot < cutoff")
        .selectExpr(
            "lang",
            "lot",
            f"substring({CLEAN_TEXT_SQL}, {start_sql}, {passage_chars}) AS passage",
        )
        .distinct()
        .selectExpr(
            "lang",
            "passage",
            "row_number() OVER (PARTITION BY lang ORDER BY lot, passage) AS turn",
        )
        .where(f"turn <= {passages_per_language}")
    )


def generate_code_switched_batches(
    passages: LabelledSequences, epochs: int
) -> Iterator[LabelledSequences]:
    """Yield training batches. Each epoch splits all passages into random word runs and shuffles them into new sequences."""
    rng = np.random.default_rng(0)
    n_words = len(passages.words)
    for _ in range(epochs):
        boundaries = np.union1d(
            np.flatnonzero(rng.random(n_words) < 1 / _MEAN_RUN_WORDS), passages.offsets
        )
        shuffled_runs = rng.permutation(len(boundaries) - 1)
        for batch_runs in np.array_split(
            shuffled_runs, math.ceil(len(shuffled_runs) / _RUNS_PER_STEP)
        ):
            lengths = boundaries[batch_runs + 1] - boundaries[batch_runs]
            word_indices = ranges(boundaries[batch_runs], lengths)
            offsets = lengths_to_offsets(lengths)
            sequence_offsets = np.union1d(offsets[::_RUNS_PER_SEQUENCE], offsets[-1:])
            yield LabelledSequences(
                passages.words.take(word_indices),
                passages.labels[word_indices],
                sequence_offsets,
            )
