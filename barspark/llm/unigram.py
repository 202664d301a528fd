"""A word unigram model with add-half smoothing, used as the baseline for other language models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barspark.llm.batches import TextFunction
from barspark.llm.ragged import row_sums
from barspark.llm.scoring import EventSpec, ScoringModel, count_events
from barspark.llm.words import split_on_whitespace
from barspark.session import checkpoint

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""

_TOKEN_EVENTS = EventSpec(
    "token",
    "STRING",
    lambda texts: [
        split_on_whitespace(texts)[0],
        pa.array([END] * len(texts), texts.type),
    ],
)


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each ``token`` with its ``count``. Tokens are the ASCII-lowercased words plus one ``END`` per text."""
    return count_events(docs, _TOKEN_EVENTS)


def unigram_model(counts: DataFrame) -> ScoringModel:
    """Build a unigram model for ``score_texts`` from token counts.

    A token with count c has probability (c + 0.5) / (N + 0.5 * (V + 1)), where N is the total token count
    and V is the vocabulary size. The model outputs ``n_tokens``, ``n_known`` (in-vocabulary tokens),
    ``train_tokens`` (N) and ``base_score`` (the log10 probability of the text). An empty text is scored
    as a single ``END`` token. If ``counts`` is empty, every token has probability 1.
    """
    counts = checkpoint(counts)
    total_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()

    def build_scorer(vocab: pa.Table) -> TextFunction:
        tokens = vocab["token"].combine_chunks()
        token_counts = np.append(vocab["count"], 0)
        log_probs = np.log10(
            (token_counts + 0.5) / (total_tokens + 0.5 * (vocab_size + 1))
        )
        end_idx = tokens.index(END).as_py()

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            words, offsets = split_on_whitespace(texts)
            token_idx = _lookup_token_indices(words, tokens)
            return {
                "n_tokens": np.diff(offsets) + 1,
                "n_known": row_sums(token_idx >= 0, offsets) + (end_idx >= 0),
                "train_tokens": np.full(len(texts), total_tokens),
                "base_score": row_sums(log_probs[token_idx], offsets)
                + log_probs[end_idx],
            }

        return score_batch

    outputs = {
        "n_tokens": "bigint",
        "n_known": "bigint",
        "train_tokens": "bigint",
        "base_score": "double",
    }
    return ScoringModel(
        _TOKEN_EVENTS,
        lambda lookup_keys: lookup_keys.join(counts.hint("merge"), "token"),
        build_scorer,
        outputs,
    )


def _lookup_token_indices(words: pa.Array, tokens: pa.Array) -> np.ndarray:
    """Return each word's index in ``tokens``, or -1. The hash table is built on ``words``, the much smaller side."""
    words = words.dictionary_encode()
    positions = np.full(len(words.dictionary) + 1, -1)
    positions[pc.index_in(tokens, words.dictionary).fill_null(-1).to_numpy()] = (
        np.arange(len(tokens))
    )
    return positions[words.indices.to_numpy()]
