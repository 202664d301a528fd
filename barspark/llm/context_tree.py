"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions, and each of the 255 possible decisions has a context
tree over the preceding bytes. A node's weighted probability is the mean of its Krichevsky-Trofimov (KT)
estimate and the product of its children's weighted probabilities. A bit is predicted by combining the
estimates at all depths according to their mixture weights. Texts are ASCII-lowercased, and counts are
not updated during scoring.

All counts are derived from *gram* counts. A gram is a byte and its context packed into an integer, with
the predicted byte least significant. Weights are computed bottom-up in tiers of two depths. The subtrees
of a tier are independent, and each has at most 65,536 grams regardless of how frequent its context is.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from barspark.functions.columns import named_columns
from barspark.llm.batches import TextFunction
from barspark.llm.blocks import one_per_task
from barspark.llm.ragged import (
    list_array,
    list_values,
    lengths_to_offsets,
    row_sums,
    string_bytes,
)
from barspark.llm.scoring import EventSpec, ScoringModel, count_events
from barspark.session import checkpoint

DEPTH = 4

# Never occurs in valid UTF-8. Pads the context before a text and serves as the end-of-text symbol.
BOUNDARY_BYTE = 0xFF

_GRAMS_AT_ONCE = 1 << 19
_GRAMS_PER_SHARD = 1 << 16
_BITS = range(8)


def count_grams(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Return each ``gram`` with ``depth`` bytes of context and its ``count``. This table is the trained model."""
    return count_events(docs, _make_gram_events(depth))


def context_tree_model(counts: DataFrame, depth: int = DEPTH) -> ScoringModel:
    """Build a model for ``score_texts`` from gram counts computed with the same ``depth``.

    The model outputs ``score``, the log10 probability of the text, and ``bits_per_byte``, the code length
    per byte. Both include the end-of-text symbol, which counts as one byte and is the only symbol in an
    empty text. If ``counts`` is empty, every byte costs eight bits.
    """

    def look_up_code_lengths(query_grams: DataFrame) -> DataFrame:
        query_grams = checkpoint(query_grams, free_shuffles=True)
        zero_counts = query_grams.selectExpr("gram", "0L AS count")
        grams = (
            counts.select("gram", "count")
            .union(zero_counts)
            .groupBy("gram")
            .agg(*named_columns(count="sum(count)"))
        )
        code_length_sql = " ".join(f"- log2(chance[{bit}])" for bit in _BITS)
        probabilities, _ = _compute_mixture_probabilities(grams, depth)
        return query_grams.join(
            probabilities.selectExpr("gram", f"{code_length_sql} AS bits").hint(
                "merge"
            ),
            "gram",
        )

    def make_scorer(lookup_table: pa.Table) -> TextFunction:
        gram_index = pd.Index(np.asarray(lookup_table["gram"]))
        code_lengths = np.asarray(lookup_table["bits"])

        def score(texts: pa.Array) -> dict[str, np.ndarray]:
            total_bits = num_symbols = 0
            for grams, offsets in _iter_grams(texts, depth):
                total_bits += row_sums(
                    code_lengths[gram_index.get_indexer(grams)], offsets
                )
                num_symbols += np.diff(offsets)
            return {
                "score": -total_bits * math.log10(2),
                "bits_per_byte": total_bits / num_symbols,
            }

        return score

    return ScoringModel(
        _make_gram_events(depth),
        look_up_code_lengths,
        make_scorer,
        {"score": "double", "bits_per_byte": "double"},
    )


def _make_gram_events(depth: int) -> EventSpec:
    if not 2 <= depth <= 6:
        raise ValueError("depth must be from 2 to 6")
    return EventSpec(
        "gram",
        "BIGINT",
        lambda texts: (pa.array(grams) for grams, _ in _iter_grams(texts, depth)),
    )


def _iter_grams(texts: pa.Array, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of grams, one gram per byte or end-of-text symbol, with each text's offsets in the batch."""
    data, offsets = string_bytes(pc.ascii_lower(texts))
    symbols = np.insert(data, offsets[1:], BOUNDARY_BYTE)
    offsets = lengths_to_offsets(np.diff(offsets) + 1)
    padded = np.concatenate([np.full(7, BOUNDARY_BYTE, np.uint8), symbols])
    sliding_windows = np.ndarray(len(symbols), ">i8", padded, strides=(1,))
    for start in range(0, len(symbols), _GRAMS_AT_ONCE):
        grams = sliding_windows[start : start + _GRAMS_AT_ONCE].astype(np.int64)
        for prefix_length in range(1, depth + 1):
            prefix_ends = offsets[:-1] + prefix_length - 1 - start
            grams[prefix_ends[(prefix_ends >= 0) & (prefix_ends < len(grams))]] |= (
                -1 << 8 * prefix_length
            )
        yield grams & (256 ** (depth + 1) - 1), np.clip(offsets - start, 0, len(grams))


def _compute_mixture_probabilities(
    grams: DataFrame, depth: int
) -> tuple[DataFrame, int]:
    """Return each ``gram`` with its per-bit probabilities (``chance``) mixed up to ``depth``, and the number of grams.

    Grams aggregated from longer grams carry their ``evidence``. For these, the result also includes ``rest``,
    the mixture weight remaining for the deeper nodes.
    """
    grams, top, is_internal = (
        checkpoint(grams, free_shuffles=True),
        max(depth - 1, 0),
        "evidence" in grams.columns,
    )
    num_grams = grams.count()
    mixture_columns = ["chance", "rest"] if is_internal else ["chance"]
    output_columns = [*mixture_columns, "evidence"]

    def compute_tier_weights(rows: pa.Table) -> pa.Table:
        child_evidence = (
            list_values(rows["evidence"].combine_chunks())[0] if is_internal else None
        )
        mixture = _compute_node_weights(rows, range(depth, top - 1, -1), child_evidence)
        columns = {
            name: _to_per_bit_lists(getattr(mixture, name)) for name in output_columns
        }
        return pa.table({"gram": rows["gram"], "count": rows["count"], **columns})

    schema = ", ".join(
        [
            "gram BIGINT",
            "count BIGINT",
            *(f"{name} ARRAY<DOUBLE>" for name in output_columns),
        ]
    )
    tier = _group_by_subtree(grams, num_grams, top).applyInArrow(
        compute_tier_weights, schema
    )
    if top == 0:
        return tier.select("gram", *mixture_columns), num_grams

    tier = checkpoint(tier, free_shuffles=True).withColumn(
        "suffix", F.expr(f"gram & {256**top - 1}")
    )
    agg_exprs = named_columns(
        count="sum(count)", evidence=_per_bit_array_sql("sum(evidence[{bit}])")
    )
    parent_tier, num_suffixes = _compute_mixture_probabilities(
        tier.groupBy(F.col("suffix").alias("gram")).agg(*agg_exprs), top - 1
    )
    parent_tier = parent_tier.selectExpr(
        "gram AS suffix", "chance AS chance_above", "rest AS rest_above"
    )
    combined_exprs = named_columns(
        chance=_per_bit_array_sql(
            "chance_above[{bit}] + rest_above[{bit}] * chance[{bit}]"
        ),
        rest=_per_bit_array_sql("rest_above[{bit}] * rest[{bit}]"),
    )
    return (
        tier.join(_with_suffix_join_hint(parent_tier, num_suffixes), "suffix").select(
            "gram", *combined_exprs[: len(mixture_columns)]
        ),
        num_grams,
    )


def _group_by_subtree(grams: DataFrame, size: int, top: int) -> GroupedData:
    """Hash-partition ``size`` grams into bounded shards, keyed by their last ``top`` context bytes."""
    num_shards = max(1, math.ceil(size / _GRAMS_PER_SHARD))
    shard_sql = (
        f"int(pmod(xxhash64(gram & {256**top - 1 << 8}), {num_shards})) AS shard"
    )
    return one_per_task(grams.selectExpr("*", shard_sql), "shard", num_shards)


def _with_suffix_join_hint(parent_tier: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast join if the table fits in one shard, and a sort-merge join otherwise.

    The shuffle has no hot keys because at most 65,536 grams share a suffix.
    """
    return parent_tier.hint("broadcast" if size <= _GRAMS_PER_SHARD else "merge")


def _per_bit_array_sql(template: str) -> str:
    return f"array({', '.join(template.format(bit=bit) for bit in _BITS)})"


class _Mixture(NamedTuple):
    """The mixture over a range of depths, with one entry for each bit of each gram.

    ``chance`` is the probability contributed by these depths, and ``rest`` is the weight remaining for deeper nodes.
    ``evidence`` holds the log weighted probability of each top-level node, stored at the first bit that maps to it.
    """

    chance: np.ndarray
    rest: np.ndarray
    evidence: np.ndarray


def _compute_node_weights(
    rows: pa.Table, depths: range, evidence: np.ndarray | None
) -> _Mixture:
    """Compute the mixture over ``depths``, deepest first. ``evidence`` comes from the child nodes, or is None for leaves."""
    grams = np.asarray(rows["gram"])[:, None]
    counts = np.repeat(np.asarray(rows["count"]), 8)
    paths = (grams & 255 | 256) >> np.arange(7, -1, -1)
    decisions, bits = paths >> 1, (paths & 1).ravel()
    probability, remaining_weight = 0.0, 1.0
    for depth in depths:
        contexts = grams >> 8 & 256**depth - 1
        _, first_indices, node_ids = np.unique(
            (contexts << 8 | decisions).ravel(), return_index=True, return_inverse=True
        )
        zeros, ones = bit_counts = np.bincount(
            bits * len(first_indices) + node_ids, counts, 2 * len(first_indices)
        ).reshape(2, -1)
        log_weighted = log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
        )
        log_kt -= math.log(math.pi)
        node_weights = np.ones(len(first_indices))
        if evidence is not None:
            log_total = np.logaddexp(log_kt, np.bincount(node_ids, evidence))
            node_weights = np.exp(log_kt - log_total)
            log_weighted = log_total - math.log(2)
        weight = node_weights[node_ids]
        estimate = ((bit_counts + 0.5) / (zeros + ones + 1))[bits, node_ids]
        probability = weight * estimate + (1 - weight) * probability
        remaining_weight = (1 - weight) * remaining_weight
        evidence = np.zeros(len(node_ids))
        evidence[first_indices] = log_weighted
    return _Mixture(probability, remaining_weight, evidence)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, uniques = pd.factorize(values)
    return np.array([math.lgamma(value) for value in uniques])[codes]


def _to_per_bit_lists(values: np.ndarray) -> pa.Array:
    return list_array(values, np.arange(0, len(values) + 1, 8))
