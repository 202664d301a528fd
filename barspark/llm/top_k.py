"""Exact top-k search by inner product, using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

The dimensions are split into m slices. Each slice ranks the vectors by partial score, and a
vector's total score is the sum of its m partial scores.

1. Cogroup queries and vectors into tiles of bounded size and take each slice's top candidates. The k-th
   best total score among them is a safe cutoff. Also record each slice's maximum partial score (*peak*)
   in each hash bucket of a few vectors (*cell*).
2. Select all candidates with a partial score of at least cutoff / m. Only cells whose peaks sum to at
   least the cutoff are fetched, and only slices whose peak reaches cutoff / m are scored.
3. Compute the missing partial scores for candidates whose upper bound still reaches the cutoff.

Phase 1 scores every query against every vector. The later phases read a few hundred vectors per query.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barspark.functions.columns import named_columns
from barspark.llm.ragged import (
    iter_bounded_slices,
    list_array,
    list_values,
    offsets_to_row_indices,
    ranges,
    run_offsets,
    struct_array,
)
from barspark.session import checkpoint

BLOCK_COMPONENTS = 1 << 21
_SCORES_PER_BATCH = 1 << 20
_NO_CUTOFF = -(1 << 62)

# Target cell size, then per-query limits (as multiples of k) on candidates per slice and cell ranges per tile.
_VECTORS_PER_CELL = 4
_LEADING_ENTRIES = 16
_MAX_LISTED_RANGES = 8

_RANGE_TYPE = "STRUCT<first: BIGINT, last: BIGINT, bound: BIGINT, peaks: ARRAY<BIGINT>>"
_TILE_SUMMARY_SCHEMA = f"vec_id BIGINT, vector_block BIGINT, leading ARRAY<BIGINT>, stretches ARRAY<{_RANGE_TYPE}>"
_SCORES_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and each ``embedding`` quantised to an integer ``vector`` as floor(scale * x).

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    valid_df = embeddings.where("forall(embedding, x -> abs(x) < double('infinity'))")
    return valid_df.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    slices: int = 2,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    Both inputs need ``vec_id`` and an integer ``vector``. A query never matches its own id, ties go to
    the smaller id, and fewer than ``k`` rows are returned if there are too few vectors. Rows with a null
    id, vector or component are dropped, and ids are deduplicated by keeping the greatest vector. Shorter
    vectors are zero-padded. Vectors large enough that a score might overflow raise an error. Other
    columns are ignored. The result is empty if either input is empty.
    """
    # Among identical vectors, only the k smallest ids can be returned. Keep one extra in case one is the query itself.
    duplicate_rank = (
        "row_number() OVER (PARTITION BY vector ORDER BY vec_id) AS copy_no"
    )
    vectors = checkpoint(
        _clean_vectors(vectors)
        .selectExpr("*", duplicate_rank)
        .where(f"copy_no <= {k + 1}")
        .drop("copy_no")
    )
    queries = checkpoint(_clean_vectors(queries))
    (num_queries, query_width), (num_vectors, vector_width) = map(
        _get_matrix_shape, (queries, vectors)
    )
    searcher = _TileSearcher(k, slices, max(vector_width, query_width))
    num_query_blocks = math.ceil(num_queries * searcher.width / block_components)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_vector_blocks = math.ceil(
        max(
            num_vectors * searcher.width / block_components,
            parallelism / num_query_blocks,
        )
    )
    cells_per_block = math.ceil(num_vectors / num_vector_blocks / _VECTORS_PER_CELL)
    queries = queries.selectExpr(
        "*", f"pmod(xxhash64(vec_id), {num_query_blocks}) AS query_block"
    )
    vectors = vectors.selectExpr(
        "*", f"pmod(xxhash64(vec_id), {num_vector_blocks * cells_per_block}) AS cell"
    )
    vectors = vectors.selectExpr("*", f"cell DIV {cells_per_block} AS vector_block")

    replicated_queries = queries.selectExpr(
        "*", f"explode(sequence(0L, {num_vector_blocks - 1})) AS vector_block"
    )
    replicated_vectors = vectors.selectExpr(
        "*", f"explode(sequence(0L, {num_query_blocks - 1})) AS query_block"
    )
    summaries = checkpoint(
        _apply_per_tile(
            replicated_queries,
            replicated_vectors,
            searcher.survey,
            _TILE_SUMMARY_SCHEMA,
        ),
        free_shuffles=True,
    )
    cutoffs = (
        summaries.selectExpr("vec_id", "explode(leading) AS cutoff")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY vec_id ORDER BY cutoff DESC) AS rank"
        )
        .where(f"rank = {k}")
    )
    query_ranges = checkpoint(
        summaries.join(cutoffs, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "vector_block",
            "stretches",
            f"coalesce(cutoff, {_NO_CUTOFF}) AS cutoff",
        )
        .selectExpr(
            "* EXCEPT (stretches)",
            "filter(stretches, stretch -> stretch.bound >= cutoff) AS stretches",
        )
        .where("size(stretches) > 0")
        .join(queries, "vec_id")
    )
    candidate_cells = query_ranges.selectExpr("query_block", "inline(stretches)")
    candidate_cells = candidate_cells.selectExpr(
        "query_block", "explode(sequence(first, last)) AS cell"
    ).distinct()
    scores = _apply_per_tile(
        query_ranges,
        vectors.join(candidate_cells, "cell"),
        searcher.resolve,
        _SCORES_SCHEMA,
    )
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return scores.selectExpr("query_id", rank, "vec_id", "score").where(f"rank <= {k}")


def _clean_vectors(rows: DataFrame) -> DataFrame:
    valid_df = rows.where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return valid_df.groupBy(*named_columns(vec_id="bigint(vec_id)")).agg(
        *named_columns(vector="max(CAST(vector AS array<bigint>))")
    )


def _get_matrix_shape(rows: DataFrame) -> tuple[int, int]:
    return rows.selectExpr(
        "greatest(count(*), 1)", "greatest(max(size(vector)), 1)"
    ).first()


def _apply_per_tile(
    queries: DataFrame,
    vectors: DataFrame,
    work: Callable[[pa.Table, pa.Table], Iterator[list]],
    columns: str,
) -> DataFrame:
    """Apply ``work`` to each tile's queries and cell-sorted vectors. ``columns`` is the output schema as DDL."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    tile_key = ["query_block", "vector_block"]

    def process_tile(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        batches = (
            work(ours, theirs.sort_by("cell"))
            if ours.num_rows and theirs.num_rows
            else []
        )
        return pa.concat_tables(
            [
                schema.empty_table(),
                *(pa.table(batch, schema.names).cast(schema) for batch in batches),
            ]
        )

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    left, right = (df.toDF(*df.columns).groupBy(tile_key) for df in (queries, vectors))
    return left.cogroup(right).applyInArrow(process_tile, columns)


class _TileSearcher(NamedTuple):
    k: int
    slices: int
    width: int

    def survey(self, queries: pa.Table, vectors: pa.Table) -> Iterator[list]:
        """Phase 1: yield each query's top candidate scores and the cell ranges that reach the tile-local cutoff."""
        query_ids, vector_ids, cells = map(
            np.asarray, (queries["vec_id"], vectors["vec_id"], vectors["cell"])
        )
        cell_starts = run_offsets(cells)[:-1]
        top_n = min(_LEADING_ENTRIES * self.k, len(vector_ids))
        for chunk, partial_scores in _iter_partial_scores(
            self._matrix(queries), self._matrix(vectors), self.slices
        ):
            is_candidate = np.zeros(partial_scores.shape, bool)
            np.put_along_axis(
                is_candidate,
                np.argpartition(partial_scores, -top_n)[..., -top_n:],
                True,
                axis=2,
            )
            query_idx, vector_idx = np.nonzero(
                is_candidate.any(axis=0) & (query_ids[chunk, None] != vector_ids)
            )
            query_idx, _, scores = self._best(
                np.stack(
                    [
                        query_idx,
                        vector_ids[vector_idx],
                        partial_scores[:, query_idx, vector_idx].sum(axis=0),
                    ]
                )
            )
            offsets = np.searchsorted(query_idx, np.arange(partial_scores.shape[1] + 1))
            cutoffs = np.where(
                np.diff(offsets) == self.k,
                np.append(0, scores)[offsets[1:]],
                _NO_CUTOFF,
            )
            cell_ranges = self._stretches(
                np.maximum.reduceat(partial_scores, cell_starts, axis=2),
                cells[cell_starts],
                cutoffs,
            )
            yield [
                query_ids[chunk],
                queries["vector_block"][chunk],
                list_array(scores, offsets),
                cell_ranges,
            ]

    def resolve(self, queries: pa.Table, vectors: pa.Table) -> Iterator[list]:
        """Phases 2 and 3: yield each query's top matches that lie in its cell ranges and reach its ``cutoff``."""
        query_ids, vector_ids, cells = map(
            np.asarray, (queries["vec_id"], vectors["vec_id"], vectors["cell"])
        )
        query_slices, vector_slices = (
            np.array_split(self._matrix(table), self.slices, axis=1)
            for table in (queries, vectors)
        )
        cell_ranges = queries["stretches"].combine_chunks()
        first_cells, last_cells, _, peaks = cell_ranges.flatten().flatten()
        range_query_idx = np.asarray(cell_ranges.value_parent_indices())
        peaks = list_values(peaks)[0].reshape(-1, self.slices)
        starts = np.searchsorted(cells, first_cells)
        sizes = np.searchsorted(cells, last_cells, "right") - starts
        results = [np.empty((3, 0), np.int64)]
        for chunk in iter_bounded_slices(sizes, _SCORES_PER_BATCH // self.width + 1):
            query_idx = np.repeat(range_query_idx[chunk], sizes[chunk])
            vector_idx = ranges(starts[chunk], sizes[chunk])
            bounds = np.repeat(peaks[chunk], sizes[chunk], axis=0).T
            cutoffs = np.asarray(queries["cutoff"])[query_idx]
            thresholds = -(-cutoffs // self.slices)
            is_scored = bounds >= thresholds
            _score(
                bounds, is_scored, query_slices, query_idx, vector_slices, vector_idx
            )
            is_candidate = (bounds >= thresholds).any(axis=0) & (
                query_ids[query_idx] != vector_ids[vector_idx]
            )
            _score(
                bounds,
                ~is_scored & is_candidate & (bounds.sum(axis=0) >= cutoffs),
                query_slices,
                query_idx,
                vector_slices,
                vector_idx,
            )
            entries = np.stack(
                [query_ids[query_idx], vector_ids[vector_idx], bounds.sum(axis=0)]
            )
            results.append(
                self._best(entries[:, is_candidate & (entries[2] >= cutoffs)])
            )
        yield list(np.concatenate(results, axis=1))

    def _best(self, entries: np.ndarray) -> np.ndarray:
        """Return the top k entries per query, sorted. Each column of ``entries`` is (query, vector id, score)."""
        entries = entries[:, np.lexsort((entries[1], -entries[2], entries[0]))]
        return entries[:, ranges(0, np.diff(run_offsets(entries[0]))) < self.k]

    def _stretches(
        self, peaks: np.ndarray, cells: np.ndarray, cutoffs: np.ndarray
    ) -> pa.Array:
        """Return the cell ranges whose upper bound reaches each query's cutoff, merging neighbours to cap the count."""
        query_idx, cell_idx = np.nonzero(peaks.sum(axis=0) >= cutoffs[:, None])
        counts = np.bincount(query_idx)
        starts = np.flatnonzero(
            ranges(0, counts) % -(-counts[query_idx] // (_MAX_LISTED_RANGES * self.k))
            == 0
        )
        ends = np.append(starts[1:], len(cell_idx)) - 1
        peaks = np.maximum.reduceat(peaks[:, query_idx, cell_idx], starts, axis=1)
        cell_ranges = struct_array(
            first=cells[cell_idx[starts]],
            last=cells[cell_idx[ends]],
            bound=peaks.sum(axis=0),
            peaks=list_array(peaks.T.ravel(), np.arange(len(starts) + 1) * self.slices),
        )
        return list_array(cell_ranges, run_offsets(query_idx[starts]))

    def _matrix(self, rows: pa.Table) -> np.ndarray:
        values, offsets = list_values(rows["vector"].combine_chunks())
        matrix = np.zeros((rows.num_rows, self.width), np.int64)
        matrix[offsets_to_row_indices(offsets), ranges(0, np.diff(offsets))] = values
        return matrix


def _iter_partial_scores(
    queries: np.ndarray, vectors: np.ndarray, slices: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield partial scores indexed by (slice, query, vector), one chunk of queries at a time."""
    score_bound = (
        np.linalg.norm(queries, axis=1).max() * np.linalg.norm(vectors, axis=1).max()
    )
    if score_bound >= 2**62 / slices:
        raise OverflowError(
            "these vectors are too large for 64-bit scores; quantise them with a smaller scale"
        )
    # Matrix multiplication is much faster in float64, and exact as long as every sum stays below 2**53.
    dtype = np.float64 if score_bound < 2**52 else np.int64
    query_slices, vector_slices = (
        np.array_split(matrix.astype(dtype), slices, axis=1)
        for matrix in (queries, vectors)
    )
    chunk_size = max(1, _SCORES_PER_BATCH // (slices * len(vectors)))
    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        yield chunk, np.array(
            [
                query_slice[chunk] @ vector_slice.T
                for query_slice, vector_slice in zip(query_slices, vector_slices)
            ],
            np.int64,
        )


def _score(
    bounds: np.ndarray,
    wanted: np.ndarray,
    ours: list,
    query: np.ndarray,
    theirs: list,
    row: np.ndarray,
) -> None:
    """Overwrite ``bounds`` in place with exact partial scores wherever the ``wanted`` mask is set.

    Both are indexed by (slice, pair). For each pair, ``query`` indexes the query slices in ``ours``
    and ``row`` indexes the vector slices in ``theirs``.
    """
    for slice_bounds, mask, query_slice, vector_slice in zip(
        bounds, wanted, ours, theirs
    ):
        slice_bounds[mask] = np.einsum(
            "ij,ij->i", query_slice[query[mask]], vector_slice[row[mask]]
        )
