"""PCA whitening: centre embeddings, project them onto their principal components and scale to unit variance.

Raw embeddings vary mostly along a few directions, which then dominate every distance between them.

Vectors that are null or contain a null or non-finite entry are excluded from both fitting and output.
Shorter vectors are zero-padded. Rows are not deduplicated, and ids are only passed through. Zero-variance
directions cannot be whitened and are dropped, so an input with fewer than two distinct vectors, including
an empty one, yields no components. Repeated eigenvalues get an arbitrary orthogonal basis of their
eigenspace. Other columns are ignored, and a passthrough column named ``whitened`` is overwritten.

Vectors are never shuffled. Fitting takes two passes, and tasks emit only sums per pair of dimensions.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barspark.llm.batches import (
    passthrough_struct,
    result_schema,
    expand_passthrough_columns,
)
from barspark.llm.eigen import compute_eigenpairs
from barspark.llm.inputs import quoted
from barspark.llm.ragged import list_array, list_values

# At this dimensionality the scatter matrix takes 128 MB in each task and on the driver.
MAX_DIMENSIONS = 4096

_ENTRIES_PER_BATCH = 1 << 21
_OUTPUTS = {"whitened": "array<double>"}


class Moments(NamedTuple):
    """The vector count, mean and scatter matrix (the sum of outer products of the centred vectors)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray


class WhiteningModel(NamedTuple):
    """A fitted PCA whitening transform.

    The columns of ``components`` are unit vectors, sorted by descending variance.
    ``variances`` are population variances (divided by ``count``).
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(
    vectors: DataFrame, components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model on all vectors, keeping the top ``components`` (by default, all with non-zero variance)."""
    count, mean, scatter = compute_moments(vectors, column)
    covariance = scatter / max(count, 1)
    variances, eigenvectors = compute_eigenpairs(covariance)
    return WhiteningModel(
        count,
        mean,
        eigenvectors[:, :components],
        variances[:components],
        covariance.trace(),
    )


def whiten(
    vectors: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    keep: Sequence[str] = ("vec_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the ``whitened`` array. Dimensions not seen during fitting are ignored."""
    valid_df = _filter_valid_vectors(
        vectors, column, f"{passthrough_struct(keep, _OUTPUTS)} AS carried"
    )
    mean = model.mean
    projection = model.components / np.sqrt(model.variances)

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, deviations in _iter_centred_batches(batches, mean):
            offsets = np.arange(batch.num_rows + 1) * projection.shape[1]
            whitened = list_array((deviations @ projection).ravel(), offsets)
            yield pa.record_batch({"carried": batch["carried"], "whitened": whitened})

    return expand_passthrough_columns(
        valid_df.mapInArrow(project_batches, result_schema(valid_df, _OUTPUTS))
    )


def compute_whitening_error(vectors: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the vectors' covariance matrix and the identity."""
    count, _, scatter = compute_moments(vectors, column)
    return float(abs(scatter / max(count, 1) - np.eye(len(scatter))).max(initial=0))


def compute_moments(vectors: DataFrame, column: str = "embedding") -> Moments:
    """Compute the count, mean and scatter matrix, centring first to avoid precision loss from a large common offset."""
    valid_df = _filter_valid_vectors(vectors, column)
    entries = valid_df.selectExpr(
        "posexplode(array_prepend(vector, 1D)) AS (place, entry)"
    )
    sums = (
        entries.groupBy("place")
        .sum("entry")
        .orderBy("place")
        .limit(MAX_DIMENSIONS + 2)
        .collect()
    )
    count, *totals = [total for _, total in sums] or [0]
    width = len(totals)
    if width > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have {MAX_DIMENSIONS} dimensions at most")
    approx_mean = np.array(totals) / max(count, 1)

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's scatter matrix, one row per dimension, with that dimension's deviation sum appended."""
        products = np.zeros((width, width + 1))
        for _, deviations in _iter_centred_batches(batches, approx_mean):
            products[:, :-1] += deviations.T @ deviations
            products[:, -1] += deviations.sum(axis=0)
        offsets = np.arange(width + 1) * (width + 1)
        yield pa.record_batch(
            {
                "dimension": np.arange(width),
                "products": list_array(products.ravel(), offsets),
            }
        )

    def sum_partials(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        products = sum(
            _matrix(batch["products"], width + 1).sum(axis=0) for batch in batches
        )
        yield pa.record_batch({"dimension": [key[0]], "products": [products]})

    schema = "dimension BIGINT, products ARRAY<DOUBLE>"
    scatter_table = (
        valid_df.mapInArrow(compute_partial_scatter, schema)
        .groupBy("dimension")
        .applyInArrow(sum_partials, schema)
        .toArrow()
    )
    products = _matrix(
        scatter_table.sort_by("dimension")["products"].combine_chunks(), width + 1
    )
    if not np.isfinite(products).all():
        raise OverflowError("the squares of these vectors do not fit in doubles")
    # The mean of the deviations is the first pass's rounding error. Use it to correct the mean and the scatter matrix.
    correction = products[:, -1] / max(count, 1)
    return Moments(
        int(count),
        approx_mean + correction,
        products[:, :-1] - np.outer(products[:, -1], correction),
    )


def _filter_valid_vectors(vectors: DataFrame, column: str, *also: str) -> DataFrame:
    df = vectors.selectExpr(*also, f"CAST({quoted(column)} AS array<double>) AS vector")
    return df.where("forall(vector, entry -> abs(entry) < double('infinity'))")


def _iter_centred_batches(
    batches: Iterator[pa.RecordBatch], mean: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    chunk_size = _ENTRIES_PER_BATCH // max(len(mean), 1)
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk, _matrix(chunk["vector"], len(mean)) - mean


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert a list array to a matrix, zero-padding or truncating each row to ``width``."""
    values, offsets = list_values(lists)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lists), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]
