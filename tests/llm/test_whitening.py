import numpy as np
import pytest

from barspark.llm import whitening
from barspark.llm.eigen import compute_eigenpairs, pivoted_cholesky
from barspark.llm.inputs import read_corpus_table
from barspark.llm.whitening import fit_whitening, compute_whitening_error, whiten
from tests.llm.support import table
from tests.support import values

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


@pytest.mark.parametrize(
    ("size", "rank"), [(1, 1), (2, 2), (7, 7), (64, 64), (40, 9), (5, 0), (0, 0)]
)
def test_eigenpairs_match_lapack_and_are_truncated_to_rank(size, rank):
    factor = np.random.default_rng(size).normal(size=(size, rank))
    matrix = factor @ factor.T
    eigenvalues, eigenvectors = compute_eigenpairs(matrix)
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1][:rank], abs=1e-11
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(np.eye(rank), abs=1e-13)
    assert matrix @ eigenvectors == pytest.approx(eigenvectors * eigenvalues, abs=1e-11)


def test_cholesky_factor_is_triangular_in_pivot_order():
    matrix = np.array([[2.0, 3, 2], [3, 9, 3], [2, 3, 5]])
    assert pivoted_cholesky(matrix)[[1, 2, 0]] == pytest.approx(
        np.array([[3, 0, 0], [1, 2, 0], [1, 0.5, 0.75**0.5]])
    )


def test_tiny_eigenvalues_retain_relative_accuracy():
    """Compare the product of the eigenvalues with the determinant, which is known exactly from the scales."""
    scales = 10.0 ** np.array([-12, 0, -6, -15, -3, -9])
    correlations = 0.5 + 0.5 * np.eye(6)
    eigenvalues, _ = compute_eigenpairs(correlations * np.outer(scales, scales))
    assert eigenvalues.prod() / (
        np.linalg.det(correlations) * scales.prod() ** 2
    ) == pytest.approx(1, abs=1e-13)


def test_whitening_matches_numpy_with_large_offset(spark):
    rng = np.random.default_rng(1)
    samples = np.round(rng.normal(size=(600, 9)) @ rng.normal(size=(9, 9)) * 64) / 64
    vectors = table(
        spark, VECTORS_SCHEMA, enumerate((samples + 2.0**30).tolist())
    ).repartition(7)
    model = fit_whitening(vectors, components=5)

    variances, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(samples.T, bias=True))
    )
    expected = ((samples - samples.mean(axis=0)) @ eigenvectors / np.sqrt(variances))[
        :, :5
    ]
    whitened_df = whiten(vectors, model)
    actual = np.array([row for _, row in values(whitened_df, "vec_id", "whitened")])
    assert actual == pytest.approx(
        expected * np.sign((actual * expected).sum(axis=0)), abs=1e-6
    )
    assert model.explained == pytest.approx(variances[:5] / variances.sum(), rel=1e-12)
    assert (
        compute_whitening_error(whitened_df)
        < 1e-12
        < 1
        < compute_whitening_error(vectors, "embedding")
    )


def test_drops_invalid_vectors_and_keeps_duplicates(spark):
    valid_rows = [(1, [2.0, 0.0, 0.1]), (1, [2.0, 0.0, 0.1]), (None, [-4.0, 0.0, 0.1])]
    invalid_rows = [
        (2, None),
        (3, [1.0, None]),
        (4, [float("nan")]),
        (5, [1.0, float("-inf"), 1.0, 1.0]),
    ]
    vectors = table(spark, VECTORS_SCHEMA, valid_rows + invalid_rows).selectExpr(
        "*", "'a' AS vector", "'b' AS Whitened", "'c' AS carried"
    )
    model = fit_whitening(vectors)
    assert (model.count, model.variances.tolist()) == (3, pytest.approx([8]))

    whitened_df = whiten(vectors, model, keep=vectors.columns)
    assert whitened_df.columns == [
        "vec_id",
        "embedding",
        "vector",
        "carried",
        "whitened",
    ]
    assert values(whitened_df, "vec_id", "vector", "whitened") == [
        (None, "a", pytest.approx([-(2**0.5)])),
        *[(1, "a", pytest.approx([0.5**0.5]))] * 2,
    ]


def test_pads_short_vectors_and_handles_equal_variances(spark):
    vectors = table(
        spark, VECTORS_SCHEMA, enumerate([[1.0], [-1.0], [0.0, 1.0], [0.0, -1.0], []])
    )
    model = fit_whitening(vectors)
    assert (
        model.variances == pytest.approx([0.4, 0.4])
        and compute_whitening_error(whiten(vectors, model)) < 1e-14
    )
    assert values(
        whiten(table(spark, VECTORS_SCHEMA, [(9, [0.0, 0.0, 5.0])]), model), "whitened"
    ) == [[0, 0]]


@pytest.mark.parametrize("rows", [[], [(1, [])], [(1, [0.1, 0.7])] * 49])
def test_zero_variance_input_yields_no_components(spark, rows):
    vectors = table(spark, VECTORS_SCHEMA, rows)
    model = fit_whitening(vectors)
    assert model.explained.tolist() == []
    assert values(whiten(vectors, model), "whitened") == [[]] * len(rows)


def test_raises_on_too_many_dimensions_or_overflow(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="dimensions"):
        fit_whitening(table(spark, VECTORS_SCHEMA, [(1, [1.0] * 9)]))
    with pytest.raises(OverflowError):
        fit_whitening(table(spark, VECTORS_SCHEMA, [(1, [1e200]), (2, [-1e200])]))


def test_whitens_sample_embeddings(spark, sample_dir):
    embeddings = read_corpus_table(spark, sample_dir, "embeddings")
    model = fit_whitening(embeddings)
    assert (
        model.explained.sum() == pytest.approx(1)
        and compute_whitening_error(whiten(embeddings, model)) < 1e-12
    )
