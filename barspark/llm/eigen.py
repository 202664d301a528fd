"""Eigenpairs of a positive semidefinite matrix by pivoted Cholesky and one-sided Jacobi (Veselić and Hari, 1989).

If A = L L' and plane rotations make the columns of L orthogonal, each column is an eigenvector of A
scaled by the square root of its eigenvalue. Small eigenvalues are computed with high relative
accuracy, which matters because whitening divides by them.
"""

from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(float).eps


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as columns.

    Signs are normalised so that the largest-magnitude entry of each eigenvector is positive.
    """
    columns = orthogonalise_columns(pivoted_cholesky(matrix))
    norms = np.linalg.norm(columns, axis=0)
    signs = [np.sign(column[abs(column).argmax()]) for column in columns.T]
    descending_order = np.argsort(-norms, kind="stable")
    return norms[descending_order] ** 2, (columns * signs / norms)[:, descending_order]


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Return L of shape (n, rank) such that ``matrix`` = L L'. L is triangular when its rows are in pivot order.

    Each step pivots on the dimension with the largest residual variance. A dimension whose residual is within
    the rounding error of its original variance is linearly dependent on earlier pivots and is never selected.
    """
    size = len(matrix)
    factor = np.zeros((size, size))
    residual_variance = matrix.diagonal().copy()
    tolerance = 64 * size * _EPSILON * abs(residual_variance)
    is_pivoted = np.zeros(size, bool)
    for rank in range(size):
        residual_variance[is_pivoted | (residual_variance <= tolerance)] = 0
        pivot = residual_variance.argmax()
        if residual_variance[pivot] == 0:
            return factor[:, :rank]
        is_pivoted[pivot] = True
        residual_column = matrix[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        factor[:, rank] = np.where(
            is_pivoted, 0, residual_column / np.sqrt(residual_variance[pivot])
        )
        factor[pivot, rank] = np.sqrt(residual_variance[pivot])
        residual_variance -= factor[:, rank] ** 2
    return factor


def orthogonalise_columns(factor: np.ndarray) -> np.ndarray:
    """Apply sweeps of Jacobi rotations until all columns are orthogonal to working precision."""
    columns = factor.T.copy()
    tolerance = 4 * np.sqrt(len(factor)) * _EPSILON
    converged = False
    while not converged:
        converged = True
        for left, right in _round_robin_pairs(len(columns)):
            x, y = columns[left], columns[right]
            xx, yy, xy = (
                np.einsum("ij,ij->i", *pair) for pair in ((x, x), (y, y), (x, y))
            )
            needs_rotation = abs(xy) > tolerance * np.sqrt(xx) * np.sqrt(yy)
            if needs_rotation.any():
                converged = False
                zeta = (yy - xx)[needs_rotation] / (2 * xy[needs_rotation])
                tangent = (np.copysign(1, zeta) / (abs(zeta) + np.hypot(1, zeta)))[
                    :, None
                ]
                x, y, secant = (
                    x[needs_rotation],
                    y[needs_rotation],
                    np.hypot(1, tangent),
                )
                columns[left[needs_rotation]], columns[right[needs_rotation]] = (
                    x - tangent * y
                ) / secant, (y + tangent * x) / secant
    return columns.T


def _round_robin_pairs(num_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all column index pairs in round-robin order. Pairs in a round are disjoint, so they can be rotated together."""
    indices = np.arange(num_columns + num_columns % 2)
    for _ in range(len(indices) - 1):
        left, right = np.split(indices, 2)
        in_bounds = np.maximum(left, right[::-1]) < num_columns
        yield left[in_bounds], right[::-1][in_bounds]
        indices[1:] = np.roll(indices[1:], 1)
