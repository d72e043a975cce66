"""The leading eigenpairs of a symmetric matrix by spectrum slicing (Parlett, "The Symmetric Eigenvalue Problem").

By Sylvester's law of inertia, the number of eigenvalues above a shift equals the number of positive eigenvalues of D
in the LDL^T factorization of the shifted matrix. Bisection on that count isolates one eigenvalue, Rayleigh quotient
iteration converges to it cubically, and two more counts verify that it has the expected index in the spectrum.
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_ITERATIONS = 200

# The pivot threshold of Bunch and Kaufman (1977), which minimizes the bound on element growth.
_PIVOT_THRESHOLD = (1 + 17**0.5) / 8


def _select_pivots(submatrix: np.ndarray) -> list[int]:
    """Select the one or two pivot rows for a numerically stable elimination step."""
    column = np.append(0, np.abs(submatrix[1:, 0]))
    max_row = int(column.argmax())
    abs_diagonal = abs(submatrix[0, 0])
    if abs_diagonal >= _PIVOT_THRESHOLD * column[max_row]:
        return [0]
    max_off_diagonal = np.delete(np.abs(submatrix[:, max_row]), max_row).max()
    if abs_diagonal * max_off_diagonal >= _PIVOT_THRESHOLD * column[max_row] ** 2:
        return [0]
    return (
        [max_row]
        if abs(submatrix[max_row, max_row]) >= _PIVOT_THRESHOLD * max_off_diagonal
        else [0, max_row]
    )


def count_eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """Count the eigenvalues greater than ``shift``. A 2x2 block of D always has one eigenvalue of each sign."""
    submatrix = matrix - shift * np.eye(len(matrix))
    count = 0
    while len(submatrix):
        pivots = _select_pivots(submatrix)
        size = len(pivots)
        swap = [len(pivots) - 1, pivots[-1]]
        submatrix[swap] = submatrix[swap[::-1]]
        submatrix[:, swap] = submatrix[:, swap[::-1]]
        pivot_block = submatrix[:size, :size]
        lower_block = submatrix[size:, :size]
        submatrix = submatrix[size:, size:]
        count += int(size == 2 or pivot_block[0, 0] > 0)
        if pivot_block.any():
            half_update = lower_block @ np.linalg.solve(2 * pivot_block, lower_block.T)
            submatrix -= half_update + half_update.T
    return count


class _SpectrumSlicer:
    """Finds the eigenpairs of a unit-norm matrix, caching eigenvalue counts by shift."""

    def __init__(self, matrix: np.ndarray) -> None:
        self._matrix = matrix
        self._counts = {-1.5: len(matrix), 1.5: 0}
        self._rounding = 4 * _EPSILON * len(matrix) ** 0.5

    def eigenpair(self, basis: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the next eigenpair, given the previous eigenvectors as the rows of ``basis``.

        A Rayleigh quotient whose residual bound extends outside the interval may converge to another eigenvalue, so
        the interval is bisected and its midpoint used as the shift. Orthogonalizing against ``basis`` separates
        repeated eigenvalues. The residual's component along ``basis`` comes from the error in those vectors and cannot
        be reduced by iterating, so only the projected residual must converge.
        """
        index = len(basis) + 1
        low, high = self._slice(index)
        while (
            self._counts[low] - self._counts[high] > 1 and high - low > self._rounding
        ):
            low, high = self._halved(index)
        vector = np.random.default_rng(index).standard_normal(len(self._matrix))
        shift = (low + high) / 2
        for _ in range(_MAX_ITERATIONS):
            vector = self._inverse_step(vector, shift, basis)
            product = self._matrix @ vector
            value = float(vector @ product)
            residual = float(np.linalg.norm(error := product - value * vector))
            projected_residual = np.linalg.norm(error - basis.T @ (basis @ error))
            if projected_residual <= 4 * self._rounding and self._certifies(
                index, value, residual
            ):
                return value, vector * np.sign(vector[np.abs(vector).argmax()])
            if low < value - residual and value + residual < high:
                shift = value
            else:
                low, high = self._halved(index)
                shift = (low + high) / 2
        raise ArithmeticError(f"eigenvalue {index} has not converged")

    def _count(self, shift: float) -> int:
        if shift not in self._counts:
            self._counts[shift] = count_eigenvalues_above(self._matrix, shift)
        return self._counts[shift]

    def _slice(self, index: int) -> tuple[float, float]:
        """Return the tightest pair of cached shifts that brackets the eigenvalue at ``index`` (1 is the largest)."""
        low = max(shift for shift, count in self._counts.items() if count >= index)
        return low, min(shift for shift in self._counts if shift > low)

    def _halved(self, index: int) -> tuple[float, float]:
        self._count(sum(self._slice(index)) / 2)
        return self._slice(index)

    def _inverse_step(
        self, vector: np.ndarray, shift: float, basis: np.ndarray
    ) -> np.ndarray:
        try:
            vector = np.linalg.solve(self._matrix - shift * np.eye(len(vector)), vector)
        except np.linalg.LinAlgError:
            return self._inverse_step(vector, shift + self._rounding, basis)
        for _ in range(2):
            vector = vector / np.abs(vector).max()
            vector -= basis.T @ (basis @ vector)
        return vector / np.linalg.norm(vector)

    def _certifies(self, index: int, value: float, residual: float) -> bool:
        """Check that the eigenvalue at ``index`` lies within ``residual`` of ``value``.

        The residual bound alone only guarantees that some eigenvalue does.
        """
        margin = residual + 16 * self._rounding
        return self._count(value + margin) < index <= self._count(value - margin)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues in descending order, and their unit eigenvectors as rows.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get orthogonal vectors in their eigenspace.
    """
    norm = np.linalg.norm(matrix) or 1.0
    slicer = _SpectrumSlicer(matrix / norm)
    values = np.empty(count)
    vectors = np.empty((count, len(matrix)))
    for i in range(count):
        values[i], vectors[i] = slicer.eigenpair(vectors[:i])
    return values * norm, vectors
