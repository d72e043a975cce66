"""Exact integer matrix multiplication using seven block products instead of eight (Strassen, 1969)."""

from __future__ import annotations

import numpy as np

LEAF_SIZE = 16


def _split_quadrants(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split a matrix into four quadrants in row-major order, zero-padding odd dimensions."""
    rows, columns = ((dim + 1) // 2 for dim in matrix.shape)
    if matrix.shape != (2 * rows, 2 * columns):
        matrix = np.pad(matrix, [(0, dim % 2) for dim in matrix.shape])
    return (
        matrix[:rows, :columns],
        matrix[:rows, columns:],
        matrix[rows:, :columns],
        matrix[rows:, columns:],
    )


def multiply(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Multiply two int64 matrices of any compatible shape, recursing until a dimension is at most ``leaf_size``.

    The identities hold modulo 2**64, so every entry that fits in 64 bits is exact even if intermediate sums overflow.
    """
    if min(*left.shape, *right.shape) <= leaf_size:
        return np.einsum("ij,jk->ik", left, right)
    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b12, b21, b22 = _split_quadrants(right)
    factors = (
        (a11 + a22, b11 + b22),
        (a21 + a22, b11),
        (a11, b12 - b22),
        (a22, b21 - b11),
        (a11 + a12, b22),
        (a21 - a11, b11 + b12),
        (a12 - a22, b21 + b22),
    )
    m1, m2, m3, m4, m5, m6, m7 = (multiply(a, b, leaf_size) for a, b in factors)
    product = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return product[: left.shape[0], : right.shape[1]]
