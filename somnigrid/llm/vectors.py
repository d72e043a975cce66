"""Helpers for validating vector columns in Spark and converting them to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from somnigrid.functions.measures import finite_or_null


def is_complete_expr(vector: str) -> str:
    """Build a SQL expression that checks that a vector is non-null and every element is a finite number."""
    return f"coalesce(forall({vector}, entry -> {finite_or_null('double(entry)')} IS NOT NULL), false)"


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padding null or short vectors to ``width``."""
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
