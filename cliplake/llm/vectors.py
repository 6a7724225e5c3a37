"""Helpers for validating vector columns in Spark and converting them to NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite(vector: Column | str) -> Column:
    """Return false if the vector is null or has a null, infinite or NaN component, and true otherwise."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix with one row each, zero-padding those shorter than ``width``."""
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the float64 vectors, scaled by exact powers of two to avoid overflow, and their squared norms."""
    matrix = to_matrix(vectors, width).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.square(matrix).sum(axis=1)


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalize the vectors, which must be non-zero."""
    matrix, squared_norms = to_scaled_matrix(vectors, width)
    return matrix / np.sqrt(squared_norms)[:, None]
