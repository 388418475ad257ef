"""Validate vector columns and convert them to NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from nadirkit.llm.batches import unpack_list_array


def is_finite(vector_col: str) -> Column:
    """Check that a vector is non-null and all its components are finite."""
    all_finite = F.forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def as_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    """Stack finite vectors into a float64 matrix, zero-padded to at least ``min_width`` columns."""
    offsets, values = unpack_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
