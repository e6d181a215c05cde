"""Vectors of whole numbers, shared by the operators that must add up exactly.

Sums of whole numbers don't depend on the order in which tasks add them, so
results are the same on every cluster and in every run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Components below this size keep every squared distance within 64 bits.
MOST = 1 << 26


def is_finite(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components; false for a null vector."""
    parts = vector.cast("array<double>")
    return F.coalesce(F.forall(parts, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def whole_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component x.

    A component too large for exact distances stops the job with an error.
    """

    def whole(x: Column) -> Column:
        scaled = x * F.lit(float(scale))
        too_large = F.raise_error(F.concat(F.lit("vector component is too large for exact distances: "), x.cast("string")))
        return F.when(F.abs(scaled) < MOST, F.floor(scaled).cast("int")).otherwise(too_large.cast("int"))

    return F.transform(vector.cast("array<double>"), whole)


def to_matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """A list column whose rows all have ``width`` numbers, as 64-bit whole numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def to_lists(matrix: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """The rows of a matrix as a list column."""
    rows, width = matrix.shape
    offsets = pa.array(np.arange(rows + 1, dtype=np.int32) * width)
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(matrix).ravel(), kind))
