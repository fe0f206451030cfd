"""Embedding vectors as DataFrame columns and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_whole(vector: Column) -> Column:
    """True for a vector with at least one component, all of them finite; false for null."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def whole_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector is whole and of the usual length: the most frequent one, the greater of equals."""
    kept = rows.where(is_whole(F.col(vector_col)))
    usual = kept.groupBy(F.size(vector_col).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return kept.where(F.size(vector_col) == (usual.width if usual else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0), dtype=flat.dtype)
