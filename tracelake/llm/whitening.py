"""Whitening of embeddings: centred, turned to their principal components and scaled to unit variance.

Three passes over the vectors, each of which leaves sums whose size depends on the dimensions alone: the exact sums per
dimension, the centred scatter, and the covariance of the whitened rows as a check. The components come from the
scatter by a pivoted Cholesky factorisation. Rotations from the right then make the columns of the triangular factor
orthogonal (one-sided Jacobi); since scatter = L L', their squared norms are the eigenvalues and their directions the
eigenvectors, found with high relative accuracy and without squaring anything again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.vectors import matrix, whole_vectors


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """L with L L' = ``a`` for a symmetric matrix without negative eigenvalues; one column for each of its ranks.

    Each step takes the largest diagonal entry left, so the rows of L are a permuted lower triangle.
    """
    left, factor = a.astype(np.float64).copy(), []
    least = np.finfo(np.float64).eps * len(a) * np.diag(a).max(initial=0.0)
    for _ in range(len(a)):
        pivot = int(np.argmax(np.diag(left)))
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        left[pivot, :] = left[:, pivot] = 0.0
        factor.append(column)
    return np.array(factor).T.reshape(len(a), len(factor))


def jacobi_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to rounding, longest first."""
    u = factor.T.copy()  # rows are easier to reach than columns
    for _ in range(sweeps):
        turned = False
        for i in range(len(u) - 1):
            for j in range(i + 1, len(u)):
                p, q, r = u[i] @ u[i], u[j] @ u[j], u[i] @ u[j]
                if abs(r) <= 1e-15 * np.sqrt(p * q):
                    continue
                turned, z = True, (q - p) / (2 * r)
                t = (1.0 if z >= 0 else -1.0) / (abs(z) + np.hypot(1.0, z))
                c = 1 / np.hypot(1.0, t)
                u[i], u[j] = c * (u[i] - t * u[j]), c * (u[j] + t * u[i])
        if not turned:
            break
    return u[np.argsort(-(u**2).sum(axis=1), kind="stable")].T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, falling, and their unit eigenvectors as columns."""
    columns = jacobi_columns(pivoted_cholesky(covariance))
    norms = np.sqrt((columns**2).sum(axis=0))
    return norms**2, columns / np.where(norms > 0, norms, 1)


def _summed(rows: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the symmetric matrices that ``of`` makes of the vectors of a batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            total += of(matrix(batch.column("x"))) if len(batch) else 0.0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "v"])

    cells = rows.select("x").mapInArrow(run, "cell bigint, v double").groupBy("cell").agg(F.sum("v").alias("v")).toPandas()
    out = np.zeros(width * width)
    out[cells["cell"].to_numpy(dtype=np.int64)] = cells["v"]
    return out.reshape(width, width)


def squared_deviation(far: np.ndarray) -> list | np.ndarray:
    """Exact sum of squares of each row of whole numbers, also where it doesn't fit 64 bits."""
    if float(np.abs(far).max(initial=0)) ** 2 * far.shape[1] < 2**62:
        return (far**2).sum(axis=1)
    return [sum(v * v for v in row) for row in far.tolist()]


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32) -> DataFrame:
    """Each row's first ``components`` whitened coordinates; vectors hold whole numbers (quantised embeddings).

    Output, one row per input row and component: id, component (from 1, by falling variance), n (rows fitted),
    deviation (sum over dimensions of (n * x - sum of x)^2, exact, decimal), whitened, explained (share of the
    variance), identity_error (largest absolute entry of the whitened rows' covariance minus the identity, measured).

    Rows whose vector is null, empty, of another length than most, or holds a null or non-finite entry are dropped.
    Components without variance don't exist, so equal vectors (or a single one) and an empty table give no rows.
    Repeated rows count and come out as often as they occur; ids may be null or repeat.
    """
    spark = rows.sparkSession
    schema = f"{id_col} {rows.schema[id_col].dataType.simpleString()}, component int, n bigint, " \
             "deviation decimal(38,0), whitened double, explained double, identity_error double"
    kept = whole_vectors(rows, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("x"))
    sums = (kept.select(F.posexplode("x").alias("at", "v")).groupBy("at")
                .agg(F.sum(F.col("v").cast("decimal(20,0)")).alias("s"), F.count(F.lit(1)).alias("n")).orderBy("at").collect())
    if not sums:
        return spark.createDataFrame([], schema)
    n, total, width = sums[0].n, np.array([int(r.s) for r in sums], dtype=object), len(sums)
    middle = np.array([int(s) // n for s in total], dtype=np.int64)  # n * x - sum, without large numbers on the way
    rest = np.array([int(s) % n for s in total], dtype=np.int64)

    def far(x: np.ndarray) -> np.ndarray:
        return (x - middle) * n - rest

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = far(x) / n
        return centred.T @ centred

    covariance = _summed(kept, width, scatter) / n
    values, vectors = principal_components(covariance)
    share = values / np.trace(covariance) if len(values) else values
    values, vectors, share = values[:components], vectors[:, :components], share[:components]
    k = len(values)
    if k == 0:
        return spark.createDataFrame([], schema)
    turn = vectors / np.sqrt(values)

    def products(x: np.ndarray) -> np.ndarray:
        white = far(x) / n @ turn
        return white.T @ white

    error = float(np.abs(_summed(kept, k, products) / n - np.eye(k)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2048):
                part = batch.slice(start, 2048)
                gap = far(matrix(part.column("x")))
                size = len(part)
                again = pa.array(np.repeat(np.arange(size), k))
                deviation = pa.array([int(v) for v in squared_deviation(gap)], pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(again), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                     pa.array(np.full(size * k, n)), deviation.take(again), pa.array((gap / n @ turn).ravel()),
                     pa.array(np.tile(share, size)), pa.array(np.full(size * k, error))],
                    names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return kept.mapInArrow(run, schema)
