"""Embedding whitening: leading principal components scaled to unit variance.

The centred covariance is summed up by Spark; its few leading eigenpairs are
found on the driver, whose work depends on the vectors' length alone: reflections
make the matrix tridiagonal, sign counts bracket each eigenvalue, and inverse
iteration gives the eigenvectors, kept apart where eigenvalues lie close
together.  The components then travel to the tasks, which project every vector.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.vector_batches import largest, longs, matrix, scaled, summed, with_room
from campaignlens.session import materialize

# Executors get these functions by value, so they need no package path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(T, Q) with Q orthogonal, T tridiagonal and matrix = Q T Q'."""
    t, q = matrix.copy(), np.eye(len(matrix))
    for k in range(len(t) - 2):
        mirror = t[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length > 0:
            mirror /= length
            t[k + 1:, k:] -= 2 * np.outer(mirror, mirror @ t[k + 1:, k:])
            t[k:, k + 1:] -= 2 * np.outer(t[k:, k + 1:] @ mirror, mirror)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ mirror, mirror)
    diagonal, beside = np.diag(t), (np.diag(t, 1) + np.diag(t, -1)) / 2
    return np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1), q


def count_above(t: np.ndarray, bound: float, least: float) -> int:
    """Number of eigenvalues of a tridiagonal matrix above ``bound``, from the signs of its pivots."""
    count, pivot = 0, 1.0
    for value, beside in zip(np.diag(t), [0.0, *np.diag(t, 1)]):
        pivot = value - bound - beside * beside / pivot
        if abs(pivot) < least:
            pivot = -least
        count += pivot > 0
    return count


def leading_eigenpairs(symmetric: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    t, q = tridiagonal(symmetric)
    size = np.abs(t).sum(axis=1).max()
    if size == 0:
        return np.zeros(min(count, len(t))), np.eye(len(t))[:, :count]
    step, random = np.finfo(float).eps * size, np.random.default_rng(1)
    values, vectors = [], []
    for k in range(min(count, len(t))):
        low, high = -size, size
        while low < (middle := (low + high) / 2) < high and high - low > step / 16:
            low, high = (middle, high) if count_above(t, middle, step * 1e-8) > k else (low, middle)
        values.append((low + high) / 2)
        near = [v for v, value in zip(vectors, values) if value - values[-1] < 1e-3 * size]
        vector = random.standard_normal(len(t))
        # A shift beside the eigenvalue keeps the system solvable; the shifts of equal ones differ.
        shifted = t - (values[-1] + (k + 1) * step) * np.eye(len(t))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for other in near * 2:
                vector -= (other @ vector) * other
        vectors.append(vector / np.linalg.norm(vector))
    return np.array(values), q @ np.array(vectors).T


def whiten_vectors(vectors: DataFrame, components: int = 4, factor: int = 256) -> DataFrame:
    """The leading whitened components of every vector in ``vec_id``, ``embedding``.

    Entries become integers floor(``factor`` * entry).  Each distinct integer
    vector counts once in the mean and the covariance, so copies do not tilt the
    components.  Left out are NULL and empty vectors, those with NULL or non-finite
    entries, and those of another length than most (of two equally common lengths,
    the greater one counts).

    One row per vector and ``component`` (from 1, by falling variance): ``n``
    distinct vectors, ``deviation`` (squared length of n times the vector minus the
    sum, exact; NULL beyond 64 bits), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity).  A component without variance cannot be
    whitened: its ``whitened`` is NULL.  Repeated rows come back each.  An empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = materialize(scaled(vectors, factor), "scaled-vectors")
    common = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], RESULT)
    rows = rows.where(F.size("x") == common["width"])
    distinct = materialize(rows.select("x").distinct(), "distinct-vectors")
    n, *sums = summed(distinct, lambda x: np.array(
        [len(x), *with_room(x, len(x) * largest(x)).sum(axis=0)], dtype=object), exact=True)
    mean, totals = np.array([s / n for s in sums]), np.array(sums, dtype=object)

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ centred).ravel()

    covariance = summed(distinct, products, exact=False).reshape(len(mean), -1) / n
    variances, axes = leading_eigenpairs(covariance, components)
    variance = np.trace(covariance)
    usable = variances > 1e-12 * variance
    scale = np.where(usable, 1 / np.sqrt(np.where(usable, variances, 1)), np.nan)
    sum_size, squared_sum = largest(totals), int(totals @ totals)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("x"))
                white = (x - mean) @ axes * scale
                size = largest(x)
                wide = with_room(x, len(sums) * size * max(size, sum_size))
                squares, crossed = ((wide * y).sum(axis=1).astype(object) for y in (wide, totals.astype(wide.dtype)))
                edges = pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), longs(n * (n * squares - 2 * crossed) + squared_sum),
                     pa.ListArray.from_arrays(edges, white.ravel())], ["vec_id", "deviation", "white"])

    def whitened(frame: DataFrame) -> DataFrame:
        return frame.mapInArrow(project, "vec_id long, deviation long, white array<double>")

    used = np.flatnonzero(usable).tolist()
    spread = whitened(distinct.select(F.lit(0).cast("long").alias("vec_id"), "x")).agg(F.lit(0.0), *[
        F.abs(F.covar_pop(F.col("white")[i], F.col("white")[j]) - float(i == j)) for i in used for j in used if i <= j]).first()
    shares = F.array(*[F.lit(float(v / variance) if variance else 0.0) for v in variances])
    return whitened(rows).select("vec_id", "deviation", F.posexplode("white").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.nanvl("value", F.lit(None).cast("double")).alias("whitened"), shares[F.col("at")].alias("explained"),
        F.lit(max(spread)).alias("identity_error"))
