"""Centroid clustering of embeddings in exact integers.

The nearest centroid is found by a tournament.  For two centroids a < b, the
points as near to one as to the other form a plane with an integer normal and
threshold; the sign of one linear test says which of them is nearer, and zero
favours a.  So k - 1 tests per vector leave the nearest centroid, and only its
distance is computed.

All numbers are integers, so the result does not depend on how rows are spread
over tasks.  Each round adds up the vectors of every cluster inside the tasks;
only one sum per cluster and place reaches the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.vector_batches import LARGEST, largest, longs, matrix, scaled, summed, with_room
from campaignlens.session import materialize

# Executors get these functions by value, so they need no package path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Bisectors:
    """Centroids with the normal and threshold of the plane between each two."""

    def __init__(self, points: np.ndarray):
        self.size = largest(points)
        self.points = self.roomy(points)
        self.normals = 2 * (self.points[None, :] - self.points[:, None])
        squares = (self.points**2).sum(axis=1)
        self.thresholds = squares[None, :] - squares[:, None]

    def roomy(self, x: np.ndarray) -> np.ndarray:
        """Integers wide enough for tests and distances."""
        return with_room(x, 16 * x.shape[1] * max(self.size, largest(x))**2)

    def winners(self, x: np.ndarray) -> np.ndarray:
        """Number of the nearest centroid of each row; the smallest of equally near ones."""
        x = self.roomy(x)
        best = np.zeros(len(x), dtype=np.int64)
        for rival in range(1, len(self.points)):
            test = (x * self.normals[best, rival]).sum(axis=1) - self.thresholds[best, rival]
            best[np.flatnonzero(test > 0)] = rival
        return best

    def distances(self, x: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Squared distance of each row to its centroid."""
        return ((self.roomy(x) - self.points[best])**2).sum(axis=1)


def cluster_totals(bisectors: Bisectors):
    """Per cluster its number of rows and their sum, as one flat array per batch."""
    def totals(x: np.ndarray) -> np.ndarray:
        best = bisectors.winners(x)
        counted = with_room(np.hstack([np.ones((len(x), 1), dtype=x.dtype), x]), len(x) * largest(x))
        return np.concatenate([counted[best == c].sum(axis=0) for c in range(len(bisectors.points))])
    return totals


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, factor: int = 1024,
                    seed: int = 3) -> DataFrame:
    """Cluster and squared distance of every vector in ``vec_id``, ``embedding``, with the cluster's totals.

    Vectors with exactly ``width`` entries, none NULL or non-finite, are turned
    into integers floor(``factor`` * entry); other rows are left out.  The start
    centroids are the ``clusters`` vectors with the smallest SHA-256 of
    ``seed:vec_id``; equal ids follow the order of their vectors, and rows without
    an id come last.  Each round assigns every vector to the nearest centroid (ties:
    the smaller number) and moves each centroid that has vectors to the floor
    of their mean.  With fewer vectors than ``clusters`` there are fewer centroids.

    Returns ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256``, a digest of the final centroid's integers joined by
    commas.  Distances and sums beyond 64 bits are NULL.  Repeated rows count
    each.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = materialize(scaled(vectors.where(F.size("embedding") == width), factor), "scaled-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = rows.orderBy(draw.asc_nulls_last(), "x").limit(clusters).collect()
    centroids = np.array([r["x"] for r in start] or np.zeros((1, width)), dtype=np.int64)
    for _ in range(rounds if start else 0):
        totals = summed(rows, cluster_totals(Bisectors(centroids)), exact=True).reshape(len(centroids), -1)
        moved = np.array([t[1:] // t[0] if t[0] else c for t, c in zip(totals, centroids)]).astype(np.int64)
        if (moved == centroids).all():
            break
        centroids = moved
    bisectors = Bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("x"))
                best = bisectors.winners(x)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(best, pa.int32()),
                                                  longs(bisectors.distances(x, best))], ["vec_id", "cluster", "distance"])

    assigned = materialize(rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned")
    # One row per cluster.
    inertia = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.when(
        F.count("distance") == F.count("*"), F.sum(F.col("distance").cast("decimal(38,0)"))).alias("total")).collect()}
    whole = None if None in inertia.values() else sum(inertia.values())

    def fits(total) -> int | None:
        return None if total is None or total > LARGEST else int(total)

    about = spark.createDataFrame(
        [(c, fits(inertia.get(c, 0)), fits(whole), sha256(",".join(map(str, point)).encode()).hexdigest())
         for c, point in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
