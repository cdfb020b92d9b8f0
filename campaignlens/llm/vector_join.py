"""Near-duplicate join of embeddings.

Unit vectors with cosine c lie at distance sqrt(2 - 2c).  The table is divided
into cells around some of its vectors, and whole cells are dealt into chunks of
bounded size.  A vector meets its own chunk and those later chunks that hold
a cell whose border is within that distance, so every pair that can link meets
exactly once.  On vectors that lie in groups most chunks never meet; on
vectors spread evenly over all directions nearly all do, and the join compares
every pair, two chunks to a task.

Equal vectors are compared once.  A task returns one row per linked vector, its
number of links there and the smallest one it hangs together with, never the pairs.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.components import connected_components
from campaignlens.session import materialize

# Executors get these functions by value, so they need no package path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def unit_vector(values: list[float | None] | None) -> bytes | None:
    """The vector scaled to length 1, as packed doubles; None if it has no direction."""
    if not values or None in values:
        return None
    vector = np.array(values, dtype=np.float64)
    largest = np.abs(vector).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    vector /= largest
    return (vector / np.sqrt(vector @ vector)).tobytes()


def unpack(packed: Iterable[bytes], count: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype=np.float64).reshape(count, -1)


class Cells:
    """Cells around ``centres``, for vectors of every length: a vector belongs to the centre it is nearest to."""

    def __init__(self, centres: Iterable[bytes]):
        by_width: dict[int, list[bytes]] = {}
        for centre in centres:
            by_width.setdefault(len(centre) // 8, []).append(centre)
        self.centres = {width: unpack(found, len(found)) for width, found in by_width.items()}
        self.most = max((len(c) for c in self.centres.values()), default=1)

    def around(self, width: int) -> np.ndarray:
        return self.centres.get(width, np.zeros((1, width)))

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.around(vectors.shape[1]).T).argmax(axis=1)

    def within(self, vectors: np.ndarray, own: np.ndarray, distance: float) -> np.ndarray:
        """For each vector of cell ``own`` and each cell, whether the cell can hold a vector at that distance."""
        centres = self.around(vectors.shape[1])
        similar = vectors @ centres.T
        apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
        # The cells' border halves the way between their centres.
        near = similar[np.arange(len(own)), own][:, None] - similar <= distance * apart[own] + 1e-9
        near[np.arange(len(own)), own] = True
        return near


class Chunks:
    """Cells dealt into chunks of about ``rows`` vectors: small cells share one, a crowded cell has several.

    ``sizes`` holds the length of the vectors, the cell and its number of vectors.
    """

    def __init__(self, cells: Cells, sizes: Iterable[tuple[int, int, int]], rows: int):
        self.cells = cells
        self.spans: dict[int, np.ndarray] = {}
        self.count, filled, before = 0, rows, None
        for width, cell, size in sorted(sizes):
            spans = self.spans.setdefault(width, np.zeros((len(cells.around(width)), 2), dtype=np.int64))
            if width != before or filled + size > rows:
                self.count += math.ceil(size / rows)
                filled = 0 if size <= rows else rows
                spans[cell] = self.count - math.ceil(size / rows), self.count
            else:
                spans[cell] = self.count - 1, self.count
            filled, before = filled + size, width

    def own(self, width: int, cells: np.ndarray, places: np.ndarray) -> np.ndarray:
        first, end = self.spans[width][cells].T
        return first + places % (end - first)

    def met(self, vectors: np.ndarray, cells: np.ndarray, chunks: np.ndarray, distance: float) -> list[np.ndarray]:
        """The chunks that each vector meets: its own one and later ones within reach."""
        spans, every = self.spans[vectors.shape[1]], np.arange(self.count)
        holds = (spans[:, :1] <= every) & (every < spans[:, 1:])
        near = self.cells.within(vectors, cells, distance).astype(np.float32) @ holds.astype(np.float32) > 0
        near &= every >= chunks[:, None]
        return [np.flatnonzero(row) for row in near]


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Every vector's smallest connected one, after ``labels`` has said so and ``a`` is linked with ``b``."""
    a, b = labels[a], labels[b]
    while (apart := a != b).any():
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        a, b = labels[a], labels[b]
    return labels


def linked(group: pd.DataFrame, cosine: float, within: bool, strip: int = 256) -> pd.DataFrame:
    """Per linked vector its place, its links (a vector counts as often as it occurs) and the smallest place connected.

    Visitors are compared with the others, or all vectors with each other if ``within``.
    """
    group = group.sort_values("place")
    places, copies, visits = (group[c].to_numpy() for c in ("place", "copies", "visits"))
    vectors = unpack(group["unit"], len(group))
    single = vectors.astype(np.float32)
    # More than single precision can be wrong by; closer calls are decided in double precision.
    doubt = 1e-7 * (vectors.shape[1] + 10)
    left = np.flatnonzero(visits)
    right = left if within else np.flatnonzero(~visits)
    facing = np.ascontiguousarray(single[right].T)
    links, labels = np.zeros(len(group)), np.arange(len(group))
    for start in range(0, len(left), strip):
        rows, skipped = left[start:start + strip], start if within else 0
        similar = single[rows] @ facing[:, skipped:]
        i, j = np.divmod(np.flatnonzero(similar >= cosine - doubt), similar.shape[1])
        a, b, close = rows[i], right[skipped + j], similar[i, j] <= cosine + doubt
        sure = ~close
        sure[close] = np.einsum("ij,ij->i", vectors[a[close]], vectors[b[close]]) >= cosine
        if within:
            sure &= a < b
        a, b = a[sure], b[sure]
        links += np.bincount(a, copies[b], len(group)) + np.bincount(b, copies[a], len(group))
        labels = join_labels(labels, a, b)
    used = links > 0
    return pd.DataFrame({"place": places[used], "links": links[used].astype("int64"), "low": places[labels[used]]})


def near_vectors(vectors: DataFrame, cosine: float = 0.9, chunk_rows: int = 16_384, reach: float = 1.0) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vec_id`` and ``embedding``.

    All vectors at ``cosine`` or more link; ``component_id`` is the smallest
    ``vec_id`` reachable, and that vector is kept.  Every row is a vector of its
    own, also when rows or ids repeat.  Vectors that are NULL, empty, zero or
    hold NULL or non-finite numbers link with nothing, nor do vectors of
    different lengths.  Rows with a NULL ``vec_id`` come back without links.  An
    empty table gives an empty result.

    A task holds two chunks of about ``chunk_rows`` vectors.  ``reach`` is how far
    vectors visit other cells, as a multiple of the distance of a just linked pair.
    At 1 every link is found; more only compares more, and less counts as 1.
    """
    distance = max(reach, 1.0) * math.sqrt(max(2 - 2 * cosine, 0.0))

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [unit_vector(v.as_py()) for v in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["node", "unit"])

    units = materialize(vectors.select(F.col("vec_id").cast("long").alias("node"), "embedding")
                        .mapInArrow(scale, "node long, unit binary")
                        .withColumns({"h1": F.xxhash64("unit"), "h2": F.xxhash64(F.lit(1), "unit")}), "unit-vectors")
    different = materialize(
        units.where("node is not null and unit is not null").groupBy("h1", "h2").agg(
            F.min("node").alias("lowest"), F.count("*").alias("copies"), F.first("unit").alias("unit"))
        .withColumn("place", F.monotonically_increasing_id()), "different-vectors")
    centres = different.orderBy("h2", "h1").limit(math.isqrt(different.count()) // 4 + 1).select("unit").collect()
    cells = Cells(bytes(r["unit"]) for r in centres)

    def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        rows = max(1, 4_000_000 // cells.most)
        for batch in (whole.slice(i, rows) for whole in batches for i in range(0, whole.num_rows, rows)):
            lengths = np.array([len(u) for u in batch.column("unit").to_pylist()])
            for length in np.unique(lengths):
                same = batch.take(pa.array(np.flatnonzero(lengths == length)))
                yield same, unpack(same.column("unit").to_pylist(), same.num_rows)

    def find_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in by_length(batches):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([found.shape[1]] * len(found), pa.int64()), pa.array(cells.nearest(found))],
                ["place", "copies", "unit", "width", "cell"])

    celled = materialize(different.select("place", "copies", "unit").mapInArrow(
        find_cells, "place long, copies long, unit binary, width long, cell long"), "vectors-in-cells")
    chunks = Chunks(cells, [tuple(r) for r in celled.groupBy("width", "cell").count().collect()], chunk_rows)

    def find_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in by_length(batches):
            cell, place = batch.column("cell").to_numpy(), batch.column("place").to_numpy()
            chunk = chunks.own(found.shape[1], cell, place)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(chunk), pa.array(chunks.met(found, cell, chunk, distance), pa.list_(pa.int64()))],
                ["place", "copies", "unit", "chunk", "meets"])

    placed = materialize(celled.mapInArrow(
        find_chunks, "place long, copies long, unit binary, chunk long, meets array<long>"), "vectors-in-chunks")
    meetings = materialize(placed.select(F.col("chunk").alias("i"), F.explode("meets").alias("j")).distinct(), "meetings")
    visitors = placed.select(F.col("chunk").alias("i"), F.explode("meets").alias("j"), "place", "copies", "unit",
                             F.lit(True).alias("visits"))
    hosts = placed.join(meetings.where("i != j"), F.col("chunk") == F.col("j")).select(
        "i", "j", "place", "copies", "unit", F.lit(False).alias("visits"))

    def join(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return linked(group, cosine, within=bool(key[0] == key[1]))

    met = materialize(visitors.union(hosts).groupBy("i", "j").applyInPandas(join, "place long, links long, low long"), "met")
    groups = connected_components(met.select(F.col("place").alias("a"), F.col("low").alias("b")))
    links = met.groupBy("place").agg(F.sum("links").alias("links"))
    known = materialize(different.drop("unit").join(links, "place", "left").join(
        groups.withColumnRenamed("node", "place"), "place", "left").select(
        "h1", "h2", "lowest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "place").alias("component")), "linked-vectors")
    lowest = materialize(known.groupBy("component").agg(F.min("lowest").alias("component_id")), "lowest-ids")
    answers = materialize(known.join(lowest, "component").select("h1", "h2", "n_links", "component_id"), "vector-groups")
    usable = F.col("node").isNotNull() & F.col("unit").isNotNull()
    return units.select("node", *[F.when(usable, F.col(h)).alias(h) for h in ("h1", "h2")]).join(
        answers, ["h1", "h2"], "left").select(
        F.col("node").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "node") == F.col("node"), F.lit(True)).alias("kept"))
