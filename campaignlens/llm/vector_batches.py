"""Embeddings as integer matrices inside Spark tasks, and sums over all rows of such matrices."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors get these functions by value, so they need no package path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LARGEST = 2**63 - 1


def scaled(vectors: DataFrame, factor: int) -> DataFrame:
    """``vec_id`` and ``x``, the integers floor(``factor`` * entry), of every row with a usable ``embedding``.

    NULL and empty vectors and those with NULL or non-finite entries are left
    out.  Products are taken in double precision; one beyond 64 bits becomes the
    nearest 64-bit integer.
    """
    entries = F.transform("embedding", lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where((F.size("embedding") > 0) & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(entries, lambda c: F.floor(c * factor)).alias("x"))


def matrix(column: pa.ListArray) -> np.ndarray:
    """The equally long rows of an array column without NULLs as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def largest(numbers: np.ndarray) -> int:
    """The greatest absolute value, 0 for no numbers."""
    return max(int(numbers.max(initial=0)), -int(numbers.min(initial=0)))


def with_room(numbers: np.ndarray, bound: int) -> np.ndarray:
    """The integers, as Python's own if results up to ``bound`` do not fit into 64 bits."""
    return numbers if bound <= LARGEST else numbers.astype(object)


def longs(numbers: np.ndarray) -> pa.Array:
    """An integer column; values beyond 64 bits become NULL."""
    return pa.array([int(n) if -LARGEST <= n <= LARGEST else None for n in numbers], pa.int64())


def summed(rows: DataFrame, parts: Callable[[np.ndarray], np.ndarray], exact: bool) -> np.ndarray | None:
    """The sum over ``x`` in ``rows`` of the flat arrays that ``parts`` makes of each batch; None without rows.

    Every task hands one number per place to Spark, which adds them up place by
    place, so the driver receives a single array.  ``exact`` sums are integers.
    """
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if batch.num_rows:
                part = parts(matrix(batch.column("x")))
                part = part.astype(object) if exact else part
                found = part if found is None else found + part
        if found is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(found)), "part": [str(n) for n in found]})

    places = rows.select("x").mapInArrow(total, "place long, part string").groupBy("place").agg(
        F.sum(F.col("part").cast("decimal(38,0)" if exact else "double")).alias("total")).orderBy("place").collect()
    if not places:
        return None
    return np.array([int(p["total"]) if exact else p["total"] for p in places], dtype=object if exact else float)
