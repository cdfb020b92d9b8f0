"""Exact near-duplicate join on word shingles, with a heavy and a light way to find candidates.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold.  Sets that similar must meet among their rarest shingles, so each
set is represented by a short prefix in rare-first order.  Small sets (light)
are matched by enumerating pairs of prefix shingles: sharing two is far rarer
than sharing one, but a set of p has p (p - 1) / 2 pairs.  Large sets (heavy)
are matched through inverted lists of single prefix shingles.  The boundary is
the size at which listing pairs starts to cost more than the false meetings it
saves, by counts over the whole corpus.

Exact copies are joined first and go on as one text.  A group of texts that
share a key is not expanded into pairs: one of them, the hub, is compared with
the rest and leaves the group, and groups that fall into one component are
finished.  The hub is the text that shares most keys with others: of many edited
copies of a text that is the one with the fewest edits, to which most others
link.  Only what stays apart after some rounds is compared pair by pair, so no
link is lost.

Pairs are compared in two steps.  A sketch of a few bits per shingle bounds from
below in how many shingles two sets differ, which rules out nearly all pairs met
by chance.  Whole sets are made and moved only for texts in the pairs left.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.llm.components import connected_components
from campaignlens.llm.staging import staged
from campaignlens.session import materialize

# Executors get these functions by value, so they need no package path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 2**18
LIST_BITS = 2**25
MIX = np.uint64(0x9E3779B97F4A7C15)
SALT = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(32))) * SALT
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, A-Z lower-cased, words being split at ASCII white space."""
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    inside = np.concatenate([[False], (raw != 32) & ((raw < 9) | (raw > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    letters = np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw).astype(np.uint64) + np.uint64(1)
    letters *= inside[1:-1]
    place = np.arange(len(raw)) - np.repeat(np.append(starts, 0), np.diff(np.concatenate([[0], starts[1:], [len(raw), len(raw)]])))
    powers = np.cumprod(np.full(int((ends - starts).max()) + 1, MIX))
    letters *= powers[np.clip(place, 0, len(powers) - 1)]
    return mixed(np.add.reduceat(letters, starts) + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is one shingle, a text without words has none."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    size = min(width, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = mixed(total * MIX + words[k:k + len(total)])
    return np.unique(total)


def per_task(frame: DataFrame, schema: str, make) -> DataFrame:
    """``mapInArrow`` with ``make`` from an iterator of row dicts to an iterator of (columns dict)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                yield from make(whole.slice(start, 500))

    return frame.mapInArrow(run, schema)


def bucket_loads(documents: DataFrame, width: int) -> np.ndarray:
    """How many shingles of the corpus fall into each of a fixed number of hash buckets.

    A shingle that many texts share makes its bucket stand out.  The result has a
    fixed size, whatever the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(loads, shingle_set(text.as_py(), width) % np.uint64(BUCKETS), 1)
        used = np.flatnonzero(loads)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(loads[used])], ["bucket", "n"])

    counted = documents.select("text").mapInArrow(count, "bucket long, n long")
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    loads = np.zeros(BUCKETS, dtype=np.int64)
    loads[rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return loads


def prefix_size(n: int, percent: int, shared: int) -> int:
    """So many rarest shingles of a set of n must hold ``shared`` of any similar enough set's."""
    return min(n, n + (-percent * n) // 100 + shared)


def light_limit(loads: np.ndarray, percent: int, check_cost: int = 8) -> int:
    """Largest set size for which listing pairs of shingles costs no more than listing single ones.

    A listed key costs 1.  A single shingle also leads to a comparison with a
    text met by chance, at ``check_cost``, as often as shingles are common: by
    the share of the corpus in buckets loaded above the median.
    """
    total = loads.sum()
    common = np.maximum(loads - np.median(loads), 0).sum() / total if total else 0.0
    sizes = [n for n in range(1, 1000) if prefix_size(n, percent, 2) * (prefix_size(n, percent, 2) - 1) / 2
             <= prefix_size(n, percent, 1) * (1 + check_cost * common)]
    return max(sizes, default=1)


def set_keys(shingles: np.ndarray, loads: np.ndarray, percent: int, light: int) -> np.ndarray:
    """The keys under which a set is filed: pairs if it is light, single shingles if a heavy set can be its partner."""
    n = len(shingles)
    order = shingles[np.lexsort((shingles, loads[shingles % np.uint64(BUCKETS)]))[:prefix_size(n, percent, 2)]]
    keys = []
    if n <= light:
        i, j = np.triu_indices(len(order), 1)
        low, high = np.minimum(order[i], order[j]), np.maximum(order[i], order[j])
        keys.append(mixed(low * MIX + high))
        if n == 1:
            keys.append(mixed(order))
    if n * 100 > light * percent:
        keys.append(order[:prefix_size(n, percent, 1)])
    return np.concatenate(keys)


def digest(shingles: np.ndarray) -> int:
    """One 64-bit number for a whole set."""
    return int(mixed(mixed(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Bits that say whether an odd number of shingles falls on them; two to four bits for each shingle.

    Every shingle in which two sets differ flips one bit, so sketches of one length
    differ in no more bits than their sets in shingles.
    """
    bits = max(64, 1 << int(2 * len(shingles) - 1).bit_length()) if len(shingles) else 64
    return np.packbits(np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound on the number of shingles that only one of two sets holds, from their sketches."""
    x, y = sorted((np.frombuffer(s, dtype=np.uint8) for s in (a, b)), key=len)
    while len(y) > len(x):  # the sketch that half as many bits would have given
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def listed(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size over hashes of ``first``: true for all ids in it, and for few others."""
    slot = slot_of("first") + 1
    parts = ids.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bitmap = np.zeros(LIST_BITS // 8, dtype=np.uint8)
    for part in parts:
        start = (part["bucket"] - 1) * len(part["bits"])
        bitmap[start:start + len(part["bits"])] = np.frombuffer(part["bits"], dtype=np.uint8)
    return bitmap


def slot_of(name: str) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(LIST_BITS))


def shingle_sets(documents: DataFrame, width: int, bitmap: np.ndarray) -> DataFrame:
    """``node`` (the digest) and ``shingles`` of the documents that ``bitmap`` lists, read off in place."""
    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        slots = batch.column(1).to_numpy()
        chosen = np.flatnonzero(bitmap[slots // 8] >> (slots % 8).astype(np.uint8) & 1)
        sets = [shingle_set(batch.column(0)[int(i)].as_py(), width) for i in chosen]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(map(digest, sets)), pa.int64()), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))],
            ["node", "shingles"])

    return per_task(documents.where("node is not null").select("text", slot_of("node").alias("slot")),
                    "node long, shingles array<long>", make)


def filed_sets(documents: DataFrame, width: int, percent: int, loads: np.ndarray, light: int) -> DataFrame:
    """Per document its set size, a 64-bit digest of the set (``text_id``), its sketch and its keys."""
    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = [shingle_set(t.as_py(), width) for t in batch.column(1)]
        keys = [set_keys(s, loads, percent, light).view(np.int64) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(list(map(digest, sets)), pa.int64()),
             pa.array(list(map(parity_sketch, sets)), pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["node", "n", "text_id", "sketch", "keys"])

    return per_task(documents.select("node", "text"),
                    "node long, n long, text_id long, sketch binary, keys array<long>", make)


def with_both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """The pairs with ``column`` of both nodes, as ``sa`` and ``sb``."""
    for end, name in (("a", "sa"), ("b", "sb")):
        pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col(column).alias(name)), end)
    return pairs


def likely_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``, sizes ``na``, ``nb``) whose sketches do not rule out that they are similar.

    Similar sets differ in at most (100 - percent) / (100 + percent) of their sizes' sum.
    """
    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        a, b, size, sa, sb = (batch.column(c) for c in ("a", "b", "size", "sa", "sb"))
        near = [(100 + percent) * least_difference(x.as_py(), y.as_py()) <= (100 - percent) * n.as_py()
                for x, y, n in zip(sa, sb, size)]
        yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    sketched = with_both(pairs, texts, "sketch").selectExpr("a", "b", "na + nb as size", "sa", "sb")
    return per_task(sketched, "a long, b long", make)


def similar_pairs(pairs: DataFrame, documents: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs whose whole sets are similar enough."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = materialize(shingle_sets(documents, width, listed(texts.join(nodes, "node", "left_semi"))), "sets")
    shared = F.size(F.array_intersect("sa", "sb"))
    return with_both(pairs, sets, "shingles").withColumn("shared", shared).where(
        100 * F.col("shared") >= percent * (F.size("sa") + F.size("sb") - F.col("shared"))).select("a", "b").distinct()


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, hub_rounds: int = 4) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document (``doc_id`` integer, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links.  Texts
    without a word link with nothing, shorter ones than ``width`` words only
    with equal ones.  Each row is a document, also when ids repeat.  Rows with a
    NULL ``doc_id`` come back without a component.  An empty table gives an
    empty result.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("node"), "text")
    loads = bucket_loads(rows, width)
    light = light_limit(loads, percent)
    filed = materialize(filed_sets(rows, width, percent, loads, light), "shingle-keys")
    # Texts with equal sets share an id, so copies never meet as different texts.
    texts = materialize(filed.where("node is not null and n > 0").groupBy(F.col("text_id").alias("node")).agg(
        F.min("node").alias("first"), F.first("sketch").alias("sketch")), "texts")
    on_key = Window.partitionBy("key")
    shared = staged(
        # Of equal texts one is filed, so that a large group of copies does not gather under its keys.
        filed.where("node is not null and n > 0").select("text_id", "n", "keys").dropDuplicates(["text_id"])
        .select(F.col("text_id").alias("node"), "n", F.posexplode("keys").alias("at", "key"))
        .withColumns({"low": F.min("node").over(on_key), "high": F.max("node").over(on_key)})
        .where("low != high")
        # The first common shingle of two sets leaves them at most this many to share.
        .selectExpr("key", "node", "n", f"if(n > {light}, n - at, n) as rest").distinct(), "shared-keys")
    # Only texts of like size can be similar, and the likeliest partner under a key is next to it by size.
    by_size = Window.partitionBy("key").orderBy("n", "node")
    shared = materialize(
        shared.withColumns({"less": F.lag("n").over(by_size), "more": F.lead("n").over(by_size)})
        .where(f"100 * less >= {percent} * n or 100 * n >= {percent} * more").select("key", "node", "n", "rest"), "like-sized")
    wanted = materialize(shared.groupBy("node").agg(F.count("*").alias("keys")), "candidates")
    sketched = materialize(texts.join(wanted, "node", "left_semi"), "sketches")

    links, tested = None, None
    labels = wanted.withColumn("component", F.col("node"))
    for turn in range(hub_rounds + 1):
        labelled = materialize(shared.join(labels, "node"), "labelled")
        hubs = labelled.groupBy("key").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.max(F.struct("keys", "node", "component", "n", "rest")).alias("hub")).where("low != high").select(
            "key", F.col("hub.node").alias("other"), F.col("hub.component").alias("theirs"), F.col("hub.n").alias("m"),
            F.col("hub.rest").alias("left"))
        met = materialize(labelled.join(hubs, "key").where("node != other"), "met")
        if met.isEmpty():
            break
        # A hub has met its whole group and leaves it.
        shared = met.select("key", "node", "n", "rest")
        if turn == hub_rounds:
            # Texts outside the hub's component meet all others, so those inside never meet each other.
            every = labelled.select("key", F.col("node").alias("other"), F.col("component").alias("theirs"),
                                    F.col("n").alias("m"), F.col("rest").alias("left"))
            met = met.where("component != theirs").drop("other", "theirs", "m", "left").join(every, "key")
        pairs = (met.where("component != theirs")
                 .where(f"{100 + percent} * least(rest, left) >= {percent} * (n + m)")
                 .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"),
                         F.least("n", "m").alias("na"), F.greatest("n", "m").alias("nb")).distinct())
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = materialize(pairs, "pairs")
        tested = pairs.select("a", "b") if tested is None else tested.union(pairs.select("a", "b"))
        likely = materialize(likely_pairs(pairs, sketched, percent), "likely-pairs")
        if likely.isEmpty():
            continue
        found = staged(similar_pairs(likely, rows, sketched, width, percent), "links")
        if found.isEmpty():
            continue
        links = found if links is None else links.union(found)
        grouped = materialize(connected_components(links), "components")
        labels = wanted.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    joined = texts.select("node", "first").join(labels.select("node", "component"), "node", "left").select(
        F.col("node").alias("text_id"), "first", F.coalesce("component", "node").alias("component"))
    smallest = materialize(joined.groupBy("component").agg(F.min("first").alias("component_id")), "smallest")
    known = materialize(joined.join(smallest, "component").select("text_id", "component_id"), "text-components")
    return (filed.select("node", "n", F.when(F.col("n") > 0, F.col("text_id")).alias("text_id"))
            .join(known, "text_id", "left").select(
                F.col("node").alias("doc_id"), F.col("n").alias("n_shingles"),
                F.when(F.col("node").isNotNull(), F.coalesce("component_id", "node")).alias("component_id")))
