"""Byte-level BPE encoding and decoding with a published vocabulary.

A text is cut by the vocabulary's split pattern, and each piece is merged on
its own: the adjacent pair whose bytes form the token of lowest rank goes
first, the leftmost one among equals.  A segment tree over the byte positions
of a piece holds that pair at its root, so a merge only rewrites the paths of
the merged position and of its live neighbours.  The trees of all new pieces
of a block of text are kept in one matrix and advance together, and a piece
seen before in a task is looked up.

Ids travel as packed little-endian unsigned 32-bit integers, four bytes a
token, which is also the form in which training shards store them.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

# Executors get these functions by value, so they need no package path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The split pattern published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = np.int64(2**62)


class Vocabulary:
    """Token bytes by rank, and the rank that each mergeable pair of tokens forms."""

    def __init__(self, tokens: dict[bytes, int]):
        self.ranks = tokens
        self.size = max(tokens.values()) + 1
        self.bytes_of = [b""] * self.size
        for token, rank in tokens.items():
            self.bytes_of[rank] = token
        self.single = np.array([tokens[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = sorted((tokens[t[:i]] * self.size + tokens[t[i:]], rank) for t, rank in tokens.items()
                       for i in range(1, len(t)) if t[:i] in tokens and t[i:] in tokens)
        self.pair_keys, self.pair_ranks = np.array(pairs or [(-1, 0)], dtype=np.int64).T.copy()

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file: one token a line, base64 bytes and rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's joint token, NEVER where there is none."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)


def merge_pieces(vocabulary: Vocabulary, pieces: list[bytes], width: int) -> list[bytes]:
    """Packed ids of pieces of 2 to ``width`` bytes; ``width`` is a power of two.

    Row r of ``tree`` is the segment tree of piece r: leaf ``width + i`` holds
    the pair that starts at byte i as rank * width + i, so that a minimum is
    the lowest rank and, among equals, the leftmost place.
    """
    n = len(pieces)
    sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=n)
    places = np.arange(width)
    live = places < sizes[:, None]
    token = np.zeros((n, width + 1), dtype=np.int64)
    token[:, :width][live] = vocabulary.single[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    after = np.minimum(np.tile(places + 1, (n, 1)), sizes[:, None])
    before = np.tile(np.arange(-1, width), (n, 1))
    tree = np.full((n, 2 * width), NEVER, dtype=np.int64)
    row, at = np.nonzero(places < sizes[:, None] - 1)

    def pair(r: np.ndarray, i: np.ndarray) -> np.ndarray:
        """The leaf value of the pair that starts at live position i of piece r."""
        right = after[r, i]
        rank = np.where(right < sizes[r], vocabulary.merged(token[r, i], token[r, right]), NEVER)
        return np.where(rank < NEVER, rank * width + i, NEVER)

    tree[row, width + at] = pair(row, at)
    level = width
    while level > 1:
        tree[:, level // 2:level] = tree[:, level:2 * level].reshape(n, -1, 2).min(axis=2)
        level //= 2
    row = np.flatnonzero(tree[:, 1] < NEVER)
    while len(row):
        best = tree[row, 1]
        at = best % width
        gone = after[row, at]
        token[row, at] = best // width
        token[row, gone] = -1
        after[row, at] = after[row, gone]
        before[row, after[row, gone]] = at
        tree[row, width + gone] = NEVER
        tree[row, width + at] = pair(row, at)
        has_left = at > 0
        left_row, left = row[has_left], before[row[has_left], at[has_left]]
        tree[left_row, width + left] = pair(left_row, left)
        rows = np.concatenate([row, row, left_row])
        nodes = width + np.concatenate([at, gone, left])
        while nodes[0] > 1:
            nodes = nodes // 2
            tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
        row = row[tree[row, 1] < NEVER]
    live &= token[:, :width] >= 0
    packed = token[:, :width][live].astype("<u4").tobytes()
    ends = 4 * np.cumsum(live.sum(axis=1))
    return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


class Encoder:
    """Encodes texts, remembering the pieces it has met."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN, remembered: int = 400_000):
        import regex

        self.vocabulary, self.remembered = vocabulary, remembered
        self.pattern = regex.compile(pattern)
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: set[str]) -> None:
        """Merge the pieces not met before, those of like length together."""
        if len(self.known) > self.remembered:
            self.known.clear()
        by_width: dict[int, list[str]] = {}
        for piece in pieces - self.known.keys():
            raw = piece.encode()
            rank = self.vocabulary.ranks.get(raw)
            if rank is not None:
                self.known[piece] = rank.to_bytes(4, "little")
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append(piece)
        for width, group in by_width.items():
            step = max(1, 2**20 // width)
            for i in range(0, len(group), step):
                part = group[i:i + step]
                self.known.update(zip(part, merge_pieces(self.vocabulary, [p.encode() for p in part], width)))

    def pieces(self, text: str, block: int = 200_000) -> Iterator[list[str]]:
        """The matches of the split pattern, at most about ``block`` at a time."""
        if len(text) <= 5 * block:
            yield self.pattern.findall(text)
            return
        matches = (m[0] for m in self.pattern.finditer(text))
        while part := list(islice(matches, block)):
            yield part

    def encode(self, texts: Iterable[str | None], block: int = 1_000_000) -> Iterator[bytes]:
        """Packed ids of each text, in order; about ``block`` characters are split at once."""
        held, size = [], 0
        for text in texts:
            text = text or ""
            if len(text) > block:
                yield from self.join(held)
                held, size, ids = [], 0, []
                for part in self.pieces(text):
                    ids += self.join([part])
                yield b"".join(ids)
                continue
            held.append(self.pattern.findall(text))
            size += len(text)
            if size > block:
                yield from self.join(held)
                held, size = [], 0
        yield from self.join(held)

    def join(self, split: list[list[str]]) -> list[bytes]:
        self.learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


def decode(vocabulary: Vocabulary, packed: bytes | None) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(vocabulary.bytes_of.__getitem__, np.frombuffer(packed or b"", dtype="<u4").tolist()))


def with_column(frame: DataFrame, source: str, name: str, make) -> DataFrame:
    """Add binary column ``name`` (replacing one of that name), made from column ``source``.

    ``make`` returns a function from an iterable of values to an iterable of bytes; it is called once a task.
    """
    kept = [c for c in frame.columns if c.lower() != name.lower()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                values = (v.as_py() for v in batch.column(batch.schema.get_field_index(source)))
                made = pa.array(list(convert(values)), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(batch.schema.get_field_index(c)) for c in kept), made], [*kept, name])

    schema = StructType([frame.schema[c] for c in kept]).add(name, BinaryType())
    return frame.mapInArrow(run, schema)


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids``, the packed token ids of the whole ``text``, to every row.

    No special tokens are added, and their strings in a text are ordinary text.
    NULL and empty texts have no tokens: ``ids`` is empty, not NULL.  Rows are
    encoded one by one, so repeated rows, NULLs in other columns and extra
    columns pass through; an input column ``ids`` is replaced.
    """
    return with_column(documents, "text", "ids", lambda: Encoder(vocabulary, pattern).encode)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that the packed ``ids`` stand for (empty for NULL)."""
    return with_column(encoded, "ids", "decoded", lambda: lambda rows: (decode(vocabulary, ids) for ids in rows))
