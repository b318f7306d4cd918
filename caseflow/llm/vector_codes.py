"""Product codes for vectors, with an exact nearest-entry search on bitmasks.

A vector is cut into parts, and each part is replaced by the number of the nearest
entry of its codebook.  To find that entry, the entries are sorted along every
dimension, and each place of that order carries a bitmask of all entries before it.
The entries whose coordinate lies within a radius are then a slice of the order, and
two masks give them at once.  The slices of all dimensions are intersected with AND.
An entry within the radius is in every slice, so as soon as one of the remaining
entries is that near, the nearest one is among them.  Rows that find none double their radius.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.text_arrays import stored
from caseflow.llm.vectors import matrix, whole_vectors

# Rows whose nearest entries set the first radius of a batch; the result does not depend on it.
PROBES = 32
ROWS_AT_ONCE = 8_192
# Largest scaled component; squared distances of up to 64 dimensions then fit into 64 bits.
LARGEST = 1 << 27
# Labels whose totals are sent to every task; more are joined by a shuffle.
BROADCAST_LABELS = 100_000


class Codebook:
    """Entries of one part, with their order and prefix masks along every dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.int64)
        n, width = entries.shape
        order = np.argsort(self.entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.entries, order, axis=0)
        bits = np.zeros((n, n // 64 + 1), dtype=np.uint64)
        bits[np.arange(n), np.arange(n) // 64] = np.uint64(1) << (np.arange(n) % 64).astype(np.uint64)
        # before[d, i]: the entries at the first i places of dimension d
        self.before = np.zeros((width, n + 1, bits.shape[1]), dtype=np.uint64)
        for d in range(width):
            self.before[d, 1:] = np.bitwise_or.accumulate(bits[order[:, d]], axis=0)

    def within(self, rows: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Bitmask per row of the entries that differ by at most the row's radius in every dimension."""
        left = np.full((len(rows), self.before.shape[2]), ~np.uint64(0))
        for d in range(rows.shape[1]):
            low = np.searchsorted(self.sorted[:, d], rows[:, d] - radius, side="left")
            high = np.searchsorted(self.sorted[:, d], rows[:, d] + radius, side="right")
            left &= self.before[d, high] ^ self.before[d, low]
        return left

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of every row (ties: the lowest index) and the squared distance to it."""
        rows = rows.astype(np.int64)
        best = np.full(len(rows), np.iinfo(np.int64).max)
        found = np.zeros(len(rows), dtype=np.int64)
        probes = rows[:: len(rows) // PROBES + 1]
        start = max((((self.entries - p) ** 2).sum(axis=1).min() for p in probes), default=0)
        radius = np.full(len(rows), int(start**0.5) + 1)
        open_rows = np.arange(len(rows))
        while len(open_rows):
            candidates = self.within(rows[open_rows], radius[open_rows])
            for entry in range(len(self.entries)):
                at = open_rows[(candidates[:, entry // 64] >> np.uint64(entry % 64)) & np.uint64(1) != 0]
                difference = rows[at] - self.entries[entry]
                distance = np.einsum("ij,ij->i", difference, difference)
                nearer = distance < best[at]
                best[at[nearer]], found[at[nearer]] = distance[nearer], entry
            open_rows = open_rows[best[open_rows] > radius[open_rows] ** 2]
            # the best entry so far bounds the distance of the nearest; without one, look twice as far
            known = best[open_rows] < np.iinfo(np.int64).max
            radius[open_rows] = np.where(known, np.sqrt(np.where(known, best[open_rows], 0)).astype(np.int64) + 1, 2 * radius[open_rows])
            best[open_rows] = np.iinfo(np.int64).max
        return found, best


def _assign(vectors: np.ndarray, books: list[Codebook]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances, one column per part."""
    width = vectors.shape[1] // len(books)
    pairs = [[b.nearest(vectors[at: at + ROWS_AT_ONCE, i * width: (i + 1) * width]) for i, b in enumerate(books)]
             for at in range(0, len(vectors), ROWS_AT_ONCE)]
    codes, distances = (np.concatenate([np.stack([p[j] for p in row], axis=1) for row in pairs]) for j in (0, 1))
    return codes, distances


def _moved(rows: DataFrame, books: list[Codebook]) -> list[np.ndarray]:
    """The entries of every part after one round: each becomes the floor of the mean of its rows; unused ones stay."""
    width = books[0].entries.shape[1]
    sums = [f"s{i}" for i in range(width)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(len(b.entries) for b in books)
        total = np.zeros((len(books) * size, width), dtype=np.int64)
        count = np.zeros(len(total), dtype=np.int64)
        for batch in batches:
            vectors = matrix(batch.column(0))
            if not len(vectors):
                continue
            codes, _ = _assign(vectors, books)
            for part in range(len(books)):
                at = part * size + codes[:, part]
                np.add.at(total, at, vectors[:, part * width: (part + 1) * width])
                count += np.bincount(at, minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (used // size, used % size, count[used], *total[used].T)], ["part", "entry", "n", *sums])

    schema = "part bigint, entry bigint, n bigint, " + ", ".join(f"{s} bigint" for s in sums)
    parts = rows.select("v").mapInArrow(add, schema)
    entries = [b.entries.copy() for b in books]
    # one row per codebook entry, however many vectors there are
    for r in parts.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("n", *sums)]).collect():
        entries[r["part"]][r["entry"]] = [r[s] // r["n"] for s in sums]
    return entries


def entries_text(books: list[Codebook]) -> str:
    """All entries in order of part, entry and position, as decimal numbers."""
    return ",".join(str(x) for b in books for x in b.entries.ravel().tolist())


def compress(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 4,
             entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, list[Codebook]]:
    """Codes of all vectors, and the codebooks they refer to.

    Returns one row per usable vector (see ``whole_vectors``): ``key``, ``label``, ``codes`` (an entry per part) and
    ``error``, the squared distance between vector and entries.  The codebooks start as the vectors with the smallest keys (rows that share
    a key: by vector) and move for a fixed number of rounds.  With fewer vectors than ``entries`` there are fewer
    entries.  Repeated rows count each time.  Without vectors the result is empty.
    """
    slim = df.select(F.col(key).alias("k"), F.col(vector).alias("v"), F.col(label).alias("l"))
    rows = stored(whole_vectors(slim, "v", scale, LARGEST), "vectors")
    first = np.array([r["v"] for r in rows.orderBy("k", "v").select("v").limit(entries).collect()], dtype=np.int64)
    if len(first) and first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} components cannot be cut into {parts} equal parts")
    books = [Codebook(b) for b in np.split(first, parts, axis=1)] if len(first) else []
    for _ in range(rounds if books else 0):
        books = [Codebook(b) for b in _moved(rows, books)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(2))
            if not len(vectors):
                continue
            codes, distances = _assign(vectors, books)
            offsets = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * len(books))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(offsets, pa.array(codes.ravel().astype(np.int32))),
                 pa.array(distances.sum(axis=1))], ["k", "l", "codes", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    coded = rows.select("k", "l", "v").mapInArrow(encode, f"k {kinds['k']}, l {kinds['l']}, codes array<int>, error bigint")
    return coded.select(F.col("k").alias(key), F.col("l").alias(label), "codes", "error"), books


def with_label_error(coded: DataFrame, label: str = "label") -> DataFrame:
    """Add ``label_error``, the ``error`` of all rows with the same label; rows without a label form one group."""
    coded = stored(coded, "codes")
    totals = stored(coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    few = totals.limit(BROADCAST_LABELS + 1).count() <= BROADCAST_LABELS
    return coded.join(F.broadcast(totals) if few else totals, F.col(label).eqNullSafe(F.col("_label"))).drop("_label")


def code_text(codes: str = "codes") -> Column:
    """The codes of a vector, two hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c), 2, "0")), ""))


def books_sha256(books: list[Codebook]) -> str:
    return hashlib.sha256(entries_text(books).encode()).hexdigest()
