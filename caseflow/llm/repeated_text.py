"""Removal of byte strings that already occurred earlier in the corpus.

Every string of ``length`` bytes is a window.  Windows are sorted by a
depth-limited radix sort: each pass splits the groups of equal windows by the
next ``DIGIT`` bytes, and groups of one window leave at once.  After ``length``
bytes the remaining groups are exactly the repeated strings, and all of their
windows but the earliest are removed.

Sorting every window of a corpus would shuffle many times its size.  Windows are
therefore first gathered by the smallest hashed gram inside them (about one
group per 30 bytes).  A gram seen once cannot lie in a repeated window, a group
whose whole surroundings occurred before is repeated without further sorting,
and only windows near the edges of repeated passages are left to sort.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.ranking import global_rank
from caseflow.llm.text_arrays import Slice, list_array, mix64, span_hash, stored, text_slices

GRAM = 32
DIGIT = 25
# Windows sorted at once; a gram's windows stay together.
SORT_AT_ONCE = 500_000
# Longer texts are searched in overlapping pieces.
PIECE_BYTES = 8_000_000
_POSITION_BITS = 24
_POSITION = np.uint64((1 << _POSITION_BITS) - 1)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, by doubling the run length."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchors(part: Slice, length: int) -> tuple[np.ndarray, ...]:
    """Group the windows of each text by the smallest hashed gram inside them.

    Equal windows have the same smallest gram at the same place, so they always
    meet in the same group.  Returns per group: text, start of its first window,
    end of its last window, gram hash, and a hash of all bytes between them.
    """
    prefix = part.prefix_hash()
    n = len(part.data)
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    at = np.arange(n - GRAM + 1)
    grams = span_hash(prefix, at, at + GRAM)
    keys = (grams & ~_POSITION) | at.astype(np.uint64)
    lowest = (sliding_min(keys, length - GRAM + 1) & _POSITION).astype(np.int64)
    text_end = np.repeat(part.offsets[1:], np.diff(part.offsets))
    starts = np.flatnonzero(text_end[: n - length + 1] >= np.arange(length, n + 1))  # windows within one text
    gram = lowest[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (gram[1:] != gram[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    low, gram = starts[first], gram[first]
    high = starts[np.append(first[1:], len(starts)) - 1] + length if len(first) else low
    text = np.searchsorted(part.offsets, low, side="right") - 1
    around = span_hash(prefix, low, high) ^ (gram - low).astype(np.uint64)
    return text, low - part.offsets[text], high - part.offsets[text], grams[gram].view(np.int64), around.view(np.int64)


def pieces(part: Slice, length: int) -> Iterator[tuple[int, Slice]]:
    """The slice itself, or overlapping pieces of a single very long text with the start of each."""
    if len(part.data) <= PIECE_BYTES:
        yield 0, part
        return
    for at in range(0, len(part.data), PIECE_BYTES):
        data = part.data[at: at + PIECE_BYTES + length - 1]
        yield at, Slice(part.first, data, np.array([0, len(data)]))


def find_groups(docs: DataFrame, length: int) -> DataFrame:
    """Window groups of all texts: ``gram``, ``around`` (hash of the covered bytes), ``k``, ``low``, ``high``, ``known``.

    Copies of a group within one batch are ``known`` to be repeated and travel under a key of their own,
    so that a passage of very many documents sends one row per batch to the gram's task.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in text_slices(batch.column(1)):
                for at, piece in pieces(part, length):
                    text, low, high, gram, around = anchors(piece, length)
                    found.append((text + part.first, low + at, high + at, gram, around))
            if not found:
                continue
            text, low, high, gram, around = (np.concatenate(c) for c in zip(*found, strict=True))
            key = batch.column(0).to_numpy(zero_copy_only=False)[text]
            order = np.lexsort((low, key, around, gram))
            key, low, high, gram, around = (c[order] for c in (key, low, high, gram, around))
            known = np.zeros(len(key), dtype=bool)
            known[1:] = (gram[1:] == gram[:-1]) & (around[1:] == around[:-1])
            own = mix64(mix64(key.astype(np.int64).view(np.uint64)) + low.astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (np.where(known, own, gram), around, key.astype(np.int64), low, high, known)],
                ["gram", "around", "k", "low", "high", "known"])

    return docs.mapInArrow(search, "gram bigint, around bigint, k bigint, low bigint, high bigint, known boolean")


def sort_windows(prefix: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort of the byte strings at ``starts``: indexes of repeated ones and the group number of each."""
    alive, group = np.arange(len(starts)), np.zeros(len(starts), dtype=np.uint64)
    for at in range(0, length, DIGIT):
        begin = starts[alive] + at
        digit = span_hash(prefix, begin, begin + min(DIGIT, length - at))
        _, group, size = np.unique(mix64(group + digit), return_inverse=True, return_counts=True)
        more = size[group] > 1
        alive, group = alive[more], group[more].astype(np.uint64)
    return alive, group


def repeated_windows(batch: pa.Table, length: int) -> pa.RecordBatch:
    """Byte ranges of later occurrences among the windows of ``bytes`` (columns k, low, bytes)."""
    k, low = (batch.column(c).to_numpy() for c in ("k", "low"))
    data = batch.column("bytes").combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset: data.offset + len(data) + 1]
    part = Slice(0, np.frombuffer(data.buffers()[2], np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0])
    count = np.diff(part.offsets) - length + 1
    row = np.repeat(np.arange(len(k)), count)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    alive, group = sort_windows(part.prefix_hash(), part.offsets[row] + inner, length)
    row, start = row[alive], (low[row] + inner)[alive]
    order = np.lexsort((start, k[row], group))
    later = np.zeros(len(order), dtype=bool)
    later[1:] = group[order][1:] == group[order][:-1]
    hit = np.sort(order[later])  # back in text order: windows of a row are neighbours
    row, start = row[hit], start[hit]
    new = np.ones(len(hit), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(hit))[: len(first)] - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(c) for c in (k[row[first]], start[first], start[last] + length)], ["k", "low", "high"])


def _with_place(rows: DataFrame) -> DataFrame:
    """``rows`` with their place in the corpus as ``k``: the key itself, or the rank by key and text if a key is missing or repeated."""
    if rows.groupBy("k").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or k is null").isEmpty():
        return rows
    return stored(global_rank(rows, [F.col("k"), F.col("t")], "_place").withColumn("k", F.col("_place")).drop("_place"), "places")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Per row: ``key``, ``n_bytes``, ``spans`` (removed byte ranges, in order), ``kept`` (remaining bytes), and ``carried``,
    a struct of the ``carry`` columns, if there are any.

    A byte goes if a string of ``length`` bytes that covers it also starts earlier: in a row with a smaller
    ``key`` (a whole number; null comes first), or earlier in the same text.  Matches never cross texts and are judged on the
    input.  A null or short text loses nothing.  Rows that share a key are ordered by text, and of a repeated
    row one copy keeps what is new in it.
    """
    whole = _with_place(docs.select(F.struct(F.col(key).alias("key"), *[F.struct(*carry).alias("carried")] * bool(carry)).alias("others"),
                                    F.col(key).cast("bigint").alias("k"), F.col(text).alias("t")))
    texts = whole.select("k", "t")
    by_gram = Window.partitionBy("gram")
    groups = find_groups(texts, length).select(
        "*", F.lag("around").over(by_gram.orderBy("around", "k", "low")).alias("_before"),
        F.min("around").over(by_gram).alias("_low"), F.max("around").over(by_gram).alias("_high"))
    seen = F.col("known") | F.coalesce(F.col("_before") == F.col("around"), F.lit(False))
    marks = stored(groups.withColumn("seen", seen).where("seen or _low != _high").select(
        "k", "low", "high", "seen", F.when(~F.col("seen"), F.col("gram")).alias("gram")), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, keys, lows, parts = [], [], [], []
            for k, t, unsure in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                data = t.as_py().encode()
                for u in unsure:
                    grams.append(u["gram"])
                    keys.append(k)
                    lows.append(u["low"])
                    parts.append(data[u["low"]: u["high"]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams, pa.int64()), pa.array(keys, pa.int64()), pa.array(lows, pa.int64()), pa.array(parts, pa.binary())],
                ["gram", "k", "low", "bytes"])

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.column("bytes").nbytes
            if size >= SORT_AT_ONCE:
                table = pa.Table.from_batches(held)
                gram = table.column("gram").to_numpy()
                whole = int(np.searchsorted(gram, gram[-1]))  # the last gram may go on in the next batch
                if whole:
                    yield repeated_windows(table.slice(0, whole), length)
                held = table.slice(whole).to_batches()
                size = sum(b.column("bytes").nbytes for b in held)
        if held:
            yield repeated_windows(pa.Table.from_batches(held), length)

    unsure = marks.where("not seen").groupBy("k").agg(F.collect_list(F.struct("gram", "low", "high")).alias("u"))
    edges = texts.join(unsure, "k").mapInArrow(cut, "gram bigint, k bigint, low bigint, bytes binary")
    sorted_edges = edges.repartition("gram").sortWithinPartitions("gram")
    ranges = marks.where("seen").select("k", "low", "high").unionByName(
        sorted_edges.mapInArrow(later, "k bigint, low bigint, high bigint"))
    removed = ranges.groupBy("k").agg(F.collect_list(F.struct("low", "high")).alias("r"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, counts, kept = [], [], [], []
            for t, ranges in zip(batch.column(1), batch.column(2), strict=True):
                data = (t.as_py() or "").encode()
                merged = merge_ranges(ranges.values) if ranges.is_valid else np.zeros((0, 2), np.int64)
                edges = [0, *merged.ravel().tolist(), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                sizes.append(len(data))
                spans.append(merged)
                counts.append(len(merged))
            flat = np.concatenate(spans) if spans else np.zeros((0, 2), np.int64)
            pairs = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["start", "end"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), list_array(pairs, np.array(counts)), pa.array(kept, pa.binary()),
                 batch.column(3)], ["k", "n_bytes", "spans", "kept", "others"])

    kind = whole.schema["others"].dataType.simpleString()
    schema = f"k bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary, others {kind}"
    return whole.join(removed, "k", "left").select("k", "t", "r", "others").mapInArrow(remove, schema).select(
        F.col("others.key").alias(key), "n_bytes", "spans", "kept", *["others.carried"] * bool(carry))


def merge_ranges(ranges: pa.StructArray) -> np.ndarray:
    """Union of half-open ranges as ordered, separate (start, end) rows."""
    low, high = (ranges.field(i).to_numpy() for i in (0, 1))
    order = np.argsort(low)
    low, reach = low[order], np.maximum.accumulate(high[order])
    new = np.flatnonzero(np.append(True, low[1:] > reach[:-1]))
    return np.stack([low[new], reach[np.append(new[1:], len(low)) - 1]], axis=1)
