"""Packing of tokenised texts into fixed windows with minimum bin slack.

A text is cut into full windows and one remainder.  Only the number of pieces of
each length matters for packing, so the plan is made from a histogram with at
most ``window`` entries, whatever the corpus size: the longest remaining piece
opens a window, a subset-sum over bitsets finds the multiset of remaining lengths
that fills it best, and the pattern is repeated as often as the counts allow.
Pieces then find their window by their number among the pieces of equal length.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.text_arrays import stored

# Splits text before byte-pair merging, as the vocabulary was made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES_PER_BATCH = 2_000
# Blanks in a row from which on the splitting pattern could run out of backtracking steps.
LONG_BLANKS = 50_000


@lru_cache(maxsize=2)
def encoder(ranks_file: str) -> Callable[[str], list[int]]:
    """The token ids of a text, as the public tokenizer gives them; loaded once per process.

    Ids come from the rank file (``base64 token, rank`` lines), which is several times faster than the tokenizer's own JSON file.
    That file has the same name with ``.json`` and encodes the rest: texts that hold one of its added tokens, such
    as an end-of-text mark, and texts with blank runs too long for the splitting pattern.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    plain = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    public = Tokenizer.from_file(str(Path(ranks_file).with_suffix(".json")))
    added = [t.content for t in public.get_added_tokens_decoder().values()]
    long_blanks = re.compile(r"\s{%d}" % LONG_BLANKS)

    def encode(text: str) -> list[int]:
        if any(t in text for t in added) or (len(text) >= LONG_BLANKS and long_blanks.search(text)):
            return public.encode(text, add_special_tokens=False).ids
        return plain(text)

    return encode


def token_pieces(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text", window: int = 2048,
                 end_id: int = 1) -> DataFrame:
    """Token ids of each text plus ``end_id``, cut every ``window`` ids.

    ``ids`` holds little-endian unsigned 32-bit numbers.  ``part`` and ``nth`` number
    the pieces of equal length within a task.  A null text counts as empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(ranks_file), TaskContext.get().partitionId(), Counter()
        rows: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            types = [batch.schema.field(0).type, *[pa.int64()] * 3, pa.binary(), pa.int32(), pa.int64()]
            names = ["k", "start", "length", "doc_tokens", "ids", "part", "nth"]
            for k, t in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.array([*encode(t.as_py() or ""), end_id], dtype="<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start: start + window]
                    rows.append((k.as_py(), start, len(piece), len(ids), piece.tobytes(), part, seen[len(piece)]))
                    seen[len(piece)] += 1
                if len(rows) >= PIECES_PER_BATCH:
                    yield flush()
            if rows:
                yield flush()

    kind = docs.schema[key].dataType.simpleString()
    schema = f"k {kind}, start bigint, length bigint, doc_tokens bigint, ids binary, part int, nth bigint"
    return docs.select(F.col(key).alias("k"), F.col(text).alias("t")).mapInArrow(cut, schema).withColumnRenamed("k", key)


def best_fill(counts: dict[int, int], room: int) -> Counter:
    """The multiset of available lengths with the largest sum up to ``room``."""
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((n for n, c in counts.items() if c and n <= room), reverse=True):
        left, size = min(counts[length], room // length), 1
        while left:
            size = min(size, left)
            steps.append((reach, length, size))
            reach |= (reach << (length * size)) & mask
            left, size = left - size, size * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, Counter()
    for before, length, size in reversed(steps):
        if not before >> total & 1:
            chosen[length] += size
            total -= length * size
    return chosen


def fill_plan(counts: dict[int, int], window: int) -> list[tuple[Counter, int]]:
    """Patterns (lengths in one window) and how many windows use each, covering all pieces."""
    left, plan = {n: c for n, c in counts.items() if c}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        pattern = best_fill(left, window - longest) + Counter([longest])
        left[longest] += 1
        times = min(left[n] // k for n, k in pattern.items())
        plan.append((pattern, times))
        for n, k in pattern.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
    return plan


def pack(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (start within the sequence) to stored pieces.

    ``pieces`` has ``length``, ``part`` and ``nth`` as made by ``token_pieces`` and is read twice,
    so store it first.  Every piece keeps its row; without pieces the result is empty.
    """
    spark = pieces.sparkSession
    per_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = per_part.select("part", "length", F.coalesce(before, F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    used, rows, sequence = Counter(), [], 0
    for pattern, times in fill_plan(counts, window):
        offset = 0
        for n, k in pattern.items():
            rows.append((n, used[n], used[n] + k * times, k, sequence, offset))
            used[n] += k * times
            offset += n * k
        sequence += times
    plan = spark.createDataFrame(rows, "length bigint, low bigint, high bigint, k bigint, sequence bigint, base bigint")
    rank = F.col("nth") + F.col("before")
    placed = pieces.join(starts, ["part", "length"]).withColumn("_rank", rank).join(
        F.broadcast(plan), "length").where("_rank >= low and _rank < high")  # the plan's size depends on the window alone
    return placed.select(
        *[c for c in pieces.columns if c not in ("part", "nth", "sequence_id", "offset")],
        F.expr("sequence + (_rank - low) div k").alias("sequence_id"),
        F.expr("base + (_rank - low) % k * length").alias("offset"),
    )


def pack_texts(docs: DataFrame, ranks_file: str, window: int = 2048) -> DataFrame:
    """Tokenise and pack whole texts; one row per piece with its token ids."""
    return pack(stored(token_pieces(docs, ranks_file, window=window), "pieces"), window)
