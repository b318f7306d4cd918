"""Hard negatives: for pairs of similar vectors, the most similar vectors of other labels within a score window.

Candidates are sorted along a Hilbert curve and cut into blocks of one label.  A zone
map holds the smallest and largest component of each block in every dimension, so
interval arithmetic bounds the scores that any row of the block can reach with an
anchor.  Anchors form groups, and a group reads only the blocks whose bounds meet a
window of one of its anchors.  Blocks and groups meet in bounded tasks; each task
returns only the best rows of every window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.hilbert_shards import with_curve_index
from caseflow.llm.text_arrays import stored
from caseflow.llm.vectors import matrix, whole_vectors

BLOCK_ROWS = 4_096
GROUP_ROWS = 4_096
# Blocks that one task compares with a group of anchors.
BLOCKS_PER_TASK = 8
# Vector components that the curve runs through.
CURVE_DIMS = 6
# Largest scaled component; scores of up to 64 dimensions are then exact, also as doubles and next to a row number.
LARGEST = 1 << 22
NOTHING = np.iinfo(np.int64).min

_ROWS = "ids array<bigint>, labels array<bigint>, codes array<int>"
_BLOCK = f"block bigint, low array<int>, high array<int>, {_ROWS}"


def _sorted_blocks(vectors: DataFrame) -> DataFrame:
    """The vectors in curve order, cut into blocks of one label; the rows of a block are ordered by id."""
    width = vectors.select(F.size("v").alias("n")).first()
    dims = [int(i) for i in np.linspace(0, width["n"] - 1, CURVE_DIMS)] if width else []
    points = vectors.select("id", "label", "v", *[F.col("v")[d].alias(f"x{i}") for i, d in enumerate(dims)])
    placed = with_curve_index(points, [f"x{i}" for i in range(len(dims))]) if dims else points.withColumn("curve", F.lit(0))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def blocks(last: bool) -> Iterator[pa.RecordBatch]:
            ids, labels, codes = (np.concatenate(c) for c in zip(*held, strict=True))
            at = 0
            while at < len(ids):
                end = min(at + BLOCK_ROWS, at + int(np.searchsorted(labels[at:], labels[at], side="right")))
                if end == len(ids) and not last and end - at < BLOCK_ROWS:
                    break
                order = at + np.argsort(ids[at:end], kind="stable")
                rows = codes[order]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c], t) for c, t in zip(
                        (rows.min(axis=0), rows.max(axis=0), ids[order], labels[order], rows.ravel()), kinds, strict=True)],
                    ["low", "high", "ids", "labels", "codes"])
                at = end
            held[:] = [(ids[at:], labels[at:], codes[at:])] if at < len(ids) else []

        kinds = [pa.list_(t) for t in (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32())]
        for batch in batches:
            if len(batch):
                held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2))))
                if sum(len(h[0]) for h in held) >= BLOCK_ROWS:
                    yield from blocks(last=False)
        if held:
            yield from blocks(last=True)

    ordered = placed.orderBy("label", "curve", "id").select("id", "label", "v")
    found = ordered.mapInArrow(cut, f"low array<int>, high array<int>, {_ROWS}")
    return stored(found.withColumn("block", F.monotonically_increasing_id()), "blocks")


def _groups(anchors: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Anchors (``id, label, v, wins``) packed into one row per group, and the number of groups."""
    groups = -(-anchors.count() // GROUP_ROWS)
    row = F.struct("id", "label", "v", "wins")
    packed = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(max(1, groups))).alias("grp")).agg(F.collect_list(row).alias("a"))
    return stored(packed, name), groups


class _Anchors:
    """A group of anchors in a task, with the windows of each and the best rows found so far."""

    def __init__(self, rows: pa.StructArray, same_label: bool, k: int):
        self.ids, self.labels = (rows.field(f).to_numpy() for f in ("id", "label"))
        self.codes = matrix(rows.field("v")).astype(np.float64)
        wins = rows.field("wins")
        count = np.diff(wins.offsets.to_numpy())
        widest = max(1, int(count.max(initial=1)))
        at = np.repeat(np.arange(len(count)), count), np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        flat = wins.flatten()
        # windows that an anchor lacks are empty
        self.low = np.full((len(count), widest), np.iinfo(np.int64).max)
        self.high = np.full((len(count), widest), NOTHING)
        self.low[at], self.high[at] = (flat.field(f).to_numpy() for f in ("low", "high"))
        self.same_label = same_label
        self.score = np.full((len(count), widest, k), NOTHING)
        self.row = np.zeros((len(count), widest, k), dtype=np.int64)

    def readers(self, label: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Anchors with a window that rows between ``low`` and ``high`` (per dimension) can reach."""
        up, down = np.maximum(self.codes, 0), np.minimum(self.codes, 0)
        most, least = up @ high + down @ low, up @ low + down @ high
        meets = ((self.low <= most[:, None]) & (self.high >= least[:, None])).any(axis=1)
        return np.flatnonzero(meets & ((self.labels == label) == self.same_label))

    def read(self, readers: np.ndarray, ids: np.ndarray, codes: np.ndarray) -> None:
        """Keep the best rows of a block in every window; ``ids`` are in order, so a lower place wins a tie."""
        n, k = len(ids), self.score.shape[2]
        place = n - 1 - np.arange(n)
        for at in range(0, len(readers), 256):
            mine = readers[at: at + 256]
            scores = (self.codes[mine] @ codes.T).astype(np.int64)
            ranked = np.where(ids == self.ids[mine, None], NOTHING, scores * n + place)  # an anchor is not its own partner
            for w in range(self.low.shape[1]):
                inside = (scores >= self.low[mine, w, None]) & (scores <= self.high[mine, w, None])
                found = np.where(inside, ranked, NOTHING)
                best = np.partition(found, n - k, axis=1)[:, n - k:] if n > k else found
                real = best != NOTHING
                score = np.where(real, best // n, NOTHING)
                row = np.where(real, ids[n - 1 - np.where(real, best % n, 0)], 0)
                score, row = np.hstack([self.score[mine, w], score]), np.hstack([self.row[mine, w], row])
                order = np.lexsort((row, -np.maximum(score, NOTHING + 1)), axis=1)[:, :k]
                self.score[mine, w], self.row[mine, w] = (np.take_along_axis(c, order, axis=1) for c in (score, row))

    def found(self) -> pa.RecordBatch:
        a, w, _ = at = np.nonzero(self.score != NOTHING)
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (self.ids[a], w.astype(np.int64), self.row[at], self.score[at])], ["anchor", "win", "row", "score"])


def best_in_windows(anchors: DataFrame, blocks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows of each anchor's windows: ``anchor``, ``win`` (number of the window), ``row``, ``score``, ``rank``.

    Anchors have the columns ``id, label, v`` and ``wins``, an array of inclusive score ranges ``low, high``.  Only rows of
    the anchor's label count, or only those of other labels.  Higher scores come first, then smaller ids.
    """
    packed, count = _groups(anchors, "anchors")
    group = packed.select("grp", F.lit(None).cast("bigint").alias("block"), "a")
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max(0, count - 1)).cast("bigint")))
    slot = F.pmod(F.xxhash64("block"), F.lit(max(1, blocks.count() // BLOCKS_PER_TASK)))

    def meet(found: DataFrame, task: DataFrame, columns: list[str]) -> DataFrame:
        """Each group, followed by its blocks, in every task that holds one of them."""
        heads = group.join(task, "grp")
        rows = heads.unionByName(found.select("grp", "slot", "block", *columns), allowMissingColumns=True)
        return rows.repartition("grp", "slot").sortWithinPartitions("grp", "slot", F.col("block").asc_nulls_first()).select(
            "grp", "slot", "block", "a", *columns)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            chosen = []
            for i in range(len(batch)):
                if batch.column(3)[i].is_valid:
                    now = _Anchors(batch.column(3).slice(i, 1).flatten(), same_label, k)
                elif len(now.readers(batch.column(6)[i].as_py(), *(np.array(batch.column(c)[i].as_py()) for c in (4, 5)))):
                    chosen.append(i)
            yield batch.take(pa.array(chosen, pa.int64())).select([0, 1, 2])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            for i in range(len(batch)):
                if batch.column(3)[i].is_valid:
                    if now:
                        yield now.found()
                    now = _Anchors(batch.column(3).slice(i, 1).flatten(), same_label, k)
                    continue
                low, high, ids, labels, codes = (batch.column(c).slice(i, 1).flatten().to_numpy() for c in range(4, 9))
                readers = now.readers(labels[0], low, high)
                now.read(readers, ids, codes.reshape(len(ids), -1).astype(np.float64))
        if now:
            yield now.found()

    zones = blocks.select("block", "low", "high", F.col("labels")[0].alias("label"), slot.alias("slot"), every.alias("grp"))
    tasks = zones.select("grp", "slot").distinct()
    chosen = stored(meet(zones, tasks, ["low", "high", "label"]).mapInArrow(choose, "grp bigint, slot bigint, block bigint"), "chosen-blocks")
    read = chosen.join(blocks, "block")
    columns = ["low", "high", "ids", "labels", "codes"]
    found = meet(read, chosen.select("grp", "slot").distinct(), columns).mapInArrow(search, "anchor bigint, win bigint, row bigint, score bigint")
    order = Window.partitionBy("anchor", "win").orderBy(F.desc("score"), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", every: int = 100,
                   positives: int = 5, negatives: int = 10, at_least: int = 30, at_most: int = 90, scale: int = 256) -> DataFrame:
    """Negatives for every anchor (a row whose ``key`` is divisible by ``every``) and each of its positives.

    A score is the inner product of two whole-number vectors (see ``whole_vectors``).  An anchor's positives are its best other
    rows of the same label; the negatives are the best rows of other labels that score between ``at_least`` and
    ``at_most`` percent of the positive.  Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows without key, label or usable vector take no part; of rows that share a key, one does (the least by
    label and vector).  Anchors without a positive, or without a row in the window, return nothing.
    """
    slim = df.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(vector).alias("v"))
    whole = whole_vectors(slim.where("id is not null and label is not null"), "v", scale, LARGEST)
    one = whole.groupBy("id").agg(F.min(F.struct("label", "v")).alias("r"))
    vectors = stored(one.select("id", "r.label", "r.v"), "vectors")
    blocks = _sorted_blocks(vectors)
    anchors = vectors.where(F.col("id") % every == 0)
    # halves of the 64-bit range, so that bounds can be compared as doubles
    anything = F.array(F.struct(F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")))
    best = best_in_windows(anchors.withColumn("wins", anything), blocks, True, positives)
    pairs = stored(best.select("anchor", F.col("row").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("win")), "positives")
    low = F.expr(f"(positive_score * {at_least} + pmod(-positive_score * {at_least}, 100)) div 100")  # rounded up
    high = F.expr(f"(positive_score * {at_most} - pmod(positive_score * {at_most}, 100)) div 100")  # rounded down
    window = F.struct("win", low.alias("low"), high.alias("high"))
    windows = pairs.groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_list(window)).alias("wins"))
    found = best_in_windows(anchors.join(windows, "id"), blocks, False, negatives)
    return found.join(pairs, ["anchor", "win"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("row").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
