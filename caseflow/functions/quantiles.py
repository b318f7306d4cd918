"""Exact percentiles of integer values without gathering a group's values in one task.

Spark's ``percentile`` aggregate keeps a counter for every distinct value of a
group and merges them in one task per group; for a global percentile over a
very large table that is a single task holding every distinct value.

:func:`exact_percentiles` computes the same linearly interpolated percentiles
(position ``p * (n - 1)`` of the sorted values) from a two-level histogram of
integer values (caseflow passes durations as integer hundredths):

1. count rows per (group, value), combined map-side;
2. sum those counts per (group, value // width) block; running sums over the
   blocks of a group give each block's rank interval;
3. only the blocks holding the ranks around each position are opened: their
   values (at most ``width`` distinct ones per block) are ranked by a window
   over that block alone, and the two values around each position are
   interpolated.

Every window holds either the blocks of one group (the value range divided by
``width``) or the values of one block (at most ``width``), so no task's work
grows with the number of rows.  The plan is deterministic: no sampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_WIDTH = 4096


def exact_percentiles(df: DataFrame, value: str, ps: Sequence[float], by: Sequence[str] = (),
                      names: Sequence[str] | None = None, width: int = BLOCK_WIDTH) -> DataFrame:
    """Percentiles of the integral column ``value`` per group of ``by``.

    One row per group with ``_n`` (non-null values), ``_sum``, ``_min`` and
    ``_max`` of the values, and a column per percentile, named ``names`` or
    ``p<i>``.  Without groups the result is one row, with nulls when there are
    no values.
    """
    by = list(by)
    names = list(names) if names is not None else [f"p{i}" for i in range(len(ps))]
    v = F.col(value)
    hist = df.where(v.isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_w"))
    hist = hist.withColumn("_blk", F.floor(v / F.lit(width)).cast("long"))
    blocks = hist.groupBy(*by, "_blk").agg(
        F.sum("_w").alias("_bw"),
        F.sum(v * F.col("_w")).alias("_bsum"),
        F.min(v).alias("_bmin"),
        F.max(v).alias("_bmax"),
    )
    in_group = Window.partitionBy(*by)
    blocks = blocks.select(
        *by, "_blk", "_bw",
        F.coalesce(F.sum("_bw").over(in_group.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_bstart"),
        F.sum("_bw").over(in_group).alias("_n"),
        F.sum("_bsum").over(in_group).alias("_sum"),
        F.min("_bmin").over(in_group).alias("_min"),
        F.max("_bmax").over(in_group).alias("_max"),
    )

    def pos(p: float) -> Column:
        return F.lit(float(p)) * (F.col("_n") - F.lit(1)).cast("double")

    def within(rank: Column, start: str, size: str) -> Column:
        return (F.col(start) <= rank) & (rank < F.col(start) + F.col(size))

    ranks = [(F.floor(pos(p)), F.ceil(pos(p))) for p in ps]
    hit = F.lit(False)
    for lo, hi in ranks:
        hit = hit | within(lo, "_bstart", "_bw") | within(hi, "_bstart", "_bw")
    targets = blocks.where(hit).select(*by, "_blk", "_bstart", "_n", "_sum", "_min", "_max")

    opened = hist.join(targets, [*by, "_blk"]).withColumn(
        "_c", F.sum("_w").over(Window.partitionBy(*by, "_blk").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_start", F.col("_bstart") + F.col("_c") - F.col("_w"))

    picks = []
    for i, (lo, hi) in enumerate(ranks):
        picks += [
            F.max(F.when(within(lo, "_start", "_w"), v)).alias(f"_lo{i}"),
            F.max(F.when(within(hi, "_start", "_w"), v)).alias(f"_hi{i}"),
        ]
    chosen = opened.groupBy(*by).agg(
        F.max("_n").alias("_n"), F.max("_sum").alias("_sum"), F.max("_min").alias("_min"), F.max("_max").alias("_max"),
        *picks,
    )
    out = [*by, "_n", "_sum", "_min", "_max"]
    for i, (name, p) in enumerate(zip(names, ps)):
        lo_v, hi_v = F.col(f"_lo{i}").cast("double"), F.col(f"_hi{i}").cast("double")
        position = pos(p)
        lo, hi = F.floor(position), F.ceil(position)
        out.append(F.when(lo == hi, lo_v).otherwise((hi - position) * lo_v + (position - lo) * hi_v).alias(name))
    return chosen.select(*out)
