"""Skew-safe ordered context of events within a case.

Most process-mining measures need each event's predecessor in its case
(waits, directly-follows pairs, hand-off gaps, two-step loops) and the case's
first and last times.  The textbook plan is one window partitioned by case,
but a single catch-all case can hold a large share of a log, and a window puts
a whole partition key into one task.

This operator salts the case by time: events are split into fixed-width time
buckets per case, and the window runs over ``(case, bucket)``.  What a bucket
needs from earlier buckets -- the last ``depth`` events before it -- and the
case bounds come from a small per-bucket table: a keyed aggregate of the input
(one row per non-empty bucket, combined map-side), whose own window per case
holds only bucket rows.  That table is joined back on ``(case, bucket)``,
which is already how the windowed events are partitioned, so the event rows
are shuffled exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.exprs import epoch_micros, minutes_between, r2

CASE_KEY = ["source", "case_id"]
DEFAULT_BUCKET_SECONDS = 3600


def case_context(
    events: DataFrame,
    *,
    key: Sequence[str] = CASE_KEY,
    time: str = "event_time",
    seq: str | Sequence[str] = "seq",
    carry: Sequence[str] = ("activity",),
    depth: int = 1,
    bounds: bool = True,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Attach each event's ``depth`` predecessors in its case and the case bounds.

    Events of a case are ordered by ``(time, seq)``.  Adds struct columns
    ``prev1 .. prev{depth}`` with fields ``t`` (time), ``s`` (seq) and the
    ``carry`` columns of that earlier event, null where the case has no such
    event.  With ``bounds`` also adds ``case_start``, ``case_end`` and
    ``case_events``.  ``seq`` may name several tie-breaking columns.  Key
    columns must not be null.
    """
    key = list(key)
    seqs = [seq] if isinstance(seq, str) else list(seq)
    part = key + ["_b"]
    bucket = F.floor(epoch_micros(time) / F.lit(bucket_seconds * 1_000_000)).cast("long")
    order = [F.col(time), *[F.col(c) for c in seqs]]
    item = F.struct(
        F.col(time).alias("t"), F.struct(*[F.col(c) for c in seqs]).alias("s"), *[F.col(c).alias(c) for c in carry]
    )
    staged = events.withColumn("_b", bucket)
    # Stating the join keys' non-null constraint up front keeps both branches
    # below identical, so Spark reuses one shuffle of the input for both.
    for c in part:
        staged = staged.where(F.col(c).isNotNull())

    # Per-bucket summary straight from the input: a keyed aggregate, combined
    # map-side, so a hot case ships one partial row per bucket and task.
    sums = [F.min(time).alias("_bmin"), F.max(time).alias("_bmax"), F.count(F.lit(1)).alias("_bn")] if bounds else []
    if depth == 1:
        buckets = staged.groupBy(*part).agg(F.array(F.max(item)).alias("_tail"), *sums)
    else:
        # only the last events of a bucket reach its list, and Spark drops the others before the shuffle
        from_end = F.row_number().over(Window.partitionBy(*part).orderBy(*[c.desc() for c in order]))
        buckets = staged.withColumn("_e", from_end).where(F.col("_e") <= depth).groupBy(*part).agg(
            F.array_sort(F.collect_list(item)).alias("_tail"))
        if bounds:
            buckets = buckets.join(staged.groupBy(*part).agg(*sums), part)
    wc = Window.partitionBy(*key).orderBy("_b")
    wc_all = Window.partitionBy(*key)
    ctx_cols = [F.flatten(F.collect_list("_tail").over(wc.rowsBetween(-depth, -1))).alias("_before")]
    if bounds:
        ctx_cols += [
            F.min("_bmin").over(wc_all).alias("case_start"),
            F.max("_bmax").over(wc_all).alias("case_end"),
            F.sum("_bn").over(wc_all).alias("case_events"),
        ]
    ctx = buckets.select(*part, *ctx_cols)
    if not bounds:  # the first bucket of a case has nothing to learn from earlier ones
        ctx = ctx.where(F.size("_before") > 0)
    ctx = ctx.repartition(*part)

    w = Window.partitionBy(*part).orderBy(*order)
    ev = staged.withColumn("_r", F.row_number().over(w))
    for j in range(1, depth + 1):
        # put together after the window, as a struct made before it would be shuffled beside its own columns
        lag = {c: F.lag(c, j).over(w).alias(c) for c in (time, *seqs, *carry)}
        earlier = F.struct(lag[time].alias("t"), F.struct(*[lag[c] for c in seqs]).alias("s"), *[lag[c] for c in carry])
        ev = ev.withColumn(f"_l{j}", F.when(F.col("_r") > j, earlier))

    out = ev.join(ctx, part, "inner" if bounds else "left")
    for j in range(1, depth + 1):
        from_before = F.try_element_at(F.col("_before"), -(F.lit(j) - F.col("_r") + F.lit(1)))
        out = out.withColumn(f"prev{j}", F.coalesce(F.col(f"_l{j}"), from_before))
    drop = ["_b", "_r", "_before"] + [f"_l{j}" for j in range(1, depth + 1)]
    return out.drop(*drop)


def with_wait_and_cycle(
    events: DataFrame,
    *,
    time: str = "event_time",
    seq: str | Sequence[str] = "seq",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``wait_time_mins`` (since the case's previous event, null on the first)
    and ``cycle_time_mins`` (case last minus first time, on every row), both
    rounded half-even to 2 decimals."""
    ctx = case_context(events, time=time, seq=seq, carry=(), depth=1, bucket_seconds=bucket_seconds)
    return ctx.withColumn("wait_time_mins", r2(minutes_between(F.col("prev1.t"), F.col(time)))).withColumn(
        "cycle_time_mins", r2(minutes_between("case_start", "case_end"))
    ).drop("prev1", "case_start", "case_end", "case_events")


def transitions(
    events: DataFrame,
    *,
    time: str = "event_time",
    seq: str = "seq",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Consecutive event pairs within a case: ``source, case_id, from_activity,
    to_activity, gap_mins`` (gap rounded half-even to 2 decimals)."""
    ctx = case_context(events, time=time, seq=seq, carry=("activity",), depth=1, bounds=False,
                       bucket_seconds=bucket_seconds)
    return ctx.where(F.col("prev1").isNotNull()).select(
        *CASE_KEY,
        F.col("prev1.activity").alias("from_activity"),
        F.col("activity").alias("to_activity"),
        r2(minutes_between(F.col("prev1.t"), F.col(time))).alias("gap_mins"),
    )
