"""Case-level views of an event log: case table, traces, slices and profiles.

Every per-case summary here is a keyed aggregate (``min``, ``max``, ``count``,
``min_by``), which Spark combines map-side before the shuffle, so a case with
millions of events costs one partial row per task.  Traces are assembled in two
steps -- sorted per (case, hour bucket), then the bucket lists concatenated in
bucket order -- so no task sorts a whole large case at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.exprs import epoch_micros, mean_of_hundredths, hundredths, minutes_between, r2
from caseflow.operators.sequence import CASE_KEY, DEFAULT_BUCKET_SECONDS

CASE_TABLE_COLUMNS = [
    "source", "case_id", "start_time", "end_time", "event_count", "cycle_time_mins", "priority", "category",
]


def with_attributes(events: DataFrame, names=("priority", "category")) -> DataFrame:
    """``events`` with any missing case attribute column added as nulls."""
    for name in names:
        if name not in events.columns:
            events = events.withColumn(name, F.lit(None).cast("string"))
    return events


def first_known(col: str, time: str = "event_time", seq: str = "seq"):
    """Value of ``col`` on the earliest event (by time, seq) where it is not null."""
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.struct(F.col(time), F.col(seq))))


def build_case_table(events: DataFrame, time: str = "event_time", seq: str = "seq") -> DataFrame:
    """One row per case: first and last time, event count, cycle minutes, first known attributes."""
    events = with_attributes(events)
    agg = events.groupBy(*CASE_KEY).agg(
        F.min(time).alias("start_time"),
        F.max(time).alias("end_time"),
        F.count(F.lit(1)).alias("event_count"),
        first_known("priority", time, seq).alias("priority"),
        first_known("category", time, seq).alias("category"),
    )
    return agg.withColumn("cycle_time_mins", r2(minutes_between("start_time", "end_time"))).select(
        *CASE_TABLE_COLUMNS
    )


def case_sequences(
    events: DataFrame,
    time: str = "event_time",
    seq: str = "seq",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """One row per case with its trace ``variant`` (activities in (time, seq) order).

    ``priority`` and ``category`` come from the first event even when null;
    ``cycle_time_mins`` is last minus first event time, rounded to 2 decimals.
    """
    bucket = F.floor(epoch_micros(time) / F.lit(bucket_seconds * 1_000_000)).cast("long")
    per_bucket = (
        with_attributes(events).withColumn("_b", bucket)
        .groupBy(*CASE_KEY, "_b")
        .agg(
            F.array_sort(F.collect_list(F.struct(F.col(time).alias("t"), F.col(seq).alias("s"), F.col("activity").alias("a")))).alias("_items"),
            F.min(time).alias("_start"),
            F.max(time).alias("_end"),
            F.min_by(F.struct(F.col("priority").alias("priority"), F.col("category").alias("category")),
                     F.struct(F.col(time), F.col(seq))).alias("_first"),
        )
    )
    per_case = per_bucket.groupBy(*CASE_KEY).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_b"), F.col("_items").getField("a").alias("acts")))).alias("_parts"),
        F.min("_start").alias("start_time"),
        F.max("_end").alias("end_time"),
        F.min_by("_first", "_b").alias("_first"),
    )
    variant = F.flatten(F.col("_parts").getField("acts"))
    return per_case.select(
        *CASE_KEY,
        variant.alias("variant"),
        F.size(variant).alias("step_count"),
        F.col("_first.priority").alias("priority"),
        F.col("_first.category").alias("category"),
        r2(minutes_between("start_time", "end_time")).alias("cycle_time_mins"),
    )


def slice_log(df: DataFrame, source: str | None = None, priority: str | None = None, category: str | None = None) -> DataFrame:
    """Keep rows equal to every given slice value (case-sensitive).

    An empty or missing value skips its filter; so does ``all`` in any letter
    case for priority and category (not for source).
    """
    cond = F.lit(True)
    if source:
        cond = cond & (F.col("source") == F.lit(source))
    if priority and priority.lower() != "all":
        cond = cond & (F.col("priority") == F.lit(priority))
    if category and category.lower() != "all":
        cond = cond & (F.col("category") == F.lit(category))
    return df.where(cond)


def first_events_by_case(events: DataFrame, limit: int = 100_000, time: str = "event_time", seq: str = "seq") -> DataFrame:
    """The first ``limit`` events by case id (binary text order), time and seq; 0 means all."""
    ordered = events.orderBy(F.col("case_id"), F.col(time), F.col(seq))
    return ordered if limit == 0 else ordered.limit(limit)


def source_profile(events: DataFrame, cases: DataFrame) -> DataFrame:
    """Per source: events, cases, sorted activity set and case cycle-time range."""
    ev = events.groupBy("source").agg(
        F.count(F.lit(1)).alias("events"),
        F.array_sort(F.collect_set("activity")).alias("activities"),
    )
    cs = cases.groupBy("source").agg(
        F.count(F.lit(1)).alias("cases"),
        mean_of_hundredths(hundredths("cycle_time_mins")).alias("avg_cycle_mins"),
        r2(F.min("cycle_time_mins")).alias("min_cycle_mins"),
        r2(F.max("cycle_time_mins")).alias("max_cycle_mins"),
    )
    return ev.join(cs, "source", "left").select(
        "source", "events", F.coalesce("cases", F.lit(0)).alias("cases"), "activities",
        "avg_cycle_mins", "min_cycle_mins", "max_cycle_mins",
    )
