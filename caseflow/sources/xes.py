"""XES event logs, parsed one row per trace, flattened to standard event rows.

A parsed trace carries ``trace_attrs`` (key/value list; ``concept:name`` is the
case id) and ``events``, each with string attributes (``concept:name``,
``org:resource``, ``lifecycle:transition``) and date attributes
(``time:timestamp``, ISO text with an offset).  Flattening is a ``posexplode``
and map lookups; duplicate events of a case collapse with a keyed ``min``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.exprs import strip_blanks
from caseflow.functions.frames import side_by_side

XES_SOURCE = "xes"

FLAT_COLUMNS = ["source", "case_id", "activity", "timestamp", "resource", "lifecycle", "trace_no", "event_pos"]


def attr(kv_list: Column, key: str) -> Column:
    """Value of ``key`` in a list of key/value structs (the first one if repeated)."""
    return F.try_element_at(F.filter(kv_list, lambda a: a["key"] == F.lit(key)), F.lit(1))["value"]


def parse_iso_utc(c: Column) -> Column:
    """ISO-8601 text with a zone offset (``Z``, ``+01:00``) to a UTC timestamp; null if invalid."""
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        c.try_cast("timestamp"),
    )


def flatten_traces(traces: DataFrame, source: str = XES_SOURCE, **more: Column) -> DataFrame:
    """One row per event with case id, activity (stripped, lower-case), UTC time,
    resource (``unknown`` if absent), lifecycle, trace number and 0-based position,
    and ``more`` columns of its trace.

    Rows lacking a case id, an activity or a parseable time are dropped.
    """
    exploded = traces.select(
        F.col("trace_no"),
        attr(F.col("trace_attrs"), "concept:name").alias("case_id"),
        *[c.alias(name) for name, c in more.items()],
        F.posexplode("events").alias("event_pos", "e"),
    )
    flat = exploded.select(
        F.lit(source).alias("source"),
        "case_id",
        F.lower(strip_blanks(attr(F.col("e.strings"), "concept:name"))).alias("activity"),
        parse_iso_utc(attr(F.col("e.dates"), "time:timestamp")).alias("timestamp"),
        F.coalesce(attr(F.col("e.strings"), "org:resource"), F.lit("unknown")).alias("resource"),
        attr(F.col("e.strings"), "lifecycle:transition").alias("lifecycle"),
        F.col("trace_no").cast("long").alias("trace_no"),
        F.col("event_pos").cast("int").alias("event_pos"),
        *more,
    )
    return flat.where(F.col("case_id").isNotNull() & F.col("activity").isNotNull() & F.col("timestamp").isNotNull())


def trace_attributes(kv_list: Column) -> Column:
    """A trace's attributes other than its case id, with ``case:`` before their keys, sorted by key."""
    others = F.filter(kv_list, lambda a: a["key"] != F.lit("concept:name"))
    return F.array_sort(F.transform(others, lambda a: F.named_struct(
        F.lit("key"), F.concat(F.lit("case:"), a["key"]), F.lit("value"), a["value"])))


def dedupe_flat_events(flat: DataFrame, order: tuple[str, ...] = ("trace_no", "event_pos")) -> DataFrame:
    """One row per (case, activity, timestamp): the first in the given order wins."""
    key = ["source", "case_id", "activity", "timestamp"]
    values = [*order, *[c for c in flat.columns if c not in (*key, *order)]]
    kept = flat.groupBy(*key).agg(F.min(F.struct(*values)).alias("k"))
    return kept.select(*key, "k.*").select(*flat.columns)


def key_presence(traces: DataFrame) -> DataFrame:
    """Counts of traces with a case id and of events with a time, for load validation."""
    events = traces.select(F.explode("events").alias("e"))
    with_case = traces.agg(
        F.count(F.lit(1)).alias("traces"),
        F.count_if(attr(F.col("trace_attrs"), "concept:name").isNotNull()).alias("traces_with_case_id"),
    )
    with_time = events.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(attr(F.col("e.dates"), "time:timestamp").isNotNull()).alias("events_with_time"),
        F.count_if(attr(F.col("e.strings"), "concept:name").isNotNull()).alias("events_with_activity"),
    )
    return side_by_side(with_case, with_time)
