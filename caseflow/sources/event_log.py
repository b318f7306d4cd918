"""The generic event log: normalization, validation and duplicate removal.

A landed event row carries ``source, case_id, activity, event_time`` and optional
``resource, priority, category``.  The clean log keeps one row per
``(source, case_id, activity, event_time)`` after normalizing text: the row with
the lowest landing number ``event_id``, which becomes the tie-breaker ``seq``.
Exact repeats, redeliveries and copies sent by a second system all collapse.

Duplicate removal is a keyed ``min`` over a struct, so Spark combines copies
map-side before the shuffle; a key repeated millions of times costs one row per
task, not one hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.exprs import strip_blanks

CLEAN_COLUMNS = ["source", "case_id", "activity", "event_time", "seq", "resource", "priority", "category"]
PAYLOAD = ("resource", "priority", "category")  # values taken from the kept (lowest event_id) row
KEY_COLUMNS = ["case_id", "activity", "event_time"]


def normalize_events(raw: DataFrame) -> DataFrame:
    """Drop rows without a key and normalize text.

    ``activity`` is stripped of blanks and tabs and lower-cased; ``priority`` and
    ``category`` are stripped with their case kept.  Missing optional columns
    become nulls.
    """
    cols = set(raw.columns)

    def opt(name: str):
        return F.col(name) if name in cols else F.lit(None).cast("string")

    return raw.where(
        F.col("case_id").isNotNull() & F.col("activity").isNotNull() & F.col("event_time").isNotNull()
    ).select(
        F.col("source"),
        F.col("case_id"),
        F.lower(strip_blanks("activity")).alias("activity"),
        F.col("event_time").cast("timestamp").alias("event_time"),
        F.col("event_id").alias("seq"),
        opt("resource").alias("resource"),
        strip_blanks(opt("priority")).alias("priority"),
        strip_blanks(opt("category")).alias("category"),
    )


def dedupe_events(normalized: DataFrame, keep=PAYLOAD) -> DataFrame:
    """One row per (source, case_id, activity, event_time): the lowest ``seq`` wins.

    Ties on ``seq`` (exact repeats and redeliveries) resolve to the smallest
    remaining values, so the result never depends on input order.  ``keep``
    names the payload columns to carry; reports that need none of them shuffle
    only the key and ``seq``.
    """
    key = ["source", "case_id", "activity", "event_time"]
    keep = [c for c in PAYLOAD if c in keep]
    if not keep:
        return normalized.groupBy(*key).agg(F.min("seq").alias("seq"))
    kept = F.min(F.struct("seq", *keep)).alias("k")
    return normalized.groupBy(*key).agg(kept).select(*key, "k.seq", *[f"k.{c}" for c in keep])


def check_row(name: str, severity: str, observed, passed):
    """One validation result as a struct, for ``inline`` into rows."""
    return F.struct(
        F.lit(name).alias("check"),
        F.lit(severity).alias("severity"),
        observed.cast("double").alias("observed"),
        passed.alias("passed"),
    )


def clean_event_log(raw: DataFrame, keep=PAYLOAD) -> DataFrame:
    """The clean event log read by discovery, variant and bottleneck reports.

    Columns ``source, case_id, activity, event_time, seq`` and the ``keep``
    payload columns (all three by default).
    """
    return dedupe_events(normalize_events(raw), keep)


def validate_event_log(raw: DataFrame, min_rows: int = 10) -> DataFrame:
    """Per source: missing key columns, row count and null counts of the key columns.

    Returns ``source, check, severity, observed, passed``.  Errors block a load,
    warnings are recorded only.  One aggregate pass over the table.
    """
    required = ["case_id", "activity", "event_time"]
    present = [c for c in required if c in raw.columns]
    missing = len(required) - len(present)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in required:
        if c in present:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_{c}"))
        else:
            aggs.append(F.lit(None).cast("long").alias(f"null_{c}"))
    per_source = raw.groupBy("source").agg(*aggs)
    checks = F.array(
        check_row("missing_columns", "error", F.lit(missing), F.lit(missing == 0)),
        check_row("min_rows", "error", F.col("rows"), F.col("rows") >= F.lit(min_rows)),
        *[check_row(f"null_{c}", "warning", F.col(f"null_{c}"), F.lit(True)) for c in required],
    )
    return per_source.select("source", F.inline(checks)).select(
        "source", "check", "severity", F.col("observed").cast("long").alias("observed"), "passed"
    )
