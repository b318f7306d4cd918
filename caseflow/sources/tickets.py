"""Helpdesk ticket exports: parsing, validation and conversion to events.

A ticket export row is one ticket as of the export day.  The ticket load keeps
each ticket's row from its latest export, validates the batch, and turns every
ticket into two or three events:

* ``ticket opened`` at creation (seq 0);
* ``ticket escalated`` one hour later if the ticket was escalated (seq 1);
* ``ticket resolved`` at the resolution time if it parses (seq 2), otherwise
  ``status: <status>`` two hours after creation (seq 3).

All events of a ticket come from one row, so waits, cycle time and the case
summary are computed inside that row (``array_sort`` + ``transform``) before the
events are exploded: the conversion needs no window and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.exprs import minutes_between, pct, r2, strip_blanks
from caseflow.sources.event_log import check_row

TICKET_SOURCE = "helpdesk"

# Accepted date layouts: day first with slashes or dashes and optional time, then ISO.
DATE_FORMATS = [
    "d/M/yyyy H:mm:ss",
    "d/M/yyyy H:mm",
    "d/M/yyyy",
    "d-M-yyyy H:mm:ss",
    "d-M-yyyy H:mm",
    "d-M-yyyy",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd",
]

# Columns a ticket export must have.
REQUIRED_COLUMNS = [
    "ticket_id", "date_created", "category", "subcategory", "priority", "status", "assigned_team",
    "resolution_time_hrs", "escalated",
]

TICKET_EVENT_COLUMNS = [
    "source", "case_id", "activity", "timestamp", "seq", "resource", "category", "subcategory", "priority",
    "current_status", "escalated", "resolution_time_hrs", "wait_time_mins", "cycle_time_mins",
]


def parse_ticket_date(c: str | Column) -> Column:
    """Lenient day-first parse as UTC (session zone UTC); anything else is null.

    Impossible dates such as 31/02 are null, not rolled over.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in DATE_FORMATS])


def nan_to_null(c: str) -> Column:
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c))


def clean_ticket_rows(raw: DataFrame) -> DataFrame:
    """Typed, tidied ticket rows with log column names; rows without a creation time are dropped."""
    return raw.select(
        F.col("ticket_id").alias("case_id"),
        F.col("export_file"),
        parse_ticket_date("date_created").alias("created_at"),
        parse_ticket_date("date_resolved").alias("resolved_at"),
        strip_blanks("category").alias("category"),
        strip_blanks("subcategory").alias("subcategory"),
        strip_blanks("priority").alias("priority"),
        strip_blanks("status").alias("current_status"),
        strip_blanks("assigned_team").alias("resource"),
        F.col("escalated"),
        nan_to_null("resolution_time_hrs").alias("resolution_time_hrs"),
    ).where(F.col("created_at").isNotNull())


def export_date(c: str | Column = "export_file") -> Column:
    """The date in an export file name such as ``tickets_2024-03-01.csv``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(F.regexp_extract(c, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def latest_ticket_rows(raw: DataFrame, per_file: bool = False) -> DataFrame:
    """Each ticket's row from its latest export (by the date in the file name).

    A keyed ``max`` over a struct led by the export date: map-side combined,
    deterministic for equal dates, and safe for tickets repeated many times.
    The free-text description is not carried (no report reads it), which keeps
    multi-kilobyte texts out of the scan and the shuffle.  With ``per_file``
    the rows are kept per (export file, ticket): only copies within one
    export collapse.
    """
    others = [c for c in raw.columns if c not in ("ticket_id", "description")]
    latest = F.max(F.struct(export_date().alias("_d"), *[F.col(c) for c in others])).alias("_row")
    keys = ["ticket_id", "export_file"] if per_file else ["ticket_id"]
    return raw.groupBy(*keys).agg(latest).select("ticket_id", *[F.col(f"_row.{c}") for c in others])


def validate_ticket_exports(raw: DataFrame, min_rows: int = 10, max_bad_date_pct: float = 5.0) -> DataFrame:
    """Per export file: missing columns, row count, null ids, bad creation dates, open tickets.

    Returns ``export_file, check, severity, observed, passed``.
    """
    missing = len([c for c in REQUIRED_COLUMNS if c not in raw.columns])
    bad_date = (
        F.count_if(parse_ticket_date("date_created").isNull())
        if "date_created" in raw.columns else F.count(F.lit(1))
    )
    null_resolved = (
        F.count_if(F.col("date_resolved").isNull()) if "date_resolved" in raw.columns else F.count(F.lit(1))
    )
    null_id = F.count_if(F.col("ticket_id").isNull()) if "ticket_id" in raw.columns else F.count(F.lit(1))
    per_file = raw.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("rows"),
        null_id.alias("null_ids"),
        bad_date.alias("bad_dates"),
        null_resolved.alias("null_resolved"),
    )
    bad_pct = pct("bad_dates", "rows")
    checks = F.array(
        check_row("missing_columns", "error", F.lit(missing), F.lit(missing == 0)),
        check_row("min_rows", "error", F.col("rows"), F.col("rows") >= F.lit(min_rows)),
        check_row("null_ticket_id", "error", F.col("null_ids"), F.col("null_ids") == 0),
        check_row("bad_date_created", "error", bad_pct, bad_pct <= F.lit(float(max_bad_date_pct))),
        check_row("null_date_resolved", "warning", F.col("null_resolved"), F.lit(True)),
    )
    return per_file.select("export_file", F.inline(checks))


def _event(activity: Column, ts: Column, seq: int) -> Column:
    return F.struct(activity.alias("activity"), ts.alias("timestamp"), F.lit(seq).alias("seq"))


def tickets_to_events(tickets: DataFrame, source: str = TICKET_SOURCE, with_export: bool = False) -> DataFrame:
    """Events of clean ticket rows (see :func:`clean_ticket_rows`), with waits and cycle times.

    ``wait_time_mins`` is the gap to the previous event of the ticket in
    (timestamp, seq) order and ``cycle_time_mins`` the ticket's last minus first
    event time, both rounded half-even to 2 decimals.  ``with_export`` adds
    ``exported_on``, the date of the export that the ticket row came from.
    """
    created = F.col("created_at")
    status = F.coalesce(F.lower(F.col("current_status")), F.lit("unknown"))
    candidates = F.array(
        _event(F.lit("ticket opened"), created, 0),
        F.when(F.col("escalated"), _event(F.lit("ticket escalated"), created + F.expr("INTERVAL 1 HOUR"), 1)),
        F.when(F.col("resolved_at").isNotNull(), _event(F.lit("ticket resolved"), F.col("resolved_at"), 2))
        .otherwise(_event(F.concat(F.lit("status: "), status), created + F.expr("INTERVAL 2 HOURS"), 3)),
    )
    ordered = F.array_sort(F.filter(candidates, lambda e: e.isNotNull()),
                           lambda a, b: F.when(a["timestamp"] < b["timestamp"], -1)
                           .when(a["timestamp"] > b["timestamp"], 1)
                           .otherwise(a["seq"] - b["seq"]))
    with_waits = F.transform(
        ordered,
        lambda e, i: F.struct(
            e["activity"].alias("activity"),
            e["timestamp"].alias("timestamp"),
            e["seq"].alias("seq"),
            F.when(i == 0, F.lit(None).cast("double"))
            .otherwise(r2(minutes_between(ordered[i - 1]["timestamp"], e["timestamp"])))
            .alias("wait_time_mins"),
        ),
    )
    cycle = r2(minutes_between(F.array_min(ordered.getField("timestamp")), F.array_max(ordered.getField("timestamp"))))
    return tickets.select(
        F.lit(source).alias("source"),
        "case_id",
        F.inline(with_waits),
        "resource",
        "category",
        "subcategory",
        "priority",
        "current_status",
        "escalated",
        "resolution_time_hrs",
        cycle.alias("cycle_time_mins"),
        *([export_date().alias("exported_on")] if with_export else []),
    ).select(*TICKET_EVENT_COLUMNS, *(["exported_on"] if with_export else []))


def tickets_to_cases(tickets: DataFrame, source: str = TICKET_SOURCE, with_resolved: bool = False) -> DataFrame:
    """The incoming case row of each clean ticket, computed from the row itself.

    Start is the creation time; end is the latest of its events; the
    attributes are the ticket's own (every event of a ticket carries them).
    ``with_resolved`` adds ``resolved``: whether the ticket has a
    ``ticket resolved`` event.
    """
    created = F.col("created_at")
    escalated_at = F.when(F.col("escalated"), created + F.expr("INTERVAL 1 HOUR"))
    closing = F.coalesce(F.col("resolved_at"), created + F.expr("INTERVAL 2 HOURS"))
    times = F.array_compact(F.array(created, escalated_at, closing))
    start, end = F.array_min(times), F.array_max(times)
    return tickets.select(
        "case_id",
        F.lit(source).alias("source"),
        "category",
        "priority",
        "escalated",
        start.alias("start_time"),
        end.alias("end_time"),
        r2(minutes_between(start, end)).alias("cycle_time_mins"),
        F.size(times).cast("int").alias("event_count"),
        "resolution_time_hrs",
        *([F.col("resolved_at").isNotNull().alias("resolved")] if with_resolved else []),
    )
