"""Reports over the helpdesk ticket exports (``tickets``).

The ticket log is derived the way the ticket load derives it: each ticket's
row from its latest export, parsed and tidied, then turned into events and an
incoming case row (see :mod:`caseflow.sources.tickets`).  The only shuffle in
that derivation is the latest-export aggregate per ticket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import bottlenecks, cases, kpis, reports, variants
from caseflow.operators.traces import case_traces
from caseflow.session import materialize, use_utc
from caseflow.sources.landing import read_table
from caseflow.sources.tickets import (
    clean_ticket_rows,
    latest_ticket_rows,
    tickets_to_cases,
    tickets_to_events,
    validate_ticket_exports,
)


def ticket_rows(spark: SparkSession, landing_dir: str, shared: bool = False) -> DataFrame:
    """Clean ticket rows, one per ticket (latest export).

    ``shared`` materializes them once for reports that read them in several
    branches.
    """
    use_utc(spark)
    rows = clean_ticket_rows(latest_ticket_rows(read_table(spark, landing_dir, "tickets")))
    return materialize(rows) if shared else rows


def ticket_events(spark: SparkSession, landing_dir: str) -> DataFrame:
    return tickets_to_events(ticket_rows(spark, landing_dir))


def ticket_cases(spark: SparkSession, landing_dir: str) -> DataFrame:
    return tickets_to_cases(ticket_rows(spark, landing_dir))


def run_clean_ticket_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    use_utc(spark)
    return clean_ticket_rows(read_table(spark, landing_dir, "tickets"))


def run_validate_ticket_exports(spark: SparkSession, landing_dir: str) -> DataFrame:
    use_utc(spark)
    return validate_ticket_exports(read_table(spark, landing_dir, "tickets"))


def run_volume_kpis(spark: SparkSession, landing_dir: str) -> DataFrame:
    rows = ticket_rows(spark, landing_dir, shared=True)
    return kpis.volume_kpis(tickets_to_events(rows), tickets_to_cases(rows))


def run_cycle_time_kpis(spark: SparkSession, landing_dir: str) -> DataFrame:
    return kpis.cycle_time_kpis(ticket_cases(spark, landing_dir))


def run_sla_kpis(spark: SparkSession, landing_dir: str, threshold_hrs: float = 48.0) -> DataFrame:
    return kpis.sla_kpis(ticket_cases(spark, landing_dir), threshold_hrs)


def run_resolution_kpis(spark: SparkSession, landing_dir: str) -> DataFrame:
    rows = ticket_rows(spark, landing_dir, shared=True)
    return kpis.resolution_kpis(tickets_to_events(rows), tickets_to_cases(rows))


def run_case_volume_by_priority(spark: SparkSession, landing_dir: str) -> DataFrame:
    return kpis.volume_by(ticket_cases(spark, landing_dir), "priority")


def run_case_volume_by_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    return kpis.volume_by(ticket_cases(spark, landing_dir), "category")


def run_kpi_report(spark: SparkSession, landing_dir: str, source: str | None = None, priority: str | None = None,
                   category: str | None = None) -> DataFrame:
    rows = ticket_rows(spark, landing_dir, shared=True)
    events = cases.slice_log(tickets_to_events(rows), source, priority, category)
    case_table = cases.slice_log(tickets_to_cases(rows), source, priority, category)
    return kpis.kpi_report(events, case_table)


def run_overview_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    rows = ticket_rows(spark, landing_dir, shared=True)
    events = tickets_to_events(rows)
    traces = case_traces(events, time="timestamp")
    top = variants.top_variants(traces, 10, 5, kpis.TICKET_TERMINAL)
    waits = bottlenecks.activity_wait_times(events)
    return reports.overview_summary(kpis.kpi_report(events, tickets_to_cases(rows)), top, waits)


def run_report_cube_kpis(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.report_cube_kpis(tickets_to_cases(ticket_rows(spark, landing_dir), with_resolved=True))
