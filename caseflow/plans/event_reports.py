"""Reports over the landed generic event log (``log_events``).

Each ``run_*`` function takes a session and a landing folder, reads the tables
it needs and returns a DataFrame; some run jobs for totals or shared inputs
before they return.  They share two
inputs: the clean log (normalized, duplicates removed) and the timed log (the
clean log with waits and cycle times, as the event-log load writes it).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.frames import side_by_side
from caseflow.operators import approx, bottlenecks, cases, discovery, kpis, variants
from caseflow.operators.sequence import with_wait_and_cycle
from caseflow.operators.traces import Traces, case_traces
from caseflow.session import materialize, use_utc
from caseflow.sources.event_log import PAYLOAD, clean_event_log, validate_event_log
from caseflow.sources.landing import read_table

TERMINAL = "close"  # terminal activity of the generic log's variant reports

TIMED_COLUMNS = [
    "source", "case_id", "activity", "timestamp", "seq", "resource", "priority", "category",
    "wait_time_mins", "cycle_time_mins",
]


ATTRS = ("priority", "category")


def clean_log(spark: SparkSession, landing_dir: str, keep=PAYLOAD) -> DataFrame:
    """The clean log with the ``keep`` payload columns (reports ask only for what they use)."""
    use_utc(spark)
    return clean_event_log(read_table(spark, landing_dir, "log_events"), keep)


def timed_events(clean: DataFrame) -> DataFrame:
    """Clean events with ``resource`` defaulted to ``unknown`` and waits and cycle times added."""
    if "resource" in clean.columns:
        clean = clean.withColumn("resource", F.coalesce("resource", F.lit("unknown")))
    timed = with_wait_and_cycle(clean)
    cols = [c for c in TIMED_COLUMNS if c in timed.columns or c == "timestamp"]
    return timed.withColumnRenamed("event_time", "timestamp").select(*cols)


def timed_log(spark: SparkSession, landing_dir: str, keep=PAYLOAD) -> DataFrame:
    return timed_events(clean_log(spark, landing_dir, keep))


def run_clean_event_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    return clean_log(spark, landing_dir)


def run_validate_event_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    use_utc(spark)
    return validate_event_log(read_table(spark, landing_dir, "log_events"))


def run_slice_event_log(
    spark: SparkSession, landing_dir: str, source: str | None = "itsm", priority: str | None = "High",
    category: str | None = "all",
) -> DataFrame:
    return cases.slice_log(clean_log(spark, landing_dir), source, priority, category)


def run_first_events_by_case(spark: SparkSession, landing_dir: str, limit: int = 100_000) -> DataFrame:
    return cases.first_events_by_case(clean_log(spark, landing_dir), limit)


def run_build_case_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    return cases.build_case_table(clean_log(spark, landing_dir, ATTRS))


def run_case_sequences(spark: SparkSession, landing_dir: str) -> DataFrame:
    return cases.case_sequences(clean_log(spark, landing_dir, ATTRS))


def run_source_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    clean = materialize(clean_log(spark, landing_dir, ()))
    return cases.source_profile(clean, cases.build_case_table(clean))


# Bottlenecks and rework


def run_activity_wait_times(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bottlenecks.activity_wait_times(timed_log(spark, landing_dir, ()))


def run_bottleneck_activities(spark: SparkSession, landing_dir: str, min_wait: float = 60.0) -> DataFrame:
    return bottlenecks.bottleneck_activities(timed_log(spark, landing_dir, ()), min_wait)


def run_slow_transitions(spark: SparkSession, landing_dir: str, top_n: int = 10) -> DataFrame:
    return bottlenecks.slow_transitions(clean_log(spark, landing_dir, ()), top_n)


def run_rework_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bottlenecks.rework_summary(clean_log(spark, landing_dir, ()))


def run_rework_by_activity(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bottlenecks.rework_by_activity(clean_log(spark, landing_dir, ()))


def run_top_rework_cases(spark: SparkSession, landing_dir: str, top_n: int = 20) -> DataFrame:
    return bottlenecks.top_rework_cases(clean_log(spark, landing_dir, ()), top_n)


def run_wait_by_priority(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bottlenecks.wait_by_priority(timed_log(spark, landing_dir, ("priority",)))


def run_wait_priority_matrix(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bottlenecks.wait_priority_matrix(bottlenecks.wait_by_priority(timed_log(spark, landing_dir, ("priority",))))


def run_bottleneck_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    clean = materialize(clean_log(spark, landing_dir, ()))
    timed = timed_events(clean)
    return bottlenecks.bottleneck_report(
        bottlenecks.activity_wait_times(timed),
        bottlenecks.slow_transitions(clean),
        bottlenecks.rework_summary(clean),
    )


# Discovery


def run_directly_follows(spark: SparkSession, landing_dir: str) -> DataFrame:
    return discovery.directly_follows(clean_log(spark, landing_dir, ()))


def run_boundary_activities(spark: SparkSession, landing_dir: str) -> DataFrame:
    return discovery.boundary_activities(clean_log(spark, landing_dir, ()))


def run_activity_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return discovery.activity_counts(clean_log(spark, landing_dir, ()))


def run_process_graph_edges(spark: SparkSession, landing_dir: str, min_edge_count: int = 100) -> DataFrame:
    return discovery.process_graph_edges(discovery.directly_follows(clean_log(spark, landing_dir, ())), min_edge_count)


def run_process_graph_nodes(spark: SparkSession, landing_dir: str, min_edge_count: int = 100) -> DataFrame:
    clean = materialize(clean_log(spark, landing_dir, ()))
    edges = discovery.process_graph_edges(discovery.directly_follows(clean), min_edge_count)
    return discovery.process_graph_nodes(edges, discovery.boundary_activities(clean))


def run_heuristic_net(spark: SparkSession, landing_dir: str, dependency_threshold: float = 0.5) -> DataFrame:
    return discovery.heuristic_net(discovery.directly_follows(clean_log(spark, landing_dir, ())), dependency_threshold)


def run_heuristic_net_measures(spark: SparkSession, landing_dir: str) -> DataFrame:
    clean = materialize(clean_log(spark, landing_dir, ()))
    return discovery.heuristic_net_measures(discovery.two_step_loops(clean), discovery.directly_follows(clean))


def run_variant_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return discovery.variant_counts(case_traces(materialize(clean_log(spark, landing_dir, ()))))


def run_discovery_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    traces = _traces(spark, landing_dir, ())
    clean = traces.events
    return discovery.discovery_summary(
        traces,
        discovery.activity_counts(clean),
        discovery.directly_follows(clean),
        discovery.boundary_activities(clean),
    )


# Variants and conformance


def run_top_variants(spark: SparkSession, landing_dir: str, top_n: int = 10, min_count: int = 5,
                     terminal: str = TERMINAL) -> DataFrame:
    return variants.top_variants(_traces(spark, landing_dir, ()), top_n, min_count, terminal)


def _traces(spark: SparkSession, landing_dir: str, keep=ATTRS) -> Traces:
    """Hashed traces; the clean log and the case rows are stored once, because reports read both several times."""
    traces = case_traces(materialize(clean_log(spark, landing_dir, keep)))
    return replace(traces, cases=materialize(traces.cases))


def _traces_and_ideal(spark: SparkSession, landing_dir: str, terminal: str = TERMINAL):
    traces = _traces(spark, landing_dir)
    top = materialize(variants.top_variants(traces, 10, 5, terminal))
    return traces, top, variants.ideal_path(top)


def run_ideal_path(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _traces_and_ideal(spark, landing_dir)[2]


def run_ideal_vs_actual(spark: SparkSession, landing_dir: str) -> DataFrame:
    traces, _, ideal = _traces_and_ideal(spark, landing_dir)
    return variants.ideal_vs_actual(traces, ideal)


def run_deviation_patterns(spark: SparkSession, landing_dir: str, top_n: int = 5) -> DataFrame:
    _, top, ideal = _traces_and_ideal(spark, landing_dir)
    return variants.deviation_patterns(top, ideal, top_n)


def run_variant_breakdown(spark: SparkSession, landing_dir: str) -> DataFrame:
    return variants.variant_breakdown(_traces(spark, landing_dir), "priority", 3)


def run_deviating_cases(spark: SparkSession, landing_dir: str, top_n: int = 50) -> DataFrame:
    traces, _, ideal = _traces_and_ideal(spark, landing_dir)
    return variants.deviating_cases(traces, ideal, top_n)


def run_variant_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    traces, top, ideal = _traces_and_ideal(spark, landing_dir)
    return variants.variant_summary(traces, top, variants.ideal_vs_actual(traces, ideal))


def slice_event_reports(spark: SparkSession, landing_dir: str, source: str | None = "itsm", priority: str | None = "High",
                        category: str | None = "all") -> DataFrame:
    """The event-log dashboard of one slice in one row: sizes, ideal path, slowest activity and hand-off, rework, strongest edge.

    Only the rows of the slice count, and a case is made of its kept rows; waits are measured in the whole log.
    """
    clean = materialize(clean_log(spark, landing_dir, ATTRS))
    kept = materialize(cases.slice_log(clean, source, priority, category))
    traces = case_traces(kept)
    traces = replace(traces, cases=materialize(traces.cases))
    ideal = variants.ideal_path(materialize(variants.top_variants(traces, 10, 5, TERMINAL)))
    summary = discovery.discovery_summary(
        traces, discovery.activity_counts(kept), discovery.directly_follows(kept), discovery.boundary_activities(kept))
    waits = bottlenecks.activity_wait_times(cases.slice_log(timed_events(clean), source, priority, category))
    return side_by_side(
        summary.select("total_events", "total_cases", "total_variants", "strongest_edge", "strongest_edge_count"),
        variants.ideal_vs_actual(traces, ideal).select("ideal_path_str", "ideal_count", "ideal_pct"),
        bottlenecks.bottleneck_report(waits, bottlenecks.slow_transitions(kept), bottlenecks.rework_summary(kept)),
    ).select(
        "total_events", "total_cases", "total_variants", "ideal_path_str", "ideal_count", "ideal_pct", "top_bottleneck_activity",
        "top_bottleneck_wait_mins", "slowest_transition", "slowest_transition_mins", "total_rework_cases", "rework_rate",
        "strongest_edge", "strongest_edge_count")


# Calendar views and listings


def run_daily_event_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    return kpis.daily_trend(clean_log(spark, landing_dir, ()))


def run_hourly_heatmap(spark: SparkSession, landing_dir: str) -> DataFrame:
    return kpis.hourly_heatmap(clean_log(spark, landing_dir, ()))


def run_heatmap_matrix(spark: SparkSession, landing_dir: str) -> DataFrame:
    return kpis.heatmap_matrix(kpis.hourly_heatmap(clean_log(spark, landing_dir, ())))


def run_page_cases(spark: SparkSession, landing_dir: str, page: int = 1, page_size: int = 100) -> DataFrame:
    from caseflow.operators.reports import page_cases

    return page_cases(cases.build_case_table(clean_log(spark, landing_dir, ATTRS)), page, page_size)


# Estimates for very large logs


def run_approx_cycle_percentiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    return approx.approx_cycle_percentiles(cases.build_case_table(clean_log(spark, landing_dir, ATTRS)))


def run_approx_daily_active_cases(spark: SparkSession, landing_dir: str) -> DataFrame:
    return approx.approx_daily_active_cases(clean_log(spark, landing_dir, ()))


def run_approx_activity_wait_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    return approx.approx_activity_wait_quantiles(timed_log(spark, landing_dir, ()))
