"""Discovery, rework and variant reports on six hand-made traces, and their laws."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from caseflow.operators import cases, discovery
from caseflow.plans import event_reports
from caseflow.sources.event_log import clean_event_log

from fixtures import loop_log


@pytest.fixture(scope="module")
def log(spark):
    return clean_event_log(loop_log(spark)).cache()


def as_dict(df, key, value):
    return {tuple(r[k] for k in key) if isinstance(key, tuple) else r[key]: r[value] for r in df.collect()}


def test_directly_follows(log):
    dfg = as_dict(discovery.directly_follows(log), ("from_activity", "to_activity"), "count")
    assert dfg == {("a", "b"): 4, ("b", "c"): 3, ("b", "d"): 3, ("c", "b"): 2, ("c", "d"): 2, ("a", "c"): 1,
                   ("b", "b"): 1}
    assert sum(dfg.values()) == 22 - 6


def test_boundaries_and_counts(log):
    b = as_dict(discovery.boundary_activities(log), ("kind", "activity"), "count")
    assert b == {("start", "a"): 6, ("end", "d"): 5, ("end", "a"): 1}
    assert as_dict(discovery.activity_counts(log), "activity", "count") == {"b": 7, "a": 6, "d": 5, "c": 4}


def test_heuristic_net(log):
    dfg = discovery.directly_follows(log)
    net = as_dict(discovery.heuristic_net(dfg, 0.5), ("from_activity", "to_activity"), "dependency")
    assert net == {("a", "b"): 0.8, ("b", "d"): 0.75, ("c", "d"): 0.6667, ("a", "c"): 0.5, ("b", "b"): 0.5}
    everything = as_dict(discovery.heuristic_net(dfg, -1.0), ("from_activity", "to_activity"), "dependency")
    assert everything[("b", "c")] == 0.1667 and everything[("c", "b")] == -0.1667
    measures = as_dict(discovery.heuristic_net_measures(discovery.two_step_loops(log), dfg), ("kind", "a", "b", "c"),
                       "value")
    assert measures == {("loop2", "b", "c", None): 0.5, ("and_split", "a", "b", "c"): 0.8333,
                        ("and_split", "b", "c", "d"): 0.2857, ("and_split", "c", "b", "d"): 0.6}


def test_process_graph(log):
    dfg = discovery.directly_follows(log)
    edges = discovery.process_graph_edges(dfg, 2)
    assert edges.count() == 5
    nodes = [(r["activity"], r["node_index"], r["role"])
             for r in discovery.process_graph_nodes(edges, discovery.boundary_activities(log)).orderBy("node_index").collect()]
    assert nodes == [("a", 0, "start"), ("b", 1, "inner"), ("c", 2, "inner"), ("d", 3, "end")]


def test_results_do_not_depend_on_row_order_or_partitioning(spark, log):
    shuffled = clean_event_log(loop_log(spark).repartition(7, F.rand(3)))
    a = discovery.directly_follows(log).collect()
    b = discovery.directly_follows(shuffled).collect()
    assert sorted(a) == sorted(b)
    assert sorted(cases.case_sequences(log).collect()) == sorted(cases.case_sequences(shuffled).collect())


def test_clean_log_is_idempotent(spark, log):
    again = clean_event_log(log.withColumnRenamed("seq", "event_id"))
    assert sorted(again.collect()) == sorted(log.collect())


def test_slice_report_equals_its_own_reports(spark, sf0001):
    whole = event_reports.slice_event_reports(spark, sf0001, None, None, None).first()
    summary, conformance, waits = (
        f(spark, sf0001).first() for f in
        (event_reports.run_discovery_summary, event_reports.run_ideal_vs_actual, event_reports.run_bottleneck_report))
    for row in (summary, conformance, waits):
        for name in set(row.asDict()) & set(whole.asDict()):
            assert row[name] == whole[name]
    nothing = event_reports.slice_event_reports(spark, sf0001, "nowhere").first().asDict()
    zero = {"total_events", "total_cases", "total_variants", "total_rework_cases", "rework_rate"}
    assert {k for k, v in nothing.items() if v == 0} == zero and {v for k, v in nothing.items() if k not in zero} == {None}
