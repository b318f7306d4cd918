"""Estimates stay inside their stated error bounds against exact answers."""

from pyspark.sql import functions as F

from caseflow.operators import approx, cases
from caseflow.plans.event_reports import clean_log, timed_log


def rank_ok(values, v, p, tol=0.01):
    values = sorted(values)
    n = len(values)
    if v not in values:
        return False
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return lo - tol * n <= p * n <= hi + tol * n


def test_cycle_percentiles(spark, sf001):
    case_table = cases.build_case_table(clean_log(spark, sf001))
    est = {r["source"]: r for r in approx.approx_cycle_percentiles(case_table).collect()}
    exact = {}
    for r in case_table.select("source", (F.col("cycle_time_mins") / 60.0).alias("h")).collect():
        exact.setdefault(r["source"], []).append(r["h"])
    assert set(est) == set(exact)
    for source, values in exact.items():
        assert est[source]["cases"] == len(values)
        for p in (50, 75, 90, 95):
            assert rank_ok(values, est[source][f"p{p}_cycle_hrs"], p / 100.0), (source, p)


def test_daily_active_cases(spark, sf001):
    clean = clean_log(spark, sf001)
    est = {(r["source"], r["day"]): r for r in approx.approx_daily_active_cases(clean).collect()}
    exact = clean.groupBy("source", F.to_date("event_time").alias("day")).agg(
        F.count_distinct("case_id").alias("n"), F.count(F.lit(1)).alias("events")).collect()
    assert len(est) == len(exact)
    for r in exact:
        e = est[(r["source"], r["day"])]
        assert e["events"] == r["events"]
        if r["n"] < 100:
            assert e["active_cases"] == r["n"]
        else:
            assert abs(e["active_cases"] - r["n"]) <= 0.05 * r["n"]


def test_wait_quantiles(spark, sf001):
    timed = timed_log(spark, sf001)
    est = {r["activity"]: r for r in approx.approx_activity_wait_quantiles(timed).collect()}
    exact = {}
    for r in timed.where("wait_time_mins > 0").select("activity", "wait_time_mins").collect():
        exact.setdefault(r["activity"], []).append(r["wait_time_mins"])
    assert set(est) == set(exact)
    for act, values in exact.items():
        assert est[act]["occurrences"] == len(values)
        assert rank_ok(values, est[act]["median_wait_mins"], 0.5)
        assert rank_ok(values, est[act]["p90_wait_mins"], 0.9)
