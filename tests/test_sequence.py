"""The bucketed case context equals a plain per-case window, also for a huge case."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from caseflow.operators.sequence import case_context


def make_log(spark, seed=7):
    rnd = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = []
    seq = 0
    # one catch-all case spread over many days, plus many small cases with tied times
    for _ in range(3000):
        seq += 1
        rows.append(("itsm", "HOT", rnd.choice("abcde"), start + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 40)), seq))
    for c in range(400):
        t = start + dt.timedelta(hours=rnd.randint(0, 2000))
        for _ in range(rnd.randint(1, 6)):
            seq += 1
            t = t + dt.timedelta(minutes=rnd.choice([0, 0, 5, 90, 600]))
            rows.append((rnd.choice(["itsm", "loans"]), f"C{c}", rnd.choice("abcde"), t, seq))
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "source string, case_id string, activity string, event_time timestamp, seq long")


def test_matches_plain_window(spark):
    log = make_log(spark).repartition(5)
    ctx = case_context(log, depth=2, bucket_seconds=3600)
    w = Window.partitionBy("source", "case_id").orderBy("event_time", "seq")
    ref = log.select(
        "seq",
        F.lag("activity", 1).over(w).alias("a1"),
        F.lag("event_time", 1).over(w).alias("t1"),
        F.lag("activity", 2).over(w).alias("a2"),
        F.min("event_time").over(Window.partitionBy("source", "case_id")).alias("start"),
        F.max("event_time").over(Window.partitionBy("source", "case_id")).alias("end"),
        F.count(F.lit(1)).over(Window.partitionBy("source", "case_id")).alias("n"),
    )
    got = ctx.select(
        "seq",
        F.col("prev1.activity").alias("a1"),
        F.col("prev1.t").alias("t1"),
        F.col("prev2.activity").alias("a2"),
        F.col("case_start").alias("start"),
        F.col("case_end").alias("end"),
        F.col("case_events").alias("n"),
    )
    assert sorted(got.collect()) == sorted(ref.collect())


def test_event_window_is_salted_by_time_bucket(spark):
    plan = case_context(make_log(spark), depth=1)._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "row_number" in line]
    assert windows and all("_b" in line for line in windows)


def test_events_are_shuffled_without_copies_of_their_columns(spark):
    plan = case_context(make_log(spark), depth=1)._jdf.queryExecution().executedPlan().toString()
    # what is sent to the window that numbers the events is made just below its exchange
    sent = plan[plan.index("row_number"):plan.index("Scan ")]
    assert "Exchange hashpartitioning" in sent and "struct(" not in sent.split("Exchange hashpartitioning")[1]


def test_events_without_a_predecessor_have_none(spark):
    log = make_log(spark)
    firsts = case_context(log, depth=2).where("prev1 is null")
    assert firsts.count() == log.select("source", "case_id").distinct().count() and firsts.where("prev2 is not null").count() == 0


def test_context_without_bounds_equals_that_with_them(spark):
    log = make_log(spark)
    a, b = (case_context(log, depth=2, bounds=x).select(*log.columns, "prev1", "prev2") for x in (True, False))
    assert a.count() == log.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
