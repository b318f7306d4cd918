"""Bounded-error estimates for logs too large for exact percentiles or distinct counts.

``percentile_approx`` keeps a Greenwald-Khanna summary per group whose size
depends on the accuracy, not on the row count, and returns an observed value
whose rank error is at most ``n / accuracy``.  Distinct counts use Apache
DataSketches HLL sketches (``hll_sketch_agg``): a sketch holds an exact list of
hashed items while it is small and switches to HLL registers only beyond
that, so small counts come out exact and large ones within about
``1.04 / sqrt(2 ** lg_k)`` relative standard error.  Sketches merge, so the
daily counts can be rolled up to weeks or sources with ``hll_union_agg``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.exprs import utc_date

# accuracy 1000 bounds the rank error at n / 1000, ten times inside a 1 % rank tolerance
DEFAULT_ACCURACY = 1000


def approx_cycle_percentiles(case_table: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per source: case count and estimated p50/p75/p90/p95 of cycle hours."""
    hrs = F.col("cycle_time_mins") / F.lit(60.0)
    q = F.percentile_approx(hrs, [0.5, 0.75, 0.9, 0.95], accuracy)
    return (
        case_table.where(F.col("cycle_time_mins").isNotNull())
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("cases"), q.alias("_q"))
        .select(
            "source",
            "cases",
            F.col("_q")[0].alias("p50_cycle_hrs"),
            F.col("_q")[1].alias("p75_cycle_hrs"),
            F.col("_q")[2].alias("p90_cycle_hrs"),
            F.col("_q")[3].alias("p95_cycle_hrs"),
        )
    )


def approx_daily_active_cases(events: DataFrame, lg_k: int = 14, time: str = "event_time") -> DataFrame:
    """Per source and UTC day: estimated distinct active cases and the exact event count.

    ``lg_k`` 14 gives a relative standard error near 0.8 %.
    """
    return events.groupBy("source", utc_date(time).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("case_id", lg_k)).alias("active_cases"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_activity_wait_quantiles(events: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per activity: exact count of positive waits and estimated median and p90."""
    q = F.percentile_approx("wait_time_mins", [0.5, 0.9], accuracy)
    return (
        events.where(F.col("wait_time_mins") > 0)
        .groupBy("activity")
        .agg(F.count(F.lit(1)).alias("occurrences"), q.alias("_q"))
        .select("activity", "occurrences", F.col("_q")[0].alias("median_wait_mins"),
                F.col("_q")[1].alias("p90_wait_mins"))
    )
