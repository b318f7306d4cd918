"""Trace variants and conformance to the ideal path.

Inputs are hashed case traces from :func:`caseflow.operators.traces.case_traces`.
A variant is the exact activity list.  Cases are counted and compared by the hash of
their list, and the list itself is built only for the variants and cases that a report
returns, so even a case with a large share of the log costs one small row.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.exprs import arrow_join, hundredths, mean_of_hundredths, pct
from caseflow.functions.frames import side_by_side, with_totals
from caseflow.operators.sequence import CASE_KEY
from caseflow.operators.traces import Traces, trace_of

TOP_VARIANT_COLUMNS = [
    "rank", "variant", "variant_str", "count", "pct", "avg_cycle_mins", "is_happy_path", "step_count",
]


def top_variants(traces: Traces, top_n: int = 10, min_count: int = 5, terminal: str = "close") -> DataFrame:
    """The ``top_n`` most frequent variants with at least ``min_count`` cases.

    ``pct`` is over all cases, before rare variants are dropped; ``is_happy_path``
    holds when the variant ends in ``terminal``.
    """
    cycle = mean_of_hundredths(hundredths("cycle_time_mins"))
    ranked = with_totals(
        traces.most_frequent(top_n, min_count=min_count, avg_cycle_mins=cycle), traces.cases.agg(F.count(F.lit(1)).alias("_total")))
    return ranked.select(
        "rank",
        "variant",
        arrow_join("variant").alias("variant_str"),
        "count",
        pct("count", "_total").alias("pct"),
        "avg_cycle_mins",
        (F.element_at("variant", -1) == F.lit(terminal)).alias("is_happy_path"),
        F.size("variant").cast("int").alias("step_count"),
    )


def ideal_path(top: DataFrame) -> DataFrame:
    """The best-ranked top variant ending in the terminal activity, else rank 1, else nothing."""
    return top.orderBy(F.desc("is_happy_path"), F.asc("rank")).limit(1)


def ideal_vs_actual(traces: Traces, ideal: DataFrame) -> DataFrame:
    """One row of exact conformance counts, or no row without an ideal path."""
    ideal_one = ideal.select(
        F.col("variant").alias("_ideal"), F.col("variant_str").alias("ideal_path_str"), trace_of("variant").alias("_trace"))
    matched = with_totals(traces.cases.select("trace"), ideal_one.select("_trace")).agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(F.col("trace") == F.col("_trace")).alias("ideal_count"),
    )
    return with_totals(ideal_one, matched).select(
        F.col("_ideal").alias("ideal_path"),
        "ideal_path_str",
        "ideal_count",
        pct("ideal_count", "_total").alias("ideal_pct"),
        (F.col("_total") - F.col("ideal_count")).alias("deviation_count"),
        pct(F.col("_total") - F.col("ideal_count"), "_total").alias("deviation_pct"),
    )


def deviation_patterns(top: DataFrame, ideal: DataFrame, top_n: int = 5) -> DataFrame:
    """The first ``top_n`` top variants other than the ideal path."""
    others = top.join(ideal.select("variant"), "variant", "left_anti")
    return others.orderBy("rank").limit(top_n).select("variant", "variant_str", "count", "pct", "avg_cycle_mins")


def variant_breakdown(traces: Traces, by: str = "priority", k: int = 3) -> DataFrame:
    """The ``k`` most common variants within each non-null value of ``by``."""
    known = replace(traces, cases=traces.cases.where(F.col(by).isNotNull()))
    group_total = known.cases.groupBy(by).agg(F.count(F.lit(1)).alias("_group"))
    return known.most_frequent(k, by).join(group_total, by).select(
        by, "variant", arrow_join("variant").alias("variant_str"), "count",
        pct("count", "_group").alias("pct_of_group"),
    )


def deviating_cases(traces: Traces, ideal: DataFrame, top_n: int = 50) -> DataFrame:
    """The longest-running cases whose variant is not the ideal path; none without one."""
    off = with_totals(traces.cases, ideal.select(trace_of("variant").alias("_ideal"))).where(F.col("trace") != F.col("_ideal"))
    longest = off.orderBy(F.desc_nulls_last("cycle_time_mins"), *[F.asc(c) for c in CASE_KEY]).limit(top_n)
    return traces.spelled(longest.withColumn("example", F.struct(*CASE_KEY))).select(
        *CASE_KEY, "variant", arrow_join("variant").alias("variant_str"), "cycle_time_mins", "priority", "category")


def variant_summary(traces: Traces, top: DataFrame, conformance: DataFrame) -> DataFrame:
    """One row: totals, ideal path and deviations, most complex and slowest top variant."""
    totals = traces.cases.agg(
        F.count(F.lit(1)).alias("total_cases"), F.count_distinct("trace").alias("total_variants")
    )
    best = top.agg(
        F.min_by(F.struct(F.col("variant_str").alias("s"), F.col("step_count").alias("n")),
                 F.struct(-F.col("step_count"), F.col("rank"))).alias("_complex"),
        F.min_by(F.struct(F.col("variant_str").alias("s"), F.col("avg_cycle_mins").alias("v")),
                 F.struct(-F.col("avg_cycle_mins"), F.col("rank"))).alias("_slow"),
    )
    conf = conformance.select(
        F.col("ideal_path_str").alias("happy_path_str"),
        F.col("ideal_count").alias("happy_path_count"),
        F.col("ideal_pct").alias("happy_path_pct"),
        "deviation_count",
        "deviation_pct",
    )
    return side_by_side(totals, conf, best).select(
        "total_cases",
        "total_variants",
        "happy_path_str",
        "happy_path_count",
        "happy_path_pct",
        "deviation_count",
        "deviation_pct",
        F.col("_complex.s").alias("most_complex_variant"),
        F.col("_complex.n").alias("most_complex_steps"),
        F.col("_slow.s").alias("slowest_variant"),
        F.col("_slow.v").alias("slowest_avg_cycle_mins"),
    )
