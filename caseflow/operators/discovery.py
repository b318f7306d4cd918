"""Process discovery: directly-follows graph, boundaries, heuristic net, variants.

The directly-follows graph is built from consecutive event pairs (see
:mod:`caseflow.operators.sequence`) and aggregated to one row per activity
pair.  Everything downstream -- the process map, the heuristic net and its
measures -- works on that pair table, whose size is bounded by the number of
distinct activities squared, not by the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.exprs import arrow_join, edge_label, pct, rnd
from caseflow.functions.frames import side_by_side, with_totals
from caseflow.functions.ranking import global_rank
from caseflow.operators.sequence import CASE_KEY, case_context
from caseflow.operators.traces import Traces


def directly_follows(events: DataFrame, time: str = "event_time") -> DataFrame:
    """Count each adjacent (from, to) activity pair within a case, self-loops included."""
    ctx = case_context(events, time=time, carry=("activity",), depth=1, bounds=False)
    return (
        ctx.where(F.col("prev1").isNotNull())
        .groupBy(F.col("prev1.activity").alias("from_activity"), F.col("activity").alias("to_activity"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def boundary_activities(events: DataFrame, time: str = "event_time", seq: str = "seq") -> DataFrame:
    """Cases per first activity (kind ``start``) and per last activity (kind ``end``)."""
    order = F.struct(F.col(time), F.col(seq))
    ends = events.groupBy(*CASE_KEY).agg(
        F.min_by("activity", order).alias("start"), F.max_by("activity", order).alias("end")
    )
    return (
        ends.select(F.inline(F.array(
            F.struct(F.lit("start").alias("kind"), F.col("start").alias("activity")),
            F.struct(F.lit("end").alias("kind"), F.col("end").alias("activity")),
        )))
        .groupBy("kind", "activity")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def activity_counts(events: DataFrame) -> DataFrame:
    """Events per activity, most frequent first."""
    return events.groupBy("activity").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "activity")


def process_graph_edges(dfg: DataFrame, min_edge_count: int = 100) -> DataFrame:
    """Directly-follows edges with at least ``min_edge_count`` occurrences, busiest first."""
    return dfg.where(F.col("count") >= F.lit(min_edge_count)).orderBy(
        F.desc("count"), "from_activity", "to_activity"
    )


def process_graph_nodes(edges: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Endpoints of the kept edges, indexed in name order, with a start/end/inner role.

    The node set is bounded by the number of distinct activities, so the index
    is a ``row_number`` over that small set and the role lookup joins two
    activity-sized tables.
    """
    nodes = edges.select(F.explode(F.array("from_activity", "to_activity")).alias("activity")).distinct()
    roles = boundaries.groupBy("activity").agg(
        F.max(F.col("kind") == "start").alias("_is_start"), F.max(F.col("kind") == "end").alias("_is_end")
    )
    return (
        nodes.join(roles, "activity", "left")
        .select(
            "activity",
            (F.row_number().over(Window.orderBy("activity")) - 1).cast("int").alias("node_index"),
            F.when(F.col("_is_start"), "start").when(F.col("_is_end"), "end").otherwise("inner").alias("role"),
        )
    )


def dependency_measures(dfg: DataFrame) -> DataFrame:
    """Heuristics-miner dependency of every observed pair.

    ``(n(a,b) - n(b,a)) / (n(a,b) + n(b,a) + 1)`` for a != b and
    ``n(a,a) / (n(a,a) + 1)`` for a self-loop (Weijters, van der Aalst and
    Alves de Medeiros, 2006).
    """
    rev = dfg.select(
        F.col("from_activity").alias("to_activity"),
        F.col("to_activity").alias("from_activity"),
        F.col("count").alias("_back"),
    )
    j = dfg.join(rev, ["from_activity", "to_activity"], "left")
    n_ab = F.col("count").cast("double")
    n_ba = F.coalesce(F.col("_back"), F.lit(0)).cast("double")
    dep = F.when(
        F.col("from_activity") == F.col("to_activity"), n_ab / (n_ab + F.lit(1.0))
    ).otherwise((n_ab - n_ba) / (n_ab + n_ba + F.lit(1.0)))
    return j.select("from_activity", "to_activity", "count", dep.alias("dependency"))


def heuristic_net(
    dfg: DataFrame,
    dependency_threshold: float = 0.5,
    min_act_count: int = 1,
    min_dfg_occurrences: int = 1,
    activity_totals: DataFrame | None = None,
) -> DataFrame:
    """Edges whose dependency reaches the threshold (compared unrounded).

    ``min_dfg_occurrences`` drops rarer pairs; ``min_act_count`` drops pairs
    touching an activity with fewer events (needs ``activity_totals``).
    """
    m = dependency_measures(dfg).where(F.col("count") >= F.lit(min_dfg_occurrences))
    if min_act_count > 1:
        if activity_totals is None:
            raise ValueError("min_act_count needs activity_totals")
        frequent = activity_totals.where(F.col("count") >= F.lit(min_act_count)).select("activity")
        m = m.join(frequent.withColumnRenamed("activity", "from_activity"), "from_activity", "left_semi").join(
            frequent.withColumnRenamed("activity", "to_activity"), "to_activity", "left_semi"
        )
    return m.where(F.col("dependency") >= F.lit(float(dependency_threshold))).select(
        "from_activity", "to_activity", "count", rnd("dependency", 4).alias("dependency")
    )


def two_step_loops(events: DataFrame, time: str = "event_time") -> DataFrame:
    """l(a, b): occurrences of three consecutive events a, b, a with a != b."""
    ctx = case_context(events, time=time, carry=("activity",), depth=2, bounds=False)
    return (
        ctx.where(
            F.col("prev2").isNotNull()
            & (F.col("prev2.activity") == F.col("activity"))
            & (F.col("prev1.activity") != F.col("activity"))
        )
        .groupBy(F.col("activity").alias("a"), F.col("prev1.activity").alias("b"))
        .agg(F.count(F.lit(1)).alias("l"))
    )


def heuristic_net_measures(loops: DataFrame, dfg: DataFrame) -> DataFrame:
    """Two-step-loop and AND-split measures of the heuristic net.

    ``loop2`` rows: for a < b with l(a,b) + l(b,a) > 0, value (l(a,b) + l(b,a)) /
    (l(a,b) + l(b,a) + 1).  ``and_split`` rows: for activity a and successors
    b < c (both different from a), value (n(b,c) + n(c,b)) / (n(a,b) + n(a,c) + 1).
    Both work on activity-pair tables; the successor pairing is bounded by the
    number of distinct activities cubed, independent of the log size.
    """
    pair_a = F.least("a", "b")
    pair_b = F.greatest("a", "b")
    loop_rows = loops.groupBy(pair_a.alias("a"), pair_b.alias("b")).agg(F.sum("l").alias("l")).select(
        F.lit("loop2").alias("kind"),
        "a",
        "b",
        F.lit(None).cast("string").alias("c"),
        rnd(F.col("l") / (F.col("l") + F.lit(1.0)), 4).alias("value"),
    )

    succ = dfg.where(F.col("from_activity") != F.col("to_activity")).select(
        F.col("from_activity").alias("a"), F.col("to_activity").alias("x"), F.col("count").alias("n_ax")
    )
    left = succ.select("a", F.col("x").alias("b"), F.col("n_ax").alias("n_ab"))
    right = succ.select("a", F.col("x").alias("c"), F.col("n_ax").alias("n_ac"))
    pairs = left.join(right, "a").where(F.col("b") < F.col("c"))
    sym = dfg.select(
        F.least("from_activity", "to_activity").alias("b"),
        F.greatest("from_activity", "to_activity").alias("c"),
        F.col("count"),
    ).where(F.col("b") != F.col("c")).groupBy("b", "c").agg(F.sum("count").alias("n_bc"))
    and_rows = pairs.join(sym, ["b", "c"], "left").select(
        F.lit("and_split").alias("kind"),
        "a",
        "b",
        "c",
        rnd(
            F.coalesce("n_bc", F.lit(0)).cast("double") / (F.col("n_ab") + F.col("n_ac") + F.lit(1)).cast("double"), 4
        ).alias("value"),
    )
    return loop_rows.unionByName(and_rows)


def variant_counts(traces: Traces) -> DataFrame:
    """Every trace variant with its case count, share of cases and frequency rank.

    Ties in count are broken by the variant compared element by element (a
    prefix first).  The ranking is distributed (see
    :func:`caseflow.functions.ranking.global_rank`), so millions of distinct
    variants never meet in one task.
    """
    counts = traces.spelled(traces.counts()).select("variant", "count")
    ranked = global_rank(counts, [F.desc("count"), F.asc("variant")], "rank")
    total = ranked.agg(F.sum("count").alias("_total"))
    return with_totals(ranked, total).select(
        F.col("rank").cast("int").alias("rank"), "variant", "count", pct("count", "_total").alias("pct")
    )


def discovery_summary(
    traces: Traces,
    counts: DataFrame,
    dfg: DataFrame,
    boundaries: DataFrame,
) -> DataFrame:
    """One row: sizes, top variant, busiest activity, strongest edge, boundary sets."""
    # sizes come from the activities and the cases, so that the events are not shuffled again to count them
    sizes = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("total_events"),
        F.count("activity").alias("total_activities"),
    )
    n_cases = traces.cases.agg(F.count_if(F.col("source").isNotNull() & F.col("case_id").isNotNull()).alias("total_cases"))
    n_variants = traces.cases.agg(F.count_distinct("trace").alias("total_variants"))
    top_variant = traces.most_frequent(1).select(F.struct(arrow_join("variant").alias("s"), F.col("count").alias("n")).alias("_tv"))
    top_activity = counts.agg(
        F.min_by("activity", F.struct(-F.col("count"), F.col("activity"))).alias("top_activity")
    )
    strongest = dfg.agg(
        F.min_by(
            F.struct(edge_label("from_activity", "to_activity").alias("s"), F.col("count").alias("n")),
            F.struct(-F.col("count"), F.col("from_activity"), F.col("to_activity")),
        ).alias("_se")
    )
    bounds = boundaries.agg(
        F.array_sort(F.collect_set(F.when(F.col("kind") == "start", F.col("activity")))).alias("start_activities"),
        F.array_sort(F.collect_set(F.when(F.col("kind") == "end", F.col("activity")))).alias("end_activities"),
    )
    row = side_by_side(sizes, n_cases, n_variants, top_variant, top_activity, strongest, bounds)
    return row.select(
        "total_events",
        "total_cases",
        "total_activities",
        "total_variants",
        F.col("_tv.s").alias("top_variant"),
        F.col("_tv.n").alias("top_variant_cases"),
        pct(F.col("_tv.n"), "total_cases", 1).alias("top_variant_pct"),
        "top_activity",
        F.col("_se.s").alias("strongest_edge"),
        F.col("_se.n").alias("strongest_edge_count"),
        "start_activities",
        "end_activities",
    )
