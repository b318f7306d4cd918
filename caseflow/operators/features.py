"""Case features and targets for the resolution-time and SLA-breach models.

The eleven features, in the order the models expect: ``priority_encoded,
category_encoded, team_encoded, escalated_int, event_count, cycle_time_mins,
wait_time_mins, hour_of_day, day_of_week, is_weekend, month``.  Targets are
``log_resolution_hrs`` and ``sla_breach``.

Cycle time, wait and event count are only known once a case has run; they are
kept because the models were specified with them, and a caller may pass a
shorter feature list to the trainers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.exprs import hundredths, rnd, strip_blanks, utc_hour, utc_month, utc_weekday
from caseflow.functions.frames import with_totals
from caseflow.functions.quantiles import exact_percentiles
from caseflow.functions.ranking import global_rank
from caseflow.operators.sequence import CASE_KEY
from caseflow.session import materialize

FEATURES = [
    "priority_encoded", "category_encoded", "team_encoded", "escalated_int", "event_count", "cycle_time_mins",
    "wait_time_mins", "hour_of_day", "day_of_week", "is_weekend", "month",
]
TARGETS = ["log_resolution_hrs", "sla_breach"]
SLA_HOURS = 48.0
MAX_BROADCAST_BYTES = 32_000_000  # label codes up to this size are sent to every task

# The split orders cases by a hash of HASH_BITS bits, counted in 2**RANGE_BITS ranges.
HASH_BITS, RANGE_BITS = 52, 16
ALL_ROWS = -1  # group of the plain split, beside the classes

# Priority codes; any other value, or none, is coded 1.
PRIORITY_CODES = {"Critical": 3, "High": 2, "Medium": 1, "Low": 0}

# Values used when a calendar or count input is missing.
DEFAULT_EVENT_COUNT = 2
DEFAULT_HOUR, DEFAULT_WEEKDAY, DEFAULT_WEEKEND, DEFAULT_MONTH = 9, 0, 0, 1

ENCODED = {"category": "category", "team": "resource"}  # encoded feature -> source column


def case_features(events: DataFrame, case_table: DataFrame, time: str = "timestamp", with_hours: bool = True) -> DataFrame:
    """Cases joined with their event aggregates; only those with positive resolution hours, unless ``with_hours`` is false.

    Per case: ``avg_wait_mins`` (mean of non-null waits, zeros included, exact
    over hundredths), ``resource`` (most frequent non-null, ties to the lowest
    value) and ``first_event_time``.
    """
    k = F.rint(F.col("wait_time_mins") * 100.0).cast("long")
    per_case = events.groupBy(*CASE_KEY).agg(
        (F.sum(k) / F.count(k) / F.lit(100.0)).alias("avg_wait_mins"),
        F.mode("resource", deterministic=True).alias("resource"),
        F.min(time).alias("first_event_time"),
    )
    cases = case_table.where(F.col("resolution_time_hrs") > 0) if with_hours else case_table
    cases = cases.select(
        *CASE_KEY, "category", "priority", "escalated", "event_count", "cycle_time_mins", "resolution_time_hrs"
    )
    return cases.join(per_case, CASE_KEY, "inner")


def fit_label_encodings(features: DataFrame) -> DataFrame:
    """Integer codes for category and team: position of each trimmed value
    (null as ``unknown``) among the feature's distinct values in binary order."""
    values = None
    for feature, col in ENCODED.items():
        part = features.select(F.lit(feature).alias("feature"), _label(F.col(col)).alias("value"))
        values = part if values is None else values.unionByName(part)
    distinct = values.distinct()
    return distinct.select(
        "feature", "value",
        (F.row_number().over(Window.partitionBy("feature").orderBy("value")) - 1).cast("int").alias("code"),
    )


def _label(c: Column) -> Column:
    return F.coalesce(strip_blanks(c), F.lit("unknown"))


def encode_priority(c: Column) -> Column:
    trimmed = strip_blanks(c)
    out = F.lit(1)
    for name, code in PRIORITY_CODES.items():
        out = F.when(trimmed == F.lit(name), F.lit(code)).otherwise(out)
    return out.cast("int")


def _encode(df: DataFrame, encodings: DataFrame, feature: str, col: str, out: str) -> DataFrame:
    codes = encodings.where(F.col("feature") == feature).select(F.col("value").alias(f"_{out}_v"),
                                                                F.col("code").alias(f"_{out}_c"))
    size = codes.agg(F.sum(F.octet_length(f"_{out}_v") + 16)).first()[0] or 0
    if size <= MAX_BROADCAST_BYTES:  # a frequent label would otherwise gather its rows in one task
        codes = F.broadcast(codes)
    joined = df.join(codes, _label(F.col(col)) == F.col(f"_{out}_v"), "left")
    return joined.withColumn(out, F.coalesce(F.col(f"_{out}_c"), F.lit(0)).cast("int")).drop(f"_{out}_v", f"_{out}_c")


def encode_features(
    rows: DataFrame,
    encodings: DataFrame,
    cycle_median: Column,
    time: str = "first_event_time",
    wait: str = "avg_wait_mins",
) -> DataFrame:
    """The eleven numeric features of rows carrying case attributes.

    Unseen category or team values get code 0; a null cycle time takes
    ``cycle_median``.
    """
    df = _encode(rows, encodings, "category", "category", "category_encoded")
    df = _encode(df, encodings, "team", "resource", "team_encoded")
    t = F.col(time)
    return df.select(
        "*",
        encode_priority(F.col("priority")).alias("priority_encoded"),
        F.when(F.col("escalated"), 1).otherwise(0).cast("int").alias("escalated_int"),
        F.coalesce(F.col("event_count").cast("int"), F.lit(DEFAULT_EVENT_COUNT)).alias("_event_count"),
        F.coalesce(F.col("cycle_time_mins"), cycle_median).alias("_cycle_time_mins"),
        F.coalesce(F.col(wait), F.lit(0.0)).alias("wait_time_mins_f"),
        F.coalesce(utc_hour(t), F.lit(DEFAULT_HOUR)).alias("hour_of_day"),
        F.coalesce(utc_weekday(t), F.lit(DEFAULT_WEEKDAY)).alias("day_of_week"),
        F.when(t.isNull(), F.lit(DEFAULT_WEEKEND)).when(utc_weekday(t) >= 5, 1).otherwise(0)
        .cast("int").alias("is_weekend"),
        F.coalesce(utc_month(t), F.lit(DEFAULT_MONTH)).cast("int").alias("month"),
    )


def feature_matrix(features: DataFrame, encodings: DataFrame, cycle_median: Column | None = None,
                   sla_hrs: float = SLA_HOURS) -> DataFrame:
    """Case key, the eleven features and both targets; rows with a remaining null are dropped.

    Without ``cycle_median`` the median cycle time of ``features`` is used.
    """
    base = features
    if cycle_median is None:
        median = exact_percentiles(features.select(hundredths("cycle_time_mins").alias("_k")), "_k", [0.5], names=["_median"])
        base = with_totals(features, median.select((F.col("_median") / 100.0).alias("_median")))
        cycle_median = F.col("_median")
    enc = encode_features(base, encodings, cycle_median)
    hrs = F.col("resolution_time_hrs")
    out = enc.select(
        *CASE_KEY,
        "priority_encoded", "category_encoded", "team_encoded", "escalated_int",
        F.col("_event_count").alias("event_count"),
        F.col("_cycle_time_mins").cast("double").alias("cycle_time_mins"),
        F.col("wait_time_mins_f").cast("double").alias("wait_time_mins"),
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        F.col("day_of_week").cast("int").alias("day_of_week"),
        "is_weekend", "month",
        F.log1p(F.when(hrs < 0, F.lit(0.0)).otherwise(hrs)).alias("log_resolution_hrs"),
        F.when(hrs > F.lit(float(sla_hrs)), 1).otherwise(0).cast("int").alias("sla_breach"),
    )
    return out.dropna()


def _test_limits(hashed: DataFrame, test_share: float) -> dict[int, int]:
    """Per ``group``, the hash of row ``round(test_share * n)`` in hash order; groups without a test row are absent.

    Counts per range of hashes tell in which range the row lies, so only that range is ordered.
    """
    ranges = hashed.groupBy("group", "range").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("range")) - F.col("n")
    place = F.round(F.sum("n").over(group) * F.lit(test_share)) - before
    found = ranges.select("group", "range", "n", place.alias("place")).where("place > 0 and place <= n").drop("n")
    # one row per group: all rows, and each class
    inside = hashed.join(F.broadcast(found), ["group", "range"]).withColumn("_r", F.row_number().over(group.orderBy("hash")))
    return {r["group"]: r["hash"] for r in inside.where("_r = place").select("group", "hash").collect()}


def with_split(matrix: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """``matrix`` with ``split`` (plain) and ``split_sla`` (stratified by ``sla_breach``).

    The first ``round(test_share * n)`` rows by a seeded hash of the case key -- of all rows
    for ``split``, of each class for ``split_sla`` -- are ``test``.  Only the hash at which each test part ends is
    looked up, so rows are neither sorted nor moved, and the assignment repeats exactly whatever their order or
    partitioning.  ``matrix`` is read several times, so store it first.
    """
    own = F.pmod(F.xxhash64(F.lit(seed), *CASE_KEY), F.lit(1 << HASH_BITS))
    groups = F.explode(F.array(F.lit(ALL_ROWS), "sla_breach")).alias("group")
    hashed = matrix.select(groups, own.alias("hash")).withColumn("range", F.shiftright("hash", HASH_BITS - RANGE_BITS))
    limits = _test_limits(hashed, test_share)
    plain = own <= limits.pop(ALL_ROWS, -1)
    by_class = F.lit(False)
    for value, limit in limits.items():
        by_class = by_class | ((F.col("sla_breach") == value) & (own <= limit))
    return matrix.select("*", *[
        F.when(chosen, "test").otherwise("train").alias(name) for name, chosen in (("split", plain), ("split_sla", by_class))])


def train_test_split(matrix: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """The case keys of ``matrix`` with their ``split`` and ``split_sla``, see :func:`with_split`."""
    return with_split(materialize(matrix.select(*CASE_KEY, "sla_breach")), test_share, seed).drop("sla_breach")


def class_weights(train: DataFrame) -> DataFrame:
    """``positives, negatives, pos_weight`` of SLA training rows (weight 1 without positives)."""
    agg = train.agg(F.count_if(F.col("sla_breach") == 1).alias("positives"),
                    F.count_if(F.col("sla_breach") == 0).alias("negatives"))
    return agg.select(
        "positives", "negatives",
        F.when(F.col("positives") == 0, F.lit(1.0))
        .otherwise(F.col("negatives").cast("double") / F.col("positives")).alias("pos_weight"),
    )


def feature_profile(matrix: DataFrame) -> DataFrame:
    """Count, mean, spread, quartiles and extremes of each feature and target, one row per column.

    Quartiles are exact.  All values are ranked together in one distributed sort, and only the
    two values around each quartile are looked up.
    """
    names = [*FEATURES, *TARGETS]
    values = matrix.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("v")) for i, c in enumerate(names)])))
    stats = values.groupBy("i").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
    # 13 rows at most, whatever the number of cases
    stats = stats.withColumn("_before", F.coalesce(
        F.sum("count").over(Window.orderBy("i").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    place = F.explode(F.array(*[F.struct(F.lit(q).alias("q"), (F.lit(p) * (F.col("count") - 1)).alias("at")) for q, p in quartiles.items()]))
    wanted = stats.select("i", "_before", place.alias("w")).select(
        "i", "w.q", F.explode(F.array(
            F.struct((F.floor("w.at") + F.col("_before") + 1).alias("_rank"), (1 - F.col("w.at") + F.floor("w.at")).alias("share")),
            F.struct((F.floor("w.at") + F.col("_before") + 2).alias("_rank"), (F.col("w.at") - F.floor("w.at")).alias("share")))).alias("s"))
    wanted = wanted.select("i", "q", "s.*").where("share > 0")
    ranked = global_rank(values, [F.col("i"), F.col("v")], "_rank")
    found = ranked.drop("i").join(F.broadcast(wanted), "_rank").groupBy("i").pivot("q", list(quartiles)).agg(F.sum(F.col("v") * F.col("share")))
    columns = values.sparkSession.createDataFrame([(i, c, 2 if c in FEATURES else 3) for i, c in enumerate(names)], "i int, column_name string, digits int")
    figures = ["mean", "std", "min", "p25", "p50", "p75", "max"]
    rounded = [F.when(F.col("digits") == 2, rnd(c, 2)).otherwise(rnd(c, 3)).alias(c) for c in figures]
    return columns.join(stats, "i", "left").join(found, "i", "left").select("column_name", F.coalesce("count", F.lit(0)).alias("count"), *rounded)
