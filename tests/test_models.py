"""Split, weights, scoring and metrics: laws and exact values on fed predictions."""

import tempfile

import pytest
from pyspark.sql import functions as F

from caseflow.operators import features as fx


@pytest.fixture(scope="module")
def matrix(spark):
    # made-up feature rows: 3000 cases, one in five breaching
    rows = []
    for i in range(3000):
        breach = 1 if i % 5 == 0 else 0
        hours = 60.0 + i % 30 if breach else 5.0 + i % 20
        rows.append(("src", f"K{i:05d}", i % 4, i % 6, i % 9, i % 2, 2 + i % 3, float(100 + i % 50),
                     float(i % 40), i % 24, i % 7, int(i % 7 >= 5), 1 + i % 12,
                     float(__import__("math").log1p(hours)), breach))
    schema = ("source string, case_id string, priority_encoded int, category_encoded int, team_encoded int, "
              "escalated_int int, event_count int, cycle_time_mins double, wait_time_mins double, hour_of_day int, "
              "day_of_week int, is_weekend int, month int, log_resolution_hrs double, sla_breach int")
    return spark.createDataFrame(rows, schema).cache()


def test_split_shares_and_determinism(matrix):
    a = fx.train_test_split(matrix)
    b = fx.train_test_split(matrix.repartition(11, F.rand(5)))
    ra, rb = sorted(a.collect()), sorted(b.collect())
    assert ra == rb
    n = len(ra)
    assert abs(sum(r["split"] == "test" for r in ra) / n - 0.2) <= 0.01
    by_class = {r["case_id"]: r for r in matrix.collect()}
    for cls in (0, 1):
        members = [r for r in ra if by_class[r["case_id"]]["sla_breach"] == cls]
        share = sum(r["split_sla"] == "test" for r in members) / len(members)
        assert abs(share - 0.2) <= 0.01


def test_split_is_exact_and_neither_sorts_nor_moves_rows(matrix):
    split = fx.with_split(matrix)
    counts = {(r["sla_breach"], r["split_sla"]): r["count"] for r in split.groupBy("sla_breach", "split_sla").count().collect()}
    assert counts == {(0, "test"): 480, (0, "train"): 1920, (1, "test"): 120, (1, "train"): 480}
    assert split.where("split = 'test'").count() == 600
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()
    few = fx.with_split(matrix.orderBy("case_id").limit(8)).collect()  # two breaches and six others
    assert sum(r["split"] == "test" for r in few) == 2 and sum(r["split_sla"] == "test" for r in few) == 1
    assert fx.with_split(matrix.where("false")).count() == 0


def test_class_weights(matrix):
    w = fx.class_weights(matrix).first()
    assert w["positives"] + w["negatives"] == 3000
    assert w["pos_weight"] == pytest.approx(w["negatives"] / w["positives"])
    none = fx.class_weights(matrix.where("sla_breach = 0")).first()
    assert none["positives"] == 0 and none["pos_weight"] == 1.0


def test_profile_equals_pandas(spark, matrix):
    found = {r["column_name"]: r.asDict() for r in fx.feature_profile(matrix).collect()}
    want = matrix.toPandas()[[*fx.FEATURES, *fx.TARGETS]].astype(float).describe()
    assert list(found) and set(found) == set(want.columns)
    for name, row in found.items():
        for theirs, ours in {"count": "count", "mean": "mean", "std": "std", "min": "min", "25%": "p25", "50%": "p50", "75%": "p75", "max": "max"}.items():
            assert row[ours] == pytest.approx(want[name][theirs], abs=0.0051)
    empty = fx.feature_profile(matrix.limit(0)).collect()
    assert len(empty) == 13 and all(r["count"] == 0 and r["mean"] is None and r["p50"] is None for r in empty)
