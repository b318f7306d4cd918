"""Distributed exact percentiles equal Spark's single-buffer percentile."""

import random

import pytest
from pyspark.sql import functions as F

from caseflow.functions.quantiles import exact_percentiles


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_percentile_aggregate(spark, seed):
    rnd = random.Random(seed)
    rows = [("hot", rnd.randint(0, 50)) for _ in range(5000)]  # one big group with many ties
    rows += [(f"g{i % 7}", rnd.randint(-20, 1000)) for i in range(700)]
    rows += [("single", 42)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(6)
    # a narrow block width forces ranks to span many blocks
    narrow = {r["g"]: r for r in exact_percentiles(df, "v", [0.5, 0.9], by=["g"], width=7).collect()}
    ps = [0.0, 0.1, 0.5, 0.75, 0.9, 0.95, 1.0]
    got = {r["g"]: r for r in exact_percentiles(df, "v", ps, by=["g"]).collect()}
    ref = {r["g"]: r for r in df.groupBy("g").agg(
        F.count("v").alias("n"), *[F.percentile("v", p).alias(f"p{i}") for i, p in enumerate(ps)]).collect()}
    assert set(got) == set(ref)
    for g, r in ref.items():
        assert got[g]["_n"] == r["n"]
        for i in range(len(ps)):
            assert got[g][f"p{i}"] == pytest.approx(r[f"p{i}"], abs=1e-9), (g, ps[i])
        assert narrow[g]["p0"] == pytest.approx(r["p2"], abs=1e-9)
        assert narrow[g]["p1"] == pytest.approx(r["p4"], abs=1e-9)


def test_global_and_empty(spark):
    df = spark.createDataFrame([(float(x),) for x in [5, 1, 3, 2, 4]], "v double")
    row = exact_percentiles(df, "v", [0.5, 0.9]).first()
    assert (row["_n"], row["p0"], row["p1"]) == (5, 3.0, pytest.approx(4.6))
    empty = exact_percentiles(df.where("v > 10"), "v", [0.5]).collect()
    assert len(empty) == 1 and empty[0]["p0"] is None
