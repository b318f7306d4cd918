"""Saved models follow their tickets and settings, reload, and score the same."""

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from caseflow.plans import training
from caseflow.plans.ticket_reports import ticket_rows


@pytest.fixture(scope="module")
def landing(spark, sf0001):
    """A folder with half of the tickets, so that the tests can change them under the same name."""
    root = tempfile.mkdtemp(prefix="caseflow-training-test-")
    tickets = spark.read.parquet(f"{sf0001}/tickets.parquet")
    tickets.where(F.pmod(F.xxhash64("ticket_id"), F.lit(2)) == 0).write.parquet(f"{root}/tickets.parquet")
    spark.read.parquet(f"{sf0001}/scoring_requests.parquet").write.parquet(f"{root}/scoring_requests.parquet")
    return root


def test_saved_model_is_reused_and_scores_the_same(spark, landing):
    first = training.trained_models(spark, landing, n_trees=3)
    again = training.trained_models(spark, landing, n_trees=3)
    assert again.root == first.root
    requests = spark.read.parquet(f"{landing}/scoring_requests.parquet")
    a, b = (training.score_requests(m, requests) for m in (first, again))
    assert a.count() == requests.count() and a.exceptAll(b).count() == 0


def test_slice_threshold_and_data_each_get_their_own_model(spark, landing, sf0001):
    roots = [training.trained_models(spark, landing, n_trees=2, **settings).root
             for settings in ({}, {"part": training.Slice(priority="High")}, {"sla_hrs": 8.0})]
    spark.read.parquet(f"{sf0001}/tickets.parquet").write.mode("overwrite").parquet(f"{landing}/tickets.parquet")
    spark.catalog.refreshByPath(landing)
    roots.append(training.trained_models(spark, landing, n_trees=2).root)
    assert len(set(roots)) == 4


def test_history_grows_only_with_a_fit(spark, landing):
    for _ in range(2):
        report = training.train_prediction_models(spark, landing, priority="Low", n_trees=2)
        assert [r["model"] for r in report.collect()] == ["delay", "sla"]
    m = training.trained_models(spark, landing, n_trees=2, part=training.Slice(priority="Low"))
    assert spark.read.parquet(f"{m.root}/history").count() == 2


def test_every_fit_is_in_the_history(spark, landing):
    m = training.trained_models(spark, landing, n_trees=2, part=training.Slice(category="HR"))
    assert spark.read.parquet(f"{m.root}/history").select("model").distinct().count() == 2


def test_a_report_on_one_model_fits_no_other(spark, landing, monkeypatch):
    fits = []
    for name in ("train_delay_model", "train_sla_model"):
        fit = getattr(training.mx, name)
        monkeypatch.setattr(training.mx, name, lambda *a, fit=fit, name=name: fits.append(name) or fit(*a))
    # saved models outlive a session, so a new seed makes sure that there are none yet
    seed = uuid.uuid4().int % 1_000_000_000
    monkeypatch.setattr(training.trained_models, "__defaults__", (2, 0.2, seed, *training.trained_models.__defaults__[3:]))
    assert training.run_train_delay_model(spark, landing).first()["trees"] == 2
    assert training.run_regression_metrics(spark, landing).count() == 1 and fits == ["train_delay_model"]
    both = training.trained_models(spark, landing)
    assert fits == ["train_delay_model", "train_sla_model"] and both.delay.getNumTrees == 2 and both.sla is not None
    assert sorted(r["model"] for r in spark.read.parquet(f"{both.root}/history").collect()) == ["delay", "sla"]


def test_open_tickets_are_scored(spark, landing, monkeypatch):
    small = training.trained_models(spark, landing, n_trees=2)
    monkeypatch.setattr(training, "trained_models", lambda *a, **k: small)
    rows = ticket_rows(spark, landing)
    open_ids = {r["case_id"] for r in rows.where("resolved_at is null").collect()}
    scored = training.score_open_tickets(spark, landing).collect()
    assert open_ids and {r["case_id"] for r in scored} == open_ids and len(scored) == len(open_ids)
    assert all(r["predicted_hours"] >= 0 and r["risk_band"] in ("High", "Medium", "Low") and r["opened_at"] for r in scored)
