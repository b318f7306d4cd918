"""Training and scoring the resolution-time and SLA-breach models on the ticket log.

``train_prediction_models`` builds the feature matrix once (persisted), splits
it, fits both models, evaluates them on the held-out rows and saves the
models with their encoders, training median, SLA threshold and test MAE below
a model folder, appending one row to the training history.  Scoring loads the
saved artefacts, so it repeats exactly.

Trained models are kept below the shared checkpoint folder under a name made from
the content of the ticket log and the settings.  Reports that only need a fitted
model reuse it, a report on one of the two models fits no other, and changed tickets, another slice or another SLA threshold get a
model of their own.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, astuple, dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from caseflow.operators import features as fx
from caseflow.functions.exprs import rnd
from caseflow.operators import models as mx
from caseflow.operators.cases import slice_log
from caseflow.plans.ticket_reports import ticket_rows
from caseflow.session import materialize, shared_dir, use_utc
from caseflow.sources.landing import read_table
from caseflow.sources.tickets import tickets_to_cases, tickets_to_events

MODELS = ("delay", "sla")
TEST_SHARE = 0.2
SEED = 42


@dataclass
class TrainedModels:
    """Saved models; what belongs to a model that was not asked for is None."""

    root: str
    delay: GBTRegressionModel | None
    sla: object
    encodings: DataFrame
    cycle_median: float
    sla_hrs: float
    mae_hrs: float | None
    pos_weight: float | None


@dataclass(frozen=True)
class Slice:
    """The cases to train on; None keeps every value."""

    source: str | None = None
    priority: str | None = None
    category: str | None = None


def feature_inputs(spark: SparkSession, landing_dir: str, part: Slice = Slice(), sla_hrs: float = fx.SLA_HOURS):
    """(case features, label encodings, feature matrix) of a slice of the ticket log."""
    rows = ticket_rows(spark, landing_dir, shared=True)
    feats = fx.case_features(tickets_to_events(rows), tickets_to_cases(rows))
    feats = slice_log(feats, part.source, part.priority, part.category)
    enc = materialize(fx.fit_label_encodings(feats))
    matrix = fx.feature_matrix(feats, enc, sla_hrs=sla_hrs)
    return feats, enc, matrix


def split_matrix(matrix: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """The feature matrix with ``split`` and ``split_sla`` columns."""
    return fx.with_split(materialize(matrix), test_share, seed)


def _data_signature(spark: SparkSession, landing_dir: str) -> list[str]:
    """Row count and sum of row hashes of the ticket log: equal for equal rows, wherever and in whatever order they lie."""
    tickets = read_table(spark, landing_dir, "tickets")
    row = tickets.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*sorted(tickets.columns)).cast("decimal(38,0)"))).first()
    return [str(v) for v in row]


def _model_root(spark: SparkSession, landing_dir: str, *settings) -> str:
    """Model folder named by the training data and settings, below the shared folder."""
    ident = json.dumps([_data_signature(spark, landing_dir), *settings])
    key = hashlib.md5(ident.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/caseflow/models/{key}"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception:
        return False


def train_models(spark: SparkSession, landing_dir: str, n_trees: int = mx.N_TREES, test_share: float = TEST_SHARE,
                 seed: int = SEED, sla_hrs: float = fx.SLA_HOURS, part: Slice = Slice(),
                 model_root: str | None = None, models: tuple[str, ...] = MODELS) -> TrainedModels:
    """Fit ``models`` on the training split, evaluate on the test split, save and record the run."""
    use_utc(spark)
    root = model_root or _model_root(spark, landing_dir, n_trees, test_share, seed, sla_hrs, astuple(part))
    _, enc, matrix = feature_inputs(spark, landing_dir, part, sla_hrs)
    data = split_matrix(matrix, test_share, seed).persist(StorageLevel.MEMORY_AND_DISK)
    median = matrix.agg(F.median("cycle_time_mins").alias("m")).first()["m"]
    if not _exists(spark, f"{root}/encodings"):
        enc.write.mode("overwrite").parquet(f"{root}/encodings")

    def delay_model() -> dict:
        delay = mx.train_delay_model(data.where(F.col("split") == "train"), n_trees)
        scored = mx.delay_predictions(delay, data.where(F.col("split") == "test"))
        mae = scored.agg(F.avg(F.abs(F.expm1("prediction") - F.expm1("log_resolution_hrs"))).alias("m")).first()["m"]
        delay.write().overwrite().save(f"{root}/delay_model")
        return {"mae_hrs": mae}

    def sla_model() -> dict:
        train = data.where(F.col("split_sla") == "train")
        weight = float(fx.class_weights(train).first()["pos_weight"])
        sla = mx.train_sla_model(train, weight, n_trees)
        constant = sla.probability if isinstance(sla, mx.ConstantClassifier) else None
        if constant is None:
            sla.write().overwrite().save(f"{root}/sla_model")
        return {"pos_weight": weight, "constant_sla": constant}

    # a fit is hundreds of short jobs in a row, so one alone leaves cores idle
    with ThreadPoolExecutor(len(MODELS)) as pool:
        fits = {"delay": delay_model, "sla": sla_model}
        running = {m: pool.submit(inheritable_thread_target(spark)(fits[m])) for m in models}
        fitted = {m: run.result() for m, run in running.items()}
    shared = {"cycle_median": median, "sla_hrs": sla_hrs, "n_trees": n_trees, "test_share": test_share, "seed": seed}
    for m, own in fitted.items():
        spark.createDataFrame([(json.dumps(shared | own),)], "meta string").coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{m}_meta")
    found = load_models(spark, root, models)
    report = _evaluate(found, data)
    report.select(
        F.lit(dt.datetime.now(dt.timezone.utc)).alias("trained_at"),
        F.lit(json.dumps({**asdict(part), "sla_hrs": sla_hrs})).alias("filters"),
        "*",
    ).coalesce(1).write.mode("append").parquet(f"{root}/history")
    data.unpersist()
    return found


def _evaluate(m: TrainedModels, data: DataFrame) -> DataFrame:
    """Test metrics of the models on split data, one row per model."""
    rows = []
    if m.delay is not None:
        reg = mx.regression_metrics(mx.delay_predictions(m.delay, data.where(F.col("split") == "test")),
                                    _sizes(data, "split")).first()
        rows.append(("delay", reg["n_train"], reg["n_test"], reg["mae_hrs"], reg["rmse_hrs"], reg["r2_log"], None, None, None, None))
    if m.sla is not None:
        risk = mx.predict_sla_risk(mx.breach_probability(m.sla, data.where(F.col("split_sla") == "test")))
        cls = mx.classification_metrics(risk, mx.auc(risk), data, _sizes(data, "split_sla")).first()
        rows.append(("sla", cls["n_train"], cls["n_test"], None, None, None, cls["auc"], cls["precision"], cls["recall"], cls["f1"]))
    schema = ("model string, n_train bigint, n_test bigint, mae_hrs double, rmse_hrs double, r2_log double, "
              "auc double, precision double, recall double, f1 double")
    return data.sparkSession.createDataFrame(rows, schema)


def load_models(spark: SparkSession, root: str, models: tuple[str, ...] = MODELS) -> TrainedModels:
    meta = {}
    for m in models:
        meta |= json.loads(spark.read.parquet(f"{root}/{m}_meta").first()["meta"])
    delay = GBTRegressionModel.load(f"{root}/delay_model") if "delay" in models else None
    if "sla" not in models:
        sla = None
    elif meta["constant_sla"] is not None:
        sla = mx.ConstantClassifier(meta["constant_sla"])
    else:
        sla = GBTClassificationModel.load(f"{root}/sla_model")
    enc = spark.read.parquet(f"{root}/encodings")
    return TrainedModels(root, delay, sla, enc, meta["cycle_median"], meta["sla_hrs"], meta.get("mae_hrs"),
                         meta.get("pos_weight"))


def trained_models(spark: SparkSession, landing_dir: str, n_trees: int = mx.N_TREES, test_share: float = TEST_SHARE,
                   seed: int = SEED, sla_hrs: float = fx.SLA_HOURS, part: Slice = Slice(),
                   models: tuple[str, ...] = MODELS) -> TrainedModels:
    """The saved ``models`` for this training data and these settings, fitting first those that are missing."""
    root = _model_root(spark, landing_dir, n_trees, test_share, seed, sla_hrs, astuple(part))
    missing = tuple(m for m in models if not _exists(spark, f"{root}/{m}_meta"))
    if missing:
        train_models(spark, landing_dir, n_trees, test_share, seed, sla_hrs, part, root, missing)
    return load_models(spark, root, models)


def _split(spark: SparkSession, landing_dir: str, part: Slice = Slice(), sla_hrs: float = fx.SLA_HOURS) -> DataFrame:
    _, _, matrix = feature_inputs(spark, landing_dir, part, sla_hrs)
    return split_matrix(matrix)


def _sizes(data: DataFrame, col: str) -> DataFrame:
    return data.agg(F.count_if(F.col(col) == "train").alias("n_train"), F.count_if(F.col(col) == "test").alias("n_test"))


# Reports


def run_case_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    return feature_inputs(spark, landing_dir)[0]


def run_label_encodings(spark: SparkSession, landing_dir: str) -> DataFrame:
    return feature_inputs(spark, landing_dir)[1]


def run_feature_matrix(spark: SparkSession, landing_dir: str) -> DataFrame:
    return feature_inputs(spark, landing_dir)[2]


def run_train_test_split(spark: SparkSession, landing_dir: str) -> DataFrame:
    _, _, matrix = feature_inputs(spark, landing_dir)
    return fx.train_test_split(matrix, TEST_SHARE, SEED)


def run_class_weights(spark: SparkSession, landing_dir: str) -> DataFrame:
    return fx.class_weights(_split(spark, landing_dir).where(F.col("split_sla") == "train"))


def run_train_delay_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summary of the fitted delay model: trees, depth and feature count."""
    m = trained_models(spark, landing_dir, models=("delay",))
    return spark.createDataFrame(
        [("delay", m.delay.getNumTrees, m.delay.getOrDefault("maxDepth"), m.delay.numFeatures, m.root)],
        "model string, trees int, max_depth int, features int, path string",
    )


def run_train_sla_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summary of the fitted SLA model: trees kept after early stopping, positive weight."""
    m = trained_models(spark, landing_dir, models=("sla",))
    trees = 0 if isinstance(m.sla, mx.ConstantClassifier) else m.sla.getNumTrees
    return spark.createDataFrame(
        [("sla", trees, float(m.pos_weight), m.root)], "model string, trees int, pos_weight double, path string"
    )


def run_predict_delay(spark: SparkSession, landing_dir: str) -> DataFrame:
    m = trained_models(spark, landing_dir, models=("delay",))
    test = _split(spark, landing_dir).where(F.col("split") == "test")
    return mx.predict_delay(mx.delay_predictions(m.delay, test), m.mae_hrs)


def run_regression_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    m = trained_models(spark, landing_dir, models=("delay",))
    data = _split(spark, landing_dir)
    scored = mx.delay_predictions(m.delay, data.where(F.col("split") == "test"))
    return mx.regression_metrics(scored, _sizes(data, "split"))


def _risk(spark: SparkSession, landing_dir: str, m: TrainedModels):
    data = _split(spark, landing_dir)
    scored = mx.breach_probability(m.sla, data.where(F.col("split_sla") == "test"))
    return data, mx.predict_sla_risk(scored)


def run_predict_sla_risk(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _risk(spark, landing_dir, trained_models(spark, landing_dir, models=("sla",)))[1]


def run_classification_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    data, risk = _risk(spark, landing_dir, trained_models(spark, landing_dir, models=("sla",)))
    return mx.classification_metrics(risk, mx.auc(risk), data, _sizes(data, "split_sla"))


def run_feature_importance(spark: SparkSession, landing_dir: str) -> DataFrame:
    m = trained_models(spark, landing_dir)
    return mx.feature_importance({"delay": m.delay, "sla": m.sla}, spark=spark)


def train_prediction_models(spark: SparkSession, landing_dir: str, source: str | None = None,
                            priority: str | None = None, category: str | None = None,
                            sla_hrs: float = fx.SLA_HOURS, n_trees: int = mx.N_TREES) -> DataFrame:
    """Train both models on a slice of the ticket log and report test metrics per model.

    Models already saved for the same tickets and settings are reused; only a real fit is added to the history.
    """
    part = Slice(source, priority, category)
    m = trained_models(spark, landing_dir, n_trees, sla_hrs=sla_hrs, part=part)
    return _evaluate(m, _split(spark, landing_dir, part, sla_hrs))


def train_models_on_slice(spark: SparkSession, landing_dir: str, source: str | None = None, priority: str | None = "High",
                          category: str | None = None, sla_hrs: float = fx.SLA_HOURS, n_trees: int = mx.N_TREES) -> DataFrame:
    """Models of one slice, kept apart from those of other slices: the slice, its feature rows and the test metrics."""
    report = train_prediction_models(spark, landing_dir, source, priority, category, sla_hrs, n_trees)
    named = [F.lit(v).cast("string").alias(n) for n, v in (("source", source), ("priority", priority), ("category", category))]
    return report.select("model", *named, (F.col("n_train") + F.col("n_test")).alias("feature_rows"), *report.columns[1:])


def score_requests(m: TrainedModels, requests: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Predicted hours with band and SLA risk for scoring requests, with the training encoders; ``keep`` names the columns to return."""
    rows = requests.select(
        *[c for c in keep if c not in ("category", "priority", "opened_at")], "category", "priority", "resource", "escalated", "event_count", "cycle_time_mins",
        "wait_time_mins", "opened_at",
    )
    enc = fx.encode_features(rows, m.encodings, F.lit(m.cycle_median), time="opened_at", wait="wait_time_mins")
    feats = enc.select(
        *keep, "priority_encoded", "category_encoded", "team_encoded", "escalated_int",
        F.col("_event_count").alias("event_count"), F.col("_cycle_time_mins").cast("double").alias("cycle_time_mins"),
        F.col("wait_time_mins_f").cast("double").alias("wait_time_mins"), "hour_of_day", "day_of_week", "is_weekend",
        "month",
    )
    delay = m.delay.transform(mx.assemble(feats)).withColumnRenamed("prediction", "_log_pred").drop("features")
    risk = mx.breach_probability(m.sla, delay)
    p = F.greatest(F.expm1("_log_pred"), F.lit(0.0))
    band = F.lit(float(m.mae_hrs)) if m.mae_hrs is not None else p * F.lit(0.3)
    return risk.select(
        *keep,
        rnd(p, 1).alias("predicted_hours"),
        rnd(p / F.lit(24.0), 1).alias("predicted_days"),
        rnd(F.greatest(p - band, F.lit(0.0)), 1).alias("confidence_band_low"),
        rnd(p + band, 1).alias("confidence_band_high"),
        *mx.risk_columns(),
    )


def score_scoring_requests(spark: SparkSession, landing_dir: str) -> DataFrame:
    use_utc(spark)
    m = trained_models(spark, landing_dir)
    return score_requests(m, read_table(spark, landing_dir, "scoring_requests"))


def score_open_tickets(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every ticket without a resolution event, with its predicted hours and its risk of breaching the SLA."""
    m = trained_models(spark, landing_dir)
    rows = ticket_rows(spark, landing_dir, shared=True)
    still_open = tickets_to_cases(rows, with_resolved=True).where(~F.col("resolved"))
    feats = fx.case_features(tickets_to_events(rows), still_open, with_hours=False)
    requests = feats.withColumnsRenamed({"avg_wait_mins": "wait_time_mins", "first_event_time": "opened_at"})
    kept = ("case_id", "priority", "category", "opened_at")
    return score_requests(m, requests, kept).select(*kept, "predicted_hours", "risk_score", "risk_band", "will_breach")


def feature_matrix_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count, mean, spread, quartiles and extremes of every model feature and target."""
    return fx.feature_profile(feature_inputs(spark, landing_dir)[2])
