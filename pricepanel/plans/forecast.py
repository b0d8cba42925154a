"""Forecasting jobs: train once per input version, then score, evaluate and report.

Trained models live in the table store under a fingerprint of their inputs
(the files of the four tables the mart reads) and settings.  A job that needs
the model loads the stored one for the current inputs and trains only when
none exists, so the evaluation and scoring jobs share one training run.  Each
training appends a record to the ``model_runs`` table.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepanel import session
from pricepanel.operators import forecast as fc
from pricepanel.operators.market import features_as_of
from pricepanel.plans.mart import MART_INPUTS, input_listing, stored_feature_mart
from pricepanel.sources import sinks
from pricepanel.sources.prices import clean_monthly
from pricepanel.sources.registry import registry_series
from pricepanel.sources.tables import Tables

MODEL_VERSION = "gbt-v4"

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("trees", T.LongType()),
    T.StructField("learning_rate", T.DoubleType()), T.StructField("max_depth", T.LongType()),
    T.StructField("seed", T.LongType()), T.StructField("cutoff", T.DateType()),
    T.StructField("train_rows", T.LongType()), T.StructField("test_rows", T.LongType()),
    T.StructField("mae", T.DoubleType()), T.StructField("rmse", T.DoubleType()),
    T.StructField("model_version", T.StringType()), T.StructField("objective", T.StringType()),
    T.StructField("target", T.StringType()), T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("model_path", T.StringType()), T.StructField("fingerprint", T.StringType()),
])
RUN_COLUMNS = ["run_id", "trees", "learning_rate", "max_depth", "seed", "cutoff", "train_rows", "test_rows",
               "mae", "rmse"]

_lock = threading.Lock()
_loaded: dict[str, tuple[PipelineModel, dict]] = {}


def input_fingerprint(spark: SparkSession, tables_dir: str, settings: fc.Settings) -> str:
    """Hash of the mart inputs' files (path, size, modification time) and the settings."""
    listing = input_listing(spark, tables_dir, MART_INPUTS)
    blob = json.dumps([listing, settings.as_dict(), fc.FEATURES, MODEL_VERSION], sort_keys=True)
    return hashlib.sha256(blob.encode()).hexdigest()[:24]


def runs_root(spark: SparkSession) -> str:
    return f"{session.table_store(spark)}/model_runs"


def labelled(spark: SparkSession, tables_dir: str, settings: fc.Settings) -> DataFrame:
    """Labelled mart rows (train and test), checkpointed so training reads them once."""
    t = Tables(spark, tables_dir)
    session.checkpoint_dir(spark)
    mart = stored_feature_mart(spark, tables_dir)
    if settings.full_horizon_only:
        full = fc.price_labels(clean_monthly(t.monthly_prices), True).select("card_id", "variant", "price_date")
        mart = mart.join(full, ["card_id", "variant", "price_date"], "left_semi")
    return fc.labelled_rows(mart, registry_series(t.card_registry), settings.cutoff, settings.purge_days).checkpoint()


def _train(spark: SparkSession, tables_dir: str, settings: fc.Settings, fingerprint: str) -> tuple:
    """Fit, evaluate and save a new model and record its run; earlier models stay where they are."""
    rows = labelled(spark, tables_dir, settings)
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    model = fc.fit_forecaster(train, settings)
    run_id = uuid.uuid4().hex
    path = f"{session.table_store(spark)}/models/{fingerprint}/{run_id}"
    model.write().save(path)
    metrics = fc.dollar_errors(fc.prediction_residuals(model, test)).first()
    record = {
        "run_id": run_id, "trees": settings.trees, "learning_rate": settings.learning_rate,
        "max_depth": settings.max_depth, "seed": settings.seed, "cutoff": settings.cutoff,
        "train_rows": train.count(), "test_rows": metrics["test_rows"],
        "mae": fc.finite(metrics["mae"]), "rmse": fc.finite(metrics["rmse"]),
        "model_version": MODEL_VERSION, "objective": "squared error", "target": fc.LABEL,
        "features": fc.FEATURES, "model_path": path, "fingerprint": fingerprint,
    }
    run_frame(spark, record).write.mode("append").parquet(runs_root(spark))
    return model, record


def run_frame(spark: SparkSession, record: dict) -> DataFrame:
    row = dict(record)
    df = spark.createDataFrame([tuple(row[f.name] if f.name != "cutoff" else None for f in RUN_SCHEMA.fields)],
                               RUN_SCHEMA)
    return df.withColumn("cutoff", F.lit(record["cutoff"]).cast("date")).withColumn(
        "recorded_at", F.current_timestamp())


def newest_run(spark: SparkSession, fingerprint: str) -> DataFrame | None:
    """The newest recorded run for the given inputs and settings, as one row; None before the first run of all."""
    if not sinks.path_exists(spark, runs_root(spark)):
        return None
    runs = spark.read.parquet(runs_root(spark)).filter(F.col("fingerprint") == fingerprint)
    return runs.orderBy(F.col("recorded_at").desc(), F.col("run_id").desc()).limit(1)


def trained_model(spark: SparkSession, tables_dir: str, settings: fc.Settings | None = None) -> tuple:
    """The model for the current inputs and its run record: loaded when stored, else trained and stored."""
    settings = settings or fc.Settings()
    fingerprint = input_fingerprint(spark, tables_dir, settings)
    with _lock:
        if fingerprint not in _loaded:
            run = newest_run(spark, fingerprint)
            row = run.first() if run is not None else None
            if row is None:
                _loaded[fingerprint] = _train(spark, tables_dir, settings, fingerprint)
            else:
                _loaded[fingerprint] = (PipelineModel.load(row["model_path"]), row.asDict() | {"cutoff": str(row["cutoff"])})
        return _loaded[fingerprint]


def retrain(spark: SparkSession, tables_dir: str, settings: fc.Settings | None = None) -> tuple:
    """Train on the stored mart even where a model exists; the new model becomes the current one."""
    settings = settings or fc.Settings()
    fingerprint = input_fingerprint(spark, tables_dir, settings)
    with _lock:
        _loaded[fingerprint] = _train(spark, tables_dir, settings, fingerprint)
        return _loaded[fingerprint]


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled prices of registered series, without the mart's other columns."""
    t = Tables(spark, tables_dir)
    return fc.labelled_rows(fc.price_labels(clean_monthly(t.monthly_prices)), registry_series(t.card_registry))


def _test_rows(spark: SparkSession, tables_dir: str, settings: fc.Settings | None = None) -> DataFrame:
    settings = settings or fc.Settings()
    t = Tables(spark, tables_dir)
    rows = fc.labelled_rows(stored_feature_mart(spark, tables_dir), registry_series(t.card_registry), settings.cutoff)
    return rows.filter(F.col("split") == "test")


def training_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.training_examples(_labels(spark, tables_dir))


def naive_forecast_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.dollar_errors(fc.naive_residuals(_labels(spark, tables_dir).filter(F.col("split") == "test")))


def forecast_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean predicted and realised log return per tenth of the test rows, by prediction."""
    model, _ = trained_model(spark, tables_dir)
    return fc.forecast_calibration(model, _test_rows(spark, tables_dir))


def train_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train (or reuse the stored model for these inputs) and return its run record."""
    _, record = trained_model(spark, tables_dir)
    return run_frame(spark, record).select(*RUN_COLUMNS)


def model_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest training run record of these tables: settings, features, cutoff, row counts and errors."""
    _, record = trained_model(spark, tables_dir)
    return newest_run(spark, record["fingerprint"])


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 35 model features of every mart row; categories are those of the training rows."""
    mart = stored_feature_mart(spark, tables_dir)
    rows = fc.labelled_rows(mart, registry_series(Tables(spark, tables_dir).card_registry))
    return fc.feature_matrix(fc.fit_features(rows.filter(F.col("split") == "train")), mart)


def score_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = trained_model(spark, tables_dir)
    return fc.score_prices(model, stored_feature_mart(spark, tables_dir))


def evaluate_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = trained_model(spark, tables_dir)
    return fc.dollar_errors(fc.prediction_residuals(model, _test_rows(spark, tables_dir)))


def model_beats_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecaster's dollar errors beside the no-change forecast's, on the same test rows."""
    model, _ = trained_model(spark, tables_dir)
    return fc.model_vs_naive(model, _test_rows(spark, tables_dir))


def backtest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled mart rows whose label lies a full three months ahead, with the day of that label."""
    t = Tables(spark, tables_dir)
    session.checkpoint_dir(spark)
    dates = fc.price_labels(clean_monthly(t.monthly_prices), True).select("card_id", "variant", "price_date", "label_date")
    rows = stored_feature_mart(spark, tables_dir).join(dates, ["card_id", "variant", "price_date"])
    return fc.labelled_rows(rows, registry_series(t.card_registry)).checkpoint()


def backtest_forecaster(spark: SparkSession, tables_dir: str, cutoffs: Sequence[str] = fc.BACKTEST_CUTOFFS,
                        settings: fc.Settings | None = None) -> DataFrame:
    """Errors of the forecaster refitted at each cutoff beside those of a no-change forecast.

    The refits run side by side.  Each one's result is stored under its inputs
    and settings, so a backtest that was broken off goes on with the cutoffs it lacks.
    """
    settings = settings or fc.Settings()
    root = f"{session.table_store(spark)}/backtests/{input_fingerprint(spark, tables_dir, settings)}"
    missing = [cutoff for cutoff in cutoffs if not sinks.latest_version_path(spark, f"{root}/{cutoff}")]
    if missing:
        rows = backtest_rows(spark, tables_dir)

        def refit(cutoff: str) -> None:
            sinks.write_snapshot(fc.backtest_fold(rows, cutoff, settings), f"{root}/{cutoff}")

        with ThreadPool(len(missing)) as pool:
            pool.map(inheritable_thread_target(spark)(refit), missing)
    return spark.read.parquet(*[sinks.latest_version_path(spark, f"{root}/{cutoff}") for cutoff in cutoffs])


def prediction_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = trained_model(spark, tables_dir)
    return fc.prediction_residuals(model, _test_rows(spark, tables_dir))


def worst_predictions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return fc.worst_predictions(prediction_residuals(spark, tables_dir), k)


def sample_predictions(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    return fc.sample_predictions(prediction_residuals(spark, tables_dir), n, seed)


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = trained_model(spark, tables_dir)
    pairs = fc.feature_importances(model)  # one entry per model feature
    df = spark.createDataFrame(pairs, "feature string, importance double")
    order = [F.col("importance").desc(), F.col("feature").asc()]
    return df.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "feature", "importance")


def validation_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = trained_model(spark, tables_dir)
    losses = fc.validation_curve(model, _test_rows(spark, tables_dir))  # one value per boosting round
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(losses)], "round long, test_mse double")


def predicted_movers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    model, _ = trained_model(spark, tables_dir)
    mart = stored_feature_mart(spark, tables_dir)
    newest = mart.withColumn("_rn", F.row_number().over(
        Window.partitionBy("card_id", "variant").orderBy(F.col("price_date").desc()))).filter("_rn = 1").drop("_rn")
    return fc.predicted_movers(model, newest, k)


def forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per forecast request: its as-of mart row and forecast, in nested groups.

    Each distinct mart row asked for is scored once and its report joined
    back to the requests, so a card asked for very often is not re-scored per
    request.
    """
    t = Tables(spark, tables_dir)
    model, _ = trained_model(spark, tables_dir)
    picks = features_as_of(clean_monthly(t.monthly_prices), t.forecast_requests)
    asked = picks.select("request_id", "card_id", "variant", F.col("feature_date").alias("price_date"))
    key = ["card_id", "variant", "price_date"]
    rows = asked.select(*key).distinct().join(stored_feature_mart(spark, tables_dir), key)
    report = fc.forecast_report(fc.predict(model, rows))
    return asked.join(report, key).select("request_id", *report.columns)
