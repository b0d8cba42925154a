"""Three-month price forecaster: labels, features, boosted trees, scoring and reports.

The target is the three-month forward log return ``ln(next_3m_price / p)``;
dollar forecasts are ``p * exp(prediction)``.  The model is a Spark MLlib
``Pipeline``: string indexers for the categorical features (unseen values and
NULLs go to an extra bucket), a NULL fill with a sentinel far below every real
value (trees can split missing values off), a vector assembler and
gradient-boosted regression trees with squared error.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.columns import round_half_up
from pricepanel.functions.positions import equal_group, with_position
from pricepanel.functions.topk import two_sided_top_k
from pricepanel.operators.boosting import fit_boosted_trees
from pricepanel.operators.indicators import FORWARD_DAYS, forward_frame
from pricepanel.session import checkpoint_dir

# The 35 model features, in model order (the last three are categorical).
FEATURES = [
    "monthly_price", "daily_price",
    "price_ma_3m", "price_ma_6m", "price_ma_12m",
    "price_stddev_3m",
    "price_6m_high", "price_6m_low",
    "stochastic_k_6m", "stochastic_k_3m",
    "price_change_1m_pct", "price_change_3m_pct", "price_change_6m_pct", "price_change_12m_pct",
    "price_change_since_launch",
    "price_vs_ma_3m", "price_vs_ma_6m", "price_vs_ma_12m",
    "price_cv_3m", "price_ath_ratio", "price_vs_set_index",
    "above_ma_3m", "above_ma_6m", "above_ma_12m", "months_above_ma_12m",
    "days_since_release", "is_specialty_set", "packs_per_specific_card",
    "days_since_recent_set_release", "hype_weighted_release_90d",
    "interest_score",
    "month_of_year",
    "rarity", "variant", "set_id",
]
CATEGORICAL = ["rarity", "variant", "set_id"]
NUMERIC = [f for f in FEATURES if f not in CATEGORICAL]

MISSING = -1.0e9
LABEL = "return_3m"
CUTOFF = "2026-03-01"
# Training rows that one task reads at each level of a tree: fewer don't outweigh its start, more may not fit in memory.
LEAST_ROWS_PER_TASK = 20_000
MOST_ROWS_PER_TASK = 1_000_000
# Days to the latest price of a label that is a full three months ahead.
FULL_HORIZON_DAYS = 89
DECILES = 10
# Quarterly refits of the walk-forward backtest, each tested on the months up to the next.
BACKTEST_CUTOFFS = ("2025-03-01", "2025-06-01", "2025-09-01", "2025-12-01")
TEST_MONTHS = 3


class Settings:
    """Boosting settings of a training run."""

    def __init__(self, trees: int = 500, learning_rate: float = 0.05, max_depth: int = 6, seed: int = 42,
                 cutoff: str = CUTOFF, purge_days: int = 0, full_horizon_only: bool = False):
        self.trees, self.learning_rate, self.max_depth, self.seed, self.cutoff = (
            trees, learning_rate, max_depth, seed, cutoff)
        self.purge_days, self.full_horizon_only = purge_days, full_horizon_only

    def as_dict(self) -> dict:
        return {"trees": self.trees, "learning_rate": self.learning_rate, "max_depth": self.max_depth,
                "seed": self.seed, "cutoff": self.cutoff, "purge_days": self.purge_days,
                "full_horizon_only": self.full_horizon_only}


def price_labels(monthly: DataFrame, full_horizon_only: bool = False) -> DataFrame:
    """Cleaned monthly prices with their three-month label alone: ``monthly_price``, ``next_3m_price``, ``label_date``.

    Near gaps or the end of a series the label may lie less than three months
    ahead; with ``full_horizon_only`` such rows are left out.
    """
    ahead = f"OVER {forward_frame(FORWARD_DAYS['next_3m_price'])}"
    rows = monthly.withColumns({"next_3m_price": F.expr(f"last(p) {ahead}"), "label_date": F.expr(f"last(price_date) {ahead}")})
    if full_horizon_only:
        rows = rows.filter(F.datediff("label_date", "price_date") >= FULL_HORIZON_DAYS)
    return rows.withColumnRenamed("p", "monthly_price")


def labelled_rows(rows: DataFrame, registered: DataFrame, cutoff: str = CUTOFF, purge_days: int = 0) -> DataFrame:
    """Rows of registered series with a finite three-month log return, tagged train or test.

    ``rows`` are mart rows or ``price_labels``; ``registered`` holds distinct
    ``(card_id, variant)``.  Rows dated before ``cutoff`` train, the rest test.
    Labels of late training rows reach into the test period; ``purge_days``
    leaves out the training rows of that many days before the cutoff.
    """
    rows = rows.join(registered, ["card_id", "variant"], "left_semi")
    rows = rows.filter((F.col("monthly_price") > 0) & (F.col("next_3m_price") > 0))
    start = F.lit(cutoff).cast("date")
    if purge_days:
        rows = rows.filter((F.col("price_date") >= start) | (F.col("price_date") < F.date_sub(start, purge_days)))
    return rows.withColumns({
        LABEL: F.ln(F.col("next_3m_price") / F.col("monthly_price")),
        "split": F.when(F.col("price_date") < F.lit(cutoff).cast("date"), "train").otherwise("test"),
    })


def training_examples(labelled: DataFrame) -> DataFrame:
    return labelled.select("card_id", "variant", "price_date", "monthly_price", "next_3m_price", LABEL, "split")


def fill_statement() -> str:
    """SQL of the missing-value fill: every numeric feature as a double, NULL replaced by the sentinel."""
    cols = ", ".join(f"coalesce(CAST({c} AS DOUBLE), {MISSING!r}) AS f_{c}" for c in NUMERIC)
    return f"SELECT *, {cols} FROM __THIS__"


def assembled_inputs() -> list[str]:
    return [f"i_{c}" if c in CATEGORICAL else f"f_{c}" for c in FEATURES]


def feature_stages(train: DataFrame) -> tuple[list, dict[int, int]]:
    """Fitted indexers plus the fill and assembler stages; also the category count of each categorical feature, by its place."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"i_{c}" for c in CATEGORICAL],
                            handleInvalid="keep", stringOrderType="alphabetAsc").fit(train)
    categories = {FEATURES.index(c): len(labels) + 1 for c, labels in zip(CATEGORICAL, indexer.labelsArray, strict=True)}
    stages = [indexer, SQLTransformer(statement=fill_statement()),
              VectorAssembler(inputCols=assembled_inputs(), outputCol="features")]
    return stages, categories


def fit_features(train: DataFrame) -> PipelineModel:
    """The stages that turn mart rows into feature vectors, without the trees."""
    return PipelineModel(stages=feature_stages(train)[0])


def training_tasks(rows: int, cores: int) -> int:
    """Tasks at each level of a tree: one per core, fewer for few rows, and several per core for more rows than fit at once."""
    rounds = math.ceil(rows / (cores * MOST_ROWS_PER_TASK))
    return max(1, min(math.ceil(rows / LEAST_ROWS_PER_TASK), cores * rounds))


def fit_forecaster(train: DataFrame, settings: Settings) -> PipelineModel:
    """Fit the feature stages and the boosted trees on the training rows."""
    spark = train.sparkSession
    checkpoint_dir(spark)
    stages, categories = feature_stages(train)
    tasks = training_tasks(train.count(), spark.sparkContext.defaultParallelism)
    trees = fit_boosted_trees(PipelineModel(stages=stages).transform(train), LABEL, categories, settings.trees,
                              settings.learning_rate, settings.max_depth, tasks)
    return PipelineModel(stages=[*stages, trees])


def feature_matrix(features: PipelineModel, rows: DataFrame) -> DataFrame:
    """The assembled 35-feature vector of each row (as an array), after indexing and missing-value fill.

    ``features`` comes from ``fit_features``.
    """
    assembled = features.transform(rows)
    return assembled.select("card_id", "variant", "price_date", vector_to_array("features").alias("features"))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``prediction``: the predicted three-month log return."""
    out = model.transform(rows)
    return out.drop("features", *[f"i_{c}" for c in CATEGORICAL], *[f"f_{c}" for c in NUMERIC])


def score_prices(model: PipelineModel, mart: DataFrame) -> DataFrame:
    """Every monthly row scored: log return (6 places), predicted price (cents) and simple return."""
    scored = predict(model, mart)
    return scored.select(
        "card_id", "variant", "price_date", "monthly_price",
        round_half_up("prediction", 6).alias("log_return_3m"),
        round_half_up(F.col("monthly_price") * F.exp("prediction"), 2).alias("predicted_3m_price"),
        F.expm1("prediction").alias("predicted_return"))


def prediction_residuals(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Per test row: predicted and actual three-month price, signed and absolute dollar error."""
    scored = predict(model, test).withColumn("predicted", F.col("monthly_price") * F.exp("prediction"))
    return scored.select("card_id", "variant", "price_date", "predicted",
                         F.col("next_3m_price").alias("actual"),
                         (F.col("predicted") - F.col("next_3m_price")).alias("error"),
                         F.abs(F.col("predicted") - F.col("next_3m_price")).alias("abs_error"))


def dollar_errors(residuals: DataFrame) -> DataFrame:
    """``test_rows, mae, rmse`` of a residual table."""
    return residuals.agg(F.count(F.lit(1)).alias("test_rows"), F.avg(F.abs("error")).alias("mae"),
                         F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))


def naive_residuals(test: DataFrame) -> DataFrame:
    """Residuals of the no-change forecast (next price = current price)."""
    return test.select((F.col("monthly_price") - F.col("next_3m_price")).alias("error"))


def model_vs_naive(model: PipelineModel, test: DataFrame) -> DataFrame:
    """One row: dollar errors of the model and of the no-change forecast on the same test rows.

    Both forecasts are scored in one pass over the test rows; ``mae_ratio``
    below 1 (and ``beats_naive``) means the model earns its keep.
    """
    scored = predict(model, test).select(
        (F.col("monthly_price") * F.exp("prediction") - F.col("next_3m_price")).alias("model_error"),
        (F.col("monthly_price") - F.col("next_3m_price")).alias("naive_error"))
    totals = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs("model_error")).alias("model_mae"),
        F.sqrt(F.avg(F.col("model_error") * F.col("model_error"))).alias("model_rmse"),
        F.avg(F.abs("naive_error")).alias("naive_mae"),
        F.sqrt(F.avg(F.col("naive_error") * F.col("naive_error"))).alias("naive_rmse"))
    return totals.withColumns({
        "mae_ratio": F.try_divide(F.col("model_mae"), F.col("naive_mae")),
        "beats_naive": F.col("model_mae") < F.col("naive_mae"),
    })


def backtest_fold(labelled: DataFrame, cutoff: str, settings: Settings) -> DataFrame:
    """One row: dollar errors of a forecaster fitted on what was known at the cutoff, and of no change.

    ``labelled`` has mart columns, ``next_3m_price`` and its ``label_date``.
    Rows whose label is dated before the cutoff train; rows dated in the three
    months from the cutoff on test.  Errors are NULL without test rows, the
    model's also without training rows.
    """
    start = F.lit(cutoff).cast("date")
    train = labelled.filter(F.col("label_date") < start)
    test = labelled.filter((F.col("price_date") >= start) & (F.col("price_date") < F.add_months(start, TEST_MONTHS)))
    train_rows = train.count()
    if train_rows:
        errors = model_vs_naive(fit_forecaster(train, settings), test)
    else:
        errors = dollar_errors(naive_residuals(test)).select(
            "test_rows", F.lit(None).cast("double").alias("model_mae"), F.lit(None).cast("double").alias("model_rmse"),
            F.col("mae").alias("naive_mae"), F.col("rmse").alias("naive_rmse"))
    return errors.select(start.alias("cutoff"), F.lit(train_rows).cast("long").alias("train_rows"), "test_rows",
                         F.col("model_mae").alias("mae"), F.col("model_rmse").alias("rmse"), "naive_mae", "naive_rmse")


def forecast_calibration(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Per tenth of the test rows by prediction: ``decile, row_count, mean_predicted, mean_realised`` log return.

    Group sizes differ by at most one, larger groups first.
    """
    scored = predict(model, test).select("card_id", "variant", "price_date", "prediction", LABEL)
    placed = with_position(scored, [F.col(c).asc() for c in ("prediction", "card_id", "variant", "price_date")])
    return (placed.groupBy(equal_group(F.col("position"), placed.count(), DECILES).alias("decile"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.avg("prediction").alias("mean_predicted"),
                 F.avg(LABEL).alias("mean_realised")))


def worst_predictions(residuals: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the largest absolute error (a distributed top-k), ranked from 1."""
    order = [F.col("abs_error").desc(), F.col("card_id").asc(), F.col("variant").asc(), F.col("price_date").asc()]
    top = residuals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                      "card_id", "variant", "price_date", "predicted", "actual", "abs_error")


def sample_predictions(residuals: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """A repeatable sample: the n rows with the smallest MD5 of ``seed|card_id|variant|date``."""
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), "card_id", "variant",
                               F.date_format("price_date", "yyyy-MM-dd")))
    return (residuals.withColumn("_h", digest).orderBy("_h").limit(n)
            .select("card_id", "variant", "price_date", "actual", "predicted"))


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature, importance) pairs of the trained trees, importances summing to 1."""
    return list(zip(FEATURES, model.stages[-1].importances.tolist(), strict=True))


def validation_curve(model: PipelineModel, test: DataFrame) -> list[float]:
    """Mean squared log-return error on ``test`` after each boosting round."""
    assembled = PipelineModel(stages=model.stages[:-1]).transform(test)
    return model.stages[-1].errors_by_round(assembled, LABEL)


def predicted_movers(model: PipelineModel, newest_rows: DataFrame, k: int = 10) -> DataFrame:
    """Top and bottom k series by predicted log return at their newest row (scored once, ranked in one pass)."""
    picked = two_sided_top_k(predict(model, newest_rows), "prediction", k, ["card_id", "variant"])
    return picked.select("side", "rank", "card_id", "variant", "price_date", "monthly_price",
                         round_half_up("prediction", 6).alias("log_return_3m"),
                         round_half_up(F.col("monthly_price") * F.exp("prediction"), 2).alias("pred_3m"))


def forecast_report(scored: DataFrame) -> DataFrame:
    """Per scored mart row: identity columns plus seven groups (prices, averages, momentum, volatility, trend,
    market, forecast)."""
    c = F.col
    return scored.select(
        "card_id", "name", "variant", "rarity", "set_id", "set_name", "price_date",
        F.struct(c("monthly_price"), c("daily_price"), c("launch_price"),
                 c("price_running_max").alias("all_time_high")).alias("prices"),
        F.struct(c("price_ma_3m").alias("ma_3m"), c("price_ma_6m").alias("ma_6m"),
                 c("price_ma_12m").alias("ma_12m")).alias("moving_averages"),
        F.struct("price_vs_ma_3m", "price_vs_ma_12m", "price_change_1m_pct", "price_change_3m_pct",
                 "price_change_6m_pct", "price_change_12m_pct", "price_change_since_launch").alias("momentum"),
        F.struct(c("price_stddev_3m").alias("stddev_3m"), c("price_cv_3m").alias("cv_3m"), "price_6m_high",
                 "price_6m_low", "stochastic_k_6m", "stochastic_k_3m").alias("volatility"),
        F.struct("above_ma_3m", "above_ma_6m", "above_ma_12m", "months_above_ma_12m", "price_ath_ratio",
                 "price_vs_set_index").alias("trend"),
        F.struct("interest_score", "days_since_recent_set_release", "hype_weighted_release_90d",
                 "days_since_release", "packs_per_specific_card",
                 (c("is_specialty_set") == 1).alias("is_specialty_set")).alias("market_context"),
        F.struct(round_half_up(c("monthly_price") * F.exp("prediction"), 2).alias("predicted_3m_price"),
                 round_half_up("prediction", 6).alias("log_return_3m"),
                 c("next_1m_price").alias("actual_next_1m_price"), c("next_3m_price").alias("actual_next_3m_price"),
                 c("next_6m_price").alias("actual_next_6m_price")).alias("forecast"))


def finite(x: float) -> float | None:
    return x if x is not None and math.isfinite(x) else None
