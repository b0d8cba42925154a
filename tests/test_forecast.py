"""Forecast jobs recomputed from a small model's predictions on the stored tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os

import pytest
from pyspark.sql import functions as F

from pricepanel.operators import forecast as fc
from pricepanel.plans import forecast
from pricepanel.plans.mart import stored_feature_mart
from pricepanel.sources.prices import clean_monthly
from pricepanel.sources.registry import registry_series
from pricepanel.sources.tables import Tables

CUTOFF = dt.date(2026, 3, 1)


@pytest.fixture(scope="module")
def small_model():
    """Five shallow trees instead of five hundred, for every job of this module."""
    patch = pytest.MonkeyPatch()
    patch.setattr(fc.Settings.__init__, "__defaults__", (5, 0.3, 3, 42, fc.CUTOFF, 0, False))
    yield
    patch.undo()


@pytest.fixture(scope="module")
def predicted(spark, small_model):
    """Every mart row with the model's prediction, and the labelled test rows among them."""
    tables = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.01"
    model, _ = forecast.trained_model(spark, tables)
    rows = {(r.card_id, r.variant, r.price_date): r for r in fc.predict(model, stored_feature_mart(spark, tables)).collect()}
    labels = {(r.card_id, r.variant, r.price_date): r for r in forecast.training_examples(spark, tables).collect()}
    test = {key: rows[key] for key, r in labels.items() if r.split == "test"}
    assert all((r.split == "test") == (r.price_date >= CUTOFF) for r in labels.values()) and test
    return tables, rows, test


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_scores(spark, predicted):
    tables, rows, _ = predicted
    found = forecast.score_prices(spark, tables).collect()
    assert len(found) == len(rows)
    for r in found:
        p = rows[r.card_id, r.variant, r.price_date]
        assert abs(r.log_return_3m - p.prediction) <= 5.1e-7
        assert abs(r.predicted_3m_price - p.monthly_price * math.exp(p.prediction)) <= 0.00501
        assert close(r.predicted_return, math.expm1(p.prediction))


def test_residuals_worst_and_sample(spark, predicted):
    tables, _, test = predicted
    error = {key: r.monthly_price * math.exp(r.prediction) - r.next_3m_price for key, r in test.items()}
    found = forecast.prediction_residuals(spark, tables).collect()
    assert len(found) == len(test)
    for r in found:
        assert close(r.error, error[r.card_id, r.variant, r.price_date]) and close(r.abs_error, abs(r.error))
    worst = sorted(error, key=lambda key: (-abs(error[key]), key))[:10]
    assert [(r.card_id, r.variant, r.price_date) for r in
            sorted(forecast.worst_predictions(spark, tables).collect(), key=lambda r: r.rank)] == worst
    digest = lambda key: hashlib.md5(f"42|{key[0]}|{key[1]}|{key[2]}".encode()).hexdigest()
    sample = {(r.card_id, r.variant, r.price_date) for r in forecast.sample_predictions(spark, tables).collect()}
    assert sample == set(sorted(error, key=digest)[:10])
    mae, rmse = sum(map(abs, error.values())) / len(error), math.sqrt(sum(e * e for e in error.values()) / len(error))
    summary = forecast.evaluate_forecast(spark, tables).first()
    assert summary.test_rows == len(test) and close(summary.mae, mae) and close(summary.rmse, rmse)


def test_curve_ends_at_the_models_error(spark, predicted):
    tables, _, test = predicted
    curve = [r.test_mse for r in forecast.validation_curve(spark, tables).orderBy("round").collect()]
    last = sum((r.prediction - math.log(r.next_3m_price / r.monthly_price)) ** 2 for r in test.values()) / len(test)
    assert len(curve) == 5 and close(curve[-1], last)


def test_calibration(spark, predicted):
    tables, _, test = predicted
    ordered = sorted((r.prediction, *key) for key, r in test.items())
    found = forecast.forecast_calibration(spark, tables).orderBy("decile").collect()
    size, larger = divmod(len(ordered), 10)
    assert [r.row_count for r in found] == [size + 1] * larger + [size] * (10 - larger)
    at = 0
    for r in found:
        group = [test[key] for _, *key in ordered[at:at + r.row_count] for key in [tuple(key)]]
        at += r.row_count
        assert close(r.mean_predicted, sum(g.prediction for g in group) / len(group))
        assert close(r.mean_realised, sum(math.log(g.next_3m_price / g.monthly_price) for g in group) / len(group))


def test_movers_and_report(spark, predicted):
    tables, rows, _ = predicted
    newest = {}
    for key, r in rows.items():
        if key[:2] not in newest or key[2] > newest[key[:2]].price_date:
            newest[key[:2]] = r
    found = forecast.predicted_movers(spark, tables).collect()
    sides = {side: [r for r in sorted(found, key=lambda r: r.rank) if r.side == side] for side in {r.side for r in found}}
    highest = sorted((r.prediction for r in newest.values()), reverse=True)
    tops = sorted([[r.log_return_3m for r in side] for side in sides.values()], key=sum, reverse=True)
    assert len(tops) == 2
    for got, want in zip(tops, (highest[:10], highest[::-1][:10]), strict=True):
        assert all(abs(a - b) <= 5.1e-7 for a, b in zip(got, want, strict=True))
    report = forecast.forecast_report(spark, tables).collect()
    assert report and len({r.request_id for r in report}) == len(report)
    for r in report[:50]:
        assert abs(r.forecast.log_return_3m - rows[r.card_id, r.variant, r.price_date].prediction) <= 5.1e-7


def test_backtest_errors(spark, predicted):
    """Row counts and no-change errors by hand from the stored prices; the model's from its own predictions."""
    tables, *_ = predicted
    prices = {}
    for r in clean_monthly(Tables(spark, tables).monthly_prices).collect():
        prices.setdefault((r.card_id, r.variant), {})[r.price_date] = r.p
    registered = {(r.card_id, r.variant) for r in registry_series(Tables(spark, tables).card_registry).collect()}
    labelled = []
    for key in registered & set(prices):
        for day, p in prices[key].items():
            ahead = [d for d in prices[key] if 0 < (d - day).days <= 92]
            if ahead and (max(ahead) - day).days >= 89 and p and p > 0 and (prices[key][max(ahead)] or 0) > 0:
                labelled.append((*key, day, p, max(ahead), prices[key][max(ahead)]))
    settings = fc.Settings(trees=3, learning_rate=0.3, max_depth=2)
    cutoffs = ("2019-01-01", "2025-03-01", "2025-12-01", "2030-01-01")
    found = {str(r.cutoff): r for r in forecast.backtest_forecaster(spark, tables, cutoffs, settings).collect()}
    assert sorted(found) == sorted(cutoffs)
    for cutoff, r in found.items():
        start = dt.date.fromisoformat(cutoff)
        end = dt.date(start.year + (start.month + 3 > 12), (start.month + 2) % 12 + 1, 1)
        errors = [p - label for *_, day, p, _, label in labelled if start <= day < end]
        assert r.train_rows == sum(known < start for *_, known, _ in labelled) and r.test_rows == len(errors)
        if errors:
            assert close(r.naive_mae, sum(map(abs, errors)) / len(errors))
            assert close(r.naive_rmse, math.sqrt(sum(e * e for e in errors) / len(errors)))
        assert (r.naive_mae is None) == (not errors) and (r.mae is None) == (not errors or not r.train_rows)
    start = dt.date(2025, 3, 1)
    rows = forecast.backtest_rows(spark, tables)
    model = fc.fit_forecaster(rows.filter(F.col("label_date") < start), settings)
    tested = fc.predict(model, rows).filter((F.col("price_date") >= start) & (F.col("price_date") < dt.date(2025, 6, 1)))
    errors = [r.monthly_price * math.exp(r.prediction) - r.next_3m_price for r in tested.collect()]
    assert close(found["2025-03-01"].mae, sum(map(abs, errors)) / len(errors))
    assert close(found["2025-03-01"].rmse, math.sqrt(sum(e * e for e in errors) / len(errors)))


def test_label_options(spark):
    """One series with a price each month, but for the last label only one month ahead; made up for the test."""
    days = [dt.date(2025, month, 1) for month in range(1, 9)]
    monthly = spark.createDataFrame([("c", "normal", day, 10.0) for day in days],
                                    "card_id string, variant string, price_date date, p double")
    registered = monthly.select("card_id", "variant").distinct()
    dates = lambda rows, split: sorted(r.price_date.month for r in rows.collect() if r.split == split)
    every = fc.labelled_rows(fc.price_labels(monthly), registered, "2025-05-01")
    assert (dates(every, "train"), dates(every, "test")) == ([1, 2, 3, 4], [5, 6, 7])
    full = fc.labelled_rows(fc.price_labels(monthly, full_horizon_only=True), registered, "2025-05-01", purge_days=92)
    assert (dates(full, "train"), dates(full, "test")) == ([1], [5])


def test_training_tasks_follow_the_cores():
    """Few rows take few tasks, many rows one per core, and more than fit at once several per core."""
    assert [fc.training_tasks(rows, 12) for rows in (0, 4_000, 41_000, 4_100_000, 24_600_000)] == [1, 1, 3, 12, 36]
