"""Feature, model and report queries against reference SQL, bounds and brute-force checks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from barkit.plans import bars as bar_plans
from barkit.plans import forecast
from compare import assert_same_rows
from conftest import data_root, duck_views

SQL_CASES = [
    ("train_test_split", forecast.train_test_split, forecast.TRAIN_TEST_SPLIT_SQL, ["name", "date"], 0),
    ("feature_vectors", forecast.feature_vectors, forecast.FEATURE_VECTORS_SQL, ["name", "date"], 0),
    ("scaler_stats", forecast.scaler_stats, forecast.SCALER_STATS_SQL, ["feature"], 1e-9),
    ("linear_predictions", forecast.linear_predictions, forecast.LINEAR_PREDICTIONS_SQL, ["name", "date"], 1e-7),
    ("regression_metrics", forecast.regression_metrics, forecast.REGRESSION_METRICS_SQL, ["subset"], 1e-6),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,keys,tol", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_reference_sql(spark, folder, name, fn, sql, keys, tol):
    data_dir = f"{data_root()}/{folder}"
    n = assert_same_rows(fn(spark, data_dir), duck_views(data_dir), sql, keys, rel=tol, abs_=tol)
    assert n > 0


def test_scaled_features_are_standardised(spark, sf_mid):
    scaled = np.array([r["scaled"] for r in forecast.scaled_features(spark, sf_mid).collect()])
    assert np.allclose(scaled.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(scaled.var(axis=0), 1, atol=1e-9)


def test_forecast_outputs_and_forest_bound(spark, sf_mid):
    preds = forecast.forecast_job(spark, sf_mid).persist()
    test = preds.where(F.col("is_test"))
    lin, rf = test.agg(
        F.avg(F.abs(F.col("target") - F.col("linear_regression_pred"))),
        F.avg(F.abs(F.col("target") - F.col("random_forest_pred"))),
    ).first()
    assert rf <= 1.5 * lin
    lo, hi = preds.where(~F.col("is_test")).agg(F.min("target"), F.max("target")).first()
    assert preds.where((F.col("random_forest_pred") < lo) | (F.col("random_forest_pred") > hi)).count() == 0
    assert preds.count() == bar_plans.supervised(spark, sf_mid).count()
