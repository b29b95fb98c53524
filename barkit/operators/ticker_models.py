"""A linear next-day close model for each ticker, beside the one that all tickers share.

A ticker's rows are bounded by the trading days, so each fit is one small
problem in one task, and Spark spreads the tickers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkit.operators.features import feature_array
from barkit.schemas import FEATURE_COLUMNS

#: Below this share of the largest singular value, the features count as linearly dependent.
DEPENDENT = 1e-10
TICKER_MODELS = "name string, intercept double, coefficients array<double>"


def least_squares(features: np.ndarray, target: np.ndarray) -> tuple[float, np.ndarray] | None:
    """Intercept and coefficients; None if the rows don't determine them.

    The features are centred and scaled first, since volumes are a million times larger than prices.
    """
    if len(features) <= features.shape[1]:
        return None
    mean, size = features.mean(axis=0), np.ptp(features, axis=0)
    if not size.all():
        return None
    scaled, _, rank, _ = np.linalg.lstsq((features - mean) / size, target - target.mean(), rcond=DEPENDENT)
    if rank < features.shape[1]:
        return None
    coefficients = scaled / size
    return float(target.mean() - mean @ coefficients), coefficients


def fit_per_ticker(rows: DataFrame) -> DataFrame:
    """One row per ticker whose train rows (``is_test`` false) determine a model: intercept and coefficients."""

    def fit(ticker: pd.DataFrame) -> pd.DataFrame:
        found = least_squares(np.stack(ticker["features"].to_list()), ticker["target"].to_numpy())
        out = [] if found is None else [(ticker["name"].iloc[0], *found)]
        return pd.DataFrame(out, columns=["name", "intercept", "coefficients"])

    train = rows.where(~F.col("is_test")).select("name", feature_array().alias("features"), "target")
    return train.groupBy("name").applyInPandas(fit, TICKER_MODELS)


def predict_per_ticker(rows: DataFrame, fitted: DataFrame, out: str = "own_pred") -> DataFrame:
    """``rows`` with the prediction of the ticker's own model; null where it has none."""
    value = F.col("intercept")
    for i, c in enumerate(FEATURE_COLUMNS):
        value = value + F.get("coefficients", F.lit(i)) * F.col(c)
    return rows.join(fitted, "name", "left").withColumn(out, value).drop("intercept", "coefficients")


def compare_per_ticker(scored: DataFrame, own: str, pooled: str) -> DataFrame:
    """Per ticker with test rows: train and test rows, and both models' mean absolute errors on the test rows."""

    def mae(prediction: str) -> F.Column:
        return F.avg(F.when(F.col("is_test"), F.abs(F.col("target") - F.col(prediction))))

    return scored.groupBy("name").agg(
        F.count_if(~F.col("is_test")).alias("n_train"), F.count_if("is_test").alias("n_test"),
        mae(own).alias("own_mae"), mae(pooled).alias("pooled_mae"),
    ).where("n_test > 0")
