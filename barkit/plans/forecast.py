"""Forecast queries: the supervised table, its split and scaling, the two models and their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.operators import analytics, features, incremental, models, reports, stored_forecast
from barkit.operators import ticker_models as per_ticker
from barkit.plans import bars as bar_plans
from barkit.plans.tables import FIRST_LOAD_ENDS, feed, loads
from barkit.schemas import ENRICHED_COLUMNS, FEATURE_COLUMNS
from barkit.sources import tables
from barkit.workspace import fresh_dir

# ---------------------------------------------------------------- reference SQL

SPLIT_CTE = bar_plans.SUPERVISED_CTE + """,
split_rows AS (
  SELECT *, (CAST('0x' || substr(md5('42|' || name || '|' || strftime(date, '%Y-%m-%d')), 1, 8) AS BIGINT)
             % 10000) < 2000 AS is_test
  FROM supervised)"""


def _least_squares_ctes(n: int = len(FEATURE_COLUMNS)) -> str:
    """Ordinary least squares with an intercept, as SQL: covariances, then Gauss-Jordan steps."""
    xs = [f"CAST({c} AS DOUBLE)" for c in FEATURE_COLUMNS[:n]]
    means = ", ".join(f"avg({x}) AS m{i}" for i, x in enumerate(xs, 1))
    cov = ", ".join(
        f"covar_pop({xs[i - 1]}, {xs[j - 1]}) AS a{i}_{j}" for i in range(1, n + 1) for j in range(1, n + 1)
    )
    rhs = ", ".join(f"covar_pop({xs[i - 1]}, target) AS a{i}_{n + 1}" for i in range(1, n + 1))
    keep = ", ".join([f"m{i}" for i in range(1, n + 1)] + ["my"])
    parts = [
        f"ls0 AS MATERIALIZED (SELECT {means}, avg(target) AS my, {cov}, {rhs} "
        f"FROM split_rows WHERE NOT is_test)"
    ]
    for k in range(1, n + 1):
        cells = []
        for i in range(1, n + 1):
            for j in range(1, n + 2):
                if i == k:
                    cells.append(f"a{k}_{j} / a{k}_{k} AS a{i}_{j}")
                else:
                    cells.append(f"a{i}_{j} - a{i}_{k} * a{k}_{j} / a{k}_{k} AS a{i}_{j}")
        parts.append(f"ls{k} AS MATERIALIZED (SELECT {keep}, {', '.join(cells)} FROM ls{k - 1})")
    coef = ", ".join(f"a{i}_{n + 1} AS b{i}" for i in range(1, n + 1))
    intercept = " - ".join(["my"] + [f"a{i}_{n + 1} * m{i}" for i in range(1, n + 1)])
    parts.append(f"coef AS (SELECT {intercept} AS b0, {coef} FROM ls{n})")
    return ",\n".join(parts)


LINEAR_CTE = SPLIT_CTE + ",\n" + _least_squares_ctes() + """,
linear AS (
  SELECT s.name, s.date, s.close, s.target, s.is_test,
         c.b0 + """ + " + ".join(
    f"c.b{i} * CAST(s.{col} AS DOUBLE)" for i, col in enumerate(FEATURE_COLUMNS, 1)
) + """ AS prediction
  FROM split_rows AS s, coef AS c)"""

TRAIN_TEST_SPLIT_SQL = "WITH " + SPLIT_CTE + "\nSELECT name, date, is_test FROM split_rows"

FEATURE_VECTORS_SQL = "WITH " + bar_plans.SUPERVISED_CTE + """
SELECT name, date,
       [CAST(open AS DOUBLE), high, low, close, CAST(volume AS DOUBLE), sma, rsi] AS features,
       target AS label
FROM supervised"""

SCALER_STATS_SQL = "WITH " + bar_plans.SUPERVISED_CTE + """
SELECT * FROM (VALUES (1, 'open'), (2, 'high'), (3, 'low'), (4, 'close'), (5, 'volume'), (6, 'sma'),
                      (7, 'rsi')) AS f(position, feature)
JOIN (SELECT 1 AS p, avg(open) AS mean, stddev_pop(open) AS std FROM supervised
      UNION ALL SELECT 2, avg(high), stddev_pop(high) FROM supervised
      UNION ALL SELECT 3, avg(low), stddev_pop(low) FROM supervised
      UNION ALL SELECT 4, avg(close), stddev_pop(close) FROM supervised
      UNION ALL SELECT 5, avg(CAST(volume AS DOUBLE)), stddev_pop(CAST(volume AS DOUBLE)) FROM supervised
      UNION ALL SELECT 6, avg(sma), stddev_pop(sma) FROM supervised
      UNION ALL SELECT 7, avg(rsi), stddev_pop(rsi) FROM supervised) AS s ON s.p = f.position"""

SCALED_FEATURES_SQL = "WITH " + bar_plans.SUPERVISED_CTE + """,
fitted AS (SELECT avg(CAST(open AS DOUBLE)) AS m1, stddev_pop(CAST(open AS DOUBLE)) AS s1, avg(CAST(high AS DOUBLE)) AS m2, stddev_pop(CAST(high AS DOUBLE)) AS s2, avg(CAST(low AS DOUBLE)) AS m3, stddev_pop(CAST(low AS DOUBLE)) AS s3, avg(CAST(close AS DOUBLE)) AS m4, stddev_pop(CAST(close AS DOUBLE)) AS s4, avg(CAST(volume AS DOUBLE)) AS m5, stddev_pop(CAST(volume AS DOUBLE)) AS s5, avg(CAST(sma AS DOUBLE)) AS m6, stddev_pop(CAST(sma AS DOUBLE)) AS s6, avg(CAST(rsi AS DOUBLE)) AS m7, stddev_pop(CAST(rsi AS DOUBLE)) AS s7 FROM supervised)
SELECT name, date, [CASE WHEN s1 > 0 THEN (CAST(open AS DOUBLE) - m1) / s1 ELSE CAST(open AS DOUBLE) - m1 END, CASE WHEN s2 > 0 THEN (CAST(high AS DOUBLE) - m2) / s2 ELSE CAST(high AS DOUBLE) - m2 END, CASE WHEN s3 > 0 THEN (CAST(low AS DOUBLE) - m3) / s3 ELSE CAST(low AS DOUBLE) - m3 END, CASE WHEN s4 > 0 THEN (CAST(close AS DOUBLE) - m4) / s4 ELSE CAST(close AS DOUBLE) - m4 END, CASE WHEN s5 > 0 THEN (CAST(volume AS DOUBLE) - m5) / s5 ELSE CAST(volume AS DOUBLE) - m5 END, CASE WHEN s6 > 0 THEN (CAST(sma AS DOUBLE) - m6) / s6 ELSE CAST(sma AS DOUBLE) - m6 END, CASE WHEN s7 > 0 THEN (CAST(rsi AS DOUBLE) - m7) / s7 ELSE CAST(rsi AS DOUBLE) - m7 END] AS scaled
FROM supervised, fitted"""

LINEAR_PREDICTIONS_SQL = "WITH " + LINEAR_CTE + "\nSELECT name, date, target, prediction, is_test FROM linear"

REGRESSION_METRICS_SQL = "WITH " + LINEAR_CTE + """,
subsets AS (
  SELECT CASE WHEN is_test THEN 'test' ELSE 'train' END AS subset, target, prediction FROM linear
  UNION ALL SELECT 'all', target, prediction FROM linear)
SELECT subset, count(*) AS n, avg(abs(target - prediction)) AS mae,
       sqrt(avg((target - prediction) * (target - prediction))) AS rmse,
       CASE WHEN var_pop(target) > 0
            THEN 1 - sum((target - prediction) * (target - prediction)) / (var_pop(target) * count(*))
            WHEN sum((target - prediction) * (target - prediction)) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM subsets GROUP BY subset"""

# ---------------------------------------------------------------- queries


def split_supervised(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_split(bar_plans.supervised(spark, data_dir))


def stored_supervised(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the split supervised rows once and read them back for the iterative fits.

    The stored table cuts the lineage: refits and scoring read Parquet, and a
    lost executor recomputes from it, not from the feed.
    """
    return _stored_for_fitting(split_supervised(spark, data_dir), out_dir)


def _stored_for_fitting(rows: DataFrame, out_dir: str) -> DataFrame:
    return rows.sparkSession.read.parquet(tables.write_parquet(rows, f"{out_dir}/supervised"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_supervised(spark, data_dir).select("name", "date", "is_test")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_vectors(bar_plans.supervised(spark, data_dir))


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.scaler_stats(bar_plans.supervised(spark, data_dir))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = bar_plans.supervised(spark, data_dir)
    return features.scaled_features(rows, features.scaler_stats(rows))


def _single_model(spark: SparkSession, data_dir: str, model: str, trees: int = models.FOREST_TREES) -> DataFrame:
    out = fresh_dir(spark, model.replace("_", "-"))
    rows = stored_supervised(spark, data_dir, out)
    fitted = models.fit_models(rows, (model,), forest_trees=trees)
    scored = fitted.score(rows).select(
        "name", "date", "target", F.col(models.prediction_column(model)).alias("prediction"), "is_test"
    )
    return spark.read.parquet(tables.write_parquet(scored, f"{out}/predictions"))


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model(spark, data_dir, models.LINEAR)


def forest_predictions(spark: SparkSession, data_dir: str, trees: int = models.FOREST_TREES) -> DataFrame:
    return _single_model(spark, data_dir, models.FOREST, trees)


def comparison_table(spark: SparkSession, fitted: models.FittedModels, scored: DataFrame) -> DataFrame:
    """One row per model: test-row mae, rmse, r2, row counts and fit seconds."""
    test = scored.where(F.col("is_test"))
    parts = []
    for name in fitted.models:
        metrics = test.agg(*models.metric_columns(F.col("target"), F.col(models.prediction_column(name))))
        parts.append(
            metrics.select(
                F.lit(name).alias("model"), "mae", "rmse", "r2",
                F.lit(fitted.n_train).cast("long").alias("n_train"),
                F.lit(fitted.n_test).cast("long").alias("n_test"),
                F.lit(float(fitted.train_seconds.get(name, 0.0))).alias("train_time"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_comparison(spark: SparkSession, data_dir: str, trees: int = models.FOREST_TREES) -> DataFrame:
    return spark.read.parquet(forecast(spark, data_dir, fresh_dir(spark, "comparison"), trees)["metrics"])


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear model's scores on the train rows, the test rows and all rows."""
    scored = linear_predictions(spark, data_dir)
    subsets = scored.select(
        F.explode(
            F.array(F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train")), F.lit("all"))
        ).alias("subset"),
        "target",
        "prediction",
    )
    return subsets.groupBy("subset").agg(
        F.count(F.lit(1)).alias("n"), *models.metric_columns(F.col("target"), F.col("prediction"))
    )


def forecast(
    spark: SparkSession, data_dir: str, out_dir: str, trees: int = models.FOREST_TREES
) -> dict[str, str]:
    """Fit both models, save them, and write the enriched, predictions and metrics tables.

    Returns the paths of what was written.
    """
    enriched_path = tables.write_parquet(bar_plans.enriched_rows(spark, data_dir), f"{out_dir}/enriched")
    return {"enriched": enriched_path} | fit_and_score(spark.read.parquet(enriched_path), out_dir, trees)


def fit_and_score(enriched: DataFrame, out_dir: str, trees: int = models.FOREST_TREES) -> dict[str, str]:
    """The forecast from stored enriched rows on; returns the paths of what was written."""
    spark = enriched.sparkSession
    rows = _stored_for_fitting(features.with_split(features.supervised(enriched)), out_dir)
    fitted = models.fit_models(rows, forest_trees=trees)
    fitted.save(f"{out_dir}/models")
    scored = fitted.score(rows).select(
        "date", "name", "close", "target",
        F.col(models.prediction_column(models.LINEAR)).alias(models.prediction_column(models.LINEAR)),
        F.col(models.prediction_column(models.FOREST)).alias(models.prediction_column(models.FOREST)),
        "is_test",
    )
    predictions_path = tables.write_parquet(scored, f"{out_dir}/predictions")
    metrics = comparison_table(spark, fitted, spark.read.parquet(predictions_path))
    metrics_path = tables.write_parquet(metrics, f"{out_dir}/model_metrics")
    return {
        "predictions": predictions_path,
        "metrics": metrics_path,
        "models": f"{out_dir}/models",
        "supervised": f"{out_dir}/supervised",
    }


def forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of both models for every supervised row, as written by the forecast."""
    paths = forecast(spark, data_dir, fresh_dir(spark, "forecast"))
    return spark.read.parquet(paths["predictions"])


def model_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the supervised rows with the scaler and models loaded back from storage."""
    paths = forecast(spark, data_dir, fresh_dir(spark, "forecast"))
    loaded = models.load_models(paths["models"])
    rows = spark.read.parquet(paths["supervised"])
    return loaded.score(rows).select(
        "name", "date", models.prediction_column(models.LINEAR), models.prediction_column(models.FOREST)
    )


def next_day_forecast(spark: SparkSession, data_dir: str, trees: int = models.FOREST_TREES) -> DataFrame:
    """Each ticker's next close, predicted by the saved models from its latest complete bar."""
    out = fresh_dir(spark, "next-day")
    paths = forecast(spark, data_dir, out, trees)
    latest = analytics.latest_rows(spark.read.parquet(paths["enriched"]), ENRICHED_COLUMNS)
    predicted = models.load_models(paths["models"]).score(latest).select(
        "name", "date", "close", models.prediction_column(models.LINEAR), models.prediction_column(models.FOREST)
    )
    return spark.read.parquet(tables.write_parquet(predicted, f"{out}/next_day"))


def forecast_backtest(spark: SparkSession, data_dir: str, trees: int = models.FOREST_TREES) -> DataFrame:
    """Per calendar year, the errors of models fitted only on what was known before it, beside the last close.

    A row trains the model of a year when the bar that its target comes from lies before that year.  The years
    are few, so each is one fit; the predictions of every test row are written, and the errors come from them.
    """
    out = fresh_dir(spark, "backtest")
    dated = features.with_target_year(bar_plans.with_indicators(spark, data_dir))
    stored = spark.read.parquet(tables.write_parquet(dated, f"{out}/supervised"))
    first_known = stored.agg(F.min("known_in")).first()[0]
    years = sorted(r["year"] for r in stored.select("year").distinct().collect() if r["year"] > first_known)
    linear, forest = models.prediction_column(models.LINEAR), models.prediction_column(models.FOREST)
    schema = f"name string, date date, close double, target double, {linear} double, {forest} double, n_train long"
    for year in years:
        train = stored.where(F.col("known_in") < year).withColumn("is_test", F.lit(False))
        fitted = models.fit_models(train, forest_trees=trees)
        scored = fitted.score(stored.where(F.col("year") == year)).select(
            "name", "date", "close", "target", linear, forest, F.lit(fitted.n_train).cast("long").alias("n_train")
        )
        tables.write_parquet(scored, f"{out}/predictions/fit-{year}")
    if years:
        predictions = spark.read.schema(schema).parquet(*[f"{out}/predictions/fit-{year}" for year in years])
    else:
        predictions = spark.createDataFrame([], schema)
    errors = []
    for label, prediction in (("last_close", "close"), (models.LINEAR, linear), (models.FOREST, forest)):
        error = F.col("target") - F.col(prediction)
        errors += [F.avg(F.abs(error)).alias(f"{label}_mae"), F.sqrt(F.avg(error * error)).alias(f"{label}_rmse")]
    return predictions.groupBy(F.year("date").alias("year")).agg(
        F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"), *errors
    )


def start_forecast(spark: SparkSession, messages: DataFrame, out_dir: str, trees: int = models.FOREST_TREES) -> None:
    """Build the stored bars, enriched rows, models and predictions below ``out_dir`` from a first load of the feed."""
    incremental.merge_load(spark, messages, f"{out_dir}/current_bars", f"{out_dir}/enriched")
    enriched = incremental.read_indicator_table(spark, f"{out_dir}/enriched")
    paths = fit_and_score(enriched, f"{out_dir}/fit", trees)
    stored_forecast.start(spark, f"{out_dir}/predictions", spark.read.parquet(paths["predictions"]))


def update_forecast(spark: SparkSession, messages: DataFrame, out_dir: str) -> DataFrame:
    """Bring everything below ``out_dir`` up to date with a further load, scoring with the models that are there.

    Returns the ticker report, which is written from the stored predictions.
    """
    changed = incremental.merge_load(spark, messages, f"{out_dir}/current_bars", f"{out_dir}/enriched")
    fitted = models.load_models(f"{out_dir}/fit/models")
    stored_forecast.refresh(spark, f"{out_dir}/enriched", f"{out_dir}/predictions", changed, fitted)
    kpis = reports.ticker_kpis(stored_forecast.read(spark, f"{out_dir}/predictions"))
    return spark.read.parquet(tables.write_parquet(kpis, fresh_dir(spark, "ticker-report")))


def forecast_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = FIRST_LOAD_ENDS, trees: int = models.FOREST_TREES
) -> DataFrame:
    """The stored predictions after two loads of the feed, split at ``cutoff`` (UTC); only the first one fits models."""
    out = fresh_dir(spark, "forecast-refresh")
    first, second = loads(feed(spark, data_dir), cutoff)
    start_forecast(spark, first, out, trees)
    update_forecast(spark, second, out)
    return stored_forecast.read(spark, f"{out}/predictions")


def ticker_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of a linear model per ticker beside the shared one; the models and all predictions are written as tables."""
    out = fresh_dir(spark, "ticker-models")
    rows = stored_supervised(spark, data_dir, out)
    pooled = models.fit_models(rows, (models.LINEAR,))
    own = spark.read.parquet(tables.write_parquet(per_ticker.fit_per_ticker(rows), f"{out}/models"))
    scored = per_ticker.predict_per_ticker(pooled.score(rows), own)
    scored = scored.select("name", "date", "target", "is_test", "own_pred", models.prediction_column(models.LINEAR))
    predictions = spark.read.parquet(tables.write_parquet(scored, f"{out}/predictions"))
    return per_ticker.compare_per_ticker(predictions, "own_pred", models.prediction_column(models.LINEAR))
