"""Report values from a stored forecast, hot tickers on watchlists, stored sizes, profiles and row order."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from barkit.plans import bars, forecast
from barkit.schemas import  PREDICTIONS
from barkit.workspace import fresh_dir

DAY = dt.date(2020, 1, 2)


@pytest.fixture(scope="module")
def stored_forecast(spark):
    rows = [
        (DAY + dt.timedelta(days=1), "AB", 1.0, 2.0, 4.0, 1.0, True),
        (DAY, "AB", 1.0, 2.0, 2.5, 1.0, False),
        (DAY, "AA", 5.0, 5.0, 5.0, 5.0, False),
    ]
    path = fresh_dir(spark, "stored-forecast")
    spark.createDataFrame(rows, PREDICTIONS).write.parquet(path)
    return path


@pytest.mark.parametrize("query", [bars.sorted_bars, bars.ticker_rows])
def test_rows_come_in_series_order(spark, sf_small, query):
    keys = [(r["name"].encode(), r["date"]) for r in query(spark, sf_small).collect()]
    assert keys == sorted(keys)


def test_next_day_forecast_has_one_row_per_ticker(spark, sf_small):
    got = {r["name"]: r for r in forecast.next_day_forecast(spark, sf_small, trees=2).collect()}
    last = {r["name"]: r["d"] for r in bars.enriched_rows(spark, sf_small).groupBy("name").agg(F.max("date").alias("d")).collect()}
    assert {n: r["date"] for n, r in got.items()} == last


def test_backtest_trains_only_on_what_was_known(spark, sf_small):
    rows = bars.supervised(spark, sf_small).select("name", "date", "close", "target").toPandas()
    complete = bars.enriched_rows(spark, sf_small).select("name", "date").toPandas().sort_values(["name", "date"])
    complete["next"] = complete.groupby("name")["date"].shift(-1)
    rows = rows.merge(complete, on=["name", "date"])
    got = {r["year"]: r for r in forecast.forecast_backtest(spark, sf_small, trees=2).collect()}
    assert len(got) > 1
    for year, r in got.items():
        test = rows[[d.year == year for d in rows["date"]]]
        assert r["n_test"] == len(test) and r["n_train"] == sum(d.year < year for d in rows["next"])
        assert r["last_close_mae"] == pytest.approx((test["target"] - test["close"]).abs().mean())
