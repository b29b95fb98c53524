"""Hand-built inputs for the indicator, feature, I/O and storage rules."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from barkit.operators import analytics, features, indicators
from barkit.schemas import BARS, ENRICHED
from barkit.sources import tables
from barkit.workspace import fresh_dir

DAY0 = dt.date(2020, 1, 6)


def _series(spark, name, closes):
    rows = []
    for i, c in enumerate(closes):
        c = None if c is None else float(c)
        rows.append((DAY0 + dt.timedelta(days=i), c, c, c, c, 1000, name))
    return spark.createDataFrame(rows, BARS)


def _indicators_by_row(df):
    out = indicators.with_indicators(df).orderBy("name", "date").collect()
    return {(r["name"], i_): r for i_, r in enumerate(out)}


FIXTURES = {
    "hand": [10, 11, 10.5, 10.5, 12],
    "ramp": [float(i) for i in range(1, 26)],
    "edge": [10, 12] + [11] * 15,
    "flat": [10.1] * 30,
    "gap": [10, None, 12, 11],
    "down": [5, 4, 3],
}

# (fixture, 1-based row, sma, rsi)
EXPECTED = [
    ("hand", 1, 10, 0),
    ("hand", 2, 10.5, 99.99999998),
    ("hand", 3, 10.5, 66.66666665),
    ("hand", 4, 10.5, 66.66666665),
    ("hand", 5, 10.8, 83.33333332),
    ("ramp", 20, 10.5, 99.99999999),
    ("ramp", 21, 11.5, 99.99999999),
    ("edge", 15, 11, 66.66666664),
    ("edge", 16, 11, 0),
    ("flat", 30, 10.1, 0),
    ("gap", 2, 10, 0),
    ("gap", 3, 11, 0),
    ("down", 3, 4, 0),
]


@pytest.fixture(scope="module")
def all_series(spark):
    frames = [_series(spark, name, closes) for name, closes in FIXTURES.items()]
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    rows = df.collect()
    random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, BARS).repartition(5)


def test_indicator_fixtures_together_and_shuffled(spark, all_series):
    got = {}
    for r in indicators.with_indicators(all_series).collect():
        got[(r["name"], (r["date"] - DAY0).days + 1)] = r
    for name, row, sma, rsi in EXPECTED:
        r = got[(name, row)]
        assert math.isclose(r["sma"], sma, abs_tol=1e-7), (name, row, r["sma"])
        assert math.isclose(r["rsi"], rsi, abs_tol=1e-7), (name, row, r["rsi"])


def test_flat_series_selects_nothing_and_constant_mean_is_exact(spark):
    flat = indicators.with_indicators(_series(spark, "F", [10.1] * 30))
    assert indicators.above_sma(flat).count() == 0
    assert all(r["sma"] == 10.1 for r in flat.collect())


def test_gap_with_nan_equals_gap_with_null(spark):
    nan_rows = _series(spark, "G", [10, float("nan"), 12, 11])
    null_rows = _series(spark, "G", [10, None, 12, 11])
    a = [(r["sma"], r["rsi"]) for r in indicators.with_indicators(nan_rows).orderBy("date").collect()]
    b = [(r["sma"], r["rsi"]) for r in indicators.with_indicators(null_rows).orderBy("date").collect()]
    assert a == b


def test_properties_period_one_bounds_and_prefix_stability(spark, all_series):
    one = indicators.sma(all_series, period=1).where(F.col("close").isNotNull())
    assert one.where(F.col("sma") != F.col("close")).count() == 0
    rows = indicators.with_indicators(all_series).collect()
    assert all(0 <= r["rsi"] <= 100 for r in rows)
    prefix = all_series.where(F.col("date") < F.lit(DAY0 + dt.timedelta(days=10)))
    early = {(r["name"], r["date"]): (r["sma"], r["rsi"]) for r in indicators.with_indicators(prefix).collect()}
    full = {(r["name"], r["date"]): (r["sma"], r["rsi"]) for r in rows}
    assert all(full[k] == v for k, v in early.items())


def test_work_per_row_does_not_depend_on_the_period(spark, all_series):
    plan = indicators.with_indicators(all_series)._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding$(), -20" in plan
    assert "-19, currentrow$()" not in plan and "-13, currentrow$()" not in plan


def test_null_rsi_zone_and_thresholds(spark):
    df = spark.createDataFrame([(29.9,), (30.0,), (70.0,), (70.1,), (None,)], "rsi double")
    zones = [r["zone"] for r in indicators.with_rsi_zone(df).collect()]
    assert zones == ["oversold", "neutral", "neutral", "overbought", None]


def test_dropped_row_still_feeds_neighbours_and_target_skips_it(spark):
    rows = [(DAY0 + dt.timedelta(days=i), c, c, c, c, 1000, "D") for i, c in enumerate([10.0, 11.0, 12.0, 13.0])]
    rows[1] = (rows[1][0], None, 11.0, 11.0, 11.0, 1000, "D")
    sup = features.supervised(indicators.with_indicators(spark.createDataFrame(rows, BARS))).orderBy("date").collect()
    assert [(r["date"], r["target"]) for r in sup] == [(DAY0, 12.0), (DAY0 + dt.timedelta(days=2), 13.0)]
    assert sup[1]["sma"] == 11.0


def test_single_bar_has_no_supervised_row(spark):
    enriched = indicators.with_indicators(_series(spark, "ONE", [5.0]))
    assert enriched.count() == 1
    assert features.supervised(enriched).count() == 0


def test_missing_result_is_an_empty_table(spark):
    path = fresh_dir(spark, "never-written")
    df = tables.read_optional(spark, path, ENRICHED)
    assert df.count() == 0 and df.schema == ENRICHED


def _runs(spark, rows):
    return spark.createDataFrame(
        rows,
        "measurement_id bigint, run_id bigint, host string, started_at timestamp, scale string, format string, "
        "compression string, rows bigint, size_mb double, write_sec double, read_sec double",
    )


# A recorded storage profile: one benchmark run's twelve measurements.
PROFILE = [
    ("1x", "csv", "none", 28.21, 1.361, 0.332), ("1x", "parquet", "snappy", 10.15, 0.194, 0.831),
    ("1x", "parquet", "gzip", 8.06, 0.636, 0.028), ("1x", "parquet", "zstd", 8.09, 0.097, 0.02),
    ("10x", "csv", "none", 282.1, 14.716, 2.523), ("10x", "parquet", "snappy", 95.37, 0.779, 0.313),
    ("10x", "parquet", "gzip", 76.0, 6.141, 0.23), ("10x", "parquet", "zstd", 75.46, 0.913, 0.19),
    ("100x", "csv", "none", 2821.02, 152.557, 48.468), ("100x", "parquet", "snappy", 951.91, 8.863, 8.675),
    ("100x", "parquet", "gzip", 758.32, 87.53, 13.038), ("100x", "parquet", "zstd", 751.95, 25.781, 32.168),
]


def test_positions_are_dense_and_ordered(spark):
    names = ["b", "A", "a", "B", "ABC ", "ABC", "NA", "b"] * 3
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(4)
    got = analytics.dense_positions(df).orderBy("position").collect()
    assert [r["name"] for r in got] == sorted(set(names))
    assert [r["position"] for r in got] == list(range(1, len(set(names)) + 1))
    assert {r["n_tickers"] for r in got} == {len(set(names))}
