"""Streaks, falls, similar tickers, what was known, both vendors' bars and models per ticker against plain computations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from barkit.operators import as_known, performance, similarity, smoothing, ticker_models
from barkit.plans import bars, forecast
from barkit.schemas import FEED


def test_smoothed_indicators_follow_their_recurrence(spark, odd_dir):
    series: dict = {}
    for r in bars.closes(spark, odd_dir).collect():
        series.setdefault(r["name"], {})[r["date"]] = r["close"]
    series = {name: series[name] for name in sorted(series)[:12]}
    expected = {}
    for name, closes in series.items():
        last = ema = gain = loss = None
        for day, close in sorted(closes.items()):
            if close is not None:
                ema = close if ema is None else ema + (close - ema) * 2 / 21
                if last is not None:
                    up, down = max(close - last, 0), max(last - close, 0)
                    gain, loss = (up, down) if gain is None else (gain + (up - gain) / 14, loss + (down - loss) / 14)
                last = close
            rsi = None if gain is None else 100 - 100 / (1 + gain / (loss + 1e-10))
            expected[name, day] = (close, ema, rsi)
    rows = [(name, day, close) for name, closes in series.items() for day, close in closes.items()]
    got = smoothing.smoothed_indicators(spark.createDataFrame(rows, "name string, date date, close double")).collect()
    assert len(got) == len(expected) > 1000
    for r in got:
        for value, other in zip((r["close"], r["ema"], r["rsi"]), expected[r["name"], r["date"]], strict=True):
            assert value == (other if other is None else pytest.approx(other, rel=1e-9, abs=1e-6))


def _day(i: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(days=i)


def test_a_streak_ends_with_the_next_priced_row(spark):
    rows = [("A", _day(i), c, 10.0) for i, c in enumerate([11.0, None, 0.0, 12.0, 9.0, 13.0])] + [("B", _day(0), 5.0, 5.0)]
    got = performance.signal_streaks(spark.createDataFrame(rows, "name string, date date, close double, sma double"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("A", _day(0), _day(3), 2, 11.0, _day(4), 9.0, 9.0 / 11 - 1), ("A", _day(5), _day(5), 1, 13.0, None, None, None),
    ]


def test_of_equal_peaks_and_troughs_the_earliest_counts(spark):
    rows = [("A", _day(i), c) for i, c in enumerate([8.0, 10.0, 10.0, 5.0, 5.0, -1.0, 10.0, 5.0])] + [("B", _day(i), 1.0 + i) for i in range(3)]
    got = performance.worst_falls(spark.createDataFrame(rows, "name string, date date, close double"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("A", -0.5, _day(1), 10.0, _day(3), 5.0), ("B", 0.0, _day(0), 1.0, _day(0), 1.0),
    ]


@pytest.mark.parametrize("per_line", [1_000_000, 2])
def test_later_messages_never_change_what_was_known(spark, per_line):
    """Made-up messages: a late bar for an earlier day, a correction, a copy; ten entries on one ticker."""
    at = [dt.datetime(2020, 1, 5, h) for h in range(10)]
    feed = [(i, _day(d), 1.0, 1.0, 1.0, c, 1, "A", "X", at[h]) for i, d, c, h in ((1, 3, 1.0, 1), (2, 2, 2.0, 3), (3, 3, float("nan"), 5), (3, 3, float("nan"), 5))]
    entries = [(h, 7, "A", at[h]) for h in range(10)] + [(10, 7, None, at[9]), (11, 7, "a", at[9])]
    got = as_known.bars_as_known(
        spark.createDataFrame(entries, "entry_id long, watchlist_id long, ticker string, added_at timestamp"),
        spark.createDataFrame(feed, FEED), per_line,
    )
    expected = {h: (1, 1.0) if 1 <= h < 5 else (3, None) if 5 <= h < 10 else (None, None) for h in range(12)}
    assert {r["entry_id"]: (r["feed_id"], r["close"]) for r in got.collect()} == expected


@pytest.mark.parametrize("block", [500, 4])
def test_similar_tickers_in_blocks_equal_all_pairs(spark, block):
    """Made-up series: gaps, scaled copies that tie, a constant one, one huge outlier, one too short."""
    rng = np.random.default_rng(5)
    market = rng.standard_normal(150) * 0.01
    closes = {f"T{i:02}": 50 * np.cumprod(1 + market * (i % 3) + rng.standard_normal(150) * 0.01) for i in range(14)}
    closes |= {"COPY1": closes["T01"] * 2, "COPY2": closes["T01"] * 4, "FLAT": np.full(150, 3.0), "SHORT": closes["T02"][:40]}
    closes["SPIKE"] = np.where(np.arange(150) == 70, 1e7, closes["T04"])
    rows = [(n, _day(i), float(c)) for n, series in closes.items() for i, c in enumerate(series) if (i + len(n)) % 11]
    got = similarity.similar_tickers(spark.createDataFrame(rows, "name string, date date, close double"), block_tickers=block)
    gains: dict = {}
    last: dict = {}
    for name, day, close in rows:
        if name in last:
            gains.setdefault(name, {})[day] = close / last[name] - 1
        last[name] = close
    expected = []
    for a in gains:
        found = []
        for b in gains:
            days = sorted(gains[a].keys() & gains[b].keys())
            x, y = ([gains[n][d] for d in days] for n in (a, b))
            if a != b and len(days) >= 60 and np.ptp(x) and np.ptp(y):
                found.append((-round(np.corrcoef(x, y)[0, 1], 9), b, len(days)))
        expected += [(a, rank, b, -value, n) for rank, (value, b, n) in enumerate(sorted(found)[:5], 1)]
    assert sorted((r["name"], r["rank"], r["similar_name"], round(r["correlation"], 9), r["n_days"]) for r in got.collect()) == sorted(expected)


def test_slices_of_large_ticker_blocks_find_the_same_partners(monkeypatch):
    """Made-up returns of 23 tickers in two blocks."""
    rng = np.random.default_rng(8)
    rows = [(f"T{i:02}", np.arange(i % 5, 90), rng.standard_normal(90 - i % 5), i % 2, 0, 1) for i in range(23)]
    group = pd.DataFrame(rows, columns=["name", "days", "gains", "block", "low", "high"])
    whole = similarity._best_matches(5, 60)(group)
    monkeypatch.setattr(similarity, "SLICE_TICKERS", 4)
    assert len(whole) == 23 * 5
    pd.testing.assert_frame_equal(similarity._best_matches(5, 60)(group), whole)


def test_series_are_sent_to_few_ticker_blocks():
    counts = [similarity.block_count(n, cores=12) for n in (0, 400, 1_200, 12_000, 72_000)]
    assert counts == [1, 1, 3, 5, 24]


def _linear_only(spark, data_dir: str) -> str:
    """The linear predictions in the layout of the predictions table."""
    from barkit.sources.tables import write_parquet
    from barkit.workspace import fresh_dir

    scored = forecast.linear_predictions(spark, data_dir).selectExpr(
        "date", "name", "target AS close", "target", "prediction AS linear_regression_pred", "prediction AS random_forest_pred", "is_test"
    )
    return write_parquet(scored, fresh_dir(spark, "linear-only"))


def test_rows_that_determine_no_model():
    rng = np.random.default_rng(1)
    x, y = rng.standard_normal((30, 7)), rng.standard_normal(30)
    assert ticker_models.least_squares(x, y) is not None
    assert ticker_models.least_squares(x[:7], y[:7]) is None
    assert ticker_models.least_squares(np.column_stack([x[:, :6], np.full(30, 5.0)]), y) is None
    assert ticker_models.least_squares(np.column_stack([x[:, :6], x[:, 0] * 3 + 1]), y) is None
