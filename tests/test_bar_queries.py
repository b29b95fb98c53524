"""Bar and indicator queries against their reference SQL, on two stored data sets."""

from __future__ import annotations

import pytest

from barkit.plans import bars as q
from conftest import duck_views

CASES = [
    ("current_bars", q.current_bars, q.CURRENT_BARS_SQL, ["name", "date"]),
    ("distinct_messages", q.distinct_messages, q.DISTINCT_MESSAGES_SQL, ["feed_id"]),
    ("sma", q.sma, q.SMA_SQL, ["name", "date"]),
    ("price_change", q.price_change, q.PRICE_CHANGE_SQL, ["name", "date"]),
    ("gain_loss", q.gain_loss, q.GAIN_LOSS_SQL, ["name", "date"]),
    ("rsi", q.rsi, q.RSI_SQL, ["name", "date"]),
    ("indicators", q.with_indicators, q.INDICATORS_SQL, ["name", "date"]),
    ("above_sma", q.above_sma, q.ABOVE_SMA_SQL, ["name", "date"]),
    ("rsi_zones", q.rsi_zones, q.RSI_ZONES_SQL, ["name", "date"]),
    ("drop_incomplete", q.drop_incomplete, q.ENRICHED_SQL, ["name", "date"]),
    ("next_close", q.next_close, q.NEXT_CLOSE_SQL, ["name", "date"]),
    ("supervised", q.supervised, q.SUPERVISED_SQL, ["name", "date"]),
    ("above_sma_summary", q.above_sma_summary, q.ABOVE_SMA_SUMMARY_SQL, ["name"]),
    ("rsi_zone_counts", q.rsi_zone_counts, q.RSI_ZONE_COUNTS_SQL, ["name"]),
    ("latest_indicators", q.latest_indicators, q.LATEST_INDICATORS_SQL, ["name"]),
    ("above_sma_rsi_extremes", q.above_sma_rsi_extremes, q.ABOVE_SMA_RSI_EXTREMES_SQL, ["name", "date"]),
    ("ticker_coverage", q.ticker_coverage, q.TICKER_COVERAGE_SQL, ["name"]),
    ("date_range_label", q.date_range_label, q.DATE_RANGE_LABEL_SQL, ["name"]),
    ("ticker_summary", q.ticker_summary, q.TICKER_SUMMARY_SQL, ["name"]),
    ("sorted_bars", q.sorted_bars, q.SORTED_BARS_SQL, ["name", "date"]),
    ("distinct_tickers", q.distinct_tickers, q.DISTINCT_TICKERS_SQL, ["name"]),
    ("default_ticker", q.default_ticker, q.DEFAULT_TICKER_SQL, ["name"]),
    ("table_summary", q.table_summary, q.TABLE_SUMMARY_SQL, ["column_name"]),
    ("feed_quality", q.feed_quality, q.FEED_QUALITY_SQL, ["exchange", "date"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, fn, sql, keys):
    from conftest import data_root
    from compare import assert_same_rows

    data_dir = f"{data_root()}/{folder}"
    n = assert_same_rows(fn(spark, data_dir), duck_views(data_dir), sql, keys, rel=0, abs_=0)
    assert n > 0
