"""Updates of stored tables: rows that must go, long halts, and stops before a version is published."""

from __future__ import annotations

import datetime as dt

import pytest
from barkit.plans import bars
from barkit.schemas import ENRICHED_COLUMNS


def _message(feed_id, day, volume=10, name="AB"):
    return (feed_id, day, 1.0, 2.0, 0.5, 1.0 + feed_id % 7, volume, name, "X", dt.datetime(2021, 1, 1, 0, 0, feed_id % 60))


def _rows(df):
    return sorted(tuple(r) for r in df.select(*ENRICHED_COLUMNS).collect())


def test_coverage_scans_only_what_it_needs(spark, sf_small):
    plan = bars.ticker_coverage(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<feed_id:bigint,date:date,close:double,name:string,received_at:timestamp_ntz>" in plan
