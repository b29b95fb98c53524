"""Plan shape of the indicator pipeline, model save and load, report formats, optional scans."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.errors import AnalysisException
from barkit.operators import features, indicators
from barkit.plans import bars as bar_plans
from barkit.schemas import BARS, ENRICHED
from barkit.sources import tables
from barkit.workspace import fresh_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicators_and_target_share_one_exchange(spark, sf_mid):
    path = tables.write_parquet(bar_plans.bars(spark, sf_mid), fresh_dir(spark, "plan-bars"))
    stored = tables.read_parquet(spark, path, BARS)
    plan = _plan(features.supervised(indicators.with_indicators(stored)))
    assert len(re.findall(r"Exchange hashpartitioning\(name", plan)) == 1
    assert "Exchange" not in plan.replace("Exchange hashpartitioning(name", "", 1)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Exchange SinglePartition" not in plan


def test_name_filter_reaches_the_scan(spark, sf_mid):
    plan = _plan(bar_plans.ticker_rows(spark, sf_mid, ["AIED"]))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,AIED)]" in plan


def test_optional_scan_raises_on_unreadable_path(spark, tmp_path):
    bad = tmp_path / "not-a-table"
    bad.mkdir()
    (bad / "part-00000.parquet").write_bytes(b"this is not parquet")
    with pytest.raises(Exception) as err:
        tables.read_optional(spark, str(bad), ENRICHED).collect()
    assert not isinstance(err.value, AnalysisException) or "PATH_NOT_FOUND" not in str(err.value)


def test_split_is_disjoint_complete_and_independent_of_partitioning(spark, sf_mid):
    rows = bar_plans.supervised(spark, sf_mid)
    a = {(r["name"], r["date"]): r["is_test"] for r in features.with_split(rows).collect()}
    b = {(r["name"], r["date"]): r["is_test"] for r in features.with_split(rows.repartition(7)).collect()}
    assert a == b and len(a) == rows.count()
    share = sum(a.values()) / len(a)
    assert 0.18 < share < 0.22
