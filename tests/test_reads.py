"""Stored tables that lack columns or rows."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from barkit.schemas import QUARANTINE
from barkit.sources.tables import read_optional


def test_csv_without_declared_columns_is_an_error(spark, tmp_path):
    spark.range(2).write.option("header", True).csv(f"{tmp_path}/narrow")
    with pytest.raises(AnalysisException):
        read_optional(spark, f"{tmp_path}/narrow", QUARANTINE, "csv").collect()
