"""Locating the stored input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.sources.feed import read_feed

#: Where the jobs that work in two loads split the feed, in UTC.
FIRST_LOAD_ENDS = "2020-07-01 00:00:00"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "bar_feed"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def loads(messages: DataFrame, cutoff: str = FIRST_LOAD_ENDS) -> tuple[DataFrame, DataFrame]:
    """The messages received before ``cutoff`` (UTC), and the others."""
    instant = F.to_timestamp(F.lit(cutoff + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    return messages.where(F.col("received_at") < instant), messages.where(F.col("received_at") >= instant)
