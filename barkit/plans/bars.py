"""Queries over the current bars table and its indicators.

Each query takes a session and the folder that holds the stored tables, and
returns a lazy DataFrame.  The SQL constants beside them state the same
results in plain SQL over the stored tables; the tests run them in DuckDB
and compare.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barkit.operators import analytics, features, indicators, smoothing
from barkit.plans.tables import feed
from barkit.schemas import BAR_COLUMNS, BARS, CURRENT_BAR_COLUMNS, ENRICHED_COLUMNS
from barkit.sources import feed as feed_source
from barkit.sources import tables
from barkit.workspace import fresh_dir

# ---------------------------------------------------------------- reference SQL

CURRENT_BARS_CTE = """
current_bars AS (
  SELECT date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, name, exchange, feed_id, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY name, date
                                     ORDER BY received_at DESC, feed_id DESC) AS rn
        FROM bar_feed WHERE name IS NOT NULL) AS m
  WHERE rn = 1)"""

INDICATORS_CTE = CURRENT_BARS_CTE + """,
price_steps AS (
  SELECT *, cu - lag(cu) OVER (PARTITION BY name ORDER BY date) AS du
  FROM (SELECT date, open, high, low, close, volume, name,
               CAST(floor(close * 10000.0::DOUBLE + 0.5) AS BIGINT) AS cu
        FROM current_bars) AS u),
indicators AS (
  SELECT date, open, high, low, close, volume, name,
         CASE WHEN count(close) OVER w20 > 0
              THEN CAST(sum(cu) OVER w20 AS BIGINT) / count(close) OVER w20 / 10000.0::DOUBLE END AS sma,
         100.0::DOUBLE - 100.0::DOUBLE / (1.0::DOUBLE
           + (CAST(sum(CASE WHEN du > 0 THEN du ELSE 0 END) OVER w14 AS BIGINT) / count(*) OVER w14 / 10000.0::DOUBLE)
           / ((CAST(sum(CASE WHEN du < 0 THEN -du ELSE 0 END) OVER w14 AS BIGINT) / count(*) OVER w14 / 10000.0::DOUBLE)
              + 1e-10)) AS rsi
  FROM price_steps
  WINDOW w20 AS (PARTITION BY name ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY name ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))"""

ZONES_CTE = INDICATORS_CTE + """,
zones AS (
  SELECT *, CASE WHEN rsi > 70 THEN 'overbought' WHEN rsi < 30 THEN 'oversold'
                 WHEN rsi IS NOT NULL THEN 'neutral' END AS zone
  FROM indicators)"""

ENRICHED_CTE = INDICATORS_CTE + """,
enriched AS (
  SELECT * FROM indicators
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL AND sma IS NOT NULL AND rsi IS NOT NULL)"""

SUPERVISED_CTE = ENRICHED_CTE + """,
next_close AS (
  SELECT *, lead(close) OVER (PARTITION BY name ORDER BY date) AS target FROM enriched),
supervised AS (SELECT * FROM next_close WHERE target IS NOT NULL)"""

CURRENT_BARS_SQL = "WITH " + CURRENT_BARS_CTE + "\nSELECT * FROM current_bars"

DISTINCT_MESSAGES_SQL = "SELECT DISTINCT * FROM bar_feed"

SMA_SQL = "WITH " + INDICATORS_CTE + "\nSELECT name, date, close, sma FROM indicators"

PRICE_CHANGE_SQL = "WITH " + CURRENT_BARS_CTE + """
SELECT name, date, close, close - lag(close) OVER (PARTITION BY name ORDER BY date) AS change
FROM current_bars"""

GAIN_LOSS_SQL = "WITH " + CURRENT_BARS_CTE + """,
c AS (SELECT name, date, close - lag(close) OVER (PARTITION BY name ORDER BY date) AS change
      FROM current_bars)
SELECT name, date, change,
       CASE WHEN change > 0 THEN change ELSE 0.0::DOUBLE END AS gain,
       CASE WHEN change < 0 THEN -change ELSE 0.0::DOUBLE END AS loss
FROM c"""

RSI_SQL = "WITH " + INDICATORS_CTE + "\nSELECT name, date, close, rsi FROM indicators"

INDICATORS_SQL = "WITH " + INDICATORS_CTE + "\nSELECT * FROM indicators"

ABOVE_SMA_SQL = "WITH " + INDICATORS_CTE + "\nSELECT * FROM indicators WHERE close > sma"

RSI_ZONES_SQL = "WITH " + ZONES_CTE + "\nSELECT name, date, close, rsi, zone FROM zones"

ENRICHED_SQL = "WITH " + ENRICHED_CTE + "\nSELECT * FROM enriched"

NEXT_CLOSE_SQL = "WITH " + SUPERVISED_CTE + "\nSELECT name, date, close, target FROM next_close"

SUPERVISED_SQL = "WITH " + SUPERVISED_CTE + "\nSELECT * FROM supervised"

ABOVE_SMA_SUMMARY_SQL = "WITH " + INDICATORS_CTE + """
SELECT name, count(*) AS n_rows, count(*) FILTER (WHERE close > sma) AS n_above,
       count(*) FILTER (WHERE close > sma) / count(*) AS share
FROM indicators GROUP BY name"""

RSI_ZONE_COUNTS_SQL = "WITH " + ZONES_CTE + """
SELECT name, count(*) FILTER (WHERE zone = 'overbought') AS n_overbought,
       count(*) FILTER (WHERE zone = 'oversold') AS n_oversold,
       count(*) FILTER (WHERE zone = 'neutral') AS n_neutral, count(*) AS n_rows
FROM zones GROUP BY name"""

LATEST_INDICATORS_SQL = "WITH " + ZONES_CTE + """
SELECT name, date, close, sma, rsi, zone FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY date DESC) AS rn FROM zones) AS z
WHERE rn = 1"""

ABOVE_SMA_RSI_EXTREMES_SQL = "WITH " + ZONES_CTE + """
SELECT name, date, close, sma, rsi FROM zones WHERE close > sma AND zone = 'overbought'"""

TICKER_COVERAGE_SQL = "WITH " + CURRENT_BARS_CTE + """
SELECT name, count(*) AS n_rows, min(date) AS date_min, max(date) AS date_max,
       count(*) FILTER (WHERE close IS NULL) AS n_null_close
FROM current_bars GROUP BY name"""

DATE_RANGE_LABEL_SQL = "WITH " + CURRENT_BARS_CTE + """
SELECT name, strftime(min(date), '%Y-%m-%d') || ' to ' || strftime(max(date), '%Y-%m-%d') AS date_range
FROM current_bars GROUP BY name"""

TICKER_SUMMARY_SQL = "WITH " + CURRENT_BARS_CTE + """
SELECT name,
       CASE WHEN count(close) > 0 THEN CAST(sum(CAST(floor(close * 10000.0::DOUBLE + 0.5) AS BIGINT)) AS BIGINT)
                                       / count(close) / 10000.0::DOUBLE END AS mean_close,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume
FROM current_bars GROUP BY name"""

SORTED_BARS_SQL = "WITH " + CURRENT_BARS_CTE + """
SELECT date, open, high, low, close, volume, name FROM current_bars ORDER BY name, date"""

TICKER_ROWS_SQL = SORTED_BARS_SQL

DISTINCT_TICKERS_SQL = "WITH " + SUPERVISED_CTE + """
SELECT name, CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS position,
       count(*) OVER () AS n_tickers
FROM (SELECT DISTINCT name FROM supervised) AS t"""

DEFAULT_TICKER_SQL = "WITH " + SUPERVISED_CTE + """
SELECT min(name) AS name FROM supervised HAVING count(*) > 0"""

TABLE_SUMMARY_SQL = "WITH " + CURRENT_BARS_CTE + """
SELECT position, column_name, data_type, rows,
       CASE position WHEN 1 THEN n1 WHEN 2 THEN n2 WHEN 3 THEN n3 WHEN 4 THEN n4 WHEN 5 THEN n5
                     WHEN 6 THEN n6 WHEN 7 THEN n7 WHEN 8 THEN n8 WHEN 9 THEN n9 ELSE n10 END AS nulls
FROM (VALUES (1, 'date', 'date'), (2, 'open', 'double'), (3, 'high', 'double'),
                      (4, 'low', 'double'), (5, 'close', 'double'), (6, 'volume', 'bigint'),
                      (7, 'name', 'string'), (8, 'exchange', 'string'), (9, 'feed_id', 'bigint'),
                      (10, 'received_at', 'timestamp')) AS c(position, column_name, data_type)
JOIN (SELECT count(*) AS rows,
             count(*) FILTER (WHERE date IS NULL) AS n1, count(*) FILTER (WHERE open IS NULL) AS n2,
             count(*) FILTER (WHERE high IS NULL) AS n3, count(*) FILTER (WHERE low IS NULL) AS n4,
             count(*) FILTER (WHERE close IS NULL) AS n5, count(*) FILTER (WHERE volume IS NULL) AS n6,
             count(*) FILTER (WHERE name IS NULL) AS n7, count(*) FILTER (WHERE exchange IS NULL) AS n8,
             count(*) FILTER (WHERE feed_id IS NULL) AS n9,
             count(*) FILTER (WHERE received_at IS NULL) AS n10 FROM current_bars) AS s ON TRUE"""

FEED_QUALITY_SQL = """
WITH deliveries AS (
  SELECT feed_id, date, open, high, low, close, volume, name, exchange, received_at, count(*) AS n
  FROM bar_feed GROUP BY ALL),
per_bar AS (
  SELECT exchange, date, name, sum(n) AS messages, count(*) AS versions,
         count(*) FILTER (WHERE CAST(received_at AS DATE) > date) AS late
  FROM deliveries GROUP BY exchange, date, name)
SELECT exchange, date, CAST(sum(messages) AS BIGINT) AS n_messages, CAST(sum(versions) AS BIGINT) AS n_distinct,
       CAST(sum(messages) - sum(versions) AS BIGINT) AS n_copies,
       count(*) FILTER (WHERE name IS NOT NULL) AS n_bars,
       CAST(coalesce(sum(versions - 1) FILTER (WHERE name IS NOT NULL), 0) AS BIGINT) AS n_corrections,
       CAST(sum(late) AS BIGINT) AS n_late,
       CAST(coalesce(sum(versions) FILTER (WHERE name IS NULL), 0) AS BIGINT) AS n_unnamed
FROM per_bar GROUP BY exchange, date"""

QUALITY_TOTALS_SQL = """
WITH days AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM (""" + FEED_QUALITY_SQL + """)),
tickers AS (SELECT DISTINCT exchange, date, name, CAST(date_trunc('month', date) AS DATE) AS month FROM bar_feed),
counted AS (
  SELECT exchange, month, date, count(DISTINCT name) AS n_tickers FROM tickers
  GROUP BY GROUPING SETS ((exchange, month, date), (exchange, month), (exchange), ())),
totals AS (
  SELECT CASE WHEN grouping(exchange) = 1 THEN 'all' WHEN grouping(month) = 1 THEN 'venue'
              WHEN grouping(date) = 1 THEN 'month' ELSE 'day' END AS level, exchange, month, date,
         CAST(sum(n_messages) AS BIGINT) AS n_messages, CAST(sum(n_copies) AS BIGINT) AS n_copies,
         CAST(sum(n_bars) AS BIGINT) AS n_bars, CAST(sum(n_corrections) AS BIGINT) AS n_corrections,
         CAST(sum(n_late) AS BIGINT) AS n_late, CAST(sum(n_unnamed) AS BIGINT) AS n_unnamed
  FROM days GROUP BY GROUPING SETS ((exchange, month, date), (exchange, month), (exchange), ()))
SELECT t.*, c.n_tickers FROM totals AS t JOIN counted AS c
ON t.exchange IS NOT DISTINCT FROM c.exchange AND t.month IS NOT DISTINCT FROM c.month AND t.date IS NOT DISTINCT FROM c.date"""

# ---------------------------------------------------------------- queries


def current_bars(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current bars of the stored feed (in memory; see ``ingest.feed_merge`` for the stored table)."""
    return feed_source.current_bars(feed(spark, data_dir), columns)


def distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_source.distinct_messages(feed(spark, data_dir))


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars with the seven bar columns."""
    return current_bars(spark, data_dir, BAR_COLUMNS)


def stored_bars(spark: SparkSession, data_dir: str, schema: T.StructType = BARS) -> DataFrame:
    """Current bars, merged and written once, for jobs that scan them several times."""
    merged = current_bars(spark, data_dir, schema.fieldNames())
    return tables.read_parquet(spark, tables.write_parquet(merged, fresh_dir(spark, "bars")), schema)


def closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars with their close alone."""
    return current_bars(spark, data_dir, ["name", "date", "close"])


def with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.enriched(bars(spark, data_dir))


def sma(spark: SparkSession, data_dir: str, period: int = indicators.SMA_PERIOD) -> DataFrame:
    return indicators.sma(closes(spark, data_dir), period).select("name", "date", "close", "sma")


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.price_change(closes(spark, data_dir)).select("name", "date", "close", "change")


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.gain_loss(closes(spark, data_dir)).select("name", "date", "change", "gain", "loss")


def rsi(spark: SparkSession, data_dir: str, period: int = indicators.RSI_PERIOD) -> DataFrame:
    return indicators.rsi(closes(spark, data_dir), period).select("name", "date", "close", "rsi")


def above_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.above_sma(with_indicators(spark, data_dir))


def close_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """name, date, close, sma and rsi of every current bar."""
    return indicators.with_indicators(closes(spark, data_dir))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """``close_indicators`` with the RSI zone."""
    return indicators.with_rsi_zone(close_indicators(spark, data_dir))


def rsi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones(spark, data_dir).select("name", "date", "close", "rsi", "zone")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.drop_incomplete(with_indicators(spark, data_dir))


def enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete indicator rows: the enriched table."""
    return drop_incomplete(spark, data_dir).select(*ENRICHED_COLUMNS)


def next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_next_close(drop_incomplete(spark, data_dir)).select(
        "name", "date", "close", "target"
    )


def supervised(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.supervised(with_indicators(spark, data_dir))


def above_sma_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.above_sma_summary(close_indicators(spark, data_dir))


def rsi_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.zone_counts(zones(spark, data_dir))


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.latest_rows(
        zones(spark, data_dir), ["name", "date", "close", "sma", "rsi", "zone"]
    )


def above_sma_rsi_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        indicators.above_sma(zones(spark, data_dir))
        .where(F.col("zone") == "overbought")
        .select("name", "date", "close", "sma", "rsi")
    )


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.ticker_coverage(closes(spark, data_dir))


def date_range_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.date_ranges(current_bars(spark, data_dir, ["name", "date"]))


def ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.ticker_summary(current_bars(spark, data_dir, ["name", "date", "close", "volume"]))


def sorted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sort_bars(bars(spark, data_dir))


def ticker_rows(spark: SparkSession, data_dir: str, tickers: Iterable[str] | None = None) -> DataFrame:
    return analytics.in_series_order(analytics.for_tickers(bars(spark, data_dir), tickers))


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that have supervised rows (the names a forecast predicts), numbered in order."""
    return analytics.dense_positions(supervised(spark, data_dir).select("name"))


def default_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest name with supervised rows; no row when there is none."""
    return (
        supervised(spark, data_dir)
        .agg(F.min("name").alias("name"))
        .where(F.col("name").isNotNull())
    )


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.table_summary(current_bars(spark, data_dir).select(*CURRENT_BAR_COLUMNS))


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue and trading day: how much of the feed was copies, corrections, late or unnamed."""
    return analytics.feed_quality(feed(spark, data_dir))


def quality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed quality per day, month, venue and overall, from a stored table of days."""
    daily = tables.write_parquet(analytics.daily_quality(feed(spark, data_dir)), fresh_dir(spark, "daily-quality"))
    return analytics.quality_totals(spark.read.parquet(daily))


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current bar's exponential average and Wilder's RSI."""
    return smoothing.smoothed_indicators(closes(spark, data_dir))
