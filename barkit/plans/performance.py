"""Queries on how prices moved: streaks of the signal, the deepest falls, and tickers that move alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barkit.operators import indicators, performance, similarity
from barkit.plans import bars as bar_plans

# ---------------------------------------------------------------- reference SQL

SIGNAL_STREAKS_SQL = "WITH " + bar_plans.INDICATORS_CTE + """,
priced AS (
  SELECT name, date, close, close > sma AS above,
         row_number() OVER (PARTITION BY name ORDER BY date)
         - row_number() OVER (PARTITION BY name, close > sma ORDER BY date) AS island,
         lead(date) OVER (PARTITION BY name ORDER BY date) AS next_date,
         lead(close) OVER (PARTITION BY name ORDER BY date) AS next_close
  FROM indicators WHERE close > 0),
streaks AS (
  SELECT name, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days, arg_min(close, date) AS start_close,
         CASE WHEN bool_or(next_date IS NULL) THEN NULL ELSE max(next_date) END AS exit_date,
         last(next_close ORDER BY date) AS exit_close
  FROM priced WHERE above GROUP BY name, island)
SELECT *, exit_close / start_close - 1 AS streak_return FROM streaks"""

WORST_FALLS_SQL = "WITH " + bar_plans.CURRENT_BARS_CTE + """,
priced AS (SELECT name, date, close FROM current_bars WHERE close > 0),
falls AS (
  SELECT p.name, p.date, p.close, q.date AS peak_date, q.close AS peak_close
  FROM priced AS p JOIN priced AS q ON q.name = p.name AND q.date <= p.date
  QUALIFY row_number() OVER (PARTITION BY p.name, p.date ORDER BY q.close DESC, q.date) = 1)
SELECT name, close / peak_close - 1 AS fall, peak_date, peak_close, date AS trough_date, close AS trough_close
FROM falls QUALIFY row_number() OVER (PARTITION BY name ORDER BY close / peak_close - 1, date) = 1"""

SIMILAR_TICKERS_SQL = "WITH " + bar_plans.CURRENT_BARS_CTE + """,
steps AS (SELECT name, date, close, lag(close) OVER (PARTITION BY name ORDER BY date) AS before FROM current_bars),
gains AS (SELECT name, date, close / before - 1 AS gain FROM steps WHERE close > 0 AND before > 0),
pairs AS (
  SELECT a.name, b.name AS similar_name, corr(a.gain, b.gain) AS correlation, count(*) AS n_days
  FROM gains AS a JOIN gains AS b ON b.date = a.date AND b.name <> a.name
  GROUP BY ALL
  HAVING count(*) >= 60 AND min(a.gain) < max(a.gain) AND min(b.gain) < max(b.gain))
SELECT name, row_number() OVER (PARTITION BY name ORDER BY round(correlation, 9) DESC, similar_name) AS rank,
       similar_name, correlation, n_days
FROM pairs QUALIFY rank <= 5"""

# ---------------------------------------------------------------- queries


def signal_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.signal_streaks(indicators.sma(bar_plans.closes(spark, data_dir)))


def worst_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.worst_falls(bar_plans.closes(spark, data_dir))


def similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.similar_tickers(bar_plans.closes(spark, data_dir))
