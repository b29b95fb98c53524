"""Tickers whose daily returns move alike.

Every ticker is compared with every other one, but no table of pairs is made.
The tickers are dealt to blocks, and a task takes the returns of two blocks as
two matrices with a column per day.  A few matrix products, slice by slice, give the
correlations of all their pairs, of which each ticker keeps its best; the best of all
blocks win.  Work grows with the square of the number of tickers, as the question does;
memory per task doesn't grow.  A block is sent to a task for each other block, so there
are only as many blocks as tasks need to be busy, until a block has its full size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkit.functions.text import round_half_up
from barkit.operators.indicators import series_window
from barkit.sources.tables import write_parquet
from barkit.workspace import fresh_dir

#: Tickers in one block at most: the matrices of two blocks over ten years of days take some 120 MB.
BLOCK_TICKERS = 3000
#: Tickers whose matrix products are made at once.  Smaller blocks aren't worth a task.
SLICE_TICKERS = 500
LEAST_DAYS = 60
#: Ranking compares correlations rounded to this many places, so that the order of sums doesn't decide ties.
PLACES = 9
#: How far the quick correlations may be off; what could still be among the best is computed again.
ROUGH = 1e-5
#: Sums of squares below this, of returns scaled to 1 at most, lose too many digits for that.
LEAST_SPREAD = 1e-4


def daily_returns(bars: DataFrame) -> DataFrame:
    """``name``, ``date`` and ``gain``, the change from the previous bar, where both closes are above 0."""
    before = F.lag("close").over(series_window())
    gain = F.when((F.col("close") > 0) & (before > 0), F.col("close") / before - 1)
    return bars.select("name", "date", gain.alias("gain")).where(F.col("gain").isNotNull())


def correlation(x: np.ndarray, y: np.ndarray) -> tuple[float, int]:
    """Pearson correlation over the days that both have, and their number; NaN if either never changes."""
    both = ~np.isnan(x) & ~np.isnan(y)
    x, y = x[both], y[both]
    if len(x) < 2 or np.ptp(x) == 0 or np.ptp(y) == 0:
        return np.nan, len(x)
    x, y = x - x.mean(), y - y.mean()
    return float(np.clip(x @ y / np.sqrt((x @ x) * (y @ y)), -1, 1)), len(x)


def rough_correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlations of all rows of ``a`` with all rows of ``b`` by matrix products, and their common days.

    NaN where so little spread is left on the common days that rounding would decide.
    """

    def scaled(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = ~np.isnan(m)
        m = np.where(known, m, 0)
        m = np.where(known, m - m.sum(axis=1, keepdims=True) / known.sum(axis=1, keepdims=True), 0)
        return m / np.maximum(np.abs(m).max(axis=1, keepdims=True), 1e-300), known.astype(float)

    (x, in_x), (y, in_y) = scaled(a), scaled(b)
    n = in_x @ in_y.T
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    spread_x, spread_y = (x * x @ in_y.T) * n - sum_x**2, (in_x @ (y * y).T) * n - sum_y**2
    clear = np.minimum(spread_x, spread_y) > LEAST_SPREAD
    size = np.sqrt(np.where(clear, spread_x * spread_y, 1))
    return np.where(clear, (n * (x @ y.T) - sum_x * sum_y) / size, np.nan), n


def sliced_correlations(gains: np.ndarray, own: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``rough_correlations`` of some rows of ``gains`` with others, whose helper matrices never exceed a slice."""
    starts = range(0, len(others), SLICE_TICKERS)
    parts = [rough_correlations(gains[own], gains[others[at : at + SLICE_TICKERS]]) for at in starts]
    rough, common = zip(*parts, strict=True)
    return np.hstack(rough), np.hstack(common)


def block_count(tickers: int, cores: int, block_tickers: int = BLOCK_TICKERS) -> int:
    """Blocks whose pairs keep all cores busy, but none below a slice or above ``block_tickers``."""
    busy = math.ceil(math.sqrt(2 * cores))
    return max(-(-tickers // block_tickers), min(busy, -(-tickers // SLICE_TICKERS)), 1)


def _best_matches(k: int, least_days: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def matches(group: pd.DataFrame) -> pd.DataFrame:
        """The k best partners that each ticker of two blocks has in the other block, or within a single block."""
        group = group.sort_values("name").reset_index(drop=True)
        days = np.unique(np.concatenate(group["days"].to_list()))
        gains = np.full((len(group), len(days)), np.nan)
        for row, (own, values) in enumerate(zip(group["days"], group["gains"], strict=True)):
            gains[row, np.searchsorted(days, own)] = values
        low, high = (np.flatnonzero(group["block"] == group[side]) for side in ("low", "high"))
        names, out = group["name"].to_list(), []
        sides = [(low, high)] if group["low"].iloc[0] == group["high"].iloc[0] else [(low, high), (high, low)]
        slices = [(side[at : at + SLICE_TICKERS], others) for side, others in sides for at in range(0, len(side), SLICE_TICKERS)]
        for own, others in slices:
            if not len(others):
                continue
            rough, common = sliced_correlations(gains, own, others)
            possible = (common >= least_days) & (own[:, None] != others)
            sure = np.where(possible & ~np.isnan(rough), rough, -np.inf)
            place = max(len(others) - k, 0)
            least = np.partition(sure, place, axis=1)[:, place] - ROUGH
            for i, row in enumerate(own):
                found = []
                for j in others[possible[i] & ~(rough[i] < least[i])]:
                    value, n = correlation(gains[row], gains[j])
                    if not np.isnan(value):
                        found.append((-round(value, PLACES), names[j], value, n))
                out += [(names[row], other, value, n) for _, other, value, n in sorted(found)[:k]]
        return pd.DataFrame(out, columns=["name", "similar_name", "correlation", "n_days"])

    return matches


def similar_tickers(bars: DataFrame, k: int = 5, least_days: int = LEAST_DAYS, block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """Each ticker's ``k`` others with the most alike daily returns: rank, name, correlation and common days.

    A pair needs ``least_days`` common days and returns that aren't all equal on them.
    Correlations that agree in ``PLACES`` places rank by name.
    """
    spark = bars.sparkSession
    series = daily_returns(bars).groupBy("name").agg(F.sort_array(F.collect_list(F.struct("date", "gain"))).alias("_series"))
    series = series.where(F.size("_series") >= least_days).select(
        "name", F.transform("_series", lambda s: F.unix_date(s["date"])).alias("days"), F.col("_series.gain").alias("gains")
    )
    series = spark.read.parquet(write_parquet(series, fresh_dir(spark, "return-series")))
    blocks = block_count(series.count(), spark.sparkContext.defaultParallelism, block_tickers)
    dealt = series.withColumn("block", F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    paired = dealt.withColumn("other", others).select(
        "name", "days", "gains", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    found = paired.groupBy("low", "high").applyInPandas(
        _best_matches(k, least_days), "name string, similar_name string, correlation double, n_days long"
    )
    order = Window.partitionBy("name").orderBy(round_half_up(F.col("correlation"), PLACES).desc(), "similar_name")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "name", "rank", "similar_name", "correlation", "n_days"
    )
