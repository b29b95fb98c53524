"""What a price series would have earned or lost: streaks of the signal, and falls from a peak.

A ticker's series is bounded by the trading days, so each is one window
partition; the number of tickers grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkit.operators.indicators import series_window


def signal_streaks(indicators: DataFrame) -> DataFrame:
    """Each unbroken run of rows with a close above its moving average, and the return until the row that ends it.

    Rows without a close above 0 neither count nor end a streak.  A streak that
    still runs at the ticker's last row has no exit and no return.
    """
    rows = indicators.where(F.col("close") > 0).select(
        "name", "date", "close",
        F.coalesce(F.col("close") > F.col("sma"), F.lit(False)).alias("_above"),
        F.lead(F.struct("date", "close")).over(series_window()).alias("_next"),
    )
    # All rows of a streak have the same number of rows outside any streak before them.
    outside = F.count_if(~F.col("_above")).over(series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    streaks = rows.withColumn("_streak", outside).where("_above").groupBy("name", "_streak").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.min_by("close", "date").alias("start_close"),
        F.max_by("_next", "date").alias("_exit"),
    )
    return streaks.select(
        "name", "start_date", "end_date", "n_days", "start_close",
        F.col("_exit.date").alias("exit_date"), F.col("_exit.close").alias("exit_close"),
        (F.col("_exit.close") / F.col("start_close") - 1).alias("streak_return"),
    )


def worst_falls(bars: DataFrame) -> DataFrame:
    """Per ticker, the bar that lies furthest below an earlier peak, the earliest of equal ones, with that peak."""
    so_far = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Of equal closes the earliest is the peak.
    peak = F.max(F.struct("close", (-F.unix_date("date")).alias("_day"))).over(so_far)
    falls = bars.where(F.col("close") > 0).select("name", "date", "close", peak.alias("_peak")).select(
        "name", F.struct((F.col("close") / F.col("_peak.close") - 1).alias("fall"), "date", "close", "_peak").alias("_bar")
    )
    return falls.groupBy("name").agg(F.min("_bar").alias("_bar")).select(
        "name",
        F.col("_bar.fall").alias("fall"),
        F.date_from_unix_date(-F.col("_bar._peak._day")).alias("peak_date"),
        F.col("_bar._peak.close").alias("peak_close"),
        F.col("_bar.date").alias("trough_date"),
        F.col("_bar.close").alias("trough_close"),
    )
