"""Periods in which many tickers of a venue stopped at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def venue_outages(bars: DataFrame, share: float = 0.5, least: int = 2) -> DataFrame:
    """Unbroken runs of trading days on which tickers of a venue had no bar, ``least`` of them and ``share`` of those listed.

    ``bars`` has one row per exchange, name and date.  A ticker is listed from its
    first to its last bar on the venue, and a trading day is a day on which any venue
    has a bar.  ``most_stopped`` is the largest number of tickers without a bar on one
    day, ``missing_bars`` the sum over all days of the run.

    Only the first and the day after the last of each listing and gap are looked at,
    in the order of days: between them the counts stay the same.  They are summed per
    venue and day before the shuffle, so a venue has at most as many rows as the
    calendar has days, however many tickers it lists.
    """
    numbered = F.row_number().over(Window.orderBy("date"))
    days = F.broadcast(bars.select("date").distinct().withColumn("day", numbered))  # bounded by the calendar
    series = Window.partitionBy("exchange", "name").orderBy("day")
    steps = bars.join(days, "date").select(
        "exchange", "day", F.lag("day").over(series).alias("before"), F.lead("day").over(series).alias("after")
    )

    def change(when: F.Column, day: F.Column, listed: int, stopped: int) -> F.Column:
        return F.when(when, F.struct(day.alias("day"), F.lit(listed).alias("listed"), F.lit(stopped).alias("stopped")))

    day, before, after = F.col("day"), F.col("before"), F.col("after")
    changes = F.array_compact(F.array(
        change(before.isNull(), day, 1, 0),
        change(after.isNull(), day + 1, -1, 0),
        change(after > day + 1, day + 1, 0, 1),
        change(after > day + 1, after, 0, -1),
    ))
    sums = steps.select("exchange", F.explode(changes).alias("change")).groupBy("exchange", "change.day").agg(
        F.sum("change.listed").alias("listed"), F.sum("change.stopped").alias("stopped")
    )
    venue = Window.partitionBy("exchange").orderBy("day")
    periods = sums.select(
        "exchange", "day", F.lead("day").over(venue).alias("end"),
        F.sum("listed").over(venue).alias("listed"), F.sum("stopped").over(venue).alias("stopped"),
    ).withColumn("out", (F.col("stopped") >= least) & (F.col("stopped") >= F.col("listed") * share))
    runs = periods.withColumn("run", F.count_if(~F.col("out")).over(venue)).where("out").groupBy("exchange", "run").agg(
        F.min("day").alias("first"),
        (F.max("end") - 1).alias("last"),
        F.max("stopped").alias("most_stopped"),
        F.sum(F.col("stopped") * (F.col("end") - F.col("day"))).alias("missing_bars"),
    )
    return (
        runs.join(days.select(F.col("day").alias("first"), F.col("date").alias("first_date")), "first")
        .join(days.select(F.col("day").alias("last"), F.col("date").alias("last_date")), "last")
        .select("exchange", "first_date", "last_date", (F.col("last") - F.col("first") + 1).cast("long").alias("n_days"),
                "most_stopped", "missing_bars")
    )
