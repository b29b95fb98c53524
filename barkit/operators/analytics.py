"""Per-ticker summaries, slices and orderings of bar tables.

Every summary is one ``groupBy(name)`` with partial aggregation, so each
task combines its own rows before the shuffle and only one row per ticker
and task travels.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkit.functions.prices import PRICE_SCALE, price_units, units_mean
from barkit.functions.text import date_range_label
from barkit.schemas import BAR_COLUMNS
from barkit.workspace import shared_dir


def ticker_summary(bars: DataFrame, price_scale: int = PRICE_SCALE) -> DataFrame:
    """Per ticker: exact mean of the non-null closes and the sum of volumes (0 when none)."""
    return bars.groupBy("name").agg(
        units_mean(
            F.sum(price_units("close", price_scale)), F.count("close"), price_scale
        ).alias("mean_close"),
        F.coalesce(F.sum("volume"), F.lit(0).cast("long")).alias("total_volume"),
    )


def ticker_coverage(bars: DataFrame) -> DataFrame:
    """Per ticker: number of bars, first and last date, bars with a null close."""
    return bars.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
        F.count_if(F.col("close").isNull() | F.isnan("close")).cast("long").alias("n_null_close"),
    )


def date_ranges(bars: DataFrame) -> DataFrame:
    """Per ticker: 'first to last' date label."""
    return bars.groupBy("name").agg(
        date_range_label(F.min("date"), F.max("date")).alias("date_range")
    )


def above_sma_summary(indicators: DataFrame) -> DataFrame:
    """Per ticker: rows, rows with close strictly above sma, and their share."""
    return (
        indicators.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("close") > F.col("sma")).cast("long").alias("n_above"),
        )
        .withColumn("share", F.col("n_above") / F.col("n_rows"))
    )


def zone_counts(zones: DataFrame) -> DataFrame:
    """Per ticker: rows per RSI zone (a null zone counts in none) and all rows."""
    z = F.col("zone")
    return zones.groupBy("name").agg(
        F.count_if(z == "overbought").cast("long").alias("n_overbought"),
        F.count_if(z == "oversold").cast("long").alias("n_oversold"),
        F.count_if(z == "neutral").cast("long").alias("n_neutral"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def latest_rows(df: DataFrame, columns: list[str], key: str = "name", order: str = "date") -> DataFrame:
    """Per key, the row with the greatest ``order`` value (one aggregation, no window)."""
    payload = [c for c in columns if c != key]
    picked = df.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(order)).alias("_last")
    )
    return picked.select(key, *[F.col(f"_last.{c}").alias(c) for c in payload])


def sort_bars(bars: DataFrame) -> DataFrame:
    """Bars ordered by name, then date (binary string order = Unicode code points)."""
    return bars.select(*BAR_COLUMNS).orderBy(F.col("name").asc_nulls_last(), F.col("date").asc())


def for_tickers(df: DataFrame, tickers: Iterable[str] | None = None) -> DataFrame:
    """Rows of the named tickers (exact match); None keeps all tickers."""
    if tickers is None:
        return df
    names = sorted(set(tickers))
    return df.where(F.col("name").isin(names)) if names else df.limit(0)


def in_series_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("name").asc_nulls_last(), F.col("date").asc())


def dense_positions(names: DataFrame, col: str = "name") -> DataFrame:
    """Distinct values of ``col`` with their 1-based position in ascending order and the count.

    The values are range-partitioned and numbered within each partition;
    each partition then adds the number of values in the partitions before
    it.  Only one small row per partition is ever gathered, so no task or
    the driver holds all values at once.
    """
    distinct = names.select(col).where(F.col(col).isNotNull()).distinct()
    ranged = distinct.repartitionByRange(F.col(col)).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(col))
    )
    # The numbered values feed both the offsets and the result; a reliable
    # checkpoint stores them once instead of computing the input twice.
    shared_dir(names.sparkSession)
    local = local.checkpoint()
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded table, so a global window and a broadcast are safe.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0).cast("long"),
        ).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("_total"),
    )
    return local.join(F.broadcast(offsets), "_part").select(
        col,
        (F.col("_offset") + F.col("_local")).cast("int").alias("position"),
        F.col("_total").cast("long").alias("n_tickers"),
    )


def table_summary(df: DataFrame) -> DataFrame:
    """One row per column: position, name, simple type string, table rows and that column's nulls."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f.name).isNull()).cast("long").alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"_n{i}").alias("nulls"),
                )
                for i, f in enumerate(fields)
            ]
        )
    ).alias("c")
    return counts.select(F.col("_rows"), stacked).select(
        "c.position", "c.column_name", "c.data_type", F.col("_rows").alias("rows"), "c.nulls"
    )


def utc_day(ts: F.Column) -> F.Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_add(
        F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    )


def feed_quality(feed: DataFrame) -> DataFrame:
    """Per venue and trading day: messages, exact copies, bars, corrections, late and unnamed messages.

    A message is late when it arrives on a later UTC day than its bar's
    date.  Three aggregations, each combined map-side before its shuffle:
    messages with their delivery counts, then versions per bar, then the
    venue-day totals.
    """
    cols = feed.columns
    deliveries = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_deliveries"))
    per_bar = deliveries.groupBy("exchange", "date", "name").agg(
        F.sum("_deliveries").alias("_messages"),
        F.count(F.lit(1)).alias("_versions"),
        F.count_if(utc_day(F.col("received_at")) > F.col("date")).alias("_late"),
    )
    named = F.col("name").isNotNull()
    totals = per_bar.groupBy("exchange", "date").agg(
        F.sum("_messages").cast("long").alias("n_messages"),
        F.sum("_versions").cast("long").alias("n_distinct"),
        F.count_if(named).cast("long").alias("n_bars"),
        F.sum(F.when(named, F.col("_versions") - 1).otherwise(F.lit(0))).cast("long").alias("n_corrections"),
        F.sum("_late").cast("long").alias("n_late"),
        F.sum(F.when(~named, F.col("_versions")).otherwise(F.lit(0))).cast("long").alias("n_unnamed"),
    )
    return totals.select(
        "exchange", "date", "n_messages", "n_distinct",
        (F.col("n_messages") - F.col("n_distinct")).alias("n_copies"),
        "n_bars", "n_corrections", "n_late", "n_unnamed",
    )


def daily_quality(feed: DataFrame) -> DataFrame:
    """``feed_quality`` with a sketch of the day's tickers per venue, which merges to counts of longer periods."""
    tickers = feed.groupBy("exchange", "date").agg(F.hll_sketch_agg("name").alias("tickers"))
    return feed_quality(feed).join(tickers, ["exchange", "date"])


def quality_totals(daily: DataFrame) -> DataFrame:
    """Feed quality per venue and day, venue and month, venue, and overall, from the days alone.

    Messages belong to one day each and add up; a ticker trades on many days, so
    tickers are counted from merged sketches, within about 2 %.
    """
    days = daily.withColumn("month", F.trunc("date", "month"))
    exchange, month, date = (F.col(c) for c in ("exchange", "month", "date"))
    sets = [[exchange, month, date], [exchange, month], [exchange], []]
    counts = ["n_messages", "n_copies", "n_bars", "n_corrections", "n_late", "n_unnamed"]
    level = F.when(F.grouping("exchange") == 1, "all").when(F.grouping("month") == 1, "venue")
    return days.groupingSets(sets, exchange, month, date).agg(
        level.when(F.grouping("date") == 1, "month").otherwise("day").alias("level"),
        *[F.sum(c).alias(c) for c in counts],
        F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("n_tickers"),
    ).select("level", "exchange", "month", "date", *counts, "n_tickers")
