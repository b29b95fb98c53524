"""What was known of a ticker at a point in time, before later corrections and late bars.

Entries and messages of one ticker are put on one time line, and the latest bar
that has arrived is carried along it.  That costs one sort, where joining each
entry with all earlier messages would multiply them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkit.functions.prices import nan_to_null
from barkit.schemas import PRICE_COLUMNS
from barkit.sources.feed import distinct_messages
from barkit.sources.tables import write_parquet
from barkit.workspace import fresh_dir

#: Entries of one ticker on one time line; a popular ticker gets several, each with all of its messages.
ENTRIES_PER_LINE = 1_000_000
EMPTY_LINES = 1000


def bars_as_known(entries: DataFrame, feed: DataFrame, entries_per_line: int = ENTRIES_PER_LINE) -> DataFrame:
    """Each entry (entry_id, watchlist_id, ticker, added_at) with its ticker's latest bar as of ``added_at``.

    Of the messages that had arrived, the greatest date counts, and for that date the
    latest arrival, then the larger feed_id.  The bar is null where none had arrived.
    """
    payload = ["feed_id", "open", "high", "low", "close", "volume"]
    bar = F.struct("date", "received_at", *payload)
    entries = entries.select("entry_id", "watchlist_id", "ticker", "added_at")
    lines = entries.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(entries_per_line)).cast("int").alias("_lines")
    )
    # Stored, it is broadcast while it is small, and leaves joins whose large partitions Spark can split.
    lines = entries.sparkSession.read.parquet(write_parquet(lines, fresh_dir(entries.sparkSession, "time-lines")))
    messages = distinct_messages(feed).join(lines.withColumnRenamed("ticker", "name"), "name").select(
        F.col("name").alias("ticker"), F.explode(F.sequence(F.lit(0), F.col("_lines") - 1)).alias("_line"),
        F.col("received_at").alias("_at"), F.lit(0).alias("_kind"), bar.alias("_bar"),
    )
    asked = entries.join(lines, "ticker", "left").select(
        "ticker",
        # Without a ticker there is nothing to find, so those entries may lie on any number of lines.
        F.pmod(F.xxhash64("entry_id"), F.coalesce("_lines", F.lit(EMPTY_LINES))).cast("int").alias("_line"),
        F.col("added_at").alias("_at"), F.lit(1).alias("_kind"), F.struct("entry_id", "watchlist_id").alias("_entry"),
    )
    timeline = Window.partitionBy("ticker", "_line").orderBy("_at", "_kind")
    latest = F.max("_bar").over(timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = messages.unionByName(asked, allowMissingColumns=True).withColumn("_latest", latest).where(F.col("_kind") == 1)
    columns = ["feed_id", "date", *PRICE_COLUMNS, "volume", "received_at"]
    return found.select(
        "_entry.entry_id", "_entry.watchlist_id", "ticker", F.col("_at").alias("added_at"),
        *[(nan_to_null(F.col(f"_latest.{c}")) if c in PRICE_COLUMNS else F.col(f"_latest.{c}")).alias(c) for c in columns],
    )
