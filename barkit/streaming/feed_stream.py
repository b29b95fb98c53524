"""Streaming jobs over arriving bar feed files.

The feed arrives as Parquet files in a landing folder.  Each micro-batch
(``foreachBatch``) is merged into the stored current bars table with the
idempotent upsert, so a batch that is replayed after a failure, or a copy
of a message in a later batch, changes nothing.  Progress lives in the
checkpoint folder: a stopped job started again with the same checkpoint
resumes with the first file it had not committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barkit.operators import incremental
from barkit.schemas import FEED
from barkit.sources import current_table
from barkit.sources.feed import typed_feed

# The feed's stored layout: received_at is a UTC wall-clock timestamp without zone.
STORED_FEED = T.StructType(
    [f if f.name != "received_at" else T.StructField("received_at", T.TimestampNTZType()) for f in FEED.fields]
)

#: Landing files that one micro-batch takes at most; the rest waits for the next one.
FILES_PER_BATCH = 1000


def feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH, schema=STORED_FEED) -> DataFrame:
    """The landing folder as a stream of feed messages, oldest files first."""
    raw = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    return typed_feed(raw)


def start_batches(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def merge_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the current bars table at ``table_path`` up to date with arriving feed files."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        current_table.upsert(spark, table_path, batch)

    return start_batches(feed_stream(spark, landing_dir, files_per_batch), upsert_batch, checkpoint_dir, available_now)


def indicator_stream(
    spark: SparkSession,
    landing_dir: str,
    bars_path: str,
    indicators_path: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep current bars and their indicator table up to date with arriving feed files.

    Each batch is upserted into the bars table; then the rows whose frames
    reach a bar of the batch are recomputed and replaced in the indicator
    table.  Both steps are idempotent, so replaying a batch is harmless.
    """

    def refresh_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        current_table.upsert(spark, bars_path, batch)
        changed = batch.select("name", "date").where(F.col("name").isNotNull()).distinct()
        incremental.refresh_indicators(spark, bars_path, indicators_path, changed, complete_only=False)
        batch.unpersist()

    return start_batches(feed_stream(spark, landing_dir, files_per_batch), refresh_batch, checkpoint_dir, available_now)
