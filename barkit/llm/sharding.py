"""Contiguous shards of nearly equal size, cut by global prefix sums.

The documents are put in order and dealt to the tasks as ranges.  The totals of
the ranges, one small row each, give every range the bytes and rows that lie
before it; a running sum within the range completes a document's place in the
whole.  The shards are cut where that sum passes equal parts of the total, so
a shard misses its target by less than one document.

Only ids, sizes and checksums move; the texts stay where they are until the
shards are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkit.llm.common import stored, table

SHARDS = 8


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: the id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 1; null counts as the empty text.  The
    documents lie in the order of their ids, null first, and ``slot`` numbers those
    of a shard from 0.  Rows that repeat an id follow each other and may lie in
    two shards.  A document larger than a shard's share leaves other shards
    empty.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        # Tells rows with the same id apart, so that many of them can be dealt to several tasks.
        F.monotonically_increasing_id().alias("_seat"),
    )
    order = ["_id", "text_crc32", "_seat"]
    placed = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id()).drop("_seat"),
        "document-order",
    )
    # One row per range: this window and the broadcast grow with the number of tasks, not of documents.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_range").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    totals = totals.select(
        "_range",
        F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(Window.partitionBy()).alias("_all_bytes"),
    )
    within = Window.partitionBy("_range").orderBy("_place")
    middle = F.col("_bytes_before") + F.sum("size").over(within) - F.col("size") / 2
    summed = placed.join(F.broadcast(totals), "_range").select(
        "_id", "size", "text_crc32",
        F.floor(middle * shards / F.col("_all_bytes")).cast("int").alias("shard"),
        (F.col("_rows_before") + F.row_number().over(within) - 1).alias("_row"),
    )
    summed = stored(summed, "document-shards")
    first = summed.groupBy("shard").agg(F.min("_row").alias("_first"))  # one row per shard
    return summed.join(F.broadcast(first), "shard").select(
        F.col("_id").alias(id_col), "size", "text_crc32", "shard", (F.col("_row") - F.col("_first")).alias("slot")
    )


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` to a folder per shard below ``path``, each shard's files in the order of its slots.

    ``placed`` comes from ``shard_documents``; ids must be unique and not null.  The folders
    are named ``in_shard=0`` and so on, and replace a column of that name.  A large shard
    is written by several tasks, each a range of its slots.
    """
    places = placed.select(F.col(id_col).alias("_id"), F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
    whole = docs.drop("in_shard").select(F.struct("*").alias("_doc"))
    joined = whole.join(places, F.col("_doc")[id_col] == F.col("_id"))
    ordered = joined.repartitionByRange("_shard", "_slot").sortWithinPartitions("_shard", "_slot")
    ordered.select("_doc.*", F.col("_shard").alias("in_shard")).write.partitionBy("in_shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, checksum, shard and place in it; the shards hold nearly equal bytes."""
    placed = shard_documents(table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
