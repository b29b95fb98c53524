"""Pieces that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.workspace import fresh_dir

#: The six white-space characters of ASCII: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: Bits that a bitmap of ids has for each of them, and in all at most (32 MB).
BITS_PER_ID, MOST_BITS = 16, 2**28


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared folder and read it back.

    This cuts the lineage, survives lost executors, and keeps a result that is
    used more than once from being computed more than once.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); null counts 0."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def utf8(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null gives none."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` less the rows whose id is in ``dropped``; rows without an id stay."""
    return docs.join(dropped.select(id_col), id_col, "left_anti").select(*docs.columns)


def among(df: DataFrame, chosen: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``df`` whose id is in ``chosen``, and a few others: a filter ahead of a join, without a shuffle of ``df``.

    The ids of ``chosen`` are marked in a bitmap of bounded size, which each task gets.  Ids that
    share a bit with a marked one pass too (about 1 in 16, more beyond some ten million ids).
    """
    bits = min(max(chosen.count(), 1) * BITS_PER_ID, MOST_BITS)
    bit = F.pmod(F.xxhash64(id_col), F.lit(bits))
    marked = chosen.select(bit.alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_bucket"))
    bitmaps = marked.agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bitmap"))
    at = F.bitmap_bit_position("_bit")
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = df.withColumn("_bit", bit).withColumn("_bucket", F.bitmap_bucket_number("_bit"))
    found = placed.join(F.broadcast(bitmaps), "_bucket").where(F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1)
    return found.select(*df.columns)


def in_pieces(frames: Iterator[pd.DataFrame], rows: int = 2000) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at most ``rows`` rows, so that what is made of one frame stays small."""
    for frame in frames:
        for start in range(0, len(frame), rows):
            yield frame.iloc[start : start + rows]
