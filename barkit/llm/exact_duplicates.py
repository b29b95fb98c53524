"""Exact duplicates by progressive refinement: length and a hash of the beginning, then a hash of all.

Only texts that share their length and beginning with another text are hashed
whole.  These keys are counted in small rows, and the shared ones are joined
back to the texts: Spark broadcasts them while they are few and shuffles both
sides when they are many, so the step refines at any size.  Two keys that fall
into one bucket only let a row pass to the last step, which compares SHA-256
digests of whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.llm.common import normalised, stored, table, without

#: So many that two different keys practically never fall into one bucket.
BUCKETS = 1 << 62
PREFIX_CHARS = 256


def sharing(rows: DataFrame, key: list, buckets: int = BUCKETS) -> DataFrame:
    """The rows whose key occurs again."""
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets))
    shared = rows.groupBy(bucket.alias("_bucket")).count().where("count > 1").select("_bucket")
    # Stored, its size is known when Spark chooses the join.
    shared = stored(shared, "shared-keys")
    return rows.join(shared, bucket == shared["_bucket"], "left_semi")


def find_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS
) -> DataFrame:
    """One row per row of ``docs``: the id, ``keep_id`` and ``group_size``.

    Texts are equal when they agree after each run of ASCII white space became
    one space; null equals the empty text.  The smallest id of a group stays.
    Rows that share their id are separate members of a group.  An empty table
    gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("_id"), normalised(F.col(text_col)).alias("_text"))
    rows = sharing(rows, [F.length("_text"), F.substring("_text", 1, PREFIX_CHARS)], buckets)
    hashed = stored(rows.select("_id", F.unhex(F.sha2("_text", 256)).alias("_hash")), "text-hashes")
    groups = hashed.groupBy("_hash").agg(
        F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    ).where("group_size > 1")
    # A stored right side leaves both sides of the join as plain exchanges, whose large partitions Spark can split.
    members = hashed.join(stored(groups, "copy-groups"), "_hash").select("_id", "keep_id", "group_size").distinct()
    return (
        docs.select(F.col(id_col).alias("_all"))
        .join(members, F.col("_all") == F.col("_id"), "left")
        .select(
            F.col("_all").alias(id_col),
            F.coalesce("keep_id", "_all").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        )
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts: the one with the smallest id."""
    copies = find_copies(docs, id_col, text_col)
    return without(docs, copies.where(F.col(id_col) != F.col("keep_id")), id_col)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for it, its group's size and its text's digest."""
    docs = table(spark, data_dir, "documents")
    digests = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    return find_copies(docs).join(digests, "doc_id").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
