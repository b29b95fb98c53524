"""Shards cut from global prefix sums against a plain walk over the documents."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from barkit.llm import sharding

SCHEMA = "doc_id long, text string, shard string, slot int, size string, _range int, in_shard string"


def documents(n: int) -> list[tuple]:
    rng = random.Random(n)
    texts = [None, "", "é" * 500, *("ab c" * rng.randrange(60) for _ in range(n - 3))]
    return [(i * 7 - 50, t, "s", 3, "big", 1, "q") for i, t in enumerate(texts)]


@pytest.mark.parametrize("shards", [1, 8, 50])
def test_shards_are_contiguous_and_even(spark, tmp_path, shards):
    rows = documents(400)
    got = {r.doc_id: r for r in sharding.shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(7), shards).collect()}
    sizes = {i: len((t or "").encode()) + 1 for i, t, *_ in rows}
    total, before, filled = sum(sizes.values()), 0, {}
    for i, text, *_ in sorted(rows):
        shard = int((before + sizes[i] / 2) * shards / total)
        assert (got[i].size, got[i].text_crc32) == (sizes[i], zlib.crc32((text or "").encode()))
        assert (got[i].shard, got[i].slot) == (shard, filled.get(shard, 0))
        filled[shard] = filled.get(shard, 0) + 1
        before += sizes[i]


def test_registered_columns(spark, tmp_path):
    spark.createDataFrame(documents(90), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = sharding.document_shards(spark, str(tmp_path))
    assert got.dtypes == [
        ("doc_id", "bigint"), ("size", "bigint"), ("text_crc32", "bigint"), ("law", "string"), ("shard", "int"),
        ("slot", "bigint"), ("grown_shard", "int"),
    ]
    assert {(r.law, r.grown_shard) for r in got.collect()} == {("bytes", None)}


def test_repeated_ids_and_empty_tables(spark):
    rows = [(None if i % 3 else 5, "same", "", 0, "", 0, "") for i in range(300)]
    got = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), 4).groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"))
    assert sorted(tuple(r) for r in got.collect()) == [(i, 75, 74) for i in range(4)]
    assert sharding.shard_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_written_shards_hold_their_documents_in_order(spark, tmp_path):
    docs = spark.createDataFrame(documents(200), SCHEMA)
    placed = sharding.shard_documents(docs, 3)
    sharding.write_shards(docs, placed, f"{tmp_path}/out")
    back = spark.read.parquet(f"{tmp_path}/out")
    assert sorted(map(str, back.select("doc_id", "text", "shard", "slot").collect())) == sorted(map(str, docs.select("doc_id", "text", "shard", "slot").collect()))
    for shard in range(3):
        files = back.where(F.col("in_shard") == shard).select("doc_id", F.input_file_name().alias("file")).collect()
        expected = [r.doc_id for r in placed.where(F.col("shard") == shard).orderBy("slot").collect()]
        assert [r.doc_id for r in sorted(files, key=lambda r: r.file)] == expected
