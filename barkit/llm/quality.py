"""Choosing documents that resemble a target, by importance resampling.

Two generative models of hashed n-grams are compared: one of good, clean text,
fitted on labelled documents, and one of raw text, fitted on all documents.  A
document's weight is the ratio of the two.  With Gumbel noise added to the
logarithms, the k largest are a sample drawn in proportion to the weights.  k is
the sum of the weights, each at most 1: the number of documents that would be
kept if each stayed with a chance of its weight.

The n-grams are words, and pairs of word shapes (letters, digits and signs
without their number; ``=`` for a repeated word), which show text that is not
prose.  Only n-grams that the target clearly avoids and another group of labels
clearly prefers count; all others are taken as equally likely in both models, so
that topics and copied passages don't decide.

At most ``MAX_LABELLED`` labelled documents are used (those with the smallest
hashes of their ids); the raw model, weights, k and the sample cover all
documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.llm.common import stored, table, utf8

FEATURES = 1 << 21
MAX_LABELLED = 200_000
#: Label groups (quality, toxic); the first is the target.
GROUPS = ((1, 0), (0, 0), (1, 1), (0, 1))
#: Standard deviations above expectation in another group, below it in the target, and the least ratio there.
PREFERRED, AVOIDED, RATIO = 4.0, 2.0, 8.0
#: Share of the labelled documents that an n-gram must stand in; rarer ones follow topics and copied passages.
LEAST_SHARE = 0.003
#: Share of the raw model that is mixed into the target's, so that no single n-gram decides alone.
SMOOTHING = 0.01

_SHAPES = bytes(
    ord("A") if chr(i) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else ord("a") if i > 127 or chr(i).islower()
    else ord("0") if chr(i).isdigit() else i
    for i in range(256)
)
_REPEATED = re.compile(rb"(.)\1+", re.DOTALL)


def features(text: str | None) -> np.ndarray:
    """Sorted numbers below FEATURES of the text's distinct n-grams."""
    raw = utf8(text)
    words = raw.lower().split()
    shapes = _REPEATED.sub(rb"\1", raw.translate(_SHAPES)).split()
    shapes = [b"=" if i and words[i] == words[i - 1] else shape for i, shape in enumerate(shapes)]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    shape = np.fromiter(map(xxhash.xxh3_64_intdigest, [b"", *shapes, b""]), np.uint64, len(shapes) + 2)
    pairs = (shape[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ shape[1:]
    pairs = (pairs ^ (pairs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    half = np.uint64(FEATURES // 2)
    return np.unique(np.concatenate([hashes % half, half + (pairs >> np.uint64(20)) % half])).astype(np.int64)


def telling_n_grams(
    texts: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that count, in order, and each one's share of all n-grams of the target.

    ``texts`` has columns _id and _text, ``labels`` has _id, quality and toxic; rows
    with a null label are left out.  At most ``max_labelled`` labels are used, so they
    can be sent to the texts.
    """
    number = F.lit(None).cast("int")
    for i, (quality, toxic) in enumerate(GROUPS):
        number = F.when((F.col("quality") == quality) & (F.col("toxic") == toxic), i).otherwise(number)
    used = labels.select("_id", number.alias("group")).where("group is not null")
    used = used.orderBy(F.xxhash64("_id"), "_id", "group").limit(max_labelled)
    rows = texts.join(F.broadcast(used), "_id")
    names = [f"n{i}" for i in range(len(GROUPS))]

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((FEATURES + 1, len(GROUPS)), np.int32)  # the last row counts documents
        for frame in frames:
            for text, group in zip(frame["_text"], frame["group"], strict=True):
                counts[features(text), group] += 1
                counts[FEATURES, group] += 1
        seen = np.flatnonzero(counts.any(axis=1))
        yield pd.DataFrame(counts[seen], columns=names).assign(feature=seen)

    schema = ", ".join(f"{n} long" for n in names) + ", feature long"
    counts = stored(
        rows.select("_text", "group").mapInPandas(count, schema).groupBy("feature").agg(*[F.sum(n).alias(n) for n in names]),
        "n-gram-counts",
    )
    documents = sum(counts.where(F.col("feature") == FEATURES).select(*names).first() or [0])
    counts = counts.where(F.col("feature") < FEATURES)
    sizes = np.array([n or 0 for n in counts.agg(*[F.sum(n) for n in names]).first()], float)
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    expected = [total * F.lit(float(size / max(sizes.sum(), 1))) for size in sizes]
    above = [(F.col(n) - e) / F.sqrt(e + 1) for n, e in zip(names, expected, strict=True)]
    telling = counts.where(
        (F.greatest(*above[1:]) > PREFERRED) & (above[0] < -AVOIDED) & (F.col(names[0]) * RATIO <= expected[0])
        & (total >= float(LEAST_SHARE * documents))
    )
    found = telling.select("feature", names[0]).orderBy("feature").toPandas()  # at most FEATURES rows, as a rule some hundred
    return found["feature"].to_numpy(np.int64), found[names[0]].to_numpy(float) / max(sizes[0], 1)


def weighed(
    docs: DataFrame, labels: DataFrame, carried: Column, id_col: str = "doc_id", text_col: str = "text",
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """For each row of ``docs``: ``_id``, the struct ``carried`` as ``_doc``, and ``_weight``, the log importance weight."""
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    telling, target = telling_n_grams(texts, labels.select(F.col(id_col).alias("_id"), "quality", "toxic"), max_labelled)
    context = docs.sparkSession.sparkContext
    sent = context.broadcast(telling)

    @F.pandas_udf("struct<found:array<int>,size:long>")
    def n_grams(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            present = features(text)
            out.append((np.flatnonzero(np.isin(sent.value, present, assume_unique=True)), len(present)))
        return pd.DataFrame(out, columns=["found", "size"])

    held = docs.select(F.col(id_col).alias("_id"), carried.alias("_doc"), n_grams(text_col).alias("_n_grams"))
    held = stored(held, "telling-n-grams")
    size = held.agg(F.sum("_n_grams.size")).first()[0] or 1
    seen = held.select(F.explode("_n_grams.found").alias("place")).groupBy("place").count().toPandas()  # as many as telling n-grams
    raw = np.ones(len(telling))  # an n-gram that no document holds is never asked for
    raw[seen["place"].to_numpy(np.int64)] = seen["count"]
    ratios = context.broadcast(np.log((1 - SMOOTHING) * target / (raw / size) + SMOOTHING))

    @F.pandas_udf("double")
    def weigh(found: pd.Series) -> pd.Series:
        return pd.Series([ratios.value[places].sum() for places in found], dtype=float)

    return held.select("_id", "_doc", weigh("_n_grams.found").alias("_weight"))


def sampled(weights: DataFrame, seed: int = 11) -> DataFrame:
    """``weights`` (_id, _weight) with ``kept``: whether Gumbel top-k draws the row.

    The k-th largest key is read from a quantile sketch, so the sample's size is k
    within a hundred-thousandth of all rows.  The noise is a function of the id
    and the seed, so that reruns agree.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_id"), 11) + F.lit(0.5)) / F.lit(2.0**53)
    keyed = weights.withColumn("_key", F.col("_weight") - F.log(-F.log(uniform)))
    n, k = keyed.agg(F.count(F.lit(1)), F.sum(F.least(F.exp("_weight"), F.lit(1.0)))).first()
    if not n:
        return keyed.withColumn("kept", F.lit(True))
    rejected = min(max(1 - k / n, 0.0), 1.0)
    bound = keyed.agg(F.percentile_approx("_key", rejected, 100_000)).first()[0]
    return keyed.withColumn("kept", (F.col("_key") >= bound) | F.lit(rejected == 0.0))


def choose_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """The documents that the resampling draws, with the columns of ``docs``.

    Empty texts carry no evidence: their weight is 1.  Without labels all weights
    are equal.  Of labels that repeat an id, each counts.  An empty table gives an
    empty result.
    """
    return sampled(weighed(docs, labels, F.struct("*"), id_col, text_col, max_labelled)).where("kept").select("_doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the logarithm of its importance weight and whether the sample keeps it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = weighed(docs, table(spark, data_dir, "labels"), F.struct("doc_id"))
    return sampled(scored).select("_doc.doc_id", F.col("_weight").alias("log_weight"), "kept")
