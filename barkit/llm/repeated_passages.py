"""Passages that documents share, found by hashing runs of consecutive sentences.

A repeated passage is any run of whole sentences with at least ``RUN_WORDS``
words that also stands earlier.  Two kinds of runs are hashed: the shortest of
that many words that begins at each sentence, and the shortest that ends at
each sentence.  Each sentence of a longer run lies in one of these that is
inside the run, so they find what hashing every run would find.  Which runs a
passage gives depends on its own words alone, wherever it stands.  The first
place of a run, by document id and position, stays; sentences that any later
place covers are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.llm.common import stored, table, utf8

RUN_WORDS = 25
_SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+(?=\s)|\n|[.!?]+|$)\s*")


def sentences(text: str | None) -> list[str]:
    """The text cut after sentence ends and line ends; joined, the pieces are the text."""
    return [s for s in _SENTENCE.findall(text or "") if s]


def runs(text: str | None, words: int = RUN_WORDS) -> list[tuple[int, int, int]]:
    """(hash, first sentence, sentence after the last) of the shortest runs from and up to each sentence.

    Case and white space don't count.  A run that is both is given once.
    """
    parts = [utf8(s).lower().split() for s in sentences(text)]
    at = [i for i, part in enumerate(parts) if part]
    parts = [parts[i] for i in at]
    totals = np.cumsum([0, *map(len, parts)])
    count = len(parts)
    ends = np.searchsorted(totals, totals[:-1] + words).tolist()
    starts = (np.searchsorted(totals, totals[1:] - words, "right") - 1).tolist()
    shortest = {(i, end) for i, end in enumerate(ends) if end <= count}
    shortest.update((start, i + 1) for i, start in enumerate(starts) if start >= 0)
    joined = [b" ".join(p) for p in parts]
    return [
        (xxhash.xxh3_64_intdigest(b" ".join(joined[start:end])) - 2**63, at[start], at[end - 1] + 1)
        for start, end in sorted(shortest)
    ]


def repeated_sentences(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = RUN_WORDS
) -> DataFrame:
    """``_id`` and ``spans`` (first sentence, sentence after the last) of what later places repeat."""
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start : start + 500]
                out = [(key, *run) for key, text in zip(part["_id"], part["_text"], strict=True) for run in runs(text, words)]
                yield pd.DataFrame(out, columns=["_id", "run", "start", "end"])

    found = stored(rows.mapInPandas(hashed, "_id long, run long, start int, end int"), "runs")
    first = found.groupBy("run").agg(
        F.min(F.struct("_id", "start")).alias("first"), F.count(F.lit(1)).alias("n")
    ).where("n > 1")
    later = found.join(stored(first.select("run", "first"), "repeated-runs"), "run").where(
        F.struct("_id", "start") > F.col("first")
    )
    return later.groupBy("_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = RUN_WORDS
) -> DataFrame:
    """``docs`` with repeated sentences cut out of the text, plus ``n_removed`` (characters cut).

    Of equal texts, the one with the smallest id stays whole and the others lose
    all sentences that runs cover.  Null stays null; texts shorter than a run and
    rows without an id stay as they are.  An existing column ``n_removed`` is
    replaced.
    """
    spans = repeated_sentences(docs, id_col, text_col, words)

    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text: str | None, spans) -> str | None:
            if text is None or spans is None:
                return text
            parts = sentences(text)
            keep = np.ones(len(parts), bool)
            for span in spans:
                keep[span["start"] : span["end"]] = False
            return "".join(part for part, kept in zip(parts, keep, strict=True) if kept)

        return pd.Series([one(t, s) for t, s in zip(text, spans, strict=True)], dtype=object)

    others = [c for c in docs.columns if c not in (text_col, "n_removed")]
    joined = docs.join(spans.withColumnsRenamed({"_id": "_span_id", "spans": "_spans"}), F.col(id_col) == F.col("_span_id"), "left")
    cleaned = joined.select(*others, F.col(text_col).alias("_before"), cut(text_col, "_spans").alias(text_col))
    removed = F.length("_before") - F.length(text_col)
    return cleaned.select(*others, text_col, F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier place holds already."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs)
