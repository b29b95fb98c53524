"""Ranking documents for many queries at once, sharing what the queries have in common.

Queries share terms, and often whole sets of them.  Instead of scoring each
query on its own:

1. Terms that stand in exactly the same queries form one set, and sets that
   often stand side by side are joined to larger ones, again and again.  This
   gives a graph in which each set is the sum of two smaller ones, and a query is
   the sum of a few sets.
2. Each document gets one partial score per set, computed once, and the queries
   add up the partial scores of their sets.
3. Each task keeps the best documents of each query, and the best of those win.

Queries are taken in blocks of bounded size.  A block is the only part of them
that the driver and the tasks hold, and each block costs one more reading of the
documents.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkit.llm.common import in_pieces, stored, table, utf8

#: Pairs of query and term in one block; a longer query is a block of its own.
BLOCK_TERMS = 100_000
#: Partial scores and query scores that a task holds at once (8 bytes each).
SCORES_AT_ONCE = 4_000_000
#: Letters and digits of ASCII, and every other sign beyond ASCII, belong to terms; A-Z count as a-z.
_TERM_BYTES = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The text's terms in their order; null has none."""
    return utf8(text).translate(_TERM_BYTES).split()


class SharedSets(NamedTuple):
    """How the queries of a block add up.

    ``leaf`` numbers the smallest set of each term.  Each layer holds the two
    parts of new sets, which are numbered on from the last.  ``queries`` lists
    each query's sets.
    """

    leaf: dict[bytes, int]
    leaves: int
    layers: list[np.ndarray]
    queries: list[np.ndarray]


def shared_sets(queries: list[Iterable[bytes]]) -> SharedSets:
    """Mine the sets that several queries share.

    The sets of a query are kept in one order, the most shared first, so that
    sets that stand together in many queries become neighbours.  Each round joins the
    neighbours that occur together most often.
    """
    holders = defaultdict(list)
    for i, query in enumerate(queries):
        for term in sorted(set(query)):
            holders[term].append(i)
    groups = defaultdict(list)
    for term, found in holders.items():
        groups[tuple(found)].append(term)
    ranked = sorted(groups, key=lambda found: (-len(found), found))
    leaf = {term: number for number, found in enumerate(ranked) for term in groups[found]}
    rest: list[list[int]] = [[] for _ in queries]
    for number, found in enumerate(ranked):
        for i in found:
            rest[i].append(number)
    layers, known = [], len(ranked)
    while True:
        together = Counter(pair for sets in rest for pair in zip(sets, sets[1:], strict=False))
        joined: dict[tuple[int, int], int] = {}
        taken: set[int] = set()
        for pair, times in sorted(together.items(), key=lambda x: (-x[1], x[0])):
            if times > 1 and taken.isdisjoint(pair):
                taken.update(pair)
                joined[pair] = known + len(joined)
        if not joined:
            return SharedSets(leaf, len(ranked), layers, [np.array(sets, int) for sets in rest])
        layers.append(np.array(list(joined)))
        known += len(joined)
        for i, sets in enumerate(rest):
            out: list[int] = []
            for number in sets:
                pair = (out[-1], number) if out else None
                if pair in joined:
                    out[-1] = joined[pair]
                else:
                    out.append(number)
            rest[i] = out


def scores(shared: SharedSets, leaf: np.ndarray, doc: np.ndarray, value: np.ndarray, docs: int) -> np.ndarray:
    """Score of each query (rows) and document (columns), from the value of each term in each document."""
    sets = shared.leaves + sum(map(len, shared.layers))
    partial = np.zeros((sets, docs), np.int64)
    np.add.at(partial.ravel(), leaf * docs + doc, value)
    at = shared.leaves
    for layer in shared.layers:
        partial[at : at + len(layer)] = partial[layer[:, 0]] + partial[layer[:, 1]]
        at += len(layer)
    return np.stack([partial[query].sum(axis=0) for query in shared.queries])


def _blocks(queries: DataFrame, id_col: str, text_col: str, size: int) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Ids and terms of the queries, a block at a time; rows with the same id are one query."""

    @F.pandas_udf("array<binary>")
    def split(column: pd.Series) -> pd.Series:
        return pd.Series([list(set(terms(text))) for text in column], dtype=object)

    named = queries.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.explode(split(text_col)).alias("term"))
    pairs = named.distinct().orderBy("_id", "term")
    ids, found, held = [], [], 0
    for key, term in pairs.toLocalIterator():
        if not ids or ids[-1] != key:
            if held >= size:
                yield ids, found
                ids, found, held = [], [], 0
            ids.append(key)
            found.append([])
        found[-1].append(bytes(term))
        held += 1
    if ids:
        yield ids, found


def _matches(rows: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Per document with terms: id, ``n`` (terms with repeats), and number and frequency of each query term in it."""
    numbers = rows.sparkSession.sparkContext.broadcast(number)

    @F.pandas_udf("n long, terms array<int>, times array<int>")
    def count(column: pd.Series) -> pd.DataFrame:
        known, out = numbers.value, []
        for text in column:
            found = terms(text)
            counts = {known[t]: times for t, times in Counter(found).items() if t in known}
            out.append((len(found), list(counts), list(counts.values())))
        return pd.DataFrame(out, columns=["n", "terms", "times"])

    # A condition on the result before it is stored would make Spark count twice.
    return stored(rows.select("_id", count("_text").alias("found")).select("_id", "found.*"), "query-terms").where("n > 0")


def _best(rows: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text", block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Each query's ``k`` best documents: the query's id, ``rank``, the document's id and ``score``.

    A document's score sums, over the query's distinct terms, the term's weight
    (higher for rarer terms) times a saturating function of its frequency, which is
    lower in long documents.  Equal scores rank by ascending id.  Only scores
    above 0 count, so a query without known terms has no rows; neither have null
    texts and empty tables.  Rows that repeat a query's id are one query with all
    their terms; rows that repeat a document's id are separate documents.  Queries
    and documents without an id have no rows, though the documents count in the weights.
    """
    id_type, query_type = docs.schema[id_col].dataType.simpleString(), queries.schema[query_id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    found, totals = [], None
    for ids, texts in _blocks(queries, query_id_col, query_text_col, block_terms):
        shared = shared_sets(texts)
        vocabulary = sorted(shared.leaf)
        matches = _matches(rows, {t: i for i, t in enumerate(vocabulary)})
        totals = totals or matches.agg(F.count(F.lit(1)), F.sum("n")).first()
        holders = matches.select(F.explode("terms").alias("term")).groupBy("term").count()  # one row per query term
        holders = {r["term"]: r["count"] for r in holders.toLocalIterator()}
        best = _block_scores(matches, shared, vocabulary, holders, totals, ids, k)
        scored = matches.where("_id IS NOT NULL").mapInPandas(best, f"query {query_type}, _id {id_type}, score long")
        # A query has up to k rows per task, so they are thinned out in groups of tasks first.
        scored = _best(scored.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(64))), k, "query", "part")
        found.append(stored(_best(scored, k, "query").select("query", "rank", "_id", "score"), "block-results"))
    if not found:
        found = [docs.sparkSession.createDataFrame([], f"query {query_type}, rank int, _id {id_type}, score long")]
    result = found[0]
    for part in found[1:]:
        result = result.unionAll(part)
    return result.select(F.col("query").alias(query_id_col), "rank", F.col("_id").alias(id_col), "score")


def _block_scores(
    matches: DataFrame, shared: SharedSets, vocabulary: list[bytes], holders: dict[int, int], totals: tuple[int, int],
    names: list, k: int,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function that finds a task's best documents for the queries of one block."""
    documents, words = totals
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(vocabulary))]
    leaves = np.array([shared.leaf[t] for t in vocabulary], np.int64)
    sent = matches.sparkSession.sparkContext.broadcast((shared, np.array(weights, np.int64), leaves, names))
    sets = shared.leaves + sum(map(len, shared.layers)) + len(shared.queries)

    def rank(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared, weights, leaves, names = sent.value
        ids = np.empty(0, object)
        top = np.empty((len(shared.queries), 0), np.int64)
        own = np.empty((len(shared.queries), 0), np.int64)
        for frame in in_pieces(frames, max(SCORES_AT_ONCE // sets, 1)):
            sizes = frame["terms"].map(len).to_numpy()
            if not sizes.sum():
                continue
            term, times = (np.concatenate(frame[c].to_list()).astype(np.int64) for c in ("terms", "times"))
            doc = np.repeat(np.arange(len(frame)), sizes)
            length = 100 - 90 + (90 * frame["n"].to_numpy() * documents) // words
            value = weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * length[doc]))
            new = scores(shared, leaves[term], doc, value, len(frame))
            every = np.concatenate([ids, frame["_id"].to_numpy(object)])
            both = np.concatenate([top, new], axis=1)
            places = np.concatenate([own, np.broadcast_to(np.arange(len(ids), len(every)), new.shape)], axis=1)
            by_id = pd.Series(every).rank(method="first").to_numpy()
            order = np.lexsort((by_id[places], -both), axis=1)[:, :k]
            top, own = np.take_along_axis(both, order, 1), np.take_along_axis(places, order, 1)
            used, own = np.unique(own, return_inverse=True)
            ids, own = every[used], own.reshape(top.shape)
        query, place = np.nonzero(top > 0)
        found = {"query": [names[i] for i in query], "_id": ids[own[query, place]], "score": top[query, place]}
        yield pd.DataFrame(found)

    return rank


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
