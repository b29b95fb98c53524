"""Ranked search against scoring every query and document on its own."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barkit.llm import ranked_search

DOCS = "doc_id long, text string, score string, rank int, n int"
ITEMS = "item_id long, text string, doc_id int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(i, Counter(plain_terms(text))) for i, text, *_ in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    wanted: dict = {}
    for i, text, *_ in items:
        wanted.setdefault(i, set()).update(plain_terms(text))
    out = []
    for item, query in wanted.items():
        scored = []
        for doc, c in counts:
            score = 0
            for t in query & c.keys():
                length = 100 - 90 + 90 * sum(c.values()) * n_docs // n_terms
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * length))
            if score > 0:
                scored.append((-score, doc))
        out += [(item, place, doc, -score) for place, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def tables() -> tuple[list[tuple], list[tuple]]:
    """Made-up texts with few different words, so that queries share many and scores tie."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "ÄB", "naïve", "日本", "x1"]

    def text(n: int) -> str:
        return rng.choice([" ", "-", "\n"]).join(rng.choice(words).upper() if rng.random() < 0.2 else rng.choice(words) for _ in range(n))

    docs = [(2**60 + i, text(rng.randrange(1, 80)), "s", 1, 2) for i in range(300)]
    docs += [(2**60 + 300 + i, docs[0][1], "s", 1, 2) for i in range(40)]
    docs += [(1, None, "", 0, 0), (2, "", "", 0, 0), (3, " .,- ", "", 0, 0), (4, "w1 " * 50_000, "", 0, 0)]
    common = text(12)
    items = [(i, common + " " + text(rng.randrange(20)), 9) for i in range(25)]
    items += [(40, None, 0), (41, "", 0), (42, "unknown", 0), (43, "w1", 0), (43, "w2 w1", 0), (44, "w1", 0), (44, "w1", 0)]
    return docs, items


@pytest.mark.parametrize("block,piece", [(ranked_search.BLOCK_TERMS, ranked_search.SCORES_AT_ONCE), (100, 3000)])
def test_equals_scoring_one_by_one(spark, tables, monkeypatch, block, piece):
    monkeypatch.setattr(ranked_search, "SCORES_AT_ONCE", piece)
    docs, items = tables
    got = ranked_search.search(spark.createDataFrame(docs, DOCS).repartition(6), spark.createDataFrame(items, ITEMS), block_terms=block)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == brute_force(docs, items, 10)


def test_registered_query_and_empty_tables(spark, tables, tmp_path):
    docs, items = tables
    spark.createDataFrame(docs, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items[:3], ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")
    got = ranked_search.benchmark_search(spark, str(tmp_path))
    assert got.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(tuple(r) for r in got.collect()) == brute_force(docs, items[:3], 10)
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert ranked_search.search(no_docs, spark.createDataFrame(items, ITEMS)).collect() == []
    assert ranked_search.search(spark.createDataFrame(docs, DOCS), no_items).collect() == []


def test_documents_and_queries_without_an_id(spark):
    docs = [(None, "a b", "", 0, 0), (2**60 + 1, "a b", "", 0, 0), (2**60 + 2, "c", "", 0, 0)]
    items = [(None, "a", 0), (2**60 + 3, "a", 0)]
    got = ranked_search.search(spark.createDataFrame(docs, DOCS).coalesce(1), spark.createDataFrame(items, ITEMS).coalesce(1))
    numbered = brute_force([(i or 2**61, text) for i, text, *_ in docs], items[1:], 10)
    assert [tuple(r) for r in got.collect()] == numbered[:1]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=12))
def test_shared_sets_add_up_to_each_query(queries):
    """One document that holds every term with a value of its own."""
    named = [[b"%d" % t for t in q] for q in queries]
    shared = ranked_search.shared_sets(named)
    terms = sorted(shared.leaf)
    values = np.array([1 << int(t) for t in terms])
    found = ranked_search.scores(shared, np.array([shared.leaf[t] for t in terms]), np.zeros(len(terms), int), values, 1)
    assert found[:, 0].tolist() == [sum(1 << t for t in q) for q in queries]


def test_common_terms_are_added_once():
    common = [b"%d" % i for i in range(50)]
    shared = ranked_search.shared_sets([[*common, b"own%d" % i] for i in range(100)])
    assert shared.leaves == 101
    assert all(len(q) == 2 for q in shared.queries)
