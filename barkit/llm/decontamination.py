"""Documents that hold benchmark passages, found by the q-gram lemma.

A passage with n different q-grams that stands in a text with at most k edits
shares at least n - k * q of them with it, and all of them lie on diagonals
(text position less passage position) at most k apart.  Shared q-grams are
therefore counted in overlapping bands of diagonals.  Bands that reach the
bound are verified by an alignment that is limited to the band.  Only the first
place of a q-gram in the passage counts, so that rules and tables of equal signs
don't match everywhere.

Passages shorter than a q-gram can't be told from chance within a text; they
count where they are a line of their own.

The benchmark is read in parts of about ``PART_BYTES``, and each part is sent to
all tasks.  A task has one part after the other in memory, and the others wait
on disk, so the benchmark may be larger than the memory.  Each part costs one
more search of the documents, which stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.llm.common import table, utf8

Q = 12
#: Edits per character of a passage.
EDITS = 0.05
PART_BYTES = 2_000_000
#: A q-gram is first looked up in a table of 2^22 flags.
FLAG_BITS = 22
#: Normalised text that is searched at once.
BATCH_BYTES = 4_000_000
#: Shared q-grams that are counted at once, and diagonals that are aligned at once.
PAIRS_AT_ONCE, DIAGONALS_AT_ONCE = 2_000_000, 200_000


class Passages(NamedTuple):
    """Some passages and an index of their q-grams, sorted by hash; ``short`` has the ids of those without q-grams."""

    ids: list
    texts: list[bytes]
    budgets: np.ndarray
    needed: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    short: dict[bytes, list]


def plain(text: str | None) -> bytes:
    """UTF-8 with A-Z in lower case and white space as single spaces."""
    return b" ".join(utf8(text).lower().split())


def q_grams(text: bytes) -> np.ndarray:
    """A 64-bit hash of the Q bytes from each position on."""
    n = len(text) - Q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    rows = len(text) // 8 + 1
    padded = text + bytes(16)
    words = np.empty(rows * 8, np.uint64)
    for i in range(8):
        words[i::8] = np.frombuffer(padded, "<u8", rows, i)
    mixed = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += words[Q - 8 : Q - 8 + n]
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed


def edit_budget(length: int, different: int) -> int:
    """Edits allowed in a passage: EDITS of its length, but so few that the lemma asks for a shared q-gram."""
    return max(0, min(int(length * EDITS), (different - 1) // Q))


def index(every: list[tuple[object, bytes]]) -> Passages:
    short: dict[bytes, list] = {}
    for key, text in every:
        if len(text) < Q:
            short.setdefault(text, []).append(key)
    ids, texts = [key for key, text in every if len(text) >= Q], [text for _, text in every if len(text) >= Q]
    found = [np.unique(q_grams(t), return_index=True) for t in texts]
    owners = np.repeat(np.arange(len(texts)), [len(grams) for grams, _ in found])
    offsets = np.concatenate([places for _, places in found] or [np.empty(0, int)])
    hashes = np.concatenate([grams for grams, _ in found] or [np.empty(0, np.uint64)])
    order = np.argsort(hashes, kind="stable")
    budgets = np.array([edit_budget(len(t), len(grams)) for t, (grams, _) in zip(texts, found, strict=True)], int)
    needed = np.array([len(grams) for grams, _ in found], int) - budgets * Q
    return Passages(ids, texts, budgets, needed, hashes[order], owners[order], offsets[order], short)


def banded_edits(passage: bytes, text: bytes, low: int, high: int) -> int:
    """Least edits that turn the passage into a piece of ``text`` that begins on diagonals ``low`` to ``high``."""
    wide = high - low + 1
    letters = np.frombuffer(bytes(-low if low < 0 else 0) + text[max(low, 0) : max(high + len(passage), 0)] + bytes(wide + len(passage)), np.uint8)
    steps = np.arange(wide)
    costs = np.zeros(wide, int)
    for i, letter in enumerate(passage):
        kept = costs + (letters[i : i + wide] != letter)
        kept[:-1] = np.minimum(kept[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(kept - steps) + steps
    return int(costs.min())


def _shared(places: np.ndarray, grams: np.ndarray, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, entry of the index) of all equal q-grams, in slices of bounded size."""
    first, last = (np.searchsorted(passages.hashes, grams, side) for side in ("left", "right"))
    hit = last > first
    places, first, times = places[hit], first[hit], (last - first)[hit]
    ends = np.cumsum(times)
    start = 0
    while start < len(places):
        stop = max(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS_AT_ONCE, "right"), start + 1)
        n = times[start:stop]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(places[start:stop], n), np.repeat(first[start:stop], n) + within
        start = stop


def _full_bands(starts: np.ndarray, places: np.ndarray, grams: np.ndarray, passages: Passages) -> np.ndarray:
    """Text, passage and band, sorted, of all bands with enough shared q-grams."""
    longest = max(map(len, passages.texts))
    span = int(starts[-1]) + 2 * longest  # more than there are bands in a text
    keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for place, entry in _shared(places, grams, passages):
        owner = passages.owners[entry]
        inside = np.searchsorted(starts, place, "right") - 1
        band = (place - starts[inside] - passages.offsets[entry]) // (passages.budgets[owner] + 1) + longest + 1
        key = (inside * len(passages.texts) + owner) * span + band
        new, times = np.unique(np.concatenate([key, key - 1]), return_counts=True)  # bands overlap by half
        every, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, times]), len(every)).astype(np.int64)
        keys = every
    pair, band = np.divmod(keys, span)
    text, owner = np.divmod(pair, len(passages.texts))
    return np.stack([text, owner, band - longest - 1])[:, counts >= passages.needed[owner]]


def _least_edits(passage: bytes, text: bytes, bands: np.ndarray, budget: int) -> int:
    """Least edits over all bands; neighbouring bands are aligned together."""
    if passage in text:
        return 0
    best = budget + 1
    for run in np.split(bands, np.flatnonzero(np.diff(bands) > 2) + 1) if budget else ():
        low, high = int(run[0]) * (budget + 1) - budget, (int(run[-1]) + 2) * (budget + 1) + budget
        for start in range(low, high + 1, DIAGONALS_AT_ONCE):
            # Slices overlap by the diagonals that an alignment may change to.
            best = min(best, banded_edits(passage, text, start, min(start + DIAGONALS_AT_ONCE + 2 * budget, high)))
            if best == 1:
                return 1
    return best


def search(texts: list[bytes], passages: Passages, flags: np.ndarray) -> dict[int, dict[int, int]]:
    """For each text that holds passages: their numbers, with the edits of the best place."""
    if not passages.texts:
        return {}
    joined = bytes(Q).join(texts)
    starts = np.cumsum([0, *(len(t) + Q for t in texts)])
    grams = q_grams(joined)
    at = np.flatnonzero(flags[(grams >> np.uint64(64 - FLAG_BITS)).astype(np.int64)])
    found: dict[int, dict[int, int]] = {}
    bands = _full_bands(starts, at, grams[at], passages)
    changes = np.flatnonzero((np.diff(bands[:2], axis=1) != 0).any(axis=0)) + 1
    for group in np.split(bands, changes, axis=1) if bands.size else ():
        text, item = group[:2, 0].tolist()
        edits = _least_edits(passages.texts[item], texts[text], group[2], budget := int(passages.budgets[item]))
        if edits <= budget:
            found.setdefault(text, {})[item] = edits
    return found


def lines_of(text: str | None, short: dict[bytes, list]) -> list:
    """Ids of the short passages that are a line of the text."""
    lines = {plain(line) for line in (text or "").split("\n")}
    return [i for line in sorted(lines & short.keys()) for i in short[line]]


def _parts(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Passages]:
    """The benchmark's passages in parts of bounded size."""
    part, size = [], 0
    for row in benchmark.select(id_col, text_col).toLocalIterator():
        if text := plain(row[1]):
            part.append((row[0], text))
            size += len(text)
        if size >= PART_BYTES:
            yield index(part)
            part, size = [], 0
    if part:
        yield index(part)


def loaded(sent: list[Broadcast]) -> Iterator[Passages]:
    """Each part in turn.

    A broadcast keeps its value once it was asked for.  Of several parts, each is
    therefore read from the worker's copy on disk and given up after its use.
    With encrypted storage there is no such copy, and all parts are in memory.
    """
    for part in sent:
        path = getattr(part, "_path", None)
        yield part.value if len(sent) == 1 or path is None else part.load_from_path(path)


def passages_in(text: str, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Column:
    """Array of (item_id, edits) of the benchmark passages that the column ``text`` holds.

    Case and white space don't count.  Null and empty texts hold none; passages
    that are null or empty are held by none, and those shorter than Q bytes only by
    texts that have them as a line.  Equal passages are all reported.  An empty table of
    documents gives an empty result, and other columns don't matter.
    """
    item_type = benchmark.schema[id_col].dataType.simpleString()
    found_type = f"array<struct<item_id:{item_type},edits:int>>"
    context = benchmark.sparkSession.sparkContext
    sent = [context.broadcast(part) for part in _parts(benchmark, id_col, text_col)]
    if not sent:
        return F.array().cast(found_type)

    @F.pandas_udf(found_type)
    def find(column: pd.Series) -> pd.Series:
        out = [[] for _ in column]
        for passages in loaded(sent):
            flags = np.zeros(1 << FLAG_BITS, bool)
            flags[(passages.hashes >> np.uint64(64 - FLAG_BITS)).astype(np.int64)] = True
            batch, size = [], 0
            for row, value in enumerate(column, 1):
                batch.append(plain(value))
                size += len(batch[-1])
                if size >= BATCH_BYTES or row == len(column):
                    for text, items in search(batch, passages, flags).items():
                        found = [{"item_id": passages.ids[i], "edits": n} for i, n in sorted(items.items())]
                        out[row - len(batch) + text].extend(found)
                    batch, size = [], 0
            for row, value in enumerate(column if passages.short else ()):
                out[row].extend({"item_id": i, "edits": 0} for i in lines_of(value, passages.short))
        return pd.Series(out, dtype=object)

    return find(text)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    return docs.where(F.size(passages_in(text_col, benchmark)) == 0)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark passages it holds; it is kept if there are none."""
    found = passages_in("text", table(spark, data_dir, "benchmark"))
    docs = table(spark, data_dir, "documents").select("doc_id", found.alias("passages"))
    return docs.withColumn("kept", F.size("passages") == 0)
