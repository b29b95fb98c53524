"""Near-duplicate documents with b-bit MinHash.

1. Each document becomes the set of its distinct five-word shingles.  Equal
   sets form one class, and one document stands for the class from then on.
2. 192 minima per set give 32 band keys of six minima each; the two lowest
   bits of each minimum are packed into a 48-byte signature.
3. Documents that share a band key belong to one candidate cluster.  Each is
   linked to the first document of the band, so links grow with the documents
   and not with the pairs.
4. Within a cluster, signatures are compared by counting equal bits, corrected
   for values that agree by chance.  Whoever may reach the threshold is
   compared on the full shingle sets.  A document that is already linked to a
   component is not compared with the rest of it.  Only texts of cluster members
   are moved for this; a bitmap of their ids leaves out nearly all others.
5. A large cluster is split into blocks, and each block is compared within
   itself.  Some documents of each component found there are compared across the
   blocks, which joins most of them to one component.  Only documents outside of it
   are then compared with all the others, so a large group of copies costs as
   much as it has documents, and not pairs.

A pair at the threshold of 0.85 shares no band with a probability of 3e-7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkit.llm.common import among, stored, table, utf8, without
from barkit.llm.graph import components

SHINGLE_WORDS = 5
BANDS, BAND_ROWS, KEPT_BITS = 32, 6, 2
MINIMA = BANDS * BAND_ROWS
#: Shingles in one block of a cluster: two blocks of 8-byte hashes take 8 MB.
BLOCK_SHINGLES = 500_000
#: Documents of a component and block that stand for it when blocks are joined.
SAMPLES = 16
#: Standard deviations that an estimate may lie below the threshold before a pair is given up.
DEVIATIONS = 5.0

_random = np.random.default_rng(5)
_FACTORS = _random.integers(1, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 2**63, MINIMA, dtype=np.uint64)
_PLACES = _random.integers(1, 2**63, max(SHINGLE_WORDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles.

    A-Z count as lower case; words are separated by ASCII white space.  A text
    with fewer words than a shingle has is one shingle; without words it has none.
    """
    words = utf8(text).lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = _mixed(total + hashes[i : i + n] * _PLACES[i])
    return np.unique(total)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set, taken in slices that bound memory."""
    least = np.full(MINIMA, 2**32 - 1, np.uint64)
    for start in range(0, len(shingles), 4096):
        values = (shingles[start : start + 4096, None] * _FACTORS + _OFFSETS) >> np.uint64(32)
        np.minimum(least, values.min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    rows = least.reshape(BANDS, BAND_ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_ROWS):
        key = _mixed(key + rows[:, i] * _PLACES[i])
    return key.view(np.int64)


def packed_bits(least: np.ndarray) -> bytes:
    bits = [(least >> np.uint64(i)) & np.uint64(1) for i in range(KEPT_BITS)]
    return np.packbits(np.concatenate(bits).astype(np.uint8)).tobytes()


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity by equal packed minima; a share of 2^-b of unequal minima agrees by chance."""
    half = MINIMA // 8
    differ = np.zeros((len(many), half), np.uint8)
    for i in range(KEPT_BITS):
        differ |= many[:, i * half : (i + 1) * half] ^ one[i * half : (i + 1) * half]
    equal = 1 - np.bitwise_count(differ).sum(axis=1) / MINIMA
    chance = 0.5**KEPT_BITS
    return (equal - chance) / (1 - chance)


def _sketches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        out = []
        for key, text in zip(frame["_id"], frame["_text"], strict=True):
            shingles = shingle_set(text)
            least = minima(shingles)
            out.append((key, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), band_keys(least), packed_bits(least)))
        yield pd.DataFrame(out, columns=["_id", "n_shingles", "set_key", "bands", "bits"])


def _sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rest = frame.drop(columns="_text")
        rest["shingles"] = [shingle_set(text).view(np.int64) for text in frame["_text"]]
        yield rest


def links_within(ids: np.ndarray, sets: list[np.ndarray], bits: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the documents into the same components as all their similar pairs would.

    Walks each component from its first document; only documents that are not
    yet in a component are compared, first by signature, then by full set.
    """
    goal = percent / 100
    least = goal - DEVIATIONS * (goal * (1 - goal) / MINIMA) ** 0.5 / (1 - 0.5**KEPT_BITS)
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(codes.max() + 1, bool)
    left, links = np.arange(len(ids)), []
    while len(left):
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            at = queue.pop()
            size = sizes[at]
            near = (np.minimum(sizes[left], size) * 100 >= np.maximum(sizes[left], size) * percent)
            near &= estimated_similarity(bits[at], bits[left]) >= least
            own = codes[starts[at] : starts[at + 1]]
            marked[own] = True
            for i in np.flatnonzero(near):
                other = left[i]
                common = int(marked[codes[starts[other] : starts[other + 1]]].sum())
                if 100 * common >= percent * (size + sizes[other] - common):
                    links.append((ids[root], ids[other]))
                    queue.append(other)
                else:
                    near[i] = False
            marked[own] = False
            left = left[~near]
    return links


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the component that the links found so far give them."""
    found = components(links).withColumnRenamed("component", "_found")
    return members.join(found, F.col("_id") == F.col("node"), "left").withColumn("component", F.coalesce("_found", "_id")).drop("node", "_found")


def _samples(large: DataFrame, links: DataFrame) -> DataFrame:
    """SAMPLES documents of each component with at least as many, in pairs of blocks that together hold all pairs."""
    placed = Window.partitionBy("cluster", "component", "block").orderBy(F.xxhash64("_id"), "_id")
    labelled = _labelled(large, links).withColumn("place", F.row_number().over(placed))
    chosen = labelled.where(F.col("place") <= SAMPLES)
    sizes = chosen.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= SAMPLES)
    chosen = chosen.join(sizes.drop("size"), ["cluster", "component"])
    blocks = chosen.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("parts"))
    chosen = chosen.join(blocks, "cluster").withColumn("part", F.pmod(F.xxhash64("_id", F.lit(1)), F.col("parts")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: (j != F.col("part")) | (F.col("parts") == 1))
    return chosen.withColumn("other", F.explode(others)).select(
        "_id", "bits", "cluster", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )


def _rest_with_all(large: DataFrame, links: DataFrame) -> DataFrame:
    """Groups in which each document outside its cluster's largest component meets every other document of the cluster."""
    labelled = stored(_labelled(large, links), "labelled-clusters")
    sizes = labelled.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("cluster").agg(F.max(F.struct("size", "component"))["component"].alias("largest"))
    rest = labelled.join(largest, "cluster").where(F.col("component") != F.col("largest"))
    parts = rest.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("parts"))
    parts = stored(parts, "cluster-parts")
    part = F.pmod(F.xxhash64("_id", F.lit(2)), F.col("parts")).cast("int")
    columns = ["_id", "bits", "cluster", "block", "part"]
    seeking = rest.join(parts, "cluster").withColumn("part", part).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    present = labelled.join(parts, "cluster").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return seeking.select(*columns).unionAll(present.select(*columns))


def near_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents are linked when 100 times the size of the intersection of
    their shingle sets is at least ``percent`` times the size of the union.
    ``component_id`` is the smallest id that links lead to, the document's own
    included.  Texts without words (null, empty, white space) are linked with
    nothing.  Rows that repeat an id are one document, linked as any of their texts
    is.  An empty table gives an empty result, and other columns don't matter.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    sketches = stored(
        rows.mapInPandas(_sketches, "_id long, n_shingles long, set_key binary, bands array<long>, bits binary"),
        "sketches",
    )
    classes = stored(
        sketches.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min(F.struct("_id", "n_shingles", "bands", "bits")).alias("first"))
        .select("set_key", "first.*"),
        "shingle-classes",
    )
    in_bands = classes.select(F.col("_id").alias("a"), F.explode("bands").alias("band"))
    firsts = in_bands.groupBy("band").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = in_bands.join(stored(firsts.select("band", "b"), "bands"), "band").where("a != b")
    clusters = components(candidates.select("a", "b").distinct())

    members = clusters.join(classes, F.col("node") == F.col("_id")).select(
        F.col("node").alias("_id"), F.col("component").alias("cluster"), "n_shingles", "bits"
    )
    sizes = members.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    members = stored(
        members.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("_id"), F.col("blocks")).cast("int")), "clusters"
    )
    texts = stored(among(rows, members, "_id"), "cluster-texts")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_id")
        bits = np.stack([np.frombuffer(b, np.uint8) for b in group["bits"]])
        sets = [np.asarray(s, np.int64) for s in group["shingles"]]
        return pd.DataFrame(links_within(group["_id"].to_numpy(), sets, bits, percent), columns=["a", "b"]).astype("int64")

    def compared(chosen: DataFrame, *keys: str) -> DataFrame:
        """Links between the documents (``_id``, ``bits``) of each group; a document may be in several groups."""
        chosen = chosen.groupBy("_id", "bits").agg(F.collect_set(F.concat_ws("/", *keys)).alias("groups"))
        sets = texts.join(chosen, "_id").select("_id", "_text", "bits", "groups").mapInPandas(
            _sets, "_id long, bits binary, groups array<string>, shingles array<long>"
        )
        grouped = sets.select("_id", "bits", "shingles", F.explode("groups").alias("group")).groupBy("group")
        return stored(grouped.applyInPandas(compare, "a long, b long"), "similar-documents")

    links = compared(members, "cluster", "block")
    large = members.where("blocks > 1")
    if not large.isEmpty():
        links = links.unionAll(compared(_samples(large, links), "cluster", "low", "high"))
        links = links.unionAll(compared(_rest_with_all(large, links), "cluster", "block", "part"))
    found = components(links)
    labelled = stored(
        classes.join(found, F.col("_id") == F.col("node"), "left")
        .select("set_key", F.coalesce("component", "_id").alias("component")),
        "class-components",
    )
    return sketches.join(labelled, "set_key", "left").select(
        F.col("_id").alias(id_col), "n_shingles", F.coalesce("component", "_id").alias("component_id")
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80
) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id."""
    found = near_components(docs, id_col, text_col, percent)
    return without(docs, found.where(F.col(id_col) != F.col("component_id")), id_col)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and its component at a similarity of 0.85."""
    found = near_components(table(spark, data_dir, "documents"), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
