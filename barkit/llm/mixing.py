"""Mixing sources to target weights.

Each source has a weight and gives words up to its target, at most ``MAX_PASSES``
times its size.  Its documents lie in a random order made of blocks of bounded size;
the mix takes them from the front, and once more from the front where the
target exceeds the source.  Only the document at the end of a source's share
is taken in part, so each source meets its target to the word.

The blocks of all sources are then dealt to the output shards by a splitting
tree: at each node, a random half of the node's blocks goes to the left.  The
number of blocks that a half gets from each source is thus a draw from the
multivariate hypergeometric distribution, and each shard holds its own blocks
in a random order.  The tree handles blocks, whose number depends on the
sources and not on the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkit.llm.common import stored, table, word_count

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_PASSES = 2
#: Blocks of a source, and more of them when one source could fill them with more documents than this.
LEAST_BLOCKS = 256
BLOCK_DOCUMENTS = 20_000
#: 2^4 shards.
LEVELS = 4
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, the words that each source gives.

    Sources in the order of their code points, null last, get the weights in turn.
    They share ``share`` times all words; a source that reaches ``MAX_PASSES``
    times its size stops there, and the others share the excess by weight.

    All sources are ordered in one task: one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    ranked = ranked.withColumn("_limit", F.col("source_size") * MAX_PASSES).withColumn("_level", F.col("_limit") / F.col("_weight"))
    # Filling all sources evenly by weight, those with the lowest level are full first.
    before = Window.orderBy("_level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    words_left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_limit").over(before), F.lit(0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    ranked = ranked.withColumn("_reached", words_left / weight_left)
    reached = F.min(F.when(F.col("_reached") <= F.col("_level"), F.struct("_level", "_reached"))).over(everything)["_reached"]
    target = F.least(F.col("_limit").cast("double"), F.coalesce(reached * F.col("_weight"), F.col("_limit").cast("double")))
    return ranked.select("source", "source_size", target.alias("target"))


def _random(*columns: str | Column) -> Column:
    return F.xxhash64(F.lit(SEED), *columns)


def mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE,
) -> DataFrame:
    """What the mix takes: id, ``source``, ``size``, ``source_size``, ``target``, ``taken``, ``pass``, ``shard``, ``place``.

    One row per document and pass over its source; ``taken`` is less than
    ``size`` (in words) for the last document of a source's share, and 0 for
    documents that the mix leaves out, which have no shard.  Null counts as a
    source of its own and as an empty text.  Rows that repeat an id are separate
    documents.  An empty table gives an empty result.
    """
    rows = stored(
        docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")),
        "document-sizes",
    )
    count = max(LEAST_BLOCKS, -(-rows.count() // BLOCK_DOCUMENTS))
    rows = rows.withColumn("_block", F.pmod(_random("_id"), F.lit(count)).cast("int"))
    blocks = rows.groupBy("source", "_block").agg(F.sum("size").alias("_words"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share)
    earlier = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    placed = blocks.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0))).join(
        targets.withColumnRenamed("source", "_name"), F.col("source").eqNullSafe(F.col("_name"))
    )
    passes = placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1)))).withColumn(
        "_before", F.col("_before") + F.col("pass") * F.col("source_size")
    )
    passes = stored(passes.drop("_name"), "blocks")

    used = passes.where(F.col("_before") < F.round("target")).select("source", "_block", "pass")
    used = used.withColumn("shard", F.lit(0))
    for level in range(LEVELS):
        node = Window.partitionBy("shard")
        order = node.orderBy(_random(F.lit(level), "source", "_block", "pass"), "source", "_block", "pass")
        right = F.row_number().over(order) * 2 > F.count(F.lit(1)).over(node)
        used = used.withColumn("shard", F.col("shard") * 2 + right.cast("int"))
    dealt = passes.alias("p").join(
        stored(used, "shards").alias("u"),
        F.col("p.source").eqNullSafe(F.col("u.source")) & (F.col("p._block") == F.col("u._block")) & (F.col("p.pass") == F.col("u.pass")),
        "left",
    ).select("p.*", "u.shard")

    within = Window.partitionBy("source", "_block").orderBy(_random("_id", F.lit("order")), "_id")
    ordered = rows.withColumn("_inside", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    joined = ordered.alias("r").join(
        dealt.alias("d"), F.col("r.source").eqNullSafe(F.col("d.source")) & (F.col("r._block") == F.col("d._block"))
    )
    left = F.round("target").cast("long") - F.col("_before") - F.col("_inside")
    taken = F.greatest(F.least(left, F.col("size")), F.lit(0)).cast("long")
    return joined.select(
        F.col("_id").alias(id_col), "r.source", "size", "source_size", "target", taken.alias("taken"), "pass",
        F.when(taken > 0, F.col("shard")).alias("shard"), _random("_id", "pass", F.lit("place")).alias("place"),
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mix, once per pass that takes them, with ``taken``, ``pass``, ``shard`` and ``place``.

    Sorting a shard by ``place`` gives its random order.  Texts are whole; where
    ``taken`` is below a text's size, only so many of its words belong to the mix.
    Existing columns of these names are replaced.
    """
    names = ["taken", "pass", "shard", "place"]
    parts = mix(docs, id_col, text_col, source_col).where("taken > 0").select(F.col(id_col).alias("_taken_id"), *names)
    others = docs.drop(*names)
    return others.join(parts, others[id_col] == F.col("_taken_id")).drop("_taken_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, its source's size and target, the words that the mix takes of it, and the shards they go to."""
    return mix(table(spark, data_dir, "documents")).groupBy("doc_id").agg(
        F.first("size").alias("size"), F.first("source_size").alias("source_size"),
        F.first("target").alias("target"), F.sum("taken").alias("taken"),
        F.array_compact(F.array(*[F.max(F.when(F.col("pass") == i, F.col("shard"))) for i in range(MAX_PASSES)])).alias("shards"),
    )
