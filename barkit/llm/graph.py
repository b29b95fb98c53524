"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkit.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for each node of the edges (``a``, ``b``).

    Each pass takes the smallest label among a node's neighbours and then the
    label of that label, so that chains shrink to half their length or less.
    Labels and edges stay in stored tables; nothing is gathered on the driver.
    Nodes are never null; an empty table gives an empty result.
    """
    both = stored(
        edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .union(edges.select("b", "a")).distinct(),
        "links",
    )
    labels = stored(
        both.groupBy("node").agg(F.min("other").alias("least"))
        .select("node", F.least("node", "least").alias("component")),
        "labels",
    )
    while True:
        seen = labels.select(F.col("node").alias("other"), F.col("component").alias("theirs"))
        near = both.join(seen, "other").groupBy("node").agg(F.min("theirs").alias("theirs"))
        lower = stored(
            labels.join(near, "node").select(
                "node", F.col("component").alias("old"), F.least("component", "theirs").alias("component")
            ),
            "labels",
        )
        if lower.where("component < old").isEmpty():
            return labels
        heads = lower.select(F.col("node").alias("component"), F.col("component").alias("head"))
        labels = stored(
            lower.join(heads, "component").select("node", F.least("component", "head").alias("component")),
            "labels",
        )
