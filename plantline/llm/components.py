"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``, in any order and number; a self-link adds nothing. Each round
    points every node, and every node it is linked with, at the smallest node seen so far; chains
    halve each time, so few rounds are needed however long they are. Rounds are written to the shared
    folder. Sums and minima are combined before the shuffle, so a node with very many links
    does not gather them in one task.
    """
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(pairs, "links")
    seen = None
    while True:
        # Large star: everything next to a node moves to the smallest node around it.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        # Small star: a node's smaller neighbours, and the node itself, move to the smallest of them.
        root = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(root, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            root.select("a", F.col("low").alias("b")))
        edges = stored(small.filter("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
