"""Level-by-level traversals of the component graph (BOM), as iterated joins.

Each step is one distributed join of the frontier with the edge table. The loop runs on the
driver but only decides whether another level exists; the frontier itself never leaves the
executors. Every level is checkpointed to the shared folder, which cuts the lineage and lets a
lost executor's work be recomputed from the last level rather than from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.session import shared_dir


def _persist_level(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def flow_down(start: DataFrame, edges: DataFrame) -> DataFrame:
    """Push quantities from start items down weighted edges, level after level.

    ``start`` has (item, amount); ``edges`` has (parent, child, share). A quantity reaching an
    item flows on to its children times each edge's share, until no item on the frontier has
    children. An edge to an item already on the path from the start item is not followed, so
    cycles end. Returns (item, amount, level) for every item reached below level 0: amount summed
    over all paths, level the deepest one reached.

    Only items on the graph's cycle-bearing core can ever be met twice on one path (a repeat
    closes a cycle through them), so a path is kept as the sorted set of core items it has
    visited, and frontier rows with the same item and set are merged. In a graph without cycles
    every set is empty and each level holds at most one row per item, however many paths lead
    there.
    """
    e = edges.select("parent", "child", F.col("share").cast("double").alias("share"))
    core = trim_to_cycles(e.select(F.col("parent").alias("src"), F.col("child").alias("dst")))
    core_items = core.select(F.col("src").alias("_node")).unionByName(core.select(F.col("dst").alias("_node"))).distinct()
    e = _persist_level(e.join(core_items.withColumn("_in_core", F.lit(True)), F.col("child") == F.col("_node"), "left")
                       .select("parent", "child", "share", F.coalesce("_in_core", F.lit(False)).alias("child_in_core")))
    empty = F.array().cast("array<string>")
    s0 = start.select(F.col("item"), F.col("amount").cast("double").alias("amount"))
    s0 = s0.join(core_items.withColumn("_in_core", F.lit(True)), F.col("item") == F.col("_node"), "left")
    frontier = _persist_level(s0.select(
        "item", "amount", F.when(F.col("_in_core"), F.array(F.col("item"))).otherwise(empty).alias("path")))
    reached = None
    level = 0
    while True:
        level += 1
        step = frontier.join(e, frontier["item"] == e["parent"], "inner").filter(
            ~F.array_contains(F.col("path"), F.col("child"))
        ).select(
            F.col("child").alias("item"),
            (F.col("amount") * F.col("share")).alias("amount"),
            F.when(F.col("child_in_core"), F.array_sort(F.concat(F.col("path"), F.array(F.col("child")))))
            .otherwise(F.col("path")).alias("path"),
        )
        step = _persist_level(step.groupBy("item", "path").agg(F.sum("amount").alias("amount")))
        if step.isEmpty():
            break
        agg = step.groupBy("item").agg(F.sum("amount").alias("amount")).withColumn("level", F.lit(level))
        reached = agg if reached is None else reached.unionByName(agg)
        frontier = step
    if reached is None:
        return start.sparkSession.createDataFrame([], "item string, amount double, level int")
    return reached.groupBy("item").agg(F.sum("amount").alias("amount"), F.max("level").cast("int").alias("level"))


def trim_to_cycles(edges: DataFrame) -> DataFrame:
    """Drop edges that cannot lie on a directed cycle.

    Repeatedly removes edges whose source has no incoming edge or whose target has no outgoing
    edge; what remains is the union of the graph's cycle-bearing parts (plus paths between them).
    """
    e = _persist_level(edges.select("src", "dst").distinct())
    n = e.count()
    while n:
        has_in = e.select(F.col("dst").alias("src")).distinct()
        has_out = e.select(F.col("src").alias("dst")).distinct()
        nxt = _persist_level(e.join(has_in, "src", "left_semi").join(has_out, "dst", "left_semi").select("src", "dst"))
        m = nxt.count()
        e = nxt
        if m == n:
            break
        n = m
    return e


def _min_reach_label(nodes: DataFrame, edges: DataFrame, forward: bool) -> DataFrame:
    """(node, label): the smallest node that can reach ``node`` (``forward``), or that ``node``
    can reach, itself included. Labels spread one edge per level until none changes."""
    src, dst = ("src", "dst") if forward else ("dst", "src")
    e = edges.select(F.col(src).alias("_from"), F.col(dst).alias("_to"))
    labels = _persist_level(nodes.select("node", F.col("node").alias("label")))
    while True:
        spread = e.join(labels, e["_from"] == labels["node"], "inner").select(F.col("_to").alias("node"), "label")
        nxt = _persist_level(labels.unionByName(spread).groupBy("node").agg(F.min("label").alias("label")))
        changed = nxt.join(labels.withColumnRenamed("label", "_old"), "node").filter(F.col("label") != F.col("_old"))
        if changed.isEmpty():
            return nxt
        labels = nxt


def shortest_cycles(edges: DataFrame) -> DataFrame:
    """(node, cycle_length) for every node on a directed cycle, with its shortest cycle's length.

    ``edges`` has (src, dst). The graph is first trimmed to its cycle-bearing core. Every core
    node is then coloured by the smallest node that can reach it and the smallest node it can
    reach; nodes of one strongly connected component share both, so a cycle never leaves its
    colour and only edges within one colour are kept. A breadth-first search then runs from
    every core node at once inside its colour, each start stopping at its first return. Visited
    (start, node) pairs are kept so no pair is expanded twice; they never cross colours.
    """
    trimmed = trim_to_cycles(edges)
    spark = edges.sparkSession
    nodes = trimmed.select(F.col("src").alias("node")).unionByName(trimmed.select(F.col("dst").alias("node"))).distinct()
    fwd = _min_reach_label(nodes, trimmed, forward=True).withColumnRenamed("label", "_up")
    bwd = _min_reach_label(nodes, trimmed, forward=False).withColumnRenamed("label", "_down")
    colour = fwd.join(bwd, "node").select(F.col("node").alias("_n"), F.struct("_up", "_down").alias("_c"))
    core = trimmed.join(colour, trimmed["src"] == colour["_n"]).select("src", "dst", F.col("_c").alias("_cs"))
    core = core.join(colour, core["dst"] == colour["_n"]).filter(F.col("_cs") == F.col("_c")).select("src", "dst")
    core = _persist_level(core)
    found = spark.createDataFrame([], "node string, cycle_length int")
    frontier = _persist_level(core.select(F.col("src").alias("start"), F.col("dst").alias("node")))
    visited = frontier
    length = 1
    while not frontier.isEmpty():
        hits = frontier.filter(F.col("start") == F.col("node")).select(
            F.col("start").alias("node"), F.lit(length).alias("cycle_length"))
        found = _persist_level(found.unionByName(hits))
        open_ = frontier.join(found.select(F.col("node").alias("start")), "start", "left_anti")
        length += 1
        step = open_.join(core, open_["node"] == core["src"], "inner").select("start", F.col("dst").alias("node")).distinct()
        step = step.join(visited, ["start", "node"], "left_anti")
        frontier = _persist_level(step)
        visited = _persist_level(visited.unionByName(frontier))
    return found
