"""Data checks a planner runs before trusting a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.operators.graph import shortest_cycles
from plantline.tables import Tables


def bom_cycles(t: Tables) -> DataFrame:
    """Items that can reach themselves through component links (any facility or code), with the
    length of their shortest cycle. A BOM cycle would make multi-level explosion meaningless."""
    edges = t.bom.filter(F.col("item_number").isNotNull() & F.col("component_item_number").isNotNull()).select(
        F.col("item_number").alias("src"), F.col("component_item_number").alias("dst")
    )
    return shortest_cycles(edges).select(F.col("node").alias("item_number"), F.col("cycle_length").cast("int"))


def bom_cycles_at(spark: SparkSession, root: str) -> DataFrame:
    return bom_cycles(Tables(spark, root))
