"""Exact deduplication with frequent texts handled apart from the rest.

A corpus usually holds a few texts in enormous numbers (error pages, licence texts) and a long tail
of small groups. Grouping everything by content would send each enormous group to one task.
Instead, a Misra-Gries summary names every content digest that could hold more than a given share of the
rows; there are at most ``1 / share`` of them. Their exact winners come from a map-side
combined aggregate and are broadcast, so rows of frequent texts are decided where they are read. All other
groups are small and go through an ordinary shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantline.llm.storage import documents, stored

WHITE_SPACE = (" ", "\t", "\n", "\x0b", "\x0c", "\r")


def content_digest(text: Column) -> Column:
    """SHA-256 (hex) of the text without white space; null counts as empty."""
    bare = reduce(lambda c, ch: F.replace(c, F.lit(ch), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))
    return F.sha2(bare, 256)


def duplicate_groups(docs: DataFrame, frequent_share: float = 0.001) -> DataFrame:
    """Group documents whose texts are equal apart from white space.

    Of each group the row with the most code points stays, then the one with the smallest
    ``doc_id`` (a null id comes last). Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.

    Null, empty and white-space-only texts form one group. Of rows that repeat both ``doc_id`` and
    text, one counts as kept. Other columns are ignored, whatever their names. An empty table gives
    an empty result.
    """
    rows = stored(docs.select(
        "doc_id", content_digest(F.col("text")).alias("text_sha256"),
        F.length(F.coalesce("text", F.lit(""))).alias("length"),
        F.monotonically_increasing_id().alias("row")), "digests")
    # Smallest is best: longest text, then smallest id with nulls last, then first row.
    rank = F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")

    candidates = rows.stat.freqItems(["text_sha256"], frequent_share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    winners = rows.join(F.broadcast(candidates), "text_sha256", "left_semi").groupBy("text_sha256").agg(
        F.min(rank).alias("best"), F.count("*").alias("group_size"))
    frequent = rows.join(F.broadcast(winners), "text_sha256")

    group = Window.partitionBy("text_sha256")
    rare = rows.join(F.broadcast(candidates), "text_sha256", "left_anti").select(
        "*", F.min(rank).over(group).alias("best"), F.count("*").over(group).alias("group_size"))

    return frequent.unionByName(rare).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns.

    A kept row is found again by its id and content. Rows that repeat both are thinned to one; the
    numbering that does so reuses the partitioning of the join before it.
    """
    def key(digest: Column) -> Column:
        return F.concat_ws("/", digest, F.col("doc_id").cast("string"))

    kept = duplicate_groups(docs).filter("kept").select(key(F.col("text_sha256")).alias("__row_key"))
    same_row = Window.partitionBy("__row_key").orderBy(F.lit(0))
    return (docs.withColumn("__row_key", key(content_digest(F.col("text"))))
            .join(kept, "__row_key", "left_semi")
            .withColumn("__copy", F.row_number().over(same_row))
            .filter("__copy = 1").select(*docs.columns))


def exact_duplicates_at(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-duplicate groups of all documents in ``folder``."""
    return duplicate_groups(documents(spark, folder))
