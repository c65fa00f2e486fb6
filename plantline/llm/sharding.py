"""Sharding a corpus so that every shard has the corpus's mixture of sources.

Rows of each source are put in seeded random order. A row's fractional rank, its position in that
order over the source's size, spreads every source evenly over the range 0 to 1. Sources of equal size begin at
different places, evenly spaced too, so that many small ones do not meet in the same shard. All rows sorted by
fractional rank interleave the sources in proportion, and cutting that order into equal parts gives
shards of equal row counts, each with the mixture of the whole.

Exact positions need no sort in one task: rows are dealt into many small buckets by random key
(then by fractional rank), numbered inside each bucket, and shifted by the sizes of the buckets before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantline.llm.storage import documents, stored


#: Multiples of the golden ratio, without their whole part, divide the range 0 to 1 evenly however many are taken.
GOLDEN = (5**0.5 - 1) / 2


def _share(key: Column) -> Column:
    """A 64-bit hash as a number from 0 to 1."""
    return (F.shiftrightunsigned(key, 1) / F.lit(2.0**63)).cast("double")


def _positions(rows: DataFrame, groups: Sequence[str], part: Column, buckets: int, order: Sequence[str],
               out: str) -> DataFrame:
    """Number the rows of every group from 0 in ``order``; ``part`` (0 to 1) must rise with that order."""
    rows = rows.withColumn("_bucket", F.least(F.floor(part * buckets), F.lit(buckets - 1)))
    sizes = rows.groupBy(*groups, "_bucket").count()
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*groups, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    return (rows.withColumn("_inside", F.row_number().over(inside) - 1)
            .join(sizes, [*groups, "_bucket"])
            .withColumn(out, F.col("_before") + F.col("_inside"))
            .drop("_bucket", "_before", "_inside"))


def interleaved_shards(docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """Assign every document a shard and a slot in it.

    Row counts of the shards differ by one at most, and so, within rounding, do each source's.
    Returns ``doc_id``, ``source``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``,
    ``shard`` and ``slot``, which runs from 0 without gaps inside a shard.

    A null text has no bytes, and a null source is a source of its own. Repeated rows get slots of
    their own. The same rows, seed and shard count always give the same result. Other columns are ignored. An
    empty table gives an empty result.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = stored(docs.select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
        .withColumn("_key", F.xxhash64(F.lit(seed), "doc_id", "text_crc32"))
        .withColumn("_stratum", F.when(F.col("source").isNull(), "null").otherwise(F.concat(F.lit("="), "source"))),
        "shard-keys")
    total = rows.count()
    buckets = isqrt(total) + 1  # as many buckets as rows in each, so neither sizes nor rows pile up

    ranked = _positions(rows.withColumn("_share", _share(F.col("_key"))), ["_stratum"], F.col("_share"), buckets,
                        ["_share", "_key", "doc_id"], "_rank")
    strata = rows.groupBy("_stratum").agg(F.count("*").alias("_rows")).withColumn("_draw", _share(F.xxhash64(F.lit(seed), "_stratum")))
    strata = _positions(strata, ["_rows"], F.col("_draw"), buckets, ["_draw", "_stratum"], "_number")
    begin = (F.col("_number") * GOLDEN + _share(F.xxhash64(F.lit(seed), "_rows"))) % 1
    spread = ranked.join(strata.select("_stratum", "_rows", begin.alias("_begin")), "_stratum").withColumn(
        "_fraction", (F.col("_rank") + F.col("_begin")) / F.col("_rows"))
    placed = _positions(spread.withColumn("_all", F.lit(0)), ["_all"], F.col("_fraction"), buckets,
                        ["_fraction", "_stratum"], "_position")

    shard = F.floor(F.col("_position") * shards / F.lit(max(total, 1)))
    return placed.withColumn("shard", shard.cast("int")).select(
        "doc_id", "source", "size", "text_crc32", "shard",
        (F.col("_position") - F.ceil(F.col("shard") * F.lit(total) / shards)).cast("long").alias("slot"))


def shards_at(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of all documents in ``folder``, equal in rows."""
    return interleaved_shards(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
