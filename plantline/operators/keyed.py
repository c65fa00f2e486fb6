"""Per-key operators: first values, group shares and group flags.

Each one is written as a grouped aggregate (which Spark combines map-side before the shuffle,
so a key holding a large share of the rows costs one partial row per task) followed, where the
result goes back on the rows, by an equi-join on the key. Windows over an unbounded key would
instead gather every row of a hot key into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType, VariantType


def first_non_null(c: str, order: str) -> Column:
    """Value of ``c`` from the row with the smallest ``order`` among rows where ``c`` is set."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def first_per_key(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key; each column takes its first non-null value by ``order``.

    Values in one result row may come from different source rows.
    """
    keys = list(keys)
    if cols is None:
        cols = [c for c in df.columns if c not in keys and c != order]
    return df.groupBy(*keys).agg(*[first_non_null(c, order).alias(c) for c in cols])


def first_row_value(df: DataFrame, value: str | Column, order: str | Column) -> Column:
    """A scalar subquery: ``value`` of the row with the smallest ``order`` in ``df``.

    Evaluated once per query and broadcast as a constant, so no join is needed to stamp it.
    """
    return df.select(F.min_by(value, order)).scalar()


def prefer_or_first(df: DataFrame, key: str, col: str, preferred: str, order: str, out: str = "chosen") -> DataFrame:
    """Per ``key``: ``preferred``'s value if some row has ``col == preferred``, else ``col`` of the
    first row by ``order``. Returns one row per key with ``out`` and ``is_preferred``."""
    matched = F.coalesce(F.bool_or(F.col(col) == F.col(preferred)), F.lit(False))
    return (
        df.groupBy(key)
        .agg(
            matched.alias("is_preferred"),
            F.first(F.col(preferred), ignorenulls=True).alias("_pref"),
            F.min_by(F.col(col), F.col(order)).alias("_first"),
        )
        .select(
            key,
            F.when(F.col("is_preferred"), F.col("_pref")).otherwise(F.col("_first")).alias(out),
            "is_preferred",
        )
    )


def share_of_total(df: DataFrame, keys: Sequence[str], col: str, out: str) -> DataFrame:
    """``col`` divided by the group total of non-null ``col`` per ``keys``.

    A zero or all-NULL total, or a NULL value, gives NULL; no row is dropped.
    """
    keys = list(keys)
    totals = df.groupBy(*keys).agg(F.sum(col).alias("_total"))
    return df.join(totals, keys, "left").withColumn(out, F.try_divide(F.col(col), F.col("_total"))).drop("_total")


def flag_whole_group(df: DataFrame, keys: Sequence[str], flag: str, out: str) -> DataFrame:
    """Per ``keys``, the logical AND of ``flag`` over the group's rows (one failure fails all)."""
    return df.groupBy(*keys).agg(F.bool_and(F.col(flag)).alias(out))


def key_violations(df: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Keys that occur on more than one row, with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def mark_matching(df: DataFrame, other: DataFrame, on: Sequence[str] | dict[str, str], flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the row's key occurs in ``other``. Never adds rows."""
    if isinstance(on, dict):
        left_keys, right_keys = list(on.keys()), list(on.values())
    else:
        left_keys = right_keys = list(on)
    tags = [f"_k{i}" for i in range(len(left_keys))]
    keys = other.select(*[F.col(r).alias(t) for r, t in zip(right_keys, tags)]).dropDuplicates().withColumn(flag, F.lit(True))
    cond = [F.col(lk) == F.col(t) for lk, t in zip(left_keys, tags)]
    joined = df.join(keys, cond, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop(*tags)


def multiset_overlap(a: DataFrame, b: DataFrame) -> DataFrame:
    """Number of rows of ``a`` equal in every column to a row of ``b``, counting multiplicity.

    Both sides are stacked and counted once per distinct row, and the lesser count of each is summed; NULLs equal each other. Only a
    SHA-256 digest of the plain columns' values is shuffled, whatever the width of the rows. Returns a one-row frame with column ``matching``.
    """
    cols = a.columns
    both = a.select(*cols, F.lit(1).alias("_a")).union(b.select(*cols, F.lit(0)))
    nested = [f.name for f in both.schema if isinstance(f.dataType, (ArrayType, MapType, StructType, VariantType))]
    texts = []
    for f in both.schema[:-1]:
        if f.name not in nested:
            # Adding 0 turns -0.0 into 0.0, its equal.
            texts.append((F.col(f.name) + F.lit(0.0).cast(f.dataType) if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)).cast("string"))
    # With its length ahead, no value can run into the next one.
    parts = [F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    digest = F.unhex(F.sha2(F.concat(F.lit(""), *parts), 256))
    counts = both.groupBy(digest.alias("_row"), *nested).agg(F.sum("_a").alias("_na"), F.sum(1 - F.col("_a")).alias("_nb"))
    return counts.agg(F.coalesce(F.sum(F.least("_na", "_nb")), F.lit(0)).cast("long").alias("matching"))
