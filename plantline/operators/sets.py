"""Stacking tables and report clean-up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType


def union_aligned(*dfs: DataFrame) -> DataFrame:
    """Stack frames by column name; a column missing from a frame is NULL in its rows."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def fill_report_nulls(df: DataFrame, replace_missing: bool = True, text_fill: str = "0") -> DataFrame:
    """Report convention: NULL text becomes '0', NULL numbers 0, dates stay NULL.

    With ``replace_missing`` a text cell exactly 'missing' also becomes '0'.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            cond = c.isNull() | (c == "missing") if replace_missing else c.isNull()
            cols.append(F.when(cond, F.lit(text_fill)).otherwise(c).alias(f.name))
        elif isinstance(f.dataType, NumericType):
            cols.append(F.coalesce(c, F.lit(0).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType)):
            cols.append(c)
        else:
            cols.append(c)
    return df.select(*cols)


def replace_text(df: DataFrame, old: str, new: str) -> DataFrame:
    """Replace whole text cells equal to ``old`` by ``new`` in every string column."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            cols.append(F.when(c == old, F.lit(new)).otherwise(c).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)
