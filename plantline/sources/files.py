"""Reading extracts and planner tables from files with declared schemas.

Every field is first read as text under the table's declared field names, the null spellings
that text exports produce are mapped to NULL, and each column is then cast once to its declared
type. A value that cannot be cast stops the job with the column named, instead of quietly
becoming NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from plantline.schemas import REQUIRED, TABLES, MissingColumnError, all_text

# Text that exports write for a missing value.
NULL_SPELLINGS = ("nan", "None", "")


def null_spellings_to_null(c: str, spellings: Sequence[str] = NULL_SPELLINGS) -> Column:
    col = F.col(c)
    return F.when(col.isin(*spellings), F.lit(None).cast("string")).otherwise(col)


def cast_strict(c: str, dtype: DataType, label: str) -> Column:
    """Cast text column ``c`` to ``dtype``; a non-null value that does not convert raises."""
    if isinstance(dtype, StringType):
        return F.col(c)
    raw = F.col(c)
    converted = raw.try_cast(dtype)
    bad = raw.isNotNull() & converted.isNull()
    message = F.concat(F.lit(f"cannot cast {label}.{c} value '"), raw, F.lit(f"' to {dtype.simpleString()}"))
    return F.when(bad, F.raise_error(message).cast(dtype)).otherwise(converted)


def type_text_table(raw: DataFrame, table: str, schema: StructType | None = None,
                    required: Sequence[str] | None = None, nulls: Sequence[str] = NULL_SPELLINGS) -> DataFrame:
    """Turn an all-text frame into the table's declared types (strict casts); texts in ``nulls`` are NULL."""
    schema = TABLES[table] if schema is None else schema
    need = REQUIRED[table] if required is None else tuple(required)
    present = set(raw.columns)
    missing = [c for c in need if c not in present]
    if missing:
        raise MissingColumnError(f"table {table!r} lacks required column(s) {missing}")
    cleaned = raw.select(*[null_spellings_to_null(c, nulls).alias(c) for c in raw.columns])
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(cast_strict(f.name, f.dataType, table).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return cleaned.select(*cols)


def read_json_table(spark: SparkSession, paths: str | Sequence[str], table: str, multi_line: bool = False) -> DataFrame:
    """Load a JSON extract (JSON Lines by default, splittable) as the declared table.

    Fields are read as text with the declared names; absent fields are NULL.
    """
    reader = spark.read.schema(all_text(TABLES[table])).option("multiLine", multi_line).option("mode", "FAILFAST")
    raw = reader.json(paths if isinstance(paths, str) else list(paths))
    return type_text_table(raw, table)


def _csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of the first CSV file under ``path``."""
    first = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return first.columns


def read_csv_table(spark: SparkSession, path: str, table: str, schema: StructType | None = None,
                   required: Sequence[str] | None = None) -> DataFrame:
    """Load a planner table saved as CSV with a header line.

    Columns are matched by header name, so their order in the file does not matter. Spaces
    around values are kept; empty fields are NULL, and no other text is. A missing required column fails the job.
    """
    schema = TABLES[table] if schema is None else schema
    header = _csv_header(spark, path)
    need = REQUIRED[table] if required is None else tuple(required)
    missing = [c for c in need if c not in header]
    if missing:
        raise MissingColumnError(f"file {path!r} for table {table!r} lacks required column(s) {missing}")
    text_schema = StructType([_text_field(h) for h in header])
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .csv(path)
    )
    known = {f.name for f in schema.fields}
    return type_text_table(raw.select(*[c for c in header if c in known]), table, schema, need, nulls=("",))


def _text_field(name: str):
    from pyspark.sql.types import StructField

    return StructField(name, StringType(), True)
