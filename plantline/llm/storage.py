"""Reading corpus tables and keeping intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantline.session import scratch_path

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
PAGE_COLUMNS = "page_id long, url string, html string"
BENCHMARK_COLUMNS = "item_id long, text string"
LABEL_COLUMNS = "doc_id long, quality int, toxic int"


def read(spark: SparkSession, folder: str, table: str, columns: str) -> DataFrame:
    """One corpus table, stored as ``folder/table.parquet``."""
    return spark.read.schema(columns).parquet(f"{folder.rstrip('/')}/{table}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "documents", DOCUMENT_COLUMNS)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the written table.

    Later steps read the files, so nothing before them runs again, whichever executor is lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
