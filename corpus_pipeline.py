"""From raw documents to token pieces, in five stages.

Each stage takes the documents that the one before it kept. The order puts cheap filters first, so that
the costlier ones see fewer documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantline.llm import decontamination, exact_dedup, near_dedup, piece_sampling, quality
from plantline.llm.storage import BENCHMARK_COLUMNS, LABEL_COLUMNS, documents, read, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, read(spark, folder, "labels", LABEL_COLUMNS))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with equal text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with similar text."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote benchmark items."""
    return decontamination.drop_contaminated(docs, read(spark, folder, "benchmark", BENCHMARK_COLUMNS))


def to_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode documents as sampled pieces and check that they decode to the same text."""
    return piece_sampling.encode_pieces(docs, piece_sampling.model_path()).select("row.*", "ids", "lossless").drop("text")


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_copies),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each one reads what the one before it wrote."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
