"""Jobs that find near-duplicate documents and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.llm import near_text, near_vectors, tables


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embedding vectors whose cosine is 0.95 or more."""
    return near_vectors.near_duplicate_vectors(tables.read(spark, data_dir, "embeddings"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_text.near_duplicates(tables.read(spark, data_dir, "documents"), words=3, percent=85)
