"""Jobs that score every document with a model learnt from the labelled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import language, quality, tables, toxicity


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; good from 0.3 on."""
    docs, labels = (tables.read(spark, data_dir, name) for name in ("documents", "labels"))
    model = quality.fit_quality(docs, labels.where(~tables.held_out()))
    return _decided(quality.add_quality(docs.select("doc_id", "text"), model), 0.3)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; toxic from 0.5 on."""
    docs, labels = (tables.read(spark, data_dir, name) for name in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels.where(~tables.held_out()))
    return _decided(toxicity.add_toxicity(docs.select("doc_id", "text"), model), 0.5)


def _decided(scored: DataFrame, cut: float) -> DataFrame:
    return scored.select("doc_id", tables.held_out().alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = tables.read(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(~tables.held_out()).select("text", "lang"))
    marked = language.add_language(docs.select("doc_id", "text"), model)
    return marked.select("doc_id", tables.held_out().alias("held_out"), "lang_pred", "score")
