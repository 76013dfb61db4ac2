"""Job that reports secrets in documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import secrets, tables

#: Kinds whose spans are counted and summed up in the digest.
BASE_KINDS = ("assign", "access", "hex")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the base kinds."""
    marked = secrets.add_secret_spans(tables.read(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias("n_" + kind)

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return marked.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
