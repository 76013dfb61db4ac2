"""From raw documents to training batches, one stage after the other.

``run`` writes every stage's documents to the session's checkpoint folder before the next
stage reads them, so that a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import mixing, near_text, packing, quality, secrets, tables
from logtally.sources.storage import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below 0.3."""
    model = quality.fit_quality(docs, tables.read(spark, sf_dir, "labels"))
    whole = docs.select("text", F.struct("*").alias("whole"))  # so that no column can clash with the score
    return quality.add_quality(whole, model).where("score >= 0.3").select("whole.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates.

    Rows are told apart by numbers of their own, as a doc_id may be missing or repeated.
    """
    path = new_work_dir(spark, "numbered")  # written, so that every later read sees the same numbers
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("whole")).write.parquet(path)
    numbered = spark.read.parquet(path)
    path = new_work_dir(spark, "repeated")  # a file tells Spark its size, so that it can choose the join
    near_text.near_duplicates(numbered.select(F.col("row").alias("doc_id"), "whole.text")).where("NOT kept").select(F.col("doc_id").alias("row")).write.parquet(path)
    return numbered.join(spark.read.parquet(path), "row", "left_anti").select("whole.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; no document goes."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as its source's share of the mix asks for."""
    return mixing.mixed(docs, weights=[3, 1, 2])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents into padded batches of at most 16,384 words; only a longer document exceeds that, in a batch of its own."""
    return packing.add_batches(docs, mixing.word_count())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
