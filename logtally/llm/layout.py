"""Jobs that search the vectors, and mix, place and pack the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import mixing, neighbours, packing, sharding, tables, top_scores

#: Weights that the sources take in turn.
SOURCE_WEIGHTS = [3, 1, 2]
SHARDS = ["shard-%03d" % k for k in range(256)]


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_scores.best_matches(tables.read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest of every twentieth vector, as far as the likeliest partitions hold them."""
    return neighbours.nearest_neighbours(tables.read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of 150% of all words takes from every document."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text", "source")
    return (mixing.add_copies(docs, SOURCE_WEIGHTS)
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, by its id."""
    return sharding.add_shard(tables.read(spark, data_dir, "documents").select("doc_id", "source"), "doc_id", SHARDS)


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The padded batch of every document, with words as tokens."""
    docs = tables.read(spark, data_dir, "documents")
    return packing.add_batches(docs.select("doc_id", mixing.word_count().alias("length")), F.col("length"))
