"""How many clients two months have in common, from small stored summaries.

A month's clients are kept as a Theta sketch, whose size has a fixed limit.  Later lines
are merged into the stored sketches, and months are compared by the sketches alone.

``store_dir/v=<n>`` holds all summaries after the ``n``-th update, complete once its
``_SUCCESS`` file exists; an interrupted update is written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.plans.traffic import clean_requests
from logtally.sources import tables
from logtally.sources.storage import new_work_dir

#: 2^15 hashes a sketch: a relative standard error of 0.6%.
LOG_HASHES = 15
SUMMARY_SCHEMA = "year int, month int, clients binary"


def month_summaries(lines: DataFrame) -> DataFrame:
    """``year, month, clients``: a sketch of the addresses with cleaned requests in every month."""
    known = clean_requests(lines).filter(F.col("remote_ip") != "")
    return known.groupBy("year", "month").agg(F.theta_sketch_agg("remote_ip", LOG_HASHES).alias("clients"))


def add_lines(spark: SparkSession, lines: DataFrame, store_dir: str, version: int) -> DataFrame:
    """Merge ``lines`` into the summaries of the version before, and store them as ``version`` (from 1).

    Earlier lines are not read again, and lines that were merged before change nothing.
    """
    summaries = month_summaries(lines)
    if version > 1:
        summaries = summaries.unionByName(read_summaries(spark, store_dir, version - 1))
    merged = summaries.groupBy("year", "month").agg(F.theta_union_agg("clients", LOG_HASHES).alias("clients"))
    merged.write.mode("overwrite").parquet("%s/v=%d" % (store_dir, version))
    return read_summaries(spark, store_dir, version)


def read_summaries(spark: SparkSession, store_dir: str, version: int) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet("%s/v=%d" % (store_dir, version))


def shared_clients(summaries: DataFrame) -> DataFrame:
    """Estimated clients of every two months, the earlier one first, and of both."""
    one, other = (summaries.select(*(F.col(c).alias("%s_%s" % (c, side)) for c in ("year", "month", "clients"))) for side in "ab")
    earlier = F.struct("year_a", "month_a") < F.struct("year_b", "month_b")
    both = F.theta_sketch_estimate(F.theta_intersection("clients_a", "clients_b"))
    return one.join(other, earlier).select(
        "year_a", "month_a", "year_b", "month_b", F.theta_sketch_estimate("clients_a").alias("clients_a"),
        F.theta_sketch_estimate("clients_b").alias("clients_b"), both.alias("clients_both"))


def client_overlap_over_time(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Clients that any two months have in common, estimated within 5%."""
    store_dir = store_dir or new_work_dir(spark, "month_clients")
    return shared_clients(add_lines(spark, tables.log_lines(spark, data_dir), store_dir, 1))
