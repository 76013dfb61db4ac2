"""Keep the monthly ontology usage table current as log files arrive.

Files are merged in batches in the order they were received (one batch per
UTC calendar period of ``received_at``; lines of files missing from
``log_files`` join the last batch).  After each batch the stored table holds
the usage of every file merged so far: counts only grow and keys never
disappear.

Storage under ``store_dir``:

* ``usage/v=<n>``        - the whole usage table after batch ``n``;
* ``merged_files/v=<n>`` - the files merged by batch ``n`` and how many lines each had;
* ``file_usage/v=<n>``   - what each of these files added to the usage table;
* ``commits``            - one row per committed batch (version, batch key).

A batch is committed when its commit row is appended, after all of its
tables are written.  A restarted job reads the commit log, skips every file
merged by a committed version and rewrites the versions of an interrupted
batch in full, so re-running a merged batch changes nothing, while files
that arrive later are merged in new versions.  If more lines of a merged file
arrive, the file is counted again, and its usage replaces what it added before.

Each run parses only lines of files that are new or have grown (found from
the ``file_id`` column alone): one distributed pass counts their usage per
(batch, year, month, ontology); each merge step then works on that small
staged table and the previous snapshot, never on the raw logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.columns import utc_date_of
from logtally.operators import aggregate
from logtally.plans.usage import USAGE_KEYS, counted_rows
from logtally.sources import tables
from logtally.sources.reports import USAGE_CSV_SCHEMA
from logtally.sources.storage import checkpoint_root, new_work_dir

# Batch key of lines whose file is not in log_files: after every real period.
LAST_BATCH = "9999-12"

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("batch", T.StringType()),
])


def _batch_key(received_at: str, period: str) -> F.Column:
    day = utc_date_of(received_at)
    if period == "month":
        return F.date_format(day, "yyyy-MM")
    if period == "day":
        return F.date_format(day, "yyyy-MM-dd")
    if period == "quarter":
        return F.concat(F.year(day).cast("string"), F.lit("-Q"), F.quarter(day).cast("string"))
    raise ValueError("period must be day, month or quarter")


def staged_batch_counts(lines: DataFrame, files: DataFrame, catalog: DataFrame, period: str = "month") -> DataFrame:
    """Usage per (batch, year, month, ontology) and per file, in one pass.

    Returns ``batch, file_id, year, month, ontology, count``; rows are
    pre-aggregated per file before they meet the file table.
    """
    per_file = aggregate.count_by(counted_rows(lines, catalog), ["file_id"] + USAGE_KEYS)
    keyed = files.select("file_id", _batch_key("received_at", period).alias("batch"))
    joined = per_file.join(keyed, on="file_id", how="left")
    return joined.select(F.coalesce("batch", F.lit(LAST_BATCH)).alias("batch"), "file_id", *USAGE_KEYS, "count")


def upsert_usage(spark: SparkSession, lines: DataFrame, files: DataFrame, catalog: DataFrame,
                 store_dir: str, period: str = "month") -> DataFrame:
    """Merge all not yet committed batches into the usage table in ``store_dir``.

    Returns the stored table after the last batch.
    """
    checkpoint_root(spark)
    commits_dir = store_dir + "/commits"
    spark.createDataFrame([], COMMIT_SCHEMA).write.mode("ignore").parquet(commits_dir)
    done = spark.read.schema(COMMIT_SCHEMA).parquet(commits_dir).agg(F.max("version").alias("version")).first()
    version = done["version"] if done["version"] is not None else 0

    arrived = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    taken_back = spark.createDataFrame([], "file_id long, " + USAGE_CSV_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " "))
    if version > 0:
        # In steady state these are a few files, small enough for Spark to
        # broadcast into the scan of the lines.
        merged_files = (spark.read.parquet(store_dir + "/merged_files").filter(F.col("v") <= F.lit(version))
                        .groupBy("file_id").agg(F.max("v").alias("v"), F.max("lines").alias("merged")))
        arrived = (arrived.join(merged_files, on="file_id", how="left")
                   .filter(F.col("merged").isNull() | (F.col("lines") > F.col("merged"))).checkpoint())
        lines = lines.join(arrived, on="file_id", how="left_semi")
        taken_back = spark.read.parquet(store_dir + "/file_usage").join(arrived, on=["file_id", "v"]).select("file_id", *USAGE_KEYS, "count")
    # A file counts as merged once its lines were there, not when it is listed.
    keyed = files.select("file_id", _batch_key("received_at", period).alias("batch"))
    file_batches = arrived.select("file_id", "lines").join(keyed, on="file_id", how="left")
    file_batches = file_batches.select("file_id", "lines", F.coalesce("batch", F.lit(LAST_BATCH)).alias("batch")).checkpoint()
    staged = staged_batch_counts(lines, files, catalog, period).checkpoint()
    taken_back = taken_back.join(file_batches, on="file_id").withColumn("count", -F.col("count")).checkpoint()

    batches = sorted(r["batch"] for r in file_batches.select("batch").distinct().collect())
    for batch in batches:
        previous = (usage_version(spark, store_dir, version) if version > 0
                    else spark.createDataFrame([], USAGE_CSV_SCHEMA))
        added = staged.filter(F.col("batch") == batch)
        delta = added.select(*USAGE_KEYS, "count").unionByName(taken_back.filter(F.col("batch") == batch).select(*USAGE_KEYS, "count"))
        merged = (previous.unionByName(delta).groupBy(*USAGE_KEYS)
                  .agg(F.sum("count").cast("bigint").alias("count")).select(*USAGE_KEYS, "count"))
        version += 1
        merged.write.mode("overwrite").parquet("%s/usage/v=%d" % (store_dir, version))
        added.select("file_id", *USAGE_KEYS, "count").write.mode("overwrite").parquet("%s/file_usage/v=%d" % (store_dir, version))
        (file_batches.filter(F.col("batch") == batch).select("file_id", "lines")
         .write.mode("overwrite").parquet("%s/merged_files/v=%d" % (store_dir, version)))
        spark.createDataFrame([(version, batch)], COMMIT_SCHEMA).write.mode("append").parquet(commits_dir)
    if version == 0:
        return spark.createDataFrame([], USAGE_CSV_SCHEMA)
    return usage_version(spark, store_dir, version)


def usage_version(spark: SparkSession, store_dir: str, version: int) -> DataFrame:
    """The stored usage table after the batch committed as ``version``."""
    return spark.read.schema(USAGE_CSV_SCHEMA).parquet("%s/usage/v=%d" % (store_dir, version))


def usage_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                 period: str = "quarter") -> DataFrame:
    """Monthly ontology usage kept current by merging file batches in arrival order.

    Every batch rewrites the small usage table, so a first load over years of files
    takes longer the shorter ``period`` is.
    """
    store_dir = store_dir or new_work_dir(spark, "usage_store")
    return upsert_usage(spark, tables.log_lines(spark, data_dir), tables.log_files(spark, data_dir),
                        tables.ontologies(spark, data_dir), store_dir, period)
