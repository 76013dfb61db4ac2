"""Structured Streaming versions of the running reports.

Sources are folders (or globs) of Parquet files that grow as log lines or
usage reports arrive.  Each job keeps its running state in a checkpoint
folder, so a stopped job restarts from its last committed micro-batch
without losing or double counting rows, and picks up files that arrived
meanwhile.

Running counts use complete output mode: the state holds one row per report
key (months x ontologies, or month numbers), which stays small however many
lines stream through, and every micro-batch republishes the whole result
table.  There is no watermark on purpose: a late line (an old date or a late
file) still counts toward its month, and the state is bounded by the key
space, not by time.  The jobs run with ``availableNow`` triggers: process
everything present, then stop; schedule them as often as fresh numbers are
needed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.columns import status_class, utc_log_seconds
from logtally.operators import aggregate
from logtally.operators.aggregate import merge_usage_counts
from logtally.operators.parse import ACCESS_FIELDS, parse_records
from logtally.plans.records import KEY_COLUMNS, route_lines
from logtally.plans.traffic import api_clean_requests, clean_requests
from logtally.plans.usage import counted_rows
from logtally.sources import tables
from logtally.sources.storage import matching_paths, new_work_dir, remove_folder

#: Result versions that a run keeps: the newest, and one that readers may still be reading.
KEPT_VERSIONS = 2


def table_glob(data_dir: str, name: str) -> str:
    """A glob naming exactly the table ``<data_dir>/<name>.parquet``; file
    streams read folders or globs, and the table may be a single file."""
    return "%s/%s.parque[t]" % (data_dir.rstrip("/"), name)


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log lines arriving as Parquet files (``file_id, line_no, value``)."""
    reader = spark.readStream.schema(tables.LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def usage_report_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-server usage report rows arriving as Parquet files."""
    reader = spark.readStream.schema(tables.SERVER_USAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def publish_running_result(running: DataFrame, work_dir: str) -> DataFrame:
    """Run a streaming aggregation until the source is drained; return the result table.

    State lives in ``<work_dir>/checkpoint``; every micro-batch writes the
    complete result as a new version, which ``latest_result`` finds once it is
    whole.  A micro-batch that fails before its commit is replayed with the same
    input on restart and writes the same version again.  A run removes its own older
    versions and leaves those of earlier runs alone, so each run adds two at most.
    """
    spark = running.sparkSession
    version = work_dir + "/result/version=%d"
    published = []
    spark.createDataFrame([], running.schema).write.mode("ignore").parquet(version % -1)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(version % batch_id)
        published.append(batch_id)
        if len(published) > KEPT_VERSIONS:
            remove_folder(spark, version % published.pop(0))

    query = (running.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", work_dir + "/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_result(spark, work_dir)


def latest_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """The newest result that ``publish_running_result`` has written to ``work_dir``.

    A version is a single file, so it is either there or not, and readers never
    see a part of one.  The newest is found by the names of the folders.
    """
    files = matching_paths(spark, work_dir + "/result/version=*/part-*")
    newest = max((int(re.search(r"/version=(-?\d+)/[^/]*$", path)[1]) for path in files), default=-1)
    return spark.read.parquet("%s/result/version=%d" % (work_dir, newest))


def run_ontology_usage(lines: DataFrame, catalog: DataFrame, work_dir: str) -> DataFrame:
    """Monthly ontology usage over a stream of lines; the catalog is static."""
    return publish_running_result(aggregate.count_by_month_ontology(counted_rows(lines, catalog)), work_dir)


def run_clean_request_count(lines: DataFrame, work_dir: str) -> DataFrame:
    """Running count of well-formed, non-bot, non-asset requests."""
    return publish_running_result(aggregate.count_rows(clean_requests(lines)), work_dir)


def run_api_monthly(lines: DataFrame, work_dir: str) -> DataFrame:
    """Running successful API requests per month number."""
    return publish_running_result(aggregate.count_by_month(api_clean_requests(lines)), work_dir)


def run_server_usage_merge(reports: DataFrame, work_dir: str) -> DataFrame:
    """Running sums of per-server usage reports per (year, month, ontology)."""
    return publish_running_result(merge_usage_counts(reports), work_dir)


def run_server_errors(lines: DataFrame, files: DataFrame, work_dir: str) -> DataFrame:
    """Running requests and server errors (status 500 to 599) per server and hour (UTC).

    Bots and static assets count, as they load a server too; lines without a
    valid time do not.  ``files`` is static and tells each line's server.
    """
    seconds = utc_log_seconds("date_time", "zone")
    timed = parse_records(lines).filter(F.col("matched") & seconds.isNotNull())
    hours = timed.select("file_id", "status", F.timestamp_seconds(F.floor(seconds / 3600) * 3600).alias("hour"))
    counts = (hours.join(files.select("file_id", "server_id"), on="file_id", how="left").groupBy("server_id", "hour")
              .agg(F.count(F.lit(1)).alias("requests"), F.count_if(status_class("status", "5")).alias("server_errors")))
    return publish_running_result(counts, work_dir)


def run_quarantine(lines: DataFrame, work_dir: str) -> DataFrame:
    """Append each arriving line to the records table or the quarantine.

    Both land in one Parquet table partitioned by micro-batch and kind; a
    replayed micro-batch overwrites only its own partitions, so no row is
    lost or repeated across restarts.  Returns the quarantined lines.
    """
    spark = lines.sparkSession
    out = work_dir + "/validated"
    routed = route_lines(lines)
    table_schema = T.StructType(routed.schema.fields + [T.StructField("batch", T.LongType())])
    spark.createDataFrame([], table_schema).write.mode("ignore").partitionBy("batch", "kind").parquet(out)

    def append(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch", "kind").parquet(out))

    query = (routed.writeStream.foreachBatch(append)
             .option("checkpointLocation", work_dir + "/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    written = spark.read.schema(table_schema).parquet(out)
    return written.filter(F.col("kind") == "quarantine").select(*KEY_COLUMNS, "value")


def quarantine_records(spark: SparkSession, work_dir: str) -> DataFrame:
    """The parsed valid lines appended by ``run_quarantine``."""
    written = spark.read.parquet(work_dir + "/validated")
    return written.filter(F.col("kind") == "records").select(*KEY_COLUMNS, *ACCESS_FIELDS)


def streaming_ontology_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ontology usage maintained from the log-line stream."""
    lines = line_stream(spark, table_glob(data_dir, tables.LOG_LINES))
    return run_ontology_usage(lines, tables.ontologies(spark, data_dir), new_work_dir(spark, "streaming_usage"))


def streaming_clean_request_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of cleaned requests from the log-line stream."""
    lines = line_stream(spark, table_glob(data_dir, tables.LOG_LINES))
    return run_clean_request_count(lines, new_work_dir(spark, "streaming_clean_count"))


def streaming_api_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful API requests per month number, from the log-line stream."""
    lines = line_stream(spark, table_glob(data_dir, tables.LOG_LINES))
    return run_api_monthly(lines, new_work_dir(spark, "streaming_api_monthly"))


def streaming_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and quarantine appended from the log-line stream; returns the quarantine."""
    lines = line_stream(spark, table_glob(data_dir, tables.LOG_LINES))
    return run_quarantine(lines, new_work_dir(spark, "streaming_quarantine"))


def streaming_server_usage_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sums of per-server usage reports from the report stream."""
    reports = usage_report_stream(spark, table_glob(data_dir, tables.SERVER_USAGE))
    return run_server_usage_merge(reports, new_work_dir(spark, "streaming_usage_merge"))


def streaming_server_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and server errors per server and hour, from the log-line stream."""
    lines = line_stream(spark, table_glob(data_dir, tables.LOG_LINES))
    return run_server_errors(lines, tables.log_files(spark, data_dir), new_work_dir(spark, "streaming_server_errors"))
