"""Reports that tie log lines to the files and servers they came from:
per-server load and usage, per-file statistics, repeated deliveries and late
arrivals.

Lines are aggregated per ``file_id`` before they meet ``log_files``: the join
then sees one row per (file, month, ...) instead of one per line, and Spark
broadcasts the file table or shuffles it, whichever its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.columns import utc_date_of
from logtally.operators import aggregate
from logtally.operators.components import materialise
from logtally.operators.parse import parse_records
from logtally.plans.merge import merged_ranking
from logtally.plans.traffic import clean_requests
from logtally.plans.usage import USAGE_KEYS, counted_rows
from logtally.sources import tables
from logtally.sources.reports import CSV_OPTIONS, USAGE_CSV_SCHEMA
from logtally.sources.storage import new_work_dir


def repeated_deliveries(files: DataFrame) -> DataFrame:
    """Files delivered more than once, each repeat pointing to the original.

    A delivery group is the files with the same path and checksum; its
    original is the earliest received, ties broken by the smaller file id.
    The original is a ``min`` per group, combined map-side.  It is saved before
    it is joined back, as Spark splits a join on a key with very many rows only
    if the other side is not an aggregate of the same query.
    """
    group = ["path", "checksum"]
    originals = materialise(files.groupBy(*group).agg(
        F.min(F.struct("received_at", "file_id")).getField("file_id").alias("original_file_id"),
        F.count(F.lit(1)).alias("_files")).filter(F.col("_files") > 1).drop("_files"))
    return (files.join(originals, on=group)
            .filter(F.col("file_id") != F.col("original_file_id"))
            .select("file_id", "path", "received_at", "original_file_id"))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated file deliveries with their original file id."""
    return repeated_deliveries(tables.log_files(spark, data_dir))


def dedup_ontology_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ontology usage without repeated deliveries and repeated rows.

    Lines of repeat files are dropped and one row is kept per
    (file_id, line_no).  Rows with equal (file_id, line_no) are copies, so
    the de-duplication is a hash ``distinct`` over the counted rows' small
    key tuple, after every filter, with duplicates dropped map-side first.
    """
    repeats = repeated_deliveries(tables.log_files(spark, data_dir)).select("file_id")
    rows = counted_rows(tables.log_lines(spark, data_dir), tables.ontologies(spark, data_dir))
    rows = rows.join(repeats, on="file_id", how="left_anti")
    rows = rows.select("file_id", "line_no", *USAGE_KEYS).distinct()
    return aggregate.count_by_month_ontology(rows)


def file_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, distinct line numbers, unparseable rows and
    the first and last valid logged date.

    Line numbers are collected as bits, one bitmap per file and range of
    numbers, so that no row per line is shuffled.
    """
    records = parse_records(tables.log_lines(spark, data_dir))
    ranges = records.groupBy("file_id", F.bitmap_bucket_number("line_no").alias("_range")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bitmap_construct_agg(F.bitmap_bit_position("line_no")).alias("_lines"),
        F.count_if(~F.col("matched")).alias("unmatched"),
        F.min("log_date").alias("first_date"),
        F.max("log_date").alias("last_date"),
    )
    return ranges.groupBy("file_id").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.bitmap_count("_lines")).alias("lines"),
        F.sum("unmatched").alias("unmatched"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def covered_days(lines: DataFrame, files: DataFrame, percent: int = 5) -> DataFrame:
    """``server_id, log_date``: the days for which a server's logs are there.

    A file covers the dates that at least ``percent`` of its dated lines carry,
    so that a few stray old lines cover nothing; a server is covered on the
    dates of its files.  Repeated rows count once: line numbers are collected
    as bits, as in ``file_line_stats``.
    """
    dated = parse_records(lines).filter(F.col("log_date").isNotNull())
    ranges = dated.groupBy("file_id", "log_date", F.bitmap_bucket_number("line_no").alias("_range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("line_no")).alias("_lines"))
    per_day = ranges.groupBy("file_id", "log_date").agg(F.sum(F.bitmap_count("_lines")).alias("lines"))
    in_file = F.sum("lines").over(Window.partitionBy("file_id"))
    covering = per_day.withColumn("_all", in_file).filter(F.col("lines") * 100 >= F.col("_all") * percent)
    return covering.join(files.select("file_id", "server_id"), on="file_id").select("server_id", "log_date").distinct()


def log_coverage_gaps(spark: SparkSession, data_dir: str, percent: int = 5) -> DataFrame:
    """Runs of days between a server's first and last logged day without its logs."""
    covered = covered_days(tables.log_lines(spark, data_dir), tables.log_files(spark, data_dir), percent)
    before = F.lag("log_date").over(Window.partitionBy("server_id").orderBy("log_date"))
    return (covered.withColumn("_before", before)
            .select("server_id", F.date_add("_before", 1).alias("first_day"), F.date_sub("log_date", 1).alias("last_day"),
                    (F.datediff("log_date", "_before") - 1).cast("bigint").alias("days"))
            .filter(F.col("days") > 0))


def server_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines and grammar-matching lines per web server and calendar month."""
    records = parse_records(tables.log_lines(spark, data_dir))
    per_file = records.groupBy("file_id", "year", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("matched")).alias("matched"))
    files = tables.log_files(spark, data_dir).select("file_id", "server_id")
    per_server = (per_file.join(files, on="file_id", how="left")
                  .groupBy("server_id", "year", "month")
                  .agg(F.sum("lines").cast("bigint").alias("lines"), F.sum("matched").cast("bigint").alias("matched")))
    hosts = tables.servers(spark, data_dir).select("server_id", "host_name")
    return (per_server.join(hosts, on="server_id", how="left")
            .select("server_id", "host_name", "year", "month", "lines", "matched"))


def usage_by_server(lines: DataFrame, files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly ontology usage per server (NULL server for unknown files)."""
    per_file = aggregate.count_by(counted_rows(lines, catalog), ["file_id"] + USAGE_KEYS)
    joined = per_file.join(files.select("file_id", "server_id"), on="file_id", how="left")
    return (joined.groupBy("server_id", *USAGE_KEYS).agg(F.sum("count").cast("bigint").alias("count"))
            .select("server_id", *USAGE_KEYS, "count"))


def server_ontology_usage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monthly usage report separately for each server, written as one
    CSV file with a header row per server (``server_id=N`` folders, earlier
    output replaced) and returned from there."""
    out_dir = out_dir or new_work_dir(spark, "server_ontology_usage")
    report = usage_by_server(tables.log_lines(spark, data_dir), tables.log_files(spark, data_dir),
                             tables.ontologies(spark, data_dir))
    (report.repartition("server_id").write.mode("overwrite").partitionBy("server_id")
     .options(**CSV_OPTIONS).csv(out_dir))
    schema = T.StructType(USAGE_CSV_SCHEMA.fields + [T.StructField("server_id", T.IntegerType())])
    written = spark.read.schema(schema).options(**CSV_OPTIONS).csv(out_dir)
    return written.select("server_id", *USAGE_KEYS, "count")


def usage_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage that servers reported, beside the usage counted in their logs.

    One row per server, month and ontology of either side, with the difference
    (reported minus counted), also where it is 0.
    """
    keys = ["server_id", *USAGE_KEYS]
    none = F.lit(0).cast("bigint")
    reported = tables.server_usage(spark, data_dir).select(
        *keys, F.lit(1).alias("report_rows"), F.coalesce("count", none).alias("reported"), none.alias("counted"))
    counted = usage_by_server(tables.log_lines(spark, data_dir), tables.log_files(spark, data_dir), tables.ontologies(spark, data_dir))
    both = reported.unionByName(counted.select(*keys, F.lit(0).alias("report_rows"), none.alias("reported"), F.col("count").alias("counted")))
    return (both.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("report_rows", "reported", "counted")))
            .withColumn("difference", F.col("reported") - F.col("counted")))


def logs_to_merged_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw logs to the ranking: per-server usage merged across servers
    and ranked within each month number."""
    per_server = usage_by_server(tables.log_lines(spark, data_dir), tables.log_files(spark, data_dir),
                                 tables.ontologies(spark, data_dir))
    return merged_ranking(per_server)


def late_usage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: counted rows, how many arrived in files received
    after the month ended (UTC), and the latest arrival."""
    rows = counted_rows(tables.log_lines(spark, data_dir), tables.ontologies(spark, data_dir))
    rows = rows.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    per_file = aggregate.count_by(rows, ["file_id", "year", "month"])
    files = tables.log_files(spark, data_dir).select("file_id", "received_at")
    joined = per_file.join(files, on="file_id", how="inner")
    arrival = utc_date_of("received_at")
    late = (F.year(arrival) * 12 + F.month(arrival)) > (F.col("year") * 12 + F.col("month"))
    return joined.groupBy("year", "month").agg(
        F.sum("count").cast("bigint").alias("rows"),
        F.sum(F.when(late, F.col("count")).otherwise(F.lit(0))).cast("bigint").alias("late"),
        F.max("received_at").alias("latest_arrival"),
    )


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned requests per server, local weekday (1 = Monday) and local hour.

    For capacity planning: lines are counted per file first, then attributed
    to the file's server (NULL for unknown files).
    """
    rows = clean_requests(tables.log_lines(spark, data_dir))
    hour = F.substring("date_time", 13, 2).try_cast("int")
    rows = rows.select("file_id", (F.weekday("log_date") + 1).alias("weekday"), F.when(hour.between(0, 23), hour).alias("hour"))
    per_file = aggregate.count_by(rows, ["file_id", "weekday", "hour"], name="requests")
    files = tables.log_files(spark, data_dir).select("file_id", "server_id")
    return (per_file.join(files, on="file_id", how="left")
            .groupBy("server_id", "weekday", "hour").agg(F.sum("requests").cast("bigint").alias("requests"))
            .select("server_id", "weekday", "hour", "requests"))


def usage_by_server_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ontology usage per server role (``api_ui``, ``mirror``,
    ``retired``; NULL for files or servers missing from the tables), to see
    how much traffic the mirrors absorb."""
    per_server = usage_by_server(tables.log_lines(spark, data_dir), tables.log_files(spark, data_dir),
                                 tables.ontologies(spark, data_dir))
    roles = tables.servers(spark, data_dir).select("server_id", "role")
    return (per_server.join(roles, on="server_id", how="left")
            .groupBy("year", "month", "role").agg(F.sum("count").cast("bigint").alias("count"),
                                                  F.count_distinct("ontology").alias("ontologies"))
            .select("year", "month", "role", "count", "ontologies"))
