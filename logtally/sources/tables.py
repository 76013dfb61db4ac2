"""Loaders for the log tables kept as Parquet in one folder.

Each table is ``<data_dir>/<name>.parquet``.  Reads are lazy; Catalyst prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw log lines: one row per line of a delivered log file.
LOG_LINES = "log_lines"
# One row per delivered log file.
LOG_FILES = "log_files"
# One row per web server.
SERVERS = "servers"
# The ontology catalog, with the allow-list flag.
ONTOLOGIES = "ontologies"
# Monthly usage reports delivered by other servers.
SERVER_USAGE = "server_usage"
# Manual reviews of client addresses.
CLIENT_LABELS = "client_labels"

LINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

LOG_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("server_id", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("rotated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("checksum", T.StringType()),
])

SERVERS_SCHEMA = T.StructType([
    T.StructField("server_id", T.IntegerType()),
    T.StructField("host_name", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("utc_offset", T.StringType()),
    T.StructField("log_format", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

ONTOLOGIES_SCHEMA = T.StructType([
    T.StructField("ontology_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("listed", T.BooleanType()),
    T.StructField("added_on", T.DateType()),
    T.StructField("retired_on", T.DateType()),
    T.StructField("domain", T.StringType()),
])

CLIENT_LABELS_SCHEMA = T.StructType([
    T.StructField("client", T.StringType()),
    T.StructField("automated", T.BooleanType()),
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

SERVER_USAGE_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("server_id", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("ontology", T.StringType()),
    T.StructField("count", T.LongType()),
])


# Fixed schemas of the log tables: reads skip schema inference and always
# see the same types.
SCHEMAS = {
    LOG_LINES: LINE_SCHEMA,
    LOG_FILES: LOG_FILES_SCHEMA,
    SERVERS: SERVERS_SCHEMA,
    ONTOLOGIES: ONTOLOGIES_SCHEMA,
    SERVER_USAGE: SERVER_USAGE_SCHEMA,
    CLIENT_LABELS: CLIENT_LABELS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return "%s/%s.parquet" % (data_dir.rstrip("/"), name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table by name, with its fixed schema when it is one of the log tables."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_LINES)


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_FILES)


def servers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SERVERS)


def ontologies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ONTOLOGIES)


def server_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SERVER_USAGE)


def client_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLIENT_LABELS)


def allow_list(catalog: DataFrame) -> DataFrame:
    """The ids that usage reports count: ``ontology_id`` of listed rows, as ``ontology``."""
    return catalog.filter(F.col("listed")).select(F.col("ontology_id").alias("ontology"))
