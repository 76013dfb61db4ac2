"""Report sinks and the per-server usage CSV format.

Sinks are the only places that run Spark actions in the batch reports.  Each
writer returns the written data read back with a fixed schema, so callers get
the stored result without recomputing the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Per-server monthly usage as exchanged between servers: a CSV file with the
# header year,month,ontology,count.  Counts are 64-bit: a busy month exceeds
# 2^31 requests, and a 32-bit schema would silently read such a count as NULL.
USAGE_CSV_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("ontology", T.StringType()),
    T.StructField("count", T.LongType()),
])

# A header row, and texts exactly as they are: by default the writer strips blanks.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_usage_csv(spark: SparkSession, path) -> DataFrame:
    """Read per-server usage CSV files (a file, folder, glob or list of them).

    The schema is fixed, never inferred.  An empty field reads as NULL.
    """
    reports = spark.read.schema(USAGE_CSV_SCHEMA).options(**CSV_OPTIONS).option("recursiveFileLookup", True).csv(path)
    return reports.select(*USAGE_CSV_SCHEMA.fieldNames())


def write_single_csv(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Replace ``path`` with one CSV file with a header row; return it read back.

    For reports (aggregated, small): ``repartition(1)`` keeps the upstream
    aggregation parallel and only moves the finished rows into one task.
    """
    df.repartition(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    spark = df.sparkSession
    return spark.read.schema(schema or df.schema).options(**CSV_OPTIONS).csv(path)


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per row into a new folder; fail if it exists.

    Returns the written rows read back with the same schema.
    """
    df.write.mode("errorifexists").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_parquet_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a records table as Parquet and return it read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
