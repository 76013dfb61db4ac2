"""Load delivered access-log text files into the line table.

Files land as ``<landing>/<file_id>/<name>``, plain text or gzip (by the
``.gz`` suffix).  Each line becomes a row ``file_id, line_no, value``:
``file_id`` from the folder, ``line_no`` the 1-based position in the file,
``value`` the line without its ``\\n`` (empty lines kept, ``\\r`` kept, no
trimming).

Line numbers are computed without funnelling a file through one task.  The
text is read once and saved with each row's place in its input split; each
split counts its rows, a running sum over the counts of a file's splits gives
each split's first line number, and every row adds its position inside the
split (rows of a split are contiguous and in order within their scan
partition).  As the splits are those of the one scan that was saved, a later
scan that cut the files elsewhere could not lose lines.

The loader is a Structured Streaming job over the landing folder: the file
source's checkpoint records every file it has taken, so a restart skips
loaded files and picks up new ones, and each micro-batch replaces only its
own partition of the line table, so a replayed micro-batch neither loses nor
doubles lines.  A manifest of loaded files is kept beside the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.operators.components import materialise
from logtally.sources.storage import new_work_dir

LINE_TABLE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("batch", T.LongType()),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("batch", T.LongType()),
])


def _with_file_positions(text: DataFrame) -> DataFrame:
    return text.select("value", F.col("_metadata.file_path").alias("file_path"),
                       F.col("_metadata.file_block_start").alias("block_start"))


def file_id_of(file_path: str) -> F.Column:
    """The numeric folder name that holds a delivered file (NULL otherwise)."""
    return F.regexp_extract(file_path, r"/([0-9]+)/[^/]+$", 1).try_cast("bigint")


def number_lines(text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number the lines of a text scan (``value, file_path, block_start``).

    Must be applied directly to the scan, before any shuffle.  Saves the scan
    in the session's checkpoint folder.  Returns the lines, ``file_id, line_no,
    value``, and the files, ``file_id, file_path, lines``.
    """
    saved = new_work_dir(text.sparkSession, "text_lines")
    text.withColumn("_row", F.monotonically_increasing_id()).write.parquet(saved)
    rows = text.sparkSession.read.parquet(saved)
    splits = materialise(rows.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row")))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.withColumn("_first_line", F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1)
    line_no = (F.col("_first_line") + F.col("_row") - F.col("_first_row")).cast("int")
    file_id = file_id_of("file_path").alias("file_id")
    numbered = rows.join(starts, on=["file_path", "block_start"]).select(file_id, line_no.alias("line_no"), "value")
    return numbered, splits.groupBy("file_path").agg(F.sum("_n").alias("lines")).select(file_id, "file_path", "lines")


def read_log_text(spark: SparkSession, paths) -> DataFrame:
    """Raw lines of text log files (a file, folder with all in it, glob or list), one row per
    line in a ``value`` column; plain or gzip; only ``\n`` ends a line."""
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(paths)


def read_log_files(spark: SparkSession, paths) -> DataFrame:
    """Numbered lines of plain or gzip log files (a batch read)."""
    text = spark.read.option("lineSep", "\n").text(paths)
    return number_lines(_with_file_positions(text))[0]


def ingest_log_files(spark: SparkSession, landing: str, table_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Load every file under ``landing/<file_id>/`` into the line table.

    The table lives in ``<table_dir>/lines`` (partitioned by micro-batch),
    the manifest of loaded files in ``<table_dir>/loaded_files`` and the
    stream's progress in ``<table_dir>/checkpoint``.  Runs until every file
    present is loaded and returns the whole line table.  Call again with the
    same ``table_dir`` to load files that arrived later.
    """
    lines_dir, manifest_dir = table_dir + "/lines", table_dir + "/loaded_files"
    for path, schema in ((lines_dir, LINE_TABLE_SCHEMA), (manifest_dir, MANIFEST_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy("batch").parquet(path)
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arriving = _with_file_positions(reader.load(landing.rstrip("/") + "/*/*"))

    def load(batch: DataFrame, batch_id: int) -> None:
        numbered, loaded = number_lines(batch)
        for rows, schema, path in ((numbered, LINE_TABLE_SCHEMA, lines_dir), (loaded, MANIFEST_SCHEMA, manifest_dir)):
            (rows.withColumn("batch", F.lit(batch_id).cast("bigint")).select(*schema.fieldNames()).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))

    query = (arriving.writeStream.foreachBatch(load)
             .option("checkpointLocation", table_dir + "/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return line_table(spark, table_dir)


def line_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The loaded lines: ``file_id, line_no, value``."""
    return spark.read.schema(LINE_TABLE_SCHEMA).parquet(table_dir + "/lines").select("file_id", "line_no", "value")


def loaded_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """The manifest of loaded files: ``file_id, file_path, lines, batch``."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(table_dir + "/loaded_files")
