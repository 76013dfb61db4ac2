"""Cross-server merge: add up per-server monthly usage reports and rank
ontologies within each month.

Per-server reports arrive as CSV files (header ``year,month,ontology,count``)
or as the ``server_usage`` table.  Sums ignore NULL counts and are NULL only
when every count of a group is NULL; NULL keys form their own groups and
ontology ids are compared exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.aggregate import merge_usage_counts
from logtally.operators.ranking import sort_usage, usage_percent_rank
from logtally.operators.ranking import usage_top_decile as top_decile
from logtally.sources import tables
from logtally.sources.reports import read_usage_csv, write_parquet_table, write_single_csv
from logtally.sources.storage import new_work_dir

def merged_ranking(usage: DataFrame, partition: Sequence[str] = ("month",)) -> DataFrame:
    """Sum per (year, month, ontology) and rank by requests within ``partition``.

    The default partition is the month number alone, pooling years.
    """
    return usage_percent_rank(merge_usage_counts(usage), partition)


def _server_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.server_usage(spark, data_dir).select("year", "month", "ontology", "count")


def load_server_usage(spark: SparkSession, csv_path) -> DataFrame:
    """Per-server usage rows from CSV files, fixed schema, repeats kept."""
    return read_usage_csv(spark, csv_path)


def merged_usage_ranking_from_csv(spark: SparkSession, csv_path, out_dir: str | None = None) -> DataFrame:
    """Merge per-server CSV reports and rank ontologies within each month.

    Reads the reports with a fixed schema (64-bit counts), writes the merged
    sums as one CSV file with a header row (replacing ``out_dir``), ranks the
    sums by month and returns them ordered by month, requests descending, then
    year and ontology.  CSV does not tell an empty id from a missing one, so
    the ranking uses the sums themselves.
    """
    merged = write_parquet_table(merge_usage_counts(load_server_usage(spark, csv_path)), new_work_dir(spark, "merged_sums"))
    write_single_csv(merged, out_dir or new_work_dir(spark, "merged_usage"))
    return sort_usage(usage_percent_rank(merged))


def merged_usage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ``server_usage`` table and rank within each month number."""
    return sort_usage(merged_ranking(_server_usage(spark, data_dir)))


def calendar_month_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the merged ranking, but ranked within each calendar month (years apart)."""
    return merged_ranking(_server_usage(spark, data_dir), ("year", "month"))


def usage_top_decile(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """The top tenth of ontologies by merged requests within each month."""
    return top_decile(merged_ranking(_server_usage(spark, data_dir)), threshold)
