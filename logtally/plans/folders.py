"""Reports straight from delivered files: text logs and usage reports in CSV.

Every line of every file counts, plain or gzip, in sub-folders too.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.columns import contains_any, contains_none
from logtally.functions.grammar import BOT_TOKENS, STRICT_BOT_TOKENS
from logtally.operators import aggregate
from logtally.operators.components import materialise
from logtally.operators.filters import (
    OK_STATUS_FRAGMENT,
    ONTOLOGY_PATH_FRAGMENT,
    api_success,
    is_api,
    is_asset,
    keep_allow_listed,
    status_ok,
    well_formed,
)
from logtally.operators.parse import add_ontology_path, parse_records
from logtally.plans import merge
from logtally.plans.usage import USAGE_EXCLUDED, USAGE_KEYS
from logtally.sources import tables
from logtally.sources.reports import write_single_csv
from logtally.sources.storage import new_work_dir
from logtally.sources.text_logs import read_log_text

log = logging.getLogger(__name__)


def log_folder_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines of all text logs in a folder."""
    return read_log_text(spark, data_dir).agg(F.count(F.lit(1)).alias("count"))


def usage_and_line_count(lines: DataFrame, catalog: DataFrame) -> tuple[DataFrame, int]:
    """The monthly usage report and the number of all lines, in one pass over the text.

    Lines that the report cannot count are not parsed and form a group of their own.
    """
    possible = contains_any("value", [OK_STATUS_FRAGMENT]) & contains_any("value", [ONTOLOGY_PATH_FRAGMENT]) & contains_none("value", STRICT_BOT_TOKENS)
    records = add_ontology_path(parse_records(lines, skip=~possible))
    counted = status_ok() & contains_none("request", USAGE_EXCLUDED)
    keys = [F.when(counted, F.col(c)).alias(c) for c in USAGE_KEYS]
    groups = materialise(aggregate.count_by(records.select(counted.alias("counted"), *keys), ["counted", *USAGE_KEYS]))
    total = groups.agg(F.sum("count")).first()[0] or 0
    return keep_allow_listed(groups.filter("counted"), tables.allow_list(catalog)).select(*USAGE_KEYS, "count"), total


def log_folder_usage_report(spark: SparkSession, data_dir: str, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly ontology usage of all text logs in a folder, written as one CSV file.

    ``catalog_dir`` holds the ``ontologies`` table.  The number of lines is logged.
    """
    report, total = usage_and_line_count(read_log_text(spark, data_dir), tables.ontologies(spark, catalog_dir))
    log.info("%d lines in %s", total, data_dir)
    return write_single_csv(report, out_dir or new_work_dir(spark, "log_folder_usage"))


def traffic_figures(lines: DataFrame) -> DataFrame:
    """``report, year, month, count``: the line counts and the monthly traffic, in one pass.

    ``lines``, ``non_bot_lines`` and ``clean_requests`` are one row each; ``api`` has
    successful API requests by month number, ``ui`` those of the user interface by month.
    """
    strict, asset = contains_any("value", STRICT_BOT_TOKENS), is_asset()
    tests = {
        "lines": F.lit(True),
        "non_bot_lines": ~contains_any("value", BOT_TOKENS),
        "clean_requests": ~strict & well_formed() & ~asset,
        "api": ~strict & well_formed() & ~asset & api_success(),
        "ui": ~strict & ~asset & status_ok() & ~is_api(),
    }
    months = materialise(parse_records(lines, skip=strict).groupBy("year", "month").agg(*(F.count_if(F.coalesce(test, F.lit(False))).alias(name) for name, test in tests.items())))
    totals = months.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in list(tests)[:3]))
    none = F.lit(None).cast("int")
    parts = [totals.select(F.lit(c).alias("report"), none.alias("year"), none.alias("month"), F.col(c).alias("count")) for c in totals.columns]
    parts.append(months.filter("api > 0").groupBy("month").agg(F.sum("api").alias("count")).select(F.lit("api").alias("report"), none.alias("year"), "month", "count"))
    parts.append(months.filter("ui > 0").select(F.lit("ui").alias("report"), "year", "month", F.col("ui").alias("count")))
    return reduce(DataFrame.unionByName, parts)


def log_folder_traffic_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Line counts and monthly API and user-interface traffic of all text logs in a folder, as one CSV file."""
    return write_single_csv(traffic_figures(read_log_text(spark, data_dir)), out_dir or new_work_dir(spark, "log_folder_traffic"))


def usage_file_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage reports of several servers, a folder of CSV files, merged and ranked."""
    return merge.merged_usage_ranking_from_csv(spark, data_dir)
