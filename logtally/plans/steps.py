"""Each cleaning step applied on its own to the whole line table.

Useful for looking at what one step keeps or drops: every function is a job
of ``(spark, data_dir)`` that runs only the steps a record needs before it
(parsing, for record filters) and then the step itself.  The steps are the
same functions the reports chain together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.filters import (
    drop_api,
    drop_bots,
    drop_bots_strict,
    drop_graph_requests,
    drop_static_assets,
    keep_allow_listed,
    keep_api_success,
    keep_status_ok,
    keep_well_formed,
)
from logtally.operators.aggregate import merge_usage_counts
from logtally.operators.parse import ACCESS_FIELDS, add_ontology_path, parse_access_log, parse_records
from logtally.plans.traffic import api_clean_requests
from logtally.sources import tables
from logtally.sources.reports import write_json_lines
from logtally.sources.storage import new_work_dir

KEYS = ["file_id", "line_no"]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_log(tables.log_lines(spark, data_dir))


def lines_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that mention neither ``bot`` nor ``crawler``."""
    return drop_bots(tables.log_lines(spark, data_dir))


def lines_without_bots_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that mention none of ``bot``, ``crawler``, ``root``, ``graph``."""
    return drop_bots_strict(tables.log_lines(spark, data_dir))


def line_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's logged stamp with its calendar month and year (NULL when
    the line does not parse or the date is impossible)."""
    records = parse_records(tables.log_lines(spark, data_dir))
    return records.select(*KEYS, "date_time", "month", "year")


def ontology_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's request with the ontology id and request type taken from it."""
    records = add_ontology_path(parse_records(tables.log_lines(spark, data_dir)))
    return records.select(*KEYS, "request", "ontology", "request_type")


def well_formed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access records with a request, a status and a valid month."""
    return keep_well_formed(_records(spark, data_dir))


def successful_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access records whose status is exactly ``200``."""
    return keep_status_ok(_records(spark, data_dir))


def api_success_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access records whose status contains ``200`` and whose request contains ``/api``."""
    return keep_api_success(_records(spark, data_dir))


def records_without_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access records whose request contains none of ``js``, ``img``, ``css``."""
    return drop_static_assets(_records(spark, data_dir))


def records_without_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access records whose request does not contain ``/graph``."""
    return drop_graph_requests(_records(spark, data_dir))


def ui_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access records whose request does not contain ``/api``."""
    return drop_api(_records(spark, data_dir))


def allow_listed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ontology-use records whose ontology is exactly an allow-listed id."""
    records = add_ontology_path(parse_records(tables.log_lines(spark, data_dir)))
    rows = records.select(*KEYS, *ACCESS_FIELDS, "ontology", "request_type")
    return keep_allow_listed(rows, tables.allow_list(tables.ontologies(spark, data_dir))).select(
        *KEYS, *ACCESS_FIELDS, "ontology", "request_type")


def merged_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-server usage reports added up per (year, month, ontology)."""
    return merge_usage_counts(tables.server_usage(spark, data_dir))


def api_records_as_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned API records written as JSON lines (one object per record)
    into a new folder, and read back from there."""
    out_dir = out_dir or new_work_dir(spark, "api_records")
    cleaned = api_clean_requests(tables.log_lines(spark, data_dir))
    return write_json_lines(cleaned.select(*KEYS, *ACCESS_FIELDS), out_dir)
