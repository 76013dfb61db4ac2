"""Traffic reports over raw log lines: line counts, cleaned request counts,
monthly API and user-interface traffic, and the row counts of each stage.

Each job takes ``(spark, data_dir)`` and reads ``<data_dir>/log_lines.parquet``;
the DataFrame-level functions take the lines table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.columns import contains_none
from logtally.functions.grammar import API_TOKEN, ASSET_TOKENS, BOT_TOKENS, OK_STATUS, SEARCH_TOKEN, STRICT_BOT_TOKENS
from logtally.operators import aggregate
from logtally.operators.filters import (
    OK_STATUS_FRAGMENT,
    api_success,
    drop_bots_strict,
    drop_static_assets,
    is_asset,
    keep_api_success,
    keep_lines_containing,
    keep_well_formed,
    raw_line_mentions,
    status_ok,
)
from logtally.operators.parse import ACCESS_FIELDS, parse_records
from logtally.operators.ranking import top_k_with_ties
from logtally.sources import tables
from logtally.sources.reports import write_json_lines
from logtally.sources.storage import new_work_dir


def clean_requests(lines: DataFrame) -> DataFrame:
    """Well-formed, non-bot, non-asset requests of any status.

    Strict bot filter on the raw line, parse, month present, no ``js``,
    ``img`` or ``css`` in the request.
    """
    return drop_static_assets(keep_well_formed(parse_records(drop_bots_strict(lines))))


def api_clean_requests(lines: DataFrame) -> DataFrame:
    """Cleaned API requests: as ``clean_requests``, status containing ``200``
    and a request containing ``/api``.  Both imply substrings of the raw line,
    tested before the parse so other lines skip the regex."""
    lines = keep_lines_containing(drop_bots_strict(lines), [OK_STATUS, API_TOKEN])
    return drop_static_assets(keep_well_formed(keep_api_success(parse_records(lines))))


def ui_clean_requests(lines: DataFrame) -> DataFrame:
    """Successful user-interface requests: strict bot filter, status exactly
    ``200``, no asset token and no ``/api`` in the request.  No month test."""
    records = parse_records(keep_lines_containing(drop_bots_strict(lines), [OK_STATUS_FRAGMENT]))
    return records.filter(status_ok() & contains_none("request", ASSET_TOKENS + (API_TOKEN,)))


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of log lines: repeats, empty and unparseable lines included."""
    return aggregate.count_rows(tables.log_lines(spark, data_dir))


def non_bot_lines(lines: DataFrame) -> DataFrame:
    """One row: all lines, and lines without ``bot`` or ``crawler``."""
    return aggregate.stage_counts(lines, [("without_bots", ~raw_line_mentions(lines, BOT_TOKENS))])


def non_bot_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after dropping lines that mention ``bot`` or ``crawler``."""
    return non_bot_lines(tables.log_lines(spark, data_dir))


def clean_request_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed requests of any status, without bots and static assets."""
    return aggregate.count_rows(clean_requests(tables.log_lines(spark, data_dir)))


def api_monthly_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Successful, cleaned API requests per month number, years pooled.

    The cleaned rows are written as JSON lines to a new folder (the job fails
    if it exists); the monthly counts are then taken from the written rows,
    so the raw logs are parsed once.
    """
    out_dir = out_dir or new_work_dir(spark, "api_cleaned_requests")
    cleaned = api_clean_requests(tables.log_lines(spark, data_dir))
    carried = [c for c in ("file_id", "line_no") if c in cleaned.columns]
    written = write_json_lines(cleaned.select(*carried, *ACCESS_FIELDS), out_dir)
    return aggregate.count_by_month(written)


def api_calendar_monthly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful, cleaned API requests per calendar month, years kept apart."""
    return aggregate.count_by_year_month(api_clean_requests(tables.log_lines(spark, data_dir)))


def api_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each stage of the monthly API report."""
    return api_stages(tables.log_lines(spark, data_dir))


def api_stages(lines: DataFrame) -> DataFrame:
    """Total, without bots, included (successful API) and cleaned rows.

    Bot lines only count towards the total, so they are not parsed."""
    records = parse_records(lines, skip=raw_line_mentions(lines, STRICT_BOT_TOKENS))
    return aggregate.stage_counts(records, [
        ("without_bots", ~raw_line_mentions(records, STRICT_BOT_TOKENS)),
        ("included", api_success()),
        ("cleaned", F.col("month").isNotNull() & contains_none("request", ASSET_TOKENS)),
    ])


def ui_monthly_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Successful user-interface requests per calendar month.

    Rows with no valid date form a NULL group.  The result is written as JSON
    lines to a new folder (the job fails if it exists) and returned from there.
    """
    out_dir = out_dir or new_work_dir(spark, "ui_monthly_requests")
    report = aggregate.count_by_year_month(ui_clean_requests(tables.log_lines(spark, data_dir)))
    return write_json_lines(report, out_dir)


def ui_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each stage of the monthly user-interface report."""
    return ui_stages(tables.log_lines(spark, data_dir))


def ui_stages(lines: DataFrame) -> DataFrame:
    """Total, without bots, included (status 200) and cleaned (non-API, non-asset) rows.

    Bot lines only count towards the total, so they are not parsed."""
    records = parse_records(lines, skip=raw_line_mentions(lines, STRICT_BOT_TOKENS))
    return aggregate.stage_counts(records, [
        ("without_bots", ~raw_line_mentions(records, STRICT_BOT_TOKENS)),
        ("included", status_ok()),
        ("cleaned", contains_none("request", ASSET_TOKENS + (API_TOKEN,))),
    ])


def status_code_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-bot lines per calendar month and status text (``''`` when unparsed)."""
    records = parse_records(drop_bots_strict(tables.log_lines(spark, data_dir)))
    return aggregate.count_by(records, ["year", "month", "status"])


def static_asset_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed static-asset requests that cleaning removes, per calendar month."""
    records = keep_well_formed(parse_records(drop_bots_strict(tables.log_lines(spark, data_dir))))
    return aggregate.count_by_year_month(records.filter(is_asset()))


def bot_traffic_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines removed by the plain bot filter, per user-agent text."""
    lines = tables.log_lines(spark, data_dir)
    bots = parse_records(lines.filter(raw_line_mentions(lines, BOT_TOKENS)))
    return aggregate.count_by(bots, ["user_agent"], name="lines")


def request_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-bot lines per calendar month, HTTP method and protocol version.

    ``method`` is the leading upper-case word of the request and ``protocol``
    its trailing ``HTTP/x`` token, ``''`` when absent (unparsed lines, TLS
    noise, cut requests).  Shows probes (HEAD, OPTIONS) and protocol adoption.
    """
    lines = tables.log_lines(spark, data_dir)
    records = parse_records(lines.filter(~raw_line_mentions(lines, BOT_TOKENS)))
    method = F.regexp_extract("request", r"^([A-Z]+) ", 1)
    protocol = F.regexp_extract("request", r" (HTTP/[0-9.]+)$", 1)
    rows = records.select("year", "month", method.alias("method"), protocol.alias("protocol"))
    return aggregate.count_by(rows, ["year", "month", "method", "protocol"], name="lines")


def search_text_usage(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """What users look for: per calendar month and channel (``api`` or
    ``ui``), the ``k`` most frequent search texts of successful cleaned
    searches, ties kept.

    The text is the ``q=`` parameter, decoded by HTML form rules (``+`` is a
    space; a malformed escape drops the search) and lower-cased.
    """
    lines = keep_lines_containing(tables.log_lines(spark, data_dir), [OK_STATUS_FRAGMENT, SEARCH_TOKEN])
    rows = clean_requests(lines).filter(status_ok() & F.col("request").contains(SEARCH_TOKEN))
    text = F.lower(F.try_url_decode(F.regexp_extract("request", r"[?&]q=([^& ]*)", 1)))
    channel = F.when(F.col("request").contains(API_TOKEN), F.lit("api")).otherwise(F.lit("ui"))
    searches = rows.select("year", "month", channel.alias("channel"), text.alias("search_text"))
    searches = searches.filter(F.col("search_text") != F.lit(""))
    per_text = aggregate.count_by(searches, ["year", "month", "channel", "search_text"], name="searches")
    return top_k_with_ties(per_text, ["year", "month", "channel"], "searches", k)
