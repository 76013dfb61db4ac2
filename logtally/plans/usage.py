"""The monthly ontology usage report and the reports derived from it.

The counted rows of the main report are: raw lines without ``bot``,
``crawler``, ``root`` or ``graph``; parsed into ontology-use records; status
exactly ``200``; ontology exactly equal to an allow-listed id of the catalog;
request without ``js``, ``img``, ``css`` or ``/graph``.  Lines whose date is
not valid stay, with NULL year and month, and form their own group.

Derived reports first aggregate to one row per (year, month, ontology) -
a table bounded by months x catalog size - and do their windows, joins and
grouping sets on that small table, never on the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.columns import byte_value, contains_none, status_class, utc_log_date
from logtally.functions.grammar import API_TOKEN, ASSET_TOKENS, BOT_TOKENS, GRAPH_TOKEN, RECORD_PATTERN, STRICT_BOT_TOKENS
from logtally.operators import aggregate
from logtally.operators.filters import (
    ONTOLOGY_PATH_FRAGMENT,
    OK_STATUS_FRAGMENT,
    drop_allow_listed,
    is_api,
    keep_allow_listed,
    keep_lines_containing,
    raw_line_mentions,
    status_ok,
)
from logtally.operators.components import materialise
from logtally.operators.parse import add_ontology_path, parse_records
from logtally.operators.ranking import top_k_with_ties
from logtally.sources import tables
from logtally.sources.reports import USAGE_CSV_SCHEMA, write_single_csv
from logtally.sources.storage import new_work_dir

USAGE_KEYS = ["year", "month", "ontology"]

# Request tokens the ontology reports exclude.
USAGE_EXCLUDED = ASSET_TOKENS + (GRAPH_TOKEN,)


def ontology_records(lines: DataFrame, bot_tokens: Sequence[str] = STRICT_BOT_TOKENS, pattern: str = RECORD_PATTERN) -> DataFrame:
    """Non-bot lines parsed into ontology-use records (helper fields kept)."""
    return add_ontology_path(parse_records(lines.filter(~raw_line_mentions(lines, bot_tokens)), pattern=pattern))


def cleaned_ontology_rows(lines: DataFrame, bot_tokens: Sequence[str] = STRICT_BOT_TOKENS, pattern: str = RECORD_PATTERN) -> DataFrame:
    """Ontology-use records that pass the request exclusions (any status, any id)."""
    return ontology_records(lines, bot_tokens, pattern).filter(contains_none("request", USAGE_EXCLUDED))


def counted_rows(lines: DataFrame, catalog: DataFrame, bot_tokens: Sequence[str] = STRICT_BOT_TOKENS, pattern: str = RECORD_PATTERN) -> DataFrame:
    """The rows the monthly usage report counts, read with the line pattern ``pattern``.

    Lines without an ontology path or without a ``200`` status field are
    dropped by substring tests before the parse; the record filters would
    drop them anyway.
    """
    lines = keep_lines_containing(lines, [OK_STATUS_FRAGMENT, ONTOLOGY_PATH_FRAGMENT])
    rows = cleaned_ontology_rows(lines, bot_tokens, pattern).filter(status_ok())
    return keep_allow_listed(rows, tables.allow_list(catalog))


def monthly_usage(lines: DataFrame, catalog: DataFrame, pattern: str = RECORD_PATTERN) -> DataFrame:
    """Counted rows per (year, month, ontology)."""
    return aggregate.count_by_month_ontology(counted_rows(lines, catalog, pattern=pattern))


def _usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_usage(tables.log_lines(spark, data_dir), tables.ontologies(spark, data_dir))


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    return counted_rows(tables.log_lines(spark, data_dir), tables.ontologies(spark, data_dir))


def ontology_monthly_usage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Successful, cleaned requests per calendar month and allow-listed ontology.

    The project's main report.  Written as one CSV file with a header row
    into ``out_dir`` (its contents replaced) and returned from there.
    """
    out_dir = out_dir or new_work_dir(spark, "ontology_monthly_usage")
    return write_single_csv(_usage(spark, data_dir), out_dir, USAGE_CSV_SCHEMA)


def lenient_ontology_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly usage with only the plain bot filter (``bot``, ``crawler``), so
    ``root`` and ``graph`` requests are judged by the request exclusions alone."""
    rows = counted_rows(tables.log_lines(spark, data_dir), tables.ontologies(spark, data_dir), BOT_TOKENS)
    return aggregate.count_by_month_ontology(rows)


def ui_ontology_monthly_usage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly usage of user-interface (non-API) requests only; written as one
    CSV file with a header row into ``out_dir`` and returned from there."""
    out_dir = out_dir or new_work_dir(spark, "ui_ontology_monthly_usage")
    rows = _counted(spark, data_dir).filter(~F.col("request").contains(API_TOKEN))
    return write_single_csv(aggregate.count_by_month_ontology(rows), out_dir, USAGE_CSV_SCHEMA)


def ontology_request_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly usage split by request type (terms, properties, ...; ``''`` when empty)."""
    return aggregate.count_by(_counted(spark, data_dir), USAGE_KEYS + ["request_type"])


def api_ui_usage_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly usage split into API and user-interface requests."""
    api = F.col("request").contains(API_TOKEN)
    return (_counted(spark, data_dir).groupBy(*USAGE_KEYS)
            .agg(F.count(F.lit(1)).alias("count"), F.count_if(api).alias("api"))
            .select(*USAGE_KEYS, "count", "api", (F.col("count") - F.col("api")).alias("ui")))


def unlisted_ontology_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful cleaned requests for ids the allow-list drops (case variants, unknown ids)."""
    lines = keep_lines_containing(tables.log_lines(spark, data_dir), [OK_STATUS_FRAGMENT, ONTOLOGY_PATH_FRAGMENT])
    rows = cleaned_ontology_rows(lines).filter(status_ok() & (F.col("ontology") != F.lit("")))
    rows = drop_allow_listed(rows, tables.allow_list(tables.ontologies(spark, data_dir)))
    return aggregate.count_by_month_ontology(rows)


def bytes_served_by_ontology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total response bytes of counted requests per month and ontology.

    ``-`` counts as 0 bytes; a size that is not 1 to 18 digits is skipped;
    ``bytes_total`` is NULL when a group has no readable size.
    """
    return (_counted(spark, data_dir).groupBy(*USAGE_KEYS)
            .agg(F.count(F.lit(1)).alias("requests"), F.sum(byte_value("bytes")).alias("bytes_total"))
            .select(*USAGE_KEYS, "requests", "bytes_total"))


def error_rate_by_ontology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and allow-listed ontology: cleaned requests of any status and
    how many failed with a client (4xx) or server (5xx) error."""
    lines = keep_lines_containing(tables.log_lines(spark, data_dir), [ONTOLOGY_PATH_FRAGMENT])
    rows = keep_allow_listed(cleaned_ontology_rows(lines), tables.allow_list(tables.ontologies(spark, data_dir)))
    agg = rows.groupBy(*USAGE_KEYS).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status_ok()).alias("ok"),
        F.count_if(status_class("status", "4")).alias("client_errors"),
        F.count_if(status_class("status", "5")).alias("server_errors"),
    )
    rate = (F.col("client_errors") + F.col("server_errors")).cast("double") / F.col("requests")
    return agg.select(*USAGE_KEYS, "requests", "ok", "client_errors", "server_errors", rate.alias("error_rate"))


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted requests at four levels: (year, month, ontology) = 3,
    (year, ontology) = 2, (year) = 1 and overall = 0.

    Grouping sets run over the aggregated monthly report, not the raw rows,
    so the fan-out of the grouping sets never touches the large input.
    """
    usage = _usage(spark, data_dir)
    grouped = usage.groupingSets(
        [["year", "month", "ontology"], ["year", "ontology"], ["year"], []],
        "year", "month", "ontology",
    ).agg(
        F.sum("count").alias("count"),
        (F.grouping("year") + F.grouping("month") + F.grouping("ontology")).alias("_rolled"),
    )
    level = (F.lit(3) - F.col("_rolled")).cast("int")
    return grouped.select(level.alias("level"), "year", "month", "ontology", F.col("count").cast("bigint"))


def domain_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted requests per calendar month and subject domain of the catalog."""
    catalog = tables.ontologies(spark, data_dir).select(F.col("ontology_id").alias("ontology"), "domain")
    usage = _usage(spark, data_dir).join(catalog, on="ontology", how="left")
    return (usage.groupBy("year", "month", "domain")
            .agg(F.sum("count").cast("bigint").alias("count"), F.count_distinct("ontology").alias("ontologies"))
            .select("year", "month", "domain", "count", "ontologies"))


def listed_without_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow-listed ontologies that received no counted request at all."""
    catalog = tables.ontologies(spark, data_dir)
    used = _usage(spark, data_dir).select(F.col("ontology").alias("ontology_id"))
    return catalog.filter(F.col("listed")).join(used, on="ontology_id", how="left_anti").select("ontology_id", "title")


def usage_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` busiest (month, ontology) pairs, in a total order: count
    descending, then year, month (NULL first) and ontology ascending."""
    return _usage(spark, data_dir).orderBy(
        F.col("count").desc(), F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first(),
        F.col("ontology").asc(),
    ).limit(n)


def top_ontologies_per_month(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested ontologies of each calendar month, ties kept."""
    return top_k_with_ties(_usage(spark, data_dir), ["year", "month"], "count", k)


def usage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ontology's share of all counted requests in its calendar month."""
    month = Window.partitionBy("year", "month")
    return _usage(spark, data_dir).withColumn("share", F.col("count") / F.sum("count").over(month))


def _dated_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    usage = _usage(spark, data_dir).filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    return usage.withColumn("_month_index", F.col("year") * 12 + F.col("month") - 1)


def usage_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ontology's monthly requests against the previous calendar month
    (0 when that month has no row)."""
    usage = _dated_usage(spark, data_dir)
    by_ontology = Window.partitionBy("ontology").orderBy("_month_index")
    prev_index = F.lag("_month_index").over(by_ontology)
    prev_count = F.lag("count").over(by_ontology)
    prev = F.when(prev_index == F.col("_month_index") - 1, prev_count).otherwise(F.lit(0)).cast("bigint")
    out = usage.withColumn("prev_count", prev)
    return out.select(*USAGE_KEYS, "count", "prev_count", (F.col("count") - F.col("prev_count")).alias("change"))


def cumulative_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each ontology's counted requests over calendar months."""
    usage = _dated_usage(spark, data_dir)
    upto = Window.partitionBy("ontology").orderBy("_month_index").rowsBetween(Window.unboundedPreceding, 0)
    return usage.select(*USAGE_KEYS, "count", F.sum("count").over(upto).cast("bigint").alias("cumulative"))


def ontology_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last month with counted requests per ontology, active months
    and total requests."""
    usage = _dated_usage(spark, data_dir)
    ym = F.struct("year", "month")
    agg = usage.groupBy("ontology").agg(
        F.min(ym).alias("_first"), F.max(ym).alias("_last"),
        F.count(F.lit(1)).alias("active_months"), F.sum("count").cast("bigint").alias("requests"),
    )
    return agg.select(
        "ontology",
        F.col("_first.year").alias("first_year"), F.col("_first.month").alias("first_month"),
        F.col("_last.year").alias("last_year"), F.col("_last.month").alias("last_month"),
        "active_months", "requests",
    )


def distinct_clients_by_ontology_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and exact distinct client addresses (``''`` not counted) per
    month and ontology of the main report."""
    client = F.when(F.col("remote_ip") != F.lit(""), F.col("remote_ip"))
    return (_counted(spark, data_dir).groupBy(*USAGE_KEYS)
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct(client).alias("clients"))
            .select(*USAGE_KEYS, "requests", "clients"))


def utc_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly usage with the month of the request time converted to UTC
    (local time minus the logged offset) instead of the server's local month."""
    rows = _counted(spark, data_dir).withColumn("_utc", utc_log_date("date_time", "zone"))
    rows = rows.select(F.year("_utc").alias("year"), F.month("_utc").alias("month"), "ontology")
    return aggregate.count_by_month_ontology(rows)


def ontology_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each stage of the main report: raw, without bots,
    included (status ``200`` and allow-listed) and cleaned."""
    return ontology_stages(tables.log_lines(spark, data_dir), tables.ontologies(spark, data_dir))


def ontology_stages(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Total, without bots, included (status 200, allow-listed) and cleaned rows.

    Bot lines only count towards the total, so they are not parsed."""
    listed = tables.allow_list(catalog).withColumn("_listed", F.lit(True))
    records = parse_records(lines, skip=raw_line_mentions(lines, STRICT_BOT_TOKENS))
    records = add_ontology_path(records).join(listed, on="ontology", how="left")
    return aggregate.stage_counts(records, [
        ("without_bots", ~raw_line_mentions(records, STRICT_BOT_TOKENS)),
        ("included", status_ok() & F.col("_listed").isNotNull()),
        ("cleaned", contains_none("request", USAGE_EXCLUDED)),
    ])


def sampled_usage_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                           seed: int | None = None) -> DataFrame:
    """Monthly usage estimated from a Bernoulli sample of the log lines.

    Each line is kept independently with probability ``fraction``; counts are
    scaled by ``1 / fraction``.  Keys missing from the sample are missing from
    the estimate; large counts are close to the exact report.
    """
    lines = tables.log_lines(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    usage = monthly_usage(lines, tables.ontologies(spark, data_dir))
    return usage.select(*USAGE_KEYS, F.round(F.col("count") / F.lit(fraction)).cast("bigint").alias("count_estimate"))


def referer_source_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted requests per calendar month and referring site.

    ``source`` is the lower-cased host of the referer URL, or ``none`` when
    the referer is empty, ``-`` or not a URL: how users reach ontology pages
    (search engines, the service's own pages, direct API calls).
    """
    host = F.lower(F.regexp_extract("referer", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/:?#]+)", 1))
    source = F.when(host == F.lit(""), F.lit("none")).otherwise(host)
    rows = _counted(spark, data_dir).select("year", "month", source.alias("source"))
    return aggregate.count_by(rows, ["year", "month", "source"])


def retired_ontology_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful cleaned requests for catalog ontologies dated after the id
    was retired, per calendar month and ontology.

    Finds links and clients that still use withdrawn ontologies.  Requests
    without a valid date cannot be placed after a retirement and are left
    out.  The catalog join is on the exact id, whether or not it is listed.
    """
    lines = keep_lines_containing(tables.log_lines(spark, data_dir), [OK_STATUS_FRAGMENT, ONTOLOGY_PATH_FRAGMENT])
    rows = cleaned_ontology_rows(lines).filter(status_ok())
    retired = (tables.ontologies(spark, data_dir).filter(F.col("retired_on").isNotNull())
               .select(F.col("ontology_id").alias("ontology"), "retired_on"))
    late = rows.join(retired, on="ontology").filter(F.col("log_date") > F.col("retired_on"))
    return aggregate.count_by_month_ontology(late)


def requested_term(request: str = "request") -> F.Column:
    """The term IRI a ``terms`` request names, decoded; NULL when none.

    Two forms: a query parameter ``iri=`` (percent-encoded once) or the path
    segment after ``/terms/`` (percent-encoded twice).  Decoding follows HTML
    form rules (``+`` is a space); a malformed escape gives NULL.
    """
    param = F.regexp_extract(request, r"[?&]iri=([^& ]*)", 1)
    segment = F.regexp_extract(request, r"/terms/([^/? ]+)", 1)
    iri = (F.when(param != F.lit(""), F.try_url_decode(param))
           .when(segment != F.lit(""), F.try_url_decode(F.try_url_decode(segment))))
    return F.when(iri != F.lit(""), iri)


def term_popularity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested term IRIs per calendar month and allow-listed
    ontology (counted ``terms`` requests), ties kept."""
    rows = _counted(spark, data_dir).filter(F.col("request_type") == F.lit("terms"))
    rows = rows.select(*USAGE_KEYS, requested_term().alias("iri")).filter(F.col("iri").isNotNull())
    per_term = aggregate.count_by(rows, USAGE_KEYS + ["iri"], name="requests")
    return top_k_with_ties(per_term, USAGE_KEYS, "requests", k)


def yearly_report(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests, clients, rank, busiest month and the year before, for every year and listed ontology.

    Ontologies without use have zeros.  Ties share a rank, and the earliest of equally busy
    months counts.
    """
    rows = counted_rows(lines, catalog).filter(F.col("year").isNotNull())
    months = materialise(rows.groupBy("year", "ontology", "month", "remote_ip").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(is_api()).alias("api_requests")))
    busiest = (months.groupBy("year", "ontology", "month").agg(F.sum("requests").alias("n")).groupBy("year", "ontology")
               .agg(F.min(F.struct((-F.col("n")).alias("n"), "month")).getField("month").alias("busiest_month")))
    used = months.groupBy("year", "ontology").agg(
        F.sum("requests").alias("requests"), F.sum("api_requests").alias("api_requests"),
        F.count_distinct(F.when(F.col("remote_ip") != "", F.col("remote_ip"))).alias("clients")).join(busiest, ["year", "ontology"])
    listed = catalog.filter("listed").select(F.col("ontology_id").alias("ontology"), "title", "domain")
    every = listed.crossJoin(months.select("year").distinct())  # as many rows as the report has
    figures = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("requests", "api_requests", "clients")]
    filled = every.join(used, ["year", "ontology"], "left").select("year", "ontology", "title", "domain", *figures, "busiest_month")
    before = Window.partitionBy("ontology").orderBy("year").rangeBetween(-1, -1)
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc("requests")))
    return filled.select("year", "ontology", "title", "domain", "requests", "api_requests", "clients",
                         rank.alias("rank"), "busiest_month", F.sum("requests").over(before).alias("previous_requests"))


def annual_ontology_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A report card per year and allow-listed ontology, written as one CSV file."""
    out_dir = out_dir or new_work_dir(spark, "annual_ontology_report")
    return write_single_csv(yearly_report(tables.log_lines(spark, data_dir), tables.ontologies(spark, data_dir)), out_dir)
