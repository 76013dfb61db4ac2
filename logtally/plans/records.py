"""Records tables: parsed access records, ontology-use records, the
quarantine of lines that do not fit the grammar, anonymous records for
sharing, and user-defined cleaning.
"""

from __future__ import annotations

import hmac
import logging
from collections.abc import Callable
from secrets import token_bytes

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.grammar import NAMED_CLIENT_PATTERN, RECORD_PATTERN
from logtally.operators.filters import drop_bots_strict, drop_static_assets, keep_api_success, keep_well_formed
from logtally.operators.parse import ACCESS_FIELDS, ONTOLOGY_FIELDS, parse_access_log as parse_access
from logtally.operators.parse import parse_ontology_log as parse_ontology
from logtally.operators.parse import PARSED_COLUMNS, parse_lines_once, parse_records
from logtally.sources import tables
from logtally.sources.reports import write_parquet_table
from logtally.sources.storage import new_work_dir

log = logging.getLogger(__name__)

KEY_COLUMNS = ["file_id", "line_no"]


def parse_access_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every log line as a nine-field access record (Parquet) and
    return the records table.  Unparseable lines become records of ``''``
    with NULL month and year, so the table keeps one row per line."""
    out_dir = out_dir or new_work_dir(spark, "access_records")
    records = parse_access(tables.log_lines(spark, data_dir))
    return write_parquet_table(records.select(*KEY_COLUMNS, *ACCESS_FIELDS), out_dir)


def parse_ontology_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every log line as an eleven-field ontology-use record (Parquet)
    and return the records table."""
    out_dir = out_dir or new_work_dir(spark, "ontology_records")
    records = parse_ontology(tables.log_lines(spark, data_dir))
    return write_parquet_table(records.select(*KEY_COLUMNS, *ONTOLOGY_FIELDS), out_dir)


def write_parsed_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every log line once and store the result for other reports.

    Writes ``parse_lines_once`` as Parquet partitioned by year and month and
    returns it read back.  The DataFrame-level report functions
    (``monthly_usage``, ``clean_requests``, the stage counts, client features,
    sessions, ...) accept this table in place of the raw lines: they skip the
    regex, read only the columns they use and prune months they filter out.
    """
    out_dir = out_dir or new_work_dir(spark, "parsed_lines")
    parsed = parse_lines_once(tables.log_lines(spark, data_dir))
    parsed.write.mode("errorifexists").partitionBy("year", "month").parquet(out_dir)
    return read_parsed_lines(spark, out_dir)


def read_parsed_lines(spark: SparkSession, path: str) -> DataFrame:
    """A stored parsed-lines table, columns in their usual order."""
    stored = spark.read.parquet(path)
    return stored.select(*KEY_COLUMNS, *PARSED_COLUMNS)


def route_lines(lines: DataFrame, pattern: str = RECORD_PATTERN) -> DataFrame:
    """Every line either parsed (``kind`` is ``records``) or, if it does not fit
    ``pattern``, with its raw ``value`` (``kind`` is ``quarantine``)."""
    valid = F.col("matched")
    return parse_records(lines, pattern=pattern).select(
        *KEY_COLUMNS,
        F.when(~valid, F.col("value")).alias("value"),
        *[F.when(valid, F.col(c)).alias(c) for c in ACCESS_FIELDS],
        F.when(valid, F.lit("records")).otherwise(F.lit("quarantine")).alias("kind"),
    )


def _validated(spark: SparkSession, out_dir: str) -> DataFrame:
    texts = [c for c in ACCESS_FIELDS if c not in ("month", "year")]
    schema = ("file_id long, line_no int, value string, month int, year int, attempt int, kind string, "
              + ", ".join("%s string" % c for c in texts))
    return spark.read.schema(schema).parquet(out_dir)


def read_validated_lines(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(records, quarantine)`` of a table of validated lines.

    Records come from every attempt at parsing; the quarantine is what the last
    attempt left.
    """
    written = _validated(spark, out_dir)
    records = written.filter(F.col("kind") == "records").select(*KEY_COLUMNS, *ACCESS_FIELDS)
    left = (F.col("kind") == "quarantine") & (F.col("attempt") == _last_attempt(written))
    return records, written.filter(left).select(*KEY_COLUMNS, "value")


def _last_attempt(written: DataFrame) -> int:
    return written.agg(F.coalesce(F.max("attempt"), F.lit(0))).first()[0]


def split_valid_lines(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate lines against the grammar and write both outcomes in one pass.

    One Parquet table partitioned by ``attempt`` (0 here) and ``kind``:
    ``kind=records`` holds the parsed valid lines (an impossible date still
    counts as valid) and ``kind=quarantine`` the raw invalid lines, unchanged.
    Returns ``(records, quarantine)`` read back from the written table.
    """
    (route_lines(lines).withColumn("attempt", F.lit(0))
     .write.mode("errorifexists").partitionBy("attempt", "kind").parquet(out_dir))
    return read_validated_lines(lines.sparkSession, out_dir)


def recover_lines(spark: SparkSession, out_dir: str, pattern: str = NAMED_CLIENT_PATTERN) -> DataFrame:
    """Parse the quarantine of ``split_valid_lines`` again with a wider pattern.

    Lines that fit ``pattern`` (with the groups of ``RECORD_PATTERN``) move to
    the records, the others stay in quarantine.  Only quarantined lines are read
    and written, as one more attempt; a job that fails before it commits leaves
    the table as it was.  Returns the recovered records.
    """
    _, quarantine = read_validated_lines(spark, out_dir)
    attempt = _last_attempt(_validated(spark, out_dir)) + 1
    (route_lines(quarantine, pattern).withColumn("attempt", F.lit(attempt))
     .write.mode("append").partitionBy("attempt", "kind").parquet(out_dir))
    recovered = (F.col("attempt") == attempt) & (F.col("kind") == "records")
    return _validated(spark, out_dir).filter(recovered).select(*KEY_COLUMNS, *ACCESS_FIELDS)


def quarantine_unparsed_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid lines as records and invalid lines to a quarantine, log the
    two counts and return the quarantined lines."""
    out_dir = out_dir or new_work_dir(spark, "validated_lines")
    records, quarantine = split_valid_lines(tables.log_lines(spark, data_dir), out_dir)
    log.info("validated lines in %s: %d valid, %d quarantined", out_dir, records.count(), quarantine.count())
    return quarantine


def recover_quarantined_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              pattern: str = NAMED_CLIENT_PATTERN) -> DataFrame:
    """Validate the log lines, then recover quarantined requests from IPv6
    addresses and host names; returns the recovered records."""
    out_dir = out_dir or new_work_dir(spark, "validated_lines")
    split_valid_lines(tables.log_lines(spark, data_dir), out_dir)
    return recover_lines(spark, out_dir, pattern)


def pseudonym(addresses: F.Column, secret: bytes) -> F.Column:
    """A keyed hash of each address; ``''`` stays ``''``.

    Equal addresses get equal pseudonyms under one secret, and nobody without it
    can test a guess.  The secret travels with the Python function, not as a
    literal of the query, so that no plan or event log shows it.
    """

    @F.pandas_udf("string")
    def hashed(texts: pd.Series) -> pd.Series:
        known = {t: hmac.digest(secret, t.encode(), "sha256").hex() for t in texts.unique() if t}
        return texts.map(known).where(texts != "", "")

    return hashed(addresses)


def publish_anonymous_records(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              secret: bytes | None = None) -> DataFrame:
    """Write access records that can be shared, and return them.

    Client addresses become pseudonyms (``client``); requests and referers lose
    everything from their first ``?`` on; unparseable lines are left out.  The
    same ``secret`` gives the same pseudonyms in later runs.  Without one a
    random secret serves this run only, and nothing links its output to others.
    """
    out_dir = out_dir or new_work_dir(spark, "anonymous_records")
    matched = parse_records(tables.log_lines(spark, data_dir)).filter(F.col("matched"))
    shared = matched.select(
        *KEY_COLUMNS, pseudonym(F.col("remote_ip"), secret or token_bytes(32)).alias("client"), "date_time", "month", "year",
        F.substring_index("request", "?", 1).alias("request"), "status", "bytes",
        F.substring_index("referer", "?", 1).alias("referer"), "user_agent")
    return write_parquet_table(shared, out_dir)


Step = Callable[[DataFrame], DataFrame]


def custom_analysis(lines: DataFrame, parse: Step, include: Step, exclude: Step) -> DataFrame:
    """Clean a log table with the caller's own parse, include and exclude steps.

    Each step is a ``DataFrame -> DataFrame`` function, typically a filter on
    Column predicates, so Catalyst can fuse and push them down.
    """
    return lines.transform(parse).transform(include).transform(exclude)


def api_request_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """``custom_analysis`` with the API report's steps: drop bot lines and
    parse into access records, include successful API requests, exclude
    undated requests and static assets."""
    return custom_analysis(
        tables.log_lines(spark, data_dir),
        parse=lambda df: parse_access(drop_bots_strict(df)),
        include=keep_api_success,
        exclude=lambda df: drop_static_assets(keep_well_formed(df)),
    )
