"""Turn raw log lines into access records and ontology-use records.

Parsing keeps every row: a line that does not match the grammar becomes a
record whose string fields are all ``''`` and whose month and year are NULL.

Each line is matched once.  The capture groups come out of a single
``regexp_replace`` pass and are unpacked inside an ``inline(array(struct))``
generator; the generator stops Catalyst from copying the regex into every
filter pushed below it, so a report that filters on status, request and month
still runs the line pattern once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import as_col, contains_any, log_date, split_groups
from logtally.functions.grammar import BOT_TOKENS, PATH_PATTERN, RECORD_FIELDS, RECORD_PATTERN, STRICT_BOT_TOKENS

# The nine fields of an access record, in output order.
ACCESS_FIELDS = (
    "remote_ip", "date_time", "month", "year", "request", "status", "bytes", "referer", "user_agent",
)

# The eleven fields of an ontology-use record, in output order.
ONTOLOGY_FIELDS = ACCESS_FIELDS + ("ontology", "request_type")

_PATH_LOOKUP = r"^(?s:.*?)" + PATH_PATTERN

# Raw-line token flags kept in a parsed-lines table, by the token list they
# stand for, so bot filters still work once the raw text is gone.
RAW_LINE_FLAGS = {"plain_bot": BOT_TOKENS, "strict_bot": STRICT_BOT_TOKENS}

# Columns a parsed-lines table holds besides the line's key columns.
PARSED_COLUMNS = ONTOLOGY_FIELDS + ("zone", "log_date", "matched") + tuple(RAW_LINE_FLAGS)


def is_parsed(lines: DataFrame) -> bool:
    """True for a parsed-lines table (fields and flags, no raw text)."""
    return "matched" in lines.columns and "value" not in lines.columns


def parse_records(lines: DataFrame, value: str = "value", skip=None, pattern: str = RECORD_PATTERN) -> DataFrame:
    """Add the parsed fields to every row of ``lines``.

    Adds the nine access-record fields plus three helpers: ``matched`` (the
    line fits the grammar), ``zone`` (the logged offset text) and
    ``log_date`` (the logged calendar date, NULL when invalid).  All input
    columns are kept.  A parsed-lines table is returned unchanged.

    ``skip`` is an optional Column: rows where it is true are not parsed
    (their fields stay empty), for reports that count such rows only by their
    raw text.  ``pattern`` is the line pattern, with the groups of
    ``RECORD_PATTERN``, for logs that start with host names or IPv6 addresses.
    """
    if is_parsed(lines):
        return lines
    keep = [F.col(c) for c in lines.columns]
    text = F.col(value) if skip is None else F.when(~skip, F.col(value))
    parts = lines.select(*keep, split_groups(text, pattern, len(RECORD_FIELDS)).alias("_groups"))
    g = F.col("_groups")
    matched = F.coalesce(F.size(g) == len(RECORD_FIELDS) + 1, F.lit(False))
    fields = [F.when(matched, g[i + 1]).otherwise(F.lit("")).alias(name) for i, name in enumerate(RECORD_FIELDS)]
    record = F.struct(
        matched.alias("matched"),
        *fields,
        log_date(F.when(matched, g[2])).alias("log_date"),
    )
    parsed = parts.select(*keep, F.inline(F.array(record)))
    return parsed.select("*", F.month("log_date").alias("month"), F.year("log_date").alias("year"))


def add_ontology_path(records: DataFrame, request: str = "request") -> DataFrame:
    """Add ``ontology`` and ``request_type`` taken from the request path.

    They are groups 1 and 2 of the leftmost match of ``PATH_PATTERN`` in the
    request, both ``''`` when nothing matches.  Letter case is kept.  Input
    that already has both columns is returned unchanged.
    """
    if "ontology" in records.columns and "request_type" in records.columns:
        return records
    keep = [F.col(c) for c in records.columns]
    parts = records.select(*keep, split_groups(as_col(request), _PATH_LOOKUP, 2).alias("_path"))
    p = F.col("_path")
    found = F.coalesce(F.size(p) == 3, F.lit(False))
    path = F.struct(
        F.when(found, p[1]).otherwise(F.lit("")).alias("ontology"),
        F.when(found, p[2]).otherwise(F.lit("")).alias("request_type"),
    )
    return parts.select(*keep, F.inline(F.array(path)))


def parse_access_log(lines: DataFrame, value: str = "value") -> DataFrame:
    """Access records: the line's key columns plus the nine record fields.

    Columns other than ``value`` (such as ``file_id`` and ``line_no``) are
    carried through in front of the fields.
    """
    records = parse_records(lines, value)
    return records.select(*_carried(lines, value), *ACCESS_FIELDS)


def parse_ontology_log(lines: DataFrame, value: str = "value") -> DataFrame:
    """Ontology-use records: access records plus ontology and request type."""
    records = add_ontology_path(parse_records(lines, value))
    return records.select(*_carried(lines, value), *ONTOLOGY_FIELDS)


def _carried(lines: DataFrame, value: str) -> list[str]:
    return [c for c in lines.columns if c != value and c not in PARSED_COLUMNS]


def parse_lines_once(lines: DataFrame, value: str = "value") -> DataFrame:
    """Everything the reports need from a line, without the raw text.

    The key columns, the eleven ontology-use fields, the ``zone``,
    ``log_date`` and ``matched`` helpers and one boolean per standard bot
    token list (``plain_bot``: ``bot``/``crawler``; ``strict_bot``: those
    and ``root``/``graph``, tested on the whole raw line).  Stored as a
    table, it lets many reports share one regex pass.
    """
    flags = [contains_any(value, tokens).alias(name) for name, tokens in RAW_LINE_FLAGS.items()]
    records = add_ontology_path(parse_records(lines.select("*", *flags), value))
    return records.select(*_carried(lines, value), *PARSED_COLUMNS)
