"""Column expressions: JVM-side building blocks for parsing and predicates.

Everything here returns a ``pyspark.sql.Column`` made of built-in functions, so
it stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.grammar import LOG_DATE_FORMAT


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any(c: Column | str, tokens: Iterable[str]) -> Column:
    """True when the text contains any token (literal, case-sensitive)."""
    c = as_col(c)
    tests = [c.contains(F.lit(t)) for t in tokens]
    if not tests:
        return F.lit(False)
    return reduce(lambda a, b: a | b, tests)


def contains_none(c: Column | str, tokens: Iterable[str]) -> Column:
    """True when the text contains none of the tokens (literal, case-sensitive)."""
    return ~contains_any(c, tokens)


def split_groups(text: Column | str, pattern: str, groups: int) -> Column:
    """All capture groups of the first match of ``pattern`` in one regex pass.

    Returns an array of ``groups + 1`` strings when the pattern matches (a
    leading empty marker, then group 1..n; a group that takes no part is
    ``''``) and a one-element array otherwise.  The whole line is matched once
    by ``regexp_replace``, instead of once per field with ``regexp_extract``.

    The fast path joins the groups with ``\\n``, which no group can contain:
    ``.`` and ``\\S`` never match a line break.  Text that itself holds a line
    break takes an exact ``regexp_extract`` path instead, so the result is the
    same for every input.  Lines read from text files never hold one.
    """
    text = as_col(text)
    template = "".join("\n$%d" % i for i in range(1, groups + 1))
    fast = F.split(F.regexp_replace(text, F.lit(pattern + r"(?s:.*)"), F.lit(template)), "\n", -1)
    exact = F.when(
        text.rlike(pattern),
        F.array(F.lit(""), *[F.regexp_extract(text, pattern, i) for i in range(1, groups + 1)]),
    ).otherwise(F.array(text))
    return F.when(F.instr(text, "\n") == 0, fast).otherwise(exact)


def log_date(date_time: Column | str) -> Column:
    """Calendar date of a logged ``dd/Mon/yyyy:HH:mm:ss`` stamp, or NULL.

    Only the first 11 characters are read, so time and offset are ignored; the
    month name may be in any letter case and impossible dates give NULL.
    """
    return F.try_to_date(F.substring(as_col(date_time), 1, 11), LOG_DATE_FORMAT)


def byte_value(bytes_text: Column | str) -> Column:
    """Response size as a number: ``-`` is 0, 1 to 18 ASCII digits give the
    number, anything else gives NULL."""
    b = as_col(bytes_text)
    return (
        F.when(b == F.lit("-"), F.lit(0).cast("bigint"))
        .when(b.rlike(r"^[0-9]{1,18}$"), b.cast("bigint"))
    )


def status_class(status: Column | str, first_digit: str) -> Column:
    """True for a status of exactly three ASCII digits starting with ``first_digit``."""
    return as_col(status).rlike("^%s[0-9]{2}$" % first_digit)


def utc_date_of(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(ts)) / F.lit(86400)).cast("int"))


def utc_log_seconds(date_time: Column | str, zone: Column | str) -> Column:
    """Seconds since the epoch (UTC) of a logged local stamp and its offset.

    NULL when the date or the time of day is not valid or the offset has no
    sign.  Integer arithmetic on the text, independent of the session time zone.
    """
    dt = as_col(date_time)
    zone = as_col(zone)
    local_day = F.unix_date(log_date(dt)).cast("bigint")
    hh = F.substring(dt, 13, 2).try_cast("int")
    mi = F.substring(dt, 16, 2).try_cast("int")
    ss = F.substring(dt, 19, 2).try_cast("int")
    sign = F.when(F.substring(zone, 1, 1) == "+", F.lit(1)).when(F.substring(zone, 1, 1) == "-", F.lit(-1))
    offset = F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 4, 2).try_cast("int")
    time_ok = (hh < 24) & (mi < 60) & (ss < 60)
    return F.when(time_ok, local_day * 86400 + hh * 3600 + mi * 60 + ss - sign * offset * 60)


def utc_log_date(date_time: Column | str, zone: Column | str) -> Column:
    """UTC calendar date of a logged local stamp and its ``+hhmm`` offset.

    UTC time = local time minus the offset.  NULL when the date or the time of
    day is not valid or the offset has no ``+``/``-`` sign.  Pure integer
    arithmetic on the text, so the session time zone plays no part.
    """
    dt = as_col(date_time)
    zone = as_col(zone)
    local_day = F.unix_date(log_date(dt))
    hh = F.substring(dt, 13, 2).try_cast("int")
    mi = F.substring(dt, 16, 2).try_cast("int")
    ss = F.substring(dt, 19, 2).try_cast("int")
    sign = F.when(F.substring(zone, 1, 1) == "+", F.lit(1)).when(F.substring(zone, 1, 1) == "-", F.lit(-1))
    offset = F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 4, 2).try_cast("int")
    time_ok = (hh < 24) & (mi < 60) & (ss < 60)
    utc_minutes = local_day.cast("bigint") * 1440 + hh * 60 + mi - sign * offset
    return F.when(time_ok, F.date_from_unix_date(F.floor(utc_minutes / F.lit(1440)).cast("int")))
