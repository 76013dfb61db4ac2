"""The one-pass group split equals per-group regex extraction on random,
log-like text (generated for the test, including characters Java treats as
line terminators or whitespace)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtally.functions.columns import split_groups
from logtally.functions.grammar import LINE_PATTERN, PATH_PATTERN, RECORD_PATTERN

PIECES = st.sampled_from([
    "192.0.2.1 ", "2001:db8::1 ", "- ", "- - ", "user ", "[10/Mar/2021:08:00:01 +0000] ",
    "[31/feb/2022:23:59:59 -0500] ", "[1/Mar/2021:00:00:00 +0000] ", '"GET /a/ontologies/go/terms HTTP/1.1" ',
    '"GET /x?q=\\"a\\" b HTTP/1.1" ', '"', '" ', "200 ", "- ", "512", ' "-" "agent/1.0"', ' "r" ',
    "\r", "\n", "\x0b", " ", "\u0085", "\\", " ", "x", "é", "/ontologies/", "w/ontologies/ab/", "\t",
])

LINES = st.lists(PIECES, min_size=0, max_size=14).map("".join)


def _compare(spark, values, pattern, groups, oracle_pattern=None):
    oracle_pattern = oracle_pattern or pattern
    df = spark.createDataFrame([(v,) for v in values], "value string")
    g = split_groups("value", pattern, groups)
    out = df.select(
        "value",
        F.coalesce(F.size(g) == groups + 1, F.lit(False)).alias("matched"),
        F.array(*[F.when(F.size(g) == groups + 1, g[i]).otherwise(F.lit("")) for i in range(1, groups + 1)]).alias("got"),
        F.col("value").rlike(oracle_pattern).alias("want_matched"),
        F.array(*[F.regexp_extract("value", oracle_pattern, i) for i in range(1, groups + 1)]).alias("want"),
    ).collect()
    for r in out:
        assert r.matched == r.want_matched, repr(r.value)
        assert r.got == r.want, repr(r.value)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINES, min_size=1, max_size=40))
def test_record_groups_equal_regexp_extract(spark, values):
    _compare(spark, values, RECORD_PATTERN, 8)
    _compare(spark, values, LINE_PATTERN, 7)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINES, min_size=1, max_size=40))
def test_path_groups_equal_regexp_extract(spark, values):
    _compare(spark, values, r"^(?s:.*?)" + PATH_PATTERN, 2, oracle_pattern=PATH_PATTERN)
