"""Hand-checked expectations on 28 access-log lines covering each parsing and
filtering rule.  The lines are made up for this test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logtally.functions.columns import split_groups
from logtally.functions.grammar import LINE_PATTERN
from logtally.operators import aggregate
from logtally.operators.filters import drop_bots, drop_bots_strict
from logtally.operators.parse import parse_ontology_log
from logtally.plans.traffic import api_clean_requests, clean_requests, ui_clean_requests
from logtally.plans.usage import counted_rows, monthly_usage

# Made-up log lines; line 7 is empty on purpose.
LINES = [
    '192.0.2.1 - - [10/Mar/2021:08:00:01 +0000] "GET /svc/api/ontologies/go/terms HTTP/1.1" 200 512 "-" "curl/8.0"',
    '192.0.2.2 - - [10/Mar/2021:08:00:02 +0000] "GET /svc/ontologies/go/terms HTTP/1.1" 200 900 "https://example.org/" "Mozilla/5.0"',
    '192.0.2.3 - - [10/Mar/2022:08:00:03 +0000] "GET /svc/ontologies/hp/ HTTP/1.1" 200 -',
    '- - [10/Mar/2022:08:00:04 +0000] "GET /svc/api/ontologies/hp/properties HTTP/1.1" 200 64',
    '2001:db8::5 - - [10/Mar/2021:08:00:05 +0000] "GET /svc/api/ontologies/go/terms HTTP/1.1" 200 64',
    'not a log line',
    '',
    '192.0.2.8 - - [10/Mar/2021:08:00:08 +0000] "GET /svc/ontologies/go/terms HTTP/1.1" 200 64 "-" "examplebot/1.0"',
    '192.0.2.9 - - [10/Mar/2021:08:00:09 +0000] "GET /svc/ontologies/go/terms HTTP/1.1" 200 64 "-" "example-crawler"',
    '192.0.2.10 - - [10/Mar/2021:08:00:10 +0000] "GET /svc/ontologies/go/terms HTTP/1.1" 200 64 "-" "ExampleBot/1.0"',
    '192.0.2.11 - - [10/Mar/2021:08:00:11 +0000] "GET /svc/search?q=botany HTTP/1.1" 200 64',
    '192.0.2.12 - - [10/Mar/2021:08:00:12 +0000] "GET /svc/api/ontologies/go/terms/roots HTTP/1.1" 200 64',
    '192.0.2.13 - - [10/Mar/2021:08:00:13 +0000] "GET /svc/ontologies/go/terms/graph HTTP/1.1" 200 64',
    '192.0.2.14 - - [10/Mar/2021:08:00:14 +0000] "GET /svc/api/ontologies/go/terms?format=json HTTP/1.1" 200 64',
    '192.0.2.15 - - [10/Mar/2021:08:00:15 +0000] "GET /svc/img/logo.png HTTP/1.1" 200 64',
    '192.0.2.16 - - [10/Mar/2021:08:00:16 +0000] "GET /svc/site.css HTTP/1.1" 200 64',
    '192.0.2.17 - - [10/Mar/2021:08:00:17 +0000] "GET /svc/api/ontologies/go/terms HTTP/1.1" 404 64',
    '192.0.2.18 - - [10/Mar/2021:08:00:18 +0000] "GET /svc/api/ontologies/go/terms HTTP/1.1" 2001 64',
    '192.0.2.19 - - [10/Mar/2021:08:00:19 +0000] "GET /svc/ontologies/efo/terms HTTP/1.1" 200 64',
    '192.0.2.20 - - [10/Mar/2021:08:00:20 +0000] "GET /svc/api/ontologies/GO/terms HTTP/1.1" 200 64',
    '192.0.2.21 - - [10/Mar/2021:08:00:21 +0000] "GET /ontologies/go/terms HTTP/1.1" 200 64',
    '192.0.2.22 - - [10/Mar/2021:08:00:22 +0000] "GET /svc/ontologies/go HTTP/1.1" 200 64',
    '192.0.2.23 - - [31/Feb/2021:08:00:23 +0000] "GET /svc/ontologies/go/terms HTTP/1.1" 200 64',
    '192.0.2.24 - - [31/Dec/2021:23:30:00 -0500] "GET /svc/api/ontologies/chebi/terms HTTP/1.1" 200 64',
    '192.0.2.25 - - [10/Mar/2021:08:00:25 +0000] "GET /svc/search?q=\\"heart\\" valve HTTP/1.1" 200 64',
    '192.0.2.26 - - [10/Mar/2021:08:00:26 +0000] "GET /svc/ontologies/go-plus/terms HTTP/1.1" 200 64',
    '192.0.2.27 - [10/mar/2021:08:00:27 +0000] "GET /svc/api/ontologies/go/terms HTTP/1.1" 200 64 17ms',
    '192.0.2.28 - - [10/Mar/2021:08:00:28 +0000] "GET /svc/login?next=/svc/ontologies/doid/individuals HTTP/1.1" 200 64',
]

N = None
# Ids on the allow-list of these tests.
LISTED = ("chebi", "doid", "go", "hp")

# Per line: year, month, status, ontology, request_type.
EXPECTED = [
    (2021, 3, "200", "go", "terms"), (2021, 3, "200", "go", "terms"), (2022, 3, "200", "hp", ""),
    (2022, 3, "200", "hp", "properties"), (N, N, "", "", ""), (N, N, "", "", ""), (N, N, "", "", ""),
    (2021, 3, "200", "go", "terms"), (2021, 3, "200", "go", "terms"), (2021, 3, "200", "go", "terms"),
    (2021, 3, "200", "", ""), (2021, 3, "200", "go", "terms"), (2021, 3, "200", "go", "terms"),
    (2021, 3, "200", "go", "terms"), (2021, 3, "200", "", ""), (2021, 3, "200", "", ""),
    (2021, 3, "404", "go", "terms"), (2021, 3, "2001", "go", "terms"), (2021, 3, "200", "efo", "terms"),
    (2021, 3, "200", "GO", "terms"), (2021, 3, "200", "", ""), (2021, 3, "200", "", ""),
    (N, N, "200", "go", "terms"), (2021, 12, "200", "chebi", "terms"), (2021, 3, "valve", "", ""),
    (2021, 3, "200", "", ""), (2021, 3, "200", "go", "terms"), (2021, 3, "200", "doid", "individuals"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(1, i + 1, v) for i, v in enumerate(LINES)], "file_id long, line_no int, value string")


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([(i, True) for i in LISTED], "ontology_id string, listed boolean")


def _line_numbers(df):
    return sorted(r["line_no"] for r in df.select("line_no").collect())


def test_fields_of_every_line(lines):
    rows = parse_ontology_log(lines).orderBy("line_no").collect()
    assert len(rows) == len(LINES)
    got = [(r.year, r.month, r.status, r.ontology, r.request_type) for r in rows]
    assert got == EXPECTED
    assert rows[3].remote_ip == "" and rows[26].remote_ip == ""
    assert rows[0].remote_ip == "192.0.2.1" and rows[2].bytes == "-"
    assert rows[1].referer == "https://example.org/" and rows[1].user_agent == "Mozilla/5.0"
    assert rows[24].request == 'GET /svc/search?q=\\"heart\\'


def test_raw_line_filters(lines):
    assert _line_numbers(drop_bots(lines)) == [n for n in range(1, 29) if n not in (8, 9, 11)]
    assert _line_numbers(drop_bots_strict(lines)) == [n for n in range(1, 29) if n not in (8, 9, 11, 12, 13)]


def test_report_rows(lines, catalog):
    assert _line_numbers(clean_requests(lines)) == [1, 2, 3, 4, 10, 17, 18, 19, 20, 21, 22, 24, 25, 26, 27, 28]
    assert _line_numbers(api_clean_requests(lines)) == [1, 4, 18, 20, 24, 27]
    assert _line_numbers(ui_clean_requests(lines)) == [2, 3, 10, 19, 21, 22, 23, 26, 28]
    assert _line_numbers(counted_rows(lines, catalog)) == [1, 2, 3, 4, 10, 23, 24, 27, 28]


def test_report_values(lines, catalog):
    api = {tuple(r) for r in aggregate.count_by_month(api_clean_requests(lines)).collect()}
    assert api == {(3, 5), (12, 1)}
    ui = {tuple(r) for r in aggregate.count_by_year_month(ui_clean_requests(lines)).collect()}
    assert ui == {(2021, 3, 7), (2022, 3, 1), (None, None, 1)}
    usage = {tuple(r) for r in monthly_usage(lines, catalog).collect()}
    assert usage == {(2021, 3, "go", 4), (2021, 3, "doid", 1), (2021, 12, "chebi", 1), (2022, 3, "hp", 2),
                     (None, None, "go", 1)}
    ui_usage = counted_rows(lines, catalog).filter(~F.col("request").contains("/api"))
    assert {tuple(r) for r in aggregate.count_by_month_ontology(ui_usage).collect()} == {
        (2021, 3, "go", 2), (2021, 3, "doid", 1), (2022, 3, "hp", 1), (None, None, "go", 1)}


def test_single_pass_groups_equal_per_group_extraction(spark):
    # Made-up text: line breaks inside values take the exact fallback path.
    values = LINES + ['192.0.2.9 - - [10/Mar/2021:08:00:09 +0000] "GET /a\nb HTTP/1.1" 200 1',
                      'x\ny', '\n', '192.0.2.1 - - [10/Mar/2021:08:00:01 +0000] "GET /x HTTP/1.1" 200 5\n']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    groups = split_groups("value", LINE_PATTERN, 7)
    out = df.select(
        F.coalesce(F.size(groups) == 8, F.lit(False)).alias("matched"),
        *[F.when(F.size(groups) == 8, groups[i]).otherwise(F.lit("")).alias("g%d" % i) for i in range(1, 8)],
        F.col("value").rlike(LINE_PATTERN).alias("want_matched"),
        *[F.regexp_extract("value", LINE_PATTERN, i).alias("w%d" % i) for i in range(1, 8)],
    ).collect()
    for r in out:
        assert r.matched == r.want_matched
        assert [r["g%d" % i] for i in range(1, 8)] == [r["w%d" % i] for i in range(1, 8)]


def test_requested_term_forms(spark):
    from logtally.plans.usage import requested_term

    # Made-up requests: query form, double-encoded path form, a malformed
    # escape, a plus sign and requests without a term.
    cases = [
        ("GET /x/ontologies/go/terms?iri=http%3A%2F%2Fex.org%2FGO_1&lang=en HTTP/1.1", "http://ex.org/GO_1"),
        ("GET /x/ontologies/go/terms/http%253A%252F%252Fex.org%252FGO_2/children HTTP/1.1", "http://ex.org/GO_2"),
        ("GET /x/ontologies/go/terms?iri=bad%zz HTTP/1.1", None),
        ("GET /x/ontologies/go/terms?iri=a+b HTTP/1.1", "a b"),
        ("GET /x/ontologies/go/terms HTTP/1.1", None),
        ("GET /x/ontologies/go/terms?iri= HTTP/1.1", None),
    ]
    df = spark.createDataFrame([(r,) for r, _ in cases], "request string")
    assert [r[0] for r in df.select(requested_term()).collect()] == [want for _, want in cases]
