"""Completed and corrected usage reports against plain calculations over their inputs."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logtally.functions.grammar import RECORD_PATTERN
from logtally.plans import client_overlap, complete_usage, files, folders, traffic, usage
from logtally.sources import tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def sample():
    return data_dir("odd")


@pytest.fixture(scope="module")
def inputs(spark, sample):
    return tables.log_lines(spark, sample), tables.ontologies(spark, sample)


@pytest.fixture(scope="module")
def counted(spark, sample, inputs):
    """The rows of the main report."""
    return usage.counted_rows(*inputs).select("year", "month", "ontology", "remote_ip", "request").collect()


def test_other_clients_add_to_the_main_report(spark, sample, inputs, counted):
    main = Counter((r.year, r.month, r.ontology) for r in counted)
    wide = {(r.year, r.month, r.ontology): r for r in complete_usage.all_client_ontology_usage(spark, sample).collect()}
    assert sum(r.recovered for r in wide.values()) > 0
    assert set(main) <= set(wide)
    assert all(r["count"] - r.recovered == main[key] for key, r in wide.items())
    same = complete_usage.usage_of_all_clients(*inputs, pattern=RECORD_PATTERN).collect()
    assert {(r.year, r.month, r.ontology): (r["count"], r.recovered) for r in same} == {key: (n, 0) for key, n in main.items()}


def test_verdicts_split_the_requests(spark, sample, counted):
    latest = {}
    for r in tables.client_labels(spark, sample).collect():
        latest[r.client] = max(latest.get(r.client, (r.reviewed_at, False)), (r.reviewed_at, r.automated))
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in counted:
        verdict = latest.get(r.remote_ip, (None, None))[1]
        want[r.year, r.month, r.ontology][0] += 1
        want[r.year, r.month, r.ontology][{True: 1, False: 2, None: 3}[verdict]] += 1
    got = complete_usage.usage_without_automated_clients(spark, sample).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == want


def test_better_source_holds_for_a_server_and_month(spark, sample):
    rows = files.usage_report_reconciliation(spark, sample).collect()
    totals = defaultdict(lambda: [0, 0])
    for r in rows:
        totals[r.server_id, r.year, r.month][0] += r.reported
        totals[r.server_id, r.year, r.month][1] += r.counted
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        reported, logged = totals[r.server_id, r.year, r.month]
        want[r.year, r.month, r.ontology][0] += r.counted if logged >= reported else r.reported
        want[r.year, r.month, r.ontology][1] += r.counted if logged >= reported else 0
    assert {tuple(r)[:3]: list(r)[3:] for r in complete_usage.service_wide_usage(spark, sample).collect()} == want


def test_months_are_scaled_up_to_the_span_of_a_server(spark):
    days = [(1, dt.date(2021, 1, 30)), (1, dt.date(2021, 2, 1)), (1, dt.date(2021, 2, 2)), (1, dt.date(2021, 4, 10)), (2, dt.date(2021, 3, 5))]
    got = {(r.server_id, r.month): (r.factor, r.silent) for r in complete_usage.server_months(spark.createDataFrame(days, "server_id int, log_date date")).collect()}
    assert got == {(1, 1): (2.0, False), (1, 2): (14.0, False), (1, 3): (1.0, True), (1, 4): (10.0, False), (2, 3): (1.0, False)}


def test_gap_adjusted_usage_follows_the_gaps(spark, sample, counted):
    gone = {(r.server_id, r.first_day + dt.timedelta(k)) for r in files.log_coverage_gaps(spark, sample).collect() for k in range(r.days)}
    covered = defaultdict(set)
    for r in files.covered_days(tables.log_lines(spark, sample), tables.log_files(spark, sample)).collect():
        covered[r.server_id].add(r.log_date)
    want = Counter()
    for r in files.server_ontology_usage(spark, sample).collect():
        mine = {d for d in covered.get(r.server_id, ()) if r.year and (d.year, d.month) == (r.year, r.month)}
        missing = sum(s == r.server_id and (d.year, d.month) == (r.year, r.month) for s, d in gone) if mine else 0
        want[r.year, r.month, r.ontology] += r["count"] * ((len(mine) + missing) / len(mine) if mine else 1)
    got = complete_usage.gap_adjusted_usage(spark, sample).collect()
    main = Counter((r.year, r.month, r.ontology) for r in counted)
    assert {tuple(r)[:3]: r["count"] for r in got} == main
    assert all(math.isclose(r.adjusted, want[r.year, r.month, r.ontology]) for r in got)
    for r in got:
        month = [dt.date(r.year, r.month, 1) + dt.timedelta(k) for k in range(28)] if r.year else []
        assert r.silent_servers == sum(bool(month) and all((s, d) in gone for d in month) and not any((d.year, d.month) == (r.year, r.month) for d in covered[s]) for s in covered)


def test_yearly_report(spark, sample, inputs, counted):
    listed = [r.ontology_id for r in inputs[1].filter("listed").collect()]
    mine = defaultdict(list)
    for r in counted:
        mine[r.year, r.ontology].append(r)
    years = {r.year for r in counted} - {None}
    got = usage.annual_ontology_report(spark, sample).collect()
    assert sorted((r.year, r.ontology) for r in got) == sorted((y, o) for y in years for o in listed)
    for r in got:
        rows = mine[r.year, r.ontology]
        months = Counter(x.month for x in rows)
        assert (r.requests, r.api_requests, r.clients) == (len(rows), sum("/api" in x.request for x in rows), len({x.remote_ip for x in rows} - {""}))
        assert r.rank == 1 + sum(len(mine[r.year, o]) > len(rows) for o in listed)
        assert r.busiest_month == min(months, key=lambda m: (-months[m], m), default=None)
        assert r.previous_requests == (len(mine[r.year - 1, r.ontology]) if r.year - 1 in years else None)


def test_months_share_clients(spark, inputs, tmp_path):
    """Merging lines in two parts, one of them again, gives the same summaries as all at once."""
    lines = inputs[0]
    rows = traffic.clean_requests(lines).filter("remote_ip != ''").select("year", "month", "remote_ip").distinct().collect()
    clients = defaultdict(set)
    for r in rows:
        clients[r.year, r.month].add(r.remote_ip)
    store = str(tmp_path / "summaries")
    for version, part in enumerate([lines.filter("line_no % 2 = 0"), lines.filter("line_no % 3 > 0"), lines.filter("line_no % 2 = 1")], start=1):
        summaries = client_overlap.add_lines(spark, part, store, version)
    got = client_overlap.shared_clients(summaries).collect()
    assert len(got) == len(clients) * (len(clients) - 1) // 2
    for r in got:
        a, b = clients[r.year_a, r.month_a], clients[r.year_b, r.month_b]
        assert (r.year_a, r.month_a) < (r.year_b, r.month_b)
        assert (r.clients_a, r.clients_b, r.clients_both) == (len(a), len(b), len(a & b))  # exact while a sketch holds all clients


def test_traffic_figures_equal_the_single_reports(spark, sample, inputs):
    got = {tuple(r)[:3]: r["count"] for r in folders.traffic_figures(inputs[0]).collect()}
    want = {("lines", None, None): inputs[0].count(), ("non_bot_lines", None, None): traffic.non_bot_line_count(spark, sample).first()["without_bots"],
            ("clean_requests", None, None): traffic.clean_requests(inputs[0]).count()}
    want |= {("api", None, r["month"]): r["count"] for r in traffic.api_monthly_requests(spark, sample).collect()}
    want |= {("ui", r["year"], r["month"]): r["count"] for r in traffic.ui_monthly_requests(spark, sample).collect()}
    assert got == want
    none = folders.traffic_figures(inputs[0].filter(F.lit(False))).collect()
    assert sorted((r.report, r["count"]) for r in none) == [("clean_requests", 0), ("lines", 0), ("non_bot_lines", 0)]
