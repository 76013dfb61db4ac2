"""Broken links, cache savings, visit paths and client alerts against plain loops over the sample's rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logtally.functions.columns import byte_value, utc_log_seconds
from logtally.operators.parse import parse_records
from logtally.plans import caching, links, traffic, usage, visit_paths
from logtally.plans.files import repeated_deliveries
from logtally.sources import tables
from logtally.streaming import alerts, jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def sample(request):
    return data_dir(request.param)


def _timed(rows):
    return rows.withColumn("ts", utc_log_seconds("date_time", "zone")).filter("ts is not null")


def _once(spark, sample, rows):
    """Rows in order of time, without repeats."""
    repeats = {r.file_id for r in repeated_deliveries(tables.log_files(spark, sample)).collect()}
    kept = {(r.file_id, r.line_no): r for r in _timed(rows).collect() if r.file_id not in repeats}
    return sorted(kept.values(), key=lambda r: (r.ts, r.file_id, r.line_no))


def _utc(seconds):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def _line(ip, second, request="GET /a HTTP/1.1", status="200", size="10", referer="-"):
    """A made-up log line, ``second`` seconds after noon."""
    at = _utc(1_700_049_600 + second).strftime("%d/%b/%Y:%H:%M:%S")
    return '%s - - [%s +0000] "%s" %s %s "%s" "Mozilla"' % (ip, at, request, status, size, referer)


def test_links_stay_broken_until_their_target_answers(spark, sample):
    rows = [r for r in _timed(traffic.clean_requests(tables.log_lines(spark, sample))).collect() if " " in r.request]
    failed, mended, want = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in rows:
        target = r.request.split(" ")[1]
        if r.status == "404":
            failed[target].append(r.ts)
        elif len(r.status) == 3 and r.status[0] in "23":
            mended[target].append(r.ts)
    for r in rows:
        target = r.request.split(" ")[1]
        if r.status == "404" and r.referer not in ("", "-") and max(mended[target], default=-1) <= max(failed[target]):
            want[r.referer.split("?")[0], target].append(r.ts)
    got = {(r.page, r.target): tuple(r)[2:] for r in links.broken_links(spark, sample).collect()}
    assert got == {key: (len(ts), _utc(min(ts)), _utc(max(ts))) for key, ts in want.items()}


def test_a_later_success_mends_the_links_of_all_pages(spark):
    asked = [(0, "/gone", "404", "http://x/p?q=1"), (5, "/gone", "404", "http://x/p?q=2"), (0, "/back", "404", "http://x/p"),
             (9, "/back", "301", "-"), (3, "/early", "200", "-"), (4, "/early", "404", "http://x/r"), (4, "/typed", "404", "-")]
    values = [(1, i, _line("192.0.2.1", at, "GET %s HTTP/1.1" % target, status, referer=page)) for i, (at, target, status, page) in enumerate(asked)]
    got = links.links_to_missing_pages(spark.createDataFrame(values, tables.LINE_SCHEMA)).collect()
    assert {(r.page, r.target, r.requests) for r in got} == {("http://x/p", "/gone", 2), ("http://x/r", "/early", 1)}


def _cached(rows, lifetimes):
    """A cache replayed row by row: figures by month and lifetime."""
    want = defaultdict(lambda: [0, 0, 0])
    for lifetime in lifetimes:
        stored = {}
        for ts, target, size in rows:
            figures = want[_utc(ts).year, _utc(ts).month, lifetime]
            figures[0] += 1
            if target in stored and ts - stored[target] < lifetime:
                figures[1] += 1
                figures[2] += size or 0
            else:
                stored[target] = ts
    return dict(want)


def test_cache_savings_equal_a_replay(spark, sample):
    rows = parse_records(tables.log_lines(spark, sample)).filter("status = '200' and startswith(request, 'GET ')").withColumn("size", byte_value("bytes"))
    want = _cached([(r.ts, r.request.split(" ")[1], r.size) for r in _once(spark, sample, rows)], (300, 3600, 86400))
    assert {tuple(r)[:3]: list(r)[3:] for r in caching.cache_savings(spark, sample).collect()} == want


def test_a_popular_target_is_replayed_over_many_frames(spark):
    rng = random.Random(5)
    rows = [(ts, rng.choice(["/hot", "/hot", "/hot", "/b", "/c%d" % rng.randrange(900)]), rng.choice([None, 7, 100]))
            for ts in sorted(rng.randrange(400_000) for _ in range(20_000))]
    requests = spark.createDataFrame([(1, i, target, ts, size) for i, (ts, target, size) in enumerate(rows)], "file_id long, line_no int, target string, ts long, size long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    try:
        got = {tuple(r)[:3]: list(r)[3:] for r in caching.savings_by_lifetime(requests, (1, 60, 5000)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == _cached(rows, (1, 60, 5000))


def test_copies_are_dropped_and_one_second_is_replayed_in_order_of_file_and_line(spark):
    rng = random.Random(8)
    rows = [(rng.choice([None, 1, 2, 3]), i, rng.choice([None, "", "/a", "/b"]), rng.randrange(1000, 1040), rng.choice([None, 0, 7, 100, 3000])) for i in range(400)]
    requests = spark.createDataFrame(rows, "file_id long, line_no int, target string, ts long, size long")
    got = {tuple(r)[:3]: list(r)[3:] for r in caching.savings_by_lifetime(requests.union(requests.limit(50)), (1, 5, 60)).collect()}
    rows.sort(key=lambda r: (r[3], r[0] or 0, r[1]))
    assert got == _cached([(ts, target, size) for _, _, target, ts, size in rows], (1, 5, 60))


def _paths(rows, least=2):
    """Paths of each session, found by walking through every client's requests."""
    sessions, last = [], {}
    for client, ts, ontology in rows:
        if client not in last or ts - last[client][0] > 1800:
            sessions.append((client, []))
            last[client] = ts, sessions[-1][1]
        visits = last[client][1]
        if not visits or visits[-1] != ontology:
            visits.append(ontology)
        last[client] = ts, visits
    found = defaultdict(list)
    for client, visits in sessions:
        for path in {tuple(visits[i:i + n]) for n in (2, 3, 4) for i in range(len(visits) - n + 1)}:
            found[path].append(client)
    return {(" > ".join(path), len(path), len(who), len(set(who))) for path, who in found.items() if len(who) >= least}


def test_visit_paths_equal_a_walk_through_the_sessions(spark, sample):
    counted = usage.counted_rows(tables.log_lines(spark, sample), tables.ontologies(spark, sample)).filter("remote_ip <> ''")
    want = _paths([(r.remote_ip, r.ts, r.ontology) for r in _once(spark, sample, counted)])
    assert {tuple(r) for r in visit_paths.frequent_visit_paths(spark, sample).collect()} == want


def test_paths_run_across_buckets(spark):
    rng = random.Random(3)
    rows = sorted((client, ts, rng.choice("aaaab" if ts % 7 else "abcd")) for client in ("p", "q", "r") for ts in rng.sample(range(90_000), 500))
    requests = spark.createDataFrame([(1, i, *row) for i, row in enumerate(rows)], "file_id long, line_no int, client string, ts long, ontology string")
    assert {tuple(r) for r in visit_paths.common_paths(requests).collect()} == _paths(rows)


def _alerts(rows, limit=10, span=3600):
    by_client, want = defaultdict(list), {}
    for r in rows:
        by_client[r.remote_ip].append(r.ts)
    for client, times in by_client.items():
        for t in times:
            recent = sum(t - span < other <= t for other in times)
            if recent >= limit:
                first, n, peak = want.get((client, _utc(t).date()), (t, 0, 0))
                want[client, _utc(t).date()] = min(first, t), n + 1, max(peak, recent)
    return {key: (_utc(first), n, peak) for key, (first, n, peak) in want.items()}


def test_alerts_are_right_after_late_lines_and_a_restart(spark, tmp_path):
    sample = data_dir("odd")
    lines, files = tables.log_lines(spark, sample), tables.log_files(spark, sample)
    inbox, work = str(tmp_path / "inbox"), str(tmp_path / "work")

    def deliver(part):
        lines.filter(F.pmod(F.xxhash64("line_no", "value"), F.lit(3)) == part).coalesce(1).write.parquet("%s/wave%d" % (inbox, part))

    def run():
        found = alerts.run_client_alerts(jobs.line_stream(spark, inbox + "/*", 1), files, work)
        return {(r.remote_ip, r.day): tuple(r)[2:] for r in found.collect()}

    deliver(0), deliver(1)
    early = run()
    deliver(2)
    want = _alerts(_once(spark, sample, parse_records(lines).filter("matched and remote_ip <> ''")))
    assert run() == want and early != want
    assert run() == want


def test_an_alert_comes_with_the_request_that_reaches_the_limit(spark, tmp_path):
    def deliver(wave, seconds):
        values = [(7, second, _line("192.0.2.9", second)) for second in seconds]
        spark.createDataFrame(values, tables.LINE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "inbox" / wave))

    def run():
        found = alerts.run_client_alerts(jobs.line_stream(spark, str(tmp_path / "inbox/*")), no_files, str(tmp_path / "work"), limit=3)
        return [(r.first_over, r.rows_over, r.peak) for r in found.collect()]

    no_files = spark.createDataFrame([], tables.LOG_FILES_SCHEMA)
    noon = 1_700_049_600
    deliver("a", [3590, 3600])
    assert run() == []
    deliver("b", [7189, 7200])  # the first request is 3599 seconds before 7189
    assert run() == [(_utc(noon + 7189), 1, 3)]
    deliver("c", [3601, 7189])  # one late line, and one that was there already
    assert run() == [(_utc(noon + 3601), 3, 4)]
