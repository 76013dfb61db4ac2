"""Sessions cut at idle gaps, against a plain per-client loop."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtally.functions.columns import utc_log_seconds
from logtally.operators.sessions import session_summaries, sessionize
from logtally.plans import clients
from logtally.plans.traffic import clean_requests
from logtally.sources import tables
from tests.conftest import data_dir


def _loop_sessions(events, idle):
    by_client = {}
    for client, ts in events:
        if ts is not None:
            by_client.setdefault(client, []).append(ts)
    out = {}
    for client, times in by_client.items():
        times.sort()
        sessions = []
        for t in times:
            if sessions and t - sessions[-1][-1] <= idle:
                sessions[-1].append(t)
            else:
                sessions.append([t])
        out[client] = [(len(s), s[0], s[-1]) for s in sessions]
    return out


def _spark_sessions(df, idle, bucket):
    got = {}
    for r in session_summaries(sessionize(df, idle_seconds=idle, bucket_seconds=bucket)).collect():
        got.setdefault(r.client, []).append((r.session, r.requests, r.start, r.end))
    return {c: [x[1:] for x in sorted(v)] for c, v in got.items()}


def test_sessions_across_bucket_edges(spark):
    # Made-up request times (seconds): a busy client whose sessions cross
    # bucket edges, repeated timestamps, a lone request and a NULL time.
    events = [("busy", t) for t in range(0, 20000, 700)] + [("busy", 50000), ("busy", 50000), ("busy", 51700)]
    events += [("lone", 12345), ("gappy", 0), ("gappy", 1801), ("gappy", 3601), ("gappy", 3602), ("null", None)]
    df = spark.createDataFrame(events, "client string, ts long")
    for idle, bucket in ((1800, 3600), (600, 1000), (1800, 100)):
        assert _spark_sessions(df, idle, bucket) == _loop_sessions(events, idle)


def test_sessions_of_the_sample_logs(spark):
    sample = data_dir("odd")
    rows = clean_requests(tables.log_lines(spark, sample)).filter(F.col("remote_ip") != "")
    events = rows.select(F.col("remote_ip").alias("client"), utc_log_seconds("date_time", "zone").alias("ts"))
    pairs = [(r.client, r.ts) for r in events.collect()]
    assert _spark_sessions(events, 1800, 3600) == _loop_sessions(pairs, 1800)


def test_client_sessions_report_totals(spark):
    sample = data_dir("sf0.01")
    report = clients.client_sessions(spark, sample).collect()
    rows = clean_requests(tables.log_lines(spark, sample)).filter(F.col("remote_ip") != "")
    timed = rows.filter(utc_log_seconds("date_time", "zone").isNotNull()).count()
    assert sum(r.requests for r in report) == timed
    assert all(r.sessions >= 1 and r.requests >= r.sessions and r.longest_session_seconds >= 0 for r in report)
    assert all(isinstance(r.year, int) and 1 <= r.month <= 12 for r in report)
    assert dt.date(report[0].year, report[0].month, 1)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(0, 20000))),
             min_size=1, max_size=60),
    st.integers(1, 3000),
    st.integers(1, 5000),
)
def test_sessions_equal_the_loop_for_any_bucket_size(spark, events, idle, bucket):
    df = spark.createDataFrame(events, "client string, ts long")
    assert _spark_sessions(df, idle, bucket) == _loop_sessions(events, idle)
