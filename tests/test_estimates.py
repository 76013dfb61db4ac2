"""Approximate and model-based reports against brute-force answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.functions.columns import byte_value
from logtally.operators.client_features import latest_labels
from logtally.plans import bots, clients, forecast, usage
from logtally.sources import tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def sample():
    return data_dir("sf0.01")


def test_approx_distinct_clients_within_five_percent(spark, sample):
    exact = {(r.year, r.month, r.ontology): (r.requests, r.clients)
             for r in usage.distinct_clients_by_ontology_month(spark, sample).collect()}
    got = clients.approx_distinct_clients(spark, sample).collect()
    assert len(got) == len(exact)
    for r in got:
        requests, clients_exact = exact[(r.year, r.month, r.ontology)]
        assert r.requests == requests
        assert abs(r.clients_estimate - clients_exact) <= math.ceil(0.05 * clients_exact)


def test_approx_bytes_quantiles_rank_error(spark, sample):
    rows = usage.counted_rows(tables.log_lines(spark, sample), tables.ontologies(spark, sample))
    sizes = rows.select("ontology", byte_value("bytes").alias("size")).filter(F.col("size").isNotNull())
    by_ontology = {}
    for r in sizes.collect():
        by_ontology.setdefault(r.ontology, []).append(r.size)
    got = clients.approx_bytes_quantiles(spark, sample).collect()
    assert {r.ontology for r in got} == set(by_ontology)
    for r in got:
        values = sorted(by_ontology[r.ontology])
        n = len(values)
        assert r.n == n
        slack = math.ceil(0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            assert first - slack <= target <= last + slack


def test_heavy_hitters_bounds(spark, sample):
    rows = clients.clean_requests(tables.log_lines(spark, sample)).filter(F.col("remote_ip") != "")
    counts = {r.remote_ip: r["count"] for r in rows.groupBy("remote_ip").count().collect()}
    total = sum(counts.values())
    got = {r.remote_ip: r.requests_estimate for r in clients.heavy_hitter_clients(spark, sample).collect()}
    for ip, c in counts.items():
        if c >= 0.01 * total:
            assert ip in got
        if c < 0.009 * total:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - counts[ip]) <= 0.001 * total


def test_sampled_usage_keys_come_from_the_exact_report(spark, sample):
    exact = {(r.year, r.month, r.ontology): r["count"] for r in usage.ontology_monthly_usage(spark, sample).collect()}
    got = usage.sampled_usage_estimate(spark, sample, seed=11).collect()
    assert got
    for r in got:
        assert (r.year, r.month, r.ontology) in exact
        assert r.count_estimate % 10 == 0
        if exact[(r.year, r.month, r.ontology)] >= 10000:
            assert abs(r.count_estimate - exact[(r.year, r.month, r.ontology)]) <= 0.1 * exact[(r.year, r.month, r.ontology)]


def test_forecast_equals_least_squares_on_zero_filled_history(spark, sample):
    monthly = usage.monthly_usage(tables.log_lines(spark, sample), tables.ontologies(spark, sample))
    history = [r for r in monthly.collect() if r.year is not None]
    last = max(r.year * 12 + r.month - 1 for r in history)
    got = {r.ontology: r for r in forecast.trend_forecast(monthly).collect()}
    per = {}
    for r in history:
        per.setdefault(r.ontology, {})[r.year * 12 + r.month - 1] = r["count"]
    assert set(got) == set(per)
    for ontology, series in per.items():
        t0 = min(series)
        ts = np.arange(t0, last + 1)
        ys = np.array([series.get(t, 0) for t in ts], dtype=float)
        slope, intercept = np.polyfit(ts - t0, ys, 1) if len(ts) > 1 else (0.0, ys[0])
        want = max(intercept + slope * len(ts), 0.0)
        r = got[ontology]
        assert r.forecast == pytest.approx(want, abs=1e-6)
        assert r.history_months == len(ts)
        assert r.last_count == series.get(last, 0)
        assert (r.year * 12 + r.month - 1) == last + 1


def _union_find_components(edges, nodes):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in nodes:
        find(("a", a))
    for a, g in edges:
        ra, rg = find(("a", a)), find(("g", g))
        if ra != rg:
            parent[ra] = rg
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return groups, find


def test_agent_clusters_equal_union_find(spark, sample):
    from logtally.operators.parse import parse_records

    records = parse_records(tables.log_lines(spark, sample))
    known = records.filter(F.col("remote_ip") != "")
    nodes = [r.remote_ip for r in known.select("remote_ip").distinct().collect()]
    edges = [(r.remote_ip, r.user_agent) for r in
             known.filter(~F.col("user_agent").isin("", "-")).select("remote_ip", "user_agent").distinct().collect()]
    groups, find = _union_find_components(edges, nodes)
    got = {r.remote_ip: r for r in bots.agent_clusters(records).collect()}
    assert set(got) == set(nodes)
    for ip in nodes:
        members = groups[find(("a", ip))]
        addresses = sorted(m[1] for m in members if m[0] == "a")
        agents = [m[1] for m in members if m[0] == "g"]
        r = got[ip]
        assert r.component == min(addresses, key=lambda s: s.encode("utf-8"))
        assert r.clients == len(addresses)
        assert r.agents == len(agents)
        assert r.flagged == any("bot" in a or "crawler" in a for a in agents)


def test_agent_clusters_on_a_long_chain(spark):
    # Made-up addresses chained through shared agents: a7 - g6 - a6 - ... - a0.
    n = 40
    rows = []
    for i in range(n):
        rows.append(("10.0.%d.1" % i, "agent-%d" % i))
        rows.append(("10.0.%d.1" % (i + 1), "agent-%d" % i))
    rows.append(("10.9.9.9", "-"))
    rows.append(("10.9.9.8", "lonely crawler"))
    df = spark.createDataFrame(rows, "remote_ip string, user_agent string")
    got = {r.remote_ip: r for r in bots.agent_clusters(df).collect()}
    chain = ["10.0.%d.1" % i for i in range(n + 1)]
    smallest = min(chain, key=lambda s: s.encode("utf-8"))
    for ip in chain:
        assert (got[ip].component, got[ip].clients, got[ip].agents, got[ip].flagged) == (smallest, n + 1, n, False)
    assert (got["10.9.9.9"].clients, got["10.9.9.9"].agents, got["10.9.9.9"].flagged) == (1, 0, False)
    assert (got["10.9.9.8"].component, got["10.9.9.8"].agents, got["10.9.9.8"].flagged) == ("10.9.9.8", 1, True)


def _auc(scores, labels):
    pos = [s for s, lab in zip(scores, labels) if lab]
    neg = [s for s, lab in zip(scores, labels) if not lab]
    return sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2])
def test_classifier_on_held_out_clients(spark, sample, seed):
    features = bots.client_feature_table(tables.log_lines(spark, sample))
    labels = latest_labels(tables.client_labels(spark, sample))
    halves = labels.withColumn("_train", F.xxhash64("remote_ip", F.lit(seed)) % 2 == 0)
    train = halves.filter("_train").drop("_train")
    held_out = halves.filter("not _train").select("remote_ip", F.col("automated").alias("truth"))
    rows = bots.score_clients(features, train).join(held_out, on="remote_ip").collect()
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert _auc([r.score for r in rows], [r.truth for r in rows]) >= 0.85
    assert sum(r.automated == r.truth for r in rows) / len(rows) >= 0.8


def test_latest_label_wins_and_true_wins_ties(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    reviews = spark.createDataFrame(
        [("a", True, t1), ("a", False, t2), ("b", False, t1), ("b", True, t1), ("c", False, t1)],
        "client string, automated boolean, reviewed_at timestamp")
    got = {r.remote_ip: r.automated for r in latest_labels(reviews).collect()}
    assert got == {"a": False, "b": True, "c": False}


def test_behaviour_clusters_cover_every_client(spark, sample):
    got = bots.client_behavior_clusters(spark, sample)
    features = bots.client_feature_table(tables.log_lines(spark, sample))
    assert got.count() == features.count()
    assert got.filter(F.col("cluster").isNull()).count() == 0
    assert got.select("cluster").distinct().count() == 6
    assert bots.client_behavior_clusters(spark, sample, k=3).select("cluster").distinct().count() == 3


def test_forecast_ignores_stray_future_dates(spark):
    import datetime as dt

    from logtally.plans.forecast import trend_forecast

    steady = [(2021, m, "go", 1000) for m in range(1, 13)]
    usage = spark.createDataFrame(steady + [(2099, 5, "go", 1)], "year int, month int, ontology string, count long")
    row = trend_forecast(usage).first()
    assert (row.year, row.month, round(row.forecast)) == (2022, 1, 1000)
    row = trend_forecast(usage, as_of=dt.date(2021, 6, 30)).first()
    assert (row.year, row.month, row.history_months) == (2021, 7, 6)
