"""Templates of unparsed lines and clients that call at fixed intervals, on made-up rows."""

from __future__ import annotations

import datetime as dt

from logtally.plans import quarantine, records, schedules
from tests.conftest import data_dir


def test_frequent_shapes_become_templates(spark):
    # Invented lines: clients logged by name, a server that also logs its name, and noise.
    named = ['host%d.example.net - - [01/Jan/2022:00:00:%02d +0000] "GET /x%d HTTP/1.1" 200 %d' % (k, k, k, k * 7) for k in range(50)]
    tagged = ["%s web read %s ok" % (chr(103 + k % 20) * 3, chr(103 + k % 19) * 4) for k in range(40)]
    noise = ["%s" % ("ghijk"[k] * (k + 1) + " " * k) for k in range(5)]
    lines = spark.createDataFrame([(x,) for x in [*named, *tagged, *noise, None, ""]], "value string")
    got = {r.template: (r.lines, r.example) for r in quarantine.line_templates(lines, share=0.1).collect()}
    assert got == {
        'host0.example.net - - [...] "..." 0 0': (50, min(named)),
        "* web read * ok": (40, min(tagged)),
        None: (7, ""),
    }
    assert quarantine.line_templates(lines.limit(0)).collect() == []


def test_templates_count_every_unparsed_line(spark):
    sample = data_dir("odd")
    got = quarantine.quarantine_templates(spark, sample).collect()
    assert sum(r.lines for r in got) == records.quarantine_unparsed_lines(spark, sample).count()
    assert len(got) <= 101


def test_fixed_intervals_are_found(spark):
    day, start = 86_400, 1_700_000_000
    times = {
        "nightly": [start + k * day + late for k in range(12) if k != 7 for late in (20 * (k % 3), 70, 130)],  # one night is missing
        "quarterly": [start + 900 * k for k in range(9)],
        "person": [start + k * k * 1000 for k in range(12)],
        "short": [start + 3600 * k for k in range(5)],
        "constant": [start + 10 * k for k in range(500)],
    }
    rows = [(client, at) for client, ats in times.items() for at in ats] + [("nightly", None)]
    got = {r.client: r for r in schedules.scheduled_runs(spark.createDataFrame(rows, "client string, ts long")).collect()}
    assert set(got) == {"nightly", "quarterly"}
    nightly, quarterly = got["nightly"], got["quarterly"]
    assert (nightly.interval_minutes, nightly.intervals, nightly.regular_share, nightly.requests) == (1440, 10, 0.9, 33)
    assert (quarterly.interval_minutes, quarterly.intervals, quarterly.regular_share, quarterly.requests) == (15, 8, 1.0, 9)
    assert quarterly.last_run - quarterly.first_run == dt.timedelta(hours=2)
