"""Records for sharing and the recovery of quarantined lines."""

from __future__ import annotations

import glob
import hashlib
import hmac

from pyspark.sql import functions as F

from logtally.operators.parse import parse_records
from logtally.plans import records
from logtally.sources import tables
from tests.conftest import as_bag, data_dir

SECRET = b"made up for this test"


def test_pseudonyms_are_stable_and_hide_addresses(spark, tmp_path):
    folder = data_dir("odd")
    first = records.publish_anonymous_records(spark, folder, str(tmp_path / "a"), SECRET)
    again = records.publish_anonymous_records(spark, folder, str(tmp_path / "b"), SECRET)
    other = records.publish_anonymous_records(spark, folder, str(tmp_path / "c"))
    assert as_bag(first.collect()) == as_bag(again.collect())
    known = {r[0] for r in first.select("client").distinct().collect()}
    assert known & {r[0] for r in other.select("client").distinct().collect()} <= {""}

    matched = parse_records(tables.log_lines(spark, folder)).filter("matched")
    rows = matched.select("file_id", "line_no", "remote_ip", "request", "referer", "status").collect()
    expected = as_bag(
        (r.file_id, r.line_no, r.remote_ip and hmac.new(SECRET, r.remote_ip.encode(), hashlib.sha256).hexdigest(),
         r.request.split("?")[0], r.referer.split("?")[0], r.status) for r in rows)
    assert as_bag(first.select("file_id", "line_no", "client", "request", "referer", "status").collect()) == expected


def test_secret_is_not_written_or_shown(spark, tmp_path):
    hidden = parse_records(tables.log_lines(spark, data_dir("odd"))).select(records.pseudonym(F.col("remote_ip"), SECRET))
    plan = hidden._jdf.queryExecution().toString()
    assert SECRET.decode() not in plan and SECRET.hex() not in plan.lower()
    records.publish_anonymous_records(spark, data_dir("odd"), str(tmp_path / "out"), SECRET)
    for path in glob.glob(str(tmp_path / "out" / "**"), recursive=True):
        if path.endswith(".parquet"):
            with open(path, "rb") as written:
                assert SECRET not in written.read()


def test_recovered_lines_move_from_quarantine_to_the_records(spark, tmp_path):
    good = '%s - - [02/Mar/2021:10:00:00 +0000] "GET /ols/api HTTP/1.1" 200 5'
    texts = [good % "10.0.0.1", good % "2001:db8::1", good % "2001:db8::1", good % "Host.example", "", "cut - - [02/Mar"]
    lines = spark.createDataFrame([(1, k, t) for k, t in enumerate(texts)], tables.LINE_SCHEMA)
    out = str(tmp_path / "validated")
    before, quarantine = records.split_valid_lines(lines, out)
    assert before.count() == 1 and quarantine.count() == 5
    recovered = records.recover_lines(spark, out)
    assert sorted(r.remote_ip for r in recovered.collect()) == ["2001:db8::1", "2001:db8::1", "Host.example"]
    after, left = records.read_validated_lines(spark, out)
    assert sorted(r.line_no for r in after.collect()) == [0, 1, 2, 3]
    assert sorted(r.value for r in left.collect()) == ["", "cut - - [02/Mar"]
    assert records.recover_lines(spark, out).count() == 0
    assert records.read_validated_lines(spark, out)[1].count() == 2


def test_validating_no_lines(spark, tmp_path):
    out = str(tmp_path / "none")
    valid, quarantine = records.split_valid_lines(spark.createDataFrame([], tables.LINE_SCHEMA), out)
    assert valid.count() == quarantine.count() == 0
    assert records.recover_lines(spark, out).count() == 0
