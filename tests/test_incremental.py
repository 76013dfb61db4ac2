"""Streaming jobs, the text-log loader and the usage upsert: results equal the
batch reports, and stopping and restarting neither loses nor repeats rows."""

from __future__ import annotations

import gzip
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logtally.plans import folders, merge, records, traffic, upsert, usage
from logtally.sources import tables
from logtally.sources.text_logs import ingest_log_files, loaded_files, read_log_files
from logtally.streaming import jobs
from tests.conftest import data_dir


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def sample():
    return data_dir("odd")


@pytest.fixture(scope="module")
def landing_parts(spark, sample, tmp_path_factory):
    """The sample's log lines split into six Parquet files, delivered in two waves."""
    root = str(tmp_path_factory.mktemp("arrivals"))
    lines = tables.read_table(spark, sample, tables.LOG_LINES)
    parts = lines.withColumn("_part", F.abs(F.xxhash64("file_id", "line_no", "value")) % 6)
    staged = root + "/staged"
    parts.write.partitionBy("_part").parquet(staged)
    return root, staged


def _deliver(spark, staged, target, parts):
    for p in parts:
        spark.read.parquet("%s/_part=%d" % (staged, p)).coalesce(1).write.mode("overwrite").parquet(
            "%s/part%d" % (target, p))


def test_streaming_usage_and_counts_survive_a_restart(spark, sample, landing_parts):
    root, staged = landing_parts
    inbox = root + "/inbox_usage"
    catalog = tables.ontologies(spark, sample)
    work = root + "/work_usage"
    _deliver(spark, staged, inbox, [0, 1, 2])
    first = jobs.run_ontology_usage(jobs.line_stream(spark, inbox + "/*", 1), catalog, work)
    assert first.count() > 0
    _deliver(spark, staged, inbox, [3, 4, 5])
    final = jobs.run_ontology_usage(jobs.line_stream(spark, inbox + "/*", 1), catalog, work)
    assert _bag(final) == _bag(usage.ontology_monthly_usage(spark, sample))
    # Six micro-batches in two runs, of which each keeps its newest results, beside the first empty one.
    assert sorted(os.listdir(work + "/result")) == ["version=%d" % v for v in (-1, 1, 2, 4, 5)]

    work = root + "/work_count"
    _deliver(spark, staged, root + "/inbox_count", [0, 1, 2, 3])
    jobs.run_clean_request_count(jobs.line_stream(spark, root + "/inbox_count/*", 2), work)
    _deliver(spark, staged, root + "/inbox_count", [4, 5])
    final = jobs.run_clean_request_count(jobs.line_stream(spark, root + "/inbox_count/*", 2), work)
    assert _bag(final) == _bag(traffic.clean_request_count(spark, sample))


def test_streaming_api_monthly_and_quarantine(spark, sample, landing_parts):
    root, staged = landing_parts
    inbox = root + "/inbox_api"
    _deliver(spark, staged, inbox, range(6))
    got = jobs.run_api_monthly(jobs.line_stream(spark, inbox + "/*", 3), root + "/work_api")
    assert _bag(got) == _bag(traffic.api_monthly_requests(spark, sample))

    inbox = root + "/inbox_quarantine"
    work = root + "/work_quarantine"
    _deliver(spark, staged, inbox, [0, 1])
    jobs.run_quarantine(jobs.line_stream(spark, inbox + "/*", 1), work)
    _deliver(spark, staged, inbox, [2, 3, 4, 5])
    quarantine = jobs.run_quarantine(jobs.line_stream(spark, inbox + "/*", 1), work)
    assert _bag(quarantine) == _bag(records.quarantine_unparsed_lines(spark, sample))
    valid = jobs.quarantine_records(spark, work)
    assert valid.count() + quarantine.count() == tables.read_table(spark, sample, tables.LOG_LINES).count()


def test_streaming_server_usage_merge(spark, sample, tmp_path):
    inbox = str(tmp_path / "reports")
    reports = tables.server_usage(spark, sample)
    for i, part in enumerate(reports.randomSplit([1.0, 1.0, 1.0], seed=3)):
        part.coalesce(1).write.parquet("%s/wave%d" % (inbox, i))
    got = jobs.run_server_usage_merge(jobs.usage_report_stream(spark, inbox + "/*", 1), str(tmp_path / "work"))
    want = merge.merged_usage_ranking(spark, sample).select("year", "month", "ontology", "requests")
    assert _bag(got) == _bag(want)


def _write(path, data: bytes, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with (gzip.open if compress else open)(path, "wb") as out:
        out.write(data)


def test_text_loader_numbers_lines_exactly_and_resumes(spark, tmp_path):
    # Made-up log files: empty lines, a carriage return and a file large
    # enough to be read as several splits.
    landing = str(tmp_path / "landing")
    big = ["line %d %s" % (i, "x" * (i % 17)) for i in range(1, 3001)]
    big[10] = ""
    big[20] = "carriage\rreturn"
    _write(landing + "/101/access.log", ("\n".join(big) + "\n").encode())
    _write(landing + "/102/access.log.gz", "first\n\nthird\n".encode(), compress=True)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        batch = {(r.file_id, r.line_no): r.value for r in read_log_files(spark, landing + "/*/*").collect()}
        table = str(tmp_path / "table")
        first = ingest_log_files(spark, landing, table, max_files_per_trigger=1)
        assert first.count() == 3003
        _write(landing + "/103/late.log", "late one\nlate two".encode())
        final = {(r.file_id, r.line_no): r.value for r in ingest_log_files(spark, landing, table).collect()}
        again = ingest_log_files(spark, landing, table).count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = {(101, i + 1): v for i, v in enumerate(big)}
    want.update({(102, 1): "first", (102, 2): "", (102, 3): "third"})
    assert batch == want
    want.update({(103, 1): "late one", (103, 2): "late two"})
    assert final == want
    assert again == len(want)
    assert sorted((r.file_id, r.lines) for r in loaded_files(spark, table).collect()) == [(101, 3000), (102, 3), (103, 2)]


def test_upsert_batches_grow_and_rerun_changes_nothing(spark, tmp_path):
    sample = data_dir("sf0.001")
    store = str(tmp_path / "store")
    final = upsert.usage_upsert(spark, sample, store, period="quarter")
    want = _bag(usage.ontology_monthly_usage(spark, sample))
    assert _bag(final) == want
    commits = spark.read.parquet(store + "/commits").orderBy("version").collect()
    previous = {}
    for c in commits:
        current = {(r.year, r.month, r.ontology): r["count"] for r in upsert.usage_version(spark, store, c.version).collect()}
        assert all(key in current and current[key] >= n for key, n in previous.items())
        previous = current
    assert _bag(upsert.usage_upsert(spark, sample, store, period="quarter")) == want
    assert spark.read.parquet(store + "/commits").count() == len(commits)


def test_plain_text_reader_and_paths_outside_the_landing_layout(spark, tmp_path):
    from logtally.plans.traffic import non_bot_lines
    from logtally.sources.text_logs import read_log_text

    # Made-up lines, one of them from a crawler.
    folder = tmp_path / "misc"
    folder.mkdir()
    (folder / "a.log").write_text("one\nexample crawler\n\nfour\n")
    lines = read_log_text(spark, str(folder))
    assert [tuple(r) for r in non_bot_lines(lines).collect()] == [(4, 3)]
    numbered = read_log_files(spark, str(folder / "a.log")).collect()
    assert sorted((r.line_no, r.value) for r in numbered) == [(1, "one"), (2, "example crawler"), (3, ""), (4, "four")]
    assert all(r.file_id is None for r in numbered)


def test_upsert_merges_files_that_arrive_later(spark, tmp_path):
    sample = data_dir("sf0.01")
    lines = tables.log_lines(spark, sample)
    files = tables.log_files(spark, sample)
    catalog = tables.ontologies(spark, sample)
    cutoff = files.agg(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    early = files.filter(F.col("received_at") <= F.lit(cutoff))
    store = str(tmp_path / "store")
    first = upsert.upsert_usage(spark, lines.join(early.select("file_id"), "file_id", "left_semi"), early,
                                catalog, store)
    assert first.count() > 0
    final = upsert.upsert_usage(spark, lines, files, catalog, store)
    assert _bag(final) == _bag(usage.ontology_monthly_usage(spark, sample))
    again = upsert.upsert_usage(spark, lines, files, catalog, store)
    assert _bag(again) == _bag(final)


def test_upsert_counts_lines_that_arrive_after_their_file_was_listed(spark, sample, tmp_path):
    lines, files, catalog = tables.log_lines(spark, sample), tables.log_files(spark, sample), tables.ontologies(spark, sample)
    late = F.col("file_id") % 3 == 0
    store = str(tmp_path / "store")
    upsert.upsert_usage(spark, lines.filter(~late), files, catalog, store, period="quarter")
    final = upsert.upsert_usage(spark, lines, files, catalog, store, period="quarter")
    assert _bag(final) == _bag(usage.ontology_monthly_usage(spark, sample))


def test_numbered_lines_do_not_depend_on_later_splits(spark, tmp_path):
    text = ["line %d" % k for k in range(50_000)]
    (tmp_path / "7").mkdir()
    (tmp_path / "7" / "a.log").write_text("\n".join(text) + "\n")
    numbered = read_log_files(spark, str(tmp_path / "7" / "a.log"))
    spark.conf.set("spark.sql.files.minPartitionNum", "23")
    try:
        assert [r.value for r in numbered.orderBy("line_no").collect()] == text
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_upsert_counts_the_rest_of_a_merged_file(spark, sample, tmp_path):
    """Half of every file's lines come first, and all of them later."""
    lines, files, catalog = tables.log_lines(spark, sample), tables.log_files(spark, sample), tables.ontologies(spark, sample)
    store = str(tmp_path / "store")
    half = lines.filter("line_no % 2 = 0")
    assert _bag(upsert.upsert_usage(spark, half, files, catalog, store, "quarter")) == _bag(usage.monthly_usage(half, catalog))
    want = _bag(usage.monthly_usage(lines, catalog))
    assert _bag(upsert.upsert_usage(spark, lines, files, catalog, store, "quarter")) == want
    assert _bag(upsert.upsert_usage(spark, lines, files, catalog, store, "quarter")) == want


def test_text_folder_gives_usage_and_line_count_in_one_pass(spark, sample):
    lines, catalog = tables.log_lines(spark, sample), tables.ontologies(spark, sample)
    report, total = folders.usage_and_line_count(lines.select("value"), catalog)
    assert _bag(report) == _bag(usage.monthly_usage(lines, catalog))
    assert total == lines.count()
    assert folders.usage_and_line_count(lines.select("value").limit(0), catalog)[1] == 0
