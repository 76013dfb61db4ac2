"""Per-server CSV reports merged and ranked; report sinks; plan shape."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from logtally.plans import merge, traffic, usage
from logtally.sources.reports import read_usage_csv, write_json_lines, write_single_csv
from tests.conftest import data_dir

# Made-up per-server reports.
SERVER_A = "year,month,ontology,count\n2021,3,go,10\n2021,3,hp,4\n2021,3,doid,1\n2021,4,go,3000000000\n"
SERVER_B = "year,month,ontology,count\n2021,3,go,5\n2021,3,chebi,4\n2022,3,go,7\n,,go,2\n"


@pytest.fixture
def report_dir(tmp_path):
    folder = tmp_path / "reports"
    folder.mkdir()
    (folder / "server_a.csv").write_text(SERVER_A)
    (folder / "server_b.csv").write_text(SERVER_B)
    return str(folder)


def test_csv_reports_keep_large_counts_and_empty_fields(spark, report_dir):
    rows = {tuple(r) for r in read_usage_csv(spark, report_dir).collect()}
    assert (2021, 4, "go", 3000000000) in rows
    assert (None, None, "go", 2) in rows
    assert len(rows) == 8


def test_merged_ranking_of_csv_reports(spark, report_dir, tmp_path):
    out = str(tmp_path / "merged")
    got = merge.merged_usage_ranking_from_csv(spark, report_dir, out).collect()
    assert [tuple(r) for r in got] == [
        (None, None, "go", 2, 0.0),
        (2021, 3, "go", 15, 1.0),
        (2022, 3, "go", 7, 0.75),
        (2021, 3, "chebi", 4, 0.25),
        (2021, 3, "hp", 4, 0.25),
        (2021, 3, "doid", 1, 0.0),
        (2021, 4, "go", 3000000000, 0.0),
    ]
    files = glob.glob(os.path.join(out, "*.csv"))
    assert len(files) == 1
    with open(files[0]) as f:
        assert f.readline().strip() == "year,month,ontology,requests"
    top = merge.top_decile(merge.merged_ranking(read_usage_csv(spark, report_dir))).collect()
    assert [(r.year, r.month, r.ontology) for r in top] == [(2021, 3, "go")]


def test_single_csv_sink_replaces_the_folder(spark, tmp_path):
    out = str(tmp_path / "report")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    write_single_csv(df, out)
    back = write_single_csv(df.filter("n = 1"), out)
    assert [tuple(r) for r in back.collect()] == [(1, "a")]
    assert len(glob.glob(os.path.join(out, "*.csv"))) == 1


def test_json_lines_sink_refuses_an_existing_folder(spark, tmp_path):
    out = str(tmp_path / "rows")
    df = spark.createDataFrame([(1, None)], "n int, s string")
    assert write_json_lines(df, out).collect()[0].n == 1
    with pytest.raises(Exception):
        write_json_lines(df, out)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_main_report_plan_is_one_scan_one_regex_pass_no_python(spark):
    sample = data_dir("sf0.001")
    lines = usage.tables.log_lines(spark, sample)
    report = usage.monthly_usage(lines, usage.tables.ontologies(spark, sample))
    plan = _plan(report)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("regexp_replace(value") == 1
    assert "Generate inline" in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "log_lines" in line]
    assert len(scans) == 1 and "ReadSchema: struct<value:string>" in scans[0]


def test_top_k_uses_a_partial_group_limit(spark):
    from logtally.plans import clients

    sample = data_dir("sf0.001")
    plan = _plan(clients.top_clients_by_month(spark, sample))
    assert "WindowGroupLimit" in plan


def test_json_output_of_the_ui_report_reads_back(spark, tmp_path):
    sample = data_dir("sf0.001")
    out = str(tmp_path / "ui")
    got = traffic.ui_monthly_requests(spark, sample, out)
    assert got.schema.simpleString() == "struct<year:int,month:int,count:bigint>"
    assert got.agg(F.sum("count")).first()[0] > 0


def test_per_server_csv_files(spark, tmp_path):
    from logtally.plans import files

    sample = data_dir("sf0.01")
    out = str(tmp_path / "per_server")
    got = files.server_ontology_usage(spark, sample, out)
    servers = {r.server_id for r in got.select("server_id").distinct().collect()}
    folders = sorted(d for d in os.listdir(out) if d.startswith("server_id="))
    assert len(folders) == len(servers)
    for d in folders:
        csvs = glob.glob(os.path.join(out, d, "*.csv"))
        assert len(csvs) == 1
        with open(csvs[0]) as f:
            assert f.readline().strip() == "year,month,ontology,count"
    files.server_ontology_usage(spark, sample, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("server_id=")) == folders


def test_custom_analysis_with_caller_steps(spark):
    from logtally.operators.filters import drop_bots_strict, drop_static_assets, keep_api_success, keep_well_formed
    from logtally.operators.parse import parse_access_log
    from logtally.plans import records
    from logtally.plans.traffic import api_clean_requests

    sample = data_dir("odd")
    lines = usage.tables.log_lines(spark, sample)
    custom = records.custom_analysis(
        lines,
        parse=lambda df: parse_access_log(drop_bots_strict(df)),
        include=keep_api_success,
        exclude=lambda df: drop_static_assets(keep_well_formed(df)),
    )
    builtin = api_clean_requests(lines).select(*custom.columns)
    assert sorted(map(tuple, custom.collect())) == sorted(map(tuple, builtin.collect()))
    registered = records.api_request_analysis(spark, sample)
    assert registered.count() == custom.count()
    only_head = records.custom_analysis(lines, parse=parse_access_log,
                                        include=lambda df: df.filter(F.col("request").startswith("HEAD ")),
                                        exclude=lambda df: df)
    assert all(r.request.startswith("HEAD ") for r in only_head.select("request").collect())


def test_ids_keep_their_blanks_through_csv(spark, tmp_path):
    from logtally.plans.merge import merged_usage_ranking_from_csv
    from logtally.sources.reports import read_usage_csv, write_single_csv

    rows = [(2021, 1, "go", 5), (2021, 1, " go", 7), (2021, 1, "go ", 9)]
    usage = spark.createDataFrame(rows, "year int, month int, ontology string, count long")
    path = str(tmp_path / "usage")
    write_single_csv(usage, path)
    assert sorted(map(tuple, read_usage_csv(spark, path).collect())) == sorted(rows)
    ranked = merged_usage_ranking_from_csv(spark, path)
    assert {(r.ontology, r.requests) for r in ranked.collect()} == {(o, n) for _, _, o, n in rows}


def test_reports_from_a_folder_of_text_logs(spark, tmp_path):
    """Made-up log lines."""
    from logtally import cli

    line = '192.0.2.1 - - [03/Mar/2021:10:00:00 +0000] "GET /obx/ontologies/go/terms HTTP/1.1" 200 5 "-" "x"\n'
    (tmp_path / "logs" / "a").mkdir(parents=True)
    (tmp_path / "logs" / "a" / "x.log").write_text(line * 3)
    (tmp_path / "logs" / "y.log").write_text(line + "broken\n")
    spark.createDataFrame([("go", True)], "ontology_id string, listed boolean").write.parquet(str(tmp_path / "ontologies.parquet"))
    for report, more, expected in (("log_folder_line_count", [], ["5"]), ("log_folder_usage_report", ["--catalog", str(tmp_path)], ["2021,3,go,4"])):
        out = str(tmp_path / report)
        assert cli.main([report, str(tmp_path / "logs"), "--output", out, "--format", "csv", *more], spark=spark) == 0
        assert [r.value for r in spark.read.text(out).collect()][1:] == expected
