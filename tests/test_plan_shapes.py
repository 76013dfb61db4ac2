"""Physical plans keep the properties that matter on large inputs."""

from __future__ import annotations

import re

import pytest

from logtally.operators.client_features import client_features
from logtally.operators.parse import add_ontology_path, parse_records
from logtally.plans import caching, files, usage
from logtally.sources import tables
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_client_features_need_no_expand(spark):
    sample = data_dir("sf0.001")
    plan = _plan(client_features(add_ontology_path(parse_records(tables.log_lines(spark, sample)))))
    assert "Expand" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_repeated_rows_are_dropped_by_hash_aggregation(spark):
    plan = _plan(files.dedup_ontology_usage(spark, data_dir("sf0.001")))
    row_dedup = [line for line in plan.splitlines() if "line_no" in line and "Aggregate" in line]
    assert row_dedup and all("HashAggregate" in line and "ObjectHashAggregate" not in line for line in row_dedup)
    assert "Window" not in plan


def test_usage_rows_parse_once_and_broadcast_the_catalog(spark):
    sample = data_dir("sf0.001")
    plan = _plan(usage.counted_rows(tables.log_lines(spark, sample), tables.ontologies(spark, sample)))
    assert plan.count("regexp_replace(value") == 1
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan


def test_lines_meet_the_file_table_after_aggregation(spark):
    sample = data_dir("sf0.001")
    plan = _plan(files.usage_by_server(tables.log_lines(spark, sample), tables.log_files(spark, sample),
                                       tables.ontologies(spark, sample)))
    join_line = next(i for i, line in enumerate(plan.splitlines()) if "LeftOuter" in line)
    below = "\n".join(plan.splitlines()[join_line:])
    assert "HashAggregate(keys=[file_id" in below


def test_lines_are_parsed_where_they_are_read(spark):
    from logtally.plans.traffic import clean_requests
    from logtally.sources import tables

    plan = clean_requests(tables.log_lines(spark, data_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_distinct_lines_are_counted_without_shuffling_them(spark):
    from logtally.plans.files import file_line_stats

    plan = file_line_stats(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not any("line_no" in x for x in plan.splitlines() if "hashpartitioning" in x)


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_cached_requests_are_shuffled_by_file_and_by_target_only(spark, threshold):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        plan = _plan(caching.cache_savings(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    keys = [re.sub(r"#\d+L?", "", k) for k in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)]
    assert [k for k in keys if "target" in k or "line_no" in k] == ["target"]
    assert not any("HashAggregate" in line and "line_no" in line for line in plan.splitlines())  # no table of all lines in memory
    assert keys.count("file_id") == (2 if threshold == "-1" else 1)  # a join without broadcast also shuffles the repeated files
