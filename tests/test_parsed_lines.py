"""Reports computed from a stored parsed-lines table equal the same reports
computed from the raw lines."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from logtally.operators.client_features import client_features
from logtally.operators.parse import add_ontology_path, parse_records
from logtally.plans import bots, records, traffic, usage
from logtally.plans.traffic import api_clean_requests, clean_requests, non_bot_lines, ui_clean_requests
from logtally.sources import tables
from tests.conftest import data_dir


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def both(request, spark, tmp_path_factory):
    sample = data_dir(request.param)
    out = str(tmp_path_factory.mktemp("parsed") / "lines")
    parsed = records.write_parsed_lines(spark, sample, out)
    return sample, tables.log_lines(spark, sample), parsed


def test_parsed_table_keeps_every_line(spark, both):
    sample, lines, parsed = both
    assert parsed.count() == lines.count()
    assert "value" not in parsed.columns


def test_usage_and_traffic_from_parsed_lines(spark, both):
    sample, lines, parsed = both
    catalog = tables.ontologies(spark, sample)
    assert _bag(usage.monthly_usage(parsed, catalog)) == _bag(usage.monthly_usage(lines, catalog))
    assert clean_requests(parsed).count() == clean_requests(lines).count()
    by_month = lambda df: _bag(df.groupBy("year", "month").count())
    assert by_month(api_clean_requests(parsed)) == by_month(api_clean_requests(lines))
    assert by_month(ui_clean_requests(parsed)) == by_month(ui_clean_requests(lines))
    assert _bag(non_bot_lines(parsed)) == _bag(non_bot_lines(lines))
    assert _bag(traffic.api_stages(parsed)) == _bag(traffic.api_stages(lines))
    assert _bag(traffic.ui_stages(parsed)) == _bag(traffic.ui_stages(lines))
    assert _bag(usage.ontology_stages(parsed, catalog)) == _bag(usage.ontology_stages(lines, catalog))


def test_client_models_from_parsed_lines(spark, both):
    sample, lines, parsed = both
    want = client_features(add_ontology_path(parse_records(lines)))
    assert _bag(client_features(parsed)) == _bag(want)
    assert _bag(bots.agent_clusters(parsed)) == _bag(bots.agent_clusters(parse_records(lines)))


def test_custom_token_lists_need_the_raw_text(spark, both):
    sample, lines, parsed = both
    from logtally.operators.filters import drop_bots

    with pytest.raises(ValueError):
        drop_bots(parsed, ("spider",))
    assert drop_bots(lines, ("spider",)).count() <= lines.count()
    assert parsed.filter(F.col("plain_bot") & ~F.col("strict_bot")).count() == 0
