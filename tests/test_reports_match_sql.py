"""Each report equals its DuckDB statement, as a multiset of rows, on the
regular sample and on the sample with nulls, repeats and odd lines."""

from __future__ import annotations

import pytest

from logtally.plans import bots, clients, duckdb_sql, files, forecast, merge, records, steps, traffic, upsert, usage
from logtally.streaming import jobs as streaming
from tests.conftest import assert_same_rows, data_dir, duckdb_for

JOBS = {
    "log_coverage_gaps": files.log_coverage_gaps,
    "ontology_co_usage": clients.ontology_co_usage,
    "search_led_visits": clients.search_led_visits,
    "recover_quarantined_lines": records.recover_quarantined_lines,
    "streaming_server_errors": streaming.streaming_server_errors,
    "line_count": traffic.line_count,
    "non_bot_line_count": traffic.non_bot_line_count,
    "clean_request_count": traffic.clean_request_count,
    "api_monthly_requests": traffic.api_monthly_requests,
    "api_calendar_monthly_requests": traffic.api_calendar_monthly_requests,
    "api_stage_counts": traffic.api_stage_counts,
    "ui_monthly_requests": traffic.ui_monthly_requests,
    "ui_stage_counts": traffic.ui_stage_counts,
    "status_code_distribution": traffic.status_code_distribution,
    "static_asset_requests": traffic.static_asset_requests,
    "bot_traffic_by_agent": traffic.bot_traffic_by_agent,
    "ontology_monthly_usage": usage.ontology_monthly_usage,
    "lenient_ontology_usage": usage.lenient_ontology_usage,
    "ui_ontology_monthly_usage": usage.ui_ontology_monthly_usage,
    "ontology_request_type_usage": usage.ontology_request_type_usage,
    "api_ui_usage_split": usage.api_ui_usage_split,
    "unlisted_ontology_requests": usage.unlisted_ontology_requests,
    "bytes_served_by_ontology": usage.bytes_served_by_ontology,
    "error_rate_by_ontology": usage.error_rate_by_ontology,
    "usage_rollup": usage.usage_rollup,
    "domain_monthly_usage": usage.domain_monthly_usage,
    "listed_without_use": usage.listed_without_use,
    "usage_preview": usage.usage_preview,
    "top_ontologies_per_month": usage.top_ontologies_per_month,
    "usage_share": usage.usage_share,
    "usage_month_over_month": usage.usage_month_over_month,
    "cumulative_usage": usage.cumulative_usage,
    "ontology_first_seen": usage.ontology_first_seen,
    "distinct_clients_by_ontology_month": usage.distinct_clients_by_ontology_month,
    "utc_monthly_usage": usage.utc_monthly_usage,
    "ontology_stage_counts": usage.ontology_stage_counts,
    "monthly_active_clients": clients.monthly_active_clients,
    "client_monthly_activity": clients.client_monthly_activity,
    "top_clients_by_month": clients.top_clients_by_month,
    "duplicate_deliveries": files.duplicate_deliveries,
    "dedup_ontology_usage": files.dedup_ontology_usage,
    "file_line_stats": files.file_line_stats,
    "server_monthly_load": files.server_monthly_load,
    "server_ontology_usage": files.server_ontology_usage,
    "logs_to_merged_ranking": files.logs_to_merged_ranking,
    "late_usage_rows": files.late_usage_rows,
    "merged_usage_ranking": merge.merged_usage_ranking,
    "calendar_month_ranking": merge.calendar_month_ranking,
    "usage_top_decile": merge.usage_top_decile,
    "parse_access_log": records.parse_access_log,
    "parse_ontology_log": records.parse_ontology_log,
    "quarantine_unparsed_lines": records.quarantine_unparsed_lines,
    "request_method_mix": traffic.request_method_mix,
    "referer_source_usage": usage.referer_source_usage,
    "hourly_load_profile": files.hourly_load_profile,
    "retired_ontology_requests": usage.retired_ontology_requests,
    "client_retention": clients.client_retention,
    "usage_report_reconciliation": files.usage_report_reconciliation,
    "usage_by_server_role": files.usage_by_server_role,
    "client_sessions": clients.client_sessions,
    "session_entry_ontologies": clients.session_entry_ontologies,
    "lines_without_bots": steps.lines_without_bots,
    "lines_without_bots_strict": steps.lines_without_bots_strict,
    "line_dates": steps.line_dates,
    "ontology_paths": steps.ontology_paths,
    "well_formed_records": steps.well_formed_records,
    "successful_records": steps.successful_records,
    "api_success_records": steps.api_success_records,
    "records_without_assets": steps.records_without_assets,
    "records_without_graph": steps.records_without_graph,
    "ui_records": steps.ui_records,
    "allow_listed_records": steps.allow_listed_records,
    "merged_usage_counts": steps.merged_usage_counts,
    "api_records_as_json": steps.api_records_as_json,
    "heavy_hitter_clients": clients.heavy_hitter_clients,
    "usage_forecast": forecast.usage_forecast,
    "bot_cluster_components": bots.bot_cluster_components,
    "term_popularity": usage.term_popularity,
    "search_text_usage": traffic.search_text_usage,
    "custom_analysis": records.api_request_analysis,
    "usage_upsert": upsert.usage_upsert,
    "streaming_ontology_usage": streaming.streaming_ontology_usage,
    "streaming_clean_request_count": streaming.streaming_clean_request_count,
    "streaming_api_monthly": streaming.streaming_api_monthly,
    "streaming_quarantine": streaming.streaming_quarantine,
    "streaming_server_usage_merge": streaming.streaming_server_usage_merge,
}

_CONNECTIONS = {}


def _sql_rows(folder: str, name: str):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duckdb_for(folder)
    return _CONNECTIONS[folder].execute(duckdb_sql.REPORT_SQL[name]).fetchall()


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_report_matches_sql(spark, sample, name):
    folder = data_dir(sample)
    df = JOBS[name](spark, folder)
    assert_same_rows(df.collect(), _sql_rows(folder, name), "%s on %s" % (name, sample))


def test_every_statement_has_a_job():
    assert set(duckdb_sql.REPORT_SQL) - {"server_usage_load", "log_text_lines"} == set(JOBS)
