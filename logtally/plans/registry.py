"""Every report job by name, for the command line and for schedulers."""

from __future__ import annotations

from logtally.plans import bots, caching, change_points, client_overlap, clients, complete_usage, files, folders, forecast, links, merge, quarantine, records, schedules, steps, traffic, upsert, usage, visit_paths
from logtally.streaming import alerts
from logtally.streaming import jobs as streaming

REPORTS = {
    "log_coverage_gaps": files.log_coverage_gaps,
    "ontology_co_usage": clients.ontology_co_usage,
    "search_led_visits": clients.search_led_visits,
    "recover_quarantined_lines": records.recover_quarantined_lines,
    "publish_anonymous_records": records.publish_anonymous_records,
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
    "request_method_mix": traffic.request_method_mix,
    "search_text_usage": traffic.search_text_usage,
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
    "sampled_usage_estimate": usage.sampled_usage_estimate,
    "referer_source_usage": usage.referer_source_usage,
    "retired_ontology_requests": usage.retired_ontology_requests,
    "term_popularity": usage.term_popularity,
    "monthly_active_clients": clients.monthly_active_clients,
    "client_monthly_activity": clients.client_monthly_activity,
    "top_clients_by_month": clients.top_clients_by_month,
    "heavy_hitter_clients": clients.heavy_hitter_clients,
    "approx_distinct_clients": clients.approx_distinct_clients,
    "approx_bytes_quantiles": clients.approx_bytes_quantiles,
    "client_sessions": clients.client_sessions,
    "session_entry_ontologies": clients.session_entry_ontologies,
    "bot_cluster_components": bots.bot_cluster_components,
    "bot_client_classifier": bots.bot_client_classifier,
    "client_behavior_clusters": bots.client_behavior_clusters,
    "duplicate_deliveries": files.duplicate_deliveries,
    "dedup_ontology_usage": files.dedup_ontology_usage,
    "file_line_stats": files.file_line_stats,
    "server_monthly_load": files.server_monthly_load,
    "server_ontology_usage": files.server_ontology_usage,
    "logs_to_merged_ranking": files.logs_to_merged_ranking,
    "late_usage_rows": files.late_usage_rows,
    "hourly_load_profile": files.hourly_load_profile,
    "usage_by_server_role": files.usage_by_server_role,
    "merged_usage_ranking": merge.merged_usage_ranking,
    "calendar_month_ranking": merge.calendar_month_ranking,
    "usage_top_decile": merge.usage_top_decile,
    "parse_access_log": records.parse_access_log,
    "parse_ontology_log": records.parse_ontology_log,
    "write_parsed_lines": records.write_parsed_lines,
    "quarantine_unparsed_lines": records.quarantine_unparsed_lines,
    "custom_analysis": records.api_request_analysis,
    "usage_upsert": upsert.usage_upsert,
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
    "client_retention": clients.client_retention,
    "usage_report_reconciliation": files.usage_report_reconciliation,
    "log_folder_line_count": folders.log_folder_line_count,
    "log_folder_usage_report": folders.log_folder_usage_report,
    "log_folder_traffic_reports": folders.log_folder_traffic_reports,
    "all_client_ontology_usage": complete_usage.all_client_ontology_usage,
    "usage_without_automated_clients": complete_usage.usage_without_automated_clients,
    "service_wide_usage": complete_usage.service_wide_usage,
    "gap_adjusted_usage": complete_usage.gap_adjusted_usage,
    "client_overlap_over_time": client_overlap.client_overlap_over_time,
    "usage_change_points": change_points.usage_change_points,
    "annual_ontology_report": usage.annual_ontology_report,
    "broken_links": links.broken_links,
    "cache_savings": caching.cache_savings,
    "frequent_visit_paths": visit_paths.frequent_visit_paths,
    "live_client_alerts": alerts.live_client_alerts,
    "quarantine_templates": quarantine.quarantine_templates,
    "scheduled_clients": schedules.scheduled_clients,
    "usage_file_ranking": folders.usage_file_ranking,
    "usage_forecast": forecast.usage_forecast,
    "streaming_ontology_usage": streaming.streaming_ontology_usage,
    "streaming_clean_request_count": streaming.streaming_clean_request_count,
    "streaming_api_monthly": streaming.streaming_api_monthly,
    "streaming_quarantine": streaming.streaming_quarantine,
    "streaming_server_usage_merge": streaming.streaming_server_usage_merge,
}
