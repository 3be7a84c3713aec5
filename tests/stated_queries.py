"""Map each query that has a reference SQL statement to that statement's package and name."""

from tallydesk.analytics import queries as analytics
from tallydesk.audits import queries as audits
from tallydesk.plans import queries as jobs
from tallydesk.steps import changes, cleaning, reporting, storage
from tallydesk.streaming import queries as streams

QUERY_SPECS = {
    jobs.build_final_tables: ("plans", "final_interactions_in_local_time"),
    jobs.build_final_tables_for_months: ("plans", "first_quarter_interactions"),
    jobs.final_agents: ("plans", "final_agents"),
    jobs.final_lookup_tables: ("plans", "final_lookup_tables"),
    jobs.support_report: ("plans", "support_report"),
    jobs.interactions_by_center: ("plans", "interactions_by_center"),
    jobs.busiest_month: ("plans", "busiest_month"),
    jobs.longest_avg_call: ("plans", "longest_avg_call"),
    jobs.files_to_answers: ("plans", "first_quarter_answers"),
    jobs.report_in_every_format: ("plans", "report_in_every_format"),
    jobs.replay_changes: ("plans", "replay_changes"),
    jobs.incremental_merge_with_restart: ("plans", "final_interactions"),
    jobs.incremental_report_refresh: ("plans", "incremental_report_refresh"),
    jobs.backfill_skipped_month: ("plans", "backfill_skipped_month"),
    jobs.net_change_file: ("plans", "net_change_file"),
    jobs.purge_expired_interactions: ("plans", "purged_row_counts"),
    jobs.strict_run_gate: ("plans", "strict_run_gate"),
    jobs.enriched_interactions: ("plans", "enriched_interactions"),
    jobs.unknown_text_export: ("plans", "unknown_text_export"),
    audits.change_file_catalog: ("audits", "change_file_catalog"),
    audits.invalid_actions: ("audits", "invalid_actions"),
    audits.column_profile: ("audits", "column_profile"),
    audits.same_file_conflicts: ("audits", "same_file_conflicts"),
    audits.early_arriving_facts: ("audits", "early_arriving_facts"),
    audits.approx_heavy_keys: ("audits", "heavy_keys"),
    audits.orphan_keys: ("audits", "orphan_keys"),
    audits.duplicate_keys: ("audits", "duplicate_keys"),
    audits.inconsistent_interactions: ("audits", "inconsistent_interactions"),
    audits.change_effects: ("audits", "change_effects"),
    audits.corrected_fields: ("audits", "corrected_fields"),
    audits.report_restatement: ("audits", "report_restatement"),
    audits.monthly_totals_as_of: ("audits", "monthly_totals_as_of"),
    audits.agent_history: ("audits", "agent_history"),
    audits.agent_transfers: ("audits", "agent_transfers"),
    audits.report_with_historic_labels: ("audits", "report_with_historic_labels"),
    audits.open_interaction_backlog: ("audits", "open_interaction_backlog"),
    audits.change_arrival_lag: ("audits", "change_arrival_lag"),
    audits.resent_changes: ("audits", "resent_changes"),
    audits.stale_overwrites: ("audits", "stale_overwrites"),
    audits.report_reconciliation: ("audits", "report_reconciliation"),
    analytics.long_calls: ("analytics", "long_calls"),
    analytics.wrap_up_delay: ("analytics", "wrap_up_delay"),
    analytics.agent_work_time: ("analytics", "agent_work_time"),
    analytics.call_duration_outliers: ("analytics", "call_duration_outliers"),
    analytics.wrap_up_by_survey: ("analytics", "wrap_up_by_survey"),
    analytics.mix_adjusted_duration: ("analytics", "mix_adjusted_duration"),
    analytics.agent_scorecard: ("analytics", "agent_scorecard"),
    analytics.tenure_ramp_up: ("analytics", "tenure_ramp_up"),
    analytics.agent_daily_busy_time: ("analytics", "agent_daily_busy_time"),
    analytics.double_logged_interactions: ("analytics", "double_logged_interactions"),
    analytics.off_assignment_handling: ("analytics", "off_assignment_handling"),
    analytics.staffing_pools: ("analytics", "staffing_pools"),
    analytics.quarter_rollup: ("analytics", "quarter_rollup"),
    analytics.answers_by_quarter: ("analytics", "answers_by_quarter"),
    analytics.month_over_month: ("analytics", "month_over_month"),
    analytics.month_boundary_shift: ("analytics", "month_boundary_shift"),
    analytics.channel_mix: ("analytics", "channel_mix"),
    analytics.top_categories_per_center: ("analytics", "top_categories_per_center"),
    analytics.satisfaction_by_department: ("analytics", "satisfaction_by_department"),
    analytics.hourly_load_profile: ("analytics", "hourly_load_profile"),
    analytics.peak_concurrent_calls: ("analytics", "peak_concurrent_calls"),
    analytics.daily_volume_spikes: ("analytics", "daily_volume_spikes"),
    analytics.caller_patience: ("analytics", "caller_patience"),
    analytics.repeat_contacts: ("analytics", "repeat_contacts"),
    streams.stream_current_interactions: (
        "streaming",
        "current_interactions_with_source",
    ),
    streams.stream_support_report: ("plans", "support_report"),
    streams.stream_ingest_changes: ("streaming", "landed_changes"),
    streams.stream_distinct_changes: ("streaming", "distinct_changes"),
    streams.stream_labeled_changes: ("streaming", "labeled_changes"),
    streams.stream_hourly_volume: ("streaming", "hourly_volume"),
    streams.stream_agent_sessions: ("streaming", "agent_sessions"),
    streams.stream_overdue_call_alerts: ("streaming", "overdue_call_alerts"),
    streams.stream_open_call_completion: ("streaming", "open_call_completion"),
    storage.load_snapshot: ("steps", "snapshot_key_counts"),
    storage.require_columns: ("steps", "change_key_counts"),
    storage.sink_csv: ("steps", "current_interactions"),
    storage.sink_json: ("steps", "current_interactions"),
    storage.sink_parquet: ("steps", "current_interactions"),
    storage.publish_tables: ("steps", "final_key_counts"),
    changes.batch_month: ("steps", "batch_month"),
    changes.filter_months: ("steps", "filter_months"),
    changes.normalize_action: ("steps", "normalize_action"),
    changes.split_by_action: ("steps", "valid_interaction_changes"),
    changes.union_by_name: ("steps", "union_by_name"),
    changes.apply_deletes: ("steps", "apply_deletes"),
    changes.apply_updates: ("steps", "apply_updates"),
    changes.apply_adds: ("steps", "apply_adds"),
    changes.apply_batch: ("steps", "apply_batch"),
    changes.replay_batches: ("steps", "replay_batches"),
    cleaning.fill_unknown: ("steps", "fill_unknown"),
    cleaning.distinct_keys: ("steps", "distinct_keys"),
    cleaning.repair_foreign_keys: ("steps", "repair_foreign_keys"),
    cleaning.final_tables: ("plans", "final_interactions"),
    cleaning.parse_utc: ("steps", "parse_utc"),
    cleaning.to_local_time: ("steps", "to_local_time"),
    cleaning.localize_columns: ("steps", "localize_columns"),
    reporting.month_key: ("steps", "month_key"),
    reporting.flag_calls: ("steps", "flag_calls"),
    reporting.project_dimension: ("steps", "project_dimension"),
    reporting.join_center: ("steps", "join_center"),
    reporting.join_department: ("steps", "join_department"),
    reporting.group_metrics: ("plans", "support_report"),
    reporting.order_report: ("plans", "support_report"),
    reporting.regroup_sums: ("steps", "regroup_sums"),
    reporting.avg_call_duration: ("steps", "avg_call_duration"),
    reporting.top_one: ("steps", "top_one"),
}
