"""Compare each query with its reference SQL on the sample and edge-case tables."""

from __future__ import annotations

import pytest

from maltlake.changes import queries as changes
from maltlake.functions import queries as functions
from maltlake.matching import queries as matching
from maltlake.monitoring import queries as monitoring
from maltlake.operators import queries as operators
from maltlake.plans import queries as plans
from maltlake.quality import queries as quality
from maltlake.reports import queries as reports
from maltlake.schemas import queries as schemas
from maltlake.sinks import queries as sinks
from maltlake.sources import queries as sources
from maltlake.streaming import queries as streaming
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    plans.ingest_bronze: plans.LANDED_RECORDS_SQL,
    plans.bronze_arrays_to_lines: plans.UNPACKED_RECORDS_SQL,
    plans.bronze_to_silver: plans.FLAT_SILVER_SQL,
    plans.silver_to_gold: plans.RANKED_GOLD_SQL,
    plans.full_refresh: plans.GOLD_FROM_SCANS_SQL,
    plans.rebuild_from_bronze: plans.GOLD_FROM_FILES_SQL,
    plans.reprocess_lake: plans.GOLD_FROM_SCANS_SQL,
    plans.daily_snapshot_refresh: plans.GOLD_FROM_LATEST_SNAPSHOT_SQL,
    plans.quarantine_bronze_lines: plans.LINE_OUTCOMES_SQL,
    plans.silver_by_country: plans.SILVER_BY_COUNTRY_SQL,
    plans.types_by_country: plans.TYPES_BY_COUNTRY_SQL,
    plans.refresh_by_country: plans.SCANNED_TYPES_BY_COUNTRY_SQL,
    sources.page_scan_outcomes: sources.SCAN_OUTCOMES_SQL,
    sources.page_overlap_audit: sources.PAGE_OVERLAPS_SQL,
    sources.read_silver_states: sources.SELECTED_STATES_SQL,
    sources.paged_addresses: sources.PAGED_ADDRESSES_SQL,
    sources.snapshots_from_folders: sources.SNAPSHOTS_FROM_PARTITIONS_SQL,
    sources.snapshots_and_changes: sources.SNAPSHOTS_AND_CHANGES_SQL,
    sinks.changes_as_json: sinks.ALL_CHANGES_SQL,
    sinks.task_log_by_date: sinks.ALL_TASK_RUNS_SQL,
    sinks.location_counts_file: sinks.RANKED_LOCATION_COUNTS_SQL,
    sinks.change_log_replaced: sinks.LIVE_CHANGES_SQL,
    functions.clean_partition_keys: functions.PARTITION_KEYS_SQL,
    functions.clean_text_columns: functions.CLEANED_NAMES_SQL,
    functions.trimmed_states: functions.TRIMMED_STATES_SQL,
    functions.path_safe_states: functions.PATH_SAFE_STATES_SQL,
    functions.states_without_controls: functions.STATES_WITHOUT_CONTROLS_SQL,
    functions.states_with_single_underscores: functions.STATES_WITH_SINGLE_UNDERSCORES_SQL,
    functions.stripped_states: functions.STRIPPED_STATES_SQL,
    functions.truncated_states: functions.TRUNCATED_STATES_SQL,
    functions.state_keys: functions.STATE_KEYS_SQL,
    operators.fill_missing_values: operators.LISTINGS_WITH_DEFAULTS_SQL,
    operators.count_groups_over_threshold: operators.LARGE_GROUPS_SQL,
    operators.snapshots_with_country: operators.SNAPSHOTS_WITH_COUNTRY_SQL,
    operators.snapshots_with_states_filled: operators.STATES_FILLED_SQL,
    operators.snapshots_without_empty_states: operators.NO_EMPTY_STATES_SQL,
    operators.labelled_group_keys: operators.LABELLED_GROUP_KEYS_SQL,
    operators.deliveries_by_op: operators.DELIVERIES_BY_OP_SQL,
    operators.repeated_ids: operators.DUPLICATE_IDS_SQL,
    operators.listing_count: operators.LISTING_COUNT_SQL,
    operators.raw_counts: operators.RAW_COUNTS_SQL,
    operators.raw_count_totals: operators.RAW_COUNT_TOTALS_SQL,
    operators.raw_counts_largest_first: operators.SORTED_RAW_COUNTS_SQL,
    operators.non_empty_check: operators.NON_EMPTY_CHECK_SQL,
    operators.required_columns_check: operators.REQUIRED_COLUMNS_SQL,
    operators.nested_columns_check: operators.NESTED_COLUMNS_SQL,
    operators.raw_count_check: operators.RAW_COUNT_CHECK_SQL,
    schemas.infer_bronze_schema: schemas.INFERRED_FIELDS_SQL,
    schemas.validate_bronze_files: schemas.FILE_VALIDATION_SQL,
    schemas.schema_drift_by_day: schemas.FIELD_TYPES_BY_DAY_SQL,
    schemas.schema_versions: schemas.SCHEMA_VERSIONS_SQL,
    schemas.conform_record_layouts: schemas.CONFORMED_RECORDS_SQL,
    schemas.append_with_schema_evolution: schemas.FIELDS_AFTER_EACH_LOAD_SQL,
    changes.dedupe_latest_records: changes.LATEST_RECORDS_SQL,
    changes.upsert_silver: changes.MERGED_SILVER_SQL,
    changes.incremental_load_by_mark: changes.LOADED_CHANGES_SQL,
    changes.incremental_gold_update: changes.GOLD_DELTAS_SQL,
    changes.brewery_history: changes.LISTING_VERSIONS_SQL,
    changes.snapshot_diff: changes.SNAPSHOT_DIFFERENCES_SQL,
    changes.refresh_changed_partitions: changes.PARTITION_ACTIONS_SQL,
    changes.backfill_gold_history: changes.GOLD_HISTORY_SQL,
    changes.gold_daily_change: changes.DAILY_COUNT_CHANGES_SQL,
    changes.listing_lifespans: changes.LIFESPANS_SQL,
    quality.profile_columns: quality.COLUMN_PROFILES_SQL,
    quality.check_quality_rules: quality.RULE_OUTCOMES_SQL,
    quality.quality_score_by_state: quality.STATE_COMPLETENESS_SQL,
    quality.audit_sample_by_state: quality.AUDIT_SAMPLE_SQL,
    quality.gold_publish_checks: quality.DAILY_TOTAL_CHECKS_SQL,
    quality.partition_key_collisions: quality.KEY_COLLISIONS_SQL,
    quality.partition_name_preflight: quality.FOLDER_NAME_LENGTHS_SQL,
    quality.partition_skew_report: quality.STATE_SKEW_SQL,
    reports.gold_subtotals: reports.SUBTOTALS_SQL,
    reports.gold_type_shares: reports.TYPE_SHARES_SQL,
    reports.gold_type_matrix: reports.TYPE_MATRIX_SQL,
    reports.gold_by_country: reports.COUNTRY_COUNTS_SQL,
    reports.gold_overcount: reports.OVERCOUNT_SQL,
    reports.top_cities_per_state: reports.TOP_CITIES_SQL,
    monitoring.api_health_by_hour: monitoring.HOURLY_HEALTH_SQL,
    monitoring.refresh_run_log: monitoring.BASELINE_RUN_SQL,
    monitoring.task_run_metrics: monitoring.STAGE_METRICS_SQL,
    monitoring.run_restart_points: monitoring.RESTART_POINTS_SQL,
    monitoring.reconcile_layer_counts: monitoring.LAYER_COUNTS_SQL,
    monitoring.feed_freshness: monitoring.FRESHNESS_SQL,
    monitoring.flag_slow_task_runs: monitoring.SLOW_ATTEMPTS_SQL,
    matching.standardize_states: matching.OFFICIAL_STATES_SQL,
    matching.resolve_merged_ids: matching.FINAL_IDS_SQL,
    streaming.stream_page_ingest: streaming.LANDED_PAGES_SQL,
    streaming.stream_bronze_to_silver: streaming.ACCEPTED_LINES_SQL,
    streaming.stream_gold_counts: streaming.GOLD_FROM_LINES_SQL,
    streaming.stream_upsert_silver: streaming.CURRENT_LISTINGS_SQL,
    streaming.stream_gold_from_changes: streaming.GOLD_FROM_CHANGES_SQL,
    streaming.stream_change_activity: streaming.HOURLY_ACTIVITY_SQL,
    streaming.stream_failure_alerts: streaming.FAILURE_ALERTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), tables, SQL_BY_QUERY[query])
