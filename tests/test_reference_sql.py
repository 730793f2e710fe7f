"""Jobs against their reference SQL, evaluated by DuckDB over the same tables."""

import pytest

from runlens.plans import ingest, landing, reports, star
from tests.reference import compare, duckdb_over

CASES = [
    ("read_table", landing.read_table, landing.LANDING_ROWS_SQL),
    ("apply_retention", landing.apply_retention, landing.RETAINED_ROWS_SQL),
    ("filter_category", landing.filter_category, landing.ACTIVITY_LANDING_ROWS_SQL),
    ("default_source", landing.default_source, landing.EVENT_SOURCE_SQL),
    ("event_status", landing.event_status, landing.EVENT_STATUS_SQL),
    ("pl_run_ids", landing.pl_run_ids, landing.PIPELINE_RUN_IDS_SQL),
    ("activity_ids", landing.activity_ids, landing.ACTIVITY_IDS_SQL),
    ("events_count", star.events_count, star.EVENT_COUNT_SQL),
    ("failures", star.failures, star.FAILURE_COUNT_SQL),
    ("success_rate", star.success_rate, star.SUCCESS_RATE_SQL),
    ("new_members", star.new_members, star.NEW_STATUSES_SQL),
    ("distinct_members", star.distinct_members, star.ENTITY_MEMBERS_SQL),
    ("assign_keys", star.assign_keys, star.NEW_ENTITY_KEYS_SQL),
    ("load_dim_entity", star.load_dim_entity, star.ENTITY_DIMENSION_SQL),
    ("load_dim_category", star.load_dim_category, star.CATEGORY_DIMENSION_SQL),
    ("load_dim_severity", star.load_dim_severity, star.SEVERITY_DIMENSION_SQL),
    ("merge_dimension", star.merge_dimension, star.SEVERITY_DIMENSION_SQL),
    ("load_dim_source", star.load_dim_source, star.SOURCE_DIMENSION_SQL),
    ("load_dim_operation", star.load_dim_operation, star.OPERATION_DIMENSION_SQL),
    ("load_dim_status", star.load_dim_status, star.STATUS_DIMENSION_SQL),
    ("load_dim_resource", star.load_dim_resource, star.RESOURCE_DIMENSION_SQL),
    ("resource_attributes", star.resource_attributes, star.RESOURCE_ATTRIBUTES_SQL),
    ("event_time", landing.event_time, landing.EVENT_TIME_SQL),
    ("run_bounds", landing.run_bounds, landing.RUN_BOUNDS_SQL),
    ("ingestion_latency", landing.ingestion_latency, landing.INGESTION_LATENCY_SQL),
    ("run_duration", landing.run_duration, landing.RUN_DURATION_SQL),
    ("copy_metrics", landing.copy_metrics, landing.COPY_METRICS_SQL),
    ("error_message", landing.error_message, landing.ERROR_MESSAGE_SQL),
    ("date_key", landing.date_key, landing.DATE_KEY_SQL),
    ("latest_pl_runs", reports.latest_pl_runs, reports.LATEST_PIPELINE_RUNS_SQL),
    ("latest_activity_runs", reports.latest_activity_runs, reports.LATEST_ACTIVITY_RUNS_SQL),
    ("latest_activity_runs_by_activity", reports.latest_activity_runs_by_activity,
     reports.LATEST_ACTIVITY_RUNS_BY_ACTIVITY_SQL),
    ("pl_health_report", reports.pl_health_report, reports.PIPELINE_HEALTH_SQL),
    ("failed_activity_errors", reports.failed_activity_errors, reports.FAILED_ACTIVITY_ERRORS_SQL),
    ("copy_volume_by_day", reports.copy_volume_by_day, reports.COPY_VOLUME_SQL),
    ("latency_by_hour", reports.latency_by_hour, reports.LATENCY_BY_HOUR_SQL),
    ("report_measures", star.report_measures, star.REPORT_MEASURES_SQL),
    ("date_bounds", star.date_bounds, star.DATE_BOUNDS_SQL),
    ("day_series", star.day_series, star.DAY_SERIES_SQL),
    ("load_dim_date", star.load_dim_date, star.CALENDAR_SQL),
    ("avg_duration", star.avg_duration, star.AVG_DURATION_SQL),
    ("avg_ingestion_latency", star.avg_ingestion_latency, star.AVG_LATENCY_SQL),
    ("filter_by_dimension", star.filter_by_dimension, star.FAILED_EVENT_MEMBERS_SQL),
    ("measures_by_status", star.measures_by_status, star.MEASURES_BY_STATUS_SQL),
    ("measures_by_status_kept", star.measures_by_status_kept, star.MEASURES_BY_STATUS_KEPT_SQL),
    ("measures_by_source", star.measures_by_source, star.MEASURES_BY_SOURCE_SQL),
    ("measures_by_resource_group", star.measures_by_resource_group, star.MEASURES_BY_RESOURCE_GROUP_SQL),
    ("measures_by_day_entity", star.measures_by_day_entity, star.MEASURES_BY_DAY_ENTITY_SQL),
    ("measures_filtered", star.measures_filtered, star.MEASURES_FILTERED_SQL),
    ("read_messages", ingest.read_messages, ingest.MESSAGE_LINES_SQL),
    ("derive_source", ingest.derive_source, ingest.RECORD_SOURCES_SQL),
    ("check_landing_rules", ingest.check_landing_rules, ingest.LANDING_RULES_SQL),
    ("archive_fan_out", ingest.archive_fan_out, ingest.FAN_OUT_COUNTS_SQL),
    ("events_lookup", landing.events_lookup, landing.EVENTS_LOOKUP_SQL),
    ("trailing_week_report", star.trailing_week_report, star.TRAILING_WEEK_SQL),
    ("run_report", reports.run_report, reports.RUN_REPORT_SQL),
    ("unique_events", reports.unique_events, reports.UNIQUE_EVENTS_SQL),
    ("pl_outages", reports.pl_outages, reports.PIPELINE_OUTAGES_SQL),
    ("peak_concurrency", reports.peak_concurrency, reports.PEAK_CONCURRENCY_SQL),
    ("recurring_errors", reports.recurring_errors, reports.RECURRING_ERRORS_SQL),
    ("slow_runs", reports.slow_runs, reports.SLOW_RUNS_SQL),
    ("pl_overdue", reports.pl_overdue, reports.OVERDUE_PIPELINES_SQL),
    ("late_arrivals_by_source", reports.late_arrivals_by_source, reports.LATE_ARRIVALS_SQL),
    ("status_transitions", reports.status_transitions, reports.STATUS_TRANSITIONS_SQL),
    ("stale_dimension_members", star.stale_dimension_members, star.STALE_MEMBERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, name, job, sql):
    folder = f"{data_root}/sf0.01"
    ok, detail = compare(job(spark, folder), duckdb_over(folder), sql)
    assert ok, detail
