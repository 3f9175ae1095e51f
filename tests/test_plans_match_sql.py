"""Check that every plan with an exact result returns the same rows as its DuckDB reference query."""

import pytest

from spikewatch.plans import (
    alerts,
    alerts_sql,
    detection,
    detection_sql,
    drills,
    drills_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    metrics,
    metrics_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
)
from tests.helpers import assert_same_rows, run_sql

SQL_BY_PLAN = {
    ingest.ingest_hourly_batch: ingest_sql.HOURLY_POINTS,
    ingest.ingest_daily_batch: ingest_sql.DAILY_POINTS,
    ingest.ingest_query_results: ingest_sql.ACCEPTED_FEED,
    ingest.ingest_user_sql: ingest_sql.ORDER_POINTS,
    ingest.ingest_write_modes: ingest_sql.ROWS_BY_WRITE_CASE,
    ingest.ingest_catch_up_runs: ingest_sql.CATCH_UP_POINTS,
    ingest.upsert_restated_metrics: ingest_sql.RESTATED_POINTS,
    ingest.read_metrics_since: ingest_sql.RECENT_VOLUME,
    metrics.trailing_hour_metrics: metrics_sql.TRAILING_POINTS,
    metrics.table_health_metrics: metrics_sql.TABLE_HEALTH_POINTS,
    metrics.ratio_metrics: metrics_sql.RATIO_POINTS,
    metrics.chained_ratio_metrics: metrics_sql.CHAINED_RATIO_POINTS,
    metrics.per_user_daily_metrics: metrics_sql.USER_POINTS,
    metrics.union_metric_sources: metrics_sql.MIXED_POINTS,
    metrics.late_event_restatements: metrics_sql.UNDERSTATED_POINTS,
    features.resolve_batch_settings: features_sql.SETTINGS_WITH_METRIC_COUNTS,
    features.training_features: features_sql.TRAINING_FEATURES,
    features.scoring_features: features_sql.SCORING_FEATURES,
    features.features_all_batches: features_sql.FEATURE_ARRAYS,
    features.point_in_time_features: features_sql.POINT_IN_TIME_FEATURES,
    features.custom_sql_features: features_sql.LEVEL_FEATURES,
    scoring.score_metric_batch: scoring_sql.LATEST_SCORES,
    scoring.score_all_batches: scoring_sql.LATEST_SCORES_OF_ALL_BATCHES,
    scoring.score_unscored_points: scoring_sql.BACKFILLED_SCORES,
    scoring.score_audit: scoring_sql.AUDITED_SCORES,
    scoring.compact_score_table: scoring_sql.COMPACTED_SCORES,
    scoring.current_models: scoring_sql.CURRENT_MODELS,
    scoring.missing_models: scoring_sql.UNSCORABLE_METRICS,
    scoring.contamination_thresholds: scoring_sql.RECOMPUTED_THRESHOLDS,
    scoring.model_version_drift: scoring_sql.VERSION_DRIFT,
    alerts.alert_metric_batch: alerts_sql.HOURLY_ALERTS,
    alerts.alert_all_batches: alerts_sql.ALERTS_OF_ALL_BATCHES,
    alerts.fail_on_alert_gate: alerts_sql.BATCH_OUTCOMES,
    alerts.custom_alert_rule: alerts_sql.THREE_OF_SIX_ALERTS,
    alerts.alert_gate_report: alerts_sql.GATE_REPORT,
    alerts.replay_alert_runs: alerts_sql.REPLAYED_RUNS,
    alerts.smoothed_score_history: alerts_sql.SMOOTHED_HISTORY,
    alerts.alert_episodes: alerts_sql.EPISODES,
    alerts.match_alerts_to_incidents: alerts_sql.INCIDENT_OUTCOMES,
    alerts.alert_threshold_sweep: alerts_sql.THRESHOLD_SWEEP,
    alerts.top_anomalous_metrics: alerts_sql.MOST_ANOMALOUS,
    reports.alert_report_lines: reports_sql.REPORT_LINES,
    reports.alert_chart_series: reports_sql.CHART_SERIES,
    reports.metric_drilldown: reports_sql.GATEWAY_DRILLDOWN,
    reports.drilldown_alerting_metrics: reports_sql.ALERTING_DRILLDOWN,
    quality.run_summary: quality_sql.RUN_SUMMARY,
    quality.metric_freshness_catalog: quality_sql.FRESHNESS_CATALOG,
    quality.metric_name_collisions: quality_sql.NAME_COLLISIONS,
    quality.duplicate_ingest_report: quality_sql.DUPLICATE_POINTS,
    quality.ingest_gaps: quality_sql.SCHEDULE_GAPS,
    quality.score_coverage: quality_sql.SCORE_COVERAGE,
    detection.resume_score_alert_cycle: detection_sql.ALERTS_AFTER_SCORING,
    drills.run_batches_independently: drills_sql.STORED_BY_STAGE,
    drills.ingest_batches_concurrently: drills_sql.CONCURRENT_INGEST_POINTS,
}
MAIN_JOBS = [
    ingest.ingest_hourly_batch,
    ingest.ingest_query_results,
    ingest.ingest_user_sql,
    features.features_all_batches,
    scoring.score_all_batches,
    scoring.contamination_thresholds,
    alerts.alert_all_batches,
    alerts.alert_episodes,
    reports.alert_report_lines,
    drills.run_batches_independently,
]


def assert_plan_matches_sql(spark, plan, data_dir):
    expected = run_sql(data_dir, SQL_BY_PLAN[plan])
    assert len(expected) > 0, "the input gives this plan nothing to do"
    assert_same_rows(plan(spark, data_dir), expected)


@pytest.mark.usefixtures("tiny_parts")
@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_matches_sql_on_edge_case_and_skewed_tables(spark, awkward_tables, plan):
    assert_plan_matches_sql(spark, plan, awkward_tables)


@pytest.mark.parametrize("plan", MAIN_JOBS)
def test_matches_sql_on_sample_tables(spark, sample_tables, plan):
    assert_plan_matches_sql(spark, plan, sample_tables)
