"""Shared SQL fragments for the plans' DuckDB reference queries.

The SQL follows the definitions as directly as possible and ignores performance, which keeps it
independent of the Spark implementation. It expects the input tables as views and a UTC session time zone.
"""

from __future__ import annotations

NOW = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"

CLEAN_POINTS = "SELECT * REPLACE (if(isfinite(metric_value), metric_value, NULL) AS metric_value) FROM metric_points"
DISTINCT_EVENTS = "SELECT DISTINCT ON (event_id) * FROM app_events WHERE event_ts IS NOT NULL AND app_name IS NOT NULL"

RESOLVED_SETTINGS = """
SELECT *, least(
    ingest_every_minutes, n_estimators, train_max_n, train_max_n_days_ago, train_max_idle_hours, preprocess_n_lags,
    score_max_n, score_max_n_days_ago, score_max_idle_hours, alert_max_n, alert_max_n_days_ago, alert_max_idle_hours,
    alert_smooth_n, alert_window_last_n, alert_min_observations) >= 0 AS usable
FROM (
  SELECT metric_batch_name,
    coalesce(ingest_every_minutes, 60) AS ingest_every_minutes,
    coalesce(model_type, 'iforest') AS model_type,
    if(model_params IS NULL, 0.05, coalesce(model_params.contamination, 0.1)) AS contamination,
    if(model_params IS NULL, 250, coalesce(model_params.n_estimators, 100)) AS n_estimators,
    coalesce(train_max_n, 720) AS train_max_n,
    coalesce(train_max_n_days_ago, 30) AS train_max_n_days_ago,
    coalesce(train_max_idle_hours, 72) AS train_max_idle_hours,
    coalesce(preprocess_n_lags, 2) AS preprocess_n_lags,
    coalesce(preprocess_feature_hour_of_day, true) AS preprocess_feature_hour_of_day,
    coalesce(preprocess_feature_is_am, true) AS preprocess_feature_is_am,
    coalesce(preprocess_feature_is_weekday, true) AS preprocess_feature_is_weekday,
    coalesce(score_max_n, 1) AS score_max_n,
    coalesce(score_max_n_days_ago, 7) AS score_max_n_days_ago,
    coalesce(score_max_idle_hours, 48) AS score_max_idle_hours,
    coalesce(alert_max_n, 72) AS alert_max_n,
    coalesce(alert_max_n_days_ago, 7) AS alert_max_n_days_ago,
    coalesce(alert_max_idle_hours, 48) AS alert_max_idle_hours,
    coalesce(alert_smooth_n, 3) AS alert_smooth_n,
    coalesce(alert_status_threshold, 0.9) AS alert_status_threshold,
    coalesce(alert_window_last_n, 1) AS alert_window_last_n,
    coalesce(alert_min_observations, 14) AS alert_min_observations,
    coalesce(fail_on_alert, false) AS fail_on_alert,
    coalesce(debug_alert_always, false) AS debug_alert_always
  FROM batch_configs
)"""
VALID_SETTINGS = f"SELECT * FROM ({RESOLVED_SETTINGS}) WHERE usable"


def build_unpivot_sql(wide_sql: str, batch_name: str) -> str:
    """Build SQL that unpivots rows of ``metric_timestamp``, ``subject`` and one column per name suffix into points."""
    return f"""
    SELECT metric_timestamp, '{batch_name}' AS metric_batch_name, subject || '.' || measure AS metric_name,
      if(isfinite(amount), amount, 0)::DOUBLE AS metric_value
    FROM ({wide_sql}) UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (metric_timestamp, subject))))"""


def build_traffic_sql(
    batch_name: str, step_minutes: int = 60, visible: str = "true"
) -> str:
    """Build SQL for trailing-hour traffic at each ``metric_timestamp``, from events matching the ``visible`` predicate."""
    wide_sql = f"""
    SELECT metric_timestamp, app_name AS subject,
      count(*) FILTER (event_type = 'pageview') AS fe_pageviews_last1h,
      count(*) FILTER (event_type = 'api_call') AS be_events_last1h
    FROM (
      SELECT *, time_bucket(INTERVAL {step_minutes} MINUTE, event_ts)
        + to_minutes(unnest(generate_series({step_minutes}, 60, {step_minutes}))) AS metric_timestamp
      FROM ({DISTINCT_EVENTS})
    )
    WHERE {visible}
    GROUP BY ALL"""
    return build_unpivot_sql(wide_sql, batch_name)
