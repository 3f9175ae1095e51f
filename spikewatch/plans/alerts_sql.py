"""DuckDB reference queries for the alert plans."""

from __future__ import annotations

from spikewatch.plans.common_sql import CLEAN_POINTS, NOW, VALID_SETTINGS

HOURLY_RULE = """
SELECT 'ops_hourly' AS metric_batch_name, 72 AS alert_max_n, 7 AS alert_max_n_days_ago, 24 AS alert_max_idle_hours,
  3 AS alert_smooth_n, 0.8::DOUBLE AS alert_status_threshold, 1 AS alert_window_last_n, 14 AS alert_min_observations,
  false AS debug_alert_always"""


def scored_points(scores_table: str = "metric_scores") -> str:
    return f"""
    SELECT p.*, count(*) AS n_scores, avg(prob_anomaly) AS prob_anomaly
    FROM (SELECT DISTINCT * FROM ({CLEAN_POINTS}) WHERE metric_batch_name IS NOT NULL) AS p
    JOIN {scores_table} USING (metric_name, metric_timestamp)
    GROUP BY ALL"""


def build_gated_points_sql(
    runs_sql: str, scores_table: str = "metric_scores", visible: str = "true"
) -> str:
    """Build SQL for each run's recent points and alert gate results. A run is a row of settings plus ``run_time``."""
    return f"""
    WITH ranked AS (
      SELECT *, rank() OVER (PARTITION BY run_time, metric_batch_name, metric_name ORDER BY metric_timestamp DESC) AS r
      FROM ({scored_points(scores_table)}) JOIN ({runs_sql}) USING (metric_batch_name)
      WHERE metric_timestamp >= run_time - to_days(alert_max_n_days_ago) AND {visible}
    ),
    kept AS (
      SELECT *,
        avg(prob_anomaly) OVER (
          PARTITION BY run_time, metric_batch_name, metric_name
          ORDER BY r RANGE BETWEEN CURRENT ROW AND alert_smooth_n FOLLOWING) AS prob_anomaly_smooth,
        (debug_alert_always OR prob_anomaly_smooth >= alert_status_threshold)::INT AS alert_status
      FROM ranked QUALIFY r <= alert_max_n
    )
    SELECT *, count(*) OVER series AS n_observations, max(metric_timestamp) OVER series AS newest_scored,
      date_sub('hour', newest_scored, run_time) AS idle_hours,
      bool_or(alert_status = 1 AND r <= alert_window_last_n) OVER series AS flagged_newest,
      bool_or(alert_status = 1) OVER series AS flagged_any,
      idle_hours <= alert_max_idle_hours AS is_fresh,
      n_observations >= alert_min_observations AS has_enough,
      flagged_newest AND is_fresh AND has_enough AS alerting
    FROM kept WINDOW series AS (PARTITION BY run_time, metric_batch_name, metric_name)"""


def build_alert_rows_sql(rules_sql: str, scores_table: str = "metric_scores") -> str:
    return f"""
    SELECT metric_timestamp, metric_batch_name, metric_name, metric_value, prob_anomaly_smooth, alert_status
    FROM ({build_gated_points_sql(f"SELECT *, {NOW} AS run_time FROM ({rules_sql})", scores_table)})
    WHERE alerting AND metric_value IS NOT NULL"""


def build_replayed_runs_sql(rule_sql: str, n_runs: int) -> str:
    runs_sql = f"SELECT *, {NOW} - to_hours(unnest(range({n_runs}))) AS run_time FROM ({rule_sql})"
    return f"""
    SELECT *, lag(run_time) OVER (PARTITION BY metric_name ORDER BY run_time)
      IS DISTINCT FROM run_time - INTERVAL 1 HOUR AS is_new
    FROM (
      SELECT DISTINCT run_time, metric_name, newest_scored, prob_anomaly_smooth, n_observations
      FROM ({build_gated_points_sql(runs_sql, visible="metric_timestamp <= run_time")})
      WHERE alerting AND r = 1
    )"""


SCORED_POINTS = scored_points()
HOURLY_ALERTS = build_alert_rows_sql(HOURLY_RULE)
ALERTS_OF_ALL_BATCHES = build_alert_rows_sql(VALID_SETTINGS)
REPLAYED_RUNS = build_replayed_runs_sql(HOURLY_RULE, 168)

_RUNS_AT_SCORE_TIMESTAMPS = f"FROM ({HOURLY_RULE}), (SELECT DISTINCT metric_timestamp AS run_time FROM metric_scores)"
ALERTING_TIMESTAMPS = f"""
SELECT metric_name, run_time, lag(n_lines, 1, 0) OVER (PARTITION BY metric_name ORDER BY run_time) = 0 AS is_new,
  n_lines
FROM (
  SELECT metric_name, run_time, count(metric_value) FILTER (alerting) AS n_lines
  FROM ({build_gated_points_sql(_RUNS_AT_SCORE_TIMESTAMPS, visible="metric_timestamp <= run_time")})
  WHERE newest_scored = run_time
  GROUP BY ALL
)
QUALIFY n_lines > 0"""

GATE_REPORT = f"""
SELECT DISTINCT metric_name, n_observations, newest_scored, idle_hours, flagged_newest, flagged_any, is_fresh,
  has_enough, alerting
FROM ({build_gated_points_sql(f"{HOURLY_RULE}, {NOW} AS run_time")})"""

BATCH_OUTCOMES = f"""
SELECT metric_batch_name, count(DISTINCT metric_name) AS n_alerting_metrics, count(metric_name) AS n_alert_rows,
  CASE WHEN n_alert_rows = 0 THEN 'quiet' WHEN fail_on_alert THEN 'failed' ELSE 'alerted' END AS outcome
FROM ({VALID_SETTINGS}) LEFT JOIN ({ALERTS_OF_ALL_BATCHES}) USING (metric_batch_name)
GROUP BY metric_batch_name, fail_on_alert"""

THREE_OF_SIX_ALERTS = f"""
SELECT * FROM (
  SELECT metric_timestamp, metric_batch_name, metric_name, max(metric_value) AS metric_value,
    max(prob_anomaly) AS prob_anomaly_smooth, (max(prob_anomaly) >= 0.9)::INT AS alert_status
  FROM metric_points JOIN metric_scores USING (metric_name, metric_timestamp)
  WHERE metric_batch_name = 'ops_hourly' AND metric_timestamp >= {NOW} - INTERVAL 1 DAY AND isfinite(metric_value)
  GROUP BY ALL
)
QUALIFY list_sum(max_by(alert_status, metric_timestamp, 6) OVER (PARTITION BY metric_name)) >= 3"""

SMOOTHED_HISTORY = f"""
SELECT *,
  avg(prob_anomaly) OVER (
    PARTITION BY metric_batch_name, metric_name
    ORDER BY recency_rank RANGE BETWEEN CURRENT ROW AND 3 FOLLOWING) AS prob_anomaly_smooth,
  (prob_anomaly_smooth >= 0.9)::INT AS alert_status
FROM (
  SELECT * EXCLUDE n_scores,
    rank() OVER (PARTITION BY metric_batch_name, metric_name ORDER BY metric_timestamp DESC) AS recency_rank
  FROM ({SCORED_POINTS})
)"""

EPISODES = f"""
SELECT metric_batch_name, metric_name, min(metric_timestamp) AS started_at, max(metric_timestamp) AS ended_at,
  count(DISTINCT metric_timestamp) AS n_steps, max(prob_anomaly_smooth) AS peak_smooth, min(recency_rank) = 1 AS is_open
FROM (
  SELECT *, sum(1 - alert_status) OVER (PARTITION BY metric_batch_name, metric_name ORDER BY metric_timestamp) AS calm
  FROM ({SMOOTHED_HISTORY})
)
WHERE alert_status = 1
GROUP BY metric_batch_name, metric_name, calm"""

THRESHOLD_SWEEP = f"""
SELECT metric_batch_name, smooth_n, threshold, count(*) AS n_points, count(*) FILTER (smooth >= threshold) AS n_flagged,
  count(DISTINCT metric_name) FILTER (smooth >= threshold) AS n_flagged_metrics
FROM (
  SELECT *, unnest([0.7, 0.8, 0.9, 0.95]::DOUBLE[]) AS threshold,
    avg(prob_anomaly) OVER (
      PARTITION BY metric_batch_name, metric_name, smooth_n
      ORDER BY recency_rank RANGE BETWEEN CURRENT ROW AND smooth_n FOLLOWING) AS smooth
  FROM (SELECT *, unnest([0, 1, 3, 7]) AS smooth_n FROM ({SMOOTHED_HISTORY}))
)
GROUP BY ALL"""

MOST_ANOMALOUS = f"""
SELECT metric_batch_name,
  (row_number() OVER (PARTITION BY metric_batch_name ORDER BY prob_anomaly_smooth DESC, metric_name))::INT AS place,
  metric_name, metric_timestamp AS newest_scored, prob_anomaly_smooth
FROM (SELECT DISTINCT * EXCLUDE metric_value FROM ({SMOOTHED_HISTORY}))
WHERE recency_rank = 1 AND metric_timestamp > {NOW} - INTERVAL 49 HOUR
QUALIFY place <= 10"""

INCIDENT_OUTCOMES = f"""
WITH covered AS MATERIALIZED (
  SELECT incident_id, h.*
  FROM metric_incidents AS i JOIN ({SMOOTHED_HISTORY}) AS h USING (metric_name)
  WHERE metric_timestamp BETWEEN started_at AND coalesce(ended_at, 'infinity')
)
SELECT incident_id, NULL AS metric_batch_name, i.metric_name, started_at, kind,
  CASE max(alert_status) WHEN 1 THEN 'detected' WHEN 0 THEN 'missed' ELSE 'unscored' END AS outcome,
  count(alert_status) AS n_points, count(*) FILTER (alert_status = 1) AS n_flagged,
  date_sub('minute', started_at, min(metric_timestamp) FILTER (alert_status = 1)) AS delay_minutes
FROM metric_incidents AS i LEFT JOIN covered USING (incident_id)
GROUP BY incident_id, i.metric_name, started_at, kind
UNION ALL BY NAME
SELECT metric_batch_name, metric_name, started_at, 'false_alarm' AS outcome
FROM ({EPISODES}) AS e
ANTI JOIN covered AS c ON c.metric_batch_name = e.metric_batch_name AND c.metric_name = e.metric_name
  AND c.metric_timestamp BETWEEN e.started_at AND e.ended_at"""
