"""DuckDB reference queries for the data quality plans."""

from spikewatch.plans.alerts_sql import ALERTS_OF_ALL_BATCHES
from spikewatch.plans.common_sql import (
    CLEAN_POINTS,
    NOW,
    RESOLVED_SETTINGS,
    VALID_SETTINGS,
)
from spikewatch.plans.features_sql import FEATURE_ARRAYS
from spikewatch.plans.scoring_sql import LATEST_SCORES_OF_ALL_BATCHES

_VALID_KEY_POINTS = (
    f"SELECT * FROM ({CLEAN_POINTS}) WHERE COLUMNS(* EXCLUDE metric_value) IS NOT NULL"
)

RUN_SUMMARY = f"""
SELECT metric_batch_name,
  count(DISTINCT trained) AS n_train_metrics, count(trained) AS n_train_rows,
  count(DISTINCT scored) AS n_scored_metrics, count(scored) AS n_scores,
  count(DISTINCT alerting) AS n_alerting_metrics, count(alerting) AS n_alert_rows
FROM (
  SELECT metric_batch_name FROM ({VALID_SETTINGS})
  UNION ALL BY NAME SELECT metric_batch_name, metric_name AS trained FROM ({FEATURE_ARRAYS})
  UNION ALL BY NAME SELECT metric_batch_name, metric_name AS scored FROM ({LATEST_SCORES_OF_ALL_BATCHES})
  UNION ALL BY NAME SELECT metric_batch_name, metric_name AS alerting FROM ({ALERTS_OF_ALL_BATCHES})
)
GROUP BY ALL"""

FRESHNESS_CATALOG = f"""
SELECT metric_batch_name, metric_name, count(*) AS n_rows, min(metric_timestamp) AS first_timestamp,
  max(metric_timestamp) AS last_timestamp, date_sub('hour', last_timestamp, {NOW}) AS idle_hours,
  idle_hours <= 72 AS fresh_for_training, idle_hours <= 48 AS fresh_for_scoring
FROM ({_VALID_KEY_POINTS})
GROUP BY 1, 2"""

LATEST_POINTS = f"""
SELECT metric_batch_name, metric_name, count(*) AS n_rows, max(metric_timestamp) AS last_timestamp,
  first(metric_value ORDER BY metric_timestamp DESC, metric_value DESC NULLS LAST) AS newest_value,
  last_timestamp <= {NOW} - INTERVAL 49 HOUR AS is_stale
FROM ({_VALID_KEY_POINTS})
GROUP BY 1, 2"""

NAME_COLLISIONS = """
SELECT metric_name, list_sort(list(DISTINCT metric_batch_name)) AS batch_names, count(*) AS n_rows,
  count(DISTINCT metric_timestamp) FILTER (batches_then > 1) AS n_shared_timestamps
FROM (
  SELECT *, count(DISTINCT metric_batch_name) OVER (PARTITION BY metric_name, metric_timestamp) AS batches_then
  FROM metric_points WHERE metric_batch_name IS NOT NULL AND metric_name IS NOT NULL
)
GROUP BY metric_name
HAVING count(DISTINCT metric_batch_name) > 1"""

DUPLICATE_POINTS = f"""
SELECT metric_batch_name, metric_name, metric_timestamp, count(*) AS n_rows,
  count(DISTINCT metric_value) + bool_or(metric_value IS NULL)::INT AS n_values,
  min(metric_value) AS min_value, max(metric_value) AS max_value
FROM ({_VALID_KEY_POINTS})
GROUP BY ALL
HAVING n_rows > 1"""

SCHEDULE_GAPS = f"""
SELECT metric_batch_name, metric_name,
  lag(metric_timestamp) OVER (PARTITION BY metric_batch_name, metric_name ORDER BY metric_timestamp) AS gap_after,
  metric_timestamp AS resumed_at,
  (epoch_us(resumed_at) - epoch_us(gap_after)) // (ingest_every_minutes::BIGINT * 60000000) - 1 AS n_missed
FROM ({_VALID_KEY_POINTS}) JOIN ({RESOLVED_SETTINGS}) USING (metric_batch_name)
WHERE ingest_every_minutes >= 1
QUALIFY n_missed >= 1"""

SCORE_COVERAGE = """
SELECT metric_name,
  count(*) FILTER (p.n > 0 AND s.n > 0) AS n_scored,
  count(*) FILTER (s.n IS NULL) AS n_unscored,
  count(*) FILTER (p.n IS NULL) AS n_orphans,
  coalesce(sum(s.n - 1), 0)::BIGINT AS n_extra_scores,
  max(metric_timestamp) FILTER (s.n IS NULL) AS newest_unscored
FROM (SELECT metric_name, metric_timestamp, count(*) AS n FROM metric_points GROUP BY ALL) AS p
FULL JOIN (SELECT metric_name, metric_timestamp, count(*) AS n FROM metric_scores GROUP BY ALL) AS s
  USING (metric_name, metric_timestamp)
WHERE metric_name IS NOT NULL AND metric_timestamp IS NOT NULL
GROUP BY ALL"""
