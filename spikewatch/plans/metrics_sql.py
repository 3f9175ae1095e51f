"""DuckDB reference queries for the metric plans."""

from spikewatch.plans.common_sql import (
    CLEAN_POINTS,
    DISTINCT_EVENTS,
    NOW,
    build_unpivot_sql,
    build_traffic_sql,
)

TRAILING_POINTS = build_traffic_sql("metrics_trailing", step_minutes=15)

TABLE_HEALTH_POINTS = build_unpivot_sql(
    f"""
    SELECT metric_timestamp, table_name AS subject,
      sum(coalesce(rows_added, 0)::HUGEINT - coalesce(rows_deleted, 0)) AS row_count,
      (epoch_us(metric_timestamp) - epoch_us(max(finished_at))) // 60000000 AS minutes_since_update
    FROM table_loads
    JOIN (
      SELECT unnest(generate_series(date_trunc('hour', min(finished_at)), {NOW}, INTERVAL 1 HOUR)) AS metric_timestamp
      FROM table_loads
    ) ON finished_at <= metric_timestamp
    WHERE load_status = 'ok'
    GROUP BY 1, 2""",
    "table_health",
)

RATIO_POINTS = f"""
SELECT n.metric_timestamp, r.metric_batch_name, ratio_name AS metric_name,
  if(isfinite(n.metric_value / d.metric_value), n.metric_value / d.metric_value, 0) AS metric_value
FROM ratio_definitions AS r
JOIN ({CLEAN_POINTS}) AS n ON n.metric_name = numerator_name
JOIN ({CLEAN_POINTS}) AS d ON d.metric_name = denominator_name AND d.metric_timestamp = n.metric_timestamp"""

CHAINED_RATIO_POINTS = """
WITH RECURSIVE known(name, time, value, depth) USING KEY (name, time) AS (
  SELECT metric_name, metric_timestamp, max(metric_value), 0
  FROM metric_points ANTI JOIN ratio_definitions ON metric_name = ratio_name
  WHERE isfinite(metric_value) AND metric_timestamp IS NOT NULL
  GROUP BY 1, 2
  UNION ALL
  SELECT ratio_name, n.time, if(isfinite(n.value / d.value), n.value / d.value, 0), greatest(n.depth, d.depth) + 1
  FROM ratio_definitions
  JOIN recurring.known AS n ON n.name = numerator_name
  JOIN recurring.known AS d ON d.name = denominator_name AND d.time = n.time
  WHERE greatest(n.depth, d.depth) = (SELECT max(depth) FROM known)
)
SELECT time AS metric_timestamp, metric_batch_name, name AS metric_name, value AS metric_value, depth
FROM known JOIN ratio_definitions ON name = ratio_name"""

USER_POINTS = build_unpivot_sql(
    """
    SELECT date_trunc('day', ts::TIMESTAMPTZ) + INTERVAL 1 DAY AS metric_timestamp, 'user_' || user_id AS subject,
      count(*) AS events_last24h, sum(value) AS value_last24h
    FROM events
    WHERE ts IS NOT NULL AND user_id IS NOT NULL
    GROUP BY 1, 2""",
    "users_daily",
)

MIXED_POINTS = f"""
SELECT date_trunc('hour', time) + INTERVAL 1 HOUR AS metric_timestamp, 'mixed_hourly' AS metric_batch_name, metric_name,
  count(*)::DOUBLE AS metric_value
FROM (
  SELECT event_ts AS time, 'app.' || app_name || '.errors_last1h' AS metric_name
  FROM ({DISTINCT_EVENTS}) WHERE event_type = 'error'
  UNION ALL
  SELECT finished_at, 'table.' || table_name || '.failed_loads_last1h' FROM table_loads WHERE load_status = 'failed'
  UNION ALL
  SELECT ts::TIMESTAMPTZ, 'site.' || event_type || '.events_last1h' FROM events
)
WHERE time IS NOT NULL AND metric_name IS NOT NULL
GROUP BY ALL"""

UNDERSTATED_POINTS = f"""
SELECT date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS metric_timestamp,
  app_name || if(event_type = 'pageview', '.fe_pageviews_last1h', '.be_events_last1h') AS metric_name,
  (count(*) FILTER (received_ts < date_trunc('hour', event_ts) + INTERVAL 65 MINUTE))::DOUBLE AS value_as_run,
  count(*)::DOUBLE AS value_final,
  max(received_ts) AS settled_at
FROM ({DISTINCT_EVENTS})
WHERE event_type IN ('pageview', 'api_call')
GROUP BY 1, 2
HAVING value_as_run != value_final"""

# Exact values used to validate the two approximate plans.
EXACT_ACTIVE_USERS = f"""
SELECT metric_timestamp, app_name || '.active_users_last24h' AS metric_name, count(DISTINCT user_id) AS users
FROM (
  SELECT *, date_trunc('hour', event_ts) + to_hours(unnest(generate_series(1, 24))) AS metric_timestamp
  FROM ({DISTINCT_EVENTS}) WHERE user_id IS NOT NULL
)
GROUP BY ALL"""

SORTED_LATENCIES = f"""
SELECT date_trunc('day', event_ts) + INTERVAL 1 DAY AS metric_timestamp, app_name,
  list_sort(list(latency_ms)) AS latencies
FROM ({DISTINCT_EVENTS})
WHERE event_type = 'api_call' AND latency_ms IS NOT NULL
GROUP BY ALL"""
