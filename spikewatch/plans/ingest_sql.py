"""DuckDB reference queries for the ingest plans."""

from spikewatch.plans.common_sql import (
    CLEAN_POINTS,
    DISTINCT_EVENTS,
    NOW,
    build_unpivot_sql,
    build_traffic_sql,
)

HOURLY_POINTS = build_traffic_sql("metrics_hourly")

DAILY_POINTS = build_unpivot_sql(
    f"""
    SELECT date_trunc('day', event_ts) + INTERVAL 1 DAY AS metric_timestamp, app_name AS subject,
      count(*) FILTER (event_type = 'signup') AS user_signups_last24h,
      count(*) FILTER (event_type = 'churn') AS user_churn_last24h,
      sum(amount_cents) FILTER (event_type = 'purchase') / 100 AS sales_revenue_last24h,
      user_signups_last24h / nullif(user_churn_last24h, 0) AS user_signup_churn_ratio_last24h
    FROM ({DISTINCT_EVENTS})
    GROUP BY 1, 2""",
    "metrics_daily",
)

ACCEPTED_FEED = r"""
SELECT feed_id, parsed AS metric_timestamp, metric_batch_name, metric_name,
  if(isfinite(number), number, 0) AS metric_value
FROM (
  SELECT feed_id, metric_batch_name, metric_name,
    regexp_extract(
      trim(metric_timestamp, ' '), '^(\d{4}-\d\d-\d\d[T ](\d\d):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?$',
      ['wall_clock', 'hour', 'sign', 'zone_hours', 'zone_minutes']) AS part,
    if(part['sign'] = '', 0,
      (part['sign'] || '1')::INT * (part['zone_hours']::INT * 60 + part['zone_minutes']::INT)) AS zone,
    if(part['hour'] < '24' AND abs(zone) <= 18 * 60,
      try_cast(part['wall_clock'] AS TIMESTAMPTZ) - to_minutes(zone), NULL) AS parsed,
    try_cast(regexp_extract(trim(metric_value, ' '), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS number
  FROM metric_feed
)
WHERE parsed IS NOT NULL AND trim(metric_batch_name, ' ') != '' AND trim(metric_name, ' ') != ''"""

ORDER_POINTS = build_unpivot_sql(
    """
    SELECT TIMESTAMPTZ '2001-08-01 00:00:00+00' AS metric_timestamp, n_name AS subject,
      count(*) AS orders_total,
      count(*) FILTER (o_orderdate >= '2001-07-02') AS orders_last30d,
      sum(o_totalprice) FILTER (o_orderdate >= '2001-07-02') AS revenue_last30d
    FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
    WHERE o_orderdate < '2001-08-01'
    GROUP BY n_name""",
    "orders_daily",
)

ROWS_BY_WRITE_CASE = f"""
SELECT write_case, metric_timestamp::DATE AS metric_date, count(*) AS n_rows, count(DISTINCT metric_name) AS n_metrics
FROM (
  SELECT unnest(['append', 'if_empty_filled']) AS write_case, metric_timestamp, metric_name FROM metric_points
  UNION ALL
  SELECT unnest(['append', 'truncate', 'if_empty_blank']), metric_timestamp, metric_name FROM ({ACCEPTED_FEED})
)
WHERE metric_timestamp IS NOT NULL
GROUP BY ALL"""

CATCH_UP_POINTS = build_traffic_sql(
    "metrics_hourly",
    visible=f"""metric_timestamp <= {NOW}
      AND received_ts < if(metric_timestamp <= {NOW} - INTERVAL 7 DAY, metric_timestamp, {NOW}) + INTERVAL 5 MINUTE""",
)

RESTATED_POINTS = f"""
WITH stored AS (SELECT * FROM ({CLEAN_POINTS}) WHERE COLUMNS(* EXCLUDE metric_value) IS NOT NULL),
changes AS (
  SELECT * EXCLUDE (feed_id, loaded_at)
  FROM ({ACCEPTED_FEED}) JOIN (SELECT feed_id, loaded_at FROM metric_feed) USING (feed_id)
  QUALIFY row_number() OVER (
    PARTITION BY metric_batch_name, metric_name, metric_timestamp ORDER BY loaded_at DESC, feed_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM stored ANTI JOIN changes USING (metric_batch_name, metric_name, metric_timestamp)
UNION ALL
SELECT *, 'updated' FROM changes SEMI JOIN stored USING (metric_batch_name, metric_name, metric_timestamp)
UNION ALL
SELECT *, 'inserted' FROM changes ANTI JOIN stored USING (metric_batch_name, metric_name, metric_timestamp)"""

RECENT_VOLUME = """
SELECT source_table, metric_timestamp::DATE AS metric_date,
  count(*) AS n_rows, count(DISTINCT metric_name) AS n_metrics,
  min(metric_timestamp) AS first_timestamp, max(metric_timestamp) AS last_timestamp
FROM (
  SELECT 'metric_points' AS source_table, metric_timestamp, metric_name FROM metric_points
  UNION ALL
  SELECT 'metric_scores', metric_timestamp, metric_name FROM metric_scores
)
WHERE metric_timestamp >= TIMESTAMPTZ '2024-01-23 18:00:00+00'
GROUP BY ALL"""
