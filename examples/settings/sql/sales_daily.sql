WITH purchases AS (
  SELECT DISTINCT event_id, app_name, amount_cents, date_trunc('DAY', event_ts) + INTERVAL 1 DAY AS metric_timestamp
  FROM app_events
  WHERE event_ts >= date_trunc('DAY', :run_time) - INTERVAL 40 DAYS
    AND event_ts < date_trunc('DAY', :run_time)
    AND app_name IS NOT NULL
    AND event_type = 'purchase'
),
days AS (
  SELECT metric_timestamp, app_name, double(count(*)) AS purchases, double(sum(amount_cents) / 100) AS revenue
  FROM purchases
  GROUP BY ALL
)
SELECT metric_timestamp, concat(app_name, '.', measure, '_last24h') AS metric_name, metric_value
FROM days UNPIVOT (metric_value FOR measure IN (purchases, revenue))
