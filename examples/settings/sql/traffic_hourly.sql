SELECT
  date_trunc('HOUR', event_ts) + INTERVAL 1 HOUR AS metric_timestamp,
  concat(app_name, '.', event_type, '_last1h') AS metric_name,
  count(DISTINCT event_id) AS metric_value
FROM app_events
WHERE event_ts >= date_trunc('HOUR', :run_time) - INTERVAL 30 DAYS
  AND event_ts < date_trunc('HOUR', :run_time)
  AND app_name IS NOT NULL
  AND event_type IN ('pageview', 'api_call', 'error')
GROUP BY ALL
