"""DuckDB reference queries for the expected output of the report plans."""

from __future__ import annotations

from spikewatch.plans.alerts_sql import ALERTS_OF_ALL_BATCHES, HOURLY_ALERTS
from spikewatch.plans.common_sql import CLEAN_POINTS, NOW, VALID_SETTINGS

REPORT_LINES = f"""
SELECT *,
  format('{{:<6}}{{:<50}}  ', 't=' || t, repeat('~', bar_length))
    || lpad(value_text, (max(len(value_text)) OVER (PARTITION BY metric_name))::INT, ' ') || '  ' || label AS line
FROM (
  SELECT metric_name,
    (1 - row_number() OVER (PARTITION BY metric_name ORDER BY metric_timestamp DESC, metric_value DESC))::INT AS t,
    metric_timestamp,
    if(h < 100,
      format('{{}}{{:,}}.{{:02d}}', if(h < 0, '-', ''), abs(h) // 100, abs(h) % 100),
      format('{{:,}}', (h + 49 + h // 100 % 2) // 100)) AS value_text,
    if(h > 0, 50 * h::HUGEINT // max(h) OVER (PARTITION BY metric_name), 0)::INT AS bar_length,
    if(alert_status = 1, '* ', '  ') || trunc(round_even(prob_anomaly_smooth * 100, 0) / 100 * 100)::INT
      || strftime(metric_timestamp, '%% %Y-%m-%d %H:%M:%S') AS label
  FROM (SELECT *, round_even(metric_value * 100, 0)::BIGINT AS h FROM ({HOURLY_ALERTS}))
)"""

MESSAGES_WITHOUT_BODY = f"""
SELECT 'ops_hourly' AS metric_batch_name, metric_name, max(metric_timestamp) AS metric_timestamp_max,
  chr(128293) || ' [' || metric_name || '] looks anomalous (' || max(shown) || ') ' || chr(128293) AS subject,
  metric_name || ' (' || min(shown) || ' to ' || max(shown) || ')' AS title,
  string_agg(line, chr(10) ORDER BY t DESC) AS chart_text
FROM (SELECT *, strftime(metric_timestamp, '%Y-%m-%d %H:%M:%S') AS shown FROM ({REPORT_LINES}))
GROUP BY metric_name"""

DESTINATIONS = f"""
SELECT metric_batch_name,
  if(metric_batch_name IN ('growth_daily', 'billing_daily'), 'finance', 'develop') AS dataset,
  if(metric_batch_name = 'payments_strict', 'payments', 'metrics') AS metrics_table,
  metrics_table || '_scored' AS scores_table
FROM ({VALID_SETTINGS})"""

ROUTED_MESSAGES = f"""
SELECT metric_batch_name, metric_name, dataset, metrics_table, scores_table, n_points, n_scores,
  chr(128293) || ' [' || metric_name || strftime(newest, '] looks anomalous (%Y-%m-%d %H:%M:%S) ') || chr(128293)
    AS subject
FROM (
  SELECT metric_batch_name, metric_name, max(metric_timestamp) AS newest FROM ({ALERTS_OF_ALL_BATCHES}) GROUP BY ALL
)
JOIN ({DESTINATIONS}) USING (metric_batch_name)
JOIN (
  SELECT dataset, metrics_table, metric_name, count(metric_timestamp) AS n_points
  FROM metric_points JOIN ({DESTINATIONS}) USING (metric_batch_name)
  GROUP BY ALL
) USING (dataset, metrics_table, metric_name)
JOIN (SELECT metric_name, count(*) AS n_scores FROM metric_scores GROUP BY ALL) USING (metric_name)"""

CHART_SERIES = f"""
SELECT metric_name, min(metric_timestamp) AS first_timestamp, max(metric_timestamp) AS last_timestamp,
  count(*)::INT AS n_points, sum(alert_status)::INT AS n_flagged, 0.8::DOUBLE AS threshold,
  list(struct_pack(metric_timestamp, metric_value, prob_anomaly_smooth, alert_status)
    ORDER BY metric_timestamp, metric_value) AS series
FROM ({HOURLY_ALERTS})
GROUP BY metric_name"""


def build_drilldown_sql(metric_names_sql: str) -> str:
    return f"""
    SELECT (row_number() OVER (
        PARTITION BY metric_name
        ORDER BY metric_timestamp DESC, metric_batch_name NULLS FIRST, metric_value NULLS FIRST,
          prob_anomaly, prob_normal
      ))::INT AS row_no, *
    FROM ({CLEAN_POINTS}) JOIN metric_scores USING (metric_name, metric_timestamp)
    WHERE metric_name IN ({metric_names_sql}) AND metric_timestamp >= {NOW} - INTERVAL 7 DAY
    QUALIFY row_no <= 100"""


GATEWAY_DRILLDOWN = build_drilldown_sql("'gateway.requests_1h'")
ALERTING_DRILLDOWN = build_drilldown_sql(f"SELECT metric_name FROM ({HOURLY_ALERTS})")
