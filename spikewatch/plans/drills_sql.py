"""DuckDB reference queries for the fault injection plans."""

from spikewatch.plans import features_sql
from spikewatch.plans.alerts_sql import build_alert_rows_sql
from spikewatch.plans.common_sql import VALID_SETTINGS
from spikewatch.plans.ingest_sql import ACCEPTED_FEED, DAILY_POINTS, HOURLY_POINTS
from spikewatch.plans.scoring_sql import LATEST_SCORES_OF_ALL_BATCHES

STORED_BY_STAGE = f"""
WITH ingested AS MATERIALIZED (
  SELECT * EXCLUDE feed_id FROM ({ACCEPTED_FEED}) SEMI JOIN ({VALID_SETTINGS}) USING (metric_batch_name)
  WHERE metric_batch_name != 'billing_daily'
),
metric_points AS MATERIALIZED (FROM main.metric_points UNION ALL BY NAME FROM ingested),
scorable AS MATERIALIZED ({LATEST_SCORES_OF_ALL_BATCHES}),
failed(metric_batch_name, stage) AS (
  VALUES ('billing_daily', 'ingest'), ('edge_quarter_hour', 'alert')
  UNION
  SELECT metric_batch_name, 'score' FROM ({features_sql.build_feature_rows_sql(features_sql.build_all_batch_settings_sql("score"))})
  ANTI JOIN scorable USING (metric_batch_name, metric_name)
  WHERE metric_batch_name = 'growth_daily'
),
appended AS (FROM scorable ANTI JOIN (FROM failed WHERE stage = 'score') USING (metric_batch_name)),
all_scores AS (FROM metric_scores UNION ALL BY NAME SELECT * EXCLUDE metric_batch_name FROM appended),
stored AS (
  SELECT metric_batch_name, 'ingest' AS stage, metric_name, NULL AS score FROM ingested
  UNION ALL
  SELECT metric_batch_name, 'score', metric_name, prob_anomaly FROM appended
  UNION ALL
  SELECT metric_batch_name, 'alert', metric_name, prob_anomaly_smooth FROM ({build_alert_rows_sql(VALID_SETTINGS, "all_scores")})
  WHERE metric_batch_name != 'edge_quarter_hour'
)
SELECT metric_batch_name, stage, if(count(failed.stage) > 0, 'failed', 'ok') AS outcome, count(metric_name) AS n_rows,
  count(DISTINCT metric_name) AS n_metrics, avg(score) AS mean_score
FROM (SELECT metric_batch_name, unnest(['ingest', 'score', 'alert']) AS stage FROM ({VALID_SETTINGS}))
LEFT JOIN failed USING (metric_batch_name, stage)
LEFT JOIN stored USING (metric_batch_name, stage)
GROUP BY metric_batch_name, stage"""

CONCURRENT_INGEST_POINTS = f"""
FROM ({HOURLY_POINTS}) UNION ALL FROM ({DAILY_POINTS}) UNION ALL
SELECT * EXCLUDE feed_id FROM ({ACCEPTED_FEED}) WHERE metric_batch_name NOT IN ('metrics_hourly', 'metrics_daily')"""
