"""Plans that resolve batch settings and build feature sets from them."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.times import timestamp_literal
from spikewatch.jobs.feature_sets import build_custom_features
from spikewatch.operators.features import build_features, build_feature_arrays
from spikewatch.plans.scenario import GROWTH_DAILY, OPS_HOURLY, RUN_TIME
from spikewatch.schemas import BATCH, NAME, TIMESTAMP
from spikewatch.settings import Stage
from spikewatch.sources.batch_configs import batches_from_table, resolve_settings
from spikewatch.sources.inputs import read_table

LEVEL_FEATURES_SQL = """
WITH levels AS (
  SELECT metric_name, metric_timestamp, max(metric_value) AS metric_value, date_trunc('HOUR', metric_timestamp) AS hour
  FROM metric_points
  WHERE metric_batch_name = :metric_batch_name AND metric_name IS NOT NULL AND metric_timestamp IS NOT NULL
    AND abs(metric_value) < double('infinity')
  GROUP BY metric_name, metric_timestamp
),
-- Ranges are taken hour by hour, so that a densely sampled metric is spread over many tasks.
within_hours AS (
  SELECT *,
    max(metric_value) OVER last_3 - min(metric_value) OVER last_3 AS range_in_hour,
    lag(metric_value, 2) OVER in_order IS NULL AS opens_hour,
    lead(metric_value, 2) OVER in_order IS NULL AS closes_hour
  FROM levels
  WINDOW in_order AS (PARTITION BY metric_name, hour ORDER BY metric_timestamp),
    last_3 AS (PARTITION BY metric_name, hour ORDER BY metric_timestamp ROWS 2 PRECEDING)
),
-- The first two points of an hour look further back, but only at points on the edge of their own hours.
ranges AS (
  SELECT *, if(opens_hour, max(metric_value) OVER last_3 - min(metric_value) OVER last_3, range_in_hour) AS x_range_3
  FROM within_hours
  WINDOW last_3 AS (
    PARTITION BY metric_name, if(opens_hour OR closes_hour, NULL, hour) ORDER BY metric_timestamp ROWS 2 PRECEDING
  )
)
SELECT now.metric_timestamp, now.metric_name, now.metric_value,
  now.metric_value AS x_level, now.metric_value - earlier.metric_value AS x_change_7d, now.x_range_3
FROM ranges AS now
JOIN levels AS earlier
  ON earlier.metric_name = now.metric_name AND earlier.metric_timestamp = now.metric_timestamp - INTERVAL 7 DAYS
"""

CUSTOM_GROWTH_DAILY = replace(GROWTH_DAILY, feature_query=LEVEL_FEATURES_SQL)


def resolve_batch_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batch's settings merged with the defaults, along with its metric count."""
    metric_counts = (
        read_table(spark, folder, "metric_points")
        .groupBy(BATCH)
        .agg(F.count_distinct(NAME).alias("n_metrics"))
    )
    settings = resolve_settings(read_table(spark, folder, "batch_configs"))
    return settings.join(metric_counts, BATCH, "left").fillna({"n_metrics": 0})


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hourly batch's training set."""
    return build_features(
        read_table(spark, folder, "metric_points"), [OPS_HOURLY], Stage.TRAIN, RUN_TIME
    ).wide()


def scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hourly batch's scoring set: the latest point of each non-stale metric."""
    return build_features(
        read_table(spark, folder, "metric_points"), [OPS_HOURLY], Stage.SCORE, RUN_TIME
    ).wide()


def features_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Build training sets for all configured batches in one scan, using per-batch lags, feature flags and limits."""
    batches = batches_from_table(read_table(spark, folder, "batch_configs"))
    features = build_features(
        read_table(spark, folder, "metric_points"), batches, Stage.TRAIN, RUN_TIME
    )
    return build_feature_arrays(features, batches)


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily batch's training set as of 15 January, excluding later points and optional features."""
    run_time = datetime(2024, 1, 15, 6, 30, tzinfo=UTC)
    batch = replace(
        GROWTH_DAILY,
        preprocess_feature_hour_of_day=False,
        preprocess_feature_is_am=False,
        preprocess_feature_is_weekday=False,
    )
    points = read_table(spark, folder, "metric_points").filter(
        F.col(TIMESTAMP) <= timestamp_literal(run_time)
    )
    return build_features(points, [batch], Stage.TRAIN, run_time).wide()


def custom_sql_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build SQL-defined features: level, week-over-week change and three-point rolling range."""
    points = read_table(spark, folder, "metric_points")
    return build_custom_features(
        points, CUSTOM_GROWTH_DAILY, Stage.TRAIN, RUN_TIME
    ).wide()
