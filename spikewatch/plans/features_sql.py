"""DuckDB reference queries for the feature plans."""

from __future__ import annotations

from spikewatch.plans.common_sql import (
    CLEAN_POINTS,
    NOW,
    RESOLVED_SETTINGS,
    VALID_SETTINGS,
)


def build_batch_settings_sql(
    batch_name: str,
    max_n: int,
    lookback_days: int,
    max_idle_hours: int,
    optional: bool = True,
) -> str:
    """Build a query for the limits and feature settings of a single batch with three lags."""
    return f"""
    SELECT '{batch_name}' AS metric_batch_name, {max_n} AS max_n, {lookback_days} AS days, {max_idle_hours} AS idle_hours, 3 AS n_lags,
      [{optional}, {optional}, {optional}] AS switches"""


def build_all_batch_settings_sql(stage: str) -> str:
    return f"""
    SELECT metric_batch_name, {stage}_max_n AS max_n, {stage}_max_n_days_ago AS days,
      {stage}_max_idle_hours AS idle_hours, preprocess_n_lags AS n_lags,
      [preprocess_feature_hour_of_day, preprocess_feature_is_am, preprocess_feature_is_weekday] AS switches
    FROM ({VALID_SETTINGS})"""


def build_feature_rows_sql(
    settings_sql: str, now: str = NOW, points: str = CLEAN_POINTS
) -> str:
    """Build a query for points with their series position (``place``) and parallel ``names`` and ``features`` lists."""
    return f"""
    WITH placed AS MATERIALIZED (
      SELECT *, hour(metric_timestamp) AS h, dayofweek(metric_timestamp) + 1 AS d,
        row_number() OVER (series ORDER BY metric_timestamp, metric_value NULLS FIRST) AS place,
        rank() OVER (series ORDER BY metric_timestamp DESC) AS recency,
        max(metric_timestamp) OVER series AS newest
      FROM ({points}) JOIN ({settings_sql}) USING (metric_batch_name)
      WHERE metric_name IS NOT NULL AND metric_timestamp >= {now} - to_days(days)
      WINDOW series AS (PARTITION BY metric_batch_name, metric_name)
    ),
    with_history AS (
      SELECT *, list_reverse(list(metric_value) OVER (
        PARTITION BY metric_batch_name, metric_name ORDER BY place ROWS n_lags + 1 PRECEDING)) AS v
      FROM placed
    )
    SELECT metric_timestamp, metric_batch_name, metric_name, metric_value, place,
      ['x_metric_value_lag' || k || '_diff' FOR k IN range(n_lags + 1)]
        || ['x_hour_is_' || k FOR k IN range(24)] || ['x_dayofweek_is_' || k FOR k IN range(7)]
        || list_where(['x_hour_of_day', 'x_is_am', 'x_is_weekday'], switches) AS names,
      [v[k + 1] - v[k + 2] FOR k IN range(n_lags + 1)]
        || [(h = k)::DOUBLE FOR k IN range(24)] || [(d = k)::DOUBLE FOR k IN range(7)]
        || list_where([h::DOUBLE, (h < 12)::DOUBLE, (d NOT IN (1, 7))::DOUBLE], switches) AS features
    FROM with_history
    WHERE list_count(v) = n_lags + 2 AND recency <= max_n AND newest > {now} - to_hours(idle_hours + 1)"""


def build_wide_columns_sql(optional: bool = True) -> str:
    """Build the select list that expands ``features`` into one column per feature, assuming three lags."""
    diff_columns = [f"x_metric_value_lag{lag}_diff" for lag in range(4)]
    one_hot_columns = [f"x_hour_is_{hour}" for hour in range(24)] + [
        f"x_dayofweek_is_{day}" for day in range(7)
    ]
    feature_names = (
        diff_columns
        + one_hot_columns
        + (["x_hour_of_day", "x_is_am", "x_is_weekday"] if optional else [])
    )
    feature_exprs = (
        f"features[{i}]::{'INT' if i > 4 else 'DOUBLE'} AS {name}"
        for i, name in enumerate(feature_names, 1)
    )
    return "metric_timestamp, metric_name, metric_value, " + ", ".join(feature_exprs)


_NO_LIMIT = 100_000
_NO_RANK_LIMIT = 2**62
_MID_JANUARY = "TIMESTAMPTZ '2024-01-15 06:30:00+00'"

HOURLY_TRAINING_ROWS = build_feature_rows_sql(
    build_batch_settings_sql("ops_hourly", 720, 30, 72)
)
HOURLY_SCORING_ROWS = build_feature_rows_sql(
    build_batch_settings_sql("ops_hourly", 1, 7, 48)
)
HOURLY_LAST_WEEK_ROWS = build_feature_rows_sql(
    build_batch_settings_sql("ops_hourly", _NO_RANK_LIMIT, 7, 48)
)
HOURLY_FULL_HISTORY_ROWS = build_feature_rows_sql(
    build_batch_settings_sql("ops_hourly", _NO_RANK_LIMIT, _NO_LIMIT, _NO_LIMIT)
)
DAILY_TRAINING_ROWS = build_feature_rows_sql(
    build_batch_settings_sql("growth_daily", 180, 180, 72)
)
DAILY_FULL_HISTORY_ROWS = build_feature_rows_sql(
    build_batch_settings_sql("growth_daily", _NO_RANK_LIMIT, _NO_LIMIT, _NO_LIMIT)
)

SETTINGS_WITH_METRIC_COUNTS = f"""
SELECT *,
  (SELECT count(DISTINCT metric_name) FROM metric_points WHERE metric_batch_name = s.metric_batch_name) AS n_metrics
FROM ({RESOLVED_SETTINGS}) AS s"""

TRAINING_FEATURES = f"SELECT {build_wide_columns_sql()} FROM ({HOURLY_TRAINING_ROWS})"
SCORING_FEATURES = f"SELECT {build_wide_columns_sql()} FROM ({HOURLY_SCORING_ROWS})"
FEATURE_ARRAYS = f"SELECT * EXCLUDE (place, names) FROM ({build_feature_rows_sql(build_all_batch_settings_sql('train'))})"

_POINT_IN_TIME_ROWS = build_feature_rows_sql(
    build_batch_settings_sql("growth_daily", 180, 180, 72, optional=False),
    now=_MID_JANUARY,
    points=f"{CLEAN_POINTS} WHERE metric_timestamp <= {_MID_JANUARY}",
)
POINT_IN_TIME_FEATURES = (
    f"SELECT {build_wide_columns_sql(optional=False)} FROM ({_POINT_IN_TIME_ROWS})"
)

LEVEL_FEATURES = """
SELECT metric_timestamp, metric_name, metric_value, metric_value AS x_level,
  metric_value - max(metric_value) OVER (
    in_order RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 168 HOUR PRECEDING) AS x_change_7d,
  max(metric_value) OVER (in_order ROWS 2 PRECEDING) - min(metric_value) OVER (in_order ROWS 2 PRECEDING) AS x_range_3
FROM (
  SELECT metric_timestamp, metric_name, max(metric_value) AS metric_value
  FROM metric_points
  WHERE metric_batch_name = 'growth_daily' AND isfinite(metric_value) AND COLUMNS(*) IS NOT NULL
  GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY metric_name ORDER BY metric_timestamp)
QUALIFY x_change_7d IS NOT NULL"""
