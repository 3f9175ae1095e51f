"""Data quality checks on the stored history, for issues that make anomaly detection fail silently."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.times import (
    HOUR,
    MINUTE,
    timestamp_literal,
    integer_divide,
    periods_between,
)
from spikewatch.functions.values import all_not_null
from spikewatch.operators.points import POINT_KEY, clean_points
from spikewatch.operators.series import order_series
from spikewatch.operators.skew import Salting
from spikewatch.schemas import BATCH, DATE, NAME, TIMESTAMP, VALUE
from spikewatch.settings import BatchSettings
from spikewatch.sources.scratch import materialize


def compute_daily_volume(df: DataFrame) -> DataFrame:
    """Return the row count, distinct metric count, and first and last timestamp per day of a stored table."""
    return df.groupBy(DATE).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(NAME).alias("n_metrics"),
        F.min(TIMESTAMP).alias("first_timestamp"),
        F.max(TIMESTAMP).alias("last_timestamp"),
    )


def build_freshness_catalog(
    points: DataFrame, settings: BatchSettings, run_time: datetime
) -> DataFrame:
    """Return each series with its time range and whether it is fresh enough for training and scoring."""
    idle_hours = periods_between("last_timestamp", timestamp_literal(run_time), HOUR)
    return (
        clean_points(points)
        .groupBy(BATCH, NAME)
        .agg(
            F.count("*").alias("n_rows"),
            F.min(TIMESTAMP).alias("first_timestamp"),
            F.max(TIMESTAMP).alias("last_timestamp"),
        )
        .withColumns(
            {
                "idle_hours": idle_hours,
                "fresh_for_training": idle_hours <= settings.train_max_idle_hours,
                "fresh_for_scoring": idle_hours <= settings.score_max_idle_hours,
            }
        )
    )


def find_name_collisions(points: DataFrame) -> DataFrame:
    """Find metric names used in multiple batches. Models and scores are keyed by name only, so they would collide."""
    valid_points = points.filter(all_not_null(BATCH, NAME))
    collisions = materialize(
        valid_points.groupBy(NAME, BATCH)
        .count()
        .groupBy(NAME)
        .agg(
            F.sort_array(F.collect_list(BATCH)).alias("batch_names"),
            F.sum("count").alias("n_rows"),
        )
        .filter("size(batch_names) > 1")
    )
    shared_timestamp_counts = (
        Salting.of(valid_points)
        .join(
            valid_points.filter(all_not_null(TIMESTAMP)).select(*POINT_KEY),
            collisions.select(NAME),
            "left_semi",
        )
        .groupBy(NAME, TIMESTAMP)
        .agg(F.count_distinct(BATCH).alias("n_batches"))
        .groupBy(NAME)
        .agg(F.expr("count_if(n_batches > 1) AS n_shared_timestamps"))
    )
    return collisions.join(shared_timestamp_counts, NAME, "left").fillna(
        {"n_shared_timestamps": 0}
    )


def find_duplicate_points(points: DataFrame) -> DataFrame:
    """Find duplicate points, with the count and range of their distinct values. Null counts as a value."""
    return (
        clean_points(points)
        .groupBy(*POINT_KEY, VALUE)
        .count()
        .groupBy(*POINT_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_values"),
            F.min(VALUE).alias("min_value"),
            F.max(VALUE).alias("max_value"),
        )
        .filter("n_rows > 1")
    )


def find_schedule_gaps(points: DataFrame, schedules: DataFrame) -> DataFrame:
    """Find consecutive timestamps at least two ingest intervals apart. ``schedules`` holds each batch's interval."""
    intervals = schedules.filter("ingest_every_minutes > 0").select(
        BATCH, "ingest_every_minutes"
    )
    scheduled_points = clean_points(points).drop(VALUE).join(intervals, BATCH)
    series = order_series(
        scheduled_points.distinct(), look_back=1, sized_like=scheduled_points
    )
    n_missed = (
        integer_divide(
            periods_between("gap_after", TIMESTAMP, MINUTE),
            F.col("ingest_every_minutes"),
        )
        - 1
    )
    return (
        series.rows.withColumn("gap_after", F.lead(TIMESTAMP).over(series.newest_first))
        .filter(series.is_own & (n_missed > 0))
        .select(
            BATCH,
            NAME,
            "gap_after",
            F.col(TIMESTAMP).alias("resumed_at"),
            n_missed.alias("n_missed"),
        )
    )


def compute_score_coverage(points: DataFrame, scores: DataFrame) -> DataFrame:
    """Count each metric's timestamps that have both a point and a score, only a point, or only a score."""
    point_keys = points.filter(all_not_null(NAME, TIMESTAMP)).selectExpr(
        NAME, TIMESTAMP, "true AS is_point"
    )
    score_keys = scores.selectExpr(NAME, TIMESTAMP, "false AS is_point")
    return (
        point_keys.union(score_keys)
        .groupBy(NAME, TIMESTAMP)
        .agg(
            F.max("is_point").alias("has_point"),
            F.expr("count_if(NOT is_point) AS scores"),
        )
        .groupBy(NAME)
        .agg(
            F.expr("count_if(has_point AND scores > 0) AS n_scored"),
            F.expr("count_if(scores = 0) AS n_unscored"),
            F.expr("count_if(NOT has_point) AS n_orphans"),
            F.expr("sum(greatest(scores - 1, 0)) AS n_extra_scores"),
            F.expr(f"max({TIMESTAMP}) FILTER (WHERE scores = 0) AS newest_unscored"),
        )
    )
