"""Views over the full history of scored points, for investigating incidents and tuning alert settings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.times import HOUR, timestamp_literal, periods_between
from spikewatch.operators.alerting import (
    RANK,
    meets_threshold,
    scored_points,
    smoothed_score,
)
from spikewatch.operators.points import clean_points
from spikewatch.operators.series import SLICE, OrderedSeries, order_series
from spikewatch.operators.skew import GROUP_RANK, top_n_per_group
from spikewatch.schemas import BATCH, NAME, POINTS_SCHEMA, SERIES_KEY, TIMESTAMP
from spikewatch.settings import UNLIMITED, BatchSettings


def smooth_and_flag(series: OrderedSeries, settings: BatchSettings) -> DataFrame:
    """Add each row's rank, smoothed score and alert status, using the configured smoothing window and threshold."""
    return (
        series.rows.withColumn(RANK, series.rank)
        .withColumn(
            "prob_anomaly_smooth",
            smoothed_score(series.window, settings.alert_smooth_n),
        )
        .filter(series.is_own)
        .withColumn(
            "alert_status",
            meets_threshold(
                "prob_anomaly_smooth", settings.alert_status_threshold
            ).cast("int"),
        )
    )


def compute_smoothed_history(
    points: DataFrame, scores: DataFrame, settings: BatchSettings
) -> DataFrame:
    """Smooth and flag the scored points of all batches with the same settings, without row limits or alert filters."""
    flagged = smooth_and_flag(
        _order_score_history(points, scores, settings.alert_smooth_n), settings
    )
    return flagged.select(
        *POINTS_SCHEMA, "prob_anomaly", RANK, "prob_anomaly_smooth", "alert_status"
    )


def find_episodes(
    points: DataFrame, scores: DataFrame, settings: BatchSettings
) -> DataFrame:
    """Return one row per run of consecutive flagged timestamps, with its peak smoothed score."""
    series = _order_score_history(points, scores, settings.alert_smooth_n)
    runs = find_flagged_runs(
        series, smooth_and_flag(series, settings), peak_of="prob_anomaly_smooth"
    )
    return runs.withColumnRenamed("peak", "peak_smooth")


def find_flagged_runs(
    series: OrderedSeries, flagged: DataFrame, peak_of: str
) -> DataFrame:
    """Find runs of consecutive flagged rows (gaps and islands), with the maximum of ``peak_of`` as ``peak``.

    ``flagged`` holds the series' non-overlap rows with their rank and alert status. Each run is keyed by
    the rank of the unflagged point that ends it.
    """
    rank_window = series.window.orderBy(RANK)
    running_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = (
        flagged.withColumns(
            {
                "ended_by": F.max(F.expr(f"if(alert_status = 0, {RANK}, NULL)")).over(
                    running_window
                ),
                "is_step": F.lag(RANK, default=0).over(rank_window) != F.col(RANK),
            }
        )
        .groupBy(*series.slice_keys, "ended_by")
        .agg(
            F.expr(f"min({TIMESTAMP}) FILTER (WHERE alert_status = 1) AS started_at"),
            F.expr(f"max({TIMESTAMP}) FILTER (WHERE alert_status = 1) AS ended_at"),
            F.expr("count_if(is_step AND alert_status = 1) AS n_steps"),
            F.expr(f"max({peak_of}) FILTER (WHERE alert_status = 1) AS peak"),
        )
    )
    if series.is_sliced:
        runs = _merge_runs_across_slices(runs)
    is_open = F.col("ended_by").isNull().alias("is_open")
    return runs.filter("n_steps > 0").select(
        BATCH, NAME, "started_at", "ended_at", "n_steps", "peak", is_open
    )


def sweep_thresholds(
    points: DataFrame,
    scores: DataFrame,
    window_sizes: Sequence[int],
    thresholds: Sequence[float],
) -> DataFrame:
    """Count flagged points and metrics per batch for each (smoothing window, threshold) pair, in a single pass."""
    series = _order_score_history(points, scores, max(window_sizes))
    param_grid = {
        f"flagged{i}": params
        for i, params in enumerate(product(window_sizes, thresholds))
    }
    outcome_exprs = (
        f"named_struct('smooth_n', {n}, 'threshold', {float(threshold)!r}D,"
        f" 'n_points', sum(n_points), 'n_flagged', sum({column}), 'n_flagged_metrics', count_if({column} > 0))"
        for column, (n, threshold) in param_grid.items()
    )
    return (
        series.rows.withColumn(RANK, series.rank)
        .withColumns(
            {f"smooth{n}": smoothed_score(series.window, n) for n in window_sizes}
        )
        .filter(series.is_own)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_points"),
            *(
                F.count_if(meets_threshold(f"smooth{n}", threshold)).alias(column)
                for column, (n, threshold) in param_grid.items()
            ),
        )
        .groupBy(BATCH)
        .agg(F.expr(f"array({', '.join(outcome_exprs)}) AS outcomes"))
        .select(BATCH, F.inline("outcomes"))
    )


def get_top_anomalous_metrics(
    points: DataFrame,
    scores: DataFrame,
    settings: BatchSettings,
    run_time: datetime,
    top: int,
) -> DataFrame:
    """Return the ``top`` fresh metrics per batch by latest smoothed score, breaking ties by name."""
    series = _order_score_history(points, scores, settings.alert_smooth_n, max_rank=1)
    latest_scores = (
        smooth_and_flag(series, settings)
        .filter(
            (F.col(RANK) == 1)
            & (
                periods_between(TIMESTAMP, timestamp_literal(run_time), HOUR)
                <= settings.alert_max_idle_hours
            )
        )
        .select(
            BATCH, NAME, F.col(TIMESTAMP).alias("newest_scored"), "prob_anomaly_smooth"
        )
        .distinct()
    )
    top_metrics = top_n_per_group(
        latest_scores,
        [BATCH],
        [F.desc("prob_anomaly_smooth"), NAME],
        F.row_number(),
        top,
    )
    return top_metrics.select(
        BATCH,
        F.col(GROUP_RANK).alias("place"),
        NAME,
        "newest_scored",
        "prob_anomaly_smooth",
    )


def _order_score_history(
    points: DataFrame, scores: DataFrame, look_back: int, max_rank: int = UNLIMITED
) -> OrderedSeries:
    return order_series(
        scored_points(points, scores),
        look_back,
        max_rank=max_rank,
        sized_like=clean_points(points),
    )


def _merge_runs_across_slices(runs: DataFrame) -> DataFrame:
    """Merge each run that is still open at the end of its slice with its continuation in later slices.

    Only the first and last run of a slice can cross a boundary, so only those are shuffled to the same task.
    """
    oldest_in_slice = F.max("ended_by").over(Window.partitionBy(*SERIES_KEY, SLICE))
    is_interior_run = F.col("ended_by") < oldest_in_slice
    merge_window = Window.partitionBy(*SERIES_KEY, "inside_slice").orderBy(
        F.desc(SLICE), F.asc_nulls_first("ended_by")
    )
    return (
        runs.withColumn("inside_slice", F.when(is_interior_run, F.col(SLICE)))
        .filter("n_steps > 0 OR inside_slice IS NULL")
        .withColumn("ended_by", F.max("ended_by").over(merge_window))
        .groupBy(*SERIES_KEY, "ended_by")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_steps").alias("n_steps"),
            F.max("peak").alias("peak"),
        )
    )
