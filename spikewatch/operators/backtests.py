"""Backtest training and alerting runs, using only the data available at each run's time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.times import (
    DAY,
    HOUR,
    as_utc,
    days_before,
    timestamp_literal,
    ceil_period_index,
    period_index,
    period_start,
)
from spikewatch.operators.alerting import RANK, recent_scored_points
from spikewatch.operators.batches import filter_to_lookback
from spikewatch.operators.features import build_features, build_features_as_of
from spikewatch.operators.skew import top_n_per_group
from spikewatch.operators.training import fit_and_score_unseen
from spikewatch.schemas import NAME, SERIES_KEY, TIMESTAMP
from spikewatch.settings import BatchSettings, Stage


def walk_forward(
    points: DataFrame,
    batch: BatchSettings,
    training_times: Sequence[datetime],
    horizon: timedelta,
    seed: int = 0,
) -> DataFrame:
    """Fit on the points up to each training time, and score the points in the following ``horizon``.

    All training times are fitted in one pass, as separate series keyed by ``trained_at``.
    """
    cutoffs = sorted(map(as_utc, training_times))
    keys = (*SERIES_KEY, "trained_at")
    timestamp = F.col(TIMESTAMP)

    lookbacks = {
        cutoff: timestamp.between(
            timestamp_literal(days_before(cutoff, batch.train_max_n_days_ago)),
            timestamp_literal(cutoff),
        )
        for cutoff in cutoffs
    }
    train_points = _explode_by_training_time(
        filter_to_lookback(points, [batch], Stage.TRAIN, cutoffs[0]), lookbacks
    )
    train_features = build_features_as_of(
        train_points, [batch], Stage.TRAIN, F.col("trained_at"), keys
    )

    scoring_points = points.filter(
        timestamp <= timestamp_literal(cutoffs[-1] + horizon)
    )
    history = build_features(
        scoring_points, [batch.scoring_all_points()], Stage.SCORE, cutoffs[-1]
    )
    horizons = {
        cutoff: (timestamp > timestamp_literal(cutoff))
        & (timestamp <= timestamp_literal(cutoff + horizon))
        for cutoff in cutoffs
    }
    test_features = replace(
        history,
        rows=_explode_by_training_time(history.rows, horizons),
        keys=keys,
        sized_like=train_points,
    )
    return fit_and_score_unseen(train_features, test_features.numbered(), [batch], seed)


def replay_alerts(
    points: DataFrame,
    scores: DataFrame,
    batch: BatchSettings,
    first_run: datetime,
    last_run: datetime,
) -> DataFrame:
    """Return the metrics that an alert run at each whole hour from ``first_run`` to ``last_run`` would report.

    Instead of rerunning the job for every hour, each scored timestamp collects the history a run would retain,
    and is evaluated once per run in which it is the metric's latest. Runs are identified by hour index.
    """
    visible_points = points.filter(F.col(TIMESTAMP) <= timestamp_literal(last_run))
    steps = _with_preceding_steps(
        _build_replay_steps(
            recent_scored_points(visible_points, scores, [batch], first_run), batch
        ),
        batch,
    )
    first_hour = F.greatest(
        "due", ceil_period_index(timestamp_literal(first_run), HOUR)
    )
    last_fresh_hour = F.col("due") + batch.alert_max_idle_hours
    last_hour = F.least(
        F.col("superseded") - 1,
        last_fresh_hour,
        "expires",
        period_index(timestamp_literal(last_run), HOUR),
    )
    run, rank = F.col("run"), F.col(RANK)

    def raises_alert(step: Column) -> Column:
        is_anomalous = (
            _smoothed_score_at_rank(step[RANK], batch.alert_smooth_n)
            >= batch.alert_status_threshold
        )
        return (step[RANK] < rank + _alert_window_size(batch)) & (
            is_anomalous | F.lit(batch.debug_alert_always)
        )

    n_retained_steps = F.size(F.filter("kept_expires", lambda expires: expires >= run))
    previous_run_alerted = (
        F.lag(run).over(Window.partitionBy(NAME).orderBy(run)).eqNullSafe(run - 1)
    )
    return (
        steps.filter(first_hour <= last_hour)
        .withColumn("run", F.explode(F.sequence(first_hour, last_hour)))
        .withColumn("head", F.filter("head", lambda step: step["expires"] >= run))
        .filter(F.exists("head", raises_alert))
        .withColumn(
            "n_observations", F.element_at("kept_through", n_retained_steps) - rank + 1
        )
        .filter(F.col("n_observations") >= batch.alert_min_observations)
        .withColumn(
            "prob_anomaly_smooth", _smoothed_score_at_rank(rank, batch.alert_smooth_n)
        )
        .select(
            period_start(run, HOUR).alias("run_time"),
            NAME,
            F.col(TIMESTAMP).alias("newest_scored"),
            "prob_anomaly_smooth",
            "n_observations",
            (~previous_run_alerted).alias("is_new"),
        )
    )


def _build_replay_steps(scored: DataFrame, batch: BatchSettings) -> DataFrame:
    """Return one row per metric and timestamp that can affect a run, visible from run ``due`` to run ``expires``."""
    steps = scored.groupBy(TIMESTAMP, NAME, "prob_anomaly").agg(
        F.count("*").alias("n_points")
    )
    steps = steps.withColumn("due", ceil_period_index(TIMESTAMP, HOUR))
    # A run reads all of an hour or none of it, so only the hour's latest timestamps can affect the result.
    # This limits the rows that a high-frequency metric feeds into the downstream window functions.
    max_steps = batch.alert_max_n + batch.alert_smooth_n
    steps = top_n_per_group(
        steps, ["due", NAME], [F.desc(TIMESTAMP)], F.row_number(), max_steps
    )
    return steps.withColumn(
        "expires",
        period_index(TIMESTAMP, HOUR) + batch.alert_max_n_days_ago * (DAY // HOUR),
    )


def _with_preceding_steps(steps: DataFrame, batch: BatchSettings) -> DataFrame:
    """Treating each step as the latest, attach the steps a run would retain and those it would evaluate (``head``)."""
    by_rank = Window.partitionBy(NAME).orderBy(RANK)
    history_window = by_rank.rangeBetween(0, max(batch.alert_max_n - 1, 0))
    evaluation_window = by_rank.rangeBetween(
        0, max(_alert_window_size(batch) - 1, 0) + batch.alert_smooth_n
    )
    return (
        steps.withColumn(
            "through",
            F.sum("n_points").over(Window.partitionBy(NAME).orderBy(F.desc(TIMESTAMP))),
        )
        .withColumn(RANK, F.expr("through - n_points + 1"))
        .withColumns(
            {
                "superseded": F.lag("due").over(by_rank),
                "kept_expires": F.collect_list("expires").over(history_window),
                "kept_through": F.collect_list("through").over(history_window),
                "head": F.collect_list(
                    F.struct(RANK, "expires", "n_points", "prob_anomaly")
                ).over(evaluation_window),
            }
        )
    )


def _alert_window_size(batch: BatchSettings) -> int:
    return min(batch.alert_window_last_n, batch.alert_max_n)


def _smoothed_score_at_rank(rank: Column, smooth_n: int) -> Column:
    """Compute the smoothed score at a rank from the steps collected in ``head``."""
    window_steps = F.filter(
        "head", lambda step: step[RANK].between(rank, rank + smooth_n)
    )
    weighted_sum = F.aggregate(
        window_steps,
        F.lit(0.0),
        lambda acc, step: acc + step["n_points"] * step["prob_anomaly"],
    )
    return weighted_sum / F.aggregate(
        window_steps, F.lit(0.0), lambda acc, step: acc + step["n_points"]
    )


def _explode_by_training_time(
    df: DataFrame, conditions: dict[datetime, Column]
) -> DataFrame:
    """Replicate each row for every training time whose condition it meets, storing that time in ``trained_at``."""
    cutoffs = F.array(
        *(
            F.when(condition, timestamp_literal(cutoff))
            for cutoff, condition in conditions.items()
        )
    )
    return df.withColumn("trained_at", F.explode(cutoffs)).filter(
        "trained_at IS NOT NULL"
    )
