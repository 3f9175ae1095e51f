"""End-to-end streaming anomaly detection, from raw events to alert messages, with scheduled retraining."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spikewatch.functions.times import (
    EARLIEST,
    EPOCH,
    MICROSECOND,
    as_utc,
    timestamp_literal,
)
from spikewatch.jobs.alert import alert, fail_on_alerts, notify
from spikewatch.jobs.train import train
from spikewatch.operators.batches import lookback_start
from spikewatch.operators.points import POINT_KEY
from spikewatch.schemas import BATCH, NAME, POINTS_SCHEMA, TIMESTAMP
from spikewatch.settings import BatchSettings, Stage
from spikewatch.sources.tables import BatchPartitionedTable, MetricPartitionedTable
from spikewatch.sources.warehouse import Warehouse
from spikewatch.streaming.alerts import announce, refresh_alerts
from spikewatch.streaming.ingest import EventMetrics, compute_point_updates
from spikewatch.streaming.runner import StreamOptions, start
from spikewatch.streaming.scores import LiveScorer

_PENDING_POINTS_SCHEMA = {NAME: "string", TIMESTAMP: "timestamp", "due": "timestamp"}


def stream_detection(
    events: DataFrame,
    metrics: EventMetrics,
    warehouse: Warehouse,
    batch: BatchSettings,
    retrain_interval: timedelta,
    options: StreamOptions,
    seed: int = 0,
) -> StreamingQuery:
    """In each micro-batch, upsert metrics, retrain if due, score changed points, evaluate alerts and notify.

    Every point with all its lags is scored, then rescored if late events change its features; see ``LiveScorer``.
    Scoring is deferred until the point's period has ended according to ``options.clock``, or until the next
    training run if it has no model. New models apply only to points scored after they are trained.

    The alert rule is evaluated as of every timestamp affected by a new or changed score. Each timestamp at which
    a metric alerts adds one message to ``notifications``, even if the alert resolves within the same micro-batch.
    ``alerts`` and ``messages`` reflect the alerts still active at the current run time. With ``fail_on_alert``,
    either kind of alert stops the stream after the micro-batch's messages are written.
    """
    metrics_table = warehouse.at(batch.destination).metrics
    batch_names = [batch.metric_batch_name]
    # Persist the keys awaiting alert evaluation: a micro-batch replayed after a crash would see no score changes.
    score_changes_table = BatchPartitionedTable(
        warehouse.spark,
        f"{options.checkpoint}/unjudged",
        {key: POINTS_SCHEMA[key] for key in POINT_KEY},
    )
    scorer = LiveScorer(
        warehouse,
        batch,
        metrics_table,
        options.checkpoint,
        hide_future=True,
        changes=score_changes_table,
    )
    pending_points_table = MetricPartitionedTable(
        warehouse.spark, f"{options.checkpoint}/waiting", _PENDING_POINTS_SCHEMA
    )

    def process_micro_batch(updates_df: DataFrame, micro_batch_id: int) -> None:
        now = as_utc(options.clock())
        metrics_table.merge(updates_df, POINT_KEY)
        next_training_time = (
            _get_last_training_time(warehouse, batch) + retrain_interval
        )
        if next_training_time <= now:
            train(
                metrics_table.read(
                    lookback_start([batch], Stage.TRAIN, now), now, batch_names
                ),
                warehouse,
                [batch],
                now,
                seed,
            )
            next_training_time = now + retrain_interval

        is_due = F.col("due") <= timestamp_literal(now)
        # The first micro-batch also backfills scores for points written before the stream started.
        new_points_df = (
            updates_df
            if micro_batch_id
            else metrics_table.read(EARLIEST, batch_names=batch_names)
        )
        new_points_df = new_points_df.select(
            NAME, TIMESTAMP, F.col(TIMESTAMP).alias("due")
        )
        due_pending_df = (
            pending_points_table.read_all()
            .select(*_PENDING_POINTS_SCHEMA)
            .filter(is_due)
        )
        ready_df = new_points_df.filter(is_due).union(due_pending_df)
        skipped_df = scorer.update(ready_df, warehouse.models.read(), now).withColumn(
            "due", timestamp_literal(next_training_time)
        )

        if batch.alert_query or batch.feature_query:
            # A user query can introduce dependencies between any series, so re-evaluate all of them.
            since = lookback_start([batch], Stage.ALERT, now)
            alert(
                metrics_table.read(since, now),
                warehouse.live_scores.read(since),
                warehouse,
                [batch],
                now,
            )
        else:
            refresh_alerts(
                warehouse.live_scores,
                ready_df.withColumn(BATCH, F.lit(*batch_names)),
                warehouse,
                [batch],
                now,
            )
        deferred_df = new_points_df.filter(~is_due).union(skipped_df).distinct()
        pending_points_table.replace_rows(
            deferred_df, due_pending_df.union(deferred_df)
        )

        rescored_df = score_changes_table.read_all()
        notifications_df = None
        if not rescored_df.isEmpty():
            notifications_df = announce(
                warehouse.live_scores, rescored_df, warehouse, [batch], now
            )
            score_changes_table.replace_partitions(
                rescored_df.limit(0), score_changes_table.partitions()
            )
        notify(warehouse, [batch], now, warehouse.history_in(warehouse.live_scores))
        if notifications_df is not None:
            fail_on_alerts(notifications_df, [batch])

    return start(
        compute_point_updates(events, metrics, batch.metric_batch_name, options),
        process_micro_batch,
        options,
    )


def _get_last_training_time(warehouse: Warehouse, batch: BatchSettings) -> datetime:
    batch_models_df = warehouse.models.read().filter(
        F.col(BATCH) == batch.metric_batch_name
    )
    (latest_micros,) = batch_models_df.agg(F.unix_micros(F.max("trained_at"))).first()
    return EARLIEST if latest_micros is None else EPOCH + latest_micros * MICROSECOND
