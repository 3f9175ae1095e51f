"""Streaming ingestion of raw events and landed query results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spikewatch.jobs.ingest import ingest_feed
from spikewatch.operators.points import POINT_KEY, union_into_batch
from spikewatch.sources.warehouse import Warehouse
from spikewatch.streaming.runner import StreamOptions, start

EventMetrics = Callable[[DataFrame], DataFrame]


def compute_point_updates(
    events: DataFrame, metrics: EventMetrics, batch_name: str, options: StreamOptions
) -> DataFrame:
    """Return a stream of points with their latest values. The state store tracks seen events and running totals."""
    return union_into_batch(
        batch_name, metrics(options.watermarked(events, "event_ts"))
    )


def stream_event_metrics(
    events: DataFrame,
    metrics: EventMetrics,
    warehouse: Warehouse,
    batch_name: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Upsert a metric batch's points as events arrive. ``metrics`` is a batch operator, such as ``hourly_metrics``."""
    points_df = compute_point_updates(events, metrics, batch_name, options)
    return start(
        points_df,
        lambda updates_df, _: warehouse.metrics.merge(updates_df, POINT_KEY),
        options,
    )


def stream_feed(
    feed_df: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Write each feed row exactly once to either the metrics table or the quarantine table."""
    return start(
        feed_df,
        lambda micro_batch_df, _: ingest_feed(micro_batch_df, warehouse),
        options,
    )
