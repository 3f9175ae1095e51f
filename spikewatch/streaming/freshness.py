"""Freshness monitoring: track each metric's latest point to detect stale metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spikewatch.functions.times import HOUR, timestamp_literal, periods_between
from spikewatch.operators.points import clean_points
from spikewatch.schemas import SERIES_KEY, TIMESTAMP, VALUE
from spikewatch.sources.warehouse import Warehouse
from spikewatch.streaming.runner import StreamOptions, start


def stream_latest_points(
    points_df: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Maintain one row per series with its row count, latest timestamp and maximum value at that timestamp."""
    latest_df = (
        clean_points(points_df)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.max(F.struct(TIMESTAMP, VALUE)).alias("newest"),
        )
        .selectExpr(
            *SERIES_KEY,
            "n_rows",
            f"newest.{TIMESTAMP} AS last_timestamp",
            f"newest.{VALUE} AS newest_value",
        )
    )
    return start(
        latest_df,
        lambda updates_df, _: warehouse.newest_points.merge(updates_df, SERIES_KEY),
        options,
    )


def compute_staleness(
    warehouse: Warehouse, now: datetime, max_idle_hours: int
) -> DataFrame:
    """Return the tracked series with ``is_stale``, computed at read time because idle metrics emit no updates."""
    table = warehouse.newest_points
    is_stale = (
        periods_between("last_timestamp", timestamp_literal(now), HOUR) > max_idle_hours
    )
    return table.read_all().select(*table.schema, is_stale.alias("is_stale"))
