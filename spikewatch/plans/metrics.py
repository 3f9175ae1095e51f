"""Metric batches computed from events, load logs and other metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spikewatch.operators import event_metrics
from spikewatch.operators.points import union_into_batch
from spikewatch.operators.ratios import compute_chained_ratios, compute_ratios
from spikewatch.operators.table_health import table_health
from spikewatch.plans.scenario import RUN_TIME
from spikewatch.sources.inputs import read_table
from spikewatch.sources.warehouse import Warehouse


def trailing_hour_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count page views and API calls per app over a one-hour window that slides every 15 minutes."""
    return union_into_batch(
        "metrics_trailing",
        event_metrics.trailing_metrics(read_table(spark, folder, "app_events")),
    )


def table_health_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly snapshots of each table's row count and minutes since its last load."""
    return union_into_batch(
        "table_health", table_health(read_table(spark, folder, "table_loads"), RUN_TIME)
    )


def ratio_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the defined ratios whose numerator and denominator are both stored series."""
    return compute_ratios(
        read_table(spark, folder, "ratio_definitions"),
        read_table(spark, folder, "metric_points"),
    )


def chained_ratio_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all defined ratios, including those that depend on other ratios, and report unresolved ones."""
    chained_ratios = compute_chained_ratios(
        read_table(spark, folder, "ratio_definitions"),
        read_table(spark, folder, "metric_points"),
    )
    Warehouse.temporary(spark).report("ratios", RUN_TIME, chained_ratios.unresolved)
    return chained_ratios.points


def per_user_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily event count and total event value per user."""
    return union_into_batch(
        "users_daily",
        event_metrics.per_user_metrics(read_table(spark, folder, "events")),
    )


def union_metric_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Union hourly counts of app errors, failed table loads and site events into one batch."""
    errors = read_table(spark, folder, "app_events").filter("event_type = 'error'")
    errors = errors.select("event_id", "event_ts", "app_name").distinct()
    failed_loads = read_table(spark, folder, "table_loads").filter(
        "load_status = 'failed'"
    )
    return union_into_batch(
        "mixed_hourly",
        event_metrics.hourly_counts(
            errors, "event_ts", "app_name", "app.", ".errors_last1h"
        ),
        event_metrics.hourly_counts(
            failed_loads, "finished_at", "table_name", "table.", ".failed_loads_last1h"
        ),
        event_metrics.hourly_counts(
            read_table(spark, folder, "events"),
            "ts",
            "event_type",
            "site.",
            ".events_last1h",
        ),
    )


def late_event_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Find hourly points that were undercounted because events arrived after the ingest run."""
    return event_metrics.find_late_restatements(read_table(spark, folder, "app_events"))


def approx_active_user_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct users per app over a 24-hour window that slides hourly."""
    return union_into_batch(
        "audience_hourly",
        event_metrics.active_user_metrics(read_table(spark, folder, "app_events")),
    )


def approx_latency_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily p50, p95 and p99 latency per app."""
    return union_into_batch(
        "latency_daily",
        event_metrics.latency_metrics(read_table(spark, folder, "app_events")),
    )
