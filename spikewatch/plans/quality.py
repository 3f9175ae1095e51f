"""Data quality checks on stored history and run volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spikewatch.jobs.summary import summarize_run
from spikewatch.operators import quality
from spikewatch.plans.scenario import DEFAULTS, RUN_TIME
from spikewatch.sources.batch_configs import batches_from_table, resolve_settings
from spikewatch.sources.inputs import read_table, read_tables
from spikewatch.sources.warehouse import Warehouse


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return training, scoring and alert counts for each configured batch in one cycle."""
    points, models, scores = read_tables(
        spark, folder, "metric_points", "metric_models", "metric_scores"
    )
    batches = batches_from_table(read_table(spark, folder, "batch_configs"))
    return summarize_run(
        points, models, scores, Warehouse.temporary(spark), batches, RUN_TIME
    )


def metric_freshness_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List each metric's time range and which jobs would drop it as stale."""
    return quality.build_freshness_catalog(
        read_table(spark, folder, "metric_points"), DEFAULTS, RUN_TIME
    )


def metric_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find metric names used by more than one batch."""
    return quality.find_name_collisions(read_table(spark, folder, "metric_points"))


def duplicate_ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find points that were stored more than once."""
    return quality.find_duplicate_points(read_table(spark, folder, "metric_points"))


def ingest_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps left by missed ingest runs, which lag features silently skip."""
    points, configs = read_tables(spark, folder, "metric_points", "batch_configs")
    return quality.find_schedule_gaps(points, resolve_settings(configs))


def score_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count each metric's unscored points, which alerting ignores, and orphaned scores."""
    return quality.compute_score_coverage(
        *read_tables(spark, folder, "metric_points", "metric_scores")
    )
