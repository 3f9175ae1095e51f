"""Helpers for building a Spark session and for using an existing one without modifying it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Points compress to a few bytes each, so Spark's default 1 MB minimum leaves cores idle on mid-sized jobs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    # Whole-stage codegen can fuse dozens of features into a method above this size, which the JVM won't JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Spark's default timestamp encoding has no statistics, which prevents row group pruning on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # By default Spark starts one listing task for each folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across pipeline stages and streaming micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on any of these settings."""
    builder = SparkSession.builder.appName("spikewatch")
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session, including views and functions, with settings isolated from other jobs and streams."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind a DataFrame's logical plan to another session so that it runs with that session's settings."""
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )


def task_count(spark: SparkSession) -> int:
    """Return the minimum task count for work whose cost Spark cannot infer from its size. Large inputs need more."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 1))
