"""Readers for the input tables, each a Parquet file or folder named ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spikewatch.schemas import (
    BATCH,
    FEED_SCHEMA,
    MODELS_SCHEMA,
    NAME,
    POINTS_SCHEMA,
    SCORES_SCHEMA,
    Schema,
    to_ddl,
    require_columns,
)
from spikewatch.session import bind_to_session, clone_session
from spikewatch.sources import files

# The columns that jobs use. Declaring them skips schema inference and reads timezone-naive timestamps as UTC.
INPUT_SCHEMAS: dict[str, Schema] = {
    "metric_points": POINTS_SCHEMA,
    "metric_scores": SCORES_SCHEMA,
    "metric_models": MODELS_SCHEMA,
    "metric_feed": FEED_SCHEMA,
    "app_events": {
        "event_id": "bigint",
        "event_ts": "timestamp",
        "received_ts": "timestamp",
        "app_name": "string",
        "event_type": "string",
        "user_id": "bigint",
        "amount_cents": "bigint",
        "latency_ms": "int",
    },
    "table_loads": {
        "table_name": "string",
        "finished_at": "timestamp",
        "load_status": "string",
        "rows_added": "bigint",
        "rows_deleted": "bigint",
    },
    "metric_incidents": {
        "incident_id": "bigint",
        NAME: "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "kind": "string",
    },
    "ratio_definitions": dict.fromkeys(
        ("ratio_name", BATCH, "numerator_name", "denominator_name"), "string"
    ),
    "events": {
        "ts": "timestamp",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
    },
}
# Rows in these tables take 5 to 20 bytes on disk, but over 100 in memory during a sort or aggregation.
_DENSE_TABLES = ("metric_points", "metric_scores", "app_events")
_DENSE_BYTES_PER_TASK = 4 << 20
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema if it has one."""
    path = table_path(folder, name)
    if name in _DENSE_TABLES and files.exists(spark, path):
        n_tasks = files.get_size_bytes(spark, path) // _DENSE_BYTES_PER_TASK
        if n_tasks > int(
            spark.conf.get(_MIN_PARTITIONS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        ):
            # Input splits are determined by the settings of the session that opened the files.
            read_session = clone_session(spark, {_MIN_PARTITIONS_SETTING: str(n_tasks)})
            return bind_to_session(
                read_session.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(path),
                spark,
            )
    reader = (
        spark.read.schema(to_ddl(INPUT_SCHEMAS[name]))
        if name in INPUT_SCHEMAS
        else spark.read
    )
    return reader.parquet(path)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read landed query results. Missing columns raise an error instead of being read as nulls."""
    require_columns(spark.read.parquet(path), FEED_SCHEMA, f"the feed at {path}")
    return spark.read.schema(to_ddl(FEED_SCHEMA)).parquet(path)


def read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the files arriving in a folder, using the declared schema of the named input table."""
    return (
        spark.readStream.schema(to_ddl(INPUT_SCHEMAS[name]))
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )
