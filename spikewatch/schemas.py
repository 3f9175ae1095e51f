"""Column names and table schemas, defined as mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from spikewatch.errors import SchemaError

Schema = Mapping[str, str]

TIMESTAMP = "metric_timestamp"
BATCH = "metric_batch_name"
NAME = "metric_name"
VALUE = "metric_value"
DATE = "metric_date"
# A series is keyed by metric name and batch. The name comes first because it resolves most sort comparisons.
SERIES_KEY = (NAME, BATCH)
FEATURE_PREFIX = "x_"

POINTS_SCHEMA = {
    TIMESTAMP: "timestamp",
    BATCH: "string",
    NAME: "string",
    VALUE: "double",
}
SCORES_SCHEMA = {
    TIMESTAMP: "timestamp",
    NAME: "string",
    "prob_normal": "double",
    "prob_anomaly": "double",
}
SCORED_POINTS_SCHEMA = {**POINTS_SCHEMA, "n_scores": "bigint", "prob_anomaly": "double"}
ALERT_ROWS_SCHEMA = {
    **POINTS_SCHEMA,
    "prob_anomaly_smooth": "double",
    "alert_status": "int",
}
FEED_SCHEMA = {
    "feed_id": "bigint",
    "loaded_at": "timestamp",
    **dict.fromkeys(POINTS_SCHEMA, "string"),
}
MESSAGES_SCHEMA = {
    BATCH: "string",
    NAME: "string",
    "metric_timestamp_max": "timestamp",
    "subject": "string",
    "title": "string",
    "chart_text": "string",
    "body": "string",
}

# A model stores its trees in ``nodes`` (portable) or in ``packed_nodes`` (much faster).
PORTABLE_MODELS_SCHEMA = {
    "model_id": "bigint",
    NAME: "string",
    "trained_at": "timestamp",
    "feature_names": "array<string>",
    "sample_size": "int",
    "score_min": "double",
    "score_max": "double",
    "nodes": "array<struct<tree:int,node:int,feature:string,cut:double,leaf_rows:int>>",
}
MODELS_SCHEMA = {
    **PORTABLE_MODELS_SCHEMA,
    "packed_nodes": "binary",
    BATCH: "string",
    "n_train": "bigint",
    "n_trees": "int",
    "threshold": "double",
    "fit_seconds": "double",
    "version": "bigint",
}


class HistoryTables(NamedTuple):
    """Paths to the points and scores Parquet tables, and whether both are partitioned by DATE.

    If ``scores`` is None, the points table includes its own ``prob_anomaly`` column.
    """

    points: str
    scores: str | None = None
    by_day: bool = False


def to_ddl(schema: Schema) -> str:
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in schema.items()
    )


def quote_identifier(name: str) -> str:
    """Quote a column or table name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(
            f"{description} lacks the columns {missing}; it has {df.columns}"
        )


def require_types(df: DataFrame, schema: Schema, description: str) -> None:
    require_columns(df, schema, description)
    mismatches = [
        f"{name} is {dtype}, not {schema[name]}"
        for name, dtype in df.dtypes
        if schema.get(name, dtype) != dtype
    ]
    if mismatches:
        raise SchemaError(f"in {description}, " + "; ".join(mismatches))
