"""Output tables shared between jobs."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.times import timestamp_literal
from spikewatch.schemas import (
    ALERT_ROWS_SCHEMA,
    BATCH,
    FEED_SCHEMA,
    MESSAGES_SCHEMA,
    NAME,
    POINTS_SCHEMA,
    SCORED_POINTS_SCHEMA,
    SCORES_SCHEMA,
    HistoryTables,
    Schema,
)
from spikewatch.settings import BatchSettings, Destination
from spikewatch.sources import files, scratch
from spikewatch.sources.model_store import ModelStore
from spikewatch.sources.tables import (
    BatchPartitionedTable,
    DatePartitionedTable,
    MetricPartitionedTable,
)

log = logging.getLogger(__name__)

_LINEAGE_SCHEMA = {"feed_id": "bigint", "run_id": "bigint"}
_SCORED_SCHEMA = {
    **POINTS_SCHEMA,
    "model_id": "bigint",
    "raw_score": "double",
    **SCORES_SCHEMA,
}
_AUDIT_SCHEMA = {
    **_SCORED_SCHEMA,
    "mean_path_length": "double",
    "features": "map<string,double>",
    "run_id": "bigint",
}
_LATEST_POINTS_SCHEMA = {
    BATCH: "string",
    NAME: "string",
    "n_rows": "bigint",
    "last_timestamp": "timestamp",
    "newest_value": "double",
}
_STORED_MESSAGES_SCHEMA = {
    "run_time": "timestamp",
    **MESSAGES_SCHEMA,
    "query_text": "string",
    "chart_svg": "string",
}
_RUN_COUNT_COLUMNS = (
    "n_train_metrics",
    "n_train_rows",
    "n_scored_metrics",
    "n_scores",
    "n_alerting_metrics",
    "n_alert_rows",
)


def run_id(run_time: datetime) -> Column:
    """Return a deterministic run ID, hashed from each row's batch name and ``run_time``."""
    return F.xxhash64(BATCH, timestamp_literal(run_time)).alias("run_id")


class Warehouse:
    """All output tables under one root folder. Each table is created on first write.

    ``metrics`` and ``scores`` are specific to one destination; all batches share the other tables.
    """

    def __init__(
        self, spark: SparkSession, root: str, destination: Destination = Destination()
    ):
        def make_date_table(
            name: str, schema: Schema, **options: Any
        ) -> DatePartitionedTable:
            return DatePartitionedTable(spark, f"{root}/{name}", schema, **options)

        def make_run_time_table(
            name: str, schema: Schema, **options: Any
        ) -> DatePartitionedTable:
            return make_date_table(
                name,
                {"run_time": "timestamp", **schema},
                time_column="run_time",
                **options,
            )

        self.spark, self.root = spark, root
        metrics_path, scores_path = (
            f"datasets/{destination.dataset}/{table}" for table in destination[1:]
        )

        # ``feed_id`` and ``run_id`` track lineage, so a restarted job can skip rows it has already written.
        self.metrics = make_date_table(
            metrics_path,
            {**POINTS_SCHEMA, **_LINEAGE_SCHEMA},
            optional=list(_LINEAGE_SCHEMA),
            by_batch=True,
        )
        self.quarantine = make_date_table(
            "quarantine", {**FEED_SCHEMA, "reason": "string"}, time_column="loaded_at"
        )
        self.models = ModelStore(spark, f"{root}/models")
        self.scores = make_date_table(
            scores_path,
            {**SCORES_SCHEMA, "run_id": "bigint"},
            required=list(SCORES_SCHEMA),
            optional=["run_id"],
        )
        self.score_audit = make_date_table("score_audit", _AUDIT_SCHEMA)
        self.alerts = BatchPartitionedTable(spark, f"{root}/alerts", ALERT_ROWS_SCHEMA)
        self.messages = make_run_time_table(
            "messages", _STORED_MESSAGES_SCHEMA, by_batch=True
        )

        self.ingest_runs = make_run_time_table("ingest_runs", {BATCH: "string"})
        self.run_log = make_run_time_table(
            "run_log", {BATCH: "string", **dict.fromkeys(_RUN_COUNT_COLUMNS, "bigint")}
        )
        self.notices = make_run_time_table(
            "notices", {"job": "string", "subject": "string", "reason": "string"}
        )
        self.failures = make_run_time_table(
            "failures", {BATCH: "string", "stage": "string", "cause": "string"}
        )

        # Maintained by streaming jobs. Unlike the append-only ``scores``, ``live_scores`` is updated in place.
        live_scores_schema = {**_SCORED_SCHEMA, "feature_hash": "bigint"}
        notifications_schema = {**_STORED_MESSAGES_SCHEMA, "is_new": "boolean"}
        self.live_scores = make_date_table(
            "live_scores",
            live_scores_schema,
            required=list(SCORES_SCHEMA),
            by_batch=True,
        )
        self.scored_points = make_date_table(
            "scored_points", SCORED_POINTS_SCHEMA, by_batch=True
        )
        self.notifications = make_date_table(
            "notifications", notifications_schema, time_column="metric_timestamp_max"
        )
        self.newest_points = MetricPartitionedTable(
            spark, f"{root}/newest_points", _LATEST_POINTS_SCHEMA
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, scratch.create_temp_folder(spark, "warehouse"))

    def at(self, destination: Destination) -> Warehouse:
        """Return a warehouse with the same root that uses the metrics and scores tables of ``destination``."""
        return Warehouse(self.spark, self.root, destination)

    def history_of(self, batch: BatchSettings) -> HistoryTables:
        """Return the fully qualified paths of a batch's metrics and scores tables, usable from any session."""
        batch_warehouse = self.at(batch.destination)
        return self.history_in(batch_warehouse.metrics, batch_warehouse.scores)

    def history_in(self, *tables: DatePartitionedTable) -> HistoryTables:
        return HistoryTables(
            *(files.qualify_path(self.spark, table.path) for table in tables),
            by_day=True,
        )

    def report(self, job: str, run_time: datetime, findings_df: DataFrame) -> int:
        """Write (subject, reason) rows to ``notices`` for anything a job rejected, skipped or flagged."""
        notices_df = findings_df.toDF("subject", "reason").withColumns(
            {"run_time": timestamp_literal(run_time), "job": F.lit(job)}
        )
        count = self.notices.write(notices_df)
        if count:
            log.warning("%s left %d notices in %s", job, count, self.notices.path)
        return count
