"""Alerting and notification jobs."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.errors import AlertsFoundError
from spikewatch.functions.times import timestamp_literal
from spikewatch.operators.alerting import (
    build_alert_rows,
    validate_alert_rows,
    recent_scored_points,
)
from spikewatch.operators.batches import (
    Batches,
    batch_names,
    batch_rows,
    count_by_batch,
    filter_to_lookback,
    count_rows_by_series,
    batch_setting_column,
)
from spikewatch.operators.reports import build_alert_messages
from spikewatch.schemas import (
    ALERT_ROWS_SCHEMA,
    BATCH,
    NAME,
    TIMESTAMP,
    VALUE,
    HistoryTables,
)
from spikewatch.settings import BatchSettings, Stage
from spikewatch.sources.user_query import build_query_parameters, run_user_query
from spikewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def alert(
    points: DataFrame,
    scores: DataFrame,
    warehouse: Warehouse,
    batches: Batches,
    run_time: datetime,
) -> DataFrame:
    """Overwrite the batches' alert partitions and return the new rows, ordered by metric name and timestamp."""
    alert_rows = evaluate_alerts(points, scores, batches, run_time)
    n_written = warehouse.alerts.replace_partitions(alert_rows, batch_names(batches))
    log.info("stored %d alert rows", n_written)
    return read_alerts(warehouse, batches).orderBy(NAME, TIMESTAMP, BATCH, VALUE)


def evaluate_alerts(
    points: DataFrame, scores: DataFrame, batches: Batches, run_time: datetime
) -> DataFrame:
    """Compute alert rows with the built-in rule, or a batch's ``alert_query`` over ``metric_points`` and ``metric_scores``."""

    def run_alert_query(batch: BatchSettings) -> DataFrame:
        tables = {"metric_points": points, "metric_scores": scores}
        parameters = build_query_parameters(batch, Stage.ALERT, run_time)
        query_result = run_user_query(
            points.sparkSession, batch.alert_query, tables, run_time, parameters
        )
        return validate_alert_rows(query_result, batch.metric_batch_name)

    alert_dfs = [run_alert_query(batch) for batch in batches if batch.alert_query]
    builtin_batches = [batch for batch in batches if not batch.alert_query]
    if builtin_batches or not alert_dfs:
        scored_points = recent_scored_points(points, scores, builtin_batches, run_time)
        recent_points = filter_to_lookback(
            points, builtin_batches, Stage.ALERT, run_time
        )
        alert_dfs.append(
            build_alert_rows(
                scored_points,
                builtin_batches,
                timestamp_literal(run_time),
                sized_like=recent_points,
            )
        )
    return reduce(DataFrame.unionByName, alert_dfs)


def read_alerts(warehouse: Warehouse, batches: Batches) -> DataFrame:
    return warehouse.alerts.read_partitions(batch_names(batches)).select(
        *ALERT_ROWS_SCHEMA
    )


def notify(
    warehouse: Warehouse,
    batches: Batches,
    run_time: datetime,
    history: HistoryTables | None = None,
) -> DataFrame:
    """Write and return one message per metric in the stored alert rows. Messages are not sent.

    Each message's query reads ``history`` if given, otherwise the batch's own tables. A rerun replaces that run's
    messages. After all are written, ``AlertsFoundError`` is raised if a batch with ``fail_on_alert`` has any.
    """
    run_keys = batch_rows(warehouse.spark, batches).withColumn(
        "run_time", timestamp_literal(run_time)
    )
    get_history = warehouse.history_of if history is None else lambda _: history
    messages = build_alert_messages(
        read_alerts(warehouse, batches), batches, run_time, get_history
    )
    n_written = warehouse.messages.replace_rows(
        messages.withColumn("run_time", timestamp_literal(run_time)), run_keys
    )
    log.info("stored %d messages", n_written)
    stored_messages = warehouse.messages.read(run_time, run_time, batch_names(batches))
    fail_on_alerts(stored_messages, batches)
    return stored_messages


def fail_on_alerts(messages: DataFrame, batches: Batches) -> None:
    """Raise ``AlertsFoundError`` if there is a message for a batch with ``fail_on_alert``."""
    if fail_on_alert_names := batch_names(
        [batch for batch in batches if batch.fail_on_alert]
    ):
        if (
            alerting_batches := messages.filter(F.col(BATCH).isin(fail_on_alert_names))
            .select(BATCH)
            .distinct()
            .collect()
        ):
            raise AlertsFoundError(name for (name,) in alerting_batches)


def summarize_alert_outcomes(warehouse: Warehouse, batches: Batches) -> DataFrame:
    """Return each batch's alert counts and run outcome: ``quiet``, ``alerted`` or ``failed``."""
    series_counts = count_rows_by_series(read_alerts(warehouse, batches))
    batch_counts = count_by_batch(
        warehouse.spark,
        batches,
        {("n_alerting_metrics", "n_alert_rows"): series_counts},
    )
    fails_on_alert = batch_setting_column(batches, lambda batch: batch.fail_on_alert)
    outcome = F.when(F.col("n_alert_rows") == 0, "quiet").when(fails_on_alert, "failed")
    return batch_counts.withColumn("outcome", outcome.otherwise("alerted"))
