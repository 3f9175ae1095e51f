"""Plans that build alert notifications, charts and drilldowns."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spikewatch.jobs.alert import alert, evaluate_alerts, notify
from spikewatch.jobs.cycle import Cycle
from spikewatch.jobs.ingest import import_history
from spikewatch.jobs.summary import get_message_sources
from spikewatch.operators.drilldown import drilldown
from spikewatch.operators.reports import (
    build_alert_messages,
    build_chart_series,
    build_report_lines,
)
from spikewatch.plans.scenario import OPS_HOURLY, RUN_TIME
from spikewatch.schemas import BATCH, MESSAGES_SCHEMA, NAME, TIMESTAMP, HistoryTables
from spikewatch.sources import files
from spikewatch.sources.batch_configs import batches_from_table
from spikewatch.sources.inputs import read_table, read_tables, table_path
from spikewatch.sources.scratch import create_persistent_folder, materialize
from spikewatch.sources.warehouse import Warehouse

DESTINATION_OVERRIDES = {
    "growth_daily": {"dataset": "finance"},
    "billing_daily": {"dataset": "finance"},
    "payments_strict": {"metrics_table": "payments", "scores_table": "payments_scored"},
}


def notify_alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Run the alert and notify jobs, storing one message per alerting metric."""
    warehouse = Warehouse.temporary(spark)
    alert(
        *read_tables(spark, folder, "metric_points", "metric_scores"),
        warehouse,
        [OPS_HOURLY],
        RUN_TIME,
    )
    return notify(
        warehouse, [OPS_HOURLY], RUN_TIME, _get_history_tables(spark, folder)
    ).select(*MESSAGES_SCHEMA)


def route_batch_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Load each batch's history into its destination tables, run alerting, and return each message's sources.

    The warehouse persists after the process exits so that a message's query can be run later from any session.
    """
    configured_batches = batches_from_table(read_table(spark, folder, "batch_configs"))
    batches = [
        replace(batch, **DESTINATION_OVERRIDES.get(batch.metric_batch_name, {}))
        for batch in configured_batches
    ]
    warehouse = Warehouse(spark, create_persistent_folder(spark, "warehouse"))
    import_history(
        *read_tables(spark, folder, "metric_points", "metric_scores"),
        warehouse,
        batches,
    )
    Cycle(
        warehouse, [replace(batch, fail_on_alert=False) for batch in batches], RUN_TIME
    ).run(["alert", "notify"])
    return get_message_sources(warehouse, batches, RUN_TIME)


def alert_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's text chart, one row per line."""
    lines = build_report_lines(_evaluate_hourly_alerts(spark, folder), [OPS_HOURLY])
    return lines.select(
        NAME, "t", TIMESTAMP, "value_text", "bar_length", "label", "line"
    )


def alert_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data series plotted in each message's chart."""
    return build_chart_series(
        _evaluate_hourly_alerts(spark, folder), [OPS_HOURLY]
    ).drop(BATCH)


def alert_chart_images(spark: SparkSession, folder: str) -> DataFrame:
    """Render each message's chart as SVG."""
    messages = build_alert_messages(
        _evaluate_hourly_alerts(spark, folder),
        [OPS_HOURLY],
        RUN_TIME,
        lambda _: _get_history_tables(spark, folder),
    )
    return messages.select(NAME, "title", "chart_svg")


def metric_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gateway's latest request counts with their scores."""
    return drilldown(
        *read_tables(spark, folder, "metric_points", "metric_scores"),
        "gateway.requests_1h",
        RUN_TIME,
    )


def drilldown_alerting_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest values and scores for each alerting metric."""
    metric_names = materialize(
        _evaluate_hourly_alerts(spark, folder).select(NAME).distinct()
    )
    return drilldown(
        *read_tables(spark, folder, "metric_points", "metric_scores"),
        metric_names,
        RUN_TIME,
    )


def _evaluate_hourly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate_alerts(
        *read_tables(spark, folder, "metric_points", "metric_scores"),
        [OPS_HOURLY],
        RUN_TIME,
    )


def _get_history_tables(spark: SparkSession, folder: str) -> HistoryTables:
    return HistoryTables(
        *(
            files.qualify_path(spark, table_path(folder, name))
            for name in ("metric_points", "metric_scores")
        )
    )
