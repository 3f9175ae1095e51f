"""Render alert rows as text charts, SVG charts and notification messages.

Each metric's rows are collected into a single array. It holds only the rows shown in one message: the
metric's latest ``alert_max_n`` ranks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.charts import render_svg_chart
from spikewatch.functions.text import (
    BAR_WIDTH,
    bar_length,
    escape_html,
    to_percent,
    spaces,
    format_value,
)
from spikewatch.functions.times import format_utc
from spikewatch.operators.batches import Batches, batch_setting_column
from spikewatch.operators.drilldown import build_drilldown_sql
from spikewatch.schemas import (
    MESSAGES_SCHEMA,
    NAME,
    SERIES_KEY,
    TIMESTAMP,
    VALUE,
    HistoryTables,
)
from spikewatch.settings import BatchSettings


def build_report_lines(
    alerts: DataFrame, batches: Batches, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add each alert row's ``line`` of its metric's text bar chart. ``t`` counts down from 0 at the latest row."""
    metric_window = Window.partitionBy(*keys)
    value = F.col(VALUE)
    marker = F.when(
        F.col("alert_status") == 1,
        batch_setting_column(batches, lambda batch: batch.anomaly_symbol),
    ).otherwise(batch_setting_column(batches, lambda batch: batch.normal_symbol))
    line_columns = {
        "t": 1
        - F.row_number().over(metric_window.orderBy(F.desc(TIMESTAMP), F.desc(VALUE))),
        "value_text": batch_setting_column(
            batches,
            lambda batch: batch.alert_float_format,
            lambda fmt: format_value(value, fmt),
        ),
        "bar_length": bar_length(value, F.col("largest")),
        "label": F.format_string(
            "%s%d%% %s",
            marker,
            to_percent(F.col("prob_anomaly_smooth")),
            format_utc(TIMESTAMP),
        ),
    }
    bar_len = F.col("bar_length")
    text_len = F.length("value_text")
    line = F.format_string(
        "t=%-4d%s%s  %s%s  %s",
        "t",
        F.repeat(
            batch_setting_column(batches, lambda batch: batch.graph_symbol), bar_len
        ),
        spaces(BAR_WIDTH - bar_len),
        spaces(F.max(text_len).over(metric_window) - text_len),
        "value_text",
        "label",
    )
    return (
        alerts.withColumn("largest", F.max(VALUE).over(metric_window))
        .withColumns(line_columns)
        .withColumn("line", line)
    )


def build_chart_series(alerts: DataFrame, batches: Batches) -> DataFrame:
    """Return the chart data for each alerting metric: its rows in chronological order and the alert threshold."""
    return alerts.groupBy(*SERIES_KEY).agg(
        F.min(TIMESTAMP).alias("first_timestamp"),
        F.max(TIMESTAMP).alias("last_timestamp"),
        F.count("*").cast("int").alias("n_points"),
        F.count_if(F.col("alert_status") == 1).cast("int").alias("n_flagged"),
        _alert_threshold(batches).alias("threshold"),
        _collect_sorted_series().alias("series"),
    )


def build_alert_messages(
    alerts: DataFrame,
    batches: Batches,
    run_time: datetime,
    get_history_tables: Callable[[BatchSettings], HistoryTables],
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Build one message per alerting metric, with a subject, HTML body and chart attachment.

    The body ends with ``query_text``, a drill-down query for the metric against its batch's history tables.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("t", "line")), asc=False)
    metrics = (
        build_report_lines(alerts, batches, keys)
        .groupBy(*keys)
        .agg(
            F.min(TIMESTAMP).alias("first"),
            F.max(TIMESTAMP).alias("metric_timestamp_max"),
            F.min(VALUE).alias("lowest"),
            F.max(VALUE).alias("highest"),
            F.array_join(sorted_lines["line"], "\n").alias("chart_text"),
            _collect_sorted_series().alias("series"),
        )
    )
    emoji = batch_setting_column(batches, lambda batch: batch.alert_subject_emoji)
    end_time = format_utc("metric_timestamp_max")
    title = F.format_string("%s (%s to %s)", NAME, format_utc("first"), end_time)
    query = batch_setting_column(
        batches,
        get_history_tables,
        lambda tables: build_drilldown_sql(F.col(NAME), tables, run_time),
    )
    body_parts = (
        escape_html(title),
        spaces(F.length(title)),
        escape_html(F.col("chart_text")),
        escape_html(query),
    )
    return metrics.withColumns(
        {
            "subject": F.format_string(
                "%s [%s] looks anomalous (%s) %s", emoji, NAME, end_time, emoji
            ),
            "title": title,
            "body": F.format_string("<pre>\n%s\n%s\n%s\n\n%s</pre>", *body_parts),
            "query_text": query,
            "chart_svg": render_svg_chart(
                F.col("series"),
                F.col("lowest"),
                F.col("highest"),
                title,
                _alert_threshold(batches),
            ),
        }
    ).select(*MESSAGES_SCHEMA | dict.fromkeys(keys), "query_text", "chart_svg")


def _collect_sorted_series() -> Column:
    return F.sort_array(
        F.collect_list(
            F.struct(TIMESTAMP, VALUE, "prob_anomaly_smooth", "alert_status")
        )
    )


def _alert_threshold(batches: Batches) -> Column:
    return batch_setting_column(
        batches, lambda batch: float(batch.alert_status_threshold)
    )
