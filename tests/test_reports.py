"""Tests for alert message formatting and chart rendering."""

import html
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from spikewatch.functions.text import bar_length, to_percent, format_value
from spikewatch.operators.drilldown import drilldown
from spikewatch.operators.reports import build_alert_messages
from spikewatch.plans import reports, reports_sql
from spikewatch.schemas import ALERT_ROWS_SCHEMA, BATCH, NAME, HistoryTables
from spikewatch.settings import BatchSettings
from spikewatch.sources.inputs import read_tables
from tests.awkward_tables import SPECIAL_CHARS_NAME
from tests.helpers import (
    NOW,
    assert_same_rows,
    make_df,
    hours_ago,
    run_sql,
    collect_sorted_rows,
)

ALERTS = [
    (NOW, "b", "m", 2742.0, 0.72, 0),
    (hours_ago(0.5), "b", "m", 3448.0, 0.95, 1),
    (hours_ago(1), "b", "m", 0.5, 1.0, 1),
]


def apply_column_function(spark, function, values):
    return dict(
        collect_sorted_rows(
            make_df(spark, [(value,) for value in values], "x double").select(
                "x", function(F.col("x"))
            )
        )
    )


def get_alert_message(spark, alerts, batch):
    (message,) = build_alert_messages(
        make_df(spark, alerts, ALERT_ROWS_SCHEMA),
        [batch],
        NOW,
        lambda _: HistoryTables("/p", "/s"),
    ).collect()
    return message


def test_format_value(spark):
    expected = {
        0.5: "0.50",
        0.999: "1",
        2.5: "2",
        3.5: "4",
        2742.0: "2,742",
        -1234.567: "-1,234.57",
        -0.004: "0.00",
    }
    expected |= {0.125: "0.12", 1e20: "100,000,000,000,000,000,000"}
    assert apply_column_function(spark, format_value, expected) == expected


def test_to_percent(spark):
    expected = {0.29: 28, 0.57: 56, 0.58: 57, 0.81: 81, 1.0: 100}
    assert apply_column_function(spark, to_percent, expected) == expected


@pytest.mark.parametrize("largest", [0.58, 1e308])
def test_bar_length(spark, largest):
    expected = {largest: 50, largest / 2: 25, 0.004: 0, -largest: 0}
    assert (
        apply_column_function(
            spark, lambda value: bar_length(value, F.lit(largest)), expected
        )
        == expected
    )


def test_message_layout(spark):
    message = get_alert_message(spark, ALERTS, BatchSettings("b"))
    assert message.subject == "🔥 [m] looks anomalous (2024-01-31 00:00:00) 🔥"
    assert message.body.split("\n")[:7] == [
        "<pre>",
        "m (2024-01-30 23:00:00 to 2024-01-31 00:00:00)",
        " " * 46,
        "t=0   ~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~             2,742    72% 2024-01-31 00:00:00",
        "t=-1  ~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~  3,448  * 95% 2024-01-30 23:30:00",
        "t=-2                                                       0.50  * 100% 2024-01-30 23:00:00",
        "",
    ]
    assert message.body.endswith("</pre>")


def test_symbols_and_number_format_are_configurable(spark):
    style = {
        "alert_subject_emoji": "%s",
        "graph_symbol": "█",
        "anomaly_symbol": "!",
        "normal_symbol": ".",
    }
    batch = BatchSettings("b", alert_float_format="0.0", **style)
    message = get_alert_message(spark, ALERTS[:2], batch)
    assert message.subject.startswith("%s [m]")
    assert message.chart_text.split("\n") == [
        f"t=0   {'█' * 39:50}  2742.0  .72% 2024-01-31 00:00:00",
        f"t=-1  {'█' * 50}  3448.0  !95% 2024-01-30 23:30:00",
    ]


def test_stored_messages_escape_metric_name_and_include_runnable_query(
    spark, awkward_tables
):
    messages = reports.notify_alert_messages(spark, awkward_tables)
    assert_same_rows(
        messages.drop("body"),
        run_sql(awkward_tables, reports_sql.MESSAGES_WITHOUT_BODY),
    )
    body_text = (
        dict(collect_sorted_rows(messages, NAME, "body"))[SPECIAL_CHARS_NAME]
        .removeprefix("<pre>")
        .removesuffix("</pre>")
    )
    assert "<" not in body_text and html.escape(SPECIAL_CHARS_NAME) in body_text

    points, scores = read_tables(
        spark, awkward_tables, "metric_points", "metric_scores"
    )
    query_rows = collect_sorted_rows(
        spark.newSession().sql(html.unescape(body_text.rpartition("\n\n")[2]))
    )
    assert (
        query_rows
        == collect_sorted_rows(drilldown(points, scores, SPECIAL_CHARS_NAME, NOW))
        != []
    )


def test_alerts_read_and_reference_batch_destination_tables(spark, sample_tables):
    messages = reports.route_batch_destinations(spark, sample_tables).toArrow()
    assert_same_rows(
        messages.drop_columns("query_text"),
        run_sql(sample_tables, reports_sql.ROUTED_MESSAGES),
    )
    message_by_destination = {
        (row["dataset"], row["metrics_table"], row["scores_table"]): row
        for row in messages.to_pylist()
    }
    assert len(message_by_destination) == 3
    points, scores = read_tables(spark, sample_tables, "metric_points", "metric_scores")
    destinations = collect_sorted_rows(run_sql(sample_tables, reports_sql.DESTINATIONS))
    for (dataset, *tables), row in message_by_destination.items():
        assert all(f"{dataset}/{table}`" in row["query_text"] for table in tables)
        destination_points = points.filter(
            F.col(BATCH).isin(
                [
                    batch
                    for batch, *destination in destinations
                    if destination == [dataset, *tables]
                ]
            )
        )
        assert_same_rows(
            spark.newSession().sql(row["query_text"]),
            drilldown(destination_points, scores, row[NAME], NOW),
        )


@pytest.mark.parametrize("n_points", [1, 3, 72])
def test_time_axis_spans_first_to_last_timestamp(spark, n_points):
    alerts = [(hours_ago(age), "b", "m", 1.0, 0.5, 0) for age in range(n_points)]
    message = get_alert_message(spark, alerts, BatchSettings("b"))
    labels = [
        text.text
        for text in ElementTree.fromstring(message.chart_svg).findall(
            "{*}g[@id='time-axis']/{*}text"
        )
    ]
    assert labels == sorted(set(labels)) and len(labels) == min(n_points, 5)
    assert (labels[0], labels[-1]) == (
        f"{hours_ago(n_points - 1):%Y-%m-%d %H:%M:%S}",
        "2024-01-31 00:00:00",
    )


def test_svg_charts_have_one_vertex_per_point_and_one_marker_per_alert(
    spark, awkward_tables
):
    charts = collect_sorted_rows(reports.alert_chart_images(spark, awkward_tables))
    series = dict(
        collect_sorted_rows(
            run_sql(awkward_tables, reports_sql.CHART_SERIES), NAME, "series"
        )
    )
    assert sorted(name for name, _, _ in charts) == sorted(series)
    for name, title, svg in charts:
        svg_root, points = ElementTree.fromstring(svg), series[name]
        assert svg_root.find("{*}text").text == title
        assert len(svg_root.findall(".//{*}circle")) == sum(
            point["alert_status"] for point in points
        )
        lines = svg_root.findall(".//{*}polyline")
        for line, column in zip(
            lines, ("metric_value", "prob_anomaly_smooth"), strict=True
        ):
            heights = [
                -float(vertex.split(",")[1]) for vertex in line.get("points").split()
            ]
            heights_in_value_order = [
                height
                for _, height in sorted(
                    zip((point[column] for point in points), heights, strict=True)
                )
            ]
            assert (
                heights_in_value_order == sorted(heights)
                and -500 <= min(heights) <= max(heights) <= 0
            )
