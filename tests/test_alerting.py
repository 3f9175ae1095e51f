"""Tests for the alert rule on hand-computed cases, and for the alert and notify jobs."""

import math
from dataclasses import replace

import pytest

from spikewatch.errors import AlertsFoundError, SchemaError
from spikewatch.jobs.alert import (
    alert,
    summarize_alert_outcomes,
    evaluate_alerts,
    notify,
)
from spikewatch.operators.backtests import replay_alerts
from spikewatch.plans.alerts_sql import build_replayed_runs_sql
from spikewatch.schemas import ALERT_ROWS_SCHEMA, BATCH, NAME, VALUE
from spikewatch.settings import BatchSettings
from spikewatch.sources.inputs import read_tables
from tests.helpers import (
    NOW,
    assert_same_rows,
    make_df,
    make_hourly_rows,
    hours_ago,
    make_points_df,
    run_sql,
    make_scores_df,
    collect_sorted_rows,
)

ALERT_SETTINGS = BatchSettings(
    "b", alert_max_n=3, alert_min_observations=3, alert_status_threshold=0.875
)
# Seven hourly points with values 1 to 7. The fifth has two scores and the seventh has none.
POINT_ROWS = make_hourly_rows("m", [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0])
SCORE_ROWS = [
    (hours_ago(age), "m", p)
    for age, p in ((6, 0.125), (5, 0.25), (4, 0.75), (3, 1), (2, 0.5), (2, 1), (1, 1))
]
RESULT_COLUMNS = (VALUE, "prob_anomaly_smooth", "alert_status")


def alerts(spark, points=POINT_ROWS, scores=SCORE_ROWS, run_time=NOW, **overrides):
    settings = replace(ALERT_SETTINGS, **overrides)
    alerts_df = evaluate_alerts(
        make_points_df(spark, points),
        make_scores_df(spark, scores),
        [settings],
        run_time,
    )
    assert alerts_df.dtypes == list(ALERT_ROWS_SCHEMA.items())
    return collect_sorted_rows(alerts_df, *RESULT_COLUMNS)


def test_smoothing_spans_n_plus_one_ranks_and_precedes_rank_limit(spark):
    assert alerts(spark) == [(4, 0.53125, 0), (5, 0.6875, 0), (6, 0.875, 1)]


def test_threshold_min_observations_and_staleness_each_suppress_alerts(spark):
    assert alerts(spark, alert_status_threshold=0.9) == []
    assert alerts(spark, alert_min_observations=4) == []
    assert alerts(spark, run_time=hours_ago(-48)) == []


def test_debug_mode_flags_every_point_but_applies_other_filters(spark):
    assert [
        row[2]
        for row in alerts(spark, debug_alert_always=True, alert_status_threshold=2.0)
    ] == [1, 1, 1]
    assert alerts(spark, debug_alert_always=True, alert_min_observations=4) == []


def test_conflicting_values_share_a_rank_and_identical_values_are_deduplicated(spark):
    points = [*POINT_ROWS, POINT_ROWS[5], (hours_ago(2), "b", "m", 5.5)]
    rows = alerts(spark, points, alert_max_n=2)
    assert rows == [(5, 0.8125, 0), (5.5, 0.8125, 0), (6, 0.875, 1)]


def test_nan_score_does_not_trigger_alert(spark):
    assert alerts(spark, scores=[*SCORE_ROWS, (hours_ago(1), "m", math.nan)]) == []


def test_custom_alert_query_drops_incomplete_rows_and_validates_schema(spark):
    rows = [
        (NOW, "b", "m", 1.0, 0.5, 1),
        (None, "b", "m", 2.0, 0.5, 1),
        (NOW, "b", "m", 3.0, math.nan, 1),
    ]
    assert alerts(
        spark,
        alert_query=lambda tables, run_time: make_df(spark, rows, ALERT_ROWS_SCHEMA),
    ) == [(1, 0.5, 1)]
    with pytest.raises(SchemaError, match="alert_status"):
        alerts(
            spark, alert_query="SELECT *, 0.5 AS prob_anomaly_smooth FROM metric_points"
        )


def test_messages_are_stored_before_batch_fails_and_removed_when_alert_clears(
    spark, warehouse
):
    points = make_points_df(
        spark,
        [
            (time, batch, name, value)
            for time, _, name, value in POINT_ROWS
            for batch in "bc"
        ],
    )
    scores = make_scores_df(spark, SCORE_ROWS)
    failing_batch = replace(ALERT_SETTINGS, metric_batch_name="c", fail_on_alert=True)
    alert(points, scores, warehouse, [ALERT_SETTINGS, failing_batch], NOW)
    with pytest.raises(AlertsFoundError, match="^batch c failed .* set to fail then$"):
        notify(warehouse, [ALERT_SETTINGS, failing_batch], NOW)
    assert collect_sorted_rows(
        summarize_alert_outcomes(warehouse, [ALERT_SETTINGS, failing_batch])
    ) == [("b", 1, 3, "alerted"), ("c", 1, 3, "failed")]
    assert collect_sorted_rows(warehouse.messages.read_all(), BATCH, NAME) == [
        ("b", "m"),
        ("c", "m"),
    ]

    high_threshold_batch = replace(failing_batch, alert_status_threshold=0.99)
    assert alert(points, scores, warehouse, [high_threshold_batch], NOW).isEmpty()
    assert notify(warehouse, [high_threshold_batch], NOW).isEmpty()
    for table in (warehouse.alerts, warehouse.messages):
        assert set(collect_sorted_rows(table.read_all(), BATCH)) == {("b",)}


@pytest.mark.parametrize(
    "settings",
    [
        {
            "alert_max_n_days_ago": 1,
            "alert_min_observations": 2,
            "alert_window_last_n": 3,
            "alert_max_idle_hours": 30,
        },
        {
            "alert_max_n": 4,
            "alert_min_observations": 5,
            "alert_smooth_n": 0,
            "debug_alert_always": True,
        },
    ],
)
def test_replay_matches_reference_sql_with_custom_settings(
    spark, awkward_tables, settings
):
    batch = BatchSettings("ops_hourly", **settings)
    numeric_settings_sql = ", ".join(
        f"{value} AS {name}"
        for name, value in vars(batch).items()
        if isinstance(value, int | float)
    )
    expected = run_sql(
        awkward_tables,
        build_replayed_runs_sql(
            f"SELECT 'ops_hourly' AS {BATCH}, {numeric_settings_sql}", 100
        ),
    )
    assert len(expected) > 20
    tables = read_tables(spark, awkward_tables, "metric_points", "metric_scores")
    assert_same_rows(replay_alerts(*tables, batch, hours_ago(99), NOW), expected)
