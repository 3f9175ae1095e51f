"""Tests that run plans on small synthetic inputs and check hand-computed results."""

from datetime import timedelta

import pytest

from spikewatch.plans import alerts, ingest, metrics, quality, scoring
from spikewatch.schemas import BATCH, NAME, TIMESTAMP, VALUE
from tests.awkward_tables import config_row, write_table
from tests.helpers import NOW, make_hourly_rows, hours_ago, collect_sorted_rows

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, **tables):
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        return plan(spark, str(tmp_path)).toArrow()

    return run_plan


def make_event_row(
    event_id, event_time, event_type, amount_cents=None, received=None, app="a"
):
    return (
        event_id,
        event_time,
        received or NOW,
        app,
        event_type,
        None,
        amount_cents,
        None,
    )


def values(result):
    return {
        (name, timestamp): value
        for name, timestamp, value in collect_sorted_rows(
            result, NAME, TIMESTAMP, VALUE
        )
    }


def make_points_and_scores(**scores_by_metric):
    """Build hourly point and score rows ending at NOW from each metric's list of scores."""
    points = [
        row
        for name, scores in scores_by_metric.items()
        for row in make_hourly_rows(name, scores)
    ]
    return {
        "metric_points": points,
        "metric_scores": [
            (timestamp, name, 1 - p, p) for timestamp, _, name, p in points
        ],
    }


def make_constant_score_model(model_id, name, trained_at, score_max, features=()):
    """Build a model that gives every row a raw score of 0.5, which is 0.25 above its score_min."""
    return (
        model_id,
        name,
        trained_at,
        list(features),
        1,
        0.25,
        score_max,
        [{"tree": 0, "node": 1, "leaf_rows": 1}],
    )


def test_daily_metrics(run):
    event_types = ["signup"] * 3 + ["churn"] * 2 + ["Signup"]
    events = [
        make_event_row(i, hours_ago(24), event_type)
        for i, event_type in enumerate(event_types)
    ] * 2
    events += [
        make_event_row(10 + i, NOW - ONE_MICROSECOND, "purchase", cents)
        for i, cents in enumerate([1999, -250, None])
    ]
    events += [
        make_event_row(20, NOW, "signup", 500),
        make_event_row(21, None, "signup"),
        make_event_row(22, NOW, "signup", app=None),
    ]
    names = "user_signups", "user_churn", "user_signup_churn_ratio", "sales_revenue"
    values_by_day = {NOW: (3, 2, 1.5, 17.49), hours_ago(-24): (1, 0, 0, 0)}
    expected = {
        (f"a.{name}_last24h", day): value
        for day, day_values in values_by_day.items()
        for name, value in zip(names, day_values)
    }
    assert values(run(ingest.ingest_daily_batch, app_events=events)) == expected


def test_event_is_counted_in_four_trailing_windows(run):
    events = [
        make_event_row(1, NOW - ONE_MICROSECOND, "pageview"),
        make_event_row(2, NOW, "pageview"),
        make_event_row(2, NOW, "pageview"),
    ]
    page_views = {
        hours_ago(-quarter / 4): count for quarter, count in enumerate([1, 2, 2, 2, 1])
    }
    expected = {
        ("a.fe_pageviews_last1h", window_end): count
        for window_end, count in page_views.items()
    }
    expected |= {("a.be_events_last1h", window_end): 0 for window_end in page_views}
    assert values(run(metrics.trailing_hour_metrics, app_events=events)) == expected


def test_table_health(run):
    loads = [
        ("t", hours_ago(2.5) - 59 * ONE_MICROSECOND, "ok", 10, None),
        ("t", hours_ago(1), "ok", None, 14),
    ]
    loads += [
        ("t", hours_ago(0.5), "failed", 99, 0),
        ("t", NOW + ONE_MICROSECOND, "ok", 99, 0),
        ("t", None, "ok", 99, 0),
    ]
    values_by_age = {2: (10, 30), 1: (-4, 0), 0: (-4, 60)}
    names = "t.row_count", "t.minutes_since_update"
    expected = {
        (name, hours_ago(age)): value
        for age, hour_values in values_by_age.items()
        for name, value in zip(names, hour_values)
    }
    assert values(run(metrics.table_health_metrics, table_loads=loads)) == expected


def test_ratios_join_all_duplicates_and_default_to_zero_when_undefined(run):
    points = make_hourly_rows("top", [7.0, None, 5.0, 6.0]) + make_hourly_rows(
        "bottom", [1.0, 0.0, 4.0]
    )
    points += [
        (NOW, "other", "bottom", 3.0),
        (hours_ago(3) + ONE_MICROSECOND, "b", "bottom", 1.0),
    ]
    definitions = [
        ("r", "ratios", "top", "bottom"),
        ("of a ratio", "ratios", "r", "top"),
    ]
    result = run(
        metrics.ratio_metrics, metric_points=points, ratio_definitions=definitions
    )
    expected = [
        (hours_ago(age), "ratios", "r", value)
        for age, value in ((2, 0), (1, 0), (0, 1.5), (0, 2))
    ]
    assert collect_sorted_rows(result) == expected


def test_event_is_late_from_five_minutes_after_window_end(run):
    deadline = NOW + timedelta(minutes=5)
    arrivals = [
        ("pageview", deadline - ONE_MICROSECOND),
        ("pageview", deadline),
        ("pageview", hours_ago(-9)),
        ("api_call", NOW),
    ]
    events = [
        make_event_row(i, hours_ago(1), event_type, received=received)
        for i, (event_type, received) in enumerate(arrivals)
    ]
    result = run(metrics.late_event_restatements, app_events=events * 2)
    assert collect_sorted_rows(result) == [
        (NOW, "a.fe_pageviews_last1h", 1, 3, hours_ago(-9))
    ]


# The four-point moving average is 1, 1, 0.83, 0.875, 0.875, 0.875, 1, 0.9375, which flags the points 7, 6, 1 and 0 hours ago.
TWO_EPISODE_SCORES = [1.0, 1.0, 0.5, 1.0, 1.0, 1.0, 1.0, 0.75]


def test_alert_episodes(run):
    result = run(alerts.alert_episodes, **make_points_and_scores(m=TWO_EPISODE_SCORES))
    first_episode = (hours_ago(7), hours_ago(6), 2, 1.0, False)
    second_episode = (hours_ago(1), NOW, 2, 1.0, True)
    assert collect_sorted_rows(result) == [
        ("b", "m", *first_episode),
        ("b", "m", *second_episode),
    ]


def test_incidents_are_classified_and_unmatched_episodes_are_false_alarms(run):
    intervals = [
        (hours_ago(2.5) + ONE_MICROSECOND, None),
        (hours_ago(5), hours_ago(2)),
        (NOW, hours_ago(7)),
        (NOW, NOW),
        (None, NOW),
    ]
    incidents = [(i, "m", *interval, None) for i, interval in enumerate(intervals)]
    result = run(
        alerts.match_alerts_to_incidents,
        metric_incidents=incidents,
        **make_points_and_scores(m=TWO_EPISODE_SCORES),
    )
    assert collect_sorted_rows(
        result, "incident_id", "outcome", "n_points", "n_flagged", "delay_minutes"
    ) == [
        (0, "detected", 3, 2, 89),
        (1, "missed", 4, 0, None),
        (2, "unscored", 0, 0, None),
        (3, "detected", 1, 1, 0),
        (4, "unscored", 0, 0, None),
        (None, "false_alarm", None, None, None),
    ]
    assert ("b", "m", hours_ago(7)) in collect_sorted_rows(
        result, BATCH, NAME, "started_at"
    )


def test_threshold_sweep(run):
    result = run(
        alerts.alert_threshold_sweep,
        **make_points_and_scores(m=[0.25, 1.0, 1.0, 0.875], n=[0.75]),
    )
    # The moving average of metric m is 0.25, 0.625, 1, 0.9375 over two points, and 0.25, 0.625, 0.75, 0.78 over larger windows.
    counts_by_smoothing = {
        0: [(4, 2), (3, 1), (2, 1), (2, 1)],
        1: [(3, 2), (2, 1), (2, 1), (1, 1)],
    }
    counts_by_smoothing |= dict.fromkeys((3, 7), [(3, 2), (0, 0), (0, 0), (0, 0)])
    thresholds = 0.7, 0.8, 0.9, 0.95
    assert sorted(collect_sorted_rows(result)) == [
        ("b", n, threshold, 5, *counts)
        for n, threshold_counts in counts_by_smoothing.items()
        for threshold, counts in zip(thresholds, threshold_counts)
    ]


def test_top_ten_metrics_exclude_stale_and_break_ties_by_name(run):
    tables = make_points_and_scores(
        **{f"m{i}": [i / 16] for i in range(9)}, b=[0.0, 1.0, 1.0, 1.0, 0.5], B=[0.875]
    )
    for name, last_seen_at in (
        ("just fresh", hours_ago(49) + ONE_MICROSECOND),
        ("stale", hours_ago(49)),
    ):
        tables["metric_points"].append((last_seen_at, "b", name, 1.0))
        tables["metric_scores"].append((last_seen_at, name, 0.0, 1.0))
    ranking = sorted(
        collect_sorted_rows(run(alerts.top_anomalous_metrics, **tables), "place", NAME)
    )
    assert ranking == list(
        enumerate(["just fresh", "B", "b", "m8", "m7", "m6", "m5", "m4", "m3", "m2"], 1)
    )


def test_drift_compares_two_latest_models(run):
    models = [
        make_constant_score_model(1, "m", NOW, 0.75),
        make_constant_score_model(2, "m", NOW, 0.5),
        make_constant_score_model(3, "m", hours_ago(1), 1.0),
    ]
    models += [make_constant_score_model(4, "single", NOW, 0.5)]
    models += [
        make_constant_score_model(5, "unfit", NOW, 0.5),
        make_constant_score_model(6, "unfit", hours_ago(1), 0.5, ["x_unknown"]),
    ]
    points = [
        row
        for name in ("m", "single", "unfit")
        for row in make_hourly_rows(name, [1.0] * 7, "ops_hourly")
    ]
    result = run(
        scoring.model_version_drift, metric_points=points, metric_models=models
    )
    assert collect_sorted_rows(result) == [("m", 2, 1, 3, 1.0, 0.5, 0.5, 0.5)]


def test_ingest_gap_requires_at_least_two_intervals(run):
    timestamps = [
        hours_ago(9.5),
        hours_ago(6),
        hours_ago(6),
        hours_ago(4),
        hours_ago(2) - ONE_MICROSECOND,
    ]
    points = [
        (timestamp, batch, "m", None)
        for timestamp in timestamps
        for batch in ("b", "never", "unlisted")
    ]
    configs = [config_row("b"), config_row("never", ingest_every_minutes=0)]
    result = run(quality.ingest_gaps, metric_points=points, batch_configs=configs)
    assert collect_sorted_rows(result) == [
        ("b", "m", hours_ago(9.5), hours_ago(6), 2),
        ("b", "m", hours_ago(6), hours_ago(4), 1),
    ]


def test_score_coverage(run):
    points = make_hourly_rows("m", [1.0, 2.0, 3.0]) * 2 + [
        (None, "b", "m", 1.0),
        (NOW, None, "only points", None),
    ]
    scores = [
        (timestamp, "m", 0.5, 0.5)
        for timestamp in (NOW, NOW, NOW, hours_ago(1) + ONE_MICROSECOND)
    ] + [(NOW, "only scores", 0.5, 0.5)]
    assert collect_sorted_rows(
        run(quality.score_coverage, metric_points=points, metric_scores=scores)
    ) == [
        ("m", 1, 2, 1, 2, hours_ago(1)),
        ("only points", 0, 1, 0, 0, NOW),
        ("only scores", 0, 0, 1, 0, None),
    ]


def test_run_summary(run):
    configs = [
        config_row("b", score_max_n=2, alert_max_n=4, alert_min_observations=4),
        config_row("idle"),
    ]
    tables = make_points_and_scores(alerting=[1.0] * 6, calm=[0.0] * 5, short=[1.0] * 3)
    result = run(
        quality.run_summary,
        batch_configs=configs,
        metric_models=[make_constant_score_model(1, "calm", NOW, 0.5)],
        **tables,
    )
    assert collect_sorted_rows(result) == [
        ("b", 2, 3 + 2, 1, 2, 1, 4),
        ("idle", 0, 0, 0, 0, 0, 0),
    ]
