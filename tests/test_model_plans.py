"""Tests for plans that fit isolation forests: compare rows with SQL and scores with much larger reference forests."""

import numpy as np
import pandas as pd
import pytest

from spikewatch.operators.forest import sample_indices, grow_forest
from spikewatch.plans import (
    alerts_sql,
    detection,
    features_sql,
    ingest_sql,
    metrics_sql,
)
from spikewatch.schemas import BATCH, NAME, TIMESTAMP, VALUE
from tests.helpers import run_sql, to_pandas

STATISTIC_COLUMNS = ["score_min", "score_max", "threshold"]


def load_series_features(data_dir, feature_query, by=NAME):
    """Return the feature rows for each series, oldest first."""
    return dict(
        iter(
            to_pandas(
                run_sql(data_dir, f"SELECT * FROM ({feature_query}) ORDER BY place")
            ).groupby(by)
        )
    )


def group_by_metric_name(result, order_by=TIMESTAMP):
    return dict(iter(to_pandas(result).sort_values(order_by).groupby(NAME)))


def compute_reference_scores(
    training_rows,
    scoring_rows=None,
    sample_size=256,
    features_per_tree=None,
    bootstrap=False,
):
    """Compute raw scores with enough trees to approximate an infinite forest."""
    matrix = np.stack(training_rows.features)
    sample_size = min(sample_size, len(matrix))
    features_per_tree = features_per_tree or matrix.shape[1]
    rng = np.random.default_rng(0)
    forest, _ = grow_forest(
        matrix,
        sample_indices(rng, 3000, len(matrix), sample_size, bootstrap),
        rng,
        features_per_tree,
    )
    return forest.raw_scores(
        forest.mean_path_lengths(
            matrix if scoring_rows is None else np.stack(scoring_rows.features)
        )
    )


def assert_same_points(actual, expected):
    assert (
        actual[[TIMESTAMP, VALUE]].to_numpy().tolist()
        == expected[[TIMESTAMP, VALUE]].to_numpy().tolist()
    )
    if "row_no" in actual:
        assert list(actual.row_no) == list(range(1, len(expected) + 1))


def assert_errors_within_tolerance(errors, max_abs_error=0.07, max_rmse=0.01):
    errors = np.concatenate(errors)
    assert np.abs(errors).max() <= max_abs_error
    assert np.sqrt(np.mean(errors**2)) <= max_rmse


def assert_training_scores_match(
    results, expected, max_abs_error=0.07, max_rmse=0.01, **forest_params
):
    assert results.keys() == expected.keys()
    for name, rows in results.items():
        assert_same_points(rows, expected[name])
        if "prob_anomaly" in rows:
            score_min = rows.raw_score.min()
            score_max = rows.raw_score.max()
            assert list(rows.prob_anomaly) == list(
                (rows.raw_score - score_min) / (score_max - score_min or 1)
            )
    errors = [
        rows.raw_score - compute_reference_scores(expected[name], **forest_params)
        for name, rows in results.items()
    ]
    assert_errors_within_tolerance(errors, max_abs_error, max_rmse)


def assert_smoothed(rows):
    assert list(rows.prob_anomaly_smooth) == pytest.approx(
        list(rows.prob_anomaly.rolling(4, min_periods=1).mean())
    )
    assert list(rows.alert_status) == list(rows.prob_anomaly_smooth >= 0.8)


def assert_model_statistics(model, training_rows, n_trees, contamination):
    expected_sizes = (
        len(training_rows),
        len(training_rows.features.iloc[0]),
        n_trees,
        min(256, len(training_rows)),
    )
    assert (
        model.n_train,
        model.n_features,
        model.n_trees,
        model.sample_size,
    ) == expected_sizes
    expected_stats = np.quantile(
        compute_reference_scores(training_rows), [0, 1, 1 - contamination]
    )
    assert list(model[STATISTIC_COLUMNS]) == pytest.approx(
        expected_stats, abs=0.63 / np.sqrt(n_trees)
    )


def test_detect_table_health_anomalies(spark, awkward_tables):
    results = group_by_metric_name(
        detection.detect_table_health_anomalies(spark, awkward_tables)
    )
    settings_sql = features_sql.build_batch_settings_sql("table_health", 720, 30, 72)
    rows = features_sql.build_feature_rows_sql(
        settings_sql, points=metrics_sql.TABLE_HEALTH_POINTS
    )
    assert_training_scores_match(results, load_series_features(awkward_tables, rows))
    for rows in results.values():
        assert_smoothed(rows)


def test_detect_per_user_anomalies(spark, sample_tables):
    results = group_by_metric_name(
        detection.detect_per_user_anomalies(spark, sample_tables)
    )
    settings_sql = features_sql.build_batch_settings_sql("users_daily", 180, 180, 72)
    expected = load_series_features(
        sample_tables,
        features_sql.build_feature_rows_sql(
            settings_sql, points=metrics_sql.USER_POINTS
        ),
    )
    assert results.keys() == expected.keys()
    for name, latest in results.items():
        assert_same_points(latest, expected[name].tail(1))
        (row,) = latest.itertuples()
        assert (
            row.n_train == len(expected[name])
            and row.score_min <= row.raw_score <= row.score_max
        )
        assert row.prob_anomaly == (row.raw_score - row.score_min) / (
            row.score_max - row.score_min or 1
        )
    assert_errors_within_tolerance(
        [
            latest.raw_score - compute_reference_scores(expected[name])[-1]
            for name, latest in results.items()
        ]
    )


def test_detect_anomalies_end_to_end(spark, events_with_burst):
    result = detection.detect_anomalies_end_to_end(spark, events_with_burst).toArrow()
    results = group_by_metric_name(result)
    training_features, scoring_features = (
        load_series_features(
            events_with_burst,
            features_sql.build_feature_rows_sql(
                settings_sql, points=ingest_sql.HOURLY_POINTS
            ),
        )
        for settings_sql in (
            features_sql.build_batch_settings_sql("metrics_hourly", *limits)
            for limits in ((720, 30, 72), (75, 7, 48))
        )
    )
    assert results.keys() == scoring_features.keys()
    for name, rows in results.items():
        assert_same_points(rows, scoring_features[name])
        assert_smoothed(rows)
    assert_errors_within_tolerance(
        [
            rows.raw_score
            - compute_reference_scores(training_features[name], scoring_features[name])
            for name, rows in results.items()
        ]
    )

    points = run_sql(
        events_with_burst,
        f"SELECT * REPLACE ('ops_hourly' AS {BATCH}) FROM ({ingest_sql.HOURLY_POINTS})",
    )
    scores = result.select([TIMESTAMP, NAME, "prob_anomaly"])
    alerts = run_sql(
        events_with_burst,
        alerts_sql.HOURLY_ALERTS,
        metric_points=points,
        metric_scores=scores,
    )
    alerting_metrics = set(alerts[NAME].to_pylist())
    assert "storefront.fe_pageviews_last1h" in alerting_metrics
    assert all(
        set(rows.alerting) == {name in alerting_metrics}
        for name, rows in results.items()
    )
