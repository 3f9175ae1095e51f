"""Tests for feature engineering on small, hand-computed cases."""

from datetime import UTC, datetime, timedelta

import pytest

from spikewatch.errors import SchemaError
from spikewatch.jobs.feature_sets import build_custom_features
from spikewatch.operators.features import build_features
from spikewatch.schemas import NAME, VALUE
from spikewatch.settings import BatchSettings, Stage
from tests.helpers import (
    NOW,
    make_hourly_rows,
    hours_ago,
    make_points_df,
    collect_sorted_rows,
)

SATURDAY_2PM = datetime(2024, 1, 6, 14, tzinfo=UTC)
INCREASING_ROWS = make_hourly_rows(
    "m", [10.0, 12.0, 15.0, 19.0, 24.0, 30.0], last=SATURDAY_2PM
)
DIFF_COLUMNS = [f"x_metric_value_lag{lag}_diff" for lag in range(3)]


def features(spark, rows, run_time=NOW, **settings):
    return build_features(
        make_points_df(spark, rows),
        [BatchSettings("b", **settings)],
        Stage.TRAIN,
        run_time,
    ).wide()


def test_diff_features_use_consecutive_points(spark):
    features_df = features(spark, INCREASING_ROWS, SATURDAY_2PM)
    assert len(features_df.columns) == 3 + 37
    assert collect_sorted_rows(features_df, VALUE, *DIFF_COLUMNS) == [
        (19, 4, 3, 2),
        (24, 5, 4, 3),
        (30, 6, 5, 4),
    ]


def test_lags_are_computed_before_rank_limit_and_saturday_feature_is_opt_in(spark):
    (row,) = features(
        spark,
        INCREASING_ROWS,
        SATURDAY_2PM,
        train_max_n=1,
        preprocess_feature_is_saturday=True,
    ).collect()
    nonzero_features = {
        name: value
        for name, value in row.asDict().items()
        if name.startswith("x_") and value
    }
    assert nonzero_features == {
        **dict(zip(DIFF_COLUMNS, (6, 5, 4))),
        "x_hour_is_14": 1,
        "x_hour_of_day": 14,
        "x_is_saturday": 1,
    }


def test_lookback_window_has_inclusive_start_and_no_upper_bound(spark):
    times = hours_ago(24) - timedelta(microseconds=1), hours_ago(24), NOW, hours_ago(-1)
    rows = [(time, "b", "m", float(i)) for i, time in enumerate(times)]
    assert collect_sorted_rows(
        features(spark, rows, train_max_n_days_ago=1, preprocess_n_lags=0), VALUE
    ) == [(2,), (3,)]


def test_idle_time_is_truncated_to_whole_hours(spark):
    rows = make_hourly_rows("fresh", [1.0, 2.0], last=hours_ago(24.99))
    rows += make_hourly_rows("stale", [1.0, 2.0], last=hours_ago(25))
    assert collect_sorted_rows(
        features(spark, rows, train_max_idle_hours=24, preprocess_n_lags=0), NAME
    ) == [("fresh",)]


def test_points_with_same_timestamp_share_a_rank_and_are_ordered_by_value(spark):
    rows = make_hourly_rows("m", [1.0, 9.0]) + [
        (NOW, "b", "m", 4.0),
        (NOW, "b", "m", 9.0),
    ]
    features_df = features(spark, rows, train_max_n=1, preprocess_n_lags=0)
    assert collect_sorted_rows(features_df, VALUE, DIFF_COLUMNS[0]) == [
        (4, 3),
        (9, 0),
        (9, 5),
    ]


@pytest.mark.parametrize("columns", ["*", "metric_timestamp, metric_name, 1 AS x_one"])
def test_feature_query_requires_point_columns_and_a_feature_column(spark, columns):
    batch = BatchSettings("b", feature_query=f"SELECT {columns} FROM metric_points")
    with pytest.raises(SchemaError):
        build_custom_features(
            make_points_df(spark, INCREASING_ROWS), batch, Stage.TRAIN, NOW
        )
