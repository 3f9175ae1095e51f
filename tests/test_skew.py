"""Check that skewed metrics are partitioned evenly without changing results."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spikewatch.operators.quantiles import compute_skewed_score_range
from spikewatch.operators.series import SLICE, OrderedSeries, order_series
from spikewatch.operators.skew import PART, Salting
from spikewatch.schemas import NAME, SERIES_KEY, TIMESTAMP, VALUE
from tests.helpers import (
    make_df,
    make_hourly_rows,
    hours_ago,
    make_points_df,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("tiny_parts")

SKEWED_ROWS = {
    "many timestamps": make_hourly_rows("heavy", [float(i % 13) for i in range(900)]),
    "copies of one row": [(hours_ago(3), "b", "heavy", 1.0)] * 900,
    "values at one timestamp": [
        (hours_ago(3), "b", "heavy", float(i) if i % 5 else None) for i in range(900)
    ],
}
OTHER_ROWS = make_hourly_rows(
    "heavy", [5.0, 6.0, 7.0, 8.0, 9.0, 4.0, 3.0]
) + make_hourly_rows("light", [1.0, 2.0, 3.0])


def compute_window_columns(series: OrderedSeries):
    lag_columns = {
        f"lag{lag}": F.lead(VALUE, lag).over(series.newest_first) for lag in (1, 2, 3)
    }
    columns = {
        "position": series.position,
        "rank": series.rank,
        "newest": series.newest,
        **lag_columns,
    }
    return (
        series.rows.withColumns(columns)
        .filter(series.is_own)
        .select(NAME, TIMESTAMP, VALUE, *columns)
    )


@pytest.mark.parametrize("kind", SKEWED_ROWS)
def test_slices_are_bounded_and_match_unsliced_window(spark, kind):
    points = make_points_df(spark, SKEWED_ROWS[kind] + OTHER_ROWS)
    sliced = order_series(points, look_back=3, has_repeats=True)
    assert sliced.rows.groupBy(NAME, SLICE).count().agg(F.max("count")).first()[0] < 150
    assert collect_sorted_rows(compute_window_columns(sliced)) == collect_sorted_rows(
        compute_window_columns(OrderedSeries(points, SERIES_KEY, has_repeats=True))
    )


def test_lags_span_sparse_slices(spark):
    points = make_points_df(spark, SKEWED_ROWS["many timestamps"])
    sparse_points = make_points_df(spark, SKEWED_ROWS["many timestamps"][::55])
    sliced = order_series(sparse_points, look_back=3, sized_like=points)
    assert sliced.is_sliced
    assert collect_sorted_rows(compute_window_columns(sliced)) == collect_sorted_rows(
        compute_window_columns(
            OrderedSeries(sparse_points, SERIES_KEY, has_repeats=False)
        )
    )


def test_series_are_sliced_only_when_needed(spark):
    def is_sliced(rows, **kwargs):
        return order_series(
            make_points_df(spark, rows), look_back=3, has_repeats=True, **kwargs
        ).is_sliced

    assert not is_sliced(OTHER_ROWS)
    assert not is_sliced(SKEWED_ROWS["many timestamps"], max_rank=720)
    assert is_sliced(SKEWED_ROWS["copies of one row"], max_rank=1)
    next_day_rows = make_hourly_rows("heavy", [1.0] * 24, last=hours_ago(-24))
    assert not is_sliced(SKEWED_ROWS["copies of one row"] + next_day_rows, max_rank=1)


def test_salted_join_distributes_skewed_key_and_matches_unsalted_join(spark):
    points = make_points_df(spark, SKEWED_ROWS["many timestamps"] + OTHER_ROWS)
    labels = make_df(
        spark, [("heavy", 1), ("heavy", 2), ("light", 3)], f"{NAME} string, label int"
    )
    salting = Salting.of(points)
    assert (
        salting.scatter(points)
        .groupBy(NAME, PART)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 100
    )
    assert collect_sorted_rows(salting.join(points, labels)) == collect_sorted_rows(
        points.join(labels, NAME)
    )


def test_score_range_is_exact(spark):
    rng = random.Random(1)
    groups = {
        "one": [0.4],
        "equal": [0.5] * 30,
        "spread": [rng.random() for _ in range(500)],
        "in one bin": [0.5 + rng.random() * 1e-8 for _ in range(41)],
    }
    rows = [(name, score) for name, scores in groups.items() for score in scores]
    scored_df = make_df(spark, rows, "name string, raw_score double")
    ranges = {
        name: stats
        for name, *stats in collect_sorted_rows(
            compute_skewed_score_range(scored_df, ["name"], F.lit(0.95))
        )
    }
    for name, scores in groups.items():
        assert ranges[name] == pytest.approx(
            [len(scores), *np.quantile(scores, [0, 1, 0.95])], abs=1e-14
        )
