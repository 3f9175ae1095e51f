"""Tests for the training and scoring jobs, using synthetic time series."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from spikewatch.errors import SettingsError
from spikewatch.functions.times import timestamp_literal
from spikewatch.jobs.train import export_models, train, train_all
from spikewatch.operators.backtests import walk_forward
from spikewatch.operators.features import FeatureSet, build_features
from spikewatch.operators.scoring import score_rows
from spikewatch.operators.skew import PART_ROWS_SETTING
from spikewatch.operators.training import fit_and_score, fit_models, split_by_length
from spikewatch.schemas import BATCH, NAME, TIMESTAMP, VALUE
from spikewatch.settings import UNLIMITED, BatchSettings, Stage
from tests.helpers import (
    NOW,
    make_hourly_rows,
    hours_ago,
    override_spark_conf,
    make_points_df,
    to_pandas,
    collect_sorted_rows,
)

BATCH_B_SETTINGS = BatchSettings("b", model_params={"n_estimators": 40})
SCORE_COLUMNS = (NAME, TIMESTAMP, "raw_score", "prob_anomaly")


def generate_daily_seasonal_rows(name, hours, batch="b"):
    rng = random.Random(name)
    return make_hourly_rows(
        name,
        [100 + 10 * math.sin(i * math.pi / 12) + rng.gauss(0, 1) for i in range(hours)],
        batch,
    )


@pytest.fixture
def points(spark):
    return make_points_df(
        spark,
        generate_daily_seasonal_rows("long", 400)
        + generate_daily_seasonal_rows("short", 30)
        + generate_daily_seasonal_rows("one row", 4),
    )


def test_model_depends_only_on_training_rows_and_seed(spark):
    def fit_and_collect_packed_nodes(rows, seed=1, batches=(BATCH_B_SETTINGS,)):
        features = build_features(
            make_points_df(spark, rows), batches, Stage.TRAIN, NOW
        )
        return dict(
            collect_sorted_rows(
                fit_models(features, batches, timestamp_literal(NOW), seed),
                NAME,
                "packed_nodes",
            )
        )["m"]

    rows = generate_daily_seasonal_rows("m", 300)
    other_batch = BatchSettings("c", preprocess_n_lags=6)
    baseline = fit_and_collect_packed_nodes(rows)
    assert (
        fit_and_collect_packed_nodes(
            generate_daily_seasonal_rows("n", 50, "c") + rows[::-1],
            batches=(other_batch, BATCH_B_SETTINGS),
        )
        == baseline
    )
    assert fit_and_collect_packed_nodes(rows, seed=2) != baseline


def test_stored_and_exported_models_reproduce_training_scores(spark, warehouse, points):
    features = build_features(points, [BATCH_B_SETTINGS], Stage.TRAIN, NOW)
    training_scores = collect_sorted_rows(
        fit_and_score(features, [BATCH_B_SETTINGS], [TIMESTAMP]), *SCORE_COLUMNS
    )
    stored_models_df = train(points, warehouse, [BATCH_B_SETTINGS], NOW)
    assert collect_sorted_rows(
        stored_models_df.where("fit_seconds > 0"), NAME, "n_train"
    ) == [("long", 397), ("one row", 1), ("short", 27)]
    # Use a small Arrow batch size so that a model and its rows span multiple record batches.
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert (
            collect_sorted_rows(score_rows(features, stored_models_df), *SCORE_COLUMNS)
            == training_scores
        )
    assert (
        collect_sorted_rows(
            score_rows(features, export_models(stored_models_df, warehouse.models)),
            *SCORE_COLUMNS,
        )
        == training_scores
    )
    assert ("one row", NOW, 0.5, 0.0) in training_scores


@pytest.mark.parametrize(
    "lift",
    [[60, 0, 0, 0], [-70, -70, -70, -70], [15, -15, 15, -15]],
    ids=["spike", "sharp drop", "saw tooth"],
)
def test_unseen_anomaly_scores_highest(spark, lift):
    batch = BatchSettings("b", score_max_n=48)
    rows = generate_daily_seasonal_rows("m", 700)
    training_features = build_features(
        make_points_df(spark, rows[:-48]), [batch], Stage.TRAIN, NOW
    )
    rows_with_anomaly = rows[:-4] + [
        (*row[:3], row[3] + delta) for row, delta in zip(rows[-4:], lift)
    ]
    scoring_features = build_features(
        make_points_df(spark, rows_with_anomaly), [batch], Stage.SCORE, NOW
    )
    scored_rows = collect_sorted_rows(
        score_rows(
            scoring_features,
            fit_models(training_features, [batch], timestamp_literal(NOW)),
        ),
        "raw_score",
        TIMESTAMP,
    )
    assert max(scored_rows)[1] >= hours_ago(3)


@pytest.mark.usefixtures("tiny_parts")
def test_custom_features_are_matched_by_name(points):
    features_df = points.withColumns(
        {
            "x_level": F.col(VALUE),
            "x_odd.name`": F.when(F.col(VALUE) > 95, F.col(VALUE) > 105),
        }
    )
    features = FeatureSet.from_columns(features_df, "b")
    models_df = fit_models(features, [BATCH_B_SETTINGS], timestamp_literal(NOW))
    features_df = features_df.drop("x_level").withColumns(
        {"note": F.lit(1), "x_level": F.col(VALUE)}
    )
    reordered_features = FeatureSet.from_columns(features_df, "b")
    assert (
        collect_sorted_rows(score_rows(reordered_features, models_df), *SCORE_COLUMNS)
        == collect_sorted_rows(score_rows(features, models_df), *SCORE_COLUMNS)
        != []
    )


@pytest.mark.usefixtures("tiny_parts")
def test_series_split_across_tasks_has_exact_statistics_over_all_rows(spark):
    batch = BatchSettings("b", train_max_n=UNLIMITED, model_params={"max_samples": 16})
    batches = [batch, replace(batch, metric_batch_name="c", preprocess_n_lags=0)]
    rows = generate_daily_seasonal_rows("m", 500) + generate_daily_seasonal_rows(
        "short", 30
    )
    rows += generate_daily_seasonal_rows("m", 60, "c") + [(NOW, "c", "m", 1e3)] * 300
    features = build_features(make_points_df(spark, rows), batches, Stage.TRAIN, NOW)
    scores_by_series = to_pandas(fit_and_score(features, batches, [TIMESTAMP])).groupby(
        [BATCH, NAME]
    )
    assert scores_by_series.size().to_dict() == {
        ("b", "m"): 497,
        ("b", "short"): 27,
        ("c", "m"): 359,
    }
    for _, scored_pdf in scores_by_series:
        (stats,) = (
            scored_pdf[["n_train", "score_min", "score_max", "threshold"]]
            .drop_duplicates()
            .to_numpy()
        )
        assert stats == pytest.approx(
            [len(scored_pdf), *np.quantile(scored_pdf.raw_score, [0, 1, 0.9])],
            abs=1e-12,
        )
        assert scored_pdf.raw_score.nunique() > 10


@pytest.mark.parametrize(
    "params",
    [{"max_samples": 256}, {"max_samples": 0.5}, {"max_samples": 8, "bootstrap": True}],
)
def test_model_is_independent_of_series_partitioning(spark, params):
    batch = BatchSettings(
        "b", train_max_n=UNLIMITED, model_params={"n_estimators": 10, **params}
    )
    points_df = make_points_df(
        spark, generate_daily_seasonal_rows("m", 600) + [(NOW, "b", "m", 1e3)] * 200
    )

    def fit_with_part_size(rows_per_part):
        with override_spark_conf(spark, {PART_ROWS_SETTING: str(rows_per_part)}):
            features = build_features(points_df, [batch], Stage.TRAIN, NOW)
            if "bootstrap" in params:
                features = FeatureSet.from_columns(
                    points_df.withColumn("x_level", F.round(VALUE, 1)), "b"
                )
            assert (split_by_length(features)[1] is None) == (rows_per_part > 40)
            stat_columns = (
                "n_train",
                "sample_size",
                "score_min",
                "score_max",
                "threshold",
            )
            return (
                fit_models(features, [batch], timestamp_literal(NOW))
                .select("packed_nodes", *stat_columns)
                .collect()[0]
            )

    (forest, *stats), (partitioned_forest, *partitioned_stats) = fit_with_part_size(
        100_000
    ), fit_with_part_size(40)
    assert forest == partitioned_forest and stats == pytest.approx(
        partitioned_stats, abs=1e-14
    )
    assert stats[1] == batch.forest_params().sample_size(stats[0])


def test_invalid_batch_raises_in_train_but_only_records_notice_in_train_all(
    spark, warehouse
):
    invalid_batch = BatchSettings("bad", model_type="knn")
    batch_c = replace(BATCH_B_SETTINGS, metric_batch_name="c")
    points_df = make_points_df(
        spark,
        [
            row
            for batch in ("b", "c", "bad")
            for row in generate_daily_seasonal_rows("m", 20, batch)
        ],
    )
    with pytest.raises(SettingsError):
        train(points_df, warehouse, [invalid_batch], NOW)
    assert collect_sorted_rows(
        train_all(
            points_df, warehouse, [BATCH_B_SETTINGS, batch_c, invalid_batch], NOW
        ),
        BATCH,
    ) == [("b",), ("c",)]
    notices = dict(
        collect_sorted_rows(warehouse.notices.read_all(), "subject", "reason")
    )
    assert "not supported" in notices["bad"] and "more than one batch" in notices["m"]


def test_backtest_has_no_lookahead_bias(spark):
    def collect_backtest_scores(rows):
        scored_df = walk_forward(
            make_points_df(spark, rows),
            BATCH_B_SETTINGS,
            [hours_ago(48), hours_ago(24)],
            NOW - hours_ago(24),
        )
        return collect_sorted_rows(
            scored_df.where(F.col(TIMESTAMP) <= timestamp_literal(hours_ago(10))),
            "trained_at",
            "row_no",
            *SCORE_COLUMNS,
        )

    rows = generate_daily_seasonal_rows("m", 120)
    assert len(baseline := collect_backtest_scores(rows)) == 38
    assert (
        collect_backtest_scores(rows[:-10] + make_hourly_rows("m", [1e6] * 7))
        == baseline
    )
