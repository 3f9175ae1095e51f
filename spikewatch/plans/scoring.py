"""Plans for scoring with stored models and for model diagnostics."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spikewatch.jobs.score import compact_scores, score, score_unscored
from spikewatch.operators.features import build_features, feature_names
from spikewatch.operators.models import build_model_catalog, check_model_compatibility
from spikewatch.operators.quantiles import estimate_score_quantiles
from spikewatch.operators.scoring import recalibrate, compute_version_drift
from spikewatch.plans.scenario import OPS_HOURLY, RUN_TIME
from spikewatch.schemas import BATCH, NAME, SCORES_SCHEMA, TIMESTAMP, VALUE
from spikewatch.settings import UNLIMITED, Stage
from spikewatch.sources import scratch
from spikewatch.sources.batch_configs import batches_from_table
from spikewatch.sources.inputs import read_table, read_tables
from spikewatch.sources.warehouse import Warehouse


def score_metric_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Score the latest point of each hourly metric and store the results, skipping metrics without a model."""
    points, models = read_tables(spark, folder, "metric_points", "metric_models")
    warehouse = Warehouse.temporary(spark)
    score(points, models, warehouse, [OPS_HOURLY], RUN_TIME)
    return warehouse.scores.read_all().select(*SCORES_SCHEMA)


def score_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Score the latest points of all configured batches in one run and store the results."""
    points, models, configs = read_tables(
        spark, folder, "metric_points", "metric_models", "batch_configs"
    )
    batches = [
        replace(batch, score_fail_on_no_model=False)
        for batch in batches_from_table(configs)
    ]
    return score(
        points, models, Warehouse.temporary(spark), batches, RUN_TIME
    ).scores.select(BATCH, *SCORES_SCHEMA)


def score_unscored_points(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill scores for points in the hourly batch that scheduled scoring missed."""
    points, models, scores = read_tables(
        spark, folder, "metric_points", "metric_models", "metric_scores"
    )
    warehouse = Warehouse.temporary(spark)
    warehouse.scores.write(scores)
    return score_unscored(
        points, models, warehouse, [OPS_HOURLY], RUN_TIME
    ).scores.select(*SCORES_SCHEMA)


def score_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit table of a scoring run, with the model ID, scores and one column per feature."""
    points, models = read_tables(spark, folder, "metric_points", "metric_models")
    warehouse = Warehouse.temporary(spark)
    score(points, models, warehouse, [replace(OPS_HOURLY, score_audit=True)], RUN_TIME)
    feature_exprs = (
        f"CAST(features['{name}'] AS {'DOUBLE' if name.endswith('_diff') else 'INT'}) AS {name}"
        for name in feature_names(OPS_HOURLY)
    )
    result_columns = (
        "model_id",
        "mean_path_length",
        "raw_score",
        "prob_normal",
        "prob_anomaly",
    )
    return warehouse.score_audit.read_all().selectExpr(
        TIMESTAMP, NAME, VALUE, *feature_exprs, *result_columns
    )


def compact_score_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the scores table to one row per point."""
    table = compact_scores(
        read_table(spark, folder, "metric_scores"),
        scratch.create_temp_folder(spark, "compacted"),
    )
    return table.read_all().select(*table.schema)


def current_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return each metric's current model with its size statistics."""
    catalog = build_model_catalog(read_table(spark, folder, "metric_models"))
    size_columns = "sample_size", "n_features", "n_trees", "n_nodes", "n_versions"
    return catalog.select(NAME, "model_id", "trained_at", *size_columns)


def missing_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return the metrics in the hourly batch that would fail scoring, with the failure reason."""
    points, models = read_tables(spark, folder, "metric_points", "metric_models")
    compatibility = check_model_compatibility(
        build_features(points, [OPS_HOURLY], Stage.SCORE, RUN_TIME),
        models,
        [OPS_HOURLY],
    )
    return compatibility.filter("reason IS NOT NULL").drop(BATCH)


def contamination_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each stored model's score range and outlier threshold on the current training data."""
    points, models = read_tables(spark, folder, "metric_points", "metric_models")
    features = build_features(points, [OPS_HOURLY], Stage.TRAIN, RUN_TIME)
    return recalibrate(features, models, OPS_HOURLY.forest_params().contamination)


def model_version_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure score drift between each hourly metric's two latest models over the last week."""
    points, models = read_tables(spark, folder, "metric_points", "metric_models")
    features = build_features(
        points, [replace(OPS_HOURLY, score_max_n=UNLIMITED)], Stage.SCORE, RUN_TIME
    )
    return compute_version_drift(features, models)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the upper quantiles of each metric's historical scores."""
    return estimate_score_quantiles(read_table(spark, folder, "metric_scores"))
