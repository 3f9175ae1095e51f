"""The training job."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spikewatch.functions.times import timestamp_literal
from spikewatch.jobs.feature_sets import build_feature_sets
from spikewatch.operators.batches import Batches, batch_rows, batch_setting_column
from spikewatch.operators.features import FeatureSet
from spikewatch.operators.models import to_portable_format
from spikewatch.operators.training import fit_models
from spikewatch.schemas import BATCH, NAME
from spikewatch.settings import BatchSettings, Stage
from spikewatch.sources.model_store import ModelStore
from spikewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def train(
    points: DataFrame,
    warehouse: Warehouse,
    batches: Batches,
    run_time: datetime,
    seed: int = 0,
) -> DataFrame:
    """Fit and publish a model for every fresh metric in the batches, and return the stored models.

    Each model records its training row count and fit time. Invalid model settings fail the run.
    """
    return publish_models(
        build_feature_sets(points, batches, Stage.TRAIN, run_time),
        warehouse,
        batches,
        run_time,
        seed,
    )


def publish_models(
    feature_sets: Iterable[FeatureSet],
    warehouse: Warehouse,
    batches: Batches,
    run_time: datetime,
    seed: int = 0,
) -> DataFrame:
    """Fit and publish models from precomputed feature sets. See ``train``."""
    model_dfs = (
        fit_models(features, batches, timestamp_literal(run_time), seed)
        for features in feature_sets
    )
    totals = Observation()
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_train", "fit_seconds")
    )
    models = reduce(DataFrame.unionByName, model_dfs).observe(
        totals, F.count("*").alias("models"), *sums
    )
    version = warehouse.models.publish(models)
    log.info(
        "published %(models)d models, fitted on %(n_train)d rows in %(fit_seconds).1f task seconds",
        totals.get,
    )
    return warehouse.models.read(version)


def train_all(
    points: DataFrame,
    warehouse: Warehouse,
    batches: Batches,
    run_time: datetime,
    seed: int = 0,
) -> DataFrame:
    """Run ``train``, skipping and reporting batches with invalid model settings.

    Metric names trained in more than one batch are also reported.
    """
    invalid = [batch for batch in batches if batch.model_refusal()]
    models = train(
        points,
        warehouse,
        [batch for batch in batches if not batch.model_refusal()],
        run_time,
        seed,
    )
    errors = batch_rows(warehouse.spark, invalid).select(
        BATCH, batch_setting_column(invalid, BatchSettings.model_refusal)
    )
    duplicates = (
        models.groupBy(NAME)
        .count()
        .filter("count > 1")
        .select(NAME, F.lit("trained in more than one batch"))
    )
    warehouse.report("train", run_time, errors.union(duplicates))
    return models


def export_models(models: DataFrame, destination: ModelStore) -> DataFrame:
    """Publish models to a store in the portable format, and return the stored models."""
    return destination.read(destination.publish(to_portable_format(models)))
