"""Feature sets for training and scoring, using built-in features or a batch's custom query."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame

from spikewatch.operators.batches import Batches
from spikewatch.operators.features import FeatureSet, build_features
from spikewatch.settings import BatchSettings, Stage
from spikewatch.sources.user_query import build_query_parameters, run_user_query


def build_feature_sets(
    points: DataFrame, batches: Batches, stage: Stage, run_time: datetime
) -> Iterator[FeatureSet]:
    """Yield one feature set for all batches with built-in features, then one per batch with a ``feature_query``."""
    custom_batches = [batch for batch in batches if batch.feature_query]
    if len(custom_batches) < len(batches) or not batches:
        yield build_features(
            points,
            [batch for batch in batches if not batch.feature_query],
            stage,
            run_time,
        )
    for batch in custom_batches:
        yield build_custom_features(points, batch, stage, run_time)


def build_custom_features(
    points: DataFrame, batch: BatchSettings, stage: Stage, run_time: datetime
) -> FeatureSet:
    """Run the batch's ``feature_query`` against the ``metric_points`` table."""
    parameters = build_query_parameters(batch, stage, run_time)
    query_result = run_user_query(
        points.sparkSession,
        batch.feature_query,
        {"metric_points": points},
        run_time,
        parameters,
    )
    return FeatureSet.from_columns(query_result, batch.metric_batch_name)
