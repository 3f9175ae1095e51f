"""Score feature rows with per-metric models.

Models are far too large to broadcast or to join onto rows. Instead, models and rows are co-partitioned
and sorted so that a metric's models directly precede its rows, with the current model last. Each task
then streams through its partition, holding one model and one Arrow record batch in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.values import anomaly_probability
from spikewatch.operators.features import FeatureSet
from spikewatch.operators.forest import Forest
from spikewatch.operators.model_layouts import read_forest
from spikewatch.operators.models import (
    RECENCY_COLUMNS,
    select_required_models,
    with_model_columns,
)
from spikewatch.operators.quantiles import (
    compute_skewed_score_range,
    compute_score_range,
)
from spikewatch.schemas import BATCH, NAME, TIMESTAMP, to_ddl

_MODEL_SCALAR_COLUMNS = (
    "model_id",
    "sample_size",
    "score_min",
    "score_max",
    "packed_nodes",
)
_MODEL_ARRAY_COLUMNS = ("feature_names", "nodes")
_SCORE_COLUMNS = ("mean_path_length", "raw_score", "score_min", "score_max")


def try_score_rows(
    features: FeatureSet, models: DataFrame, on: Sequence[str] = (NAME,)
) -> DataFrame:
    """Return every feature row with the ``model_id`` and scores from its current model.

    Features are matched by name. Scores are null if there is no model, or if the current model requires a
    feature that the row's batch does not compute; there is no fallback to an older model. All input models are
    shuffled, so filter a full model store with ``select_required_models`` first.
    """
    rows, salting = features.rows, features.salting
    models = with_model_columns(models).select(
        *on,
        F.struct(*RECENCY_COLUMNS).alias("_recency"),
        F.struct(*_MODEL_SCALAR_COLUMNS, *_MODEL_ARRAY_COLUMNS).alias("_model"),
    )
    # Use empty arrays for feature rows: Spark's Arrow writer takes quadratic time on consecutive null arrays.
    model_struct = F.struct(
        *(f"_model.{name}" for name in _MODEL_SCALAR_COLUMNS),
        *(
            F.coalesce(f"_model.{name}", F.array()).alias(name)
            for name in _MODEL_ARRAY_COLUMNS
        ),
    )
    partition_keys = [*on, *salting.columns]
    offsets = features.offsets()
    output_schema = (
        dict(rows.dtypes)
        | {"model_id": "bigint"}
        | dict.fromkeys(_SCORE_COLUMNS, "double")
    )
    scored = (
        salting.scatter(rows)
        .unionByName(salting.replicate(models), allowMissingColumns=True)
        .repartition(features.task_count(), *partition_keys)
        .sortWithinPartitions(*partition_keys, F.asc_nulls_first(BATCH), "_recency")
        .select(
            *rows.columns,
            model_struct.alias("_model"),
            features.vector().alias("_vector"),
        )
        .mapInArrow(
            lambda batches: _score_record_batches(batches, on, offsets),
            to_ddl(output_schema),
        )
    )
    return with_probabilities(scored)


def score_rows(
    features: FeatureSet, models: DataFrame, on: Sequence[str] = (NAME,)
) -> DataFrame:
    """Score rows with ``try_score_rows`` and drop those that cannot be scored."""
    return try_score_rows(features, models, on).filter("raw_score IS NOT NULL")


def with_probabilities(scored: DataFrame) -> DataFrame:
    probability = anomaly_probability(
        F.col("raw_score"), F.col("score_min"), F.col("score_max")
    )
    return scored.withColumn("prob_anomaly", probability).withColumn(
        "prob_normal", F.expr("1 - prob_anomaly")
    )


def filter_unscored(features: FeatureSet, scores: DataFrame) -> FeatureSet:
    """Keep only feature rows with no existing score for their metric name and timestamp."""
    scored_keys = scores.select(NAME, TIMESTAMP).distinct()
    return features.with_rows(
        features.rows.join(scored_keys, [NAME, TIMESTAMP], "left_anti")
    )


def recalibrate(
    features: FeatureSet, models: DataFrame, contamination: float
) -> DataFrame:
    """Recompute each current model's score range and threshold on the given feature rows."""
    features = features.materialized()
    scored = score_rows(features, select_required_models(models, features.rows))
    keys = [NAME, "model_id"]
    if features.salting.is_needed:
        return compute_skewed_score_range(scored, keys, F.lit(1 - contamination))
    return compute_score_range(scored, keys, 1 - contamination)


def compute_version_drift(features: FeatureSet, models: DataFrame) -> DataFrame:
    """Measure the drift in anomaly probability between each metric's current and previous model."""
    features = features.materialized()
    previous_models = select_required_models(models, features.rows, age=2)
    previous_scores = score_rows(features, previous_models).select(
        *features.rows.columns,
        F.col("model_id").alias("previous_model_id"),
        F.col("prob_anomaly").alias("previous"),
    )
    abs_change = F.abs(F.col("prob_anomaly") - F.col("previous"))
    return (
        score_rows(
            features.with_rows(previous_scores),
            select_required_models(models, previous_models),
        )
        .groupBy(NAME, "model_id", "previous_model_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("prob_anomaly").alias("mean_current"),
            F.avg("previous").alias("mean_previous"),
            F.avg(abs_change).alias("mean_abs_change"),
            F.max(abs_change).alias("max_abs_change"),
        )
    )


def to_feature_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length feature vectors to an (n_rows, n_features) matrix, with nulls as NaN."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def _score_record_batches(
    batches: Iterator[pa.RecordBatch],
    on: Sequence[str],
    offsets: Mapping[str, Mapping[str, int]],
) -> Iterator[pa.RecordBatch]:
    """Score sorted Arrow record batches, treating rows with a null batch name as models."""
    model = model_key = forest = None
    for batch in filter(len, batches):
        vectors = to_feature_matrix(batch["_vector"])
        model_ids = np.full(len(batch), None)
        scores = np.full((len(_SCORE_COLUMNS), len(batch)), np.nan)
        for start, stop, (*key, batch_name) in _iter_key_groups(
            batch.select([*on, BATCH])
        ):
            if batch_name is None:
                model, model_key, forest = batch["_model"][stop - 1], key, None
            elif key == model_key:
                model_ids[start:stop] = model["model_id"].as_py()
                feature_indices = [
                    offsets[batch_name].get(name)
                    for name in model["feature_names"].as_py()
                ]
                if None not in feature_indices:
                    forest = forest or read_forest(model)
                    scores[:, start:stop] = _score_matrix(
                        model, forest, vectors[start:stop, feature_indices]
                    )
        scored = batch.drop_columns(["_model", "_vector"]).append_column(
            "model_id", pa.array(model_ids, pa.int64())
        )
        for name, values in zip(_SCORE_COLUMNS, scores):
            scored = scored.append_column(name, pa.array(values, mask=np.isnan(values)))
        yield scored.filter(batch[BATCH].is_valid())


def _score_matrix(
    model: pa.StructScalar, forest: Forest, matrix: np.ndarray
) -> Sequence[np.ndarray]:
    path_lengths = forest.mean_path_lengths(matrix)
    return np.broadcast_arrays(
        path_lengths,
        forest.raw_scores(path_lengths),
        model["score_min"].as_py(),
        model["score_max"].as_py(),
    )


def _iter_key_groups(keys: pa.RecordBatch) -> Iterator[tuple[int, int, tuple]]:
    """Yield ``(start, stop, key)`` for each run of consecutive rows with the same key."""
    codes = np.array(
        [
            pc.dictionary_encode(column, null_encoding="encode").indices
            for column in keys.columns
        ]
    )
    starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
    for (start, stop), row in zip(
        pairwise([*starts.tolist(), len(keys)]), keys.take(starts).to_pylist()
    ):
        yield start, stop, tuple(row.values())
