"""Train one Isolation Forest per series, in parallel across series.

The rows of a series are indexed in ``row_hash`` order, and each tree samples indices determined by the
seed, the metric name and the row count. A typical series has a few hundred rows and is trained in a single
task. For longer series, Spark fetches only the sampled rows, then scores all rows across multiple tasks
to compute the exact score range. Both paths produce the same model.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spikewatch.operators.batches import Batches, batch_setting_column
from spikewatch.operators.features import FeatureSet
from spikewatch.operators.forest import Forest, sample_indices, grow_forest
from spikewatch.operators.model_layouts import serialize_forest_compact
from spikewatch.operators.quantiles import compute_skewed_score_range
from spikewatch.operators.scoring import (
    to_feature_matrix,
    try_score_rows,
    with_probabilities,
)
from spikewatch.operators.skew import get_rows_per_part
from spikewatch.schemas import BATCH, NAME, TIMESTAMP, Schema, to_ddl
from spikewatch.settings import ForestParams
from spikewatch.sources.scratch import materialize

# Maximum series length for one task, in parts. Twice the skew threshold, so sampling misses no long series.
_MAX_PARTS_PER_TASK = 4

_FIT_STATS_SCHEMA = {
    "n_train": "bigint",
    "score_min": "double",
    "score_max": "double",
    "threshold": "double",
}
_SCORE_SCHEMA = dict.fromkeys(
    ("mean_path_length", "raw_score", "score_min", "score_max"), "double"
)
_FOREST_SCHEMA = {
    "feature_names": "array<string>",
    "n_trees": "int",
    "sample_size": "int",
    "packed_nodes": "binary",
    "fit_seconds": "double",
}

SeriesFunction = Callable[[pa.Table], Mapping[str, Sequence]]


def fit_models(
    features: FeatureSet, batches: Batches, trained_at: Column, seed: int = 0
) -> DataFrame:
    """Return one fitted model row per series. For a given seed, a model depends only on its metric name and rows."""
    models = _fit_all_series(features, batches, seed).withColumn(
        "trained_at", trained_at
    )
    return models.withColumn(
        "model_id",
        F.expr(f"shiftrightunsigned(xxhash64({NAME}, trained_at, packed_nodes), 1)"),
    )


def fit_and_score(
    features: FeatureSet, batches: Batches, carry: Sequence[str], seed: int = 0
) -> DataFrame:
    """Fit models as in ``fit_models`` and score the training rows, without shuffling the forests.

    The output contains the keys, the ``carry`` pass-through columns, the scores, and the model's ``n_train``,
    ``score_min``, ``score_max`` and ``threshold``.
    """
    fitter = _SeriesFitter.of(features, batches, seed)
    short_series, long_series = split_by_length(features)
    carry_schema = dict(features.rows.select(*carry).dtypes)
    output_schema = {**carry_schema, "raw_score": "double", **_FIT_STATS_SCHEMA}
    scored = apply_per_series(
        short_series, partial(fitter.scored_rows, carry=carry), output_schema, carry
    )
    if long_series is not None:
        models = materialize(_fit_long_series(long_series, batches, seed))
        fit_stats = models.select(*long_series.keys, "n_train", "threshold")
        long_scored = long_series.salting.join(
            score_with_series_models(long_series, models),
            fit_stats,
            on=long_series.keys,
        )
        scored = scored.unionByName(long_scored.select(*scored.columns))
    return with_probabilities(scored)


def fit_and_score_unseen(
    training: FeatureSet, unseen: FeatureSet, batches: Batches, seed: int = 0
) -> DataFrame:
    """Fit models as in ``fit_models`` and score the ``unseen`` rows of each fitted series with its model.

    Both feature sets must have the same keys and features. Each forest is used in the task that trained it,
    then discarded. Only forests of skewed metrics are transferred, since their rows are scored across tasks.
    """
    columns = [*unseen.rows.columns, *_SCORE_SCHEMA]
    scored_dfs = []
    if skewed_name_dfs := [
        fs.salting.parts.select(NAME)
        for fs in (training, unseen)
        if fs.salting.is_needed
    ]:
        skewed_names = F.broadcast(reduce(DataFrame.union, skewed_name_dfs))
        feature_sets = (training.materialized(), unseen.materialized())
        skewed_training, skewed_unseen = (
            fs.with_rows(fs.rows.join(skewed_names, NAME, "left_semi"))
            for fs in feature_sets
        )
        scored_dfs.append(
            score_with_series_models(
                skewed_unseen, _fit_all_series(skewed_training, batches, seed)
            ).where("raw_score IS NOT NULL")
        )
        training, unseen = (
            fs.with_rows(fs.rows.join(skewed_names, NAME, "left_anti"))
            for fs in feature_sets
        )

    carry_schema = dict(unseen.rows.drop(*unseen.keys).dtypes)
    combined = training.rows.unionByName(
        unseen.rows.withColumn("_is_unseen", F.lit(True)), allowMissingColumns=True
    )
    score_unseen = partial(
        _SeriesFitter.of(training, batches, seed).unseen_rows, carry=list(carry_schema)
    )
    scored_dfs.append(
        apply_per_series(
            training.with_rows(combined),
            score_unseen,
            carry_schema | _SCORE_SCHEMA,
            [*carry_schema, "_is_unseen"],
        )
    )
    return with_probabilities(
        reduce(DataFrame.union, (df.select(*columns) for df in scored_dfs))
    )


def split_by_length(features: FeatureSet) -> tuple[FeatureSet, FeatureSet | None]:
    """Split into series short enough for one task and longer series (None if there are none)."""
    if not features.salting.is_needed:
        return features, None
    features = features.materialized()
    max_rows = _MAX_PARTS_PER_TASK * get_rows_per_part(features.rows.sparkSession)
    long_series_keys = materialize(
        features.rows.groupBy(*features.keys)
        .count()
        .where(f"count > {max_rows}")
        .drop("count")
    )
    if long_series_keys.isEmpty():
        return features, None
    join = partial(
        features.salting.join, features.rows, long_series_keys, on=features.keys
    )
    return features.with_rows(join("left_anti")), features.with_rows(join("left_semi"))


def fit_forests_from_samples(
    features: FeatureSet, batches: Batches, seed: int
) -> DataFrame:
    """Fit the same forests as ``fit_models``, without their score range, for series of any length.

    Each task receives only the rows sampled by at least one tree, bounded by the forest's maximum leaf count.
    """
    fitter = _SeriesFitter.of(features, batches, seed)
    return apply_per_series(
        features.with_rows(_select_sampled_rows(features, fitter)),
        fitter.forest_row,
        _FOREST_SCHEMA,
        ["n_train"],
    )


def score_with_series_models(features: FeatureSet, models: DataFrame) -> DataFrame:
    """Run ``try_score_rows`` with each series' own model, even when batches share a metric name."""
    join_keys = [key for key in features.keys if key != BATCH] + ["_owner"]
    keyed_features = features.with_rows(
        features.rows.withColumn("_owner", F.col(BATCH))
    )
    return try_score_rows(
        keyed_features, models.withColumn("_owner", F.col(BATCH)), join_keys
    )


def apply_per_series(
    features: FeatureSet,
    func: SeriesFunction,
    output_schema: Schema,
    input_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each series' keys, ``input_cols`` and ``_vector``, with rows ordered by ``row_hash``.

    Returns the key columns and the columns in ``output_schema``.
    """
    (numeric_features, flags), is_flag = features.packed_vector(), np.array(
        features.is_flag()
    )

    def unpack_features(series: pa.Table) -> pa.Table:
        matrix = np.empty((len(series), len(is_flag)))
        matrix[:, ~is_flag] = to_feature_matrix(series["_numbers"])
        matrix[:, is_flag] = (
            series["_flags"].to_numpy()[:, None] >> np.arange(is_flag.sum())
        ) & 1
        return series.append_column(
            "_vector", pa.FixedSizeListArray.from_arrays(matrix.ravel(), len(is_flag))
        )

    packed_cols = (
        numeric_features.alias("_numbers"),
        flags.alias("_flags"),
        F.expr(features.row_hash).alias("_hash"),
    )
    # The rows are small but expensive to process, so Spark must not coalesce the partitions by size.
    # Repartitioning by all keys would not prevent that: Spark skips it after a window over the same keys.
    rows = (
        features.rows.repartition(features.task_count(), NAME)
        .sortWithinPartitions(*features.keys)
        .select(*features.keys, *input_cols, *packed_cols)
    )
    return _apply_by_keys(
        rows,
        features.keys,
        lambda series: func(unpack_features(series.sort_by("_hash"))),
        output_schema,
    )


def fit_forest(
    matrix: np.ndarray,
    metric_name: str,
    params: ForestParams,
    seed: int,
    n_rows: int | None = None,
) -> tuple[Forest, np.ndarray | None]:
    """Run ``grow_forest`` on a series. If its full length ``n_rows`` is given, ``matrix`` holds only the sampled rows."""
    samples, rng = _draw_samples(metric_name, params, seed, n_rows or len(matrix))
    if n_rows:
        samples = np.unique(samples).searchsorted(samples)
    return grow_forest(matrix, samples, rng, params.features_per_tree(matrix.shape[1]))


def _draw_samples(
    metric_name: str, params: ForestParams, seed: int, n_rows: int
) -> tuple[np.ndarray, np.random.Generator]:
    """Return each tree's sampled row indices and the random generator used for the rest of training."""
    seed = seed if params.random_state is None else params.random_state
    entropy = hashlib.blake2b(f"{seed}:{metric_name}".encode(), digest_size=16).digest()
    rng = np.random.default_rng(int.from_bytes(entropy))
    return (
        sample_indices(
            rng,
            params.n_estimators,
            n_rows,
            params.sample_size(n_rows),
            params.bootstrap,
        ),
        rng,
    )


@dataclass(frozen=True)
class _SeriesFitter:
    """Fits a series within a task, using the forest parameters and feature offsets of its batch."""

    params: Mapping[str, ForestParams]
    offsets: Mapping[str, Mapping[str, int]]
    seed: int

    @classmethod
    def of(cls, features: FeatureSet, batches: Batches, seed: int) -> _SeriesFitter:
        return cls(
            {batch.metric_batch_name: batch.forest_params() for batch in batches},
            features.offsets(),
            seed,
        )

    def model_row(self, series: pa.Table) -> dict[str, Sequence]:
        start_time = time.perf_counter()
        forest, _, fit_stats = self._fit(series)
        return self._described(series, forest, start_time) | {
            name: [value] for name, value in fit_stats.items()
        }

    def scored_rows(
        self, series: pa.Table, carry: Sequence[str]
    ) -> dict[str, Sequence]:
        _, scores, fit_stats = self._fit(series)
        stats_columns = {
            name: np.full(len(series), value) for name, value in fit_stats.items()
        }
        rows = series.select(carry).append_column("raw_score", pa.array(scores))
        if TIMESTAMP in carry:
            # Downstream windows over a series use this order, and Spark sorts presorted rows in a single pass.
            rows = rows.sort_by([(TIMESTAMP, "descending")])
        return dict(zip(rows.column_names, rows.columns)) | stats_columns

    def unseen_rows(
        self, series: pa.Table, carry: Sequence[str]
    ) -> dict[str, Sequence]:
        training = series.filter(series["_is_unseen"].is_null())
        unseen = series.filter(series["_is_unseen"])
        if not (len(training) and len(unseen)):
            return {name: [] for name in (*carry, *_SCORE_SCHEMA)}
        forest, _, fit_stats = self._fit(training)
        path_lengths = forest.mean_path_lengths(self._matrix(unseen))
        bounds = (
            np.full(len(unseen), fit_stats[name]) for name in ("score_min", "score_max")
        )
        return {name: unseen[name] for name in carry} | dict(
            zip(_SCORE_SCHEMA, (path_lengths, forest.raw_scores(path_lengths), *bounds))
        )

    def drawn_places(self, ranges: pa.Table) -> dict[str, Sequence]:
        """Return the hash range of each sampled row and its zero-based offset within that range."""
        ranges = ranges.sort_by("_range")
        range_starts = np.append(0, np.cumsum(ranges["size"]))
        row_indices = np.unique(
            _draw_samples(*self._settings(ranges), int(range_starts[-1]))[0]
        )
        range_indices = range_starts.searchsorted(row_indices, "right") - 1
        n_train = np.full(len(row_indices), range_starts[-1])
        return {
            "_range": ranges["_range"].take(range_indices),
            "_place": row_indices - range_starts[range_indices],
            "n_train": n_train,
        }

    def forest_row(self, sampled_rows: pa.Table) -> dict[str, Sequence]:
        start_time = time.perf_counter()
        forest, _ = fit_forest(
            self._matrix(sampled_rows),
            *self._settings(sampled_rows),
            n_rows=sampled_rows["n_train"][0].as_py(),
        )
        return self._described(sampled_rows, forest, start_time)

    def _fit(self, series: pa.Table) -> tuple[Forest, np.ndarray, dict[str, float]]:
        matrix, (name, params, seed) = self._matrix(series), self._settings(series)
        forest, path_lengths = fit_forest(matrix, name, params, seed)
        scores = forest.raw_scores(
            forest.mean_path_lengths(matrix) if path_lengths is None else path_lengths
        )
        score_min, score_max, threshold = np.quantile(
            scores, [0, 1, 1 - params.contamination]
        ).tolist()
        return (
            forest,
            scores,
            dict(
                zip(_FIT_STATS_SCHEMA, (len(series), score_min, score_max, threshold))
            ),
        )

    def _settings(self, series: pa.Table) -> tuple[str, ForestParams, int]:
        return series[NAME][0].as_py(), self.params[series[BATCH][0].as_py()], self.seed

    def _matrix(self, series: pa.Table) -> np.ndarray:
        return to_feature_matrix(series["_vector"])[
            :, list(self.offsets[series[BATCH][0].as_py()].values())
        ]

    def _described(
        self, series: pa.Table, forest: Forest, start_time: float
    ) -> dict[str, Sequence]:
        feature_names = list(self.offsets[series[BATCH][0].as_py()])
        values = (
            feature_names,
            forest.n_trees,
            forest.sample_size,
            serialize_forest_compact(forest),
            time.perf_counter() - start_time,
        )
        return {name: [value] for name, value in zip(_FOREST_SCHEMA, values)}


def _fit_all_series(features: FeatureSet, batches: Batches, seed: int) -> DataFrame:
    short_series, long_series = split_by_length(features)
    models = apply_per_series(
        short_series,
        _SeriesFitter.of(features, batches, seed).model_row,
        _FIT_STATS_SCHEMA | _FOREST_SCHEMA,
    )
    return (
        models
        if long_series is None
        else models.unionByName(_fit_long_series(long_series, batches, seed))
    )


def _fit_long_series(features: FeatureSet, batches: Batches, seed: int) -> DataFrame:
    forests = materialize(fit_forests_from_samples(features, batches, seed))
    quantile = batch_setting_column(
        batches, lambda batch: 1 - batch.forest_params().contamination
    )
    fit_stats = compute_skewed_score_range(
        score_with_series_models(features, forests), features.keys, quantile
    ).toDF(*features.keys, *_FIT_STATS_SCHEMA)
    return forests.join(fit_stats, list(features.keys))


def _select_sampled_rows(features: FeatureSet, fitter: _SeriesFitter) -> DataFrame:
    """Select the rows sampled by at least one tree of their series, with the series length as ``n_train``.

    Row hashes are bucketed uniformly into ranges of about one part each. The range sizes determine which
    range contains a sampled index, so no task has to scan more than one range to locate it.
    """
    keys = list(features.keys)
    range_keys = [*features.keys, "_range"]
    values = F.first(F.struct(*features.rows.drop(*keys).columns)).alias("_values")
    grouped_by_hash = features.rows.groupBy(
        *keys, F.expr(features.row_hash).alias("_hash")
    )
    deduplicated = materialize(
        grouped_by_hash.agg(values, F.count("*").alias("_copies"))
    )
    n_ranges = F.ceil(
        F.count("*") / get_rows_per_part(deduplicated.sparkSession)
    ).alias("_n_ranges")
    bucketed = features.salting.join(
        deduplicated, deduplicated.groupBy(*keys).agg(n_ranges), on=keys
    )
    bucketed = bucketed.withColumn(
        "_range", F.expr("shiftright(shiftright(_hash, 32) * _n_ranges, 32)")
    )

    range_sizes = bucketed.groupBy(*range_keys).agg(F.sum("_copies").alias("size"))
    sampled_offsets = _apply_by_keys(
        range_sizes,
        keys,
        fitter.drawn_places,
        dict.fromkeys(("_range", "_place", "n_train"), "bigint"),
    )
    start_offset = F.sum("_copies").over(
        Window.partitionBy(*range_keys).orderBy("_hash")
    ) - F.col("_copies")
    # In the sorted union, each sampled offset follows the row whose duplicates span that offset.
    fill_window = Window.partitionBy(*range_keys).orderBy(
        "_place", F.asc_nulls_first("n_train")
    )
    return (
        bucketed.select(*range_keys, start_offset.alias("_place"), "_values")
        .unionByName(sampled_offsets, allowMissingColumns=True)
        .withColumn("_values", F.last("_values", ignorenulls=True).over(fill_window))
        .where("n_train IS NOT NULL")
        .select(*keys, "n_train", "_values.*")
    )


def _apply_by_keys(
    rows: DataFrame, keys: Sequence[str], func: SeriesFunction, output_schema: Schema
) -> DataFrame:
    schema = StructType.fromDDL(
        to_ddl({**dict(rows.select(*keys).dtypes), **output_schema})
    )
    # Spark passes timestamps tagged with the session time zone, but expects them back tagged as UTC.
    arrow_schema = to_arrow_schema(schema)

    def apply_to_group(series: pa.Table) -> pa.Table:
        result = func(series)
        first_row_indices = np.zeros(len(result[next(iter(output_schema))]), np.intp)
        return pa.table(
            {**{key: series[key].take(first_row_indices) for key in keys}, **result},
            schema=arrow_schema,
        )

    return rows.groupBy(*keys).applyInArrow(apply_to_group, schema)
