"""Select, inspect and export stored models without running scoring."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.values import array_literal
from spikewatch.operators.batches import (
    Batches,
    count_rows_by_series,
    batch_setting_column,
)
from spikewatch.operators.features import FeatureSet
from spikewatch.operators.model_layouts import to_open_nodes, read_forest
from spikewatch.operators.skew import MAX_BROADCAST_ROWS
from spikewatch.schemas import (
    BATCH,
    MODELS_SCHEMA,
    NAME,
    PORTABLE_MODELS_SCHEMA,
    to_ddl,
)

# A metric's current model is the one that sorts highest by these columns. Only the model store sets ``version``.
RECENCY_COLUMNS = ("version", "trained_at", "model_id")


def with_model_columns(models: DataFrame) -> DataFrame:
    """Add any missing ``MODELS_SCHEMA`` columns as nulls. Accepts models in either layout."""
    missing_cols = [
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in MODELS_SCHEMA.items()
        if name not in models.columns
    ]
    return models.selectExpr("*", *missing_cols)


def with_model_age(models: DataFrame) -> DataFrame:
    """Add ``model_age``: 1 for each metric's current model, 2 for the previous one, and so on."""
    newest_first = Window.partitionBy(NAME).orderBy(*map(F.desc, RECENCY_COLUMNS))
    return with_model_columns(models).withColumn(
        "model_age", F.row_number().over(newest_first)
    )


def get_current_models(models: DataFrame) -> DataFrame:
    return with_model_age(models).filter("model_age = 1").drop("model_age")


def select_required_models(models: DataFrame, df: DataFrame, age: int = 1) -> DataFrame:
    """Return the model with the given ``model_age`` (the current one by default) for each metric in ``df``.

    Selection uses only metadata columns. Versions with no selected model are pruned, and other unselected
    models are filtered out at the scan. A shuffle join is used only if the selection is too large to broadcast.
    """
    models = with_model_columns(models).withColumn(
        "_identity", F.xxhash64(NAME, *RECENCY_COLUMNS)
    )
    candidates = models.select(NAME, *RECENCY_COLUMNS, "_identity").join(
        df.select(NAME).distinct(), NAME, "left_semi"
    )
    selected_keys = (
        with_model_age(candidates)
        .filter(F.col("model_age") == age)
        .select("_identity", "version")
    )
    collected_keys = selected_keys.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if len(collected_keys) <= MAX_BROADCAST_ROWS:
        selected_keys = F.broadcast(df.sparkSession.createDataFrame(collected_keys))
        versions = collected_keys["version"].unique()
    else:
        versions = selected_keys.select("version").distinct().toArrow()["version"]
    version_filter = F.isnull("version") | F.col("version").isin(
        versions.drop_null().to_pylist()
    )
    return (
        models.filter(version_filter)
        .join(selected_keys, "_identity", "left_semi")
        .drop("_identity")
    )


def describe_models(models: DataFrame) -> DataFrame:
    """Replace the tree columns with ``n_features``, ``n_trees`` and, for the open layout, ``n_nodes``."""
    size_cols = {
        "n_features": F.array_size("feature_names"),
        "n_trees": F.coalesce("n_trees", F.array_size(F.array_distinct("nodes.tree"))),
        "n_nodes": F.array_size("nodes.tree"),
    }
    return (
        with_model_columns(models).withColumns(size_cols).drop("nodes", "packed_nodes")
    )


def build_model_catalog(models: DataFrame) -> DataFrame:
    """Return each metric's current model summary and ``n_versions``, without shuffling tree data."""
    summaries = with_model_age(describe_models(models))
    return summaries.withColumn(
        "n_versions", F.count("*").over(Window.partitionBy(NAME))
    ).filter("model_age = 1")


def check_model_compatibility(
    features: FeatureSet, models: DataFrame, batches: Batches
) -> DataFrame:
    """Return each series' ``n_rows``, current ``model_id`` and, if it cannot be scored, the ``reason``."""
    available_features = batch_setting_column(
        batches,
        lambda batch: features.names.get(batch.metric_batch_name, ()),
        array_literal,
    )
    is_compatible = F.size(F.array_except("feature_names", available_features)) == 0
    return (
        count_rows_by_series(features.rows)
        .join(
            get_current_models(models).select(NAME, "model_id", "feature_names"),
            NAME,
            "left",
        )
        .select(
            BATCH,
            NAME,
            skip_reason(is_compatible).alias("reason"),
            "model_id",
            "n_rows",
        )
    )


def skip_reason(is_compatible: Column) -> Column:
    return F.when(F.col("model_id").isNull(), "no_model").when(
        ~is_compatible, "feature_mismatch"
    )


def to_portable_format(models: DataFrame) -> DataFrame:
    """Convert models to the open layout (one struct per node) for scorers that do not depend on this package."""
    metadata_cols = [name for name in PORTABLE_MODELS_SCHEMA if name != "nodes"]

    def expand_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, model in enumerate(batch.to_struct_array()):
                nodes = to_open_nodes(
                    read_forest(model), model["feature_names"].as_py()
                )
                nodes_col = pa.ListArray.from_arrays([0, len(nodes)], nodes)
                yield batch.slice(i, 1).select(metadata_cols).append_column(
                    "nodes", nodes_col
                )

    return (
        with_model_columns(models)
        .select(*PORTABLE_MODELS_SCHEMA, "packed_nodes")
        .mapInArrow(expand_nodes, to_ddl(PORTABLE_MODELS_SCHEMA))
    )
