"""Helpers for processing multiple batches, each with its own settings, in a single Spark plan."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.times import days_before, timestamp_literal
from spikewatch.functions.values import array_literal
from spikewatch.schemas import BATCH, NAME, TIMESTAMP
from spikewatch.settings import BatchSettings, Destination, Stage

Batches = Sequence[BatchSettings]

# Used when a run has no batches, so that its empty result still has the full schema.
_PLACEHOLDER_BATCHES = (BatchSettings(""),)


def batch_names(batches: Batches) -> list[str]:
    return [batch.metric_batch_name for batch in batches]


def group_by_destination(batches: Batches) -> dict[Destination, list[BatchSettings]]:
    groups = defaultdict(list)
    for batch in batches:
        groups[batch.destination].append(batch)
    return dict(groups)


def batch_rows(spark: SparkSession, batches: Batches) -> DataFrame:
    """Return a DataFrame of batch names, with one row per batch."""
    return spark.range(0, 1, 1, 1).select(
        F.explode(array_literal(batch_names(batches))).alias(BATCH)
    )


def batch_setting_column(
    batches: Batches,
    get_setting: Callable[[BatchSettings], Hashable],
    to_column: Callable[[Any], Column] = F.lit,
) -> Column:
    """Build a CASE expression that resolves a setting for each row's batch, with one branch per distinct value.

    Unlike a join, this adds no columns to the shuffled rows, and supports settings that Spark requires to be
    constants, such as window frame bounds.
    """
    names_by_value = defaultdict(list)
    for batch in batches or _PLACEHOLDER_BATCHES:
        names_by_value[get_setting(batch)].append(batch.metric_batch_name)
    most_common, *other_values = sorted(
        names_by_value, key=lambda value: -len(names_by_value[value])
    )
    column = to_column(most_common)
    for value in other_values:
        column = F.when(
            F.col(BATCH).isin(names_by_value[value]), to_column(value)
        ).otherwise(column)
    return column


def max_setting(batches: Batches, get_setting: Callable[[BatchSettings], int]) -> int:
    return max(map(get_setting, batches or _PLACEHOLDER_BATCHES))


def lookback_start(batches: Batches, stage: Stage, run_time: datetime) -> datetime:
    """Return the earliest timestamp that any of the batches reads in this stage."""
    return days_before(
        run_time, max_setting(batches, lambda batch: batch.limits(stage).lookback_days)
    )


def filter_to_lookback(
    points: DataFrame, batches: Batches, stage: Stage, run_time: datetime
) -> DataFrame:
    """Filter to each batch's points from its lookback start onward, with no upper bound. Drops null metric names."""
    batch_start = batch_setting_column(
        batches,
        lambda batch: lookback_start([batch], stage, run_time),
        timestamp_literal,
    )
    # The global bound is implied by the per-batch bounds, but can be pushed down to the file scan.
    global_start = timestamp_literal(lookback_start(batches, stage, run_time))
    timestamp = F.col(TIMESTAMP)
    return points.filter(
        F.col(BATCH).isin(batch_names(batches))
        & F.col(NAME).isNotNull()
        & (timestamp >= global_start)
        & (timestamp >= batch_start)
    )


def count_rows_by_series(df: DataFrame) -> DataFrame:
    return df.groupBy(NAME, BATCH).agg(F.count("*").alias("n_rows"))


def count_by_batch(
    spark: SparkSession,
    batches: Batches,
    series_counts: Mapping[tuple[str, str], DataFrame],
) -> DataFrame:
    """Count the series and rows per batch in each ``count_rows_by_series`` result. Batches with no rows get zero.

    Each key in ``series_counts`` gives the output column names for the series count and the row count.
    """
    combined = batch_rows(spark, batches)
    aggregations = []
    for (n_series_col, n_rows_col), counts in series_counts.items():
        combined = combined.unionByName(
            counts.select(BATCH, F.col("n_rows").alias(n_rows_col)),
            allowMissingColumns=True,
        )
        aggregations += [
            F.count(n_rows_col).alias(n_series_col),
            F.coalesce(F.sum(n_rows_col), F.lit(0)).alias(n_rows_col),
        ]
    return combined.groupBy(BATCH).agg(*aggregations)
