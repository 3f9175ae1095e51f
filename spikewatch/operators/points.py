"""Normalize rows from any source to the four-column metric point schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.parsing import is_blank, parse_decimal, parse_timestamp
from spikewatch.functions.values import finite_or_null, all_not_null, finite_or_zero
from spikewatch.schemas import (
    BATCH,
    FEED_SCHEMA,
    NAME,
    TIMESTAMP,
    VALUE,
    require_columns,
    require_types,
)

POINT_KEY = (BATCH, NAME, TIMESTAMP)


def unpivot_to_points(
    df: DataFrame, timestamp: Column, name_prefix: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Unpivot each row into one point per entry of ``values``, named ``name_prefix`` followed by the entry's key."""
    point_structs = (
        F.struct(
            F.concat(name_prefix, F.lit(suffix)).alias(NAME),
            value.cast("double").alias(VALUE),
        )
        for suffix, value in values.items()
    )
    return df.select(timestamp.alias(TIMESTAMP), F.inline(F.array(*point_structs)))


def union_into_batch(batch_name: str, *dfs: DataFrame) -> DataFrame:
    """Union DataFrames of timestamp, name and value into one batch. Values that are not finite numbers become 0.0."""
    return reduce(DataFrame.union, (_normalize_points(df, batch_name) for df in dfs))


def clean_points(points: DataFrame) -> DataFrame:
    """Drop points with a null batch, name or timestamp, and replace NaN and infinite values with null."""
    return points.filter(all_not_null(*POINT_KEY)).select(
        TIMESTAMP, BATCH, NAME, finite_or_null(VALUE).alias(VALUE)
    )


def parse_valid_feed_rows(feed: DataFrame) -> DataFrame:
    """Return the valid feed rows with timestamp and value parsed. Unparseable values become 0.0."""
    parsed_cols = {
        TIMESTAMP: parse_timestamp(TIMESTAMP),
        VALUE: finite_or_zero(parse_decimal(VALUE)),
    }
    return (
        _with_rejection_reason(feed)
        .filter("reason IS NULL")
        .drop("reason")
        .withColumns(parsed_cols)
    )


def get_rejected_feed_rows(feed: DataFrame) -> DataFrame:
    """Return the feed rows that fail validation, unchanged, with a rejection ``reason``."""
    return _with_rejection_reason(feed).filter("reason IS NOT NULL")


def get_latest_restatements(valid_rows: DataFrame) -> DataFrame:
    """Deduplicate points, keeping the most recently loaded value for each."""
    latest_value = F.max_by(VALUE, F.struct("loaded_at", "feed_id"))
    return valid_rows.groupBy(TIMESTAMP, BATCH, NAME).agg(latest_value.alias(VALUE))


def _normalize_points(df: DataFrame, batch_name: str) -> DataFrame:
    source_label = f"the result for batch {batch_name}"
    require_columns(df, (TIMESTAMP, NAME, VALUE), source_label)
    if (TIMESTAMP, "timestamp_ntz") in df.dtypes:
        df = df.withColumn(
            TIMESTAMP, F.expr(f"CAST(concat({TIMESTAMP}, 'Z') AS TIMESTAMP_LTZ)")
        )
    require_types(df, {TIMESTAMP: "timestamp", NAME: "string"}, source_label)
    return df.select(
        TIMESTAMP,
        F.lit(batch_name).alias(BATCH),
        NAME,
        finite_or_zero(F.col(VALUE)).alias(VALUE),
    )


def _with_rejection_reason(feed: DataFrame) -> DataFrame:
    require_types(feed, FEED_SCHEMA, "the feed")
    reason = (
        F.when(parse_timestamp(TIMESTAMP).isNull(), "invalid_timestamp")
        .when(is_blank(BATCH), "blank_batch_name")
        .when(is_blank(NAME), "blank_metric_name")
    )
    return feed.select(*FEED_SCHEMA, reason.alias("reason"))
