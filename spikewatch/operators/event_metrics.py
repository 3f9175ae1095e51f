"""Metrics computed from raw events. Each is timestamped with the end of its period.

The hourly, trailing and daily metrics also support streaming input. All aggregations combine map-side, so
skew in app names or event IDs adds no extra cost.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    to_micros,
    period_end,
    period_index,
    period_start,
    shift_timestamp,
)
from spikewatch.functions.values import all_not_null, divide_or_zero
from spikewatch.operators.points import unpivot_to_points
from spikewatch.operators.quantiles import QUANTILE_ACCURACY
from spikewatch.schemas import NAME, TIMESTAMP

# Maps each traffic metric's name suffix to the event type it counts.
TRAFFIC_METRICS = {".fe_pageviews_last1h": "pageview", ".be_events_last1h": "api_call"}
# Delay between the end of an hour and its scheduled ingest run.
RUN_DELAY = 5 * MINUTE
# 2^13 registers give distinct counts a standard error of about 1%.
_SKETCH_PRECISION = 13
# Number of consecutive sliding windows that share one streaming state entry.
_WINDOWS_PER_BLOCK = 4


def hourly_metrics(events: DataFrame) -> DataFrame:
    """Count page views and API calls per app, for each hour in which the app had any event."""
    return trailing_metrics(events, step=HOUR)


def trailing_metrics(events: DataFrame, step: timedelta = 15 * MINUTE) -> DataFrame:
    """Count page views and API calls per app over a one-hour window that slides by ``step``."""
    counts = [
        _count_event_type(event_type).alias(event_type)
        for event_type in TRAFFIC_METRICS.values()
    ]
    df = _deduplicate_events(events, "event_type")
    values = {
        suffix: F.col(event_type) for suffix, event_type in TRAFFIC_METRICS.items()
    }
    if step < HOUR and events.isStreaming:
        return unpivot_to_points(
            _count_sliding_windows(df, step), F.col("end"), F.col("app_name"), values
        )
    if step < HOUR:
        # Windows overlap, so pre-aggregate events into buckets between window boundaries and replicate only the counts.
        grain = math.gcd(to_micros(HOUR), to_micros(step)) * MICROSECOND
        buckets = df.groupBy(
            "app_name",
            period_start(period_index("event_ts", grain), grain).alias("event_ts"),
        )
        # Repartition by app and day so that the replicated counts combine map-side before the next shuffle.
        df = buckets.agg(*counts).repartition("app_name", period_index("event_ts", DAY))
        counts = [
            F.sum(event_type).alias(event_type)
            for event_type in TRAFFIC_METRICS.values()
        ]
    windows = df.groupBy("app_name", _event_time_window(HOUR, step)).agg(*counts)
    return unpivot_to_points(windows, F.col("window.end"), F.col("app_name"), values)


def daily_metrics(events: DataFrame) -> DataFrame:
    """Compute sign-ups, churn, their ratio and revenue per app, for each day on which the app had any event."""
    daily = (
        _deduplicate_events(events, "event_type", "amount_cents")
        .groupBy("app_name", _event_time_window(DAY, DAY))
        .agg(
            _count_event_type("signup").alias("signups"),
            _count_event_type("churn").alias("churn"),
            F.expr(
                "sum(if(event_type = 'purchase', CAST(amount_cents AS DECIMAL(20, 0)), NULL)) AS cents"
            ),
        )
    )
    values = {
        ".user_signups_last24h": F.col("signups"),
        ".user_churn_last24h": F.col("churn"),
        ".sales_revenue_last24h": F.col("cents") / 100,
        ".user_signup_churn_ratio_last24h": divide_or_zero(
            F.col("signups"), F.col("churn")
        ),
    }
    return unpivot_to_points(daily, F.col("window.end"), F.col("app_name"), values)


def latency_metrics(
    events: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate daily API call latency percentiles per app."""
    estimates = F.percentile_approx(
        "latency_ms",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    daily = (
        _deduplicate_events(
            events.filter("event_type = 'api_call' AND latency_ms IS NOT NULL"),
            "latency_ms",
        )
        .groupBy("app_name", _event_time_window(DAY, DAY))
        .agg(estimates.alias("estimates"))
    )
    values = {
        f".latency_p{percentile}_last24h": F.col("estimates")[i]
        for i, percentile in enumerate(percentiles)
    }
    return unpivot_to_points(daily, F.col("window.end"), F.col("app_name"), values)


def active_user_metrics(events: DataFrame) -> DataFrame:
    """Estimate each app's distinct users over the trailing 24 hours, sampled hourly.

    Events are reduced to one HyperLogLog sketch per app and hour, and only sketches are shuffled. Sketches
    are repartitioned by app before being exploded into their 24 windows, to avoid shuffling the copies.
    """
    windows = (
        events.filter(all_not_null("event_ts", "app_name", "user_id"))
        .groupBy(period_index("event_ts", HOUR).alias("hour"), "app_name")
        .agg(F.hll_sketch_agg("user_id", _SKETCH_PRECISION).alias("users"))
        .repartition("app_name")
        .withColumn("sample", F.expr("explode(sequence(hour + 1, hour + 24))"))
        .groupBy("sample", "app_name")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))
    )
    values = {".active_users_last24h": F.col("users")}
    return unpivot_to_points(
        windows, period_start(F.col("sample"), HOUR), F.col("app_name"), values
    )


def per_user_metrics(site_events: DataFrame) -> DataFrame:
    """Compute the daily event count and total value per user. Produces a large number of short series."""
    daily = (
        site_events.filter(all_not_null("ts", "user_id"))
        .groupBy("user_id", period_end("ts", DAY).alias(TIMESTAMP))
        .agg(F.count("*").alias("events"), F.sum("value").alias("value"))
    )
    values = {".events_last24h": F.col("events"), ".value_last24h": F.col("value")}
    return unpivot_to_points(
        daily, F.col(TIMESTAMP), F.expr("concat('user_', user_id)"), values
    )


def hourly_counts(
    df: DataFrame, time_col: str, group_col: str, prefix: str, suffix: str
) -> DataFrame:
    """Count rows per hour for each value of ``group_col``, as metrics named ``<prefix><value><suffix>``."""
    hourly = (
        df.filter(all_not_null(time_col, group_col))
        .groupBy(group_col, period_end(time_col, HOUR).alias(TIMESTAMP))
        .count()
    )
    return unpivot_to_points(
        hourly,
        F.col(TIMESTAMP),
        F.concat(F.lit(prefix), group_col),
        {suffix: F.col("count")},
    )


def is_received_before_run(delay: timedelta = RUN_DELAY) -> Column:
    """Check whether an event was received before the ingest run for its hour."""
    return F.col("received_ts") < shift_timestamp(period_end("event_ts", HOUR), delay)


def find_late_restatements(
    events: DataFrame, delay: timedelta = RUN_DELAY
) -> DataFrame:
    """Find hourly points that scheduled ingest undercounted due to late events, and when their last event arrived."""
    suffixes = F.create_map(
        *(
            F.lit(text)
            for suffix, event_type in TRAFFIC_METRICS.items()
            for text in (event_type, suffix)
        )
    )
    return (
        _deduplicate_events(
            events.filter(F.col("event_type").isin(*TRAFFIC_METRICS.values())),
            "event_type",
            "received_ts",
        )
        .withColumn(NAME, F.concat("app_name", suffixes[F.col("event_type")]))
        .groupBy(period_end("event_ts", HOUR).alias(TIMESTAMP), NAME)
        .agg(
            F.count_if(is_received_before_run(delay))
            .cast("double")
            .alias("value_as_run"),
            F.count("*").cast("double").alias("value_final"),
            F.max("received_ts").alias("settled_at"),
        )
        .filter("value_as_run != value_final")
    )


def _deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate events and drop those without a timestamp or app. Assumes rows sharing an ``event_id`` are identical."""
    valid_events = events.filter(all_not_null("event_ts", "app_name")).select(
        "event_id", "event_ts", "app_name", *columns
    )
    # Streaming stores the deduplication key in state, so keep it small. In batch mode, comparing all columns is fastest.
    return (
        valid_events.dropDuplicates(["event_id", "event_ts"])
        if events.isStreaming
        else valid_events.distinct()
    )


def _count_sliding_windows(events: DataFrame, step: timedelta) -> DataFrame:
    """Return the ``end`` time and traffic counts of each app's non-empty one-hour windows, sliding by ``step``.

    Consecutive windows mostly overlap, so grouping them into blocks means far fewer state updates per event.
    """
    block = _event_time_window(
        HOUR + (_WINDOWS_PER_BLOCK - 1) * step, _WINDOWS_PER_BLOCK * step
    )
    offset = F.unix_micros("event_ts") - F.unix_micros("window.start")
    event_types = TRAFFIC_METRICS.values()
    aggregations = []
    windows = []
    for i in range(_WINDOWS_PER_BLOCK):
        in_window = (offset >= to_micros(i * step)) & (
            offset < to_micros(i * step + HOUR)
        )
        aggregations += [
            F.count_if(in_window & (F.col("event_type") == event_type)).alias(
                f"{event_type}{i}"
            )
            for event_type in event_types
        ]
        aggregations.append(F.bool_or(in_window).alias(f"has_events{i}"))
        window_cols = (
            F.col(f"{name}{i}").alias(name) for name in (*event_types, "has_events")
        )
        windows.append(
            F.struct(
                shift_timestamp(F.col("window.start"), i * step + HOUR).alias("end"),
                *window_cols,
            )
        )
    blocks = (
        events.withColumn("window", block)
        .groupBy("app_name", "window")
        .agg(*aggregations)
    )
    return blocks.select("app_name", F.inline(F.array(*windows))).filter("has_events")


def _count_event_type(event_type: str) -> Column:
    return F.count_if(F.col("event_type") == event_type)


def _event_time_window(duration: timedelta, step: timedelta) -> Column:
    """Build event-time windows. Spark aligns them to UTC and evicts their state once the watermark passes them."""
    return F.window(
        "event_ts",
        f"{to_micros(duration)} microseconds",
        f"{to_micros(step)} microseconds",
    )
