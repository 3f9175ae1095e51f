"""Build alerts from anomaly scores: join to points, average, rank, smooth, flag, and apply alert gates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spikewatch.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    to_micros,
    periods_between,
)
from spikewatch.operators.batches import (
    Batches,
    filter_to_lookback,
    max_setting,
    lookback_start,
    batch_setting_column,
)
from spikewatch.operators.points import clean_points
from spikewatch.operators.series import OrderedSeries, order_series
from spikewatch.operators.skew import (
    PART,
    SkewedKeys,
    get_sort_task_count,
    get_rows_per_task,
)
from spikewatch.schemas import (
    ALERT_ROWS_SCHEMA,
    BATCH,
    NAME,
    POINTS_SCHEMA,
    SCORED_POINTS_SCHEMA,
    SERIES_KEY,
    TIMESTAMP,
    VALUE,
    require_columns,
)
from spikewatch.settings import Stage
from spikewatch.sources.scratch import materialize

RANK = "recency_rank"
AS_OF = "as_of"


def scored_points(points: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each distinct scored point with its score count and mean. Conflicting values remain separate rows.

    A union and a single shuffle replace the join, so duplicates cannot fan out. For large tables, the task
    count scales with the row count. Small tables, and skewed (name, timestamp) keys too large for one task,
    use an aggregation instead, because it combines duplicates before the shuffle.
    """
    spark = points.sparkSession
    combined = union_points_and_scores(points, scores)
    name_hash = F.xxhash64(NAME)
    join_key_hash = F.xxhash64(NAME, TIMESTAMP)
    keys = ["is_moment", "hash"]
    hashes = F.posexplode(F.array(name_hash, join_key_hash)).alias(*keys)
    skewed, n_keys = SkewedKeys.with_total(
        combined.select(NAME, TIMESTAMP), keys, lambda df: df.select(hashes)
    )
    # Each row produces two keys, and each scored point has two rows (the point and its score).
    n_points = n_keys // 4
    if n_points <= get_rows_per_task(spark):
        return with_mean_scores(combined)
    hot_keys = skewed.keys.to_pylist() if skewed else []
    hot_names, hot_join_keys = (
        [key["hash"] for key in hot_keys if key["is_moment"] == kind] for kind in (0, 1)
    )
    non_skewed = combined.filter(~join_key_hash.isin(hot_join_keys)).withColumn(
        PART, F.when(name_hash.isin(hot_names), F.col(TIMESTAMP))
    )
    matched = _match_scores_by_sort(non_skewed, get_sort_task_count(spark, n_points))
    return (
        matched.union(
            with_mean_scores(combined.filter(join_key_hash.isin(hot_join_keys)))
        )
        if hot_join_keys
        else matched
    )


def union_points_and_scores(points: DataFrame, scores: DataFrame) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0; collect_set would otherwise treat them as distinct.
    point = F.struct(BATCH, (F.col(VALUE) + 0.0).alias(VALUE))
    point_rows = clean_points(points).select(TIMESTAMP, NAME, point.alias("point"))
    return point_rows.unionByName(
        scores.select(TIMESTAMP, NAME, "prob_anomaly"), allowMissingColumns=True
    )


def with_mean_scores(combined: DataFrame) -> DataFrame:
    """Compute ``scored_points`` from the output of ``union_points_and_scores``. Supports streaming input."""
    aggregations = F.count("prob_anomaly").alias("n_scores"), F.avg(
        "prob_anomaly"
    ).alias("prob_anomaly")
    aggregated = combined.groupBy(TIMESTAMP, NAME).agg(
        F.collect_set("point").alias("points"), *aggregations
    )
    return (
        aggregated.filter("n_scores > 0")
        .select("*", F.inline("points"))
        .select(*SCORED_POINTS_SCHEMA)
    )


def recent_scored_points(
    points: DataFrame, scores: DataFrame, batches: Batches, run_time: datetime
) -> DataFrame:
    """Return ``scored_points`` within each batch's alert lookback."""
    recent_scores = scores.filter(
        F.col(TIMESTAMP)
        >= timestamp_literal(lookback_start(batches, Stage.ALERT, run_time))
    )
    return scored_points(
        filter_to_lookback(points, batches, Stage.ALERT, run_time), recent_scores
    )


def smoothed_score(series_window: WindowSpec, smooth_n: int) -> Column:
    """Return the moving average score: at rank r, the mean over ranks r to r + ``smooth_n``."""
    return F.avg("prob_anomaly").over(
        series_window.orderBy(RANK).rangeBetween(Window.currentRow, smooth_n)
    )


def flag_points(
    scored: DataFrame,
    batches: Batches,
    keys: Sequence[str] = SERIES_KEY,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Return the latest ``alert_max_n`` ranks of each series with smoothed score and alert status, before gating.

    Pass the source points of ``scored`` as ``sized_like`` to scale the task count with their row count.
    """
    series = order_series(
        scored,
        look_back=max_setting(batches, lambda batch: batch.alert_smooth_n),
        keys=keys,
        max_rank=max_setting(batches, lambda batch: batch.alert_max_n),
        sized_like=sized_like,
    )
    within_max_rank = F.col(RANK) <= batch_setting_column(
        batches, lambda batch: batch.alert_max_n
    )
    return _with_alert_status(series, batches).filter(series.is_own & within_max_rank)


def meets_threshold(score_col: str, threshold: Column | float) -> Column:
    """Check whether a score is at least the threshold. Excludes NaN, which Spark orders above every number."""
    return (F.col(score_col) >= threshold) & ~F.isnan(score_col)


def build_gate_report(
    flagged: DataFrame, batches: Batches, run_time: datetime
) -> DataFrame:
    """Report which alert gates each series from ``flag_points`` passes, and whether it is ``alerting``."""
    stats = flagged.groupBy(*SERIES_KEY).agg(
        *(agg.alias(name) for name, agg in _gate_aggregations(batches).items())
    )
    gate_cols = "flagged_newest", "flagged_any", "is_fresh", "has_enough", "alerting"
    gated = _with_gates(stats, batches, timestamp_literal(run_time))
    return gated.select(
        *SERIES_KEY, "n_observations", "newest_scored", "idle_hours", *gate_cols
    )


def build_alert_rows(
    scored: DataFrame,
    batches: Batches,
    now: Column,
    keys: Sequence[str] = SERIES_KEY,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Return the recent history of every alerting series, given the scored points in the lookback.

    Additional ``keys`` are preserved, and ``now`` may depend on them. For ``sized_like``, see ``flag_points``.
    """
    series_window = Window.partitionBy(*keys)
    stats = {
        name: agg.over(series_window)
        for name, agg in _gate_aggregations(batches).items()
    }
    gated = _with_gates(
        flag_points(scored, batches, keys, sized_like).withColumns(stats), batches, now
    )
    return (
        gated.filter("alerting")
        .select(*ALERT_ROWS_SCHEMA | dict.fromkeys(keys))
        .dropna(subset=list(ALERT_ROWS_SCHEMA))
    )


def build_alert_rows_as_of(
    scored: DataFrame, batches: Batches, should_evaluate: Column
) -> DataFrame:
    """Compute ``build_alert_rows`` as of each scored timestamp matching ``should_evaluate``, ignoring later points.

    AS_OF holds that timestamp, and ``previous`` holds the series' preceding scored timestamp. A first pass
    finds candidate timestamps that could be flagged, and only those are joined to the points a run would read.
    """
    rank_span = max_setting(
        batches, lambda batch: batch.alert_window_last_n + batch.alert_smooth_n
    )
    series = order_series(scored, look_back=max(rank_span, 1))
    by_rank = series.window.orderBy(RANK)
    rank = F.col(RANK)
    lookback = batch_setting_column(
        batches,
        lambda batch: min(batch.alert_max_n_days_ago * to_micros(DAY), 2**63 - 1),
    )

    def is_flagged_within(n_ranks: int) -> Column:
        return (
            F.max("alert_status").over(by_rank.rangeBetween(0, max(n_ranks - 1, 0)))
            == 1
        )

    def is_in_lookback(as_of_col: str, timestamp: Column | str) -> Column:
        return F.unix_micros(as_of_col) - F.unix_micros(timestamp) <= lookback

    # If the lookback truncates the evaluated ranks, a real run would smooth over fewer points than this pass does.
    is_truncated = ~is_in_lookback(
        TIMESTAMP, F.min(TIMESTAMP).over(by_rank.rangeBetween(0, rank_span))
    )
    may_alert = should_evaluate & (
        batch_setting_column(
            batches, lambda batch: batch.alert_window_last_n, is_flagged_within
        )
        | is_truncated
    )
    ranked = _with_alert_status(series, batches).withColumn(
        "previous", F.lead(TIMESTAMP).over(by_rank)
    )
    is_last_of_ties = ~F.col("previous").eqNullSafe(F.col(TIMESTAMP))
    ranked = ranked.withColumn("may_alert", may_alert & is_last_of_ties).filter(
        series.is_own
    )
    ranked = materialize(
        ranked.select(*POINTS_SCHEMA, "prob_anomaly", RANK, "previous", "may_alert")
    )

    # The ranks a run reads span at most two blocks of this size, which turns the range join into an equi-join.
    block_size = max(
        1, max_setting(batches, lambda batch: batch.alert_max_n + batch.alert_smooth_n)
    )
    block = F.floor(rank / block_size)
    as_of_rank = F.col("own_rank")
    runs = ranked.filter("may_alert").withColumn(
        "block", F.explode(F.array(block, block + 1))
    )
    runs = runs.select(
        *SERIES_KEY,
        "block",
        "previous",
        F.col(TIMESTAMP).alias(AS_OF),
        rank.alias("own_rank"),
    )
    history = (
        ranked.drop("previous")
        .withColumn("block", block)
        .join(runs, [*SERIES_KEY, "block"])
    )
    history = history.filter(
        rank.between(as_of_rank, as_of_rank + block_size - 1)
        & is_in_lookback(AS_OF, TIMESTAMP)
    )
    keys = [*SERIES_KEY, AS_OF]
    alerts = build_alert_rows(
        history.select(*POINTS_SCHEMA, "prob_anomaly", AS_OF),
        batches,
        F.col(AS_OF),
        keys,
    )
    return alerts.join(runs.select(*keys, "previous").distinct(), keys)


def validate_alert_rows(df: DataFrame, batch_name: str) -> DataFrame:
    """Cast a custom alert rule's output to the alert schema, drop rows with null or NaN, and set the batch name."""
    require_columns(df, ALERT_ROWS_SCHEMA, "the alert query")
    typed = df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in ALERT_ROWS_SCHEMA.items()
        )
    )
    return typed.dropna().withColumn(BATCH, F.lit(batch_name))


def _match_scores_by_sort(combined: DataFrame, n_tasks: int) -> DataFrame:
    """Compute the same result as ``with_mean_scores`` with one sort per task.

    Rows with the same name and timestamp must have the same PART.
    """
    # Sort by the hash first because it resolves almost every comparison.
    ordered_window = Window.partitionBy(
        F.xxhash64(NAME, TIMESTAMP), TIMESTAMP, NAME, PART
    ).orderBy(BATCH, VALUE)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        combined.select(TIMESTAMP, NAME, PART, "point.*", "prob_anomaly")
        .repartition(n_tasks, NAME, PART)
        .select(
            *POINTS_SCHEMA,
            F.count("prob_anomaly").over(unbounded_window).alias("n_scores"),
            F.avg("prob_anomaly").over(unbounded_window).alias("prob_anomaly"),
            *(
                F.lag(name).over(ordered_window).alias(f"previous_{name}")
                for name in (BATCH, VALUE)
            ),
        )
        .filter(f"{BATCH} IS NOT NULL AND n_scores > 0")
        .filter(f"NOT ({BATCH} <=> previous_{BATCH} AND {VALUE} <=> previous_{VALUE})")
        .select(*SCORED_POINTS_SCHEMA)
    )


def _with_alert_status(series: OrderedSeries, batches: Batches) -> DataFrame:
    smoothed = batch_setting_column(
        batches,
        lambda batch: batch.alert_smooth_n,
        lambda n: smoothed_score(series.window, n),
    )
    is_anomalous = meets_threshold(
        "prob_anomaly_smooth",
        batch_setting_column(batches, lambda batch: batch.alert_status_threshold),
    )
    return (
        series.rows.withColumn(RANK, series.rank)
        .withColumn("prob_anomaly_smooth", smoothed)
        .withColumn(
            "alert_status",
            (
                is_anomalous
                | batch_setting_column(batches, lambda batch: batch.debug_alert_always)
            ).cast("int"),
        )
    )


def _gate_aggregations(batches: Batches) -> dict[str, Column]:
    is_flagged = F.col("alert_status") == 1
    in_alert_window = F.col(RANK) <= batch_setting_column(
        batches, lambda batch: batch.alert_window_last_n
    )
    return {
        "n_observations": F.count("*"),
        "newest_scored": F.max(TIMESTAMP),
        "flagged_newest": F.max(is_flagged & in_alert_window),
        "flagged_any": F.max(is_flagged),
    }


def _with_gates(stats: DataFrame, batches: Batches, now: Column) -> DataFrame:
    idle_hours = periods_between("newest_scored", now, HOUR)
    is_fresh = idle_hours <= batch_setting_column(
        batches, lambda batch: batch.alert_max_idle_hours
    )
    has_min_observations = F.col("n_observations") >= batch_setting_column(
        batches, lambda batch: batch.alert_min_observations
    )
    alerting = F.col("flagged_newest") & is_fresh & has_min_observations
    gates = {
        "idle_hours": idle_hours,
        "is_fresh": is_fresh,
        "has_enough": has_min_observations,
        "alerting": alerting,
    }
    return stats.withColumns(gates)
