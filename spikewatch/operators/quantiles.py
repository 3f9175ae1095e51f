"""Approximate and exact quantiles of anomaly scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.schemas import NAME
from spikewatch.sources.scratch import materialize

# An approximate quantile is an actual value from the group, with a rank error of at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Raw scores lie in (0, 1]; the exact quantile search first buckets them into this many equal-width bins.
_HISTOGRAM_BINS = 2**20


def estimate_score_quantiles(
    scores: DataFrame, percentiles: Sequence[int] = (90, 95, 99)
) -> DataFrame:
    """Return each metric's score count and approximate upper quantiles, for tuning alert thresholds."""
    estimates = F.percentile_approx(
        "prob_anomaly",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        scores.groupBy(NAME)
        .agg(F.count("*").alias("n_scores"), estimates.alias("estimates"))
        .select(
            NAME,
            "n_scores",
            *(F.col("estimates")[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def compute_score_range(
    scores: DataFrame, keys: Sequence[str], quantile: float
) -> DataFrame:
    """Return each group's ``n_rows``, ``raw_min``, ``raw_max`` and exact interpolated quantile (``threshold``).

    All scores in a group are aggregated in a single task, so use this only for keys known not to be skewed.
    """
    return scores.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.min("raw_score").alias("raw_min"),
        F.max("raw_score").alias("raw_max"),
        F.percentile("raw_score", quantile).alias("threshold"),
    )


def compute_skewed_score_range(
    scores: DataFrame, keys: Sequence[str], quantile: Column
) -> DataFrame:
    """Compute the same exact statistics as ``compute_score_range`` for groups of any size.

    A histogram locates the bins containing the two scores on either side of the quantile. Only the distinct
    scores in those bins are sorted.
    """
    score_counts = materialize(scores.groupBy(*keys, "raw_score").count())
    binned = score_counts.withColumn(
        "bin", F.floor(F.col("raw_score") * _HISTOGRAM_BINS)
    )
    group_window = Window.partitionBy(*keys)
    quantile_bins = (
        binned.groupBy(*keys, "bin")
        .agg(
            F.sum("count").alias("size"),
            F.min("raw_score").alias("low"),
            F.max("raw_score").alias("high"),
        )
        .withColumns(
            {
                "before": F.sum("size").over(group_window.orderBy("bin"))
                - F.col("size"),
                "n_rows": F.sum("size").over(group_window),
                "raw_min": F.min("low").over(group_window),
                "raw_max": F.max("high").over(group_window),
            }
        )
        .withColumn("place", quantile * (F.col("n_rows") - 1))
        .filter("before <= ceil(place) AND floor(place) < before + size")
    )
    cumulative_count = F.col("before") + F.sum("count").over(
        Window.partitionBy(*keys, "bin").orderBy("raw_score")
    )
    return (
        binned.join(quantile_bins, [*keys, "bin"])
        .withColumn("through", cumulative_count)
        .groupBy(*keys, "n_rows", "raw_min", "raw_max", "place")
        .agg(
            F.expr("min(raw_score) FILTER (WHERE through > floor(place)) AS below"),
            F.expr("min(raw_score) FILTER (WHERE through > ceil(place)) AS above"),
        )
        .select(
            *keys,
            "n_rows",
            "raw_min",
            "raw_max",
            F.expr("below + (above - below) * (place % 1) AS threshold"),
        )
    )
