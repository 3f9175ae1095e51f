"""Metric drilldown: join the latest raw values to their raw scores, without deduplication or aggregation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.text import escape_sql
from spikewatch.functions.times import DAY, floor_datetime, timestamp_literal
from spikewatch.functions.values import finite_or_null
from spikewatch.operators.skew import GROUP_RANK, Salting, top_n_per_group
from spikewatch.schemas import (
    BATCH,
    NAME,
    POINTS_SCHEMA,
    SCORES_SCHEMA,
    TIMESTAMP,
    VALUE,
    HistoryTables,
    quote_identifier,
)

LOOKBACK_DAYS = 7
MAX_ROWS = 100

_POINT_ORDER = (BATCH, VALUE)
_SCORE_ORDER = ("prob_anomaly", "prob_normal")


def drilldown(
    points: DataFrame, scores: DataFrame, metrics: str | DataFrame, today: datetime
) -> DataFrame:
    """Return the latest MAX_ROWS point-score pairs per metric since LOOKBACK_DAYS days ago.

    ``metrics`` is a single metric name or a DataFrame of names.
    """

    def select_candidates(df: DataFrame, order_cols: tuple[str, ...]) -> DataFrame:
        df = df.filter(F.col(TIMESTAMP) >= timestamp_literal(_lookback_start(today)))
        if isinstance(metrics, str):
            df = df.filter(F.col(NAME) == metrics)
        else:
            df = Salting.of(df).join(df, metrics, "left_semi")
        # Limit fan-out from duplicates: the top MAX_ROWS pairs need only MAX_ROWS rows per join key from each side.
        return top_n_per_group(
            df, [TIMESTAMP, NAME], order_cols, F.row_number(), MAX_ROWS
        ).drop(GROUP_RANK)

    values = select_candidates(
        points.select(*POINTS_SCHEMA).withColumn(VALUE, finite_or_null(VALUE)),
        _POINT_ORDER,
    )
    pairs = values.join(
        select_candidates(scores.select(*SCORES_SCHEMA), _SCORE_ORDER),
        [TIMESTAMP, NAME],
    )
    latest = top_n_per_group(
        pairs,
        [NAME],
        [F.desc(TIMESTAMP), *_POINT_ORDER, *_SCORE_ORDER],
        F.row_number(),
        MAX_ROWS,
    )
    return latest.select(
        F.col(GROUP_RANK).alias("row_no"), *POINTS_SCHEMA, "prob_normal", "prob_anomaly"
    )


def build_drilldown_sql(
    metric_name: Column, history: HistoryTables, today: datetime
) -> Column:
    """Build the drilldown as a standalone Spark SQL query that users can run in any session without setup."""
    since = _lookback_start(today)
    date_join_key, partition_filter = (
        (", metric_date", f"metric_date >= DATE '{since:%Y-%m-%d}' AND ")
        if history.by_day
        else ("", "")
    )
    from_clause = f"parquet.{quote_identifier(history.points)}"
    prob_normal = "1 - prob_anomaly AS prob_normal"
    if history.scores:
        from_clause += f"\n  JOIN parquet.{quote_identifier(history.scores)} USING (metric_name, metric_timestamp{date_join_key})"
        prob_normal = "prob_normal"
    sql_prefix = f"""SELECT row_number() OVER (
  ORDER BY metric_timestamp DESC, metric_batch_name NULLS FIRST, metric_value NULLS FIRST, prob_anomaly, prob_normal
) AS row_no, *
FROM (
  SELECT metric_timestamp, metric_batch_name, metric_name,
    if(isnan(metric_value * 0), NULL, metric_value) AS metric_value, {prob_normal}, prob_anomaly
  FROM {from_clause}
  WHERE {partition_filter}metric_timestamp >= TIMESTAMP '{since:%Y-%m-%d %H:%M:%S}Z'
    AND metric_name = '"""
    return F.concat(
        F.lit(sql_prefix),
        escape_sql(metric_name),
        F.lit(f"'\n)\nORDER BY row_no LIMIT {MAX_ROWS}\n"),
    )


def _lookback_start(today: datetime) -> datetime:
    return floor_datetime(today, DAY) - LOOKBACK_DAYS * DAY
