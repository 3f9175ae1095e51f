"""Health metrics for warehouse tables, derived from the table load log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.times import (
    HOUR,
    MINUTE,
    floor_datetime,
    timestamp_literal,
    ceil_period_index,
    period_index,
    period_start,
    periods_between,
)
from spikewatch.operators.points import unpivot_to_points


def table_health(loads: DataFrame, run_time: datetime) -> DataFrame:
    """Compute each table's row count and minutes since its last load, at every whole hour since its first load.

    Loads are pre-aggregated by hour, so each table's window has at most one row per hour regardless of
    load frequency. Each row is then forward-filled until the next hour that has a load.
    """
    last_sample_time = timestamp_literal(floor_datetime(run_time, HOUR))
    table_window = Window.partitionBy("table_name").orderBy("hour")
    next_hour = F.coalesce(
        F.lead("hour").over(table_window), period_index(last_sample_time, HOUR) + 1
    )
    samples = (
        loads.filter(
            (F.col("load_status") == "ok") & (F.col("finished_at") <= last_sample_time)
        )
        .groupBy("table_name", ceil_period_index("finished_at", HOUR).alias("hour"))
        .agg(
            F.expr(
                "sum(CAST(coalesce(rows_added, 0) AS DECIMAL(20, 0)) - coalesce(rows_deleted, 0)) AS change"
            ),
            F.max("finished_at").alias("updated_at"),
        )
        .withColumns(
            {"row_count": F.sum("change").over(table_window), "next_hour": next_hour}
        )
        .withColumn("sample", F.expr("explode(sequence(hour, next_hour - 1))"))
    )
    sample_time = period_start(F.col("sample"), HOUR)
    values_by_suffix = {
        ".row_count": F.col("row_count"),
        ".minutes_since_update": periods_between("updated_at", sample_time, MINUTE),
    }
    return unpivot_to_points(
        samples, sample_time, F.col("table_name"), values_by_suffix
    )
