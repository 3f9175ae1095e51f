"""Backtest anomaly detection against manually logged incidents.

Incidents can overlap or be open-ended, so a range join to their points would cause a row explosion.
Instead, start and end events are merged into each metric's timeline, and per-incident counts are
derived from running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.times import MINUTE, periods_between
from spikewatch.functions.values import all_not_null
from spikewatch.operators.alerting import RANK
from spikewatch.operators.score_history import find_flagged_runs
from spikewatch.operators.series import order_series
from spikewatch.schemas import BATCH, NAME, SERIES_KEY, TIMESTAMP
from spikewatch.sources.scratch import materialize

# Timeline event types, in tie-break order for equal timestamps.
_START, _POINT, _END = range(3)


def match_incidents(history: DataFrame, incidents: DataFrame) -> DataFrame:
    """Classify incidents as detected, missed or unscored, and alert episodes with no incident as false alarms.

    ``history`` is the output of ``compute_smoothed_history``. An incident covers its metric's points in any
    batch from ``started_at`` to ``ended_at`` inclusive; a null ``ended_at`` means it is open-ended.
    ``delay_minutes`` is the time from the incident's start to its first flagged point.
    """
    timeline = materialize(_build_timeline(history, incidents))
    start_events, end_events = (
        timeline.filter(F.col("entry") == event_type) for event_type in (_START, _END)
    )
    end_events = end_events.selectExpr(
        "incident_id", "points_on AS points_after", "flagged_on AS flagged_after"
    )
    start_events = start_events.select(
        "incident_id", "points_on", "flagged_on", "next_flagged"
    )
    boundary_totals = start_events.join(end_events, "incident_id", "left")
    incident_counts = incidents.join(
        boundary_totals, "incident_id", "left"
    ).withColumns(
        {
            f"n_{measure}": F.zeroifnull(f"{measure}_on")
            - F.zeroifnull(f"{measure}_after")
            for measure in ("points", "flagged")
        }
    )
    is_detected = F.col("n_flagged") > 0
    return incident_counts.select(
        "incident_id",
        F.lit(None).cast("string").alias(BATCH),
        NAME,
        "started_at",
        "kind",
        F.when(is_detected, "detected")
        .when(F.col("n_points") > 0, "missed")
        .otherwise("unscored")
        .alias("outcome"),
        "n_points",
        "n_flagged",
        F.when(
            is_detected, periods_between("started_at", "next_flagged", MINUTE)
        ).alias("delay_minutes"),
    ).unionByName(_find_false_alarms(timeline), allowMissingColumns=True)


def _build_timeline(history: DataFrame, incidents: DataFrame) -> DataFrame:
    """Union points with incident start and end events, and add running aggregates.

    Each event gets the point counts and first flagged timestamp from that event onward, and the latest
    end time of the incidents that have started so far.
    """
    points = history.selectExpr(
        *SERIES_KEY, TIMESTAMP, RANK, "alert_status", f"{_POINT} AS entry"
    )
    boundary_events = (
        incidents.filter(all_not_null(NAME, "started_at"))
        .filter("ended_at IS NULL OR ended_at >= started_at")
        .selectExpr(
            NAME,
            "incident_id",
            f"coalesce(unix_micros(ended_at), {2**63 - 1}) AS reach",
            f"stack(2, {_START}, started_at, {_END}, ended_at) AS (entry, {TIMESTAMP})",
        )
        .filter(all_not_null(TIMESTAMP))
    )
    lookahead_aggs = {
        "points_on": (F.sum, F.when(F.col("entry") == _POINT, 1)),
        "flagged_on": (F.sum, F.col("alert_status")),
        "next_flagged": (F.min, F.when(F.col("alert_status") == 1, F.col(TIMESTAMP))),
    }
    events = materialize(points.unionByName(boundary_events, allowMissingColumns=True))
    return (
        order_series(events, look_back=0, keys=[NAME])
        .with_running(lookahead_aggs, "entry", F.desc)
        .with_running({"covered_until": (F.max, F.col("reach"))}, "entry", F.asc)
        .rows.select(*events.columns, *lookahead_aggs, "covered_until")
    )


def _find_false_alarms(timeline: DataFrame) -> DataFrame:
    is_covered = F.coalesce(
        F.unix_micros(TIMESTAMP) <= F.col("covered_until"), F.lit(False)
    ).alias("is_covered")
    points = timeline.filter(F.col("entry") == _POINT).select(
        *SERIES_KEY, TIMESTAMP, RANK, "alert_status", is_covered
    )
    series = order_series(points, look_back=0)
    unmatched_episodes = find_flagged_runs(
        series, series.rows, peak_of="is_covered"
    ).filter("NOT peak")
    return unmatched_episodes.select(
        *SERIES_KEY, "started_at", F.lit("false_alarm").alias("outcome")
    )
