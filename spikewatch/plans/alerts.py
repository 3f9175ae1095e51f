"""Plans for alerting on stored scores and evaluating alert rules."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spikewatch.errors import AlertsFoundError
from spikewatch.functions.times import DAY, HOUR
from spikewatch.jobs.alert import alert, summarize_alert_outcomes, notify
from spikewatch.operators import score_history
from spikewatch.operators.alerting import (
    flag_points,
    build_gate_report,
    recent_scored_points,
)
from spikewatch.operators.backtests import replay_alerts
from spikewatch.operators.incidents import match_incidents
from spikewatch.plans.scenario import DEFAULTS, OPS_HOURLY, RUN_TIME
from spikewatch.schemas import BATCH
from spikewatch.sources.batch_configs import batches_from_table
from spikewatch.sources.inputs import read_table, read_tables
from spikewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

THREE_OF_SIX_RULE_SQL = """
WITH points AS (
  SELECT metric_name, metric_timestamp, max(metric_value) AS metric_value
  FROM metric_points
  WHERE metric_batch_name = :metric_batch_name AND metric_timestamp >= :since AND abs(metric_value) < double('infinity')
  GROUP BY metric_name, metric_timestamp
),
scores AS (
  SELECT metric_name, metric_timestamp, max(prob_anomaly) AS prob_anomaly_smooth
  FROM metric_scores
  WHERE metric_timestamp >= :since
  GROUP BY metric_name, metric_timestamp
),
flagged AS (
  SELECT *, int(prob_anomaly_smooth >= :alert_status_threshold) AS alert_status
  FROM points JOIN scores USING (metric_name, metric_timestamp)
),
alerting AS (
  SELECT metric_name
  FROM (SELECT *, row_number() OVER (PARTITION BY metric_name ORDER BY metric_timestamp DESC) AS age FROM flagged)
  WHERE age <= 6
  GROUP BY metric_name
  HAVING sum(alert_status) >= 3
)
SELECT *, :metric_batch_name AS metric_batch_name FROM flagged LEFT SEMI JOIN alerting USING (metric_name)
"""


def alert_metric_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the recent history of every alerting metric in the hourly batch."""
    return alert(
        *_read_points_and_scores(spark, folder),
        Warehouse.temporary(spark),
        [OPS_HOURLY],
        RUN_TIME,
    )


def alert_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Run the alert job for all configured batches at once, each with its own smoothing, threshold and gates."""
    batches = batches_from_table(read_table(spark, folder, "batch_configs"))
    return alert(
        *_read_points_and_scores(spark, folder),
        Warehouse.temporary(spark),
        batches,
        RUN_TIME,
    )


def fail_on_alert_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Alert and notify for all batches, and return each batch's outcome: quiet, alerted or failed."""
    batches = batches_from_table(read_table(spark, folder, "batch_configs"))
    warehouse = Warehouse.temporary(spark)
    alert(*_read_points_and_scores(spark, folder), warehouse, batches, RUN_TIME)
    try:
        notify(warehouse, batches, RUN_TIME)
    except AlertsFoundError as exc:
        log.warning("%s", exc)
    return summarize_alert_outcomes(warehouse, batches)


def custom_alert_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Alert using a custom SQL rule: at least three of the latest six scores in the last day reach 0.9."""
    batch = replace(
        OPS_HOURLY,
        alert_query=THREE_OF_SIX_RULE_SQL,
        alert_max_n_days_ago=1,
        alert_status_threshold=0.9,
    )
    return alert(
        *_read_points_and_scores(spark, folder),
        Warehouse.temporary(spark),
        [batch],
        RUN_TIME,
    )


def alert_gate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report which alert conditions each scored metric in the hourly batch passes or fails."""
    scored = recent_scored_points(
        *_read_points_and_scores(spark, folder), [OPS_HOURLY], RUN_TIME
    )
    return build_gate_report(
        flag_points(scored, [OPS_HOURLY]), [OPS_HOURLY], RUN_TIME
    ).drop(BATCH)


def replay_alert_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the last week of hourly alert runs and return the metrics each would have reported."""
    return replay_alerts(
        *_read_points_and_scores(spark, folder),
        OPS_HOURLY,
        RUN_TIME - 7 * DAY + HOUR,
        RUN_TIME,
    )


def smoothed_score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rank, smooth and flag every scored point using the default rule."""
    return score_history.compute_smoothed_history(
        *_read_points_and_scores(spark, folder), DEFAULTS
    )


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per historical anomaly episode under the default rule."""
    return score_history.find_episodes(
        *_read_points_and_scores(spark, folder), DEFAULTS
    )


def match_alerts_to_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the default rule against logged incidents: detections and their delay, misses and false alarms."""
    return match_incidents(
        smoothed_score_history(spark, folder),
        read_table(spark, folder, "metric_incidents"),
    )


def alert_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count flagged points and metrics per batch for 16 combinations of smoothing length and threshold."""
    return score_history.sweep_thresholds(
        *_read_points_and_scores(spark, folder), (0, 1, 3, 7), (0.7, 0.8, 0.9, 0.95)
    )


def top_anomalous_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most anomalous metrics in each batch as of the run time."""
    return score_history.get_top_anomalous_metrics(
        *_read_points_and_scores(spark, folder), DEFAULTS, RUN_TIME, top=10
    )


def _read_points_and_scores(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "metric_points", "metric_scores")
