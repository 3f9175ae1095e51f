"""End-to-end fault injection: a failed batch or an interrupted writer must not affect the others."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spikewatch.errors import BatchesFailedError
from spikewatch.functions.values import all_not_null
from spikewatch.jobs.cycle import Cycle
from spikewatch.jobs.summary import build_stage_report
from spikewatch.operators.event_metrics import daily_metrics, hourly_metrics
from spikewatch.operators.points import parse_valid_feed_rows
from spikewatch.plans.scenario import RUN_TIME
from spikewatch.schemas import BATCH, POINTS_SCHEMA, TIMESTAMP
from spikewatch.settings import Stage
from spikewatch.sources import commits, files
from spikewatch.sources.batch_configs import batches_from_table
from spikewatch.sources.inputs import read_table, read_tables
from spikewatch.sources.scratch import materialize
from spikewatch.sources.tables import DatePartitionedTable
from spikewatch.sources.warehouse import Warehouse
from spikewatch.streaming.ingest import stream_event_metrics, stream_feed
from spikewatch.streaming.replay import Replay
from spikewatch.streaming.runner import StreamOptions
from spikewatch.streaming.supervision import StreamJob, run_concurrently, with_restarts

BATCH_QUERY_RESULTS_SQL = (
    "SELECT * FROM query_results WHERE metric_batch_name = :metric_batch_name"
)

# The built-in alert rule in SQL, as a template for custom batch rules.
SMOOTHED_SCORE_RULE_SQL = """
WITH points AS (
  SELECT DISTINCT metric_timestamp, metric_name, if(isnan(metric_value * 0), NULL, metric_value) AS metric_value
  FROM metric_points
  WHERE metric_batch_name = :metric_batch_name AND metric_timestamp >= :since
),
scores AS (
  SELECT metric_timestamp, metric_name, avg(prob_anomaly) AS prob_anomaly
  FROM metric_scores LEFT SEMI JOIN (SELECT DISTINCT metric_name FROM points) USING (metric_name)
  WHERE metric_timestamp >= :since
  GROUP BY metric_timestamp, metric_name
),
aged AS (
  SELECT *, rank() OVER (PARTITION BY metric_name ORDER BY metric_timestamp DESC) AS age
  FROM points JOIN scores USING (metric_timestamp, metric_name)
),
smoothed AS (
  SELECT *, avg(prob_anomaly) OVER with_older AS prob_anomaly_smooth
  FROM aged
  WHERE age <= bigint(:alert_max_n) + :alert_smooth_n
  WINDOW with_older AS (PARTITION BY metric_name ORDER BY age RANGE BETWEEN CURRENT ROW AND :alert_smooth_n FOLLOWING)
),
kept AS (
  SELECT *, int(:debug_alert_always OR prob_anomaly_smooth >= :alert_status_threshold) AS alert_status
  FROM smoothed
  WHERE age <= :alert_max_n
),
gated AS (
  SELECT *,
    bool_or(alert_status = 1 AND age <= :alert_window_last_n) OVER metric
      AND count(*) OVER metric >= :alert_min_observations
      AND timestampdiff(HOUR, max(metric_timestamp) OVER metric, :run_time) <= :alert_max_idle_hours AS alerting
  FROM kept
  WINDOW metric AS (PARTITION BY metric_name)
)
SELECT *, :metric_batch_name AS metric_batch_name FROM gated WHERE alerting
"""

# Per-batch overrides that inject failures. Both queries are intentionally invalid.
INJECTED_FAULTS = {
    "billing_daily": {"metric_query": "SELECT * FROM (query_results"},
    "edge_quarter_hour": {"alert_query": "SELECT no_such_column FROM metric_points"},
    "growth_daily": {"score_fail_on_no_model": True},
}


def run_batches_independently(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingest, score and alert for all configured batches, three with injected faults, and report each stage's output."""
    points, scores, models = read_tables(
        spark, folder, "metric_points", "metric_scores", "metric_models"
    )
    base_overrides = {
        "metric_query": BATCH_QUERY_RESULTS_SQL,
        "alert_query": SMOOTHED_SCORE_RULE_SQL,
        "score_fail_on_no_model": False,
    }
    configured_batches = batches_from_table(read_table(spark, folder, "batch_configs"))
    batches = [
        replace(
            batch, **base_overrides | INJECTED_FAULTS.get(batch.metric_batch_name, {})
        )
        for batch in configured_batches
    ]
    warehouse = Warehouse.temporary(spark)
    failures = ()
    warehouse.metrics.write(points.filter(all_not_null(TIMESTAMP)))
    warehouse.scores.write(scores)
    # Every batch's query reads these rows, and materializing them is cheaper than reparsing.
    sources = {
        "query_results": materialize(
            parse_valid_feed_rows(read_table(spark, folder, "metric_feed"))
        )
    }
    try:
        Cycle(warehouse, batches, RUN_TIME, sources, models=models).run(
            [Stage.INGEST, Stage.SCORE, Stage.ALERT]
        )
    except BatchesFailedError as error:
        failures = error.failures
    return build_stage_report(warehouse, batches, RUN_TIME, failures)


def ingest_batches_concurrently(spark: SparkSession, folder: str) -> DataFrame:
    """Write three concurrent streams to one metrics table, interrupting the hourly stream mid-commit and restarting it."""
    warehouse = Warehouse.temporary(spark)
    faulty_warehouse = Warehouse(spark, warehouse.root)
    faulty_warehouse.metrics = _FailOnSecondWriteTable(**vars(warehouse.metrics))
    hourly_job = partial(
        stream_event_metrics,
        metrics=hourly_metrics,
        warehouse=faulty_warehouse,
        batch_name="metrics_hourly",
    )
    daily_job = partial(
        stream_event_metrics,
        metrics=daily_metrics,
        warehouse=warehouse,
        batch_name="metrics_daily",
    )

    def stream_other_batches(feed: DataFrame, options: StreamOptions) -> StreamingQuery:
        is_event_batch = (
            F.col(BATCH).isin("metrics_hourly", "metrics_daily").eqNullSafe(True)
        )
        return stream_feed(feed.filter(~is_event_batch), warehouse, options)

    def build_writer(table: str, job: StreamJob) -> Callable[[], None]:
        return partial(
            Replay.in_any_order(
                {table: read_table(spark, folder, table)}, RUN_TIME
            ).run,
            with_restarts(job),
        )

    run_concurrently(
        build_writer("app_events", hourly_job),
        build_writer("app_events", daily_job),
        build_writer("metric_feed", stream_other_batches),
    )
    return warehouse.metrics.read_all().select(*POINTS_SCHEMA)


@dataclass(frozen=True)
class _FailOnSecondWriteTable(DatePartitionedTable):
    """A table whose second write fails halfway through the commit's file moves."""

    write_numbers: Iterator[int] = field(default_factory=partial(count, 1))

    def _commit(self, write: commits.WriteFunction, replaced: Collection[str]) -> None:
        apply_fn = (
            _interrupt_commit if next(self.write_numbers) == 2 else commits.apply_commit
        )
        commits.commit(self.spark, self.path, write, replaced, apply_fn)


def _interrupt_commit(
    spark: SparkSession, table: str, name: str, moves: Sequence[tuple[str, str]]
) -> None:
    files.move_within(spark, table, moves[: len(moves) // 2])
    raise InterruptedError(f"stopped on purpose within change {name}")
