"""Ingest jobs that compute or validate metric points and write them to the warehouse."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.times import (
    EARLIEST,
    EPOCH,
    HOUR,
    MICROSECOND,
    as_utc,
    floor_datetime,
    timestamp_literal,
)
from spikewatch.operators.batches import Batches, batch_names
from spikewatch.operators.event_metrics import (
    RUN_DELAY,
    daily_metrics,
    hourly_metrics,
    is_received_before_run,
)
from spikewatch.operators.points import (
    POINT_KEY,
    parse_valid_feed_rows,
    union_into_batch,
    get_latest_restatements,
    get_rejected_feed_rows,
)
from spikewatch.operators.skew import filter_by_metric_names
from spikewatch.schemas import BATCH, NAME, TIMESTAMP
from spikewatch.settings import BatchSettings, Stage, UserQuery
from spikewatch.sources.scratch import materialize
from spikewatch.sources.tables import DatePartitionedTable
from spikewatch.sources.user_query import build_query_parameters, run_user_query
from spikewatch.sources.warehouse import Warehouse, run_id

log = logging.getLogger(__name__)

_MAX_CONCURRENT_WRITES = 6


def ingest(
    df: DataFrame, warehouse: Warehouse, batch_name: str, mode: str = "append"
) -> int:
    """Validate (timestamp, name, value) rows, write them as a batch, and return the row count.

    ``mode`` is one of the table's write modes, or ``merge`` to upsert on ``POINT_KEY``.
    """
    return _write_points(union_into_batch(batch_name, df), warehouse.metrics, mode)


def ingest_hourly(events: DataFrame, warehouse: Warehouse, batch_name: str) -> int:
    return ingest(hourly_metrics(events), warehouse, batch_name)


def ingest_daily(events: DataFrame, warehouse: Warehouse, batch_name: str) -> int:
    return ingest(daily_metrics(events), warehouse, batch_name)


def ingest_query(
    query: UserQuery,
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    batch: BatchSettings,
    run_time: datetime,
) -> int:
    """Run a user-defined metric query for one run time and write the result to the batch's metrics table."""
    query_result = run_user_query(
        warehouse.spark,
        query,
        sources,
        run_time,
        build_query_parameters(batch, Stage.INGEST, run_time),
    )
    points = union_into_batch(batch.metric_batch_name, query_result).select(
        "*", run_id(run_time)
    )
    return _write_points(
        points, warehouse.at(batch.destination).metrics, batch.ingest_mode
    )


def import_history(
    points: DataFrame, scores: DataFrame, warehouse: Warehouse, batches: Batches
) -> None:
    """Load historical points and scores into the batches' destination tables.

    Each metrics table receives its batches' points with non-null timestamps, and each scores table receives every
    score for its batches' metrics once. Tables are written concurrently so straggler tasks don't leave cores idle.
    A failed write does not cancel the others; its error is raised after all writes finish.
    """
    tables = {}
    batches_by_metrics_path = defaultdict(list)
    batches_by_scores_path = defaultdict(list)
    for batch in batches:
        target = warehouse.at(batch.destination)
        for table, batches_by_path in (
            (target.metrics, batches_by_metrics_path),
            (target.scores, batches_by_scores_path),
        ):
            tables[table.path] = table
            batches_by_path[table.path].append(batch.metric_batch_name)
    timestamped_points = points.filter(F.isnotnull(TIMESTAMP))
    series_keys = materialize(
        timestamped_points.filter(F.col(BATCH).isin(batch_names(batches)))
        .select(BATCH, NAME)
        .distinct()
    )
    n_series_by_batch = Counter(dict(series_keys.groupBy(BATCH).count().collect()))

    def write_points(path: str, names: list[str]) -> None:
        tables[path].write(timestamped_points.filter(F.col(BATCH).isin(names)))

    def write_scores(path: str, names: list[str]) -> None:
        metric_names = series_keys.filter(F.col(BATCH).isin(names)).select(NAME)
        tables[path].write(
            filter_by_metric_names(
                scores, metric_names, sum(n_series_by_batch[name] for name in names)
            )
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(warehouse.spark)(write_fn), path, names
            )
            for write_fn, batches_by_path in (
                (write_points, batches_by_metrics_path),
                (write_scores, batches_by_scores_path),
            )
            for path, names in batches_by_path.items()
        ]
    for future in futures:
        future.result()


def ingest_feed(feed: DataFrame, warehouse: Warehouse) -> tuple[int, int]:
    """Append the valid rows of a text feed and quarantine the invalid ones, skipping ids that already exist."""
    n_accepted = warehouse.metrics.append_new(parse_valid_feed_rows(feed), ["feed_id"])
    n_rejected = warehouse.quarantine.append_new(
        get_rejected_feed_rows(feed), ["feed_id"]
    )
    log.info("stored %d feed rows and quarantined %d", n_accepted, n_rejected)
    return n_accepted, n_rejected


def restate(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the feed's latest value for each point and return each key's ``outcome``."""
    metrics_table = warehouse.metrics
    key_columns = list(POINT_KEY)
    changes = materialize(get_latest_restatements(parse_valid_feed_rows(feed)))
    changed_keys = changes.select(*key_columns)
    updated_keys = materialize(
        metrics_table.read_beside(changes).select(*key_columns).intersect(changed_keys)
    )
    metrics_table.replace_rows(changes, updated_keys)
    outcomes = changed_keys.join(
        updated_keys.withColumn("outcome", F.lit("updated")), key_columns, "left"
    )
    return outcomes.fillna({"outcome": "inserted"})


def backfill_hourly(
    events: DataFrame, warehouse: Warehouse, batch_name: str, through: datetime
) -> int:
    """Backfill hourly runs up to ``through`` as if each had run on schedule, excluding late-arriving events."""
    return _ingest_pending_hours(
        events.filter(is_received_before_run()),
        warehouse,
        batch_name,
        floor_datetime(through, HOUR),
    )


def catch_up_hourly(
    events: DataFrame, warehouse: Warehouse, batch_name: str, now: datetime
) -> int:
    """Process all pending hourly runs that are due by ``now`` in a single pass."""
    last_due_time = floor_datetime(as_utc(now) - RUN_DELAY, HOUR)
    return _ingest_pending_hours(
        events.filter(F.col("received_ts") < timestamp_literal(now)),
        warehouse,
        batch_name,
        last_due_time,
    )


def _write_points(points: DataFrame, table: DatePartitionedTable, mode: str) -> int:
    n_written = (
        table.merge(materialize(points), POINT_KEY)
        if mode == "merge"
        else table.write(points, mode)
    )
    log.info("stored %d points in %s", n_written, table.path)
    return n_written


def _ingest_pending_hours(
    events: DataFrame, warehouse: Warehouse, batch_name: str, through: datetime
) -> int:
    """Ingest the hours between the batch's watermark and ``through``.

    The watermark is tracked in a separate table because a run with no events writes no points.
    """
    runs_table = warehouse.ingest_runs
    (watermark_micros,) = (
        runs_table.read_all()
        .filter(F.col(BATCH) == batch_name)
        .agg(F.unix_micros(F.max("run_time")))
        .first()
    )
    watermark = (
        EARLIEST if watermark_micros is None else EPOCH + watermark_micros * MICROSECOND
    )
    if through <= watermark:
        return 0
    pending_events = events.filter(
        (F.col("event_ts") >= timestamp_literal(watermark))
        & (F.col("event_ts") < timestamp_literal(through))
    )
    # The append is idempotent: if the job stops between these two writes, a retry skips the existing points.
    n_written = warehouse.metrics.append_new(
        union_into_batch(batch_name, hourly_metrics(pending_events)), POINT_KEY
    )
    runs_table.write(
        warehouse.spark.range(1).select(
            timestamp_literal(through).alias("run_time"), F.lit(batch_name).alias(BATCH)
        )
    )
    log.info(
        "stored %d points of batch %s for the runs up to %s",
        n_written,
        batch_name,
        through,
    )
    return n_written
