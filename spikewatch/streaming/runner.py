"""Shared options, query startup and micro-batch handling for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spikewatch.session import bind_to_session, clone_session
from spikewatch.sources import scratch

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_UNLOAD_ON_COMMIT_SETTING = "spark.sql.streaming.stateStore.unloadOnCommit"
_TRACK_ROW_COUNT_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)
# Use RocksDB to keep state on disk rather than on the JVM heap.
_STATE_DEFAULTS = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}
# Long-running jobs use changelog checkpointing to upload only each micro-batch's state changes.
_PROCESSING_TIME_DEFAULTS = {_CHANGELOG_SETTING: "true"}
# availableNow jobs would replay the changelogs on every start, so they upload state snapshots instead.
# Unloading on commit ensures that no state store stays open on the checkpoint.
_AVAILABLE_NOW_DEFAULTS = {
    _CHANGELOG_SETTING: "false",
    _UNLOAD_ON_COMMIT_SETTING: "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    Attributes:
        checkpoint: Folder on shared storage dedicated to this job. Reusing it resumes the job.
        every: Trigger interval, such as ``"1 minute"``. If unset, the job processes all available data and stops.
        max_lateness: Watermark delay, such as ``"7 days"``. Lets Spark evict older state and drop late rows,
            reported as ``numRowsDroppedByWatermark`` in the query progress. If unset, no late rows are dropped.
        clock: Returns the run time.
        state_partitions: Number of state store partitions, which cannot change after the first start.
            Defaults to Spark's shuffle partition count.
        counts_state_rows: Whether the query progress reports ``numRowsTotal``. Disabling it saves a lookup
            per write.
    """

    checkpoint: str
    every: str | None = None
    max_lateness: str | None = None
    clock: Callable[[], datetime] = partial(datetime.now, UTC)
    state_partitions: int | None = None
    counts_state_rows: bool = True

    def watermarked(self, stream_df: DataFrame, time_column: str) -> DataFrame:
        return (
            stream_df.withWatermark(time_column, self.max_lateness)
            if self.max_lateness
            else stream_df
        )


def start(
    stream_df: DataFrame,
    write_fn: Callable[[DataFrame, int], object],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that calls ``write_fn`` with each micro-batch's new or updated rows and its ID.

    Spark replays the last micro-batch after a failure, so ``write_fn`` must be idempotent.
    """
    spark = stream_df.sparkSession

    def process_micro_batch(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        # Materialize up front: evaluating a micro-batch twice would update the streaming state twice.
        with scratch.cleanup_scope():
            write_fn(scratch.materialize(micro_batch_df, spark), micro_batch_id)

    defaults = _STATE_DEFAULTS | (
        _PROCESSING_TIME_DEFAULTS if options.every else _AVAILABLE_NOW_DEFAULTS
    )
    if not options.counts_state_rows:
        defaults[_TRACK_ROW_COUNT_SETTING] = "false"
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        bind_to_session(stream_df, clone_session(spark, settings))
        .writeStream.outputMode("update")
        .trigger(**trigger)
    )
    return (
        writer.foreachBatch(process_micro_batch)
        .option("checkpointLocation", f"{options.checkpoint}/stream")
        .start()
    )
