"""Orchestration of all pipeline stages for a single run time."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.errors import BatchesFailedError, BatchFailure
from spikewatch.functions.times import timestamp_literal
from spikewatch.jobs.alert import alert, notify
from spikewatch.jobs.ingest import ingest_query
from spikewatch.jobs.score import score
from spikewatch.jobs.train import train_all
from spikewatch.operators.batches import (
    Batches,
    batch_names,
    group_by_destination,
    lookback_start,
)
from spikewatch.schemas import BATCH, TIMESTAMP
from spikewatch.settings import Stage
from spikewatch.sources import scratch
from spikewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Cycle:
    """Ingest, train, score, alert and notify for a set of batches at one run time.

    Stages share data only through stored tables, so each can be scheduled independently. ``sources`` are the
    input tables for metric queries. ``points`` and ``models`` override the warehouse tables when the
    history or models are stored externally. ``hide_future`` ignores points after the run time and should
    be set for backfills. If ``keep_model_versions`` is set, the model store is pruned after training.
    """

    warehouse: Warehouse
    batches: Batches
    run_time: datetime
    sources: Mapping[str, DataFrame] = field(default_factory=dict)
    points: DataFrame | None = None
    models: DataFrame | None = None
    hide_future: bool = False
    seed: int = 0
    keep_model_versions: int | None = None

    def run(self, stages: Iterable[Stage | str] = Stage) -> None:
        """Run the given stages (all by default) in pipeline order.

        If a stage fails for a batch, it writes nothing for that batch and all other work continues, except that
        a batch whose alert stage failed skips notification because its alert rows are stale. Failures are written to
        the ``failures`` table and raised together as a ``BatchesFailedError`` after the last stage.
        """
        selected_stages, failures = set(map(Stage, stages)), []
        for stage in filter(selected_stages.__contains__, Stage):
            stale_batch_names = {
                failure.batch_name
                for failure in failures
                if failure.stage == Stage.ALERT
            }
            batches = [
                batch
                for batch in self.batches
                if batch.metric_batch_name not in stale_batch_names
            ]
            if stage is Stage.INGEST:
                groups = [[batch] for batch in batches if batch.metric_query]
            else:
                groups = group_by_destination(batches).values()
            if stage_failures := [
                failure for group in groups for failure in self._attempt(stage, group)
            ]:
                self._record(stage_failures)
                failures += stage_failures
            if stage is Stage.TRAIN and self.keep_model_versions is not None:
                self.warehouse.models.prune(self.keep_model_versions)
        if failures:
            raise BatchesFailedError(failures)

    def _attempt(self, stage: Stage, batches: Batches) -> list[BatchFailure]:
        """Run a stage for all batches in one query plan; on failure, bisect and retry to isolate the failing batches."""
        stage_handlers = {
            Stage.INGEST: self._ingest,
            Stage.TRAIN: self._train,
            Stage.SCORE: self._score,
            Stage.ALERT: self._alert,
            Stage.NOTIFY: self._notify,
        }
        try:
            with scratch.cleanup_scope():
                stage_handlers[stage](batches)
            return []
        except BatchesFailedError as error:
            return list(error.failures)
        except Exception as error:
            if len(batches) == 1:
                return [
                    BatchFailure(
                        batches[0].metric_batch_name,
                        stage.value,
                        f"{type(error).__name__}: {error}",
                    )
                ]
        midpoint = len(batches) // 2
        return self._attempt(stage, batches[:midpoint]) + self._attempt(
            stage, batches[midpoint:]
        )

    def _record(self, failures: list[BatchFailure]) -> None:
        for failure in failures:
            log.error("%s", failure)
        failures_df = self.warehouse.spark.createDataFrame(
            failures, f"{BATCH} string, stage string, cause string"
        )
        self.warehouse.failures.write(
            failures_df.withColumn("run_time", timestamp_literal(self.run_time))
        )

    def _ingest(self, batches: Batches) -> None:
        (batch,) = batches
        ingest_query(
            batch.metric_query, self.sources, self.warehouse, batch, self.run_time
        )

    def _train(self, batches: Batches) -> None:
        train_all(
            self._points(batches, Stage.TRAIN),
            self.warehouse,
            batches,
            self.run_time,
            self.seed,
        )
        candidate_failures = [
            BatchFailure(
                batch.metric_batch_name, Stage.TRAIN.value, batch.model_refusal()
            )
            for batch in batches
        ]
        if failures := [failure for failure in candidate_failures if failure.cause]:
            raise BatchesFailedError(failures)

    def _score(self, batches: Batches) -> None:
        models = self.warehouse.models.read() if self.models is None else self.models
        score(
            self._points(batches, Stage.SCORE),
            models,
            self.warehouse,
            batches,
            self.run_time,
        )

    def _alert(self, batches: Batches) -> None:
        start_time = lookback_start(batches, Stage.ALERT, self.run_time)
        scores = self.warehouse.at(batches[0].destination).scores.read(start_time)
        alert(
            self._points(batches, Stage.ALERT),
            scores,
            self.warehouse,
            batches,
            self.run_time,
        )

    def _notify(self, batches: Batches) -> None:
        notify(self.warehouse, batches, self.run_time)

    def _points(self, batches: Batches, stage: Stage) -> DataFrame:
        points = self.points
        if points is None:
            # Skip the batch filter for user queries, which may also read other batches.
            has_user_query = any(
                batch.alert_query if stage is Stage.ALERT else batch.feature_query
                for batch in batches
            )
            start_time = lookback_start(batches, stage, self.run_time)
            batch_filter = None if has_user_query else batch_names(batches)
            points = self.warehouse.at(batches[0].destination).metrics.read(
                start_time, batch_names=batch_filter
            )
        return (
            points.filter(F.col(TIMESTAMP) <= timestamp_literal(self.run_time))
            if self.hide_future
            else points
        )
