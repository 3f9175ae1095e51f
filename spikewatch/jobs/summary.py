"""Summaries of a cycle's expected and actual output, for capacity planning and detecting inactive batches."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.errors import BatchFailure
from spikewatch.functions.times import timestamp_literal
from spikewatch.jobs.alert import evaluate_alerts, read_alerts
from spikewatch.jobs.feature_sets import build_feature_sets
from spikewatch.operators.batches import (
    Batches,
    batch_names,
    batch_rows,
    group_by_destination,
    count_by_batch,
    count_rows_by_series,
)
from spikewatch.operators.models import check_model_compatibility
from spikewatch.operators.skew import broadcast_if_small
from spikewatch.schemas import BATCH, NAME
from spikewatch.settings import Destination, Stage
from spikewatch.sources.scratch import materialize
from spikewatch.sources.tables import DatePartitionedTable
from spikewatch.sources.warehouse import Warehouse, run_id


def summarize_run(
    points: DataFrame,
    models: DataFrame,
    scores: DataFrame,
    warehouse: Warehouse,
    batches: Batches,
    run_time: datetime,
) -> DataFrame:
    """Count the metrics and rows each stage would produce per batch, and append the counts to the run log.

    No training or scoring is performed; scorable rows are determined from the models' feature names.
    """
    train_counts = (
        count_rows_by_series(features.rows)
        for features in build_feature_sets(points, batches, Stage.TRAIN, run_time)
    )
    compatibility_checks = (
        check_model_compatibility(features, models, batches)
        for features in build_feature_sets(points, batches, Stage.SCORE, run_time)
    )
    stage_counts = {
        ("n_train_metrics", "n_train_rows"): reduce(DataFrame.union, train_counts),
        ("n_scored_metrics", "n_scores"): reduce(
            DataFrame.union, compatibility_checks
        ).filter("reason IS NULL"),
        ("n_alerting_metrics", "n_alert_rows"): count_rows_by_series(
            evaluate_alerts(points, scores, batches, run_time)
        ),
    }
    summary = materialize(count_by_batch(warehouse.spark, batches, stage_counts))
    warehouse.run_log.write(summary.withColumn("run_time", timestamp_literal(run_time)))
    return summary


def build_stage_report(
    warehouse: Warehouse,
    batches: Batches,
    run_time: datetime,
    failures: Sequence[BatchFailure],
) -> DataFrame:
    """Summarize the ingest, score and alert output per batch for the cycle that just ran, given its ``failures``.

    Each row has the ``outcome``, plus ``n_rows``, ``n_metrics`` and ``mean_score`` computed from the stored tables.
    """
    runs = batch_rows(warehouse.spark, batches).select(BATCH, run_id(run_time))
    # Filter on literal ids so predicate pushdown can skip files from other runs.
    run_ids = [run.run_id for run in runs.collect()]

    def build_stage_rows(stage: Stage, df: DataFrame, score_expr: str) -> DataFrame:
        is_failed = F.col(BATCH).isin(
            [failure.batch_name for failure in failures if failure.stage == stage]
        )
        stored_rows = df.filter(~is_failed).selectExpr(
            BATCH, NAME, f"CAST({score_expr} AS DOUBLE) AS score", "true AS is_row"
        )
        label_columns = {
            "stage": F.lit(stage.value),
            "outcome": F.when(is_failed, "failed").otherwise("ok"),
        }
        return stored_rows.unionByName(
            runs.select(BATCH), allowMissingColumns=True
        ).withColumns(label_columns)

    def read_run_rows(tables: Iterable[DatePartitionedTable]) -> DataFrame:
        table_dfs = (
            table.read_all().drop(BATCH)
            for table in {table.path: table for table in tables}.values()
        )
        run_rows = reduce(DataFrame.union, table_dfs).filter(
            F.col("run_id").isin(run_ids)
        )
        return run_rows.join(broadcast_if_small(runs, len(batches)), "run_id")

    targets = [
        warehouse.at(destination) for destination in group_by_destination(batches)
    ] or [warehouse]
    stage_dfs = (
        build_stage_rows(
            Stage.INGEST, read_run_rows(target.metrics for target in targets), "NULL"
        ),
        build_stage_rows(
            Stage.SCORE,
            read_run_rows(target.scores for target in targets),
            "prob_anomaly",
        ),
        build_stage_rows(
            Stage.ALERT, read_alerts(warehouse, batches), "prob_anomaly_smooth"
        ),
    )
    count_aggs = F.count("is_row").alias("n_rows"), F.count_distinct(NAME).alias(
        "n_metrics"
    )
    combined_df = reduce(DataFrame.unionByName, stage_dfs)
    return combined_df.groupBy(BATCH, "stage", "outcome").agg(
        *count_aggs, F.avg("score").alias("mean_score")
    )


def get_message_sources(
    warehouse: Warehouse, batches: Batches, run_time: datetime
) -> DataFrame:
    """Return each message of a run with its query's source tables and their row counts for its metric."""

    def get_destination_sources(
        destination: Destination, destination_batches: Batches
    ) -> DataFrame:
        target = warehouse.at(destination)
        messages = warehouse.messages.read(
            run_time, run_time, batch_names(destination_batches)
        )
        for count_column, table in (
            ("n_points", target.metrics),
            ("n_scores", target.scores),
        ):
            messages = messages.join(
                table.read_all().groupBy(NAME).agg(F.count("*").alias(count_column)),
                NAME,
            )
        destination_columns = (
            F.lit(value).alias(setting)
            for setting, value in destination._asdict().items()
        )
        return messages.select(
            BATCH,
            NAME,
            *destination_columns,
            "n_points",
            "n_scores",
            "subject",
            "query_text",
        )

    return reduce(
        DataFrame.union,
        starmap(
            get_destination_sources,
            (group_by_destination(batches) or {Destination(): []}).items(),
        ),
    )
