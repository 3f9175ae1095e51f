"""Execution of user-defined queries for metrics, features and alert rules."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from spikewatch.functions.times import as_utc, days_before
from spikewatch.schemas import quote_identifier
from spikewatch.session import bind_to_session, clone_session
from spikewatch.settings import BatchSettings, Stage, UserQuery


def run_user_query(
    spark: SparkSession,
    query: UserQuery,
    tables: Mapping[str, DataFrame],
    run_time: datetime,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a user-supplied function or SQL query. SQL runs in UTC with ``:run_time`` and ``parameters`` bound.

    SQL can query both the catalog and ``tables``, which are registered as temp views in a cloned session
    to leave the caller's catalog unchanged.
    """
    if callable(query):
        return query(tables, as_utc(run_time))
    utc_session = clone_session(spark, {"spark.sql.session.timeZone": "UTC"})
    for name, df in tables.items():
        bind_to_session(df, utc_session).createOrReplaceTempView(quote_identifier(name))
    return bind_to_session(
        utc_session.sql(
            query, args={**(parameters or {}), "run_time": as_utc(run_time)}
        ),
        spark,
    )


def build_query_parameters(
    batch: BatchSettings, stage: Stage, run_time: datetime
) -> dict[str, Any]:
    """Build named SQL parameters from the batch's name, numeric and boolean settings, and limits for ``stage``."""
    parameters = {
        name: value
        for name, value in vars(batch).items()
        if isinstance(value, int | float)
    }
    parameters["metric_batch_name"] = batch.metric_batch_name
    if stage is not Stage.INGEST:
        limits = batch.limits(stage)
        parameters |= limits._asdict() | {
            "since": days_before(run_time, limits.lookback_days)
        }
    return parameters
