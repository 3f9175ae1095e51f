"""End-to-end anomaly detection plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.jobs.alert import read_alerts
from spikewatch.jobs.cycle import Cycle
from spikewatch.operators.event_metrics import hourly_metrics
from spikewatch.operators.features import build_features
from spikewatch.operators.score_history import smooth_and_flag
from spikewatch.operators.series import order_series
from spikewatch.operators.skew import top_n_per_group
from spikewatch.operators.training import fit_and_score
from spikewatch.plans.metrics import per_user_daily_metrics, table_health_metrics
from spikewatch.plans.scenario import OPS_HOURLY, RUN_TIME, SEED
from spikewatch.schemas import NAME, TIMESTAMP, VALUE
from spikewatch.settings import Stage, daily_batch, hourly_batch
from spikewatch.sources.inputs import read_table, read_tables
from spikewatch.sources.scratch import materialize
from spikewatch.sources.warehouse import Warehouse

FLAGGED_COLUMNS = (
    TIMESTAMP,
    NAME,
    VALUE,
    "raw_score",
    "prob_anomaly",
    "prob_anomaly_smooth",
    "alert_status",
)


def detect_anomalies_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full cycle on raw app events; return the scored points and whether their metric is alerting."""
    # There are no earlier scores, so this run scores the 72 points shown in an alert plus 3 for smoothing.
    batch = hourly_batch(
        "metrics_hourly",
        metric_query=lambda tables, _: hourly_metrics(tables["app_events"]),
        score_max_n=75,
        score_audit=True,
    )
    warehouse = Warehouse.temporary(spark)
    Cycle(
        warehouse,
        [batch],
        RUN_TIME,
        {"app_events": read_table(spark, folder, "app_events")},
        seed=SEED,
    ).run()

    scored = order_series(
        warehouse.score_audit.read_all(),
        batch.alert_smooth_n,
        max_rank=batch.score_max_n,
    )
    alerting_metrics = (
        read_alerts(warehouse, [batch])
        .select(NAME, F.lit(True).alias("alerting"))
        .distinct()
    )
    flagged = smooth_and_flag(scored, batch).join(alerting_metrics, NAME, "left")
    return flagged.select(*FLAGGED_COLUMNS, "alerting").fillna({"alerting": False})


def resume_score_alert_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate restarting a scheduled cycle that stopped after scoring, and return its alert rows."""
    points, models, scores = read_tables(
        spark, folder, "metric_points", "metric_models", "metric_scores"
    )
    warehouse = Warehouse.temporary(spark)
    warehouse.scores.write(scores)
    cycle = Cycle(warehouse, [OPS_HOURLY], RUN_TIME, points=points, models=models)
    cycle.run([Stage.SCORE])
    cycle.run([Stage.SCORE, Stage.ALERT])
    return read_alerts(warehouse, [OPS_HOURLY])


def detect_table_health_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Model each table's load pattern, and flag missed loads and sudden changes in its row count."""
    batch = hourly_batch("table_health")
    features = build_features(
        materialize(table_health_metrics(spark, folder)), [batch], Stage.TRAIN, RUN_TIME
    )
    scored = fit_and_score(features, [batch], carry=[TIMESTAMP, VALUE], seed=SEED)
    series = order_series(scored, batch.alert_smooth_n, sized_like=features.sized_like)
    return smooth_and_flag(series, batch).select(*FLAGGED_COLUMNS)


def detect_per_user_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a small model for each user's daily metrics, and score the latest day."""
    batch = daily_batch("users_daily")
    features = build_features(
        materialize(per_user_daily_metrics(spark, folder)),
        [batch],
        Stage.TRAIN,
        RUN_TIME,
    )
    scored = fit_and_score(features, [batch], carry=[TIMESTAMP, VALUE], seed=SEED)
    latest_scores = top_n_per_group(
        scored, [NAME], [F.desc(TIMESTAMP)], F.row_number(), 1
    )
    return latest_scores.select(
        TIMESTAMP,
        NAME,
        VALUE,
        "n_train",
        "raw_score",
        "score_min",
        "score_max",
        "prob_anomaly",
    )
