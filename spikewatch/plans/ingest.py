"""Plans that ingest points into the metrics table and read stored tables."""

from __future__ import annotations

import logging
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.errors import WriteConflictError
from spikewatch.functions.times import DAY, HOUR
from spikewatch.functions.values import all_not_null
from spikewatch.jobs import ingest
from spikewatch.operators.event_metrics import RUN_DELAY
from spikewatch.operators.points import POINT_KEY, parse_valid_feed_rows, clean_points
from spikewatch.operators.quality import compute_daily_volume
from spikewatch.plans.scenario import RUN_TIME
from spikewatch.schemas import DATE, POINTS_SCHEMA, TIMESTAMP
from spikewatch.settings import daily_batch
from spikewatch.sources.inputs import read_feed, read_table, table_path
from spikewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ORDERS_BY_NATION_SQL = """
WITH by_nation AS (
  SELECT n_name,
    count(*) AS orders_total,
    count_if(o_orderdate >= :run_time - INTERVAL 30 DAYS) AS orders_last30d,
    sum(o_totalprice) FILTER (WHERE o_orderdate >= :run_time - INTERVAL 30 DAYS) AS revenue_last30d
  FROM orders
  JOIN customer ON o_custkey = c_custkey
  JOIN nation ON c_nationkey = n_nationkey
  WHERE o_orderdate < :run_time
  GROUP BY n_name
)
SELECT :run_time AS metric_timestamp, concat(n_name, '.', measure) AS metric_name, metric_value
FROM by_nation UNPIVOT INCLUDE NULLS (metric_value FOR measure IN (orders_total, orders_last30d, revenue_last30d))
"""


def ingest_hourly_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest hourly page views and API calls per app."""
    warehouse = Warehouse.temporary(spark)
    ingest.ingest_hourly(
        read_table(spark, folder, "app_events"), warehouse, "metrics_hourly"
    )
    return warehouse.metrics.read_all().select(*POINTS_SCHEMA)


def ingest_daily_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest daily sign-ups, churn, sign-up-to-churn ratio and revenue per app."""
    warehouse = Warehouse.temporary(spark)
    ingest.ingest_daily(
        read_table(spark, folder, "app_events"), warehouse, "metrics_daily"
    )
    return warehouse.metrics.read_all().select(*POINTS_SCHEMA)


def ingest_query_results(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest valid rows from the text feed and quarantine the rest."""
    warehouse = Warehouse.temporary(spark)
    ingest.ingest_feed(read_feed(spark, table_path(folder, "metric_feed")), warehouse)
    return warehouse.metrics.read_all().select("feed_id", *POINTS_SCHEMA)


def ingest_user_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a SQL-defined batch: orders and revenue by nation, as of 1 August 2001."""
    warehouse = Warehouse.temporary(spark)
    sources = {
        name: read_table(spark, folder, name)
        for name in ("orders", "customer", "nation")
    }
    run_time = datetime(2001, 8, 1, tzinfo=UTC)
    ingest.ingest_query(
        ORDERS_BY_NATION_SQL, sources, warehouse, daily_batch("orders_daily"), run_time
    )
    return warehouse.metrics.read_all().select(*POINTS_SCHEMA)


def ingest_write_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed in each write mode and return the resulting daily row and metric counts."""
    history = read_table(spark, folder, "metric_points").filter(all_not_null(TIMESTAMP))
    new_points = parse_valid_feed_rows(read_table(spark, folder, "metric_feed"))

    def run_write_case(
        case_name: str, existing_points: DataFrame, mode: str
    ) -> DataFrame:
        table = Warehouse.temporary(spark).metrics
        table.write(existing_points)
        try:
            table.write(new_points, mode)
        except WriteConflictError as error:
            log.warning("load %s was refused: %s", case_name, error)
        return compute_daily_volume(table.read_all()).select(
            F.lit(case_name).alias("write_case"), DATE, "n_rows", "n_metrics"
        )

    volumes = (
        run_write_case("append", history, "append"),
        run_write_case("truncate", history, "truncate"),
        run_write_case("if_empty_filled", history, "if_empty"),
        run_write_case("if_empty_blank", history.filter("false"), "if_empty"),
    )
    return reduce(DataFrame.union, volumes)


def ingest_catch_up_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly metrics after scheduled ingestion catches up from a one-week outage."""
    warehouse = Warehouse.temporary(spark)
    events = read_table(spark, folder, "app_events")
    ingest.backfill_hourly(
        events, warehouse, "metrics_hourly", through=RUN_TIME - 7 * DAY
    )
    # Catch-up writes nothing once no missed runs remain.
    while ingest.catch_up_hourly(
        events, warehouse, "metrics_hourly", now=RUN_TIME + RUN_DELAY
    ):
        log.info("made up missed runs; checking for more")
    return warehouse.metrics.read_all().select(*POINTS_SCHEMA)


def upsert_restated_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into the metrics table and return each row with its outcome: updated, inserted or kept."""
    warehouse = Warehouse.temporary(spark)
    warehouse.metrics.write(clean_points(read_table(spark, folder, "metric_points")))
    outcomes = ingest.restate(read_table(spark, folder, "metric_feed"), warehouse)
    merged = warehouse.metrics.read_all().join(outcomes, list(POINT_KEY), "left")
    return merged.select(*POINTS_SCHEMA, "outcome").fillna({"outcome": "kept"})


def read_metrics_since(spark: SparkSession, folder: str) -> DataFrame:
    """Write points and scores partitioned by date, and return their daily volumes since 18:00 on 23 January."""
    warehouse = Warehouse.temporary(spark)
    since = RUN_TIME - 7 * DAY - 6 * HOUR
    volumes = []
    for name, table in (
        ("metric_points", warehouse.metrics),
        ("metric_scores", warehouse.scores),
    ):
        table.write(read_table(spark, folder, name))
        volumes.append(
            compute_daily_volume(table.read(since)).select(
                F.lit(name).alias("source_table"), "*"
            )
        )
    return reduce(DataFrame.union, volumes)
