"""Tests for ingest jobs and approximate metric operators."""

import math
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from spikewatch.errors import SchemaError
from spikewatch.jobs.ingest import (
    backfill_hourly,
    catch_up_hourly,
    ingest,
    ingest_feed,
    ingest_query,
    restate,
)
from spikewatch.operators.ratios import compute_chained_ratios
from spikewatch.plans import metrics, metrics_sql, scoring, scoring_sql
from spikewatch.schemas import FEED_SCHEMA, NAME, POINTS_SCHEMA, TIMESTAMP, VALUE
from spikewatch.settings import BatchSettings
from spikewatch.sources.inputs import read_feed, read_table, read_tables
from tests.helpers import (
    NOW,
    crash_on_write,
    make_df,
    hours_ago,
    run_sql,
    collect_sorted_rows,
)

EVENTS_SCHEMA = "event_id bigint, event_ts timestamp, received_ts timestamp, app_name string, event_type string"


def test_invalid_and_non_finite_values_are_stored_as_zero(spark, warehouse):
    raw_values = {"a": "1.5", "b": "x", "c": None, "d": "NaN", "e": "-Infinity"}
    raw_df = make_df(
        spark,
        [(NOW, "ignored", *pair) for pair in raw_values.items()],
        {**POINTS_SCHEMA, VALUE: "string"},
    )
    assert ingest(raw_df, warehouse, "b") == 5
    assert collect_sorted_rows(warehouse.metrics.read_all(), NAME, VALUE) == [
        ("a", 1.5),
        ("b", 0),
        ("c", 0),
        ("d", 0),
        ("e", 0),
    ]


def test_user_sql_runs_in_utc_with_bound_parameters_and_leaves_no_temp_view(
    spark, warehouse
):
    sql = """
    SELECT CAST(date_trunc('DAY', :run_time) AS TIMESTAMP_NTZ) AS metric_timestamp,
      concat('{', :metric_batch_name, '}') AS metric_name, count(*) * :alert_max_n AS metric_value
    FROM numbers;
    """
    ingest_query(
        sql,
        {"numbers": spark.range(2)},
        warehouse,
        BatchSettings("it's"),
        datetime(2024, 1, 31, 1),
    )
    assert collect_sorted_rows(warehouse.metrics.read_all(), *POINTS_SCHEMA) == [
        (NOW, "it's", "{it's}", 144)
    ]
    assert not spark.catalog.tableExists("numbers")


def test_query_missing_required_column_writes_nothing(warehouse):
    with pytest.raises(SchemaError, match=VALUE):
        ingest_query(
            "SELECT :run_time AS metric_timestamp, 'm' AS metric_name",
            {},
            warehouse,
            BatchSettings("b"),
            NOW,
        )
    assert not warehouse.metrics.exists()


def test_every_feed_row_is_stored_or_quarantined_once(spark, warehouse, awkward_tables):
    feed = read_table(spark, awkward_tables, "metric_feed")
    assert sum(ingest_feed(feed, warehouse)) == feed.count()
    assert ingest_feed(feed, warehouse) == (0, 0)
    rejected = warehouse.quarantine.read_all()
    assert collect_sorted_rows(rejected, *FEED_SCHEMA) == collect_sorted_rows(
        feed.join(warehouse.metrics.read_all(), "feed_id", "left_anti")
    )
    assert set(collect_sorted_rows(rejected, "reason")) == {
        ("invalid_timestamp",),
        ("blank_batch_name",),
        ("blank_metric_name",),
    }


def test_rejects_feed_missing_required_column(spark, tmp_path):
    make_df(spark, [], FEED_SCHEMA).drop(NAME).write.parquet(str(tmp_path / "feed"))
    with pytest.raises(SchemaError, match=NAME):
        read_feed(spark, str(tmp_path / "feed"))


def test_restate_is_idempotent(spark, warehouse, awkward_tables):
    feed = read_table(spark, awkward_tables, "metric_feed")
    assert set(collect_sorted_rows(restate(feed, warehouse), "outcome")) == {
        ("inserted",)
    }
    before = collect_sorted_rows(warehouse.metrics.read_all())
    assert set(collect_sorted_rows(restate(feed, warehouse), "outcome")) == {
        ("updated",)
    }
    assert collect_sorted_rows(warehouse.metrics.read_all()) == before


def test_catch_up_skips_completed_empty_runs_and_recovers_from_crash(spark, warehouse):
    late_event = (1, hours_ago(5.5), hours_ago(2), "app", "pageview")
    events = make_df(
        spark,
        [late_event, (2, hours_ago(2.5), hours_ago(1), "app", "pageview")],
        EVENTS_SCHEMA,
    )
    assert backfill_hourly(events, warehouse, "b", through=hours_ago(5)) == 0

    with crash_on_write(warehouse.ingest_runs):
        catch_up_hourly(events, warehouse, "b", NOW)
    assert catch_up_hourly(events, warehouse, "b", NOW) == 0
    assert collect_sorted_rows(warehouse.metrics.read_all(), TIMESTAMP, VALUE) == [
        (hours_ago(2), 0),
        (hours_ago(2), 1),
    ]


def test_unresolved_ratios_include_reason(spark, awkward_tables):
    chains = compute_chained_ratios(
        *read_tables(spark, awkward_tables, "ratio_definitions", "metric_points")
    )
    cycle_reasons = dict.fromkeys(
        ("hen", "egg", "itself", "of a cycle"), "cycle_or_unresolved_operand"
    )
    missing_operand_reasons = {
        "null operand": "null_operand",
        "unknown operand": "unknown_operand",
    }
    assert (
        dict(collect_sorted_rows(chains.unresolved))
        == missing_operand_reasons | cycle_reasons
    )


def get_values_near_quantile(sorted_values, quantile):
    n = len(sorted_values)
    return sorted_values[
        max(math.floor((quantile - 0.005) * n), 1)
        - 1 : math.ceil((quantile + 0.005) * n)
    ]


@pytest.fixture(scope="module")
def busy_tables(spark, awkward_tables, tmp_path_factory):
    """Write the edge-case events plus an app with enough users and calls to cause sketch approximation error."""
    data_dir = tmp_path_factory.mktemp("busy")
    timestamp_expr = f"timestamp_seconds({int(datetime(2024, 1, 20, tzinfo=UTC).timestamp())} + id * 3)"
    user_expr = "id * id % 40009"
    latency_expr = "int(id * 7919 % 9973)"
    high_volume_events = spark.range(60_000).selectExpr(
        "id + 9000",
        timestamp_expr,
        timestamp_expr,
        "'busy'",
        "'api_call'",
        user_expr,
        "0L",
        latency_expr,
    )
    events = read_table(spark, awkward_tables, "app_events").union(high_volume_events)
    pq.write_table(events.toArrow(), data_dir / "app_events.parquet")
    return str(data_dir)


def test_approx_active_users_are_within_tolerance(spark, busy_tables):
    exact = {
        (timestamp, name): n_users
        for timestamp, name, n_users in collect_sorted_rows(
            run_sql(busy_tables, metrics_sql.EXACT_ACTIVE_USERS)
        )
    }
    estimates = collect_sorted_rows(
        metrics.approx_active_user_metrics(spark, busy_tables), TIMESTAMP, NAME, VALUE
    )
    assert len(estimates) == len(exact)
    assert max(exact.values()) > 15_000
    for timestamp, name, n_users in estimates:
        assert n_users.is_integer() and n_users >= 1
        assert n_users == pytest.approx(exact[timestamp, name], rel=0.05)


def test_approx_latency_percentiles_are_within_tolerance(spark, busy_tables):
    daily_latencies = collect_sorted_rows(
        run_sql(busy_tables, metrics_sql.SORTED_LATENCIES)
    )
    points = collect_sorted_rows(metrics.approx_latency_metrics(spark, busy_tables))
    estimates = {(timestamp, name): value for timestamp, _, name, value in points}
    assert len(estimates) == 3 * len(daily_latencies)
    for timestamp, app, latencies in daily_latencies:
        for percentile in (50, 95, 99):
            assert estimates[
                timestamp, f"{app}.latency_p{percentile}_last24h"
            ] in get_values_near_quantile(latencies, percentile / 100)


def test_approx_score_quantiles_are_within_tolerance(spark, awkward_tables):
    exact = dict(
        collect_sorted_rows(run_sql(awkward_tables, scoring_sql.SORTED_SCORES))
    )
    estimates = collect_sorted_rows(
        scoring.approx_score_quantiles(spark, awkward_tables)
    )
    assert len(estimates) == len(exact)
    for name, n_scores, *quantile_values in estimates:
        assert n_scores == len(exact[name])
        assert all(
            value in get_values_near_quantile(exact[name], quantile)
            for value, quantile in zip(quantile_values, (0.9, 0.95, 0.99))
        )
