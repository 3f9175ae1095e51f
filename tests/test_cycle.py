"""End-to-end tests for pipeline cycles, run through the CLI and the API."""

from pathlib import Path

import pytest

from spikewatch.cli import main
from spikewatch.errors import BatchesFailedError
from spikewatch.jobs.cycle import Cycle
from spikewatch.schemas import BATCH, NAME, TIMESTAMP
from spikewatch.settings import BatchSettings
from spikewatch.sources.inputs import read_tables, table_path
from tests.helpers import (
    NOW,
    make_hourly_rows,
    hours_ago,
    make_points_df,
    collect_sorted_rows,
)

EXAMPLE_SETTINGS_DIR = str(Path(__file__).parents[1] / "examples" / "settings")


def test_example_settings_run_end_to_end(warehouse, events_with_burst):
    common_args = [
        "--warehouse",
        warehouse.root,
        "--settings",
        EXAMPLE_SETTINGS_DIR,
        "--run-time",
        "2024-01-31",
    ]
    source_args = ["--source", "app_events", f"{events_with_burst}/app_events.parquet"]
    assert main([*common_args, *source_args, "--stages", "ingest"]) == 0
    ingested_rows = collect_sorted_rows(warehouse.metrics.read_all())
    assert warehouse.models.versions() == []

    assert main([*common_args, *source_args]) == 0
    assert collect_sorted_rows(warehouse.metrics.read_all()) == ingested_rows
    assert set(collect_sorted_rows(warehouse.models.read(), BATCH)) == {
        ("sales_daily",),
        ("traffic_hourly",),
    }
    notified_metrics = collect_sorted_rows(warehouse.messages.read_all(), NAME)
    assert notified_metrics == collect_sorted_rows(
        warehouse.alerts.read_all().select(NAME).distinct()
    )
    assert ("storefront.pageview_last1h",) in notified_metrics


def test_cli_rejects_unknown_batch(warehouse, capsys):
    assert (
        main(
            [
                "--warehouse",
                warehouse.root,
                "--settings",
                EXAMPLE_SETTINGS_DIR,
                "--batch",
                "absent",
            ]
        )
        == 1
    )
    assert "absent" in capsys.readouterr().err


def test_cli_exits_with_error_naming_failed_batch(
    spark, warehouse, awkward_tables, capsys
):
    points, scores = read_tables(
        spark, awkward_tables, "metric_points", "metric_scores"
    )
    warehouse.metrics.write(points)
    warehouse.scores.write(scores)
    settings_args = [
        "--settings-table",
        table_path(awkward_tables, "batch_configs"),
        "--run-time",
        NOW.isoformat(),
    ]
    assert (
        main(
            [
                "--warehouse",
                warehouse.root,
                *settings_args,
                "--stages",
                "alert",
                "notify",
            ]
        )
        == 1
    )
    expected_error = "spikewatch: batch strict failed in stage notify: it alerts and is set to fail then\n"
    assert capsys.readouterr().err.endswith(expected_error)
    assert {("strict",), ("ops_hourly",)} <= set(
        collect_sorted_rows(warehouse.messages.read_all(), BATCH)
    )


def test_cycle_succeeds_without_data_or_batches(warehouse):
    Cycle(warehouse, [BatchSettings("b", fail_on_alert=True)], NOW).run()
    Cycle(warehouse, [], NOW).run()
    assert warehouse.models.read().isEmpty()
    assert all(
        table.read_all().isEmpty()
        for table in (warehouse.scores, warehouse.alerts, warehouse.messages)
    )


def test_backfill_excludes_future_data_for_built_in_and_custom_features(
    spark, warehouse
):
    feature_query = "SELECT *, metric_value AS x_level FROM metric_points WHERE metric_batch_name = :metric_batch_name"
    batches = [BatchSettings("b"), BatchSettings("c", feature_query=feature_query)]
    values = [1.0, 3.0, 2.0, 5.0, 4.0, 6.0]
    warehouse.metrics.write(
        make_points_df(
            spark,
            make_hourly_rows("built in", values)
            + make_hourly_rows("own", values[:4], "c"),
        )
    )
    Cycle(warehouse, batches, hours_ago(2), hide_future=True).run(["train", "score"])
    expected = [
        ("built in", hours_ago(2)),
        ("own", hours_ago(3)),
        ("own", hours_ago(2)),
    ]
    assert collect_sorted_rows(warehouse.scores.read_all(), NAME, TIMESTAMP) == expected


def test_metric_derived_by_feature_query_is_scored_after_retraining(spark, warehouse):
    feature_query = "SELECT metric_timestamp, 'derived' AS metric_name, metric_value, 1 AS x_one FROM metric_points"
    warehouse.metrics.write(make_points_df(spark, make_hourly_rows("m", [1.0])))
    cycle = Cycle(warehouse, [BatchSettings("b", feature_query=feature_query)], NOW)
    cycle.run(["train"])
    cycle.run(["train", "score"])
    assert collect_sorted_rows(warehouse.scores.read_all(), NAME) == [("derived",)]


def test_batch_failure_in_any_stage_does_not_block_other_batches(spark, warehouse):
    metric_query = "SELECT * FROM history WHERE metric_batch_name = :metric_batch_name"
    base_settings = {
        "metric_query": metric_query,
        "debug_alert_always": True,
        "alert_min_observations": 1,
    }
    # These queries are intentionally invalid. The alert query fails only at execution time.
    overrides_by_batch = {
        "no points": {"metric_query": "SELECT no_such_column FROM history"},
        "no model": {"model_type": "knn"},
        "no alerts": {
            "alert_query": "SELECT *, 1 / 0 AS prob_anomaly_smooth, 1 AS alert_status FROM metric_points"
        },
        "sound": {},
        "elsewhere": {"dataset": "other", "scores_table": "judged"},
    }
    batches = [
        BatchSettings(name, **base_settings | overrides)
        for name, overrides in overrides_by_batch.items()
    ]
    history = make_points_df(
        spark,
        [
            row
            for name in overrides_by_batch
            for row in make_hourly_rows(name, [1.0, 3.0, 2.0, 5.0], name)
        ],
    )
    with pytest.raises(
        BatchesFailedError, match="batch no points failed in stage ingest"
    ) as exc_info:
        Cycle(warehouse, batches, NOW, {"history": history}).run()

    expected_failures = [
        ("no alerts", "alert"),
        ("no model", "score"),
        ("no model", "train"),
        ("no points", "ingest"),
    ]
    assert (
        sorted(failure[:2] for failure in exc_info.value.failures) == expected_failures
    )
    assert collect_sorted_rows(
        warehouse.failures.read_all(), BATCH, "stage", "cause"
    ) == sorted(exc_info.value.failures)
    assert collect_sorted_rows(warehouse.scores.read_all(), NAME) == [
        ("no alerts",),
        ("sound",),
    ]
    assert collect_sorted_rows(
        warehouse.at(batches[-1].destination).scores.read_all(), NAME
    ) == [("elsewhere",)]
    assert collect_sorted_rows(warehouse.messages.read_all(), NAME) == [
        ("elsewhere",),
        ("sound",),
    ]
