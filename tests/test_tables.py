"""Tests for partitioned tables, the model store and scratch storage."""

from datetime import date
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from spikewatch.errors import SchemaError, SettingsError, WriteConflictError
from spikewatch.operators.models import get_current_models, select_required_models
from spikewatch.operators.points import POINT_KEY
from spikewatch.schemas import (
    ALERT_ROWS_SCHEMA,
    BATCH,
    NAME,
    PORTABLE_MODELS_SCHEMA,
    POINTS_SCHEMA,
    SCORES_SCHEMA,
    VALUE,
)
from spikewatch.sources import commits, scratch
from spikewatch.streaming.supervision import run_concurrently
from tests.helpers import (
    NOW,
    crash_in_swap,
    list_data_files,
    make_df,
    hours_ago,
    make_points_df,
    collect_sorted_rows,
)

OLD = (hours_ago(48), "b", "m", 1.0)
NEW = (NOW, "b", "m", 2.0)


def read_table_rows(table, columns=POINTS_SCHEMA):
    return collect_sorted_rows(table.read_all(), *columns)


def test_missing_table_reads_as_empty(warehouse):
    assert read_table_rows(warehouse.metrics) == []
    assert warehouse.models.read().isEmpty()


def test_rows_are_partitioned_by_utc_date(spark, warehouse):
    assert (
        warehouse.metrics.write(
            make_points_df(spark, [NEW, (hours_ago(1e-6), "b", "m", 1.0)])
        )
        == 2
    )
    partition_dirs = sorted(
        path.name for path in Path(warehouse.metrics.path).glob("metric_date=*")
    )
    assert partition_dirs == ["metric_date=2024-01-30", "metric_date=2024-01-31"]


def test_read_requires_lower_bound_and_bounds_are_inclusive(spark, warehouse):
    warehouse.metrics.write(
        make_points_df(
            spark, [OLD, NEW, (hours_ago(48.001), "b", "m", 3.0), (None, "b", "m", 4.0)]
        )
    )
    assert collect_sorted_rows(
        warehouse.metrics.read(hours_ago(48), NOW), *POINTS_SCHEMA
    ) == [OLD, NEW]
    with pytest.raises(SettingsError, match="lower time bound"):
        warehouse.metrics.read(None)


def test_failed_writes_leave_table_unchanged(spark, warehouse):
    table = warehouse.metrics
    new_df = make_points_df(spark, [NEW])
    table.write(make_points_df(spark, [OLD]))
    with pytest.raises(SettingsError, match="unknown write mode"):
        table.write(new_df, "upsert")
    with pytest.raises(WriteConflictError, match="already holds rows"):
        table.write(new_df, "if_empty")
    with pytest.raises(SchemaError, match="lacks"):
        table.write(new_df.drop(VALUE))
    with pytest.raises(SchemaError, match="metric_value is string"):
        table.write(new_df.withColumn(VALUE, F.lit("2")))
    with pytest.raises(Exception, match="broken input"):
        table.write(
            new_df.withColumn(VALUE, F.raise_error("broken input").cast("double")),
            "truncate",
        )
    assert read_table_rows(table) == [OLD]


def test_truncate_rejects_non_table_directory(spark, warehouse):
    unrelated_file = Path(warehouse.metrics.path, "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    with pytest.raises(WriteConflictError, match="something other than a table"):
        warehouse.metrics.write(make_points_df(spark, [NEW]), "truncate")
    assert unrelated_file.exists()


def test_null_score_aborts_entire_write(spark, warehouse):
    with pytest.raises(Exception, match="prob_anomaly must not be null"):
        warehouse.scores.write(
            make_df(
                spark,
                [(NOW, "m", 0.5, 0.5), (hours_ago(48), "m", 0.5, None)],
                SCORES_SCHEMA,
            )
        )
    assert read_table_rows(warehouse.scores, SCORES_SCHEMA) == []


def test_merge_rewrites_only_files_with_updated_keys(spark, warehouse):
    table = warehouse.metrics
    updated_row = (NOW, "b", "m", 9.0)
    same_file_row = (NOW, "b", "n", 5.0)
    other_batch_row = (NOW, "c", "m", 6.0)
    other_file_row = (NOW, "b", "o", 7.0)
    table.write(make_points_df(spark, [OLD, other_batch_row, other_file_row]))
    untouched_files = list_data_files(table)
    table.write(make_points_df(spark, [NEW, NEW, same_file_row]))
    for _ in range(2):
        assert table.merge(make_points_df(spark, [updated_row]), POINT_KEY) == 1
        assert read_table_rows(table) == [
            OLD,
            updated_row,
            same_file_row,
            other_file_row,
            other_batch_row,
        ]
    assert len(
        list_data_files(table) - untouched_files
    ) == 1 and untouched_files < list_data_files(table)


def test_bounded_read_prunes_files_by_date_and_batch(spark, warehouse):
    warehouse.metrics.write(
        make_points_df(
            spark, [OLD, NEW, *((NOW, batch, "m", 1.0) for batch in ("c", "", None))]
        )
    )
    assert len(warehouse.metrics.read(hours_ago(1)).inputFiles()) == 4
    for name in ("b", ""):
        batch_df = warehouse.metrics.read(hours_ago(1), batch_names=[name, "absent"])
        assert len(batch_df.inputFiles()) == 1 and collect_sorted_rows(
            batch_df, BATCH
        ) == [(name,)]


@pytest.mark.parametrize("n_moves", range(6))
def test_merge_is_atomic_on_crash_during_file_swap(spark, warehouse, n_moves):
    table = warehouse.metrics
    unchanged_row = (NOW, "b", "n", 5.0)
    updated_rows = [(*OLD[:3], 8.0), (*NEW[:3], 9.0)]
    table.write(make_points_df(spark, [OLD, NEW, unchanged_row]))
    with crash_in_swap(n_moves):
        table.merge(make_points_df(spark, updated_rows), POINT_KEY)
    expected = [*(updated_rows if n_moves else [OLD, NEW]), unchanged_row]
    assert read_table_rows(table) == expected
    assert (
        collect_sorted_rows(spark.read.parquet(table.path), *POINTS_SCHEMA) == expected
    )


def test_concurrent_batch_writes_to_same_date_preserve_all_rows(spark, warehouse):
    def write_batch(batch):
        for value in (1.0, 2.0, 3.0):
            updates_df = make_points_df(
                spark, [(NOW, batch, "m", value), (NOW, batch, f"new {value}", value)]
            )
            warehouse.metrics.merge(updates_df, POINT_KEY)
            warehouse.scores.write(
                make_df(spark, [(NOW, batch, 0.5, 0.5)], SCORES_SCHEMA)
            )

    warehouse.metrics.write(
        make_points_df(spark, [(NOW, batch, "m", 0.0) for batch in "abc"])
    )
    run_concurrently(*(partial(write_batch, batch) for batch in "abc"))
    expected_per_batch = [
        ("m", 3.0),
        ("new 1.0", 1.0),
        ("new 2.0", 2.0),
        ("new 3.0", 3.0),
    ]
    assert read_table_rows(warehouse.metrics) == [
        (NOW, batch, *row) for batch in "abc" for row in expected_per_batch
    ]
    assert warehouse.scores.read_all().count() == 9


def test_merge_raises_conflict_when_files_are_replaced_concurrently(spark, warehouse):
    table = warehouse.metrics
    original_commit = commits.commit
    table.write(make_points_df(spark, [NEW]))

    def commit_with_conflict(spark, path, write, replaced):
        def write_with_concurrent_commit(staging_dir):
            written = write(staging_dir)
            original_commit(spark, path, lambda _: {}, replaced)
            return written

        original_commit(spark, path, write_with_concurrent_commit, replaced)

    with mock.patch.object(commits, "commit", commit_with_conflict), pytest.raises(
        WriteConflictError, match="another writer"
    ):
        table.merge(make_points_df(spark, [NEW]), POINT_KEY)
    assert read_table_rows(table) == []


def test_merge_preserves_existing_rows_with_null_timestamp(spark, warehouse):
    null_timestamp_rows = [(None, "b", "first", 1.0), (None, "b", "second", 2.0)]
    for row in null_timestamp_rows:
        warehouse.metrics.merge(make_points_df(spark, [row]), POINT_KEY)
    assert read_table_rows(warehouse.metrics) == null_timestamp_rows


def test_replace_partitions_with_empty_input_clears_partition(spark, warehouse):
    warehouse.metrics.write(make_points_df(spark, [OLD, NEW]))
    warehouse.metrics.replace_partitions(make_points_df(spark, []), [date(2024, 1, 31)])
    assert read_table_rows(warehouse.metrics) == [OLD]


def test_replace_partitions_handles_special_batch_names(spark, warehouse):
    names = ["", "007", "a/b=c%20 é", "kept"]
    warehouse.alerts.write(
        make_df(
            spark, [(NOW, name, "m", 1.0, 0.9, 1) for name in names], ALERT_ROWS_SCHEMA
        )
    )
    assert read_table_rows(warehouse.alerts, [BATCH]) == [(name,) for name in names]
    assert collect_sorted_rows(warehouse.alerts.read_partitions([""]), BATCH) == [("",)]
    warehouse.alerts.replace_partitions(
        make_df(spark, [], ALERT_ROWS_SCHEMA), names[:-1]
    )
    assert read_table_rows(warehouse.alerts, [BATCH]) == [("kept",)]


def publish(warehouse, *models):
    rows = [
        (model_id, name, trained_at, [], 1, 0.5, 0.5, [])
        for model_id, name, trained_at in models
    ]
    warehouse.models.publish(
        make_df(warehouse.spark, rows, PORTABLE_MODELS_SCHEMA).coalesce(1)
    )


def test_published_model_becomes_current(warehouse):
    publish(warehouse, (1, "a", NOW), (2, "b", NOW))
    publish(warehouse, (3, "a", hours_ago(5)))
    assert collect_sorted_rows(
        get_current_models(warehouse.models.read()), NAME, "model_id"
    ) == [("a", 3), ("b", 2)]


def test_current_model_per_metric_is_selected_and_survives_pruning(spark, warehouse):
    publish(warehouse, (-1, "stale", NOW), (-2, "a", NOW))
    for version in range(29):
        publish(
            warehouse,
            *(
                (10 * version + i, name, NOW)
                for i, name in enumerate("ab" if version % 2 else "xy")
            ),
        )
    names_df = make_df(
        spark, [("a",), ("a",), ("stale",), ("unknown",)], f"{NAME} string"
    )
    current_models = collect_sorted_rows(
        get_current_models(warehouse.models.read()), NAME, "model_id"
    )
    for max_broadcast_rows in (1, 100):
        with mock.patch(
            "spikewatch.operators.models.MAX_BROADCAST_ROWS", max_broadcast_rows
        ):
            assert collect_sorted_rows(
                select_required_models(warehouse.models.read(), names_df), "model_id"
            ) == [(-1,), (270,)]

    with crash_in_swap(10):
        warehouse.models.prune(keep=1)
    for _ in range(2):
        assert len(warehouse.models.versions()) == 2
        assert (
            collect_sorted_rows(warehouse.models.read(), NAME, "model_id")
            == current_models
        )
        warehouse.models.prune(keep=1)


def test_scratch_uses_checkpoint_dir_and_scope_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    outer_df = scratch.materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.cleanup_scope():
        assert scratch.materialize(outer_df).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_scratch_requires_shared_checkpoint_dir_on_cluster():
    spark_context = mock.Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match=scratch.CHECKPOINT_SETTING):
        scratch.create_temp_folder(
            mock.Mock(sparkContext=spark_context, conf={}), "rows"
        )
