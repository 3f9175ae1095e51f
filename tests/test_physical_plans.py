"""Tests for the Spark physical plan properties that the jobs rely on at scale."""

import re
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from spikewatch.functions.times import HOUR, timestamp_literal
from spikewatch.jobs.alert import evaluate_alerts
from spikewatch.jobs.ingest import import_history
from spikewatch.operators import skew
from spikewatch.operators.alerting import (
    union_points_and_scores,
    scored_points,
    with_mean_scores,
)
from spikewatch.operators.backtests import walk_forward
from spikewatch.operators.event_metrics import hourly_metrics
from spikewatch.operators.features import build_features
from spikewatch.operators.points import POINT_KEY
from spikewatch.operators.scoring import score_rows
from spikewatch.operators.series import order_series
from spikewatch.operators.skew import PART, PART_ROWS_SETTING, TASK_ROWS_SETTING
from spikewatch.operators.training import fit_and_score, fit_models
from spikewatch.plans import (
    alerts,
    detection,
    drills,
    features,
    metrics,
    quality,
    reports,
)
from spikewatch.plans.scenario import OPS_HOURLY
from spikewatch.settings import Stage
from spikewatch.sources.inputs import read_table, read_tables
from spikewatch.sources.scratch import MaterializedUnion, materialize
from spikewatch.sources.tables import PartitionedTable
from tests.helpers import (
    NOW,
    assert_same_rows,
    list_data_files,
    hours_ago,
    override_spark_conf,
    make_points_df,
    make_scores_df,
    collect_sorted_rows,
)

SMALL_TASK_CONF = {PART_ROWS_SETTING: "1000", TASK_ROWS_SETTING: "2500"}
METRIC_NAME_EXPRS = {
    "even": "string(id % 200)",
    "one_heavy": "if(id % 3 = 0, 'heavy', string(id % 200))",
}


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def count(operator, plan_text):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


def generate_points_df(spark, n_points, name_expr="string(id % 100)"):
    """Generate one point per second, ending at NOW."""
    timestamp_expr = (
        f"timestamp_seconds({int(NOW.timestamp())} - id) AS metric_timestamp"
    )
    metric_exprs = (
        "'ops_hourly' AS metric_batch_name",
        f"{name_expr} AS metric_name",
        "double(id * id % 97) AS metric_value",
    )
    return spark.range(n_points).selectExpr(timestamp_expr, *metric_exprs)


@pytest.mark.parametrize(
    "plan",
    [
        features.training_features,
        features.scoring_features,
        features.features_all_batches,
        alerts.alert_gate_report,
        alerts.replay_alert_runs,
        alerts.top_anomalous_metrics,
        reports.alert_report_lines,
        reports.metric_drilldown,
    ],
)
def test_rank_limits_apply_before_shuffle_and_execution_is_distributed_in_jvm(
    spark, sample_tables, explain, plan
):
    plan_text = explain(plan(spark, sample_tables), "simple")
    assert re.search(r"WindowGroupLimit .*, Partial", plan_text)
    assert not re.search("SinglePartition|Python|Arrow|Cartesian|NestedLoop", plan_text)


def test_features_use_one_shuffle_and_predicate_pushdown(spark, sample_tables, explain):
    plan_text = explain(features.training_features(spark, sample_tables))
    assert count("Exchange", plan_text) == 1
    (pushed_filters,) = re.findall("PushedFilters: .*", plan_text)
    assert (
        "EqualTo(metric_batch_name,ops_hourly)" in pushed_filters
        and "GreaterThanOrEqual(metric_timestamp" in pushed_filters
    )


def test_ingest_prunes_unused_columns(spark, sample_tables, explain):
    plan_text = explain(hourly_metrics(read_table(spark, sample_tables, "app_events")))
    assert (
        "ReadSchema: struct<event_id:bigint,event_ts:timestamp,app_name:string,event_type:string>"
        in plan_text
    )


def test_alerting_prunes_date_partitions_and_uses_one_shuffle_each_to_match_and_rank(
    spark, warehouse, explain
):
    warehouse.metrics.write(
        make_points_df(
            spark,
            [
                (timestamp, "ops_hourly", "m", 1.0)
                for timestamp in (NOW, hours_ago(900))
            ],
        )
    )
    warehouse.scores.write(
        make_scores_df(
            spark, [(timestamp, "m", 0.5) for timestamp in (NOW, hours_ago(900))]
        )
    )
    since = hours_ago(7 * 24)
    alerts_df = evaluate_alerts(
        warehouse.metrics.read(since), warehouse.scores.read(since), [OPS_HOURLY], NOW
    )
    assert ["metric_date=2024-01-31" in path for path in alerts_df.inputFiles()] == [
        True,
        True,
    ]
    assert count("Exchange", explain(alerts_df)) == 2 and "Broadcast" not in explain(
        alerts_df
    )


@pytest.mark.usefixtures("tiny_parts")
@pytest.mark.parametrize(
    "plan",
    [
        metrics.chained_ratio_metrics,
        reports.drilldown_alerting_metrics,
        quality.metric_name_collisions,
    ],
)
def test_semi_joins_salt_skewed_metrics(spark, awkward_tables, explain, plan):
    plan_texts = []
    original_append = MaterializedUnion.append

    def recording_append(self, df):
        plan_texts.append(explain(df, "simple"))
        original_append(self, df)

    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with mock.patch.object(MaterializedUnion, "append", recording_append):
            plan_texts.append(explain(plan(spark, awkward_tables), "simple"))
    semi_join_keys = re.findall(
        r"(?:SortMerge|ShuffledHash)Join \[(.*?)\], .* LeftSemi", "".join(plan_texts)
    )
    assert semi_join_keys and all(PART in keys for keys in semi_join_keys)


def test_models_are_shuffled_once_and_never_broadcast(spark, sample_tables, explain):
    points, models = read_tables(spark, sample_tables, "metric_points", "metric_models")
    plan_text = explain(
        score_rows(build_features(points, [OPS_HOURLY], Stage.SCORE, NOW), models)
    )
    assert (count("Exchange", plan_text), count("MapInArrow", plan_text)) == (2, 1)
    assert "Broadcast" not in plan_text


def test_training_uses_all_cores_for_small_inputs(spark, sample_tables):
    training_set = build_features(
        read_table(spark, sample_tables, "metric_points"),
        [OPS_HOURLY],
        Stage.TRAIN,
        NOW,
    )
    assert (
        fit_and_score(training_set, [OPS_HOURLY], []).rdd.getNumPartitions()
        >= spark.sparkContext.defaultParallelism
    )


def test_task_count_scales_with_series_count(spark):
    point_exprs = (
        f"timestamp'{NOW}' AS metric_timestamp",
        "'ops_hourly' AS metric_batch_name",
        "1D AS metric_value",
    )
    points = spark.range(200_000).selectExpr(*point_exprs, "string(id) AS metric_name")
    assert build_features(
        points, [OPS_HOURLY], Stage.TRAIN, NOW
    ).task_count() == pytest.approx(200, rel=0.3)


def test_large_merge_does_not_broadcast_highly_compressible_keys(
    spark, warehouse, explain
):
    warehouse.metrics.write(generate_points_df(spark, 30_000))
    restated = materialize(
        generate_points_df(spark, 20_000).withColumn("metric_value", F.lit(-1.0))
    )
    with mock.patch.object(
        PartitionedTable, "_save", autospec=True, side_effect=PartitionedTable._save
    ) as save_spy:
        warehouse.metrics.merge(restated, POINT_KEY)
    assert "Broadcast" not in explain(save_spy.call_args.args[-1])
    assert warehouse.metrics.read_all().selectExpr(
        "count(*)", "count_if(metric_value < 0)"
    ).first() == (30_000, 20_000)


@pytest.mark.parametrize("name", METRIC_NAME_EXPRS.values(), ids=METRIC_NAME_EXPRS)
def test_full_history_partitions_scale_with_row_count(spark, name):
    def rank_points():
        series = order_series(generate_points_df(spark, 30_000, name), look_back=3)
        return (
            series.rows.withColumn("rank", series.rank)
            .filter(series.is_own)
            .select(*POINT_KEY, "rank")
        )

    expected = collect_sorted_rows(rank_points())
    with override_spark_conf(spark, SMALL_TASK_CONF):
        repartitioned_df = rank_points()
        assert repartitioned_df.rdd.getNumPartitions() >= 12
        assert collect_sorted_rows(repartitioned_df) == expected


def test_merge_finds_affected_files_without_sorting_names_and_paths(
    spark, warehouse, explain
):
    warehouse.metrics.write(generate_points_df(spark, 20_000, "'other'"))
    unaffected_files = list_data_files(warehouse.metrics)
    points = generate_points_df(spark, 20_000)
    warehouse.metrics.write(points)
    with mock.patch.object(
        type(points), "collect", autospec=True, side_effect=type(points).collect
    ) as collect_spy:
        warehouse.metrics.merge(points, POINT_KEY)
    sort_inputs = re.findall(
        r"\) Sort\b.*\nInput.*", explain(collect_spy.call_args.args[0])
    )
    assert sort_inputs and not any("metric_name" in columns for columns in sort_inputs)
    assert (
        unaffected_files < list_data_files(warehouse.metrics)
        and warehouse.metrics.read_all().count() == 40_000
    )


def test_alert_episodes_use_bounded_partitions(spark, sample_tables, explain):
    expected = alerts.alert_episodes(spark, sample_tables).toArrow()
    with override_spark_conf(spark, SMALL_TASK_CONF):
        repartitioned_df = alerts.alert_episodes(spark, sample_tables)
        assert "REPARTITION_BY_NUM" in explain(repartitioned_df)
        assert_same_rows(repartitioned_df, expected)


@pytest.mark.parametrize("name", METRIC_NAME_EXPRS.values(), ids=METRIC_NAME_EXPRS)
def test_training_set_partitions_scale_with_row_count(spark, name):
    def build_training_rows():
        return build_features(
            generate_points_df(spark, 30_000, name), [OPS_HOURLY], Stage.TRAIN, NOW
        ).rows

    expected = collect_sorted_rows(build_training_rows())
    with override_spark_conf(spark, SMALL_TASK_CONF):
        repartitioned_df = build_training_rows()
        assert repartitioned_df.rdd.getNumPartitions() >= 12
        assert collect_sorted_rows(repartitioned_df) == expected


def test_backtest_avoids_shuffling_regular_forests_and_matches_stored_model_scores(
    spark, explain
):
    name_expr = "CASE WHEN id % 10 > 0 THEN 'heavy' WHEN id < 200 THEN 'new' WHEN id % 20 = 0 THEN 'light' END"
    points = generate_points_df(spark, 4_000, name_expr)
    trained_at = hours_ago(1)
    is_training_row = F.col("metric_timestamp") <= timestamp_literal(trained_at)
    training_set = build_features(
        points.filter(is_training_row), [OPS_HOURLY], Stage.TRAIN, trained_at
    )
    scoring_set = build_features(
        points, [OPS_HOURLY.scoring_all_points()], Stage.SCORE, NOW
    )
    columns = *POINT_KEY, "raw_score", "prob_anomaly"
    expected = collect_sorted_rows(
        score_rows(
            scoring_set, fit_models(training_set, [OPS_HOURLY], timestamp_literal(NOW))
        ).filter(~is_training_row),
        *columns,
    )

    scored_df = walk_forward(points, OPS_HOURLY, [trained_at], HOUR)
    assert "packed_nodes" not in explain(scored_df)
    assert collect_sorted_rows(scored_df, *columns) == expected != []
    with override_spark_conf(spark, SMALL_TASK_CONF):
        assert (
            collect_sorted_rows(
                walk_forward(points, OPS_HOURLY, [trained_at], HOUR), *columns
            )
            == expected
        )


def test_scan_partitions_scale_with_table_size(spark, tmp_path):
    points = generate_points_df(spark, 3_000_000).withColumn("metric_value", F.rand(0))
    points.write.option("maxRecordsPerFile", 100_000).parquet(
        str(tmp_path / "metric_points.parquet")
    )
    loaded_df = read_table(spark, str(tmp_path), "metric_points")
    assert loaded_df.rdd.getNumPartitions() >= 2 * spark.sparkContext.defaultParallelism
    assert loaded_df.sparkSession is spark and loaded_df.count() == 3_000_000


def test_sliding_windows_expand_preaggregated_counts(spark, awkward_tables, explain):
    (expand_input,) = re.findall(
        r"\) Expand\b.*\nInput.*",
        explain(metrics.trailing_hour_metrics(spark, awkward_tables)),
    )
    assert "pageview" in expand_input and "event_type" not in expand_input


def generate_scores_df(points):
    return points.selectExpr(
        "metric_timestamp", "metric_name", "metric_value / 64 AS prob_anomaly"
    )


@pytest.mark.parametrize("name", METRIC_NAME_EXPRS.values(), ids=METRIC_NAME_EXPRS)
def test_points_join_scores_in_bounded_partitions(spark, name):
    points = generate_points_df(spark, 30_000, name)
    with override_spark_conf(spark, SMALL_TASK_CONF):
        partition_sizes = (
            scored_points(points, generate_scores_df(points))
            .groupBy(F.spark_partition_id())
            .count()
        )
        total_rows, max_partition_rows = partition_sizes.agg(
            F.sum("count"), F.max("count")
        ).first()
    assert total_rows == 30_000 and max_partition_rows < 5_000


def test_large_and_small_table_join_strategies_agree_on_skewed_timestamp(
    spark, awkward_tables
):
    points, scores = read_tables(
        spark, awkward_tables, "metric_points", "metric_scores"
    )
    skewed_points = generate_points_df(spark, 20_000, "'crowded'").withColumn(
        "metric_timestamp", timestamp_literal(NOW)
    )
    values = 0.0, -0.0, None, float("nan"), 1.0, 1.0
    conflicting_points = make_points_df(
        spark, [(NOW, batch, "clashing", value) for batch in "ab" for value in values]
    )
    points = points.unionByName(skewed_points).unionByName(conflicting_points)
    scores = scores.unionByName(
        generate_scores_df(skewed_points.unionByName(conflicting_points.dropna())),
        allowMissingColumns=True,
    )
    with override_spark_conf(spark, SMALL_TASK_CONF):
        assert_same_rows(
            scored_points(points, scores),
            with_mean_scores(union_points_and_scores(points, scores)),
        )


def test_sql_alert_rule_filters_scores_by_metric_before_averaging(
    spark, awkward_tables, explain
):
    tables = read_tables(spark, awkward_tables, "metric_points", "metric_scores")
    alerts_df = evaluate_alerts(
        *tables, [replace(OPS_HOURLY, alert_query=drills.SMOOTHED_SCORE_RULE_SQL)], NOW
    )
    assert "LeftSemi" in explain(alerts_df, "simple").partition("partial_avg")[2]
    assert_same_rows(alerts_df, evaluate_alerts(*tables, [OPS_HOURLY], NOW))


@pytest.mark.parametrize("name", METRIC_NAME_EXPRS.values(), ids=METRIC_NAME_EXPRS)
def test_alert_evaluation_partitions_scale_with_row_count(spark, name):
    points = generate_points_df(spark, 30_000, name)
    expected = collect_sorted_rows(
        evaluate_alerts(points, generate_scores_df(points), [OPS_HOURLY], NOW)
    )
    with override_spark_conf(spark, SMALL_TASK_CONF):
        repartitioned_df = evaluate_alerts(
            points, generate_scores_df(points), [OPS_HOURLY], NOW
        )
        assert repartitioned_df.rdd.getNumPartitions() >= 12
        assert collect_sorted_rows(repartitioned_df) == expected != []


def test_large_training_set_is_fitted_without_extra_shuffle(spark, explain):
    with override_spark_conf(spark, SMALL_TASK_CONF):
        training_set = build_features(
            materialize(generate_points_df(spark, 30_000)),
            [OPS_HOURLY],
            Stage.TRAIN,
            NOW,
        )
        assert (
            count("Exchange", explain(fit_and_score(training_set, [OPS_HOURLY], [])))
            == 1
        )


def test_table_health_smoothing_partitions_scale_with_sample_count(
    spark, tmp_path, explain
):
    load_exprs = (
        "string(id) AS table_name",
        "'ok' AS load_status",
        "id AS rows_added",
        "0L AS rows_deleted",
    )
    table_loads = (
        spark.range(8)
        .selectExpr(*load_exprs)
        .withColumn("finished_at", timestamp_literal(hours_ago(700)))
    )
    table_loads.write.parquet(str(tmp_path / "table_loads.parquet"))
    with override_spark_conf(spark, SMALL_TASK_CONF):
        plan_text = explain(
            detection.detect_table_health_anomalies(spark, str(tmp_path)), "simple"
        )
    post_fit_plan = plan_text.partition("FlatMapGroupsInArrow")[0]
    assert (
        "REPARTITION_BY_NUM" in post_fit_plan
        and "WindowGroupLimit" not in post_fit_plan
    )


@pytest.mark.parametrize(
    ("few", "join"), [(1_000, "BroadcastHashJoin"), (10, "ShuffledHashJoin")]
)
def test_imported_scores_are_routed_without_sort_merge_join(
    spark, warehouse, explain, few, join
):
    points = generate_points_df(spark, 30_000, METRIC_NAME_EXPRS["one_heavy"])
    scores = generate_scores_df(points).withColumn("prob_normal", F.lit(0.5))
    metric_filter = "metric_name >= '5'"
    multi_batch_points = points.filter(metric_filter).withColumn(
        "metric_batch_name", F.expr("explode(array('ops_hourly', 'other'))")
    )
    with (
        override_spark_conf(
            spark, {**SMALL_TASK_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"}
        ),
        mock.patch.object(skew, "MAX_BROADCAST_ROWS", few),
        mock.patch.object(
            PartitionedTable, "_save", autospec=True, side_effect=PartitionedTable._save
        ) as save_spy,
    ):
        import_history(
            multi_batch_points,
            scores,
            warehouse,
            [OPS_HOURLY, replace(OPS_HOURLY, metric_batch_name="other")],
        )
    (plan_text,) = (
        explain(call.args[1], "simple")
        for call in save_spy.call_args_list
        if call.args[0] == warehouse.scores
    )
    assert re.search(f"{join}.*LeftSemi", plan_text) and "Sort" not in plan_text
    assert collect_sorted_rows(
        warehouse.scores.read_all(), *scores.columns
    ) == collect_sorted_rows(scores.filter(metric_filter))
