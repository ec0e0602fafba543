"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from quayside import runtime
from quayside.columns import ROW_ID
from quayside.operators.keyed import join_lookup, latest_by_key
from quayside.operators.nested import split_nested_tables
from quayside.operators.ordered import SkewAwareWindow, lag_value
from quayside.queries import increments
from quayside.queries.workspace import InputTables
from quayside.session import session_settings
from quayside.sources import trends


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def deliveries(spark, built_inputs):
    return spark.read.parquet(str(built_inputs / "handmade/issue_versions.parquet"))


def test_typed_normalization_prunes_columns_and_avoids_shuffles_and_python_udfs(
    deliveries,
):
    labels_df = split_nested_tables(
        deliveries.withColumn(ROW_ID, F.col("arrival_id")), "issues"
    )["issues__labels"]
    plan = get_executed_plan(labels_df)
    assert not re.search("Exchange|Python|body|assignees", plan)


def test_deduplication_applies_partial_group_limit_before_shuffle(deliveries):
    plan = get_executed_plan(
        latest_by_key(deliveries, ["id"], ["arrival_id"]).select("id", "title")
    )
    assert (
        re.search(r"(?s)Exchange.*WindowGroupLimit[^\n]*Partial", plan)
        and "body" not in plan
    )


def test_state_filter_is_pushed_down_to_scan(spark, built_inputs):
    plan = get_executed_plan(
        increments.cursor_filter(spark, str(built_inputs / "handmade"))
    )
    assert "EqualTo(state,open)" in plan and "labels" not in plan


def test_trend_responses_are_materialized_once_for_points_and_run_outcomes(
    spark, built_inputs
):
    runs_df, responses_df = InputTables(spark, str(built_inputs / "handmade")).recorded(
        "trends"
    )
    extracted = trends.extract(runs_df, responses_df, job_run_id=1)
    assert extracted.materialized() is extracted
    assert responses_df.inputFiles() and all(
        set(responses_df.inputFiles()).isdisjoint(df.inputFiles()) for df in extracted
    )
    outcome_dfs = [
        df.select("run_id", "failure")
        for df in (extracted.runs, trends.get_run_outcomes(runs_df, responses_df))
    ]
    assert sorted(outcome_dfs[0].collect()) == sorted(outcome_dfs[1].collect())


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = runtime.materialize(
        spark.range(60_000, numPartitions=8).selectExpr(
            "if(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS v"
        )
    )
    with session_settings(spark, skew_join_conf):
        joined_df = join_lookup(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        ).agg(F.max("v"), F.sum("count"))
        assert joined_df.collect()[0][1] == 30_000**2 + 30_000
        assert "skew=true" in get_executed_plan(joined_df)


def test_large_input_is_not_repartitioned_or_compacted(spark):
    large_df = spark.range(10**12)
    assert (
        runtime.repartition_small_input(large_df) is large_df
        and runtime.compact_small_input(large_df) is large_df
    )


def test_cluster_without_checkpoint_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_steps_clean_up_only_their_own_files(spark):
    retained_df = runtime.materialize(spark.range(3))
    with runtime.temporary_steps(spark):
        (temp_df,) = runtime.run_concurrently(
            spark, [lambda: runtime.materialize(spark.range(3))]
        )
        temp_file = Path(urlsplit(temp_df.inputFiles()[0]).path)
        assert temp_file.exists()
    assert not temp_file.exists() and retained_df.count() == 3


def test_two_window_passes_share_one_shuffle_without_hot_keys(spark):
    window = SkewAwareWindow(
        spark.range(60).selectExpr("id % 3 AS key", "id", "id div 30 AS value"),
        ["key"],
        ["id"],
    )
    changes_df = window.along(window.rows, before=lag_value(F.col("value"))).filter(
        "before IS DISTINCT FROM value"
    )
    numbered_df = window.numbered(changes_df, "n").select("id", "n")
    assert get_executed_plan(numbered_df).count("Exchange") == 1
    assert dict(numbered_df.collect()) == {0: 1, 1: 1, 2: 1, 30: 2, 31: 2, 32: 2}


def test_trend_partition_count_scales_with_responses_without_pre_shuffle_sort(spark):
    runs_df = spark.sql("SELECT 1L AS run_id, 'a' AS keywords, 'XA' AS country_code")
    columns = (
        "id AS response_id",
        "id AS run_id",
        "1 AS attempt",
        "200 AS http_status",
        "string(id) AS body",
    )
    plans = [
        get_executed_plan(
            trends.answered(runs_df, spark.range(count).selectExpr(*columns))
        )
        for count in (10**9, 10**10)
    ]
    base_partitions, scaled_partitions = (
        int(re.search(r"hashpartitioning\(run_id#\w+, (\d+)", plan)[1])
        for plan in plans
    )
    assert scaled_partitions > 9 * base_partitions
    assert all("Sort" not in plan.partition("hashpartitioning")[2] for plan in plans)
