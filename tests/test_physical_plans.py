"""Tests for scans, shuffles and skew handling in physical plans."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from panelrisk.functions.months import Months
from panelrisk.ml.oversampling import smote
from panelrisk.operators.joins import (
    BROADCAST_LIMIT_CONF,
    broadcast_if_small,
    find_hot_keys,
    salted_join,
)
from panelrisk.operators.registry import load_registry
from panelrisk.queries import scorecard
from tests.support import (
    event_log,
    executed_plan,
    force_multi_partition_shuffles,
    collect_sorted_rows,
    settings,
)


def test_scoring_plan_has_no_shuffle_join_or_python_udf(small):
    plan = executed_plan(small.scores().select("company_id", "final_score"))
    assert not re.search("Exchange|Join|Python", plan)


def test_mart_shuffles_wide_registry_rows_once(spark, small):
    with force_multi_partition_shuffles(spark):
        plan = executed_plan(small.scoring_job().rows(Months.of_year(2024))).split(
            "== Initial Plan =="
        )[0]
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python|SinglePartition|Window", plan
    )
    registry_subplan = plan[plan.rindex("Exchange hashpartitioning") :]
    assert "company_name" in registry_subplan and "Join" not in registry_subplan
    assert re.search(
        r"Join \[company_id#\d+, ym#\d+, industry#\d+\]", plan
    ).start() == plan.index("Join [")


def test_roc_auc_shuffles_rows_once_then_only_partial_aggregates(spark, small):
    plan = executed_plan(scorecard.roc_auc(spark, small.path)).split(
        "== Initial Plan =="
    )[0]
    exchange_children = re.findall(r"Exchange \w+partitioning.*\n(.*)", plan)
    assert ["partial_" in child for child in exchange_children] == [True, True, False]


def max_shuffle_records_read(events):
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return max(
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    )


def test_smote_distributes_duplicate_minority_points_across_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 42_000, numPartitions=12).selectExpr(
        "string(id) AS company_id",
        "202201 AS ym",
        "double(if(id < 900, 0, id)) AS x",
        "int(id < 1000) AS is_closed",
    )
    with force_multi_partition_shuffles(spark), event_log(spark, tmp_path) as events:
        assert (
            smote(skewed_df, ["x"], k=1).where("is_synthetic AND x = 0").count()
            > 35_000
        )
    assert max_shuffle_records_read(events) < 15_000


def test_load_registry_distributes_skewed_company_across_partitions(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "lpad(if(id % 3 = 0, 1, id), 10, '0') AS company_id",
        "202401 AS ym",
        "sha2(string(id), 256) AS industry",
    )
    with force_multi_partition_shuffles(spark):
        registry_df = load_registry(
            skewed_df, skewed_df.withColumn("workplace_idx", F.hash("industry")), 2024
        )
        partition_ids = (
            registry_df.withColumn("task", spark_partition_id()).toPandas().task
        )
    assert (
        len(partition_ids) == 60_000 and partition_ids.value_counts().max() < 60_000 / 6
    )


def test_salted_join_matches_unsalted_join(spark):
    nullable_key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    left = spark.range(0, 600, numPartitions=5).selectExpr(
        nullable_key_expr, "id % 2 AS a"
    )
    right = spark.range(0, 90, numPartitions=3).selectExpr(
        "if(id % 3 = 0, id, id % 3) AS key", "id % 4 AS b"
    )
    with force_multi_partition_shuffles(spark):
        hot_left = find_hot_keys(left, ["key"])
        hot_right = find_hot_keys(right, ["key"])
        assert (
            collect_sorted_rows(hot_left.select("key")),
            collect_sorted_rows(hot_right.select("key")),
        ) == ([(1,), (None,)], [(1,), (2,)])
        inner_df = salted_join(left, right, ["key"], "inner", hot_left, hot_right)
        assert collect_sorted_rows(inner_df) == collect_sorted_rows(
            left.join(right, "key")
        )
        assert collect_sorted_rows(
            salted_join(left, right, ["key"], "left", hot_left)
        ) == collect_sorted_rows(left.join(right, "key", "left"))
        assert find_hot_keys(spark.range(1000), ["id"]) is None


def test_lookup_is_broadcast_only_below_size_limit(spark):
    df = spark.range(1000)
    with force_multi_partition_shuffles(spark), settings(
        spark, {BROADCAST_LIMIT_CONF: "10000"}
    ):
        small_lookup_plan, large_lookup_plan = (
            executed_plan(
                df.join(
                    broadcast_if_small(spark.range(100).withColumn("text", lit(text))),
                    "id",
                )
            )
            for text in ("x", "x" * 200)
        )
    assert (
        "BroadcastHashJoin" in small_lookup_plan
        and "Broadcast" not in large_lookup_plan
    )
