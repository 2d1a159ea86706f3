"""Tests for global row numbers and running totals across multiple partitions."""

import numpy as np
from pyspark.sql.functions import spark_partition_id

from panelrisk.operators.positions import with_row_number, with_running_total
from tests.support import force_multi_partition_shuffles


def test_row_numbers_are_consecutive_in_sort_order(spark):
    df = spark.range(0, 3000, numPartitions=7).selectExpr(
        "nullif(id * 37 % 101, 0) AS key"
    )
    with force_multi_partition_shuffles(spark):
        actual = sorted(with_row_number(df, ["key"]).select("row_no", "key").collect())
    keys = [row.key for row in df.collect()]
    assert actual == list(
        enumerate(sorted(filter(None, keys)) + [None] * keys.count(None), start=1)
    )


def test_skewed_sort_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(0, 16000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, id, 5000) AS key"
    )
    with force_multi_partition_shuffles(spark):
        partition_sizes = (
            with_row_number(skewed_df, ["key"])
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_sizes) < 16000 / 4


def test_tied_rows_keep_row_numbers_after_shuffle_file_loss(spark):
    with force_multi_partition_shuffles(spark):
        numbered_df = with_row_number(
            spark.range(2000).selectExpr("id % 2 AS key", "id").repartition(7), ["key"]
        )
        expected = sorted(numbered_df.collect())
        spark._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
            spark.conf.get("spark.executor.id")
        )
        assert sorted(numbered_df.collect()) == expected


def test_row_number_handles_empty_input(spark):
    assert with_row_number(spark.range(0), ["id"]).collect() == []


def test_running_totals_span_partitions_and_reset_per_group(spark):
    df = spark.range(2000).selectExpr(
        "int(id >= 1500) AS side", "id", "id % 7 AS weight"
    )
    with force_multi_partition_shuffles(spark):
        totals = [
            row.upto
            for row in with_running_total(df, "weight", ["side"], ["id"], "upto")
            .orderBy("id")
            .collect()
        ]
    weights = np.arange(2000) % 7
    assert totals == [*weights[:1500].cumsum(), *weights[1500:].cumsum()]
