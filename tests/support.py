"""Test helpers for comparing results, overriding Spark settings and inspecting query execution."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from panelrisk.operators.joins import BROADCAST_LIMIT_CONF
from panelrisk.runtime import MIN_ROWS_PER_TASK_CONF

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so that floating-point error cannot reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        math.inf if math.isnan(value) else round(value, 6)
        for value in row
        if isinstance(value, float)
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates; floats may differ by ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == tuple(
            (
                pytest.approx(value, rel=tolerance, abs=tolerance, nan_ok=True)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: Path | str, tolerance: float = 1e-9
) -> None:
    """Assert that the columns, types and rows match DuckDB's result for ``sql`` over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table)).create_view(table.stem)
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df.collect(), expected.fetchall(), tolerance)


@contextmanager
def started(actions: Mapping[str, Callable[[], Any]]) -> Iterator[dict[str, Future]]:
    """Run slow actions concurrently so that each test only waits for the result it needs."""
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(action) for name, action in actions.items()}
        pool.shutdown(cancel_futures=True)


def brute_force_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Compute AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (
        np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean() + 1
    ) / 2


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session settings and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def force_multi_partition_shuffles(spark: SparkSession) -> AbstractContextManager:
    """Disable partition coalescing and broadcast joins so that small inputs shuffle like large tables."""
    return settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            BROADCAST_LIMIT_CONF: "0",
            MIN_ROWS_PER_TASK_CONF: "1",
        },
    )


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def event_log(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Capture Spark listener events within the block. The yielded list is populated on exit."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    events = []
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    uri = jvm.java.net.URI(folder.as_uri())
    attempt_id = jvm.scala.Option.empty()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", attempt_id, uri, conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield events
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (folder / "events").read_text().splitlines())


def scanned_locations(events: list[dict]) -> list[str]:
    """Return the location of each file scan, once per stage in which it read rows."""
    locations, stack = {}, [
        event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event
    ]
    while stack:
        node = stack.pop()
        stack += node["children"]
        if location := node["metadata"].get("Location"):
            locations |= {
                metric["accumulatorId"]: location
                for metric in node["metrics"]
                if "output rows" in metric["name"]
            }
    stages = [
        event["Stage Info"]
        for event in events
        if event["Event"] == "SparkListenerStageCompleted"
    ]
    return [
        locations[metric["ID"]]
        for stage in stages
        for metric in stage["Accumulables"]
        if metric["ID"] in locations
    ]


def shuffle_write_bytes(events: list[dict]) -> list[int]:
    """Return the bytes written by each shuffle map stage."""
    stages = [
        event["Stage Info"]
        for event in events
        if event["Event"] == "SparkListenerStageCompleted"
    ]
    metrics = (metric for stage in stages for metric in stage["Accumulables"])
    return [
        metric["Value"]
        for metric in metrics
        if metric["Name"] == "internal.metrics.shuffle.write.bytesWritten"
    ]
