"""Cluster utilities used by all jobs: shared storage, checkpointing and concurrent actions."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelrisk.errors import ConfigurationError

T = TypeVar("T")

MIN_ROWS_PER_TASK_CONF = "spark.panelrisk.leastRowsPerTask"
_DEFAULT_MIN_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 2_000_000


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="panelrisk-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder that ends in ``name``."""
    return f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet for repeated reads. Row order and partitioning are not preserved.

    A checkpoint from :func:`materialize` is deserialized row by row, without column pruning. The Parquet
    files are written to a new directory, which is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = f"{get_shared_folder(spark)}/columns-{uuid.uuid4().hex}"
    # Use positional names because column names that differ only in case cannot be written to files.
    renamed_df = rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))
    renamed_df.write.option("parquet.enable.dictionary", "false").parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(renamed_df.schema).parquet(path).toDF(*rows.columns)


def get_min_rows_per_task(spark: SparkSession) -> int:
    """Return the minimum number of rows that justifies a separate task."""
    return int(spark.conf.get(MIN_ROWS_PER_TASK_CONF, str(_DEFAULT_MIN_ROWS_PER_TASK)))


def choose_num_tasks(spark: SparkSession, n_rows: int, light: bool = False) -> int:
    """Choose a task count for narrow rows that uses all cores, subject to the minimum and maximum rows per task.

    Set ``light`` for passes with little per-row work, which need ten times as many rows to offset task overhead.
    """
    min_rows = get_min_rows_per_task(spark) * (10 if light else 1)
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / min_rows)
    )
    return max(1, parallelism, math.ceil(n_rows / _MAX_ROWS_PER_TASK))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python worker tasks."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
