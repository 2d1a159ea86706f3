"""Helpers for running vectorized code on size-bounded document batches and materializing intermediate tables."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelrisk.llm.arrays import chunk_by_weight
from panelrisk.runtime import make_scratch_path
from panelrisk.session import setting, apply_tuning_defaults

BATCH_BYTES = 2**20
TASK_BYTES = 32 * 2**20
_MAX_TASKS = 50_000
# Per-row overhead added to the text size, so that empty rows still count towards size estimates.
ROW_BYTES = 64

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 * 2**20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Sequence[Sequence]


def select_ids_and_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs_df.select(
        col("doc_id").cast("long"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def row_key(docs_df: DataFrame) -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish different texts with a duplicate or null id."""
    return xxhash64(
        docs_df["doc_id"].cast("long"),
        coalesce(docs_df["text"].cast("string"), lit("")),
    )


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Return the output of :func:`select_ids_and_texts` with a :func:`row_key` column."""
    texts_df = select_ids_and_texts(docs_df)
    return texts_df.withColumn("row_key", row_key(texts_df))


def as_arrow_schema(schema: StructType | str) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def build_arrow_table(batches: Iterable[Columns], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from zero or more batches, converting each with :func:`build_record_batch`."""
    return pa.Table.from_batches(
        [build_record_batch(columns, schema) for columns in batches], schema
    )


def build_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""
    unchunked_columns = [
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        for column in columns
    ]
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(unchunked_columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
    size_col: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, split into batches of about ``batch_bytes`` as measured on ``size_col``."""
    spark = apply_tuning_defaults(df.sparkSession)
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, _ARROW_BATCH_BYTES)
    arrow_schema = as_arrow_schema(schema)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_sizes = (
                pc.binary_length(batch[size_col]).fill_null(0).to_numpy() + ROW_BYTES
            )
            yield from (
                batch[start:end]
                for start, end in chunk_by_weight(row_sizes, batch_bytes)
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            build_record_batch(columns, arrow_schema)
            for columns in func(split_batches(batches))
        )

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    size_col: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like :func:`map_partitions`, but ``func`` maps one input batch to one output batch."""
    return map_partitions(
        df, lambda batches: map(func, batches), schema, size_col, batch_bytes
    )


def map_groups(
    df: DataFrame,
    group_key: str,
    n_tasks: int,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by the integer column ``group_key`` and apply ``func`` to each group. Callers must keep groups small."""
    arrow_schema = as_arrow_schema(schema)
    groups = df.repartitionById(n_tasks, group_key).groupBy(group_key)
    return groups.applyInArrow(
        lambda group: build_arrow_table(func(group), arrow_schema), schema
    )


def with_text_columns(
    docs_df: DataFrame, func: Callable[[pa.Array], Columns], added_ddl: str
) -> DataFrame:
    """Add the columns that ``func`` computes from ``text``, replacing existing columns with the same names."""
    added_schema = StructType.fromDDL(added_ddl)
    base_df = docs_df.drop(*added_schema.names)
    schema = StructType([*base_df.schema, *added_schema])
    return map_batches(
        base_df,
        lambda batch: [*batch.columns, *func(batch["text"].fill_null(""))],
        schema,
    )


def estimate_num_tasks(spark: SparkSession, n_bytes: int) -> int:
    """Estimate one task per :data:`TASK_BYTES`, capped to limit shuffle blocks, but at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        min(math.ceil(n_bytes / TASK_BYTES), _MAX_TASKS),
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as compressed Parquet in the shared scratch directory, so it survives executor loss."""
    return _materialize_to_parquet(df, make_scratch_path(df.sparkSession, "table"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`stored` that writes to a temporary directory, which is deleted on exit."""
    scratch_dir = make_scratch_path(spark, "workspace")
    table_ids = count()
    try:
        yield lambda df: _materialize_to_parquet(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    # Upstream shuffle files are never read again once the table is written, so Spark can delete them immediately.
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.option("parquet.block.size", TASK_BYTES // 2).parquet(
            path, compression="zstd"
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)
