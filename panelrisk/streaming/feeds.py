"""Streaming file sources and helpers for starting streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from panelrisk.functions.sqltext import quoted
from panelrisk.operators.labels import get_status_columns
from panelrisk.schema import (
    MASTER_SCHEMA,
    MODEL_FEATURES,
    REGISTRY_SCHEMA,
    STATUS_COLUMNS,
    panel_schema,
)
from panelrisk.sources.files import Folder

# Per-type sentinels assumed never to occur in source data. Used as column defaults to detect files missing a column.
_MISSING_COLUMN_SENTINELS = {
    "string": "'(no such column in this file)'",
    "tinyint": "-127Y",
    "smallint": "-32767S",
    "int": "-2147483629",
    "bigint": "-9223372036854775783L",
    "float": "-3.1415927E38F",
    "double": "-1.2345678901234567E308",
    "date": "DATE '9876-05-04'",
}


@dataclass(frozen=True)
class Feed:
    """A streaming source that reads fully written Parquet files from a landing folder.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch.
        statuses: DDL for the status columns of a panel feed, such as ``y_1 string, y_2 string``. Defaults to the
            standard twelve plus any others found in an existing file, with types inferred from that file.
            If no file exists yet, they are read as integers.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    statuses: str | None = None

    def read(
        self, schema: StructType, optional_fields: Sequence[StructField] = ()
    ) -> DataFrame:
        """Read the feed as a stream with the given schema, matching columns by name.

        If a file lacks a column that the job uses, the query fails before the batch is committed, reporting the
        file and column. Only ``optional_fields`` may be missing, in which case they are null.
        """
        required_fields, validated_columns = [], []
        for field in schema:
            name = quoted(field.name)
            dtype = field.dataType.simpleString()
            defaults = {
                "CURRENT_DEFAULT": _MISSING_COLUMN_SENTINELS[dtype],
                "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[dtype],
            }
            required_fields.append(
                StructField(field.name, field.dataType, metadata=defaults)
            )
            error_expr = raise_error(
                concat("_metadata.file_path", lit(f" lacks the column {field.name}"))
            )
            value = when(
                expr(f"{name} = {_MISSING_COLUMN_SENTINELS[dtype]}"), error_expr
            ).otherwise(col(name))
            validated_columns.append(value.alias(field.name))
        reader = self.spark.readStream.schema(
            StructType([*required_fields, *optional_fields])
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path).select(
            *validated_columns, *(quoted(field.name) for field in optional_fields)
        )

    def panel(
        self, features: Sequence[str] = MODEL_FEATURES, whole_rows: bool = False
    ) -> DataFrame:
        """Read the feature panel as a stream, with numeric or string status columns.

        If ``whole_rows`` is set, also read any additional columns found in an existing file.
        """
        first_file = next(Folder(self.spark, self.path).entries(), None)
        file_schema = (
            self.spark.read.parquet(f"{self.path}/{first_file}").schema
            if first_file
            else StructType()
        )
        schema = panel_schema(features, self._status_fields(file_schema))
        return self.read(
            schema,
            [
                field
                for field in file_schema
                if whole_rows and field.name not in schema.names
            ],
        )

    def registry(self) -> DataFrame:
        """Read the company registry as a stream."""
        return self.read(REGISTRY_SCHEMA)

    def master(self) -> DataFrame:
        """Read the workplace master as a stream."""
        return self.read(MASTER_SCHEMA)

    def _status_fields(self, file_schema: StructType) -> list[StructField] | None:
        if self.statuses:
            return StructType.fromDDL(self.statuses).fields
        if not (found := get_status_columns(file_schema.names)):
            return None
        missing = [
            StructField(name, file_schema[found[0]].dataType)
            for name in STATUS_COLUMNS
            if name not in found
        ]
        return [
            *(StructField(name, file_schema[name].dataType) for name in found),
            *missing,
        ]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    With an ``interval`` such as '5 minutes', the query runs until stopped. Otherwise it processes the available
    data and terminates. A checkpoint must only be reused with the tables it was started with.
    """

    checkpoint: str
    interval: str | None = None

    def append_to(self, df: DataFrame, path: str) -> StreamingQuery:
        """Append to a Parquet folder. The file sink's metadata log provides exactly-once output."""
        return self._writer(df).format("parquet").start(path)

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch. The last batch may be replayed after a failure."""
        return self._writer(df).foreachBatch(process_batch).start()

    def mark(self, spark: SparkSession, batch_no: int) -> str:
        """Return a unique batch token built from the query ID (stable across restarts) and the batch number."""
        query_id = Folder(spark, self.checkpoint).read_json("metadata")["id"]
        return f"{query_id}#{batch_no}"

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.option("checkpointLocation", self.checkpoint)
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
