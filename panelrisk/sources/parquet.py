"""Tables stored as plain Parquet folders, compatible with other tools."""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelrisk.errors import WriteRejectedError
from panelrisk.runtime import create_local_df
from panelrisk.sources.files import Folder
from panelrisk.sources.table import (
    Table,
    align_to_table_schema,
    not_in_partitions,
    validate_partition_rows,
)

_INCOMING, _REPLACED = "_incoming", "_replaced"


class ParquetFolder(Table):
    """A table backed by a plain Parquet folder or a single read-only file.

    New files are staged in a hidden subfolder, so a failure during staging leaves the table unchanged. They are
    then swapped in, and the replaced files are archived in another hidden subfolder. The swap is not atomic, but
    its plan is logged first, so the next write can complete it after an interruption. Concurrent writers are
    not supported.

    Writes follow the folder's existing partitioning; ``partition_by`` sets it on creation. Partition overwrites
    match on ``partition_by``, falling back to the first of ``month_columns`` present in the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        month_columns: Collection[str] = ("ym",),
    ) -> None:
        self.folder = Folder(spark, path)
        self._partition_by = [partition_by] if partition_by else []
        self._month_columns = [*self._partition_by, *month_columns]
        parent, _, name = self.folder.path.rpartition("/")
        super().__init__(spark, parent or ".", name)

    def exists(self) -> bool:
        return any(self.folder.entries())

    def read(self) -> DataFrame:
        self.require()
        return self.spark.read.parquet(self.folder.path)

    def create(self, schema: StructType) -> None:
        self.create_from(create_local_df(self.spark, [], schema))

    def create_from(self, rows: DataFrame) -> int:
        return self._write(rows, [])

    def append(self, rows: DataFrame) -> int:
        return self._write(align_to_table_schema(rows, self.read().schema, self), [])

    def replace(self, rows: DataFrame) -> int:
        return self._write(
            align_to_table_schema(rows, self.read().schema, self),
            list(self.folder.entries()),
        )

    def replace_partitions(self, rows: DataFrame, values: Collection[int]) -> int:
        self.finish_stopped_write()
        existing_df = self.read()
        rows, column = validate_partition_rows(
            align_to_table_schema(rows, existing_df.schema, self),
            self._month_columns,
            values,
        )
        existing_entries = list(self.folder.entries())
        if existing_entries[0].startswith(f"{column}="):
            return self._write(
                rows,
                sorted(
                    {f"{column}={value}" for value in values} & set(existing_entries)
                ),
            )
        self._write(
            existing_df.filter(not_in_partitions(column, values)).unionByName(rows),
            existing_entries,
        )
        return rows.count()

    def finish_stopped_write(self) -> None:
        for write_id in list(self.folder.entries(_INCOMING)):
            staging = Folder(self.spark, f"{self.folder.path}/{_INCOMING}/{write_id}")
            if staging.exists("_plan") and not staging.exists("_done"):
                self._exchange(write_id)

    def unused_folders(self) -> list[str]:
        """Return the folders of replaced files, which a storage retention policy can expire."""
        return sorted(
            f"{self.folder.path}/{_REPLACED}/{write_id}"
            for write_id in self.folder.entries(_REPLACED)
        )

    def _write(self, rows: DataFrame, entries_to_replace: list[str]) -> int:
        if self.folder.is_file():
            raise WriteRejectedError(f"{self} is a single file")
        segments = (
            self._first_partition()
            if self.exists()
            else [f"{column}=0" for column in self._partition_by]
        )
        partition_columns = [segment.partition("=")[0] for segment in segments]
        write_id = uuid.uuid4().hex
        staging = Folder(self.spark, f"{self.folder.path}/{_INCOMING}/{write_id}")
        rows.write.parquet(staging.path, partitionBy=partition_columns)
        if not any(staging.entries()) and set(self.folder.entries()) <= set(
            entries_to_replace
        ):
            # Write a zero-row file so Spark can still infer the schema of the empty table.
            rows.drop(*partition_columns).limit(0).write.parquet(
                "/".join([staging.path, *segments])
            )
        inserted_rows = (
            self.spark.read.schema(rows.schema).parquet(staging.path).count()
        )
        staging.publish_json("_plan", entries_to_replace)
        self._exchange(write_id)
        return inserted_rows

    def _exchange(self, write_id: str) -> None:
        staging_path = f"{_INCOMING}/{write_id}"
        archive_path = f"{_REPLACED}/{write_id}"
        for entry in self.folder.read_json(f"{staging_path}/_plan"):
            if not self.folder.exists(f"{archive_path}/{entry}"):
                self.folder.move(entry, f"{archive_path}/{entry}")
        for entry in list(self.folder.entries(staging_path)):
            self.folder.move(f"{staging_path}/{entry}", entry)
        self.folder.publish_json(f"{staging_path}/_done", True)

    def _first_partition(self) -> list[str]:
        segments: list[str] = []
        while "=" in (entry := next(self.folder.entries("/".join(segments)), "")):
            segments.append(entry)
        return segments
