"""Versioned Parquet tables with atomic commits. Writes never delete or modify existing files."""

import uuid
from bisect import bisect_left
from collections.abc import Collection
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from panelrisk.errors import WriteRejectedError
from panelrisk.functions.sqltext import quoted
from panelrisk.runtime import create_local_df
from panelrisk.sources.files import Folder
from panelrisk.sources.table import Table, align_to_table_schema

VERSIONS_FOLDER = "_versions"
_LOAD_ID_COLUMN = "load_id"
# Type widenings that Spark applies when reading files written with the narrower type.
_TYPE_WIDENINGS = {("int", "bigint"), ("int", "double"), ("float", "double")}


class _Version(NamedTuple):
    number: int
    schema: StructType
    partition_by: str
    folders: list[str]


def _format_version_filename(number: int) -> str:
    return f"{number:012d}.json"


class VersionedParquet(Table):
    """A Parquet table partitioned by an integer column, with atomic partition overwrites.

    Each write goes to new folders under ``_loads`` and is committed when a manifest in ``_versions``
    lists them as current. An interrupted write therefore leaves the table unchanged, and a job can read the
    rows it is overwriting. Both folders are hidden, so a plain Parquet reader finds no rows rather than
    stale ones. Concurrent writers are not supported.

    ``partition_by`` applies only on creation; an existing table keeps its partition column.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str = "ym"
    ) -> None:
        self.folder = Folder(spark, path)
        self._versions = Folder(spark, f"{self.folder.path}/{VERSIONS_FOLDER}")
        self._loads = Folder(spark, f"{self.folder.path}/_loads")
        self._partition_by = partition_by
        parent, _, name = self.folder.path.rpartition("/")
        super().__init__(spark, parent or ".", name)

    def exists(self) -> bool:
        return self._has_version(0)

    def read(self) -> DataFrame:
        version = self._current()
        return self._scan(version.schema, version.folders)

    def create(self, schema: StructType) -> None:
        self._publish(self._before_first(schema)._replace(number=0))

    def create_from(self, rows: DataFrame) -> int:
        return self._load(rows, self._before_first(rows.schema), [])

    def append(self, rows: DataFrame) -> int:
        version = self._current()
        return self._load(rows, version, version.folders)

    def replace(self, rows: DataFrame) -> int:
        return self._load(rows, self._current(), [])

    def replace_partitions(self, rows: DataFrame, values: Collection[int]) -> int:
        version = self._current()
        target_partitions = {f"{version.partition_by}={value}" for value in values}
        retained_folders = [
            folder
            for folder in version.folders
            if folder.partition("/")[2] not in target_partitions
        ]
        return self._load(rows, version, retained_folders, target_partitions)

    def widen(self, schema: StructType) -> None:
        """Evolve the table schema to fit ``schema`` by adding missing columns and widening numeric types."""
        version = self._current()
        fields = {field.name: field for field in version.schema}
        for field in schema.toNullable():
            old_type, new_type = (
                f.dataType.simpleString()
                for f in (fields.get(field.name, field), field)
            )
            if field.name not in fields or (old_type, new_type) in _TYPE_WIDENINGS:
                fields[field.name] = field
            elif old_type != new_type and (new_type, old_type) not in _TYPE_WIDENINGS:
                raise WriteRejectedError(
                    f"{self} holds {field.name} as {old_type}, which cannot become {new_type}"
                )
        merged_schema = StructType(list(fields.values()))
        if merged_schema != version.schema:
            self._publish(
                version._replace(number=version.number + 1, schema=merged_schema)
            )

    def unused_folders(self) -> list[str]:
        """Return the replaced or uncommitted folders, which a storage retention policy can expire."""
        all_folders = {
            f"{load}/{name}"
            for load in self._loads.entries()
            for name in self._loads.entries(load)
        }
        return sorted(
            f"{self._loads.path}/{name}"
            for name in all_folders - set(self._current().folders)
        )

    def _before_first(self, schema: StructType) -> _Version:
        if self._partition_by not in schema.names:
            raise WriteRejectedError(
                f"{self} needs its partition column {self._partition_by}"
            )
        return _Version(-1, schema.toNullable(), self._partition_by, [])

    def _load(
        self,
        rows: DataFrame,
        version: _Version,
        retained_folders: list[str],
        target_partitions: set[str] | None = None,
    ) -> int:
        load_folder = f"{_LOAD_ID_COLUMN}={uuid.uuid4().hex}"
        rows = align_to_table_schema(rows, version.schema, self)
        rows.write.parquet(
            f"{self._loads.path}/{load_folder}", partitionBy=version.partition_by
        )
        partitions = list(self._loads.entries(load_folder))
        if target_partitions is not None and (
            unexpected := sorted(set(partitions) - target_partitions)
        ):
            raise WriteRejectedError(
                f"rows lie outside the partitions being replaced: {', '.join(unexpected)}"
            )
        new_folders = [f"{load_folder}/{name}" for name in partitions]
        self._publish(
            version._replace(
                number=version.number + 1, folders=retained_folders + new_folders
            )
        )
        return self._scan(version.schema, new_folders).count()

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(
            StructType([*schema, StructField(_LOAD_ID_COLUMN, StringType())])
        )
        paths = [f"{self._loads.path}/{folder}" for folder in folders]
        return (
            reader.option("basePath", self._loads.path)
            .parquet(*paths)
            .selectExpr(*map(quoted, schema.names))
        )

    def _has_version(self, number: int) -> bool:
        return self._versions.exists(_format_version_filename(number))

    def _current(self) -> _Version:
        self.require()
        # Version numbers are contiguous, so exponential search finds the latest quickly even in a long history.
        upper = next(2**power for power in count() if not self._has_version(2**power))
        latest = (
            bisect_left(
                range(upper),
                True,
                lo=upper // 2,
                key=lambda number: not self._has_version(number),
            )
            - 1
        )
        manifest = self._versions.read_json(_format_version_filename(latest))
        return _Version(
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    def _publish(self, version: _Version) -> None:
        manifest = {**version._asdict(), "schema": version.schema.jsonValue()}
        self._versions.publish_json(_format_version_filename(version.number), manifest)
