"""Tables registered in Spark's catalog."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelrisk.functions.sqltext import quoted
from panelrisk.runtime import create_local_df, materialize, make_scratch_path
from panelrisk.session import setting
from panelrisk.sources.table import (
    Table,
    align_to_table_schema,
    not_in_partitions,
    validate_partition_rows,
)

# Table property that holds the path of the staged data while an overwrite is in progress.
_PENDING_PROPERTY = "panelrisk.pending"
_OVERWRITE_MODE_CONF = "spark.sql.sources.partitionOverwriteMode"


class CatalogTable(Table):
    """A catalog table of any format, named ``table`` or ``database.table``.

    New rows are materialized before the catalog's ``INSERT OVERWRITE`` replaces existing data. Partition
    replacement is keyed on the first of ``month_columns`` present in the table. If the table is not partitioned
    by that column, it is fully rewritten; an interrupted rewrite is completed by the next write.
    """

    def __init__(
        self,
        spark: SparkSession,
        identifier: str,
        month_columns: Collection[str] = ("ym",),
    ) -> None:
        database, _, name = identifier.rpartition(".")
        super().__init__(spark, database or spark.catalog.currentDatabase(), name)
        self._identifier = identifier
        self._month_columns = month_columns

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self._identifier)

    def read(self) -> DataFrame:
        self.require()
        return self.spark.table(self._identifier)

    def create(self, schema: StructType) -> None:
        self.create_from(create_local_df(self.spark, [], schema))

    def create_from(self, rows: DataFrame) -> int:
        materialize(rows).write.saveAsTable(self._identifier)
        return self.count()

    def append(self, rows: DataFrame) -> int:
        existing_df = self.read()
        count_before = existing_df.count()
        align_to_table_schema(rows, existing_df.schema, self).write.insertInto(
            self._identifier
        )
        return self.count() - count_before

    def replace(self, rows: DataFrame) -> int:
        staging_path = make_scratch_path(self.spark, "content")
        align_to_table_schema(rows, self.read().schema, self).write.parquet(
            staging_path
        )
        self.spark.sql(
            f"ALTER TABLE {self._identifier} SET TBLPROPERTIES ('{_PENDING_PROPERTY}' = {{path}})",
            path=staging_path,
        )
        self.finish_stopped_write()
        return self.count()

    def replace_partitions(self, rows: DataFrame, values: Collection[int]) -> int:
        self.finish_stopped_write()
        existing_df = self.read()
        rows, column = validate_partition_rows(
            align_to_table_schema(rows, existing_df.schema, self),
            self._month_columns,
            values,
        )
        if any(
            col.isPartition and col.name == column
            for col in self.spark.catalog.listColumns(self._identifier)
        ):
            for value in values:
                partition_df = rows.filter(rows[column] == value).drop(column)
                self._overwrite(
                    partition_df, f"PARTITION ({quoted(column)} = {value:d})"
                )
        else:
            self.replace(
                existing_df.filter(not_in_partitions(column, values)).unionByName(rows)
            )
        return rows.count()

    def finish_stopped_write(self) -> None:
        properties = (
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._identifier}").collect())
            if self.exists()
            else {}
        )
        if _PENDING_PROPERTY in properties:
            self._overwrite(self.spark.read.parquet(properties[_PENDING_PROPERTY]))
            self.spark.sql(
                f"ALTER TABLE {self._identifier} UNSET TBLPROPERTIES ('{_PENDING_PROPERTY}')"
            )

    def _overwrite(self, rows: DataFrame, partition_spec: str = "") -> None:
        # Use static mode because dynamic overwrite would keep partitions that receive no new rows.
        with setting(self.spark, _OVERWRITE_MODE_CONF, "STATIC"):
            self.spark.sql(
                f"INSERT OVERWRITE {self._identifier} {partition_spec} SELECT * FROM {{rows}}",
                rows=rows,
            )
