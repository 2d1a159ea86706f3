"""The table interface used by jobs, with write modes and write validation."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from panelrisk.errors import MissingInputError, WriteRejectedError
from panelrisk.functions.months import Months
from panelrisk.functions.sqltext import quoted
from panelrisk.runtime import materialize
from panelrisk.schema import conform_to_schema, require_columns

WRITE_MODES = ("append", "replace", "fail")
RECEIPT_SCHEMA = "database_name string, table_name string, inserted_rows long, total_rows long, column_count int"


class WriteReceipt(NamedTuple):
    """Metrics for a completed write. ``total_rows`` is read back from the table after the write."""

    database_name: str
    table_name: str
    inserted_rows: int
    total_rows: int
    column_count: int


class Table(ABC):
    """A persistent table. Every write matches columns by name and returns the number of rows written."""

    def __init__(self, spark: SparkSession, database: str, name: str) -> None:
        self.spark = spark
        self.database = database
        self.name = name

    def __str__(self) -> str:
        return f"table {self.name} in {self.database}"

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows."""

    @abstractmethod
    def create(self, schema: StructType) -> None:
        """Create an empty table. The table must not already exist."""

    @abstractmethod
    def create_from(self, rows: DataFrame) -> int:
        """Create the table from ``rows``. A failed write leaves no table behind."""

    @abstractmethod
    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` to the existing table."""

    @abstractmethod
    def replace(self, rows: DataFrame) -> int:
        """Overwrite the contents of the existing table with ``rows``."""

    @abstractmethod
    def replace_partitions(self, rows: DataFrame, values: Collection[int]) -> int:
        """Overwrite the given partitions with ``rows``. This operation is idempotent."""

    def finish_stopped_write(self) -> None:
        """Complete a write that was interrupted during commit. A no-op for tables with atomic commits."""

    def read_months(self, months: Months, column: str = "ym") -> DataFrame:
        """Read the rows for the given months."""
        df = self.read()
        require_columns(df, [column], str(self))
        return df.filter(months.holds(column))

    def columns(self) -> list[str]:
        """Return the column names."""
        return self.read().columns

    def count(self) -> int:
        """Return the row count."""
        return self.read().count()

    def require(self) -> None:
        """Raise if the table does not exist."""
        if not self.exists():
            raise MissingInputError(f"{self} does not exist")

    def ensure(self, schema: StructType) -> None:
        """Create the table if it does not exist."""
        if not self.exists():
            self.create(schema)

    def receipt(self, inserted_rows: int, column_count: int) -> WriteReceipt:
        """Return the metrics for a write that has just completed."""
        return WriteReceipt(
            self.database, self.name, inserted_rows, self.count(), column_count
        )


def validate_write_mode(table: Table, mode: str) -> None:
    """Reject an unknown mode, 'append' on a missing table, or 'fail' on an existing table."""
    if mode not in WRITE_MODES:
        raise WriteRejectedError(
            f"write mode {mode!r} is not one of {', '.join(WRITE_MODES)}"
        )
    table.finish_stopped_write()
    if mode == "append" and not table.exists():
        raise WriteRejectedError(f"cannot append: {table} does not exist")
    if mode == "fail" and table.exists():
        raise WriteRejectedError(f"{table} already exists")


def write_table(rows: DataFrame, table: Table, mode: str = "append") -> WriteReceipt:
    """Write ``rows`` using the given write mode. A rejected write leaves the table unchanged.

    ``append`` adds to a table that must exist, ``replace`` creates or overwrites the table, and ``fail``
    creates a table that must not exist.
    """
    validate_write_mode(table, mode)
    if not table.exists():
        inserted_rows = table.create_from(rows)
    else:
        inserted_rows = table.replace(rows) if mode == "replace" else table.append(rows)
    return table.receipt(inserted_rows, len(rows.columns))


def align_to_table_schema(
    rows: DataFrame, schema: StructType, table: Table
) -> DataFrame:
    """Reorder and cast the columns of ``rows`` to match the table schema. Raise if the column names differ."""
    mismatched = {name.lower() for name in rows.columns} ^ {
        name.lower() for name in schema.names
    }
    if mismatched:
        raise WriteRejectedError(
            f"the rows and {table} differ in the columns {', '.join(sorted(mismatched))}"
        )
    return conform_to_schema(rows, schema, "the rows")


def not_in_partitions(column: str, values: Collection[int]) -> Column:
    """Return a predicate matching rows outside the given partitions."""
    return ~coalesce(col(quoted(column)).cast("int").isin(list(values)), lit(False))


def validate_partition_rows(
    rows: DataFrame, candidates: Collection[str], values: Collection[int]
) -> tuple[DataFrame, str]:
    """Return the materialized rows and their partition column, the first of ``candidates`` that is present.

    Raise if there is no such column or if any row has a partition value outside ``values``.
    """
    column = next(
        (
            column
            for name in candidates
            for column in rows.columns
            if column.lower() == name.lower()
        ),
        None,
    )
    if column is None:
        raise WriteRejectedError(f"the rows lack the column {' or '.join(candidates)}")
    rows = materialize(rows)
    if not rows.filter(not_in_partitions(column, values)).isEmpty():
        raise WriteRejectedError("rows lie outside the partitions being replaced")
    return rows, column
