"""Idempotent micro-batch upserts: replaying a batch leaves the table contents unchanged."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from panelrisk.errors import ConfigurationError
from panelrisk.operators.joins import Lookup
from panelrisk.runtime import materialize
from panelrisk.sources.table import Table

LAST_BATCH_COLUMN = "last_batch"
BATCH_NO_COLUMN = "batch_no"
# A key column with at most this many distinct values in a batch is pushed down to the scan as an IN filter.
_MAX_PUSHDOWN_VALUES = 256


def collect_partition_values(rows: DataFrame, column: str) -> list[int]:
    """Collect the distinct values of a partition column, such as months, years or buckets."""
    return [value for (value,) in rows.select(column).distinct().collect()]


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` with the materialized ``keys``. Small key sets are pushed down to enable data skipping."""
    for column in keys.columns:
        values = [
            value
            for (value,) in keys.select(column)
            .distinct()
            .take(_MAX_PUSHDOWN_VALUES + 1)
        ]
        if len(values) <= _MAX_PUSHDOWN_VALUES:
            df = df.filter(col(column).isin(values))
    return (
        Lookup.of(keys.distinct())
        .attach(df, keys.columns, "left_semi")
        .select(*df.columns)
    )


@dataclass(frozen=True)
class BatchedTable:
    """A table partitioned by ``batch_no``, to which each micro-batch adds only its own rows.

    If ``key`` is set, reads return the latest row per key. Compaction is tiered: every ``fan_in`` batches are
    merged into one partition, every ``fan_in`` of those are merged again, and so on. This keeps write amplification
    logarithmic and the partition count low. Files are sorted by ``order`` to enable data skipping on lookups.
    """

    table: Table
    order: tuple[str, ...]
    key: tuple[str, ...] = ()
    fan_in: int = 8

    def read(self) -> DataFrame:
        """Read the current rows, deduplicated by ``key`` if it is set."""
        return self._latest(self.table.read())

    def before(self, batch_no: int, keys: DataFrame) -> DataFrame:
        """Read the rows that match ``keys``, as they were before batch ``batch_no``."""
        return self._latest(
            filter_by_keys(
                self.table.read().filter(col(BATCH_NO_COLUMN) < batch_no), keys
            )
        )

    def ensure(self, rows: DataFrame) -> None:
        """Create the table if it does not exist, using the schema of ``rows`` plus ``batch_no``."""
        self.table.ensure(rows.withColumn(BATCH_NO_COLUMN, lit(0)).schema)

    def write(self, rows: DataFrame, batch_no: int) -> None:
        """Write a batch, overwriting any previous attempt, and compact when due. An empty batch adds no partition."""
        self.ensure(rows)
        if not self.table.read().filter(col(BATCH_NO_COLUMN) > batch_no).isEmpty():
            raise ConfigurationError(
                f"{self.table} was written under another checkpoint"
            )
        rows, span = materialize(rows), 1
        while batch_no and batch_no % (span * self.fan_in) == 0:
            span *= self.fan_in
        if span > 1:
            rows_to_compact = self.table.read().filter(
                col(BATCH_NO_COLUMN).between(batch_no - span, batch_no - 1)
            )
            self._replace(
                self._latest(rows_to_compact), range(batch_no - span, batch_no)
            )
        if not rows.isEmpty():
            self._replace(rows, range(batch_no, batch_no + 1))

    def _replace(self, rows: DataFrame, batches: range) -> None:
        partitioned_df = rows.repartitionByRange(*self.order).withColumn(
            BATCH_NO_COLUMN, lit(batches[-1])
        )
        self.table.replace_partitions(
            partitioned_df.sortWithinPartitions(BATCH_NO_COLUMN, *self.order), batches
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        columns = rows.drop(BATCH_NO_COLUMN).columns
        if not self.key:
            return rows.select(*columns)
        return (
            rows.groupBy(*self.key)
            .agg(max_by(struct(*columns), BATCH_NO_COLUMN).alias("row"))
            .select("row.*")
        )


def merge_counts(
    table: Table,
    counts: DataFrame,
    keys: Sequence[str],
    derive_columns: Callable[[DataFrame], DataFrame],
    batch_token: str,
) -> None:
    """Add a batch's ``counts`` to the stored totals for the same ``keys``. The first key is the partition column.

    ``derive_columns`` computes the table's other columns from the new totals. Only the affected partitions are
    rewritten. ``batch_token`` is written to them in the same commit, so a replayed batch is detected and skipped.
    """
    counts = materialize(counts)
    sum_exprs = [F.sum(name).alias(name) for name in counts.columns if name not in keys]

    def build_output(totals: DataFrame) -> DataFrame:
        return derive_columns(totals).withColumn(LAST_BATCH_COLUMN, lit(batch_token))

    table.ensure(build_output(counts).schema)
    affected_partitions = collect_partition_values(counts, keys[0])
    existing_df = table.read().filter(col(keys[0]).isin(affected_partitions))
    if (
        affected_partitions
        and existing_df.filter(col(LAST_BATCH_COLUMN) == batch_token).isEmpty()
    ):
        totals = (
            existing_df.select(*counts.columns)
            .unionByName(counts)
            .groupBy(*keys)
            .agg(*sum_exprs)
        )
        table.replace_partitions(build_output(totals), affected_partitions)
