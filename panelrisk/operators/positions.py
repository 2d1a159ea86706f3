"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned into consecutive slices. Each slice is processed independently and then
offset by the total of the preceding slices.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from panelrisk.operators.joins import broadcast_if_small
from panelrisk.runtime import materialize, choose_num_tasks

SLICE_COLUMN = "_slice"
# monotonically_increasing_id stores the row position in this many low bits and the partition ID above them.
_POSITION_BITS = 33


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    n_rows: int | None = None,
    output_col: str = "row_no",
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers, sorting by ``order_by`` ascending with nulls last. Ties are ordered arbitrarily.

    Pass ``n_rows`` to avoid counting the rows; it only determines the number of slices.
    """
    # Size slices by row count. Duplicate rows compress so well that sizing by bytes would coalesce the slices.
    n_slices = choose_num_tasks(
        df.sparkSession, df.count() if n_rows is None else n_rows
    )
    sort_keys = [asc_nulls_last(column) for column in order_by]
    # Break ties by input partition ID: it spreads a long run of equal rows over several slices and,
    # unlike a random salt, is stable across task retries.
    sorted_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(n_slices, *sort_keys, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_keys)
        .withColumn(output_col, monotonically_increasing_id())
    )
    slice_id = shiftright(output_col, _POSITION_BITS).cast("int")
    slice_sizes = (
        dict(sorted_df.groupBy(slice_id).count().collect()) if n_slices > 1 else {}
    )
    offsets = accumulate(
        (slice_sizes.get(i, 0) for i in range(max(slice_sizes, default=0))),
        initial=start,
    )
    slice_offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), slice_id
    )
    return sorted_df.withColumn(
        output_col, slice_offset + col(output_col) % 2**_POSITION_BITS
    )


def assign_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows and add each row's slice ID. ``order_by`` should uniquely identify a row."""
    return df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def cumulative_sum(
    weight_col: str, group_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Return the window sum of ``weight_col`` through the current row. Use only for groups of bounded size."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_running_total(
    df: DataFrame,
    weight_col: str,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the inclusive running total of ``weight_col``. Groups can be any size, but their keys must be non-null."""
    keys = [*group_by, SLICE_COLUMN]
    sliced_df = materialize(assign_range_slices(df, [*group_by, *order_by]))
    offsets = (
        sliced_df.groupBy(*keys)
        .agg(F.sum(weight_col).alias(weight_col))
        .select(
            *keys,
            (
                cumulative_sum(weight_col, group_by, [SLICE_COLUMN]) - col(weight_col)
            ).alias("_offset"),
        )
    )
    return (
        sliced_df.withColumn(output_col, cumulative_sum(weight_col, keys, order_by))
        .join(broadcast_if_small(offsets), keys)
        .withColumn(output_col, col(output_col) + col("_offset"))
        .drop(SLICE_COLUMN, "_offset")
    )
