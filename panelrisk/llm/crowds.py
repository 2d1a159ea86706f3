"""Skew handling for hot duplicates: identical rows, including the id, that repeat often enough to overload a task.

Hash partitioning cannot separate identical rows, and a random salt would change on task retry. Instead, they are
collapsed into counts before any shuffle, then exploded back into numbered copies wherever every row is needed.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, octet_length, sqrt, when, xxhash64

from panelrisk.llm.execution import ROW_BYTES
from panelrisk.operators.joins import Lookup
from panelrisk.runtime import materialize

# A row is a hot duplicate if the total size of its extra copies exceeds this threshold.
HOT_DUPLICATE_BYTES = 2**20


class CollapsedRows(NamedTuple):
    """Rows with the number of ``copies`` each represents, and their total size after collapsing."""

    rows: DataFrame
    n_bytes: int


def collapse_hot_duplicates(df: DataFrame, size_col: str = "text") -> CollapsedRows:
    """Collapse each set of hot duplicates into one row with a ``copies`` count, keeping all other rows.

    Row size is measured on ``size_col``, which must not contain nulls. Detection shuffles only each row's hash and
    size. The candidate rows are then compared on all columns.
    """
    hashed_df = df.withColumn("crowd", xxhash64(*df.columns))
    row_size = octet_length(size_col) + ROW_BYTES
    is_hot = col("of_all") - col("of_one") > HOT_DUPLICATE_BYTES
    size_lookup = Lookup.of(
        hashed_df.groupBy("crowd")
        .agg(F.sum(row_size).alias("of_all"), F.max(row_size).alias("of_one"))
        .groupBy(when(is_hot, col("crowd")).alias("crowd"))
        .agg(F.sum(when(is_hot, col("of_one")).otherwise(col("of_all"))).alias("load"))
    )
    n_hot_keys, n_bytes = size_lookup.rows.selectExpr(
        "count(crowd)", "coalesce(sum(load), 0)"
    ).first()
    if not n_hot_keys:
        return CollapsedRows(df.selectExpr("*", "1L AS copies"), n_bytes)
    joined_df = size_lookup.attach(hashed_df, ["crowd"], "left")
    hot_df = materialize(
        joined_df.filter("load IS NOT NULL").groupBy(*df.columns).count()
    )
    return CollapsedRows(
        joined_df.filter("load IS NULL")
        .selectExpr(*df.columns, "1L AS copies")
        .union(hot_df),
        n_bytes,
    )


def explode_copies(collapsed_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times with a zero-based ``copy`` index, spreading hot duplicates across all cores."""
    exploded_df = (
        collapsed_df.filter("copies > 1")
        .withColumn("step", ceil(sqrt("copies")))
        .selectExpr("*", "explode(sequence(0, copies - 1, step)) AS first")
        .repartition(collapsed_df.sparkSession.sparkContext.defaultParallelism, "first")
        .selectExpr(
            *collapsed_df.columns,
            "explode(sequence(first, least(first + step, copies) - 1)) AS copy"
        )
    )
    return (
        collapsed_df.filter("copies = 1")
        .selectExpr("*", "0L AS copy")
        .union(exploded_df)
        .drop("copies")
    )
