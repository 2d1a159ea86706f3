"""Broadcast and salted joins for handling data skew."""

import math
import re
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, floor, lit, rand, struct
from pyspark.sql.types import IntegerType, StructField, StructType

from panelrisk.functions.sqltext import quoted
from panelrisk.runtime import get_min_rows_per_task, create_local_df, materialize

BROADCAST_LIMIT_CONF = "spark.panelrisk.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 2**20
# Approximate number of rows sampled for a key that is just large enough to count as hot.
_SAMPLES_PER_HOT_KEY = 50
# Spark cannot hash types that contain a map or variant.
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\b(map<|variant\b)")


class Lookup(NamedTuple):
    """A materialized lookup table and whether its measured size is within the broadcast limit."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Materialize ``df`` and measure its size. Supports numeric, string, binary and numeric array columns."""
        limit = int(
            df.sparkSession.conf.get(
                BROADCAST_LIMIT_CONF, str(_DEFAULT_BROADCAST_LIMIT)
            )
        )
        df = materialize(df)
        size_fns = {
            "string": "octet_length",
            "binary": "octet_length",
            "array": "8 * array_size",
        }
        column_size_fns = [
            (size_fns.get(field.dataType.typeName()), quoted(field.name))
            for field in df.schema
        ]
        variable_sizes = [
            f"coalesce({size_fn}({name}), 0)"
            for size_fn, name in column_size_fns
            if size_fn
        ]
        row_bytes = " + ".join([f"{8 * (len(df.columns) + 1)}L", *variable_sizes])
        [(total_bytes,)] = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()
        return cls(df, total_bytes <= limit)

    def attach(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the lookup to ``df``, using a broadcast join if it is small and salting hot keys otherwise."""
        if self.is_small:
            return df.join(broadcast(self.rows), list(keys), how)
        return salted_join(
            df,
            self.rows,
            keys,
            how,
            None if df.isStreaming else find_hot_keys(df, keys),
        )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a :class:`Lookup` table and add a broadcast hint if it is small. Use for joins without hot keys."""
    df, is_small = Lookup.of(lookup)
    return broadcast(df) if is_small else df


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> DataFrame | None:
    """Find keys large enough to overload a shuffle partition, with the number of salt buckets (``pieces``) for each.

    There are at most as many hot keys as partitions. Key counts are estimated from a sample, which affects
    only how the work is distributed. For pre-aggregated input, pass the count column as ``weight_col``.
    Returns ``None`` if there are no hot keys.
    """
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_rows = get_min_rows_per_task(spark)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    sample_count = floor(
        fraction * (col(weight_col) if weight_col else lit(1)) + rand(0)
    ).alias("count")
    sample_df = df.select(struct(*keys).alias("key"), sample_count).filter("count > 0")
    top_keys = (
        sample_df.rollup("key")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"))
        .take(n_partitions + 1)
    )
    threshold = max(
        min_rows * fraction,
        sum(count for key, count in top_keys if key is None) / n_partitions,
    )
    hot = [
        (*key, math.ceil(count / threshold) * 4)
        for key, count in top_keys
        if key is not None and count > threshold
    ]
    schema = StructType(
        [*(df.schema[name] for name in keys), StructField("pieces", IntegerType())]
    )
    return create_local_df(spark, hot, schema) if hot else None


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_left: DataFrame | None = None,
    hot_right: DataFrame | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting each side's hot keys and replicating matching rows to every salt bucket.

    Adaptive query execution alone is not enough: it detects skew by compressed size, which understates
    duplicate rows, and it cannot split a join whose other side is an aggregate. Hot keys come from
    :func:`find_hot_keys` and may use a subset of ``keys``. The null-supplying side of an outer join must not
    be salted. Drop unneeded columns from a salted side first, as the salt hashes every hashable column.
    """
    salt_columns = []
    if hot_left is not None:
        salt_columns.append("_left_piece")
        left, right = _salt_and_replicate(left, right, hot_left, salt_columns[-1])
    if hot_right is not None:
        salt_columns.append("_right_piece")
        right, left = _salt_and_replicate(right, left, hot_right, salt_columns[-1])
    return left.join(right, [*keys, *salt_columns], how).drop(*salt_columns)


def _salt_and_replicate(
    skewed: DataFrame, other: DataFrame, hot: DataFrame, salt: str
) -> tuple[DataFrame, DataFrame]:
    # Compare keys as structs for null-safe equality, so that skewed null keys are salted too.
    key = struct(*hot.drop("pieces").columns)
    bucket_counts = broadcast(
        hot.select(key.alias("_hot_key"), col("pieces").alias("_pieces"))
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(bucket_counts, key == col("_hot_key"), "left")
        return joined_df.withColumn(salt, expr(salt_expr)).drop("_hot_key", "_pieces")

    unhashable = ", ".join(
        quoted(name)
        for name, dtype in skewed.dtypes
        if _UNHASHABLE_TYPE_PATTERN.search(dtype)
    )
    hash_columns = f"* EXCEPT ({unhashable})" if unhashable else "*"
    # The input partition ID spreads duplicate rows and, unlike a random number, is stable across task retries.
    bucket_expr = f"if(_pieces IS NULL, 0, pmod(hash(spark_partition_id(), {hash_columns}), _pieces))"
    return add_salt(skewed, bucket_expr), add_salt(
        other, "explode(sequence(0, coalesce(_pieces, 1) - 1))"
    )
