"""Compute equal-frequency bin edges for multiple features at once.

Spark's exact ``percentile`` collects all distinct values of a column in one task. Here a quantile sketch
first brackets each cut point, and a second pass computes exact counts, keeping individual values only
inside the brackets. The sketch affects only the shuffle size, never the result.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from panelrisk.errors import ConfigurationError
from panelrisk.functions.grades import round_half_up
from panelrisk.functions.missing import all_finite, finite_or_null
from panelrisk.functions.sqltext import double, quoted
from panelrisk.operators.positions import with_running_total, cumulative_sum
from panelrisk.runtime import create_local_df

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000
# Maximum sketches per feature merged by one task; inputs with more partitions use a two-level merge.
_SKETCHES_PER_MERGE = 512
# Bracket half-width, in multiples of the sketch's rank error.
_MARGIN = 3
# Maximum distinct values per feature in a single-task cumulative sum.
VALUES_PER_TASK = 2_000_000


class FeatureEdges(NamedTuple):
    """The ascending inner bin edges of one feature within one group."""

    group: tuple
    feature: str
    n_values: int
    edges: tuple[float, ...]


def _sketch_quantiles(
    rows: DataFrame,
    features: Sequence[str],
    group_by: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Return the finite value count and approximate quantiles (``marks``) per group and feature."""
    if rows.rdd.getNumPartitions() <= _SKETCHES_PER_MERGE:
        return _build_merged_sketch(rows, features, group_by, probabilities, accuracy)
    # Summarize each batch of partitions as evenly spaced quantiles, then weight them by the batch's value count.
    n_quantiles = 2 * accuracy
    keys = [*group_by, "feature"]
    batched = rows.withColumn(
        "_squad", expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}")
    )
    midpoints = [(i + 0.5) / n_quantiles for i in range(n_quantiles)]
    quantiles_sql = ", ".join(
        f"min(mark) FILTER (WHERE upto >= {double(p)} * total)" for p in probabilities
    )
    return (
        _build_merged_sketch(
            batched,
            features,
            [*group_by, "_squad"],
            [0, *midpoints[1:-1], 1],
            2 * accuracy,
        )
        .selectExpr(*keys, "n_values", "explode(marks) AS mark")
        .withColumn("upto", cumulative_sum("n_values", keys, ["mark"]))
        .withColumn("total", F.sum("n_values").over(Window.partitionBy(*keys)))
        .groupBy(*keys)
        .agg(
            expr(f"max(total) DIV {n_quantiles} AS n_values"),
            expr(f"array({quantiles_sql}) AS marks"),
        )
    )


def _build_merged_sketch(
    rows: DataFrame,
    features: Sequence[str],
    group_by: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int,
) -> DataFrame:
    probabilities_sql = ", ".join(map(double, probabilities))
    sketches = [
        struct(
            lit(name).alias("feature"),
            expr(f"count({quoted(name)}) AS n_values"),
            expr(
                f"percentile_approx(double({quoted(name)}), array({probabilities_sql}), {accuracy:d}) AS marks"
            ),
        )
        for name in features
    ]
    return (
        rows.withColumns({name: finite_or_null(name) for name in features})
        .groupBy(*group_by)
        .agg(array(*sketches).alias("sketches"))
        .select(*group_by, inline("sketches"))
        .filter("n_values > 0")
    )


def compute_approximate_cuts(
    rows: DataFrame,
    features: Sequence[str],
    bins: int = 10,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Estimate each feature's inner cut points in one pass, to within ``n_values / accuracy`` ranks."""
    probabilities = [cut / bins for cut in range(1, bins)]
    return (
        _sketch_quantiles(rows, features, (), probabilities, accuracy)
        .selectExpr("feature", "n_values", "posexplode(marks) AS (position, edge)")
        .selectExpr("feature", "position + 1 AS cut_no", "edge", "n_values")
    )


def compute_exact_edges(
    rows: DataFrame,
    features: Sequence[str],
    bins: int = 10,
    group_by: Sequence[str] = (),
    accuracy: int = SKETCH_ACCURACY,
    values_per_task: int = VALUES_PER_TASK,
) -> list[FeatureEdges]:
    """Compute the edges that split each feature's finite values into ``bins`` equal-frequency bins.

    Cut points are linearly interpolated quantiles. They are deduplicated, and the smallest and largest are
    dropped so the outer bins are unbounded. ``group_by`` columns must be low-cardinality and non-null, e.g. year.
    """
    if bins < 1:
        raise ConfigurationError("the number of bins must be at least 1")
    margin = _MARGIN / accuracy
    probabilities = [
        min(1.0, max(0.0, cut / bins + offset))
        for cut in range(bins + 1)
        for offset in (-margin, margin)
    ]
    sketches = _sketch_quantiles(
        rows, features, group_by, probabilities, accuracy
    ).collect()
    sizes = {tuple(key): n_values for *key, n_values, _ in sketches}
    # With fewer values the margin is only a row or two, so bracketing would not reduce the shuffle.
    brackets = {
        tuple(key): bounds
        for *key, n_values, bounds in sketches
        if n_values >= 2 * accuracy
    }

    values = rows.unpivot(list(group_by), list(features), "feature", "value").filter(
        all_finite(["value"])
    )
    max_bracketed = max(sizes.values(), default=0) * min(
        1.0, 2 * (_MARGIN + 1) * bins / accuracy
    )
    cut_values = _collect_values_at_cuts(
        values, sizes, brackets, bins, spread_out=max_bracketed > values_per_task
    )
    if cut_values is None:
        cut_values = _collect_values_at_cuts(values, sizes, {}, bins, spread_out=True)
    return [
        FeatureEdges(
            key[:-1], key[-1], size, _compute_inner_edges(cut_values[key], size, bins)
        )
        for key, size in sizes.items()
    ]


def _compute_cut_positions(n_values: int, bins: int) -> list[tuple[int, int, float]]:
    """Return each cut point's zero-based lower and upper positions and its interpolation fraction."""
    positions = [divmod((n_values - 1) * cut, bins) for cut in range(bins + 1)]
    return [
        (lower, lower + (remainder > 0), remainder / bins)
        for lower, remainder in positions
    ]


def _collect_values_at_cuts(
    values: DataFrame,
    sizes: dict[tuple, int],
    brackets: dict[tuple, list[float]],
    bins: int,
    spread_out: bool,
) -> dict[tuple, dict[int, float]] | None:
    """Collect the values adjacent to each cut per group and feature, or ``None`` if any is outside the brackets."""
    keys = values.drop("value").columns
    no_brackets = [math.inf] * (2 * bins + 2)
    lookup_rows = [
        (
            *key,
            brackets.get(key, no_brackets),
            sorted(
                {pos for cut in _compute_cut_positions(size, bins) for pos in cut[:2]}
            ),
        )
        for key, size in sizes.items()
    ]
    array_fields = [
        StructField("marks", ArrayType(DoubleType())),
        StructField("wanted", ArrayType(LongType())),
    ]
    # Small enough to broadcast: one row per group and feature.
    lookup = broadcast(
        create_local_df(
            values.sparkSession,
            lookup_rows,
            StructType([*values.drop("value").schema, *array_fields]),
        )
    )

    counts = _count_near_cuts(values.join(lookup, keys), keys, bins)
    order_by = ["value", "is_gap"]
    if spread_out:
        ranked = with_running_total(counts, "count", keys, order_by, "upto")
    else:
        ranked = counts.withColumn("upto", cumulative_sum("count", keys, order_by))

    matched_positions = expr(
        "explode(filter(wanted, position -> position >= upto - count AND position < upto))"
    )
    cut_values: dict[tuple, dict[int, float]] = {key: {} for key in sizes}
    for *key, value, is_gap, position in (
        ranked.join(lookup, keys).select(*keys, *order_by, matched_positions).collect()
    ):
        if is_gap:
            return None
        cut_values[tuple(key)][position] = value
    return cut_values


def _count_near_cuts(values: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Count each distinct value inside a bracket, and collapse each gap between brackets into one count."""
    gap_start_sql = " ".join(
        f"WHEN value <= marks[{2 * cut + 1}] THEN NULL "
        f"WHEN value < marks[{2 * cut + 2}] THEN marks[{2 * cut + 1}]"
        for cut in range(bins)
    )
    return (
        values.withColumn("gap_start", expr(f"CASE {gap_start_sql} END"))
        .select(
            *keys,
            coalesce("gap_start", "value").alias("value"),
            isnotnull("gap_start").alias("is_gap"),
        )
        .groupBy(*keys, "value", "is_gap")
        .count()
    )


def _compute_inner_edges(
    value_by_position: dict[int, float], n_values: int, bins: int
) -> tuple[float, ...]:
    cuts = {
        round_half_up(
            value_by_position[lower]
            + (value_by_position[upper] - value_by_position[lower]) * fraction
        )
        for lower, upper, fraction in _compute_cut_positions(n_values, bins)
    }
    return tuple(sorted(cuts)[1:-1])
