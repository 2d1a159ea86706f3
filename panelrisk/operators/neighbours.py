"""A k-nearest-neighbour join by Euclidean distance that avoids a cross join.

The space is partitioned into cells with roughly equal numbers of corpus rows. Each query first searches
its own cell, which gives an upper bound on the distance to its neighbours. It then probes only the other
cells within that distance. Oversized cells are split into parts, and their queries into hash buckets
(``lanes``), so each task processes a block of bounded size regardless of skew.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    row_number,
)

from panelrisk.errors import ConfigurationError
from panelrisk.functions.draws import seeded_uniform
from panelrisk.operators import kdtree
from panelrisk.runtime import create_local_df, materialize

# Pickle the kdtree module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(kdtree)

# Probes fewer cells per query, but in practice still finds nearly all of the true neighbours.
APPROXIMATE_SLACK = 1.5

# These two limit the size of the spatial index, the only data that is collected and sent to every task.
MAX_CELLS = 2**15
_LANDMARKS_PER_CELL = 16


class BlockSizes(NamedTuple):
    """The minimum row count that justifies a separate task, and the maximum per task from either side of the join."""

    least: int = 2_048
    most: int = 131_072

    def for_rows(self, n_rows: int, n_cores: int) -> int:
        """Return the block size that uses all cores, clamped to the minimum and maximum."""
        return min(self.most, max(self.least, n_rows // n_cores))


class _Cells(NamedTuple):
    space: kdtree.Box
    parts: DataFrame
    corpus: DataFrame
    n_blocks: int


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    slack: float = 1.0,
    sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Find the ``k`` nearest corpus rows for each query, or all rows if the corpus has fewer than ``k``.

    Args:
        queries: Rows with a unique, deterministic ``query_id`` and a ``point`` array of finite doubles.
        corpus: Rows with a unique ``row_no`` and a ``point``. Distance ties are broken by ``row_no``.
        k: The number of neighbours.
        slack: The approximation factor; 1 is exact. Above 1, regions are pruned unless they could contain
            a neighbour that many times nearer, so no distance exceeds ``slack`` times the exact one.
        sizes: Limits on the block size per task.

    Returns:
        A DataFrame with ``query_id``, ``place`` (1-based rank), ``row_no`` and ``distance``.
    """
    if k < 1 or slack < 1:
        raise ConfigurationError(
            "neither the number of neighbours nor the slack can be below 1"
        )
    cells = _partition_into_cells(_limit_duplicate_points(corpus, k), sizes)
    if cells is None:
        return create_local_df(
            corpus.sparkSession,
            [],
            "query_id long, place int, row_no long, distance double",
        )

    probes = queries.select(
        "query_id", "point", _assign_cell(cells.space).alias("cell")
    )
    candidates = _search(
        probes.selectExpr("*", "0 AS part", "double('inf') AS radius"),
        cells,
        k,
        slack,
        sizes,
    )
    if cells.n_blocks > 1:
        candidates = materialize(
            candidates.withColumn(
                "reached", _find_cells_within_radius(cells.space, slack)
            )
        )
        remaining_probes = (
            candidates.selectExpr(
                "query_id",
                "point",
                "radius",
                "cell AS home",
                "explode(reached) AS cell",
            )
            .join(cells.parts, "cell")
            .withColumn("part", expr("explode(sequence(0, parts - 1))"))
            .filter("cell != home OR part > 0")
            .drop("home", "parts")
        )
        candidates = candidates.drop("reached").unionByName(
            _search(remaining_probes, cells, k, slack, sizes)
        )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "row_no")
    )
    return (
        candidates.selectExpr("query_id", "inline(arrays_zip(row_no, distance))")
        .filter(f"row_no != {kdtree.NO_ROW}")
        .select("query_id", rank.alias("place"), "row_no", "distance")
        .filter(f"place <= {k:d}")
    )


def _limit_duplicate_points(corpus: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k`` rows for each distinct point, as further duplicates can never be neighbours.

    Spark also applies the limit before the shuffle, so a heavily duplicated point does not cause skew.
    """
    duplicate_rank = row_number().over(Window.partitionBy("point").orderBy("row_no"))
    ranked_df = corpus.select("row_no", "point", duplicate_rank.alias("copy_no"))
    return materialize(ranked_df.filter(f"copy_no <= {k:d}").drop("copy_no"))


def _partition_into_cells(corpus: DataFrame, sizes: BlockSizes) -> _Cells | None:
    """Partition the corpus with a k-d tree built on a sample, then compute cell sizes and bounds from all rows."""
    spark = corpus.sparkSession
    [(n_rows, min_row_no)] = corpus.selectExpr("count(*)", "min(row_no)").collect()
    if not n_rows:
        return None
    n_cells = min(
        MAX_CELLS,
        math.ceil(
            n_rows / sizes.for_rows(n_rows, spark.sparkContext.defaultParallelism)
        ),
    )
    is_landmark = (
        seeded_uniform(0, "landmark", "row_no") < n_cells * _LANDMARKS_PER_CELL / n_rows
    )
    landmarks = (
        corpus.filter(is_landmark | (col("row_no") == min_row_no))
        .toArrow()
        .sort_by("row_no")
    )
    tree, _ = kdtree.build_kdtree(
        kdtree.to_matrix(landmarks["point"]), math.ceil(len(landmarks) / n_cells)
    )

    assigned_df = materialize(corpus.withColumn("cell", _assign_cell(tree)))
    bounds = [
        expr(
            f"array({', '.join(f'{agg_fn}(point[{axis}])' for axis in range(len(tree.low)))})"
        )
        for agg_fn in ("min", "max")
    ]
    cell_stats = assigned_df.groupBy("cell").agg(F.count("*"), *bounds).collect()
    tree.stretch({cell: (low, high) for cell, _, low, high in cell_stats})
    parts_per_cell = {
        cell: math.ceil(count / sizes.most) for cell, count, _, _ in cell_stats
    }
    parts_df = broadcast(
        create_local_df(spark, parts_per_cell.items(), "cell int, parts int")
    )
    partitioned_df = assigned_df.join(parts_df, "cell").withColumn(
        "part", expr("pmod(hash(row_no), parts)")
    )
    return _Cells(
        tree, parts_df, partitioned_df.drop("parts"), sum(parts_per_cell.values())
    )


def _assign_cell(tree: kdtree.Box) -> Column:
    if not tree.halves:
        return lit(tree.leaf)

    @arrow_udf("int")
    def locate(points: pa.Array) -> pa.Array:
        return pa.array(tree.locate(kdtree.to_matrix(points)))

    # Make the result non-nullable so that joins do not infer a null filter that would evaluate the UDF again.
    return coalesce(locate("point"), lit(0))


def _find_cells_within_radius(tree: kdtree.Box, slack: float) -> Column:
    @arrow_udf("array<int>")
    def find_cells(points: pa.Array, radius: pa.Array) -> pa.Array:
        rows_by_cell = dict(
            tree.within_reach(kdtree.to_matrix(points), radius.to_numpy() / slack)
        )
        rows = np.concatenate([np.empty(0, np.int64), *rows_by_cell.values()])
        cells = np.repeat(
            np.array(list(rows_by_cell), np.int32),
            [len(indices) for indices in rows_by_cell.values()],
        )
        offsets = np.append(0, np.bincount(rows, minlength=len(points)).cumsum())
        return pa.ListArray.from_arrays(offsets, cells[rows.argsort(kind="stable")])

    return find_cells("point", "radius")


def _search(
    probes: DataFrame, cells: _Cells, k: int, slack: float, sizes: BlockSizes
) -> DataFrame:
    """Cogroup each probe with the corpus rows of its cell and part, and return its nearest neighbours there."""
    spark = probes.sparkSession
    probe_counts = probes.groupBy("cell", "part").count().collect()
    bucket_size = sizes.for_rows(
        sum(count for _, _, count in probe_counts),
        spark.sparkContext.defaultParallelism,
    )
    block_ranges, n_blocks = [], 0
    for cell, part, count in probe_counts:
        block_ranges.append((cell, part, n_blocks, math.ceil(count / bucket_size)))
        n_blocks += block_ranges[-1][-1]
    ranges_df = broadcast(
        create_local_df(
            spark, block_ranges, "cell int, part int, first_block int, lanes int"
        )
    )

    def group_by_block(df: DataFrame, block_expr: str) -> GroupedData:
        assigned_df = df.join(ranges_df, ["cell", "part"]).selectExpr(
            *df.columns, f"{block_expr} AS block"
        )
        # Both sides may share lineage, so re-alias the columns to avoid ambiguous references in the cogroup.
        # Use one task per block, as the search is CPU-bound and data size does not reflect its cost.
        return (
            assigned_df.toDF(*assigned_df.columns)
            .repartitionById(max(1, n_blocks), "block")
            .groupBy("block")
        )

    def search_block(probe_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        queries = kdtree.to_matrix(probe_table["point"])
        points = kdtree.to_matrix(corpus_table["point"])
        distances, neighbour_ids = kdtree.find_nearest_in_block(
            queries,
            probe_table["radius"].to_numpy(),
            points,
            corpus_table["row_no"].to_numpy(),
            k,
            slack,
        )
        return pa.table(
            {
                "query_id": probe_table["query_id"],
                "point": kdtree.to_list_array(queries),
                "cell": probe_table["cell"],
                "radius": distances[:, -1],
                "row_no": kdtree.to_list_array(neighbour_ids),
                "distance": kdtree.to_list_array(distances),
            }
        )

    grouped_probes = group_by_block(probes, "first_block + pmod(hash(query_id), lanes)")
    grouped_corpus = group_by_block(
        cells.corpus, "explode(sequence(first_block, first_block + lanes - 1))"
    )
    return grouped_probes.cogroup(grouped_corpus).applyInArrow(
        search_block,
        "query_id long, point array<double>, cell int, radius double, row_no array<long>, distance array<double>",
    )
