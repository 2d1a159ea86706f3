"""Distributed training of Gini trees, grown until pure on data of any size, with each branch fitted in one task.

Duplicate feature vectors (points) are aggregated into counts first. A branch (subtree) with few enough points is
fully grown in a single task with an exact split search. A larger one is first partitioned into smaller branches by
a crown, a routing tree fitted on a hash sample of its points. Every row therefore reaches a task, and every
prediction comes from exact row counts. The fitted branches scale with the data, so they are kept in a DataFrame.
Points are shuffled to them in compressed batches, never as individual rows.
"""

import base64
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from panelrisk.errors import ConfigurationError
from panelrisk.functions.draws import seeded_uniform
from panelrisk.ml.stage import Stage, with_score
from panelrisk.ml.training import TrainingSet, to_feature_array
from panelrisk.ml.trees.nodes import (
    NODE,
    to_matrix,
    iter_terminal_branches,
    fit_gini_trees,
    hash_keys,
    iter_chunks,
    predict_tree,
    pack_matrix,
    route_points,
    unpack_matrix,
)
from panelrisk.operators.joins import Lookup
from panelrisk.runtime import create_local_df, materialize, choose_num_tasks

# Approximate number of child branches that a crown partitions a branch into.
_FAN_OUT = 64
# Small branches are fitted together, in batches of about this many points.
_POINTS_PER_BATCH = 20_000
# CDF of Poisson(1), used to draw each row's bootstrap weight.
_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 16)]))
_BRANCH_SCHEMA = "branch long, nodes binary"
# Approximate model bytes and packed points per task when scoring with a large forest.
_PART_BYTES = 96 * 2**20
_LANE_POINTS = 4_000_000

# Tree index, branch ID, branch depth, sampled row indices within a chunk, and their (n_closed, n_rows) counts.
BranchAssignment = tuple[int, int, int, np.ndarray, np.ndarray]
BranchAssigner = Callable[[pa.Table], Iterator[BranchAssignment]]


@dataclass(frozen=True)
class ForestScorer(Stage):
    """Scores each row by the fraction of closed rows in its leaf, averaged over the trees in ``roots``."""

    inputs: list[str]
    roots: list[int]
    crowns: dict[int, np.ndarray]
    branches: Lookup

    def transform(self, df: DataFrame) -> DataFrame:
        """Score ``df``. A forest too large to broadcast falls back to a join, which does not support streaming."""
        return self._by_broadcast(df) if self.branches.is_small else self._by_join(df)

    def _by_broadcast(self, df: DataFrame) -> DataFrame:
        roots, crowns = self.roots, self.crowns
        branches = {
            branch: np.frombuffer(nodes, NODE)
            for branch, nodes in self.branches.rows.collect()
        }

        @arrow_udf("double")
        def predict(points: pa.Array) -> pa.Array:
            points, total = to_matrix(points), np.zeros(len(points))
            for root in roots:
                total += predict_tree(crowns, root, branches, points)
            return pa.array(total / len(roots))

        return with_score(df, predict(to_feature_array(self.inputs)), 0.5)

    def _by_join(self, df: DataFrame) -> DataFrame:
        """Score by shuffling each point once to every forest shard it needs. Shards return only nonzero scores."""
        roots = self.roots
        crowns = self.crowns
        spark = df.sparkSession
        shard_by_branch, trees_by_shard = self._parts()

        def route_to_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                points, first_id = to_matrix(chunk["point"]), chunk["_row"][0].as_py()
                routes = (
                    route
                    for root in roots
                    for route in route_points(crowns, root, points)
                )
                for shard, shard_routes in groupby(
                    routes, lambda route: shard_by_branch[route[0]]
                ):
                    in_shard = np.zeros(len(points), bool)
                    for _, _, rows in shard_routes:
                        in_shard[rows] = True
                    payload = pack_matrix(
                        np.column_stack([points[in_shard], np.flatnonzero(in_shard)])
                    )
                    yield pa.record_batch(
                        {
                            "part": [shard],
                            "first": [first_id],
                            "n": [len(points)],
                            "pack": [payload],
                        }
                    )

        def predict_shard(point_table: pa.Table, branch_table: pa.Table) -> pa.Table:
            branches = {
                row["branch"]: np.frombuffer(row["nodes"], NODE)
                for row in branch_table.to_pylist()
            }
            records = []
            for shard, first_id, n, payload in zip(
                *point_table.select(["part", "first", "n", "pack"]).columns
            ):
                matrix = unpack_matrix(payload.as_py())
                points = np.ascontiguousarray(matrix[:, :-1])
                offsets = matrix[:, -1]
                for tree in trees_by_shard[shard.as_py()]:
                    scores = predict_tree(crowns, roots[tree], branches, points)
                    votes = pack_matrix(
                        np.column_stack([offsets[scores > 0], scores[scores > 0]])
                    )
                    records.append(
                        {
                            "first": first_id.as_py(),
                            "n": n.as_py(),
                            "tree": tree,
                            "pack": votes,
                        }
                    )
            schema = pa.schema(
                {
                    "first": pa.int64(),
                    "n": pa.int64(),
                    "tree": pa.int64(),
                    "pack": pa.binary(),
                }
            )
            return pa.Table.from_pylist(records, schema)

        def average_votes(votes: pa.Table) -> pa.Table:
            total = np.zeros(votes["n"][0].as_py())
            for payload in votes.sort_by("tree")["pack"]:
                offsets, scores = unpack_matrix(payload.as_py()).T
                total[offsets.astype(np.int64)] += scores
            return pa.table(
                {
                    "_row": votes["first"][0].as_py() + np.arange(len(total)),
                    "_vote": total / len(roots),
                }
            )

        # IDs are consecutive within a materialized partition, so a chunk's first ID identifies all of its rows.
        df = materialize(df.withColumn("_row", monotonically_increasing_id()))
        n_routed = df.count() * min(len(roots), len(trees_by_shard))
        n_tasks = max(
            min(
                choose_num_tasks(spark, n_routed), spark.sparkContext.defaultParallelism
            ),
            n_routed / _LANE_POINTS,
        )
        n_salts = math.ceil(n_tasks / len(trees_by_shard))
        points_df = df.select("_row", to_feature_array(self.inputs))
        packed_df = points_df.mapInArrow(
            route_to_shards, "part long, first long, n long, pack binary"
        )
        shards_df = broadcast(
            create_local_df(spark, shard_by_branch.items(), "branch long, part long")
        )
        grouped_points, grouped_branches = (
            side_df.withColumn("lane", expr(salt_expr))
            .withColumn("task", expr(f"int(part * {n_salts} + lane)"))
            .repartitionById(len(trees_by_shard) * n_salts, "task")
            .groupBy("task")
            for side_df, salt_expr in [
                (packed_df, f"pmod(hash(first), {n_salts})"),
                (
                    self.branches.rows.join(shards_df, "branch"),
                    f"explode(sequence(0, {n_salts - 1}))",
                ),
            ]
        )
        scores_df = grouped_points.cogroup(grouped_branches).applyInArrow(
            predict_shard, "first long, n long, tree long, pack binary"
        )
        votes_df = scores_df.groupBy("first").applyInArrow(
            average_votes, "_row long, _vote double"
        )
        return with_score(
            df.join(votes_df.hint("merge"), "_row"), col("_vote"), 0.5
        ).drop("_row", "_vote")

    def _parts(self) -> tuple[dict[int, int], list[set[int]]]:
        """Split the forest into size-bounded shards in tree order. Return each branch's shard and each shard's trees."""
        sizes = dict(
            self.branches.rows.select("branch", octet_length("nodes")).collect()
        )
        target_bytes = sum(sizes.values()) / math.ceil(
            sum(sizes.values()) / _PART_BYTES
        )
        shard_by_branch = {}
        trees_by_shard = [set()]
        shard_bytes = 0
        for tree, root in enumerate(self.roots):
            for branch in iter_terminal_branches(self.crowns, root):
                if shard_bytes >= target_bytes:
                    trees_by_shard.append(set())
                    shard_bytes = 0
                shard_by_branch[branch], shard_bytes = (
                    len(trees_by_shard) - 1,
                    shard_bytes + sizes[branch],
                )
                trees_by_shard[-1].add(tree)
        return shard_by_branch, trees_by_shard

    def store(self, path: str) -> dict[str, Any]:
        self.branches.rows.write.parquet(path)
        crowns = [
            (branch, base64.b64encode(nodes.tobytes()).decode())
            for branch, nodes in self.crowns.items()
        ]
        return {"inputs": self.inputs, "roots": self.roots, "crowns": crowns}

    @classmethod
    def restore(cls, spark: SparkSession, state: dict[str, Any], path: str) -> Self:
        crowns = {
            branch: np.frombuffer(base64.b64decode(nodes), NODE)
            for branch, nodes in state["crowns"]
        }
        return cls(
            state["inputs"], state["roots"], crowns, Lookup.of(spark.read.parquet(path))
        )


def fit_forest(
    training: TrainingSet,
    n_trees: int,
    max_depth: int,
    max_features: int,
    bootstrap: bool,
    cut_points: int,
) -> ForestScorer:
    """Fit a forest, evaluating ``max_features`` features and at most about ``cut_points`` thresholds per node."""
    if n_trees < 1 or max_depth < 1 or cut_points < 2 * _FAN_OUT:
        raise ConfigurationError(
            f"trees and depth must be at least 1, and cut points at least {2 * _FAN_OUT}"
        )
    spark = training.rows.sparkSession
    points_df = (
        training.rows.groupBy(to_feature_array(training.inputs))
        .agg(
            F.sum(training.target).cast("long").alias("n_closed"),
            count("*").alias("n_rows"),
        )
        .withColumn("draw", xxhash64("point"))
    )
    roots = hash_keys(np.arange(n_trees), training.seed).tolist()
    crowns = {}
    n_tasks = choose_num_tasks(spark, training.n_rows * n_trees)
    n_batches = max(n_tasks, math.ceil(training.n_rows * n_trees / _POINTS_PER_BATCH))

    def fit_branches(
        packed_df: DataFrame, min_samples_split: int | None = None
    ) -> DataFrame:
        def fit_batch(batch: pa.Table) -> pa.Table:
            batch = batch.sort_by("branch")
            matrices = [unpack_matrix(payload) for payload in batch["pack"].to_pylist()]
            branches, starts = np.unique(batch["branch"].to_numpy(), return_index=True)
            matrix = np.concatenate(matrices)
            lengths = np.add.reduceat(list(map(len, matrices)), starts)
            counts = matrix[:, -2] + 1j * matrix[:, -1]
            max_depths = max_depth - batch["depth"].to_numpy()[starts]
            trees = fit_gini_trees(
                matrix[:, :-2],
                counts,
                lengths,
                max_depths,
                max_features,
                branches.tolist(),
                min_samples_split,
            )
            return pa.table(
                {"branch": branches, "nodes": [nodes.tobytes() for nodes in trees]}
            )

        batched_df = packed_df.withColumn(
            "bunch", expr(f"int(branch % {n_batches})")
        ).repartitionById(n_tasks, "bunch")
        return batched_df.groupBy("bunch").applyInArrow(fit_batch, _BRANCH_SCHEMA)

    leaves = []
    if training.n_rows > cut_points:
        points_df = materialize(points_df)
        while True:
            assigner = _make_branch_assigner(roots, dict(crowns), bootstrap)
            oversized = (
                _compute_branch_stats(points_df, assigner)
                .filter(col("n") > cut_points)
                .collect()
            )
            fractions = {
                row.branch: cut_points / row.n
                for row in oversized
                if row.depth < max_depth and 0 < row.share < 1
            }
            if not fractions:
                break
            sample_df = _pack_points_by_branch(
                _with_sampling_draws(points_df, roots, dict(crowns)),
                _make_sampled_assigner(assigner, fractions),
            )
            new_crowns = fit_branches(sample_df, cut_points // _FAN_OUT).collect()
            crowns |= {
                branch: np.frombuffer(nodes, NODE) for branch, nodes in new_crowns
            }
        leaves = [
            (branch, np.array([(0, 0, closed_rate)], NODE).tobytes())
            for branch, _, _, closed_rate in oversized
        ]

    remaining_df = _pack_points_by_branch(
        points_df,
        _make_branch_assigner(roots, crowns, bootstrap),
        frozenset(branch for branch, _ in leaves),
    )
    branches = Lookup.of(
        fit_branches(remaining_df).union(create_local_df(spark, leaves, _BRANCH_SCHEMA))
    )
    # With very few rows a bootstrap sample can be empty, in which case it produces no tree.
    fitted_ids = {
        *crowns,
        *(
            row.branch
            for row in branches.rows[["branch"]]
            .filter(col("branch").isin(roots))
            .collect()
        ),
    }
    return ForestScorer(
        training.inputs,
        [root for root in roots if root in fitted_ids],
        crowns,
        branches,
    )


def _make_branch_assigner(
    roots: list[int], crowns: dict[int, np.ndarray], bootstrap: bool
) -> BranchAssigner:
    """Return a function that assigns each point to its current branch, once for each tree that samples it."""

    def assign_branches(chunk: pa.Table) -> Iterator[BranchAssignment]:
        points = to_matrix(chunk["point"])
        hashes = chunk["draw"].to_numpy()
        counts = np.column_stack(
            [chunk[name].to_numpy() for name in ("n_closed", "n_rows")]
        )
        for tree, root in enumerate(roots):
            weights = (
                np.searchsorted(_POISSON_CDF, hash_keys(hashes, root) / 2**63)
                if bootstrap
                else np.ones_like(hashes)
            )
            for branch, depth, branch_rows in route_points(crowns, root, points):
                if len(rows := branch_rows.compress(weights.take(branch_rows) > 0)):
                    yield tree, branch, depth, rows, counts.take(
                        rows, axis=0
                    ) * weights.take(rows)[:, None]

    return assign_branches


def _with_sampling_draws(
    points_df: DataFrame, roots: list[int], crowns: dict[int, np.ndarray]
) -> DataFrame:
    """Add a ``lots`` column with one uniform draw per tree, determined by the point and its current branch."""

    @arrow_udf("array<long>")
    def find_branch_ids(points: pa.Array) -> pa.Array:
        branch_ids = np.empty((len(points), len(roots)), np.int64)
        for tree, root in enumerate(roots):
            for branch, _, rows in route_points(crowns, root, to_matrix(points)):
                branch_ids[rows, tree] = branch
        return pa.ListArray.from_arrays(
            np.arange(len(branch_ids) + 1) * len(roots), branch_ids.ravel()
        )

    draws = F.transform(
        "lots", lambda branch: seeded_uniform(0, "crown", struct(branch, "draw"))
    )
    return points_df.withColumn("lots", find_branch_ids("point")).withColumn(
        "lots", draws
    )


def _make_sampled_assigner(
    assigner: BranchAssigner, fractions: dict[int, float]
) -> BranchAssigner:
    """Wrap ``assigner`` to keep only points whose draw is below their branch's sampling fraction."""

    def sample_assignments(chunk: pa.Table) -> Iterator[BranchAssignment]:
        draws = to_matrix(chunk["lots"])
        for tree, branch, depth, rows, counts in assigner(chunk):
            if (is_sampled := draws[rows, tree] < fractions.get(branch, 0)).any():
                yield tree, branch, depth, rows[is_sampled], counts[is_sampled]

    return sample_assignments


def _compute_branch_stats(points_df: DataFrame, assigner: BranchAssigner) -> DataFrame:
    """Compute each branch's ``depth``, point count (``n``) and fraction of closed rows (``share``)."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sums = [
                (branch, depth, len(rows), *counts.sum(axis=0))
                for _, branch, depth, rows, counts in assigner(chunk)
            ]
            columns = np.array(sums, np.int64).reshape(-1, 5).T
            yield pa.record_batch(
                list(columns), ["branch", "depth", "n", "n_closed", "n_rows"]
            )

    partial_df = points_df.mapInArrow(
        aggregate_partition,
        "branch long, depth long, n long, n_closed long, n_rows long",
    )
    return partial_df.groupBy("branch", "depth").agg(
        expr("sum(n) AS n"), expr("sum(n_closed) / sum(n_rows) AS share")
    )


def _pack_points_by_branch(
    points_df: DataFrame,
    assigner: BranchAssigner,
    excluded: frozenset[int] = frozenset(),
) -> DataFrame:
    """Serialize assigned points and their counts into one ``pack`` per chunk and branch, except those ``excluded``."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            matrix = to_matrix(chunk["point"])
            for _, assignments in groupby(
                (item for item in assigner(chunk) if item[1] not in excluded),
                lambda item: item[0],
            ):
                records = [
                    {
                        "branch": branch,
                        "depth": depth,
                        "pack": pack_matrix(
                            np.hstack([matrix.take(rows, axis=0), counts])
                        ),
                    }
                    for _, branch, depth, rows, counts in assignments
                ]
                yield pa.RecordBatch.from_pylist(records)

    return points_df.mapInArrow(pack_partition, "branch long, depth long, pack binary")
