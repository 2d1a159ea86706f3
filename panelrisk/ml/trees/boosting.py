"""Histogram-based second-order gradient boosting (Chen and Guestrin, 2016) for many hyperparameter settings at once.

Rows are binned once and packed into blocks. Two execution strategies produce identical trees. If the data fits in
one task, training is task-parallel, with one task per setting. Otherwise it is data-parallel: blocks stay cached on
the executors, and each aggregation grows one tree level for all settings and training sets together.
"""

import base64
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import batched, chain, groupby, pairwise
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit

from panelrisk.ml.stage import Stage, with_score
from panelrisk.ml.training import TrainingSet, to_feature_array, count_classes
from panelrisk.ml.trees.histograms import (
    Booster,
    BundleLayout,
    build_bundle_layouts,
    freeze_gc,
    pack_bins,
    unpack_bins,
    add_leaf_values,
)
from panelrisk.ml.trees.nodes import NODE, add_tree_predictions, to_matrix
from panelrisk.runtime import run_concurrently, get_shared_folder, choose_num_tasks

ROWS_PER_TASK_CONF = "spark.panelrisk.boostingRowsPerTask"
_DEFAULT_ROWS_PER_TASK = 200_000
# Size of the hash-based sample used to compute quantile cut points.
_CUT_POINT_SAMPLE_ROWS = 100_000
# Checkpoint cached blocks to the shared folder after this many passes to limit recomputation after executor loss.
_PASSES_PER_CHECKPOINT = 64
# Rows are shuffled in small packs and processed in blocks sized for the CPU cache.
_ROWS_PER_PACK = 2_500
_PACKS_PER_BLOCK = 32
# Above this many histograms, aggregate with a two-level treeReduce.
_MAX_DRIVER_HISTOGRAMS = 128
# Blocks are read at every level and replaced after every tree, so compression is not worth the overhead.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

Trees = list[np.ndarray]
# Bins, bundle layouts, labels, row hashes (empty unless a run subsamples rows), and margins for each run on this block.
Block = tuple[
    np.ndarray, list[BundleLayout], np.ndarray, np.ndarray, dict[int, np.ndarray]
]


@dataclass(frozen=True)
class BoostedScorer(Stage):
    """Scores rows with the sigmoid of the total log-odds: ``prior`` plus the sum of all tree predictions."""

    inputs: list[str]
    prior: float
    trees: Trees

    def transform(self, df: DataFrame) -> DataFrame:
        predict_scores = self._scorer([len(self.trees)])

        @arrow_udf("double")
        def probability(points: pa.Array) -> pa.Array:
            return pa.array(predict_scores(points).ravel())

        return with_score(df, probability(to_feature_array(self.inputs)), 0.5)

    def with_predictions(
        self, df: DataFrame, n_trees_by_col: Mapping[str, int]
    ) -> DataFrame:
        """Add a prediction column per entry, using that many :meth:`first_trees`. Each tree is evaluated at most once."""
        tree_counts = sorted(set(n_trees_by_col.values()))
        predict_scores = self._scorer(tree_counts)

        @arrow_udf("array<double>")
        def probabilities(points: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(
                np.arange(len(points) + 1) * len(tree_counts),
                predict_scores(points).ravel(),
            )

        predictions = {
            name: expr(f"int(_scores[{tree_counts.index(n_trees)}] > 0.5D)")
            for name, n_trees in n_trees_by_col.items()
        }
        return (
            df.withColumn("_scores", probabilities(to_feature_array(self.inputs)))
            .withColumns(predictions)
            .drop("_scores")
        )

    def _scorer(self, tree_counts: list[int]) -> Callable[[pa.Array], np.ndarray]:
        """Build an executor-side function that scores every point at each of the ascending ``tree_counts``."""
        nodes = np.concatenate(self.trees)
        prior = self.prior
        tree_offsets = np.cumsum(list(map(len, self.trees)))[:-1]

        def predict_scores(points: pa.Array) -> np.ndarray:
            trees = np.split(nodes, tree_offsets)
            matrix = to_matrix(points)
            totals = [np.zeros(len(points))]
            for start, stop in pairwise([0, *tree_counts]):
                totals.append(
                    add_tree_predictions(trees[start:stop], matrix, totals[-1])
                )
            return (1 + np.tanh((prior + np.column_stack(totals[1:])) / 2)) / 2

        return predict_scores

    def first_trees(self, n_trees: int) -> Self:
        """Return the model truncated to its first ``n_trees`` trees, equivalent to training for fewer rounds."""
        return replace(self, trees=self.trees[:n_trees])

    def store(self, path: str) -> dict[str, Any]:
        encoded_trees = [
            base64.b64encode(tree.tobytes()).decode() for tree in self.trees
        ]
        return {"inputs": self.inputs, "prior": self.prior, "trees": encoded_trees}

    @classmethod
    def restore(cls, spark: SparkSession, state: dict[str, Any], path: str) -> Self:
        return cls(
            **{
                **state,
                "trees": [
                    np.frombuffer(base64.b64decode(tree), NODE)
                    for tree in state["trees"]
                ],
            }
        )


class _BinnedTrainingSet(NamedTuple):
    """A binned and packed training set, the boosters to train on it, and their initial log-odds."""

    packs: DataFrame
    boosters: list[Booster]
    prior: float


def fit_boosted_trees(
    training_sets: Sequence[TrainingSet],
    settings: Sequence[dict[str, float]],
    n_bins: int,
) -> list[list[BoostedScorer]]:
    """Fit one model per :class:`Booster` setting for each training set, using only that set's rows."""
    spark = training_sets[0].rows.sparkSession
    row_counts = [training.n_rows for training in training_sets]
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK)))
    binned_sets = run_concurrently(
        spark,
        [
            partial(_bin_training_set, training, settings, n_bins)
            for training in training_sets
        ],
    )
    if max(row_counts) <= rows_per_task:
        ensembles = chain.from_iterable(
            run_concurrently(
                spark,
                [partial(_train_task_parallel, *binned) for binned in binned_sets],
            )
        )
    else:
        ensembles = _train_data_parallel(
            binned_sets,
            min(
                choose_num_tasks(spark, sum(row_counts)),
                math.ceil(sum(row_counts) / max(1, rows_per_task)),
            ),
        )
    return [
        [BoostedScorer(training.inputs, binned.prior, trees) for trees in runs]
        for training, binned, runs in zip(
            training_sets, binned_sets, batched(ensembles, len(settings)), strict=True
        )
    ]


def _bin_training_set(
    training: TrainingSet, settings: Sequence[dict[str, float]], n_bins: int
) -> _BinnedTrainingSet:
    df = training.rows.select(
        to_feature_array(training.inputs),
        col(training.target).alias("label"),
        training.draw(),
    )
    n_open, n_closed = count_classes(df, "label")
    prior = math.log(n_closed / n_open)
    cut_points = _compute_cut_points(df, training.n_rows, n_bins)
    return _BinnedTrainingSet(
        _bin_and_pack_rows(df, cut_points),
        [Booster(cut_points, training.seed, **params) for params in settings],
        prior,
    )


def _compute_cut_points(df: DataFrame, n_rows: int, n_bins: int) -> np.ndarray:
    """Compute each feature's ascending cut points as midpoints between adjacent values, padded with infinity."""
    candidates_df = df.filter(
        col("draw") / 2.0**64 + 0.5 <= 1.1 * _CUT_POINT_SAMPLE_ROWS / n_rows
    )
    sample = to_matrix(
        candidates_df.orderBy("draw").limit(_CUT_POINT_SAMPLE_ROWS).toArrow()["point"]
    )
    cut_points = np.full((sample.shape[1], n_bins), math.inf)
    for feature_cuts, column in zip(cut_points, sample.T, strict=True):
        values = np.unique(column)
        split_values = (
            values
            if len(values) <= n_bins
            else np.quantile(column, np.arange(1, n_bins) / n_bins, method="lower")
        )
        indices = np.searchsorted(
            values, np.unique(split_values[split_values < values[-1]])
        )
        feature_cuts[: len(indices)] = values[indices] / 2 + values[indices + 1] / 2
    return cut_points


def _bin_and_pack_rows(df: DataFrame, cut_points: np.ndarray) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch.slice(offset, _ROWS_PER_PACK)
                for offset in range(0, len(batch), _ROWS_PER_PACK)
            ):
                labels = chunk["label"].cast(pa.int8()).to_numpy()
                row_hashes = chunk["draw"].to_numpy()
                packed = pack_bins(
                    cut_points, to_matrix(chunk["point"]), labels, row_hashes
                )
                yield pa.record_batch(
                    [[buffer] for buffer in packed], ["bins", "labels", "draws"]
                )

    return df.mapInArrow(pack_batches, "bins binary, labels binary, draws binary")


def _train_task_parallel(
    packs: DataFrame, boosters: list[Booster], prior: float
) -> list[Trees]:
    def train_booster(group: pa.Table) -> pa.Table:
        booster = boosters[run_id := group["run"][0].as_py()]
        bins, labels, row_hashes = unpack_bins(
            booster.cuts, zip(*group.drop_columns("run").to_pydict().values())
        )
        layouts = build_bundle_layouts(bins, booster.widths)
        margins = np.full(len(labels), prior)
        trees = []
        for _ in range(booster.trees):
            gradients = booster.gradients(margins, labels, row_hashes)
            node_rows = booster.members(booster.tree, bins)
            while (
                tree := booster.split(
                    booster.histogram(bins, layouts, gradients.take, node_rows)
                )
            ) is None:
                node_rows = booster.members(booster.tree, bins, node_rows)
                booster.tally_smaller(node_rows)
            margins = add_leaf_values(
                margins, tree, booster.members(tree, bins, node_rows)
            )
            trees.append(tree.tobytes())
        return pa.table({"run": [run_id], "trees": [trees]})

    runs_df = packs.withColumn(
        "run", expr(f"explode(sequence(0, {len(boosters) - 1}))")
    )
    ensembles_df = (
        runs_df.repartitionById(len(boosters), "run")
        .groupBy("run")
        .applyInArrow(train_booster, "run long, trees array<binary>")
    )
    serialized_ensembles = ensembles_df.toArrow().sort_by("run")["trees"].to_pylist()
    return [
        [np.frombuffer(tree, NODE) for tree in trees] for trees in serialized_ensembles
    ]


def _train_data_parallel(
    binned_sets: list[_BinnedTrainingSet], n_tasks: int
) -> list[Trees]:
    """Train all boosters on cached blocks, using an RDD to avoid query planning on each of hundreds of short passes."""
    boosters = [booster for binned in binned_sets for booster in binned.boosters]
    n_settings = len(binned_sets[0].boosters)
    init_params = [
        (binned.boosters[0].cuts, binned.boosters[0].widths, binned.prior)
        for binned in binned_sets
    ]
    uses_subsampling = any(booster.row_share < 1 for booster in boosters)

    def build_blocks(packs: Iterator[Sequence]) -> Iterator[Block]:
        for set_id, set_packs in groupby(packs, lambda pack: pack[-1]):
            cut_points, widths, prior = init_params[set_id]
            run_ids = range(set_id * n_settings, (set_id + 1) * n_settings)
            for block_packs in batched(set_packs, _PACKS_PER_BLOCK):
                bins, labels, row_hashes = unpack_bins(
                    cut_points, (pack[:-1] for pack in block_packs)
                )
                # Skip bundling for a single run: reading the bundles on every pass costs as much as they save.
                layouts = build_bundle_layouts(bins, widths) if len(run_ids) > 1 else []
                margins = dict.fromkeys(run_ids, np.full(len(labels), prior))
                yield bins, layouts, labels, (
                    row_hashes if uses_subsampling else row_hashes[:0]
                ), margins

    tagged_dfs = (
        binned.packs.withColumn("training", lit(set_id))
        for set_id, binned in enumerate(binned_sets)
    )
    packs = (
        reduce(lambda acc, df: acc.union(df), tagged_dfs)
        .repartition(n_tasks)
        .sortWithinPartitions("training")
    )
    get_shared_folder(packs.sparkSession)
    ensembles: list[Trees] = [[] for _ in boosters]
    active_boosters, passes_since_checkpoint = dict(enumerate(boosters)), 0
    cached_rdds = [packs.rdd.mapPartitions(build_blocks).persist(_STORAGE_LEVEL)]
    try:
        while active_boosters:
            finished_trees, passes_since_checkpoint = {}, passes_since_checkpoint + 1
            for run_id, histogram in _aggregate_histograms(
                cached_rdds[-1], active_boosters
            ).items():
                if (tree := active_boosters[run_id].split(histogram)) is not None:
                    finished_trees[run_id] = tree
                    ensembles[run_id].append(tree)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            active_boosters = {
                run_id: booster
                for run_id, booster in active_boosters.items()
                if booster.n_grown < booster.trees
            }
            if finished_trees and active_boosters:
                cached_rdds.append(
                    _update_margins(
                        cached_rdds[-1], active_boosters, finished_trees
                    ).persist(_STORAGE_LEVEL)
                )
                if passes_since_checkpoint >= _PASSES_PER_CHECKPOINT:
                    cached_rdds[-1].checkpoint()
                    passes_since_checkpoint = 0
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return ensembles


def _aggregate_histograms(
    blocks: RDD, boosters: dict[int, Booster]
) -> dict[int, np.ndarray]:
    def compute_histograms(block: Block) -> dict[int, np.ndarray]:
        freeze_gc()
        *block_data, margins = block
        return {
            run_id: boosters[run_id].tally(*block_data, margins[run_id])
            for run_id in margins.keys() & boosters.keys()
        }

    def merge(
        left: dict[int, np.ndarray], right: dict[int, np.ndarray]
    ) -> dict[int, np.ndarray]:
        return (
            left
            | right
            | {
                run_id: left[run_id] + right[run_id]
                for run_id in left.keys() & right.keys()
            }
        )

    histograms = blocks.map(compute_histograms)
    return (
        histograms.reduce(merge)
        if blocks.getNumPartitions() * len(boosters) <= _MAX_DRIVER_HISTOGRAMS
        else histograms.treeReduce(merge)
    )


def _update_margins(
    blocks: RDD, boosters: dict[int, Booster], trees: dict[int, np.ndarray]
) -> RDD:
    def update_block(block: Block) -> Block:
        freeze_gc()
        bins, layouts, labels, row_hashes, prev_margins = block
        margins = {
            run_id: prev_margins[run_id]
            for run_id in prev_margins.keys() & boosters.keys()
        }
        for run_id in trees.keys() & margins.keys():
            margins[run_id] = boosters[run_id].advanced(
                prev_margins[run_id], trees[run_id], bins
            )
        return bins, layouts, labels, row_hashes, margins

    return blocks.map(update_block)
