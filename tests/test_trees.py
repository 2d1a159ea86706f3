"""Tests for gradient-boosted trees, Gini decision trees and forests, using synthetic data."""

import gc
import re
from dataclasses import replace
from unittest.mock import PropertyMock, patch

import numpy as np
import pytest
from pyspark import SparkContext

from panelrisk.ml.classifiers import BoostedTrees, DecisionTree, Forest, LinearSvm
from panelrisk.ml.classifiers.trees import fit_boosted_grid
from panelrisk.ml.model import ClosureModel, PreprocessingConfig
from panelrisk.ml.training import TrainingSet
from panelrisk.ml.trees import boosting
from panelrisk.ml.trees.boosting import ROWS_PER_TASK_CONF
from panelrisk.ml.trees.histograms import Booster, build_bundle_layouts, freeze_gc
from panelrisk.ml.trees.nodes import branched, fit_gini_tree, fit_gini_trees
from tests.samples import FEATURES, make_labelled_rows
from tests.support import (
    event_log,
    force_multi_partition_shuffles,
    collect_sorted_rows,
    settings,
    shuffle_write_bytes,
)

MINIMAL_PREPARATION = PreprocessingConfig(FEATURES, collinearity=None, balance=False)
SUBSAMPLED_BOOSTER = BoostedTrees(trees=3, depth=3, row_share=0.7, feature_share=0.7)


@pytest.fixture(scope="module")
def train(spark):
    return make_labelled_rows(spark, 400, seed=1)


def make_single_feature_training_set(spark, label_expr):
    df = spark.range(2000).selectExpr(
        "double(id) AS x", f"int({label_expr}) AS is_closed"
    )
    return TrainingSet(df, ["x"], "is_closed", 2000, seed=25)


def make_dense_and_exclusive_features(n_rows):
    """Return bin edges, bins and labels for one constant, two dense and twelve mutually exclusive sparse features."""
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 16, (15, n_rows), np.uint8)
    bin_edges = np.tile([*np.arange(15) + 0.5, np.inf], (15, 1))
    bins[3:] *= rng.integers(0, 12, n_rows) == np.arange(12)[:, None]
    bins[0], bin_edges[0] = 0, np.inf
    return (
        bin_edges,
        bins,
        (rng.random(n_rows) < bins[1:8].sum(axis=0) / 45).astype(np.int8),
    )


@pytest.mark.parametrize("share", [0.7, 1])
def test_exclusive_features_are_bundled_and_histograms_are_exact(share):
    bin_edges, bins, labels = make_dense_and_exclusive_features(8_000)
    booster = Booster(
        bin_edges,
        25,
        trees=1,
        depth=5,
        rate=0.3,
        row_share=share,
        feature_share=share,
        leaf_weight=1,
    )
    layouts = build_bundle_layouts(bins, booster.widths)
    gradients = booster.gradients(np.ones(8_000), labels, np.r_[:8_000])
    assert min(len(bundles) for bundles, _ in layouts) == 2
    while not booster.n_grown:
        rows_by_node = booster.members(booster.tree, bins)
        feature_bins = [
            (feature, bin_id)
            for feature in booster.features
            for bin_id in range(booster.widths[feature])
        ]
        expected = [
            [
                gradients[rows][bins[feature, rows] == bin_id].sum()
                for feature, bin_id in feature_bins
            ]
            for rows in map(rows_by_node.get, booster.tallied)
        ]
        histogram = booster.histogram(bins, layouts, gradients.take, rows_by_node)
        assert histogram.tolist() == expected
        booster.split(histogram)


def test_tree_level_computes_gradients_only_for_aggregated_rows():
    (bin_edges, bins, labels), sampling_keys, margins = (
        make_dense_and_exclusive_features(500),
        np.arange(500),
        np.linspace(-2, 2, 500),
    )
    booster = Booster(
        bin_edges,
        25,
        trees=1,
        depth=2,
        rate=0.3,
        row_share=0.8,
        feature_share=1,
        leaf_weight=1,
    )
    booster.split(booster.tally(bins, [], labels, sampling_keys, margins))
    rows_by_node = booster.members(booster.tree, bins)
    expected = booster.histogram(
        bins, [], booster.gradients(margins, labels, sampling_keys).take, rows_by_node
    )
    with patch.object(booster, "gradients", wraps=booster.gradients) as gradients_spy:
        assert (
            booster.tally(bins, [], labels, sampling_keys, margins).tolist()
            == expected.tolist()
        )
    assert (
        len(gradients_spy.call_args.args[0])
        == len(rows_by_node[booster.tallied[0]])
        < 500
    )


def test_freeze_gc_excludes_worker_imports_from_garbage_collection(spark):
    def count_tracked_objects(_):
        freeze_gc()
        return len(gc.get_objects())

    assert (
        spark.sparkContext.parallelize([0], 1).map(count_tracked_objects).max()
        <= 20_000
    )


def test_first_boosted_tree_takes_newton_step_scaled_by_learning_rate(spark):
    training_set = make_single_feature_training_set(spark, "id >= 1500")
    scored_df = (
        BoostedTrees(trees=1, depth=1, rate=0.03)
        .fit(training_set)
        .transform(training_set.rows)
    )
    newton_steps = [-1500 * 0.25 / (1500 * 0.1875 + 1), 500 * 0.75 / (500 * 0.1875 + 1)]
    expected = {
        label: 1 / (1 + 3 * np.exp(-0.03 * step))
        for label, step in enumerate(newton_steps)
    }
    assert dict(
        scored_df.select("is_closed", "score").distinct().collect()
    ) == pytest.approx(expected)


def test_grid_fit_matches_separate_fits_under_both_execution_plans(
    spark, train, monkeypatch
):
    training_set = MINIMAL_PREPARATION.fit(train).training
    grid = [
        SUBSAMPLED_BOOSTER,
        replace(SUBSAMPLED_BOOSTER, trees=2),
        BoostedTrees(trees=2, depth=2, leaf_weight=5),
    ]
    expected = {
        classifier: classifier.fit(training_set).store("") for classifier in grid
    }
    assert {
        classifier: model.store("")
        for classifier, model in fit_boosted_grid(training_set, grid).items()
    } == expected
    monkeypatch.setattr("panelrisk.ml.trees.boosting._PASSES_PER_CHECKPOINT", 4)
    with force_multi_partition_shuffles(spark), settings(
        spark, {ROWS_PER_TASK_CONF: "10"}
    ):
        assert {
            classifier: model.store("")
            for classifier, model in fit_boosted_grid(training_set, grid).items()
        } == expected


def test_more_boosted_trees_add_no_shuffles_and_leak_no_cached_rdds(
    spark, train, tmp_path_factory
):
    training_set = MINIMAL_PREPARATION.fit(train).training
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs

    def count_shuffles(n_trees):
        with settings(spark, {ROWS_PER_TASK_CONF: "10"}), event_log(
            spark, tmp_path_factory.mktemp("log")
        ) as events:
            replace(SUBSAMPLED_BOOSTER, trees=n_trees).fit(training_set)
        return len(shuffle_write_bytes(events))

    cached_before = set(get_cached_rdds())
    assert count_shuffles(3) == count_shuffles(1)
    assert set(get_cached_rdds()) <= cached_before


@pytest.mark.parametrize(
    "classifier",
    [SUBSAMPLED_BOOSTER, Forest(trees=4, cut_points=150), LinearSvm(max_iterations=5)],
)
def test_model_is_deterministic_across_cores_partitions_and_settings(
    spark, train, classifier
):
    test_df = make_labelled_rows(spark, 200, seed=2)

    def fit_and_score(train_df, n_cores):
        with patch.object(
            SparkContext, "defaultParallelism", PropertyMock(return_value=n_cores)
        ):
            return collect_sorted_rows(
                MINIMAL_PREPARATION.fit(train_df)
                .fit(classifier)
                .transform(test_df)
                .select("company_id", "ym", "score")
            )

    expected = fit_and_score(train, 2)
    with force_multi_partition_shuffles(spark):
        assert fit_and_score(train.repartition(5), 7) == expected


@pytest.mark.parametrize(
    ("classifier", "label"),
    [
        (DecisionTree(), "id >= 1003"),
        (DecisionTree(cut_points=128), "id >= 1003"),
        (Forest(bootstrap=False, trees=2), "id % 7 = 0"),
    ],
)
def test_trees_grow_until_leaves_are_pure(spark, classifier, label):
    training_set = make_single_feature_training_set(spark, label)
    assert (
        classifier.fit(training_set)
        .transform(training_set.rows)
        .filter("score != is_closed")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "classifier", [DecisionTree(), DecisionTree(depth=2, cut_points=128)], ids=repr
)
def test_leaf_at_max_depth_predicts_closure_rate_of_its_rows(spark, classifier):
    training_set = make_single_feature_training_set(spark, "id % 7 = 0")
    closure_rates = (
        classifier.fit(training_set)
        .transform(training_set.rows)
        .groupBy("score")
        .avg("is_closed")
        .collect()
    )
    assert len(closure_rates) > 1 and all(
        score == pytest.approx(rate) for score, rate in closure_rates
    )


def test_forest_with_separate_top_levels_round_trips_through_save_and_load(
    spark, train, tmp_path
):
    model = MINIMAL_PREPARATION.fit(train).fit(Forest(trees=2, cut_points=128))
    model.save(spark, str(tmp_path))
    assert model.scorer.crowns
    assert collect_sorted_rows(
        ClosureModel.load(spark, str(tmp_path)).transform(train)
    ) == collect_sorted_rows(model.transform(train))


def test_partitioned_forest_scores_match_broadcast_forest(spark, train, monkeypatch):
    training_set = MINIMAL_PREPARATION.fit(train).training
    forest = Forest(bootstrap=False, trees=3, depth=12, cut_points=128)
    test_df = make_labelled_rows(spark, 200, seed=2)
    expected = collect_sorted_rows(
        forest.fit(training_set).transform(test_df.union(test_df))
    )
    monkeypatch.setattr("panelrisk.ml.trees.forest._PART_BYTES", 2_000)
    monkeypatch.setattr("panelrisk.ml.trees.forest._LANE_POINTS", 100)
    with force_multi_partition_shuffles(spark):
        scorer = forest.fit(training_set)
        assert collect_sorted_rows(scorer.transform(test_df.union(test_df))) == expected
        assert scorer.transform(test_df.limit(0)).isEmpty()


@pytest.mark.parametrize("bootstrap", [False, True])
def test_large_forest_scoring_does_not_shuffle_rows_once_per_tree(
    spark, train, tmp_path, bootstrap
):
    test_df = make_labelled_rows(spark, 5_000, seed=2)
    n_trees = 30
    with force_multi_partition_shuffles(spark):
        scorer = Forest(bootstrap, n_trees).fit(MINIMAL_PREPARATION.fit(train).training)
    with event_log(spark, tmp_path) as events:
        assert len(scorer.transform(test_df).select("score").collect()) == 5_000
    assert sum(shuffle_write_bytes(events)) < 8 * 5_000 * n_trees


@pytest.mark.parametrize("seed", range(5))
def test_gini_split_minimizes_impurity(seed):
    rng = np.random.default_rng(seed)
    samples, row_counts = np.unique(rng.integers(0, 9, (60, 3)), axis=0).astype(
        float
    ), rng.integers(1, 4, 60)
    row_counts = row_counts[: len(samples)]
    closed_counts = rng.integers(0, row_counts + 1)

    def compute_impurity(feature, threshold):
        masks = (samples[:, feature] <= threshold, samples[:, feature] > threshold)
        return sum(
            closed_counts[mask].sum()
            * (1 - closed_counts[mask].sum() / row_counts[mask].sum())
            for mask in masks
        )

    root = fit_gini_tree(
        samples, closed_counts + 1j * row_counts, depth=1, n_tried=3, seed=seed
    )[0]
    min_impurity = min(
        compute_impurity(feature, threshold)
        for feature in range(3)
        for threshold in np.unique(samples[:, feature])[:-1]
    )
    assert compute_impurity(root["feature"], root["value"]) == pytest.approx(
        min_impurity
    )


@pytest.mark.parametrize("divide_from", [None, 10])
def test_batched_subtrees_share_split_steps_and_match_separate_fits(divide_from):
    rng = np.random.default_rng(1)
    lengths = [90, 1, 200, 40, 70]
    depths = [9, 9, 3, 0, 8]
    seeds = [5, 6, 7, 8, 9]
    samples = np.column_stack([rng.random(401), rng.integers(0, 3, (401, 4))])
    counts = rng.integers(0, 3, 401) + 2j
    rows_by_tree = np.split(np.arange(401), np.cumsum(lengths)[:-1])
    expected_trees = [
        fit_gini_tree(samples[rows], counts[rows], depth, 2, seed, divide_from)
        for rows, depth, seed in zip(rows_by_tree, depths, seeds)
    ]
    with patch("panelrisk.ml.trees.nodes.branched", wraps=branched) as branched_spy:
        batched_trees = fit_gini_trees(
            samples, counts, lengths, depths, 2, seeds, divide_from
        )
    assert [tree.tolist() for tree in batched_trees] == [
        tree.tolist() for tree in expected_trees
    ]
    assert branched_spy.call_count <= max(depths)
