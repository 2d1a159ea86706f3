"""Tests for summing predictions across an ensemble of randomly generated trees."""

from unittest.mock import patch

import numpy as np
import pytest

from panelrisk.ml.trees.nodes import NODE, add_tree_predictions, branched, descend


def make_random_tree(rng, depth, split_probability):
    tree = np.array([(0, 0, rng.normal())], NODE)
    n_frontier = 1
    for _ in range(depth):
        split_nodes = (
            len(tree)
            - n_frontier
            + np.flatnonzero(rng.random(n_frontier) < split_probability)
        )
        features = rng.integers(0, 4, len(split_nodes))
        thresholds = rng.integers(-2, 3, len(split_nodes))
        tree = branched(
            tree,
            split_nodes,
            features,
            thresholds,
            rng.normal(size=(len(split_nodes), 2)),
        )
        n_frontier = 2 * len(split_nodes)
    return tree


@pytest.mark.parametrize("depth", range(8))
def test_shallow_trees_skip_per_tree_traversal_and_give_identical_sums(depth):
    rng = np.random.default_rng(depth)
    trees = [
        make_random_tree(rng, depth, split_probability)
        for split_probability in [1, 0.7] * 70
    ]
    samples = rng.choice(
        [-np.inf, -2, -1.5, -1, -0.0, 0, 0.5, 1, 2, 3, np.inf, np.nan], (700, 5)
    )
    base_scores = rng.normal(size=700)
    with patch("panelrisk.ml.trees.nodes.descend", wraps=descend) as descend_spy:
        actual = add_tree_predictions(trees, samples, base_scores)
    assert (
        actual.tolist()
        == sum(
            (tree["value"][descend(tree, samples)] for tree in trees), base_scores
        ).tolist()
    )
    assert descend_spy.called == (depth > 6)
