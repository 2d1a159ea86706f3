"""Test leaf assignment when boosting reprocesses a block of synthetic rows at each tree level."""

from unittest.mock import patch

import numpy as np
import pytest

from panelrisk.ml.trees.histograms import Booster, build_bundle_layouts, add_leaf_values


def make_synthetic_block(depth, subsample=1):
    rng = np.random.default_rng(1)
    cuts = np.tile([*np.arange(15) + 0.5, np.inf], (8, 1))
    bins = rng.integers(0, 16, (8, 6_000), np.uint8)
    labels = (rng.random(6_000) < bins.mean(axis=0) / 15).astype(np.int8)
    booster = Booster(
        cuts,
        25,
        trees=1,
        depth=depth,
        rate=0.3,
        row_share=subsample,
        feature_share=subsample,
        leaf_weight=0.1,
    )
    return booster, bins, labels, np.arange(6_000), rng.normal(size=6_000)


def test_typical_depth_does_not_build_per_node_row_lists():
    booster, bins, labels, draws, margins = make_synthetic_block(depth=6)
    with patch.object(booster, "members", wraps=booster.members) as members_spy:
        while (
            tree := booster.split(booster.tally(bins, [], labels, draws, margins))
        ) is None:
            assert not members_spy.called
        booster.advanced(margins, tree, bins)
    assert len(tree) > 63 and not members_spy.called


@pytest.mark.parametrize("share", [0.7, 1])
@pytest.mark.parametrize("depth", [1, 6, 14])
def test_recomputed_histograms_and_margins_match_per_node_row_lists(depth, share):
    booster, bins, labels, draws, margins = make_synthetic_block(depth, share)
    layouts = build_bundle_layouts(bins, booster.widths)
    gradients = booster.gradients(margins, labels, draws)
    while not booster.n_grown:
        expected = booster.histogram(
            bins, [], gradients.take, booster.members(booster.tree, bins)
        )
        assert np.array_equal(
            booster.tally(bins, layouts, labels, draws, margins), expected
        )
        tree = booster.split(expected)
    expected = add_leaf_values(margins, tree, booster.members(tree, bins))
    assert np.array_equal(booster.advanced(margins, tree, bins), expected)
