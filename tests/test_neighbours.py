"""Tests for the k-nearest-neighbour join against a brute-force reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from panelrisk.operators import kdtree
from panelrisk.operators.neighbours import BlockSizes, find_nearest_neighbours
from panelrisk.runtime import create_local_df
from tests.support import assert_same_rows, force_multi_partition_shuffles


def brute_force_knn(queries, points, k):
    distances = np.sqrt(
        np.square(queries[:, None] - points[None]).cumsum(axis=2)[:, :, -1]
    )
    indices = distances.argsort(axis=1, kind="stable")[:, :k]
    return np.take_along_axis(distances, indices, axis=1), indices


def make_clustered_points(seed, n_rows):
    """Generate points with a third at the origin, a third on an integer grid to force ties, and a few outliers."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n_rows, 4))
    points[::3] = 0
    points[1::3] = points[1::3].round()
    points[-3:] *= 1e6
    return points


def search(spark, queries, points, k, **options):
    queries_df = create_local_df(
        spark, enumerate(queries.tolist()), "query_id long, point array<double>"
    )
    corpus_df = create_local_df(
        spark, enumerate(points.tolist()), "row_no long, point array<double>"
    )
    return sorted(
        find_nearest_neighbours(queries_df, corpus_df, k, **options).collect()
    )


@pytest.mark.parametrize(
    ("n_points", "sizes"),
    [
        (600, BlockSizes()),
        (600, BlockSizes(25, 25)),
        (30, BlockSizes(3, 100)),
        (3, BlockSizes()),
    ],
    ids=[
        "one cell",
        "many cells, parts and lanes",
        "cells smaller than k",
        "fewer rows than k",
    ],
)
def test_search_matches_brute_force_including_ties(spark, n_points, sizes):
    queries = make_clustered_points(1, 240)
    points = make_clustered_points(2, n_points)
    distances, indices = brute_force_knn(queries, points, 5)
    expected = [
        (query_id, i + 1, int(row_no), float(distances[query_id, i]))
        for (query_id, i), row_no in np.ndenumerate(indices)
    ]
    with force_multi_partition_shuffles(spark):
        assert_same_rows(
            search(spark, queries, points, 5, sizes=sizes), expected, tolerance=0
        )


def test_slack_bounds_approximate_neighbour_distances(spark):
    queries = make_clustered_points(3, 300)
    points = make_clustered_points(4, 1500)
    neighbours = search(spark, queries, points, 5, slack=2, sizes=BlockSizes(100, 1000))
    distances = np.reshape([row.distance for row in neighbours], (300, 5))
    exact = brute_force_knn(queries, points, 5)[0]
    assert (
        (exact <= distances).all()
        and (distances <= 2 * exact).all()
        and (distances > exact).any()
    )


def test_search_returns_no_rows_for_empty_queries_or_corpus(spark):
    assert search(spark, make_clustered_points(1, 9), np.empty((0, 4)), 5) == []
    assert search(spark, np.empty((0, 4)), make_clustered_points(1, 9), 5) == []


@settings(deadline=None, max_examples=60)
@given(
    arrays(float, (620, 3), elements=st.floats(-1e9, 1e9) | st.integers(-2, 2)),
    st.integers(1, 7),
    st.booleans(),
)
def test_block_search_matches_brute_force(values, k, add_jitter):
    values = values + add_jitter * np.random.default_rng(k).integers(0, 6, values.shape)
    queries, points = values[:20], values[20:]
    actual = kdtree.find_nearest_in_block(
        queries, np.full(20, np.inf), points, np.arange(600), k, 1.0
    )
    np.testing.assert_array_equal(actual, brute_force_knn(queries, points, k))
