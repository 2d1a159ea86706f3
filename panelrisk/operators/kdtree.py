"""NumPy k-d tree routines that each nearest-neighbour task runs on its local block of points."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NO_ROW = np.iinfo(np.int64).max
_LEAF_POINTS = 256
# Relative tolerance on pruning bounds, so that floating-point error never excludes a true neighbour.
_SAFETY = 1e-9


def to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix."""
    values = pc.list_flatten(points).to_numpy()
    return values.reshape(len(points), len(values) // max(1, len(points)))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow list array."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


@dataclass
class Box:
    """A k-d tree node and its bounding box: either a leaf, or split into two children at ``cut`` along ``axis``."""

    low: np.ndarray
    high: np.ndarray
    leaf: int = -1
    axis: int = 0
    cut: float = 0.0
    halves: tuple["Box", ...] = ()

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf ID for each point."""
        leaves = np.full(len(points), self.leaf, dtype=np.int32)
        if self.halves and len(points):
            above_split = points[:, self.axis] > self.cut
            for child, mask in zip(self.halves, (~above_split, above_split)):
                leaves[mask] = child.locate(points[mask])
        return leaves

    def within_reach(
        self,
        points: np.ndarray,
        search_radius: np.ndarray,
        rows: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points within ``search_radius`` of it.

        The caller may shrink ``search_radius`` in place during iteration.
        """
        rows = np.arange(len(points)) if rows is None else rows
        active_points = points[rows]
        deltas = active_points - active_points.clip(self.low, self.high)
        rows = rows[
            np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
            <= search_radius[rows] * (1 + _SAFETY)
        ]
        if len(rows) and not self.halves:
            yield self.leaf, rows
        elif len(rows):
            for child in self.halves:
                yield from child.within_reach(points, search_radius, rows)

    def stretch(self, leaf_bounds: dict[int, tuple[list[float], list[float]]]) -> None:
        """Recompute every node's bounding box from the given lower and upper bounds of its leaves."""
        for child in self.halves:
            child.stretch(leaf_bounds)
        lows, highs = zip(
            *(
                [(child.low, child.high) for child in self.halves]
                or [leaf_bounds[self.leaf]]
            )
        )
        self.low, self.high = np.min(lows, axis=0), np.max(highs, axis=0)


def build_kdtree(points: np.ndarray, leaf_size: int) -> tuple[Box, list[np.ndarray]]:
    """Build a k-d tree by splitting on the highest-variance axis. Return the root and each leaf's row indices."""
    leaf_rows: list[np.ndarray] = []

    def build_node(rows: np.ndarray) -> Box:
        node_points = points[rows]
        node = Box(node_points.min(axis=0), node_points.max(axis=0))
        splittable_axes = node.high > node.low
        if len(rows) <= leaf_size or not splittable_axes.any():
            node.leaf = len(leaf_rows)
            leaf_rows.append(rows)
            return node
        node.axis = int(np.where(splittable_axes, node_points.var(axis=0), -1).argmax())
        values, counts = np.unique(node_points[:, node.axis], return_counts=True)
        node.cut = values[np.abs(counts.cumsum()[:-1] - len(rows) / 2).argmin()]
        above_split = node_points[:, node.axis] > node.cut
        node.halves = build_node(rows[~above_split]), build_node(rows[above_split])
        return node

    return build_node(np.arange(len(points))), leaf_rows


def find_nearest_in_block(
    queries: np.ndarray,
    radius: np.ndarray,
    points: np.ndarray,
    point_ids: np.ndarray,
    k: int,
    slack: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and IDs of up to ``k`` nearest points within each query's ``radius``.

    Ties are broken by the smaller ID. Results are padded with an infinite distance and ``NO_ROW``.
    """
    distances = np.full((len(queries), k), np.inf)
    neighbour_ids = np.full((len(queries), k), NO_ROW)
    if not len(queries) or not len(points):
        return distances, neighbour_ids
    tree, leaf_rows = build_kdtree(points, _LEAF_POINTS)
    search_radius = radius / slack

    def search_leaf(leaf: int, rows: np.ndarray) -> None:
        max_distance = np.minimum(radius[rows], distances[rows, -1])
        query_idx, point_idx = _candidates(
            queries[rows], max_distance, points[leaf_rows[leaf]], k
        )
        query_idx = rows[query_idx]
        point_idx = leaf_rows[leaf][point_idx]
        # Sum the squares in column order so that a pair's distance is identical in every task.
        exact_distances = np.sqrt(
            np.square(queries[query_idx] - points[point_idx]).cumsum(axis=1)[:, -1]
        )
        rows = np.unique(query_idx)
        merged_query_idx = np.concatenate([query_idx, rows.repeat(k)])
        merged_distances = np.concatenate([exact_distances, distances[rows].ravel()])
        merged_ids = np.concatenate([point_ids[point_idx], neighbour_ids[rows].ravel()])
        order = np.lexsort((merged_ids, merged_distances, merged_query_idx))
        top_k = order[
            np.searchsorted(merged_query_idx[order], rows)[:, None] + np.arange(k)
        ]
        distances[rows], neighbour_ids[rows] = (
            merged_distances[top_k],
            merged_ids[top_k],
        )
        search_radius[rows] = np.minimum(radius[rows], distances[rows, -1]) / slack

    # Search each query's own leaf first, as the resulting bound prunes most other leaves.
    query_leaves = tree.locate(queries)
    for leaf in np.unique(query_leaves):
        search_leaf(leaf, np.flatnonzero(query_leaves == leaf))
    for leaf, rows in tree.within_reach(queries, search_radius):
        search_leaf(leaf, rows[query_leaves[rows] != leaf])
    return distances, neighbour_ids


def _candidates(
    queries: np.ndarray, max_distance: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query and point indices of candidate pairs, prefiltered with a fast matrix product."""
    queries = queries - points[0]
    points = points - points[0]
    query_norms = np.square(queries).sum(axis=1)
    point_norms = np.square(points).sum(axis=1)
    # Squared distances without the query's squared norm, which is subtracted from the bound instead.
    partial_distances = queries @ (-2 * points.T)
    partial_distances += point_norms
    bound = np.square(max_distance) - query_norms
    unbounded = np.isinf(max_distance)
    if len(points) > k and unbounded.any():
        bound[unbounded] = np.partition(partial_distances[unbounded], k - 1, axis=1)[
            :, k - 1
        ]
    bound += _SAFETY * (query_norms + point_norms.max())
    return np.divmod(np.flatnonzero(~(partial_distances > bound[:, None])), len(points))
