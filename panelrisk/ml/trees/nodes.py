"""Array-based decision trees and task-local Gini split search over sorted rows.

Each row's statistics are stored as one complex number: gradient and Hessian for boosting, or closed and total row
counts for a Gini tree. Both use the same split gain formula.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa

# For a leaf, ``ahead`` is 0 and ``value`` is the prediction. Otherwise ``ahead`` is the offset to the left child,
# taken when the feature is at most ``value``. The right child immediately follows the left.
NODE = np.dtype([("feature", "<i2"), ("ahead", "<i4"), ("value", "<f8")])
# Rows are assigned to branches in chunks of this many bytes, so that each branch gets enough to compress well.
_CHUNK_BYTES = 16 * 2**20
# Maximum nodes per tree for QuickScorer, which needs one bit per leaf in a 64-bit mask.
_SIFTED_NODES = 127
# Trees and points per QuickScorer block, sized to fit the CPU cache.
_SIFTED_TREES = 128
_SIFTED_POINTS = 256


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy().reshape(len(array), -1)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce consecutive batches into larger, non-empty tables of bounded size."""
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack_matrix(matrix: np.ndarray) -> bytes:
    """Serialize a matrix of doubles as a shape header followed by compressed column-major data."""
    return np.array(matrix.shape, np.int64).tobytes() + pa.compress(
        matrix.tobytes("F"), "zstd", asbytes=True
    )


def unpack_matrix(pack: bytes) -> np.ndarray:
    """Deserialize a matrix produced by :func:`pack_matrix`."""
    n_rows, n_columns = np.frombuffer(pack, np.int64, 2).tolist()
    return (
        np.frombuffer(pa.decompress(pack[16:], 8 * n_rows * n_columns, "zstd"))
        .reshape(n_columns, n_rows)
        .T
    )


def hash_keys(keys: np.ndarray, salt: int) -> np.ndarray:
    """Return a salted 63-bit SplitMix64 hash of each integer key."""
    bits = keys.astype(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return ((bits ^ bits >> 31) >> 1).view(np.int64)


def descend(
    nodes: np.ndarray, points: np.ndarray, at: np.ndarray | None = None
) -> np.ndarray:
    """Return each point's leaf index, traversing from the root or from its start node in ``at``."""
    is_split = nodes["ahead"] > 0
    features = nodes["feature"].astype(np.int64)
    left_children = np.arange(len(nodes)) + nodes["ahead"]
    cuts = np.where(is_split, nodes["value"], np.inf)
    leaves = np.empty(len(points), np.int64)
    rows = np.arange(len(points))
    values = points.ravel()
    row_offsets = rows * points.shape[1]
    at = np.zeros(len(points), np.int64) if at is None else at
    while n_active := np.count_nonzero(is_active := is_split.take(at)):
        if 2 * n_active < len(at):
            leaves[rows] = at
            rows = rows.compress(is_active)
            row_offsets = row_offsets.compress(is_active)
            at = at.compress(is_active)
        at = left_children.take(at) + (
            values.take(row_offsets + features.take(at)) > cuts.take(at)
        )
    leaves[rows] = at
    return leaves


def add_tree_predictions(
    trees: list[np.ndarray], points: np.ndarray, total: np.ndarray
) -> np.ndarray:
    """Return ``total`` plus each tree's predictions, accumulated in tree order."""
    for tree_batch in batched(trees, _SIFTED_TREES):
        if max(map(len, tree_batch)) <= _SIFTED_NODES:
            predictions = _predict_quickscorer(tree_batch, points)
        else:
            predictions = (tree["value"][descend(tree, points)] for tree in tree_batch)
        total = sum(predictions, total)
    return total


def _predict_quickscorer(
    trees: Sequence[np.ndarray], points: np.ndarray
) -> Iterator[np.ndarray]:
    """Evaluate small trees with QuickScorer (Lucchese et al., 2015), using one lookup per feature for all trees.

    Each leaf is one bit. A feature's value masks out unreachable leaves; ANDing the masks gives one leaf per tree.
    """
    nodes = np.frombuffer(b"".join(tree.tobytes() for tree in trees), NODE)
    sizes = np.array(list(map(len, trees)))
    tree_ids = np.arange(len(trees)).repeat(sizes)
    is_leaf = nodes["ahead"] == 0
    n_leaves = (sizes + 1) // 2
    leaf_offsets = n_leaves.cumsum() - n_leaves
    split_nodes = np.flatnonzero(~is_leaf)
    leaf_masks = np.zeros(len(nodes), np.min_scalar_type(2 ** int(n_leaves.max()) - 1))
    left_children = split_nodes + nodes["ahead"][split_nodes]
    leaf_masks[is_leaf] = 1 << (
        np.arange(n_leaves.sum()) - leaf_offsets.repeat(n_leaves)
    ).astype(leaf_masks.dtype)
    while (
        (merged := leaf_masks[left_children] | leaf_masks[left_children + 1])
        != leaf_masks[split_nodes]
    ).any():
        leaf_masks[split_nodes] = merged

    features = nodes["feature"][split_nodes]
    lookups = []
    for feature in np.unique(features):
        feature_nodes = split_nodes[features == feature]
        left = left_children[features == feature]
        cuts, cut_indices = np.unique(
            nodes["value"][feature_nodes], return_inverse=True
        )
        excluded_above, excluded_below = np.zeros(
            (2, len(cuts) + 1, len(trees)), leaf_masks.dtype
        )
        np.bitwise_or.at(
            excluded_above, (cut_indices + 1, tree_ids[feature_nodes]), leaf_masks[left]
        )
        np.bitwise_or.at(
            excluded_below, (cut_indices, tree_ids[feature_nodes]), leaf_masks[left + 1]
        )
        excluded = (
            np.bitwise_or.accumulate(excluded_above)
            | np.bitwise_or.accumulate(excluded_below[::-1])[::-1]
        )
        # NaN never exceeds a threshold, so treat it as -inf.
        lookups.append(
            (~excluded, cuts.searchsorted(np.fmax(points[:, feature], -np.inf)))
        )

    leaves = np.empty((len(trees), len(points)), np.uint8)
    for start in range(0, len(points), _SIFTED_POINTS):
        rows = slice(start, start + _SIFTED_POINTS)
        reachable = np.tile(leaf_masks[sizes.cumsum() - sizes], (len(points[rows]), 1))
        for bin_masks, bins in lookups:
            reachable &= bin_masks.take(bins[rows], axis=0)
        leaves[:, rows] = np.bitwise_count(reachable - 1).T
    return map(np.take, np.split(nodes["value"][is_leaf], leaf_offsets[1:]), leaves)


def compute_leaf_gain(sums: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Compute a leaf's gain from its summed statistics. The best split maximizes the total gain of its children."""
    return sums.real**2 / (sums.imag + l2_penalty)


def branched(
    tree: np.ndarray,
    split: np.ndarray,
    features: np.ndarray,
    cuts: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Return a copy of the tree with two new leaves, holding the given values, under each node in ``split``."""
    new_tree = np.zeros(len(tree) + values.size, NODE)
    new_tree[: len(tree)], new_tree["value"][len(tree) :] = tree, values.ravel()
    new_tree["feature"][split], new_tree["value"][split] = features, cuts
    new_tree["ahead"][split] = np.arange(len(tree), len(new_tree), 2) - split
    return new_tree


def fit_gini_tree(
    points: np.ndarray,
    counts: np.ndarray,
    depth: int,
    n_tried: int,
    seed: int,
    min_samples_split: int | None = None,
) -> np.ndarray:
    """Fit a tree on distinct points, evaluating every threshold of ``n_tried`` random non-constant features per node.

    Up to ``depth``, leaves split until they are pure or, if ``min_samples_split`` is set, hold fewer points than that.
    """
    return fit_gini_trees(
        points, counts, [len(points)], [depth], n_tried, [seed], min_samples_split
    )[0]


def fit_gini_trees(
    points: np.ndarray,
    counts: np.ndarray,
    lengths: Sequence[int],
    max_depths: Sequence[int],
    n_tried: int,
    seeds: Sequence[int],
    min_samples_split: int | None = None,
) -> list[np.ndarray]:
    """Fit one tree per contiguous segment of points, as in :func:`fit_gini_tree`, vectorized across segments."""
    rngs = list(map(np.random.default_rng, seeds))
    sizes = np.array(lengths)
    columns = np.ascontiguousarray(points.T)
    rows_by_rank = columns.argsort(axis=1)
    ranks = np.empty(columns.shape, np.min_scalar_type(columns.size))
    # Ranks continue across features, so one integer encodes both a feature and a position in its sort order.
    flat_order = (rows_by_rank + len(points) * np.arange(len(columns))[:, None]).ravel()
    ranks.ravel()[flat_order] = np.arange(ranks.size, dtype=ranks.dtype)
    sorted_values = columns.take(flat_order)
    rows_by_rank = rows_by_rank.ravel()
    codes = (
        np.append(0, sorted_values[1:] != sorted_values[:-1])
        .cumsum(dtype=np.uint32)
        .take(ranks)
    )
    tree = np.zeros(len(sizes), NODE)
    totals = np.add.reduceat(counts, sizes.cumsum() - sizes)
    tree["value"] = totals.real / totals.imag
    # Row indices of the current level, grouped by leaf, and the tree ID of each node at every level.
    rows = np.arange(len(points))
    tree_ids = [np.arange(len(sizes))]
    for level in range(max(max_depths)):
        can_split = (
            sizes >= min_samples_split
            if min_samples_split
            else (sizes >= 2) & (tree["value"][-len(sizes) :] % 1 > 0)
        )
        can_split &= level < np.take(max_depths, tree_ids[-1])
        split_nodes = len(tree) - len(sizes) + np.flatnonzero(can_split)
        if not len(split_nodes):
            break
        rows, sizes, active_tree_ids = (
            rows.compress(can_split.repeat(sizes)),
            sizes[can_split],
            tree_ids[-1][can_split],
        )
        ends = sizes.cumsum() - 1
        starts = ends + 1 - sizes
        row_codes = codes.take(rows, axis=1)
        changes = row_codes[:, 1:] != row_codes[:, :-1]
        changes[:, ends[:-1]] = False
        is_nonconstant = np.logical_or.reduceat(changes, starts, axis=1)
        draws = [
            rng.random((len(columns), n))
            for rng, n in zip(rngs, np.bincount(active_tree_ids).tolist())
            if n
        ]
        candidate_features = np.sort(
            (np.concatenate(draws, axis=1) - is_nonconstant).argsort(axis=0)[:n_tried],
            axis=0,
        )

        # Use the smallest dtype, since narrow keys sort faster.
        leaf_keys = (np.arange(len(sizes)) * ranks.size).astype(
            np.min_scalar_type(len(sizes) * ranks.size)
        )
        leaf_keys = leaf_keys.repeat(sizes)
        row_ranks = ranks.take(
            (candidate_features * len(points)).repeat(sizes, axis=1) + rows
        )
        row_ranks = (np.sort(row_ranks + leaf_keys) - leaf_keys).astype(np.int64)
        order = rows_by_rank.take(row_ranks)
        values = sorted_values.take(row_ranks)
        prefix_sums = counts.take(order).cumsum(axis=1)
        left = prefix_sums - (prefix_sums[0, starts] - counts[order[0, starts]]).repeat(
            sizes
        )
        right = prefix_sums[0, ends].repeat(sizes) - prefix_sums
        # Break ties in favor of the most balanced split, which keeps trees shallow.
        tie_breaker = (
            1e-7 * np.minimum(left.imag, right.imag) / (left[0].imag + right[0].imag)
        )
        gains = (
            compute_leaf_gain(left, 0) + compute_leaf_gain(right, 1e-300) + tie_breaker
        )
        gains[:, :-1] *= values[:, :-1] < values[:, 1:]
        gains[:, ends] = 0
        best_gains = gains.max(axis=0)
        best_positions = np.flatnonzero(
            best_gains == np.maximum.reduceat(best_gains, starts).repeat(sizes)
        )
        split_positions = best_positions[best_positions.searchsorted(starts)]
        feature_idx = gains[:, split_positions].argmax(axis=0)

        lower = values[feature_idx, split_positions]
        upper = values[feature_idx, split_positions + 1]
        cuts = np.minimum(lower / 2 + upper / 2, np.nextafter(upper, lower))
        child_sums = np.column_stack(
            [left[feature_idx, split_positions], right[feature_idx, split_positions]]
        )
        tree = branched(
            tree,
            split_nodes,
            candidate_features[feature_idx, np.arange(len(split_nodes))],
            cuts,
            child_sums.real / child_sums.imag,
        )
        rows = order.take(
            (feature_idx * len(rows)).repeat(sizes) + np.arange(len(rows))
        )
        sizes = np.column_stack(
            [split_positions + 1 - starts, ends - split_positions]
        ).ravel()
        tree_ids.append(active_tree_ids.repeat(2))
    return _split_nodes_by_tree(tree, np.concatenate(tree_ids))


def _split_nodes_by_tree(nodes: np.ndarray, tree_ids: np.ndarray) -> list[np.ndarray]:
    """Split interleaved nodes into one array per tree, recomputing the child offsets."""
    order = tree_ids.argsort(kind="stable")
    sorted_nodes = nodes.take(order)
    sorted_nodes["ahead"] = order.argsort().take(
        order + sorted_nodes["ahead"]
    ) - np.arange(len(nodes))
    return np.split(sorted_nodes, np.bincount(tree_ids).cumsum()[:-1])


def iter_terminal_branches(crowns: dict[int, np.ndarray], branch: int) -> Iterator[int]:
    """Yield the terminal branch IDs below the routing trees (``crowns``), in :func:`route_points` order."""
    if branch not in crowns:
        yield branch
        return
    for child in hash_keys(
        np.flatnonzero(crowns[branch]["ahead"] == 0), branch
    ).tolist():
        yield from iter_terminal_branches(crowns, child)


def route_points(
    crowns: dict[int, np.ndarray], branch: int, points: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Route points through ``crowns``, yielding (branch ID, depth, row indices) for each terminal branch reached."""
    if branch not in crowns:
        yield branch, 0, np.arange(len(points))
        return
    crown = crowns[branch]
    depths = [0] * len(crowns[branch])
    for node, offset in enumerate(crown["ahead"].tolist()):
        if offset:
            depths[node + offset] = depths[node + offset + 1] = depths[node] + 1
    leaves = descend(crown, points)
    order = leaves.astype(np.min_scalar_type(len(crown))).argsort(kind="stable")
    sizes = np.bincount(leaves)
    nonempty = np.flatnonzero(sizes)
    for leaf, child, rows in zip(
        nonempty,
        hash_keys(nonempty, branch).tolist(),
        np.split(order, sizes[nonempty].cumsum()),
    ):
        if child in crowns:
            yield from (
                (terminal, depths[leaf] + sub_depth, rows[sub_rows])
                for terminal, sub_depth, sub_rows in route_points(
                    crowns, child, points[rows]
                )
            )
        else:
            yield child, depths[leaf], rows


def predict_tree(
    crowns: dict[int, np.ndarray],
    root: int,
    branches: dict[int, np.ndarray],
    points: np.ndarray,
) -> np.ndarray:
    """Return a tree's prediction for each point, or 0 if the point reaches none of the given ``branches``."""
    predictions = np.zeros(len(points))
    if matches := [
        (branches[branch], rows)
        for branch, _, rows in route_points(crowns, root, points)
        if branch in branches
    ]:
        subtrees, subtree_rows = zip(*matches)
        # Joining bytes is much faster than concatenating structured arrays.
        nodes = np.frombuffer(b"".join(subtree.tobytes() for subtree in subtrees), NODE)
        rows = np.concatenate(subtree_rows)
        start_nodes = np.cumsum([0, *map(len, subtrees[:-1])]).repeat(
            list(map(len, subtree_rows))
        )
        predictions[rows] = nodes["value"][
            descend(nodes, points.take(rows, axis=0), start_nodes)
        ]
    return predictions
