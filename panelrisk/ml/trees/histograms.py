"""NumPy routines for gradient boosting: building histograms from blocks of binned rows and finding splits.

Each row's statistics are stored as one complex number: the gradient (real part) and the Hessian (imaginary part).
"""

import gc
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from panelrisk.ml.trees.nodes import NODE, branched, hash_keys, compute_leaf_gain

# Gradients are quantized to multiples of this, so their sums and differences are exact and order-independent.
_GRAIN = 2.0**-20
# Minimum average rows per cell when bundling features: one layout for large leaves and one for small leaves.
_ROWS_PER_CELL = (24, 160)
# An object count above this indicates that libraries have been imported; a task alone allocates far fewer.
_IMPORTED_OBJECTS = 20_000
# For trees of up to this many nodes, masking the whole block at each split is cheaper than gathering rows by index.
_MASKED_NODES = 127

# Maps each leaf of a tree to its row indices.
RowsByNode = dict[int, np.ndarray]
# Returns the gradients for the given row indices.
RowGradients = Callable[[np.ndarray], np.ndarray]
# Features aggregated together, each row's cell, and the number of cells. A cell is a combination of bins.
Bundle = tuple[list[int], np.ndarray, int]
# Cell indices grouped by bin, each group's start offset, each group's bin, and each feature's most frequent bin.
UnbundleIndex = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
BundleLayout = tuple[list[Bundle], UnbundleIndex | None]


def freeze_gc() -> None:
    """Exclude the objects of already imported libraries from garbage collection.

    A Python worker runs GC after every task, and scanning them takes longer than building a level's histogram.
    """
    if len(gc.get_objects()) > _IMPORTED_OBJECTS:
        gc.collect()
        gc.freeze()


def pack_bins(
    cuts: np.ndarray, points: np.ndarray, labels: np.ndarray, draws: np.ndarray
) -> list[bytes]:
    """Serialize bins, labels and sampling draws as three byte strings. A value's bin is the number of cuts below it."""
    bins = np.array(
        list(map(np.searchsorted, cuts, points.T)), np.min_scalar_type(cuts.shape[1])
    )
    return [bins.tobytes(), labels.astype(np.int8).tobytes(), draws.tobytes()]


def unpack_bins(
    cuts: np.ndarray, payloads: Iterable[Sequence[bytes]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize and concatenate :func:`pack_bins` outputs into a feature-by-row bin matrix, labels and draws."""
    (bins, labels, draws), dtype = zip(*payloads), np.min_scalar_type(cuts.shape[1])
    bins = np.hstack(
        [np.frombuffer(buffer, dtype).reshape(len(cuts), -1) for buffer in bins]
    )
    return (
        bins,
        np.frombuffer(b"".join(labels), np.int8),
        np.frombuffer(b"".join(draws), np.int64),
    )


def build_bundle_layouts(
    bins: np.ndarray, bins_per_feature: np.ndarray
) -> list[BundleLayout]:
    """Build candidate feature bundle layouts, so that one pass over the rows aggregates several features.

    Only observed bin combinations take a cell, so one-hot columns share a bundle regardless of their bin counts.
    """
    counts = list(map(np.bincount, bins))
    bin_offsets = bins_per_feature.cumsum() - bins_per_feature
    mode_bins = np.array([bin_counts.argmax() for bin_counts in counts])
    order = sorted(range(len(bins)), key=lambda feature: -counts[feature].max())
    layouts = []
    for rows_per_cell in _ROWS_PER_CELL:
        bundles = []
        cells = []
        bin_ids = []
        cell_offset = 0
        for features, codes, cell_bins in _bundle_features(
            bins, bins_per_feature, order, bins.shape[1] // rows_per_cell
        ):
            cell, feature_idx = np.nonzero(cell_bins != mode_bins[features])
            bundles.append(
                (
                    features,
                    codes.astype(np.min_scalar_type(len(cell_bins))),
                    len(cell_bins),
                )
            )
            cells.append(cell_offset + cell)
            bin_ids.append(
                bin_offsets[features][feature_idx] + cell_bins[cell, feature_idx]
            )
            cell_offset += len(cell_bins)
        cells = np.concatenate(cells)
        bin_ids = np.concatenate(bin_ids)
        bin_order = bin_ids.argsort(kind="stable")
        unique_bins, starts = np.unique(bin_ids[bin_order], return_index=True)
        layouts.append(
            (bundles, (cells[bin_order], starts, unique_bins, bin_offsets + mode_bins))
        )
    return layouts


def _bundle_features(
    bins: np.ndarray, bins_per_feature: np.ndarray, order: list[int], max_cells: int
) -> list[tuple[list[int], np.ndarray, np.ndarray]]:
    """Bundle features by first fit. For each bundle, return its features, each row's cell and each cell's bins."""
    bundles = []
    for feature in order:
        n_bins = int(bins_per_feature[feature])
        for i, (features, codes, cell_bins) in enumerate(bundles):
            # Keep the number of possible combinations proportional to the row count.
            if len(cell_bins) * n_bins > 8 * len(codes):
                continue
            joint_codes = codes * n_bins + bins[feature]
            is_observed = np.bincount(joint_codes) > 0
            if np.count_nonzero(is_observed) <= max_cells:
                cell, feature_bins = np.divmod(np.flatnonzero(is_observed), n_bins)
                bundles[i] = (
                    [*features, feature],
                    (is_observed.cumsum() - 1)[joint_codes],
                    np.column_stack([cell_bins[cell], feature_bins]),
                )
                break
        else:
            bundles.append(
                ([feature], bins[feature].astype(np.int64), np.arange(n_bins)[:, None])
            )
    return bundles


@dataclass
class Booster:
    """Boosting state between levels: hyperparameters and the current ``tree``, whose last ``n_open`` leaves may split.

    Histograms are built for only one leaf of each sibling pair, listed in ``tallied``. The other leaf's histogram is
    derived by subtraction from the parent's.
    """

    cuts: np.ndarray
    seed: int
    trees: int
    depth: int
    rate: float
    row_share: float
    feature_share: float
    leaf_weight: float
    n_grown: int = 0

    def __post_init__(self) -> None:
        self.tree, self.n_open, self.level = np.zeros(1, NODE), 1, 0
        self.tallied, self.parents = np.zeros(1, np.int64), None
        shuffled = np.argsort(
            hash_keys(hash_keys(np.arange(len(self.cuts)), self.seed), self.n_grown)
        )
        self.features = np.sort(
            shuffled[: max(1, int(self.feature_share * len(shuffled)))]
        )
        self.widths = np.isfinite(self.cuts).sum(axis=1) + 1
        self.starts = np.append(0, self.widths[self.features].cumsum())
        self.columns = np.flatnonzero(
            np.bincount(self.features, minlength=len(self.cuts)).repeat(self.widths)
        )

    def __getstate__(self) -> dict:
        # Tasks that only build histograms do not need the parent histograms.
        return {**self.__dict__, "parents": None}

    def gradients(
        self, margins: np.ndarray, labels: np.ndarray, draws: np.ndarray
    ) -> np.ndarray:
        """Return each row's negative gradient and Hessian of logistic loss, or 0 if the tree does not sample it."""
        probs = (1 + np.tanh(margins * 0.5)) * 0.5
        gradients = np.empty(len(margins), complex)
        scale = (
            _GRAIN
            if self.row_share == 1
            else _GRAIN * (hash_keys(draws, self.n_grown) < self.row_share * 2**63)
        )
        for component, values in (
            (gradients.real, labels - probs),
            (gradients.imag, probs * (1 - probs)),
        ):
            values *= 1 / _GRAIN
            np.multiply(np.rint(values, out=values), scale, out=component)
        return gradients

    def members(
        self, tree: np.ndarray, bins: np.ndarray, initial_rows: RowsByNode | None = None
    ) -> RowsByNode:
        """Partition row indices by leaf, starting at the root or resuming from ``initial_rows``."""
        rows_by_node = dict(initial_rows or {0: np.arange(bins.shape[1])})
        for node, feature, offset, split_bin in self._splits(tree):
            if (rows := rows_by_node.pop(node, None)) is not None:
                is_right = bins[feature].take(rows) > split_bin
                rows_by_node[node + offset], rows_by_node[node + offset + 1] = (
                    rows.compress(~is_right),
                    rows.compress(is_right),
                )
        return rows_by_node

    def places(
        self, leaves: np.ndarray, tree: np.ndarray, bins: np.ndarray
    ) -> np.ndarray:
        """Return the 1-based position of each row's leaf in ``leaves``, or 0 if its leaf is not listed."""
        positions = np.zeros(bins.shape[1], np.min_scalar_type(len(leaves)))
        if len(tree) > _MASKED_NODES:
            rows_by_node = self.members(tree, bins)
            for position, leaf in enumerate(leaves.tolist(), start=1):
                positions[rows_by_node[leaf]] = position
            return positions
        masks = {0: np.ones(len(positions), bool)}
        for node, feature, offset, split_bin in self._splits(tree):
            is_right = masks[node] & (bins[feature] > split_bin)
            masks[node + offset], masks[node + offset + 1] = (
                masks.pop(node) ^ is_right,
                is_right,
            )
        for position, leaf in enumerate(leaves.tolist(), start=1):
            positions += masks[leaf].view(np.uint8) * position
        return positions

    def advanced(
        self, margins: np.ndarray, tree: np.ndarray, bins: np.ndarray
    ) -> np.ndarray:
        """Return the margins plus a finished tree's predictions, for a block without cached leaf assignments."""
        leaves = np.flatnonzero(tree["ahead"] == 0)
        return margins + tree["value"][leaves].take(self.places(leaves, tree, bins) - 1)

    def _splits(self, tree: np.ndarray) -> list[list[int]]:
        """List the splits top-down as [node, feature, left child offset, last bin that goes left]."""
        split_nodes = np.flatnonzero(tree["ahead"])
        features = tree["feature"][split_nodes]
        offsets = tree["ahead"][split_nodes]
        split_bins = (self.cuts[features] < tree["value"][split_nodes, None]).sum(
            axis=1
        )
        return np.column_stack([split_nodes, features, offsets, split_bins]).tolist()

    def tally_smaller(self, rows_by_node: RowsByNode) -> None:
        """Set ``tallied`` to the sibling with fewer rows in each pair. Only valid in a task that holds all rows."""
        first_leaf = len(self.tree) - self.n_open
        sizes = np.array(
            [len(rows_by_node[leaf]) for leaf in range(first_leaf, len(self.tree))]
        )
        self.tallied = np.arange(first_leaf, len(self.tree), 2) + (
            sizes[1::2] < sizes[::2]
        )

    def histogram(
        self,
        bins: np.ndarray,
        layouts: list[BundleLayout],
        get_gradients: RowGradients,
        rows_by_node: RowsByNode,
    ) -> np.ndarray:
        """Sum gradients by leaf in ``tallied`` and by bin of each of the current tree's features."""
        leaf_rows = [rows_by_node[leaf] for leaf in self.tallied.tolist()]
        rows = np.concatenate(leaf_rows)
        slots = np.arange(len(leaf_rows)).repeat(list(map(len, leaf_rows)))
        return self._summed(bins, layouts, rows, slots, get_gradients(rows))

    def _summed(
        self,
        bins: np.ndarray,
        layouts: list[BundleLayout],
        rows: np.ndarray,
        slots: np.ndarray,
        gradients: np.ndarray,
    ) -> np.ndarray:
        """Build the histogram of ``rows`` from each row's slot (its leaf's index in ``tallied``) and gradient."""
        n_leaves = len(self.tallied)
        if self.row_share < 1:
            sampled = np.flatnonzero(gradients.astype(bool))
            rows = rows.take(sampled)
            slots = slots.take(sampled)
            gradients = gradients.take(sampled)
        bundles, unbundle_index = self._cheapest(bins, layouts, len(rows), n_leaves)
        sums = np.zeros((n_leaves, sum(size for _, _, size in bundles)), complex)
        active_features = set(self.features.tolist())
        leaf_offsets = slots * sums.shape[1]
        flat_indices = np.empty_like(slots)
        cell_offset = 0
        for features, codes, size in bundles:
            if not active_features.isdisjoint(features):
                row_codes = (
                    codes
                    if len(rows) == len(codes) and not self.level
                    else codes.take(rows)
                )
                np.add.at(
                    sums.ravel()[cell_offset:],
                    np.add(leaf_offsets, row_codes, out=flat_indices),
                    gradients,
                )
                bundle_slice = slice(cell_offset, cell_offset + size)
            cell_offset += size
        if unbundle_index:
            sums = self._by_bin(
                sums, sums[:, bundle_slice].sum(axis=1, keepdims=True), unbundle_index
            )
        return sums.take(self.columns, axis=1)

    def tally(
        self,
        bins: np.ndarray,
        layouts: list[BundleLayout],
        labels: np.ndarray,
        draws: np.ndarray,
        margins: np.ndarray,
    ) -> np.ndarray:
        """Build the :meth:`histogram` of a block whose leaf assignments are recomputed at each level.

        Gradients are computed only for rows in the ``tallied`` leaves.
        """
        positions = self.places(self.tallied, self.tree, bins)
        rows = np.flatnonzero(positions > 0)
        if len(rows) < len(positions):
            positions = positions.take(rows)
            margins = margins.take(rows)
            labels = labels.take(rows)
            draws = draws.take(rows) if len(draws) else draws
        return self._summed(
            bins,
            layouts,
            rows,
            (positions - 1).astype(np.int64),
            self.gradients(margins, labels, draws),
        )

    def _cheapest(
        self, bins: np.ndarray, layouts: list[BundleLayout], n_rows: int, n_leaves: int
    ) -> BundleLayout:
        """Choose the lowest-cost layout. Bundles save passes over the rows but must be unbundled for every leaf."""

        def estimate_cost(layout: BundleLayout) -> int:
            bundles, unbundle_index = layout
            return n_rows * len(bundles) + (
                n_leaves * len(unbundle_index[0]) if unbundle_index else 0
            )

        unbundled = [
            ([feature], bins[feature], n_bins)
            for feature, n_bins in enumerate(self.widths.tolist())
        ]
        return min([(unbundled, None), *layouts], key=estimate_cost)

    def _by_bin(
        self, cell_sums: np.ndarray, totals: np.ndarray, unbundle_index: UnbundleIndex
    ) -> np.ndarray:
        """Convert cell sums to bin sums. A feature's most frequent bin is the total minus its other bins."""
        cells, starts, unique_bins, mode_bins = unbundle_index
        bin_sums = np.zeros((len(cell_sums), self.widths.sum()), complex)
        bin_sums[:, unique_bins] = np.add.reduceat(
            cell_sums.take(cells, axis=1), starts, axis=1
        )
        bin_sums[:, mode_bins] = totals - np.add.reduceat(
            bin_sums, self.widths.cumsum() - self.widths, axis=1
        )
        return bin_sums

    def split(self, histogram: np.ndarray) -> np.ndarray | None:
        """Grow one level from the histogram of all rows. If the tree is complete, return it and start the next."""
        left = self._sums_up_to_each_bin(histogram)
        slots = np.arange(self.n_open)
        right = left[:, -1:] - left
        gains = (compute_leaf_gain(left, 1) + compute_leaf_gain(right, 1)) * (
            np.minimum(left.imag, right.imag) >= self.leaf_weight
        )
        best_bins = gains.argmax(axis=1)
        slots = slots[
            gains[slots, best_bins] > compute_leaf_gain(left[:, -1], 1) + 1e-6
        ]
        best_bins = best_bins[slots]
        if not self.level:
            self.tree["value"] = self.rate * left[0, -1].real / (left[0, -1].imag + 1)

        feature_idx = np.searchsorted(self.starts, best_bins, "right") - 1
        features = self.features[feature_idx]
        child_sums = np.column_stack([left[slots, best_bins], right[slots, best_bins]])
        split_nodes = len(self.tree) - self.n_open + slots
        values = self.rate * child_sums.real / (child_sums.imag + 1)
        self.tallied, self.parents = (
            len(self.tree) + 2 * np.arange(len(slots)) + child_sums.imag.argmin(1),
            left[slots],
        )
        tree = self.tree = branched(
            self.tree,
            split_nodes,
            features,
            self.cuts[features, best_bins - self.starts[feature_idx]],
            values,
        )
        self.n_open, self.level = child_sums.size, self.level + 1
        if self.n_open and self.level < self.depth:
            return None
        self.n_grown += 1
        self.__post_init__()
        return tree

    def _sums_up_to_each_bin(self, histogram: np.ndarray) -> np.ndarray:
        # Each feature's bins sum to the leaf total, so subtracting it resets the cumulative sum between features.
        deltas = histogram.copy()
        deltas[:, self.starts[1:-1]] -= histogram[:, : self.starts[1]].sum(
            axis=1, keepdims=True
        )
        prefix_sums = deltas.cumsum(axis=1, out=deltas)
        if not self.level:
            return prefix_sums
        sums = np.empty((self.n_open, deltas.shape[1]), complex)
        slots = self.tallied - (len(self.tree) - self.n_open)
        sums[slots], sums[slots ^ 1] = prefix_sums, self.parents - prefix_sums
        return sums


def add_leaf_values(
    margins: np.ndarray, tree: np.ndarray, rows_by_node: RowsByNode
) -> np.ndarray:
    """Return the margins plus each row's leaf value."""
    predictions = np.empty(len(margins))
    values = tree["value"].tolist()
    for leaf, rows in rows_by_node.items():
        predictions[rows] = values[leaf]
    return np.add(margins, predictions, out=predictions)
