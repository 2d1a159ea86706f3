"""Exact Jaccard similarity join of ordered sets using a prefix tree.

Sets with a common prefix share a path, so their overlap with a probe is counted once. A subtree is pruned as
soon as the remaining tokens, in the subtree and in the probe, cannot reach the overlap its smallest set requires.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from panelrisk.llm.arrays import Ragged

_MAX_MATRIX_CELLS = 2**24


@dataclass
class Node:
    """A tree node with its incoming ``edge`` tokens, size bounds for its subtree and, at a leaf, the set's index."""

    edge: np.ndarray
    least_size: int
    most_left: int
    member: int | None
    children: list["Node"] = field(default_factory=list)


def build_tree(sets: Ragged, sizes: np.ndarray) -> Node:
    """Build a path-compressed prefix tree from one or more sets of token ids, each sorted in ascending order.

    A set's size may exceed its number of listed tokens, because tokens unique to that set can be omitted.
    """
    order = sorted(
        range(len(sets)), key=lambda set_idx: sets[set_idx].astype(">u4").tobytes()
    )
    lengths = sets.lengths[order].tolist()
    sizes = sizes[order].tolist()
    prefix_lengths = [
        _common_prefix_length(sets[left], sets[right])
        for left, right in pairwise(order)
    ]
    roots: list[Node] = []
    stack = [(roots, 0, len(order), 0)]
    while stack:
        siblings, start, end, parent_depth = stack.pop()
        depth = min(prefix_lengths[start : end - 1], default=lengths[start])
        set_idx = order[start] if end - start == 1 else None
        node = Node(
            sets[order[start]][parent_depth:depth],
            min(sizes[start:end]),
            max(lengths[start:end]) - depth,
            set_idx,
        )
        siblings.append(node)
        if set_idx is None:
            splits = [
                start,
                *(i + 1 for i in range(start, end - 1) if prefix_lengths[i] == depth),
                end,
            ]
            stack += [(node.children, *branch, depth) for branch in pairwise(splits)]
    return roots[0]


def find_similar_sets(
    tree: Node, probes: Ragged, sizes: np.ndarray, n_tokens: int, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(set index, probe indices)`` for matches with a Jaccard similarity of at least ``percent`` percent."""
    batch_size = max(1, _MAX_MATRIX_CELLS // n_tokens)
    for start in range(0, len(probes), batch_size):
        batch_indices = np.arange(start, min(start + batch_size, len(probes)))
        for set_idx, matches in _traverse(
            tree, probes.take(batch_indices), sizes[batch_indices], n_tokens, percent
        ):
            yield set_idx, batch_indices[matches]


def _traverse(
    tree: Node, probes: Ragged, sizes: np.ndarray, n_tokens: int, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    probe_indices = probes.owners()
    membership = np.zeros((n_tokens, len(probes)), np.uint8)
    membership[probes.values, probe_indices] = 1
    token_keys = probe_indices * n_tokens + probes.values
    stack = [
        (tree, np.arange(len(probes)), np.zeros(len(probes), np.int64), probes.lengths)
    ]
    while stack:
        node, active, overlap, remaining = stack.pop()
        if len(node.edge):
            overlap = (
                overlap + membership[node.edge].sum(axis=0, dtype=np.int32)[active]
            )
            remaining = probes.bounds[active + 1] - np.searchsorted(
                token_keys, active * n_tokens + node.edge[-1], "right"
            )
        max_overlap = overlap + np.minimum(remaining, node.most_left)
        candidates = np.flatnonzero(
            100 * max_overlap
            >= percent * (sizes[active] + node.least_size - max_overlap)
        )
        if len(candidates) and node.member is not None:
            yield node.member, active[candidates]
        elif len(candidates):
            state = active[candidates], overlap[candidates], remaining[candidates]
            stack += [(child, *state) for child in node.children]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())
