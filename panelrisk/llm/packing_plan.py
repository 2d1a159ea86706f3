"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram of lengths.

Equal-length chunks and identically packed sequences are stored once with a count. The running time and plan size
therefore depend on the sequence length, not on the size of the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from panelrisk.llm.arrays import lengths_to_offsets, find_run_offsets

# Column generation stops within this relative gap of a proven lower bound, or after this many pricing rounds.
_OPTIMALITY_GAP = 2e-4
_MAX_PRICING_ROUNDS = 200
_TOLERANCE = 1e-7


class PackingPattern(NamedTuple):
    """A layout of ``(length, count)`` runs of chunks, shared by ``n_sequences`` sequences."""

    runs: tuple[tuple[int, int], ...]
    n_sequences: int


def plan_packing(
    counts: np.ndarray, n_groups: int, small_share: float
) -> list[PackingPattern]:
    """Return patterns that pack exactly ``counts[n]`` chunks of each length n. The capacity is ``len(counts) - 1``.

    Chunks longer than ``small_share`` of the capacity are split into ``n_groups`` equal-count groups and rounded
    up to their group's maximum length. The configuration LP is solved for those sizes, then the actual lengths are
    substituted back. Short chunks, and long ones left over after rounding the solution down, are packed best-fit.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity - 1, int(capacity * small_share), -1)
    ranks = lengths_to_offsets(counts[lengths])
    patterns, remaining = [], counts.copy()

    def length_at(rank: np.ndarray) -> np.ndarray:
        return lengths[np.searchsorted(ranks, rank, "right") - 1]

    if ranks[-1]:
        starts = np.arange(n_groups) * ranks[-1] // n_groups
        starts = starts[find_run_offsets(length_at(starts))[:-1]]
        ends = np.append(starts[1:], ranks[-1])
        next_rank = starts.copy()
        for groups, amount in solve_configuration_lp(
            length_at(starts), ends - starts, capacity
        ):
            n_sequences = min(
                int(amount + _TOLERANCE),
                *((ends - next_rank)[groups] // np.bincount(groups)[groups])
            )
            slot_ranks = np.empty(len(groups), np.int64)
            for slot, group in enumerate(groups):
                slot_ranks[slot] = next_rank[group]
                next_rank[group] += n_sequences
            # Each slot takes consecutive ranks, so sequences share a pattern until a slot reaches the next length.
            for start, end in pairwise(
                np.unique(np.clip(ranks[:, None] - slot_ranks, 0, n_sequences)).tolist()
            ):
                actual_lengths = length_at(slot_ranks + start)
                np.subtract.at(remaining, actual_lengths, end - start)
                patterns.append(
                    PackingPattern(
                        tuple(Counter(actual_lengths.tolist()).items()), end - start
                    )
                )
    return best_fit_decreasing(patterns, remaining)


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, float]]:
    """Return ``(size indices, fractional count)`` configurations that meet ``demand`` with the fewest sequences.

    This linear programme is solved by the simplex method with column generation (Gilmore and Gomory, 1961).
    """
    n_sizes = len(sizes)
    max_counts = capacity // sizes
    # A configuration is a row of size indices, padded with the sentinel ``n_sizes`` for empty slots.
    basis = np.where(
        np.arange(max_counts.max()) < max_counts[:, None],
        np.arange(n_sizes)[:, None],
        n_sizes,
    )
    basis_inv = np.column_stack([np.diag(1 / max_counts), np.zeros(n_sizes)])
    amounts, pool, lower_bound = (
        demand / max_counts,
        basis.copy(),
        sizes @ demand / capacity,
    )
    for _ in range(_MAX_PRICING_ROUNDS):
        prices = basis_inv.sum(axis=0)
        pool = np.concatenate(
            [pool[-8 * n_sizes :], _solve_pricing_knapsack(sizes, prices, capacity)]
        )
        lower_bound = max(lower_bound, amounts.sum() / prices[pool].sum(axis=1).max())
        if amounts.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        for _ in range(n_sizes):
            gains = prices[pool].sum(axis=1) - 1
            entering = pool[gains.argmax()]
            if gains.max() < _TOLERANCE:
                break
            direction = basis_inv[:, entering].sum(axis=1)
            blocking_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = blocking_rows[
                np.argmin(amounts[blocking_rows] / direction[blocking_rows])
            ]
            step = amounts[leaving] / direction[leaving]
            pivot = basis_inv[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            amounts = np.maximum(amounts - step * direction, 0)
            basis_inv[nonzero_rows] -= direction[nonzero_rows, None] * pivot
            prices -= gains.max() * pivot
            basis[leaving], amounts[leaving], basis_inv[leaving] = entering, step, pivot
    return [
        (row[row < n_sizes], amount)
        for row, amount in zip(basis, amounts, strict=True)
        if amount > 0
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack problem to find, for each size, the highest-priced configuration containing it."""
    min_size = int(sizes.min())
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, len(sizes))
    for start in range(min_size, capacity + 1, min_size):
        free_space = np.arange(start, min(start + min_size, capacity + 1))
        remaining = free_space[:, None] - sizes
        candidate_values = np.where(
            remaining >= 0, best_value[remaining] + prices[:-1], 0
        )
        best_value[free_space] = candidate_values.max(axis=1, initial=0)
        last_item[free_space] = np.where(
            best_value[free_space] > 0, candidate_values.argmax(axis=1), len(sizes)
        )

    slots = [np.arange(len(sizes))]
    free_space = capacity - sizes
    padded_sizes = np.append(sizes, 0)
    for _ in range(capacity // min_size - 1):
        slots.append(last_item[free_space])
        free_space = free_space - padded_sizes[slots[-1]]
    return np.column_stack(slots)


def best_fit_decreasing(
    patterns: list[PackingPattern], counts: np.ndarray
) -> list[PackingPattern]:
    """Pack each chunk in ``counts``, longest first, into the fullest sequence that fits it, or into a new one."""
    capacity = len(counts) - 1
    by_free_space: dict[int, list[PackingPattern]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_pattern(pattern: PackingPattern, free_space: int) -> None:
        by_free_space[free_space].append(pattern)
        insort(free_spaces, free_space)

    for pattern in patterns:
        add_pattern(
            pattern, capacity - sum(length * count for length, count in pattern.runs)
        )
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(free_spaces, length)
            free_space = (
                free_spaces.pop(index) if index < len(free_spaces) else capacity
            )
            runs, n_available = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else PackingPattern((), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_available, remaining // per_sequence)
            add_pattern(
                PackingPattern((*runs, (length, per_sequence)), n_filled),
                free_space - per_sequence * length,
            )
            if runs and n_filled < n_available:
                add_pattern(PackingPattern(runs, n_available - n_filled), free_space)
            remaining -= n_filled * per_sequence
    return [
        pattern
        for free_space in sorted(by_free_space)
        for pattern in by_free_space[free_space]
    ]
