"""Exact substring deduplication using suffix arrays and longest previous factor (LPF) arrays.

Among the suffixes that start before a position, the one with the longest common prefix is the nearest on either
side in suffix order: its previous or next smaller value in the suffix array (Crochemore and Ilie, 2008).
"""

import numpy as np
from pyspark.sql import DataFrame

from panelrisk.llm.arrays import stable_argsort
from panelrisk.llm.repeats import DuplicateWindowSearch, remove_duplicate_spans
from panelrisk.llm.symbols import ByteBatch, window_sort_keys, window_starts


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of length ``min_bytes`` that also occurs in a document with a smaller id.

    Substrings are matched against the original input and never cross document boundaries. Returns one row per
    input row with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes.
    Removal may split a UTF-8 character.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows with
    a null id are excluded from matching. Other columns are ignored.
    """
    search = DuplicateWindowSearch(ByteBatch, min_bytes, _find_copies)
    return remove_duplicate_spans(docs, search).withColumnRenamed(
        "n_symbols", "n_bytes"
    )


def _find_copies(texts: ByteBatch, doc_ids: np.ndarray, length: int) -> np.ndarray:
    windows = window_starts(texts.bounds, length)
    lpf, sources = longest_previous_factors(texts.codes, windows.values, length)
    # A match may be in the same document, so follow the source pointers back to the first occurrence.
    first_occurrence = np.where(lpf == length, sources, np.arange(len(sources)))
    while not np.array_equal(
        ancestors := first_occurrence[first_occurrence], first_occurrence
    ):
        first_occurrence = ancestors
    window_doc_ids = doc_ids[windows.owners()]
    return window_doc_ids[first_occurrence] < window_doc_ids


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each start's longest match with an earlier start, as lengths (up to ``max_length``) and source indices.

    ``starts`` must be ascending, each with at least ``max_length`` bytes remaining. A start with no match is its
    own source.
    """
    sort_keys = window_sort_keys(data, max_length)[starts]
    suffix_array = stable_argsort(sort_keys).astype(np.int32)
    lpf = np.zeros(len(starts), np.int64)
    sources = np.arange(len(starts))
    for order in (suffix_array, suffix_array[::-1].copy()):
        nearest = previous_smaller(order)
        suffixes = order[nearest >= 0]
        candidates = order[nearest[nearest >= 0]]
        lcp = np.full(len(suffixes), max_length)
        is_mismatch = sort_keys[suffixes] != sort_keys[candidates]
        lcp[is_mismatch] = _first_difference(
            data, starts[suffixes[is_mismatch]], starts[candidates[is_mismatch]]
        )
        is_longer = lcp > lpf[suffixes]
        lpf[suffixes[is_longer]], sources[suffixes[is_longer]] = (
            lcp[is_longer],
            candidates[is_longer],
        )
    return lpf, sources


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1 if there is none.

    Vectorized search of a min segment tree: each query moves up until the node to its left contains a smaller
    value, then descends into that node.
    """
    result = np.full(len(values), -1)
    pending = np.arange(1, len(values))
    levels = [values]
    while len(pending):
        level, height = levels[-1], len(levels) - 1
        nodes = (pending >> height) - 1
        query_values = values[pending]
        is_hit = level[nodes] < query_values
        hits = np.flatnonzero(is_hit)
        nodes = nodes[hits]
        query_values = query_values[hits]
        for child_level in reversed(levels[:-1]):
            nodes = 2 * nodes + 1
            nodes -= child_level[nodes] >= query_values
        result[pending[hits]] = nodes
        pending = pending[np.flatnonzero(~is_hit & (pending >= 2 << height))]
        levels.append(np.minimum(level[:-1:2], level[1::2]))
    return result


def _first_difference(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each suffix pair. Every pair must differ before the end of ``data``."""
    chunks = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1).copy()
    lcp = np.empty(len(left), np.int64)
    pending = np.arange(len(left))
    offset = 0
    while len(pending):
        diff_bits = chunks[left[pending] + offset] ^ chunks[right[pending] + offset]
        lcp[pending] = (
            offset
            + np.bitwise_count(~diff_bits & (diff_bits - 1)).astype(np.int64) // 8
        )
        pending = pending[diff_bits == 0]
        offset = offset + 8
    return lcp
