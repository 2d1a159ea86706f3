"""Byte-level and word-level views of a text batch with a common interface."""

from functools import cached_property

import numpy as np

from panelrisk.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
)
from panelrisk.llm.words import span_hashes, word_spans


class ByteBatch:
    """A batch of texts as bytes. Positions index the whole batch, and ``bounds`` holds the text boundaries."""

    BYTES_PER_SYMBOL = 1

    def __init__(self, texts: Ragged) -> None:
        self.codes = texts.values
        self.bounds = texts.bounds

    def spelled(self, starts: np.ndarray, ends: np.ndarray) -> Ragged:
        """Return the bytes in each ``[start, end)`` range."""
        return Ragged(
            self.codes[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )


class WordBatch:
    """A batch of texts split into words on ASCII whitespace. Positions work as in :class:`ByteBatch`."""

    BYTES_PER_SYMBOL = 6

    def __init__(self, texts: Ragged) -> None:
        starts, self._lengths = word_spans(texts)
        self._data = texts.values
        self._starts = starts.values
        self.bounds = starts.bounds

    @cached_property
    def codes(self) -> np.ndarray:
        """The hash of each word."""
        return span_hashes(self._data, self._starts, self._lengths)

    def numbered(self) -> np.ndarray:
        """Dictionary-encode the words as small, collision-free integer ids."""
        positions = np.arange(len(self._starts))
        return (
            self.spelled(positions, positions + 1)
            .to_arrow()
            .dictionary_encode()
            .indices.to_numpy()
        )

    def spelled(self, starts: np.ndarray, ends: np.ndarray) -> Ragged:
        """Return the words in each ``[start, end)`` range, with a single space after every word."""
        word_indices = concat_ranges(starts, ends - starts)
        sizes = self._lengths[word_indices] + 1
        data = self._data.take(
            concat_ranges(self._starts[word_indices], sizes), mode="clip"
        )
        offsets = lengths_to_offsets(sizes)
        data[offsets[1:] - 1] = ord(" ")
        return Ragged(data, offsets[lengths_to_offsets(ends - starts)])


SymbolBatch = ByteBatch | WordBatch


def window_starts(bounds: np.ndarray, length: int) -> Ragged:
    """Return the start positions of all sliding windows of ``length`` symbols that fit within each text."""
    n_windows = np.maximum(np.diff(bounds) - length + 1, 0)
    return Ragged(concat_ranges(bounds[:-1], n_windows), lengths_to_offsets(n_windows))


def window_sort_keys(codes: np.ndarray, length: int) -> np.ndarray:
    """Return an exact lexicographic sort key for the window of ``length`` small integer codes at each position.

    Uses prefix doubling (Manber and Myers, 1993). Windows that run past the end are zero-padded.
    """
    keys, prefix_length = codes.astype(np.int64), 1
    while step := min(prefix_length, length - prefix_length):
        if 2 * int(keys.max(initial=0)).bit_length() + len(keys).bit_length() > 63:
            keys = dense_ranks(keys)
        packed_keys = keys << int(keys.max(initial=0)).bit_length()
        packed_keys[:-step] |= keys[step:]
        keys = packed_keys
        prefix_length = prefix_length + step
    return keys


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each non-negative integer."""
    order = stable_argsort(values)
    sorted_values = values[order]
    ranks = np.zeros(len(values), np.int64)
    ranks[order[1:]] = np.cumsum(sorted_values[1:] != sorted_values[:-1])
    return ranks
