"""Canonical, length-limited Huffman codes for token ids."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from panelrisk.errors import ConfigurationError
from panelrisk.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)

# A code must fit in four bytes, starting at any bit offset within the first byte.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990).

    Unused ids get length 0. If only one id is used, it gets length 1.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ConfigurationError(
            f"{len(used_ids)} ids cannot be given codes of at most {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    merged, leaf_masks = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], merged[:-1:2] + merged[1::2]])
        order = np.argsort(weights, kind="stable")
        merged = weights[order]
        leaf_masks.append(order < len(used_ids))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code defined by each id's code length. Codes are ordered by length, then by id.

    Each row of ids is encoded most significant bit first and padded to a byte boundary. A row's checkpoints are
    the starting bit offsets of its blocks of ``block_tokens`` ids, so each block can be decoded independently.
    """

    lengths: np.ndarray
    block_tokens: int

    @cached_property
    def _width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping each ``_width``-bit pattern to the id whose code is its prefix."""
        ids = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        return np.repeat(
            ids.astype(np.uint32),
            1 << (self._width - self.lengths[ids].astype(np.int64)),
        )

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit word."""
        run_starts = find_run_offsets(self._table)[:-1]
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._table[run_starts]] = run_starts.astype(np.uint64) << (
            64 - self._width
        )
        return codes

    def encode(self, ids: Ragged) -> tuple[Ragged, Ragged]:
        """Encode each row of ids and return its bytes and checkpoints."""
        bit_offsets = lengths_to_offsets(self.lengths[ids.values])
        row_starts = bit_offsets[ids.bounds]
        byte_offsets = lengths_to_offsets((np.diff(row_starts) + 7) // 8)
        bit_positions = bit_offsets[:-1] + np.repeat(
            (8 * byte_offsets - row_starts)[:-1], ids.lengths
        )

        # Merge codes that start in the same 32-bit word; the last one may overflow into the next word.
        word_indices = bit_positions >> 5
        run_starts = find_run_offsets(word_indices)[:-1]
        merged = np.bitwise_or.reduceat(
            self._codes[ids.values] >> (bit_positions & 31).view(np.uint64), run_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices[run_starts]] = merged >> 32
        words[word_indices[run_starts] + 1] |= merged.astype(np.uint32)
        data = words.astype(">u4").view(np.uint8)[: byte_offsets[-1]]

        block_starts = self._block_starts(ids.bounds)
        checkpoints = (
            bit_offsets[block_starts.values] - row_starts[block_starts.owners()]
        )
        return Ragged(data, byte_offsets), Ragged(checkpoints, block_starts.bounds)

    def decode(
        self, data: Ragged, checkpoints: np.ndarray, n_tokens: np.ndarray
    ) -> Ragged:
        """Decode each row into 32-bit ids. Decoding is vectorized across blocks, with one table lookup per id."""
        row_offsets = lengths_to_offsets(n_tokens)
        block_starts = self._block_starts(row_offsets)
        block_sizes = np.diff(block_starts.values, append=row_offsets[-1])
        longest_first = np.argsort(-block_sizes, kind="stable")
        bit_positions = (8 * data.bounds[block_starts.owners()] + checkpoints)[
            longest_first
        ]
        output_offsets = block_starts.values[longest_first]

        padded = np.concatenate([data.values, np.zeros(4, np.uint8)])
        lookahead = np.ndarray(len(data.values), ">u4", padded, strides=1).astype(
            np.uint32
        )
        ids = np.empty(row_offsets[-1], "<u4")
        for step, n_active in enumerate(
            len(block_sizes) - np.cumsum(np.bincount(block_sizes))[:-1]
        ):
            cursors = bit_positions[:n_active]
            decoded_ids = self._table[
                (lookahead[cursors >> 3] << (cursors & 7).astype(np.uint32))
                >> (32 - self._width)
            ]
            ids[output_offsets[:n_active] + step] = decoded_ids
            cursors += self.lengths[decoded_ids]
        return Ragged(ids, row_offsets)

    def _block_starts(self, row_offsets: np.ndarray) -> Ragged:
        n_blocks = -(-np.diff(row_offsets) // self.block_tokens)
        return Ragged(
            np.repeat(row_offsets[:-1], n_blocks)
            + concat_ranges(0, n_blocks) * self.block_tokens,
            lengths_to_offsets(n_blocks),
        )
