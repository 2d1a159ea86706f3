"""Compute 64-bit hashes of words and sliding windows for batches of UTF-8 texts."""

import numpy as np
import xxhash

from panelrisk.llm.arrays import Ragged

# SplitMix64 constants.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _FIRST_MIXER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MIXER
    mixed ^= mixed >> 31
    return mixed


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & (data - 0x09 > 0x0D - 0x09)


def ascii_lower(texts: Ragged) -> Ragged:
    """Lowercase the ASCII letters in each text."""
    is_upper = texts.values - ord("A") < 26
    return Ragged(texts.values + is_upper * np.uint8(32), texts.bounds)


def word_spans(
    texts: Ragged, word_mask: np.ndarray | None = None
) -> tuple[Ragged, np.ndarray]:
    """Return each word's start offset, grouped by text, and its length in bytes.

    A word is a run of bytes selected by ``word_mask``, which defaults to non-whitespace bytes.
    """
    word_mask = is_non_whitespace(texts.values) if word_mask is None else word_mask
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    return (
        Ragged(starts, np.searchsorted(starts, texts.bounds)),
        np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts,
    )


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte span in 8-byte chunks, falling back to xxHash for long spans."""
    chunks = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    hashes = mix_bits(
        lengths.astype(np.uint64) * _GOLDEN
        + (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix_bits(
            hashes[pending]
            + (
                chunks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def word_hashes(texts: Ragged, word_mask: np.ndarray | None = None) -> Ragged:
    """Return the word hashes of each text."""
    starts, lengths = word_spans(texts, word_mask)
    return Ragged(span_hashes(texts.values, starts.values, lengths), starts.bounds)


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` codes at each position. Windows that run past the end are zero-padded."""
    padded = np.zeros(len(codes) + width - 1, np.uint64)
    padded[: len(codes)] = codes
    hashes, prefix_length = padded, 1
    for bit in bin(width)[3:]:
        hashes = (
            hashes[:-prefix_length] * pow(_GOLDEN, prefix_length, 2**64)
            + hashes[prefix_length:]
        )
        prefix_length *= 2
        if bit == "1":
            hashes = hashes[:-1] * _GOLDEN + padded[prefix_length:]
            prefix_length += 1
    return mix_bits(hashes)
