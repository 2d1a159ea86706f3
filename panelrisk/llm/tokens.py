"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from panelrisk.errors import ConfigurationError
from panelrisk.llm.arrays import Ragged, lengths_to_offsets

# Larger batches benefit more from word deduplication.
TOKENIZER_BATCH_BYTES = 8 * 2**20
_MAX_CACHE_BYTES = 12 * 2**20
_WORDS_PER_CALL = 512

# Byte values that never start a whitespace character in UTF-8.
_KNOWN_NON_WHITESPACE_MASK = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def default_vocabulary() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError("name a vocabulary file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class TextEncoder:
    """Tokenizes texts on executors. The vocabulary is broadcast, so executors do not need access to the file."""

    shared: Broadcast
    n_ids: int
    end_id: int

    @property
    def dtype(self) -> str:
        """The narrowest little-endian dtype (16 or 32 bits) that fits every token id."""
        return "<u2" if self.n_ids <= 2**16 else "<u4"

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, followed by ``end_id``. No other special tokens are added."""
        # Workers reuse broadcast values across tasks, so storing the tokenizer here preserves its word cache.
        state = self.shared.value
        if "tokenizer" not in state:
            state["tokenizer"] = CachingTokenizer(state["definition"], self.dtype)
        ids = state["tokenizer"].encode(Ragged.from_arrow(texts))
        return Ragged(
            np.insert(ids.values, ids.bounds[1:], self.end_id),
            ids.bounds + np.arange(len(ids) + 1),
        )


def load_encoder(
    spark: SparkSession, end_id: int, vocab_path: str | None = None
) -> TextEncoder:
    """Load a vocabulary file and return an encoder that appends ``end_id`` to every text."""
    if not 0 <= end_id < 2**24:
        raise ConfigurationError("the end id must be at least 0 and below 2**24")
    definition = Path(vocab_path or default_vocabulary()).read_text("utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    return TextEncoder(
        spark.sparkContext.broadcast({"definition": definition}), vocab_size, end_id
    )


class CachingTokenizer:
    """Tokenizer wrapper that caches token ids per distinct word and matches the library's output exactly.

    A plain byte-level tokenizer always splits at a space followed by a non-whitespace character and encodes
    each side independently. All other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, dtype: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._dtype = dtype
        self._by_words = _splits_at_spaces(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each UTF-8 text."""
        if not self._by_words:
            return self._encode_whole(texts)
        is_boundary = _word_start_mask(texts.values)
        is_boundary[texts.bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = Ragged(texts.values, word_bounds).to_arrow().dictionary_encode()
        ids = Ragged.from_arrow(
            self._look_up(words.dictionary).take(words.indices), self._dtype
        )
        return Ragged(
            ids.values, ids.bounds[np.searchsorted(word_bounds, texts.bounds)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        query_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays(
            [self._ids, self._encode_words(Ragged.from_arrow(cache_misses)).to_arrow()]
        )
        if self._words.nbytes + cache_misses.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, cache_misses]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: Ragged) -> Ragged:
        """Encode words in batches, then split the token ids by word using byte offsets."""
        is_batch_start = ~_word_start_mask(words.values)[words.bounds]
        is_batch_start[:-1] |= words.lengths < 2
        is_batch_start[::_WORDS_PER_CALL] = True
        ids = self._encode_whole(
            Ragged(words.values, words.bounds[is_batch_start])
        ).values
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), words.bounds),
        )

    def _encode_whole(self, texts: Ragged) -> Ragged:
        encodings = (
            self._tokenizer.encode_batch_fast(
                [text.tobytes().decode()], add_special_tokens=False
            )[0]
            for text in texts
        )
        rows = [np.array(encoding.ids, self._dtype) for encoding in encodings]
        return Ragged(
            np.concatenate([np.empty(0, self._dtype), *rows]),
            lengths_to_offsets([len(row) for row in rows]),
        )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Flag spaces followed by a known non-whitespace byte. The mask has one extra entry for the end offset."""
    mask = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data[:-1] == 0x20)
    mask[space_positions] = _KNOWN_NON_WHITESPACE_MASK[data[1:][space_positions]]
    return mask


def _splits_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(
            token["content"].isascii()
            and token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )
