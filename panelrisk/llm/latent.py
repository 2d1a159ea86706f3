"""Latent semantic analysis of passages: TF-IDF vectors reduced by a distributed randomised SVD.

Signed feature hashing (Weinberger et al., 2009) maps words to a fixed number of columns, so the model size is
independent of the corpus. Each statistic is computed per partition and then summed by Spark.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelrisk.errors import ConfigurationError
from panelrisk.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from panelrisk.llm.execution import Columns, select_ids_and_texts, map_partitions
from panelrisk.llm.words import word_hashes

# Passages are sliding windows of twice this many words, with a stride of this many words.
HALF_PASSAGE_WORDS = 8
N_COLUMNS = 2_048
_FREQUENCY_BITS = 18
_OVERSAMPLING = 8


def hash_normalised_words(texts: pa.Array) -> Ragged:
    """Hash the words of each text, ignoring case and punctuation. Each ideograph counts as one word."""
    lowercased = pc.utf8_lower(texts)
    data = Ragged.from_arrow(lowercased)
    # UTF-8 lead bytes C3 to DF cover the accented and non-Latin alphabets that need no further normalisation.
    if ((data.values == 0xC2) | (data.values >= 0xE0)).any():
        cleaned = pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pN\pM]", " ")
        data = Ragged.from_arrow(
            pc.replace_substring_regex(
                cleaned, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
            )
        )
    return word_hashes(
        data,
        (data.values - ord("a") < 26)
        | (data.values - ord("0") < 10)
        | (data.values >= 0x80),
    )


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: IDF weights, the leading right singular vectors as columns, and their singular values."""

    idf: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray

    @cached_property
    def term_vectors(self) -> np.ndarray:
        """The L2-normalised latent vector of each hashed feature.

        Frequent words have by far the largest row norms in the basis, which would make all passages look similar.
        After normalisation, a word's contribution depends only on its TF-IDF weight.
        """
        return self.basis / np.maximum(
            np.linalg.norm(self.basis, axis=1, keepdims=True), 1e-30
        )

    def weights(self, hashes: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency of each word hash."""
        return self.idf[_frequency_buckets(hashes)]

    def embed(
        self, words: Ragged, batch_size: int = 512
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Embed overlapping passages covering all texts. Yield batches of text indices, word offsets and unit vectors."""
        n_halves = np.maximum(-(-words.lengths // HALF_PASSAGE_WORDS), 2)
        columns, weights = _tf_idf_rows(words, self.idf, n_halves, HALF_PASSAGE_WORDS)
        text_idx = np.repeat(np.arange(len(words)), n_halves)
        starts = concat_ranges(0, n_halves) * HALF_PASSAGE_WORDS
        for offset in range(0, len(text_idx) - 1, batch_size):
            batch = slice(offset, offset + batch_size + 1)
            half_vectors = np.matmul(
                weights[batch, None, :], self.term_vectors.take(columns[batch], axis=0)
            )[:, 0]
            passage_idx = np.flatnonzero(np.diff(text_idx[batch]) == 0)
            vectors = half_vectors[passage_idx] + half_vectors[passage_idx + 1]
            vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors) + 1e-12)[:, None]
            yield text_idx[offset + passage_idx], starts[offset + passage_idx], vectors


def fit_latent_space(
    docs: DataFrame, rank: int = 128, power_iterations: int = 0, seed: int = 0
) -> LatentSpace:
    """Compute document frequencies over the corpus, then factorise the passage-term matrix.

    One pass multiplies the passages' Gram matrix by a random matrix, and the Nystrom form of the randomised SVD
    (Halko, Martinsson and Tropp, 2011) recovers the factors from that sketch. Each power iteration adds a pass
    that moves the space towards the dominant topics and away from rare words.
    """
    if not 1 <= rank <= N_COLUMNS - _OVERSAMPLING:
        raise ConfigurationError(
            f"the rank must lie between 1 and {N_COLUMNS - _OVERSAMPLING}"
        )
    texts = select_ids_and_texts(docs).select("text")
    frequencies = _summed(
        texts, _document_frequencies, (2**_FREQUENCY_BITS // 64, 64)
    ).ravel()
    idf = (1 + np.log((1 + texts.count()) / (1 + frequencies))).astype(np.float32)

    sketch = np.random.default_rng(seed).normal(size=(N_COLUMNS, rank + _OVERSAMPLING))
    for _ in range(power_iterations + 1):
        probe = np.linalg.qr(sketch).Q
        sketch = _summed(
            texts,
            lambda batches, probe=probe: _multiply_gram_matrix(batches, idf, probe),
            probe.shape,
        )
    # A small shift keeps the core matrix positive definite when the corpus has lower rank than the probe matrix.
    shift = 1e-9 * (1 + np.linalg.norm(sketch))
    sketch += shift * probe
    factor = np.linalg.solve(np.linalg.cholesky(probe.T @ sketch), sketch.T).T
    vectors, values, _ = np.linalg.svd(factor, full_matrices=False)
    basis = np.ascontiguousarray(vectors[:, :rank], np.float32)
    return LatentSpace(idf, basis, np.sqrt(np.maximum(values[:rank] ** 2 - shift, 0)))


def _summed(
    texts: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Compute one matrix per partition with ``partition_fn`` and return their element-wise sum."""

    def compute_matrix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        values = partition_fn(batches).ravel()
        yield np.arange(shape[0]), pa.ListArray.from_arrays(
            np.arange(shape[0] + 1) * shape[1], values
        )

    sum_expr = expr(
        f"array({', '.join(f'sum(cells[{column}])' for column in range(shape[1]))})"
    )
    sums = (
        map_partitions(texts, compute_matrix_rows, "row long, cells array<double>")
        .groupBy("row")
        .agg(sum_expr)
        .toArrow()
    )
    total = np.zeros(shape)
    total[sums[0].to_numpy()] = (
        sums[1].combine_chunks().flatten().to_numpy().reshape(-1, shape[1])
    )
    return total


def _frequency_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FREQUENCY_BITS)).view(np.int64)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(2**_FREQUENCY_BITS)
    for batch in batches:
        words = hash_normalised_words(batch["text"])
        pairs = np.sort(
            words.owners() << _FREQUENCY_BITS | _frequency_buckets(words.values)
        )
        counts += np.bincount(
            pairs[find_run_offsets(pairs)[:-1]] & (len(counts) - 1),
            minlength=len(counts),
        )
    return counts


def _tf_idf_rows(
    words: Ragged, idf: np.ndarray, n_rows: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return column indices and signed weights, with each text zero-padded to ``n_rows`` rows of ``width`` words."""
    positions = concat_ranges(lengths_to_offsets(n_rows)[:-1] * width, words.lengths)
    columns = np.zeros(n_rows.sum() * width, np.int32)
    weights = np.zeros(n_rows.sum() * width, np.float32)
    low_bits = words.values.astype(np.int32)
    columns[positions] = low_bits & (N_COLUMNS - 1)
    weights[positions] = np.copysign(
        idf[_frequency_buckets(words.values)], low_bits.astype(np.float32)
    )
    return columns.reshape(-1, width), weights.reshape(-1, width)


def _multiply_gram_matrix(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray, probe: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ probe``, where the rows of A are the unit TF-IDF vectors of consecutive passages."""
    width = 2 * HALF_PASSAGE_WORDS
    half_gram = np.zeros(N_COLUMNS**2)
    for batch in batches:
        words = hash_normalised_words(batch["text"])
        columns, weights = (
            matrix.T.copy()
            for matrix in _tf_idf_rows(words, idf, -(-words.lengths // width), width)
        )
        squared_norms = (weights * weights).sum(axis=0)
        for lag in range(1, width):
            squared_norms += 2 * (
                weights[:-lag] * weights[lag:] * (columns[:-lag] == columns[lag:])
            ).sum(axis=0)
        weights /= np.sqrt(np.maximum(squared_norms, 1))
        row_offsets = columns * N_COLUMNS
        weights = weights.astype(np.float64)
        np.add.at(
            half_gram, (row_offsets + columns).ravel(), (weights * weights / 2).ravel()
        )
        for lag in range(1, width):
            np.add.at(
                half_gram,
                (row_offsets[:-lag] + columns[lag:]).ravel(),
                (weights[:-lag] * weights[lag:]).ravel(),
            )
    half_gram = half_gram.reshape(N_COLUMNS, N_COLUMNS)
    return (half_gram + half_gram.T) @ probe
