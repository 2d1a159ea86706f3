"""A small byte-level convolutional network with filters of several widths, max pooling and softmax (Kim, 2014)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from panelrisk.llm.arrays import Ragged, concat_ranges

WINDOW_BYTES = 128
# This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF
_INFERENCE_BATCH_SIZE = 24
_TRAINING_BATCH_SIZE = 48
_LEARNING_RATE = 0.02


def split_into_windows(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into consecutive windows, padding the last one. Return the windows and their text indices."""
    n_windows = -(-texts.lengths // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    starts = texts.bounds[text_indices] + concat_ranges(0, n_windows) * WINDOW_BYTES
    windows = sliding_window_view(
        np.pad(texts.values, (0, WINDOW_BYTES)), WINDOW_BYTES
    )[starts]
    return _pad_windows(windows, texts.bounds[text_indices + 1] - starts), text_indices


def _pad_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(
        np.arange(WINDOW_BYTES) < lengths[:, None], windows, np.uint8(PADDING_BYTE)
    )


class ByteConvNet(NamedTuple):
    """Network weights. Each filter is stored as a column, zero-padded to the patch size of the widest filter."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(start, start + _INFERENCE_BATCH_SIZE)
            pooled[batch_slice] = self._convolve(windows[batch_slice])[-1].max(axis=0)
        return self._classify(pooled)[-1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight array."""
        padded, patches, feature_maps = self._convolve(windows)
        max_positions = feature_maps.argmax(axis=0)
        row_indices = np.arange(len(windows))[:, None]
        hidden, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[row_indices[:, 0], labels] -= 1
        grad_logits /= len(windows)
        # Max pooling propagates the gradient only to the patch with each filter's highest activation.
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)
        embedding_dim = self.embedding.shape[1]
        patch_bytes = padded[
            row_indices[:, :, None],
            max_positions[:, :, None] + np.arange(len(self.filters) // embedding_dim),
        ]
        flat_indices = patch_bytes[..., None].astype(
            np.int64
        ) * embedding_dim + np.arange(embedding_dim)
        grad_embedding = np.bincount(
            flat_indices.ravel(),
            (grad_pooled[:, :, None] * self.filters.T).ravel(),
            self.embedding.size,
        )
        return [
            grad_embedding.reshape(self.embedding.shape),
            np.einsum("wfp,wf->pf", patches[max_positions, row_indices], grad_pooled),
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the padded windows, plus the embedded patches and feature maps indexed by (position, window)."""
        embedding_dim = self.embedding.shape[1]
        patch_size = len(self.filters)
        padded = np.full(
            (len(windows), WINDOW_BYTES + patch_size // embedding_dim - 1),
            PADDING_BYTE,
            np.uint8,
        )
        padded[:, :WINDOW_BYTES] = windows
        embedded = self.embedding.take(padded, axis=0).reshape(len(windows), -1)
        patches = np.ascontiguousarray(
            sliding_window_view(embedded, patch_size, axis=1)[
                :, ::embedding_dim
            ].swapaxes(0, 1)
        )
        return (
            padded,
            patches,
            (patches.reshape(-1, patch_size) @ self.filters).reshape(
                WINDOW_BYTES, len(windows), -1
            ),
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    n_classes: int,
    steps: int,
    filter_widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 16,
    embedding_dim: int = 8,
    seed: int = 0,
) -> ByteConvNet:
    """Train a network on labelled windows with Adam, randomly truncating some to mimic the ends of texts."""
    rng = np.random.default_rng(seed)
    filter_mask = (
        np.arange(max(filter_widths) * embedding_dim)[:, None]
        < np.repeat(filter_widths, filters_per_width) * embedding_dim
    )
    n_filters = filter_mask.shape[1]
    initial_weights = [
        rng.normal(0, 0.5, (256, embedding_dim)),
        rng.normal(0, 1, filter_mask.shape)
        * filter_mask
        / np.sqrt(filter_mask.sum(axis=0)),
        np.zeros(n_filters),
        rng.normal(0, 0.1, (n_filters, n_classes)),
        np.zeros(n_classes),
    ]
    network = ByteConvNet(*(weights.astype(np.float32) for weights in initial_weights))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=_TRAINING_BATCH_SIZE)
        lengths = np.where(
            rng.random(_TRAINING_BATCH_SIZE) < 0.5,
            rng.integers(4, 48, _TRAINING_BATCH_SIZE),
            WINDOW_BYTES,
        )
        gradients = network.gradients(
            _pad_windows(windows[batch_indices], lengths), labels[batch_indices]
        )
        gradients[1] *= filter_mask
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
