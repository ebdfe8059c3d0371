"""A small convolutional classifier of byte windows, in NumPy.

The network has a byte embedding, convolution filters of several widths, global max pooling and a
softmax output layer (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).
Narrow filters are zero-padded to the maximum width, so one matrix multiplication applies them all.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from laneledger.llm.arrays import lengths_to_offsets, concat_ranges

# Pads the last window of a text. UTF-8 never uses this byte.
PADDING = 0xFF

_EMBEDDING_DIM = 8
_WINDOWS_PER_CHUNK = 32
_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.02


def split_into_windows(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return padded windows, at least one per text, and the index of each text's first window."""
    lengths = np.diff(offsets)
    window_offsets = lengths_to_offsets(np.maximum(1, -(-lengths // width)))
    windows = np.full(window_offsets[-1] * width, PADDING, np.uint8)
    windows[concat_ranges(window_offsets[:-1] * width, lengths)] = data
    return windows.reshape(-1, width), window_offsets[:-1]


class ByteNetwork:
    """A byte-level CNN. ``weights`` holds the embedding, filters, filter bias and output layer."""

    def __init__(
        self, n_classes: int, filter_widths: Sequence[int], n_filters: int, seed: int
    ) -> None:
        """Initialize the weights, with ``n_filters`` filters for each of the ``filter_widths``."""
        self._random = np.random.default_rng(seed)
        self._span = max(filter_widths)
        fan_in = np.repeat(filter_widths, n_filters) * _EMBEDDING_DIM
        self._within_width = np.arange(self._span * _EMBEDDING_DIM)[:, None] < fan_in
        normal = self._random.standard_normal
        weights = [
            normal((256, _EMBEDDING_DIM)) * 0.5,
            normal(self._within_width.shape) * self._within_width / fan_in**0.5,
            np.zeros(len(fan_in)),
            normal((len(fan_in), n_classes)) * 0.05,
            np.zeros(n_classes),
        ]
        self.weights = [param.astype(np.float32) for param in weights]

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = [
            self._responses(windows[start : start + _WINDOWS_PER_CHUNK])[2].max(axis=0)
            for start in range(0, len(windows), _WINDOWS_PER_CHUNK)
        ]
        return self._classify(np.concatenate(pooled))[1]

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int) -> None:
        """Minimize cross-entropy with Adam, randomly truncating windows to simulate short texts."""
        first_moments = [np.zeros_like(param) for param in self.weights]
        second_moments = [np.zeros_like(param) for param in self.weights]
        width = windows.shape[1]
        for step in range(1, steps + 1):
            indices = self._random.integers(len(windows), size=_BATCH_SIZE)
            max_lengths = self._random.integers(
                width // 16 + 1, 2 * width, size=(_BATCH_SIZE, 1)
            )
            batch = np.where(np.arange(width) < max_lengths, windows[indices], PADDING)
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            grads = self.gradients(batch, labels[indices])
            for param, grad, m, v in zip(
                self.weights, grads, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                scale = np.sqrt(v / (1 - 0.99**step)) + 1e-7
                param -= learning_rate * (
                    m / (1 - 0.9**step) / scale + _WEIGHT_DECAY * param
                )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each of the ``weights``."""
        embedding, filters, _, output_weights, _ = self.weights
        ngrams, inputs, feature_maps = self._responses(windows)
        max_indices = feature_maps.argmax(axis=0)[None]
        features, grad_logits = self._classify(
            np.take_along_axis(feature_maps, max_indices, axis=0)[0]
        )
        grad_logits[np.arange(len(windows)), labels] -= 1
        grad_logits /= len(windows)
        grad_features = grad_logits @ output_weights.T * (features > 0)
        grad_feature_maps = np.zeros_like(feature_maps)
        np.put_along_axis(grad_feature_maps, max_indices, grad_features[None], axis=0)
        grad_feature_maps = grad_feature_maps.reshape(len(inputs), -1)
        active_rows = np.flatnonzero(grad_feature_maps.any(axis=1))
        grad_feature_maps = grad_feature_maps[active_rows]
        flat_indices = ngrams[active_rows, :, None].astype(
            np.int64
        ) * _EMBEDDING_DIM + np.arange(_EMBEDDING_DIM)
        grad_inputs = grad_feature_maps @ filters.T
        grad_embedding = np.bincount(
            flat_indices.ravel(), grad_inputs.ravel(), embedding.size
        )
        return [
            grad_embedding.reshape(embedding.shape),
            inputs[active_rows].T @ grad_feature_maps * self._within_width,
            grad_features.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _responses(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte n-grams, their embeddings and the feature maps by position and window."""
        n_windows, width = windows.shape
        padded = np.full((width + self._span - 1, n_windows), PADDING, np.uint8)
        padded[:width] = windows.T
        ngrams = sliding_window_view(padded, self._span, axis=0).reshape(-1, self._span)
        inputs = self.weights[0].take(ngrams, axis=0).reshape(len(ngrams), -1)
        return ngrams, inputs, (inputs @ self.weights[1]).reshape(width, n_windows, -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, _, filter_bias, output_weights, output_bias = self.weights
        features = np.maximum(pooled + filter_bias, 0)
        logits = features @ output_weights + output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
