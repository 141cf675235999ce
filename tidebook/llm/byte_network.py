"""A NumPy convolutional classifier for fixed-length byte windows, based on Kim (2014).

The network consists of a byte embedding, convolutions with several kernel widths, global max
pooling and a softmax output layer.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidebook.llm.training import (
    Weights,
    optimize_with_adam,
    init_layer_weights,
    softmax,
)

WINDOW_BYTES = 128

_KERNEL_WIDTHS = (2, 3, 5)
_EMBEDDING_DIM = 8
_PADDING_ID = 256

# Embedding id for each byte. ASCII letters are lowercased because all-caps text is rare.
_BYTE_TO_ID = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.intp)

# Windows overlap just enough for the widest kernel to cover every position.
_STRIDE = WINDOW_BYTES - max(_KERNEL_WIDTHS) + 1

_WINDOWS_PER_BATCH = 64


class ByteNetwork:
    """Byte-level CNN. Filters share one matrix, with narrow filters' unused weights masked to 0."""

    def __init__(self, classes: int, filters_per_width: int, seed: int):
        rng = np.random.default_rng(seed)
        filter_sizes = _EMBEDDING_DIM * np.repeat(_KERNEL_WIDTHS, filters_per_width)
        self._mask = np.arange(filter_sizes.max())[:, None] < filter_sizes
        self.weights: Weights = {
            "embedding": rng.normal(0, 0.5, (_PADDING_ID + 1, _EMBEDDING_DIM)).astype(
                np.float32
            ),
            "filters": init_layer_weights(rng, *self._mask.shape) * self._mask,
            "filter_bias": np.zeros(len(filter_sizes), np.float32),
            "output": init_layer_weights(rng, len(filter_sizes), classes),
            "output_bias": np.zeros(classes, np.float32),
        }

    def fit(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> None:
        """Train on labelled snippets, randomly truncating some to generalise to short texts."""
        rng = np.random.default_rng(seed)

        def compute_batch_gradients() -> Weights:
            indices = rng.integers(len(labels), size=_WINDOWS_PER_BATCH)
            max_ends = offsets[indices] + rng.integers(
                4, 2 * WINDOW_BYTES, len(indices)
            )
            windows = _extract_windows(
                data, offsets[indices], np.minimum(offsets[indices + 1], max_ends)
            )
            return self.gradients(windows, labels[indices])

        optimize_with_adam(self.weights, compute_batch_gradients, steps, rate=0.02)

    def classify_texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's class probabilities as the byte-weighted mean over its windows."""
        lengths = np.diff(offsets)
        window_counts = -(-lengths // _STRIDE)
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        window_indices = (
            np.arange(len(text_indices))
            - (np.cumsum(window_counts) - window_counts)[text_indices]
        )
        starts = offsets[text_indices] + _STRIDE * window_indices
        ends = offsets[text_indices + 1]
        window_weights = np.minimum(ends - starts, _STRIDE) / lengths[text_indices]
        means = np.zeros((len(window_counts), len(self.weights["output_bias"])))
        for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            probabilities = self.classify_windows(
                _extract_windows(data, starts[batch], ends[batch])
            )
            np.add.at(
                means, text_indices[batch], probabilities * window_weights[batch, None]
            )
        return means

    def classify_windows(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window of byte ids."""
        return self._decide(self._convolve(windows)[1].max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute mean cross-entropy gradients, which flow only through max-pooled positions."""
        patches, feature_maps = self._convolve(windows)
        features, grad_logits = self._decide(feature_maps.max(axis=0))
        rows = np.arange(len(labels))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.weights["output"].T) * (features > 0)

        max_positions = feature_maps.argmax(axis=0)
        byte_ids = sliding_window_view(windows, max(_KERNEL_WIDTHS), axis=1)[
            rows[:, None], max_positions
        ].ravel()
        grad_embedded = (grad_pooled[:, :, None] * self.weights["filters"].T).reshape(
            -1, _EMBEDDING_DIM
        )
        return {
            "embedding": np.stack(
                [np.bincount(byte_ids, g, _PADDING_ID + 1) for g in grad_embedded.T],
                axis=1,
            ),
            "filters": np.einsum(
                "wfi,wf->if", patches[max_positions, rows[:, None]], grad_pooled
            )
            * self._mask,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and feature maps, indexed by position and window."""
        filters = self.weights["filters"]
        embedded = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        patches = sliding_window_view(embedded, len(filters), axis=1)[
            :, ::_EMBEDDING_DIM
        ]
        patches = np.ascontiguousarray(patches.swapaxes(0, 1))
        return patches, patches @ filters

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        return features, softmax(
            features @ self.weights["output"] + self.weights["output_bias"]
        )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts[:, None] + np.arange(WINDOW_BYTES)
    return np.where(
        positions < ends[:, None],
        _BYTE_TO_ID.take(data.take(positions, mode="clip")),
        _PADDING_ID,
    )
