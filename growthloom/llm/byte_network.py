"""A convolutional classifier for fixed-length byte windows (following Kim, 2014), in NumPy.

The layers are a byte embedding, convolution filters of several widths, global max pooling with ReLU, and a
softmax output. All filters are stored in one matrix, zero-padded to the maximum width, so that convolving a
batch of windows takes a single matrix multiplication.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Padding byte for short windows; it never occurs in valid UTF-8.
PADDING = 0xFF

FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WIDTHS = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
_FILTER_MASK = np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None] < _WIDTHS

_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_TRUNCATION_RATE = 0.3


class ByteNetwork(NamedTuple):
    """The network's parameters, or their gradients, which have the same shapes."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    class_weights: np.ndarray
    class_biases: np.ndarray

    @classmethod
    def at_random(cls, n_classes: int, rng: np.random.Generator) -> ByteNetwork:
        """Create a randomly initialized network."""
        n_inputs, n_filters = _FILTER_MASK.shape
        parameters = (
            rng.normal(size=(256, EMBEDDING_SIZE)),
            rng.normal(scale=n_inputs**-0.5, size=(n_inputs, n_filters)) * _FILTER_MASK,
            np.zeros(n_filters),
            rng.normal(scale=0.01, size=(n_filters, n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(parameter.astype(np.float32) for parameter in parameters))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each byte window."""
        pooled = np.empty((len(windows), len(self.filter_biases)), self.filters.dtype)
        for start in range(0, len(windows), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            pooled[batch] = self._responses(_extract_patches(windows[batch])).max(
                axis=0
            )
        return self._classify(pooled)[1]

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean cross-entropy loss."""
        patches = _extract_patches(windows)
        rows = np.arange(len(windows))
        responses = self._responses(patches)
        features, logit_grads = self._classify(responses.max(axis=0))
        logit_grads[rows, labels] -= 1
        logit_grads /= len(windows)
        pooled_grads = logit_grads @ self.class_weights.T * (features > 0)

        # Max pooling backpropagates only through the argmax: one patch per window and filter.
        argmax_patches = patches[responses.argmax(axis=0), rows[:, None]]
        inputs = self.embeddings[argmax_patches].reshape(*pooled_grads.shape, -1)
        input_grads = (pooled_grads[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        return ByteNetwork(
            embeddings=np.column_stack(
                [
                    np.bincount(argmax_patches.ravel(), grad, 256)
                    for grad in input_grads.T
                ]
            ),
            filters=np.einsum("wfi,wf->if", inputs, pooled_grads) * _FILTER_MASK,
            filter_biases=pooled_grads.sum(axis=0),
            class_weights=features.T @ logit_grads,
            class_biases=logit_grads.sum(axis=0),
        )

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, indexed by (position, window, filter)."""
        inputs = self.embeddings.take(patches, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_biases, 0)
        logits = features @ self.class_weights + self.class_biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    windows: np.ndarray, labels: np.ndarray, steps: int, seed: int = 0
) -> ByteNetwork:
    """Train with Adam, linear learning rate decay and class-balanced sampling. Labels start at 0.

    Some windows in each batch are randomly truncated to simulate short texts.
    """
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    network = ByteNetwork.at_random(len(class_counts), rng)
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in network
    ]
    width = windows.shape[1]
    batches = rng.choice(
        len(windows),
        (steps, _BATCH_SIZE),
        p=1 / (len(class_counts) * class_counts[labels]),
    )
    for step, batch in enumerate(batches, start=1):
        lengths = np.where(
            rng.random(_BATCH_SIZE) < _TRUNCATION_RATE,
            rng.integers(4, width, _BATCH_SIZE),
            width,
        )
        inputs = np.where(np.arange(width) < lengths[:, None], windows[batch], PADDING)
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = network.gradient(inputs, labels[batch])
        for parameter, grad, (first_moment, second_moment) in zip(
            network, grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Extract byte patches of the maximum filter width, indexed by (position, window)."""
    padded = np.full(
        (windows.shape[1] + _MAX_FILTER_WIDTH - 1, len(windows)), PADDING, np.uint8
    )
    padded[: windows.shape[1]] = windows.T
    return sliding_window_view(padded, _MAX_FILTER_WIDTH, axis=0)
