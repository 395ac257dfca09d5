"""A byte-level convolutional network in NumPy: embeddings, filters of several widths, max pooling and a softmax."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fleetzones.llm.common.ragged import concat_ranges

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)

_FILTERS_PER_WIDTH = 16
_EMBEDDING_DIM = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap so that every byte n-gram up to the maximum filter width is fully contained in one window.
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
_PAD_BYTE = ord(" ")
_INFERENCE_BATCH_SIZE = 256
_TRAINING_BATCH_SIZE = 96
_PEAK_LEARNING_RATE = 0.02


def split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return space-padded, ASCII-lowercased windows covering each full text, and each window's text index."""
    window_counts = np.array([len(text) // _STRIDE + 1 for text in texts])
    padded_sizes = window_counts * _STRIDE + _MAX_FILTER_WIDTH
    data = b"".join(
        (b" " + text).ljust(size) for text, size in zip(texts, padded_sizes.tolist())
    ).lower()
    starts = np.repeat(
        np.cumsum(padded_sizes) - padded_sizes, window_counts
    ) + _STRIDE * concat_ranges(0, window_counts)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(data, np.uint8), WINDOW_BYTES
    )[starts]
    return windows, np.repeat(np.arange(len(texts)), window_counts)


@dataclass(frozen=True)
class ByteNetwork:
    """Network weights. All filters are stored in one matrix, with narrower ones zero-padded to the maximum width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        batches = np.array_split(windows, len(windows) // _INFERENCE_BATCH_SIZE + 1)
        return self._classify(
            np.concatenate([self._pool(self._patches(batch)) for batch in batches])
        )[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Return gradients of the mean cross-entropy. Max pooling backpropagates only to each filter's argmax."""
        patches = self._patches(windows)
        activations = patches @ self.filters
        max_positions = activations.argmax(axis=0)
        features, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (features > 0)
        window_indices = np.arange(len(windows))[:, None]
        grad_filters = (
            np.einsum("wfk,wf->kf", patches[max_positions, window_indices], grad_pooled)
            * _filter_mask()
        )
        input_bytes = windows[
            window_indices[:, :, None],
            max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH),
        ].ravel()
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        grad_embeddings = np.stack(
            [np.bincount(input_bytes, column, 256) for column in grad_inputs.T], axis=1
        )
        return ByteNetwork(
            grad_embeddings,
            grad_filters,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the embedded convolution patches as a view indexed by (position, window)."""
        embedded = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        patches = np.lib.stride_tricks.sliding_window_view(
            embedded, _MAX_FILTER_WIDTH * _EMBEDDING_DIM, axis=1
        )
        return patches[:, ::_EMBEDDING_DIM].swapaxes(0, 1)

    def _pool(self, patches: np.ndarray) -> np.ndarray:
        """Max-pool each filter's activations. Iterating by position keeps the running maximum in the CPU cache."""
        pooled = patches[0] @ self.filters
        for position_patches in patches[1:]:
            np.maximum(pooled, position_patches @ self.filters, out=pooled)
        return pooled

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def init_network(class_count: int, rng: np.random.Generator) -> ByteNetwork:
    mask = _filter_mask()
    weights = (
        rng.normal(0, 0.5, (256, _EMBEDDING_DIM)),
        rng.normal(0, 0.2, mask.shape) * mask,
        np.zeros(mask.shape[1]),
        rng.normal(0, 0.1, (mask.shape[1], class_count)),
        np.zeros(class_count),
    )
    return ByteNetwork(*(array.astype(np.float32) for array in weights))


def train_network(
    windows: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train with Adam on class-balanced batches. About half the windows are truncated to simulate short texts."""
    rng = np.random.default_rng(seed)
    network = init_network(labels.max() + 1, rng)
    params = list(vars(network).values())
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(windows),
        (steps, _TRAINING_BATCH_SIZE),
        p=sample_weights / sample_weights.sum(),
    )
    for step, indices in enumerate(batches, 1):
        lengths = np.where(
            rng.random(len(indices)) < 0.5,
            rng.integers(10, 48, len(indices)),
            WINDOW_BYTES,
        )
        batch = np.where(
            np.arange(WINDOW_BYTES) < lengths[:, None], windows[indices], _PAD_BYTE
        )
        grads = vars(network.gradients(batch, labels[indices])).values()
        learning_rate = _PEAK_LEARNING_RATE * (1 - (step - 1) / steps)
        for param, m, v, grad in zip(params, first_moments, second_moments, grads):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= (
                learning_rate
                * (m / (1 - 0.9**step))
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )
    return network


def _filter_mask() -> np.ndarray:
    input_sizes = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH) * _EMBEDDING_DIM
    return np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None] < input_sizes
