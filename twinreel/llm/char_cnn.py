"""A small character-level CNN (based on Zhang, Zhao and LeCun, 2015) for classifying a string in context.

The layers are character embedding, convolution, ReLU, global max pooling and a linear layer that outputs the logit.
Examples are concatenated into one flat array, so they are never padded or truncated to a common length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from twinreel.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sliding_windows,
)

_KERNEL_SIZE = 5
_NUM_FILTERS = 32
_EMBEDDING_DIM = 12
# ASCII, with all non-ASCII characters mapped to the last code. Codes in the target string are offset by this size to
# distinguish them from the context.
_ALPHABET_SIZE = 128
_WINDOWS_AT_ONCE = 1 << 15

_BATCH_PER_CLASS = 24
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
# Adam's beta1 and beta2: the decay rates of the first and second moment estimates.
_MEAN_MEMORY, _SQUARE_MEMORY = 0.9, 0.999


def encode_input(before: str, value: str, after: str) -> np.ndarray:
    """Encode ``value`` and its surrounding context as network input."""
    padding = "\0" * (_KERNEL_SIZE - 1)
    code_points = np.frombuffer(
        f"{padding}{before}{value}{after}{padding}".encode("utf-32-le"), "<u4"
    )
    encoded = np.minimum(code_points, _ALPHABET_SIZE - 1).astype(np.uint8)
    encoded[len(padding) + len(before) :][: len(value)] += _ALPHABET_SIZE
    return encoded


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


class CharNet(NamedTuple):
    """The network's parameters."""

    embeddings: np.ndarray
    kernels: np.ndarray
    kernel_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def logits(self, examples: Sequence[np.ndarray]) -> np.ndarray:
        """Compute each example's logit. Windows are processed in chunks to bound activation memory at any input length."""
        pooled = np.zeros((len(examples), _NUM_FILTERS))
        windows, window_starts, example_ids = _extract_windows(examples)
        for start in range(0, len(window_starts), _WINDOWS_AT_ONCE):
            chunk = slice(start, start + _WINDOWS_AT_ONCE)
            chunk_example_ids, example_starts = np.unique(
                example_ids[chunk], return_index=True
            )
            max_activations = np.maximum.reduceat(
                self._convolved(windows[window_starts[chunk]])[1], example_starts
            )
            pooled[chunk_example_ids] = np.maximum(
                pooled[chunk_example_ids], max_activations
            )
        return pooled @ self.weights + self.bias

    def gradients(self, examples: Sequence[np.ndarray], labels: np.ndarray) -> CharNet:
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        windows, window_starts, example_ids = _extract_windows(examples)
        inputs, activations = self._convolved(windows[window_starts])
        example_starts = np.searchsorted(example_ids, np.arange(len(examples)))
        pooled = np.maximum(np.maximum.reduceat(activations, example_starts), 0)
        grad_logits = (sigmoid(pooled @ self.weights + self.bias) - labels) / len(
            examples
        )

        is_max = activations == pooled[example_ids]
        n_maxima = np.maximum(
            np.add.reduceat(is_max, example_starts, dtype=np.int64), 1
        )
        grad_conv = (
            is_max * (np.outer(grad_logits, self.weights) / n_maxima)[example_ids]
        )
        active = np.flatnonzero(is_max.any(axis=1))
        grad_conv = grad_conv[active]
        grad_embeddings = np.zeros_like(self.embeddings)
        np.add.at(
            grad_embeddings,
            windows[window_starts[active]].ravel(),
            (grad_conv @ self.kernels.T).reshape(-1, _EMBEDDING_DIM),
        )
        return CharNet(
            grad_embeddings,
            inputs[active].T @ grad_conv,
            grad_conv.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        )

    def flattened(self) -> np.ndarray:
        """Return all parameters as a single vector."""
        return np.concatenate([param.ravel() for param in self])

    def with_parameters(self, vector: np.ndarray) -> CharNet:
        """Build a network of the same shape from a parameter ``vector``. Inverse of :meth:`flattened`."""
        parts = np.split(vector, np.cumsum([param.size for param in self])[:-1])
        return CharNet(*(part.reshape(param.shape) for part, param in zip(parts, self)))

    def _convolved(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.embeddings[windows].reshape(len(windows), -1)
        return inputs, inputs @ self.kernels + self.kernel_biases


def init_network(rng: np.random.Generator) -> CharNet:
    """Initialize a network, seeding embeddings by character class so unseen characters behave like others in their class."""
    predicates = str.islower, str.isupper, str.isdigit, str.isspace
    char_classes = [
        [pred(chr(code % _ALPHABET_SIZE)) for pred in predicates]
        + [code >= _ALPHABET_SIZE]
        for code in range(256)
    ]
    embeddings = rng.normal(0, 0.1, (2 * _ALPHABET_SIZE, _EMBEDDING_DIM))
    embeddings[:, : len(predicates) + 1] += char_classes
    kernels = rng.normal(
        0,
        (_KERNEL_SIZE * _EMBEDDING_DIM) ** -0.5,
        (_KERNEL_SIZE * _EMBEDDING_DIM, _NUM_FILTERS),
    )
    return CharNet(
        embeddings,
        kernels,
        np.zeros(_NUM_FILTERS),
        rng.normal(0, _NUM_FILTERS**-0.5, _NUM_FILTERS),
        np.zeros(1),
    )


def train(
    start: CharNet,
    positives: Sequence[np.ndarray],
    negatives: Sequence[np.ndarray],
    min_steps: int,
    seed: int = 0,
) -> CharNet:
    """Train a copy of ``start`` with Adam on class-balanced batches, for at least one epoch and ``min_steps`` steps."""
    rng = np.random.default_rng(seed)
    net = CharNet(*map(np.copy, start))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in net] for _ in range(2)
    )
    labels = np.repeat([1.0, 0.0], _BATCH_PER_CLASS)
    examples_by_class = (positives, negatives)
    shape = (
        max(min_steps, math.ceil(max(map(len, examples_by_class)) / _BATCH_PER_CLASS)),
        _BATCH_PER_CLASS,
    )
    shuffled_indices = [
        np.resize(rng.permutation(len(examples)), shape)
        for examples in examples_by_class
    ]
    for step, batch_indices in enumerate(zip(*shuffled_indices), start=1):
        batch = [
            examples[i]
            for examples, indices in zip(examples_by_class, batch_indices)
            for i in indices
        ]
        for param, gradient, m, v in zip(
            net, net.gradients(batch, labels), first_moments, second_moments
        ):
            m += (1 - _MEAN_MEMORY) * (gradient - m)
            v += (1 - _SQUARE_MEMORY) * (gradient**2 - v)
            update = (
                m
                / (1 - _MEAN_MEMORY**step)
                / (np.sqrt(v / (1 - _SQUARE_MEMORY**step)) + 1e-8)
            )
            param -= _LEARNING_RATE * (update + _WEIGHT_DECAY * param)
    return net


def _extract_windows(
    examples: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sliding window view, plus the start index and example index of each window contained in a single example."""
    lengths = np.array([len(example) for example in examples], np.int64)
    counts = lengths - _KERNEL_SIZE + 1
    windows = sliding_windows(
        np.concatenate([np.empty(0, np.uint8), *examples]), _KERNEL_SIZE
    )
    return (
        windows,
        concat_ranges(lengths_to_offsets(lengths)[:-1], counts),
        offsets_to_segment_ids(lengths_to_offsets(counts)),
    )
