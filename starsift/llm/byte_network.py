"""A small byte-level convolutional network that predicts one probability for an entire text.

Each position has two features: its byte, and a flag for whether the bytes starting there occurred recently. The
flag lets narrow filters detect long-range repetition. The text is split into overlapping chunks. Each filter is
max-pooled per chunk, and the mean and maximum across chunks feed a single logistic unit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from starsift.llm.anchors import substring_hashes

FILTERS = 16
FILTER_WIDTH = 4
CHUNK_BYTES = 256
CHUNK_STRIDE = 240

_REPEAT_BYTES = 16
# Process texts in overlapping sections of this size to bound memory usage regardless of text length.
_SECTION_BYTES = 1 << 16
# Symbols 0-255 are raw bytes, 256-511 are the same bytes flagged as repeats, and 512 is padding.
_PADDING = 512
_BATCH_TEXTS = 24
_LEARNING_RATE = 0.04


class ByteNetwork(NamedTuple):
    byte_filters: np.ndarray
    echo_filters: np.ndarray
    filter_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialize random filters and an output layer that always predicts 0.88, so texts are accepted by default."""
        filters = (
            rng.normal(0, 0.05, (FILTER_WIDTH, in_channels, FILTERS))
            for in_channels in (256, 1)
        )
        return cls(*filters, np.zeros(FILTERS), np.zeros((2, FILTERS)), np.array([2.0]))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        table = self._symbol_table()
        pooled_by_text = (
            [_convolve(table, chunks).max(axis=0) for chunks in _iter_chunks(text)]
            for text in texts
        )
        return np.array(
            [self._output(np.concatenate(pooled))[0] for pooled in pooled_by_text],
            np.float64,
        )

    def gradient(self, texts: Sequence[bytes], labels: Sequence[int]) -> ByteNetwork:
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        table = self._symbol_table()
        filter_idx = np.arange(FILTERS)
        grad_table = np.zeros(table.shape)
        grad_filter_bias, grad_weights, grad_output_bias = (
            np.zeros_like(param) for param in self[2:]
        )
        for text, label in zip(texts, labels):
            chunks = np.concatenate(list(_iter_chunks(text)), axis=1)
            feature_maps = _convolve(table, chunks)
            probability, activations, features = self._output(feature_maps.max(axis=0))
            grad_logit = (probability - label) / len(texts)
            grad_output_bias += grad_logit
            grad_weights += grad_logit * features
            grad_activations = np.tile(
                grad_logit * self.output_weights[0] / len(activations),
                (len(activations), 1),
            )
            grad_activations[activations.argmax(axis=0), filter_idx] += (
                grad_logit * self.output_weights[1]
            )
            grad_pooled = grad_activations * (1 - activations**2)
            grad_filter_bias += grad_pooled.sum(axis=0)
            # Max pooling propagates the gradient only to the argmax position.
            max_idx = feature_maps.argmax(axis=0)
            chunk_idx = np.arange(len(activations))[:, None]
            for offset in range(FILTER_WIDTH):
                np.add.at(
                    grad_table[offset],
                    (chunks[max_idx + offset, chunk_idx], filter_idx),
                    grad_pooled,
                )
        grad_raw = grad_table[:, :256]
        grad_repeat = grad_table[:, 256:_PADDING]
        return ByteNetwork(
            grad_raw + grad_repeat,
            grad_repeat.sum(axis=1, keepdims=True),
            grad_filter_bias,
            grad_weights,
            grad_output_bias,
        )

    def _symbol_table(self) -> np.ndarray:
        """Build the per-symbol weight lookup table. With one-hot inputs, convolution reduces to summing its rows."""
        weights = (
            self.byte_filters,
            self.byte_filters + self.echo_filters,
            np.zeros_like(self.echo_filters),
        )
        return np.concatenate(weights, axis=1, dtype=np.float32)

    def _output(self, pooled: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        activations = np.tanh(pooled + self.filter_bias)
        features = np.stack((activations.mean(axis=0), activations.max(axis=0)))
        logit = np.vdot(features, self.output_weights) + self.output_bias[0]
        return (1 + np.tanh(logit / 2)) / 2, activations, features


def train(
    texts: Sequence[bytes], labels: Sequence[int], num_steps: int, seed: int
) -> ByteNetwork:
    """Train a network with Adam on random mini-batches, decaying the learning rate to zero."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, num_steps + 1 if texts else 0):
        batch = rng.choice(len(texts), min(_BATCH_TEXTS, len(texts)), replace=False)
        grads = network.gradient(
            [texts[index] for index in batch], [labels[index] for index in batch]
        )
        lr = _LEARNING_RATE * min(1.0, 2 * (1 - (step - 1) / num_steps))
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            # A large epsilon prevents rare bytes from getting large weights.
            param -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
            )
    return network


def _convolve(table: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Return feature maps with shape (positions, chunks, filters)."""
    num_positions = CHUNK_BYTES - FILTER_WIDTH + 1
    feature_maps = table[0].take(chunks[:num_positions], axis=0)
    for offset in range(1, FILTER_WIDTH):
        feature_maps += table[offset].take(
            chunks[offset : offset + num_positions], axis=0
        )
    return feature_maps


def _iter_chunks(text: bytes) -> Iterator[np.ndarray]:
    """Yield a (positions, chunks) symbol array per section. The last chunk is end-aligned; short sections are padded."""
    data = np.frombuffer(text, np.uint8)
    for start in _window_starts(
        len(data), _SECTION_BYTES, _SECTION_BYTES - CHUNK_BYTES
    ):
        section = data[start : start + _SECTION_BYTES]
        symbols = np.full(max(len(section), CHUNK_BYTES), _PADDING)
        symbols[: len(section)] = section
        symbols[_find_repeat_positions(section)] += 256
        yield symbols[
            np.arange(CHUNK_BYTES)[:, None]
            + _window_starts(len(symbols), CHUNK_BYTES, CHUNK_STRIDE)
        ]


def _window_starts(length: int, window_size: int, stride: int) -> np.ndarray:
    last_start = max(length - window_size, 0)
    return np.minimum(np.arange(0, last_start + stride, stride), last_start)


def _find_repeat_positions(section: np.ndarray) -> np.ndarray:
    """Return the start positions of byte n-grams that also occur earlier in the section."""
    if len(section) <= _REPEAT_BYTES:
        return np.zeros(0, int)
    hashes = substring_hashes(section, _REPEAT_BYTES).view(np.int64)
    packed_keys = np.sort(hashes & -_SECTION_BYTES | np.arange(len(hashes)))
    return (
        packed_keys[1:][(packed_keys[1:] ^ packed_keys[:-1]) & -_SECTION_BYTES == 0]
        % _SECTION_BYTES
    )
