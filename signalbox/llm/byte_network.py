"""A small byte-level convolutional text classifier, implemented in numpy.

Each text is split into overlapping chunks that cover all of it. Learned filters are convolved over
each chunk's bytes and max-pooled, and a hidden layer maps the pooled features to the chunk's logit.
The mean logit gives the text's probability, so every part of the text contributes to the score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from signalbox.llm.text_arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    encode_texts,
)

CHUNK_BYTES = 256
CHUNK_STRIDE = 240
FILTER_WIDTH = 4
NUM_FILTERS = 32
HIDDEN_UNITS = 24
# This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF
_CHUNK_BATCH_SIZE = 16


def chunk_texts(texts: pa.Array) -> RaggedArray:
    """Split texts into byte chunks, aligning the last to the text's end and padding short texts."""
    data, offsets = encode_texts(texts)
    lengths = np.diff(offsets) - 1
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = 1 - last_start // -CHUNK_STRIDE
    starts = np.minimum(
        concat_ranges(0, chunk_counts) * CHUNK_STRIDE,
        np.repeat(last_start, chunk_counts),
    )
    windows = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)
    chunks = windows[starts + np.repeat(offsets[:-1], chunk_counts)]
    chunks[np.arange(CHUNK_BYTES) >= np.repeat(lengths, chunk_counts)[:, None]] = (
        PADDING_BYTE
    )
    return RaggedArray(chunks, sizes_to_offsets(chunk_counts))


class ByteCNN(NamedTuple):
    """Model weights. ``filters[k, b]`` holds each filter's weight for byte ``b`` at offset ``k``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteCNN:
        """Initialize with random weights and a zero output layer, so every text scores 0.5."""
        weights = (
            rng.normal(0, 0.3, (FILTER_WIDTH, 256, NUM_FILTERS)),
            rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS + 1, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Predict the probability of label 1 for each text, given the output of `chunk_texts`."""
        pooled = [
            self._responses(texts.values[start : start + _CHUNK_BATCH_SIZE]).max(axis=0)
            for start in range(0, len(texts.values), _CHUNK_BATCH_SIZE)
        ]
        return self._combine(texts, np.concatenate(pooled))[-1]

    def gradient(self, texts: RaggedArray, labels: np.ndarray) -> ByteCNN:
        """Compute the mean log loss gradient. Only windows selected by max pooling contribute."""
        feature_maps = self._responses(texts.values)
        inputs, hidden, probabilities = self._combine(texts, feature_maps.max(axis=0))
        d_logits = np.repeat(
            (probabilities - labels) / texts.sizes / len(labels), texts.sizes
        )
        d_hidden = np.outer(d_logits, self.output) * (hidden > 0)
        d_pooled = (d_hidden @ self.hidden[:NUM_FILTERS].T).ravel()
        max_positions = feature_maps.argmax(axis=0)
        d_filters = []
        for offset in range(FILTER_WIDTH):
            input_bytes = np.take_along_axis(
                texts.values, max_positions + offset, axis=1
            ).astype(np.intp)
            flat_indices = (input_bytes * NUM_FILTERS + np.arange(NUM_FILTERS)).ravel()
            d_filters.append(
                np.bincount(flat_indices, d_pooled, 256 * NUM_FILTERS).reshape(
                    256, NUM_FILTERS
                )
            )
        return ByteCNN(
            np.stack(d_filters),
            inputs.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ hidden,
            d_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Convolve to shape (position, chunk, filter). On one-hot bytes this sums weight rows."""
        by_position = chunks.T.astype(np.intp, order="C")
        num_positions = CHUNK_BYTES - FILTER_WIDTH + 1
        feature_maps = self.filters[0].take(by_position[:num_positions], axis=0)
        for offset in range(1, FILTER_WIDTH):
            feature_maps += self.filters[offset].take(
                by_position[offset : offset + num_positions], axis=0
            )
        return feature_maps

    def _combine(
        self, texts: RaggedArray, pooled: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        # Max pooling gives lower values on short texts, so include the length as a feature.
        chunk_lengths = np.count_nonzero(texts.values != PADDING_BYTE, axis=1)
        inputs = np.column_stack(
            [pooled - 1, np.log((chunk_lengths + 1) / CHUNK_BYTES)]
        )
        hidden = np.maximum(inputs @ self.hidden + self.hidden_bias, 0)
        logits = np.add.reduceat(hidden @ self.output, texts.bounds[:-1]) / texts.sizes
        return inputs, hidden, 0.5 + 0.5 * np.tanh((logits + self.output_bias) / 2)


def train(
    texts: RaggedArray, labels: np.ndarray, steps: int, batch_size: int, seed: int
) -> ByteCNN:
    """Train with Adam (Kingma and Ba, 2015). Return an untrained model if there are no examples."""
    rng = np.random.default_rng(seed)
    model = ByteCNN.untrained(rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1 if len(labels) else 0):
        indices = rng.integers(len(labels), size=batch_size)
        sizes = texts.sizes[indices]
        batch = RaggedArray(
            texts.values[concat_ranges(texts.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )
        learning_rate = (
            0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        grads = model.gradient(batch, labels[indices])
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
