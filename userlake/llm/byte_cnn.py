"""A byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. A convolution, max pooling and a hidden layer produce a logit
per chunk, and the logit of the text is the mean over all of its chunks.
"""

from typing import NamedTuple

import numpy as np

from userlake.llm.adam import minimise
from userlake.llm.arrays import sizes_to_offsets, concat_ranges

CHUNK_BYTES = 64
CHUNK_STRIDE = 48
FILTER_BYTES = 4

_FILTERS = 32
_HIDDEN_UNITS = 32
# The token id after the 256 byte values, used to pad texts shorter than one chunk.
_PADDING = 256
_POSITIONS = CHUNK_BYTES - FILTER_BYTES + 1

# Small enough for a batch's activations to fit in the CPU cache.
_CHUNKS_PER_BATCH = 48
_TEXTS_PER_STEP, _CHUNKS_PER_STEP_AND_TEXT = 48, 4


def count_chunks(lengths: np.ndarray) -> np.ndarray:
    """Return the number of chunks for each text length. An empty text has one chunk."""
    return -(-np.maximum(lengths - CHUNK_BYTES, 0) // CHUNK_STRIDE) + 1


def extract_chunks(
    data: np.ndarray,
    offsets: np.ndarray,
    text_indices: np.ndarray,
    chunk_indices: np.ndarray,
) -> np.ndarray:
    """Return chunk ``chunk_indices[i]`` of text ``text_indices[i]`` as row ``i``. Last chunks end at the text's end."""
    text_starts = offsets[text_indices]
    text_ends = offsets[text_indices + 1]
    chunk_starts = np.maximum(
        np.minimum(text_starts + chunk_indices * CHUNK_STRIDE, text_ends - CHUNK_BYTES),
        text_starts,
    )
    positions = chunk_starts[:, None] + np.arange(CHUNK_BYTES)
    in_bounds = positions < text_ends[:, None]
    chunks = np.full(positions.shape, _PADDING, np.uint16)
    chunks[in_bounds] = data[positions[in_bounds]]
    return chunks


class ByteCNN(NamedTuple):
    """Model weights. ``filters[k, b]`` holds each filter's weight for byte ``b`` at window offset ``k``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 0) -> "ByteCNN":
        """Initialize a network that predicts probability 0.5 for every text."""
        rng = np.random.default_rng(seed)
        weights = (
            rng.normal(0, 0.1, (FILTER_BYTES, _PADDING + 1, _FILTERS)),
            rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN_UNITS)),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the class 1 probability of each text delimited by ``offsets`` in ``data``, using all its chunks."""
        chunk_counts = count_chunks(np.diff(offsets))
        text_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        chunk_indices = concat_ranges(0, chunk_counts)
        chunk_logits = np.empty(len(text_indices))
        for start in range(0, len(text_indices), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            pooled = self._convolve(
                extract_chunks(data, offsets, text_indices[batch], chunk_indices[batch])
            ).max(axis=0)
            chunk_logits[batch] = self._units(pooled.astype(np.float64)) @ self.output
        return _sigmoid(
            np.bincount(text_indices, chunk_logits, len(chunk_counts)) / chunk_counts
            + self.output_bias
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteCNN":
        """Compute the gradient of the mean log loss. ``chunks`` has the same number of consecutive rows per label."""
        chunks_per_text = len(chunks) // len(labels)
        activations = self._convolve(chunks)
        pooled = activations.max(axis=0)
        hidden_out = self._units(pooled)
        logits = (hidden_out @ self.output).reshape(-1, chunks_per_text).mean(
            axis=1
        ) + self.output_bias

        grad_logits = np.repeat(
            (_sigmoid(logits) - labels) / len(chunks), chunks_per_text
        )
        grad_hidden = np.outer(grad_logits, self.output) * (1 - hidden_out * hidden_out)
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()
        # Max pooling propagates the gradient only to the window with the highest activation.
        max_positions = (activations == pooled).argmax(axis=0)
        grad_filters = np.empty_like(self.filters)
        for offset, grad_table in enumerate(grad_filters):
            flat_indices = np.take_along_axis(
                chunks, max_positions + offset, axis=1
            ) * _FILTERS + np.arange(_FILTERS)
            grad_table[:] = np.bincount(
                flat_indices.ravel(), grad_pooled, grad_table.size
            ).reshape(grad_table.shape)
        return ByteCNN(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ hidden_out,
            grad_logits.sum(keepdims=True),
        )

    def train(
        self, examples: list[np.ndarray], labels: np.ndarray, steps: int, seed: int = 0
    ) -> None:
        """Fit the weights in place on pre-chunked texts, using class-balanced mini-batches."""
        rng = np.random.default_rng(seed)
        chunks = np.concatenate(examples)
        offsets = sizes_to_offsets([len(example) for example in examples])
        indices_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]

        def compute_batch_gradients() -> ByteCNN:
            text_indices = np.concatenate(
                [
                    rng.choice(indices, _TEXTS_PER_STEP // 2)
                    for indices in indices_by_class
                ]
            )
            chunk_to_text = np.repeat(text_indices, _CHUNKS_PER_STEP_AND_TEXT)
            return self.gradients(
                chunks[
                    rng.integers(offsets[chunk_to_text], offsets[chunk_to_text + 1])
                ],
                labels[text_indices],
            )

        minimise(self, compute_batch_gradients, steps, rate=0.02)

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return activations shaped (position, chunk, filter). Convolving one-hot bytes is a sum of table lookups."""
        token_ids = chunks.T.astype(np.intp, order="C")
        activations = self.filters[0].take(token_ids[:_POSITIONS], axis=0)
        for offset in range(1, FILTER_BYTES):
            activations += self.filters[offset].take(
                token_ids[offset : offset + _POSITIONS], axis=0
            )
        return activations

    def _units(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
