"""A small byte-level convolutional text classifier with backpropagation, in NumPy.

Bytes are embedded and convolved with learned filters. The text is split into chunks that overlap
by the filter width minus one byte, so every window is evaluated once. Each filter is max-pooled
within each chunk; the mean and maximum over the chunks then feed one logistic unit. The mean
captures how much of a text matches a pattern, and the maximum whether any of it does.

The filters are too narrow to detect repeated words, so bytes that repeat recently seen text get
separate embeddings.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from sortroom.llm import batches

CHUNK_WINDOWS = 64
FILTER_BYTES = 5
N_FILTERS = 32
EMBEDDING_SIZE = 8
# A byte is a repeat if the eight bytes starting there also start at most this many bytes earlier.
REPEAT_LOOKBACK = 24

# This byte never occurs in UTF-8, so it marks text boundaries for the filters.
_PADDING = 0xFF
_CHUNKS_PER_BATCH = 32
_BYTES_PER_BATCH = 1 << 15

Weights = dict[str, np.ndarray]


def init_weights(seed: int) -> Weights:
    """Initialize random embeddings and filters and a zero output layer, so all texts score 0.5."""
    rng = np.random.default_rng(seed)
    shape = (FILTER_BYTES, EMBEDDING_SIZE, N_FILTERS)
    return {
        "embedding": rng.normal(0, 0.3, (512, EMBEDDING_SIZE)),
        "filters": rng.normal(0, (FILTER_BYTES * EMBEDDING_SIZE) ** -0.5, shape),
        "filter_bias": np.zeros(N_FILTERS),
        "output": np.zeros(2 * N_FILTERS),
        "output_bias": np.zeros(1),
    }


class ForwardPass:
    """A forward pass over a batch of texts. `probabilities` holds the predictions."""

    def __init__(self, weights: Weights, texts: pa.Array):
        self._weights = weights
        self._chunks, self._n_chunks = _chunks(texts)
        # Precompute each byte's response per filter and window position, so convolving is a lookup.
        self._responses = (weights["embedding"] @ weights["filters"]).astype(np.float32)
        chunk_maxima = np.concatenate(
            [windows.max(axis=0) for windows in self._convolve()]
        )
        self._pooled = np.maximum(chunk_maxima + weights["filter_bias"], 0)
        self._firsts = batches.lengths_to_offsets(self._n_chunks)[:-1]
        means = np.add.reduceat(self._pooled, self._firsts) / self._n_chunks[:, None]
        self._features = np.hstack(
            [means, np.maximum.reduceat(self._pooled, self._firsts)]
        )
        logits = (self._features * weights["output"]).sum(axis=1) + weights[
            "output_bias"
        ]
        self.probabilities = np.exp(-np.logaddexp(0, -logits))

    def gradient(self, labels: np.ndarray) -> Weights:
        """Return the mean log loss gradient, backpropagated through each pool's argmax window."""
        grad_logits = (self.probabilities - labels) / len(labels)
        text_ids = batches.lengths_to_run_ids(self._n_chunks)
        mean_weights, max_weights = np.split(self._weights["output"], 2)
        is_max = self._pooled == self._features[text_ids, N_FILTERS:]
        max_share = is_max / np.add.reduceat(is_max, self._firsts, dtype=int)[text_ids]
        grad_maxima = (
            mean_weights / self._n_chunks[text_ids, None] + max_weights * max_share
        )
        grad_maxima *= grad_logits[text_ids, None] * (self._pooled > 0)

        argmax_windows = np.concatenate(
            [windows.argmax(axis=0) for windows in self._convolve()]
        )
        grad_responses = np.zeros(self._responses.shape)
        for offset in range(FILTER_BYTES):
            argmax_symbols = np.take_along_axis(
                self._chunks, argmax_windows + offset, axis=1
            )
            np.add.at(
                grad_responses[offset],
                (argmax_symbols, np.arange(N_FILTERS)),
                grad_maxima,
            )
        return {
            "embedding": (
                grad_responses @ self._weights["filters"].transpose(0, 2, 1)
            ).sum(axis=0),
            "filters": self._weights["embedding"].T @ grad_responses,
            "filter_bias": grad_maxima.sum(axis=0),
            "output": grad_logits @ self._features,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _convolve(self) -> Iterable[np.ndarray]:
        """Yield convolution outputs of shape (window, chunk, filter) for each batch of chunks."""
        for start in range(0, len(self._chunks), _CHUNKS_PER_BATCH):
            columns = self._chunks[start : start + _CHUNKS_PER_BATCH].T.astype(
                np.intp, order="C"
            )
            windows = self._responses[0].take(columns[:CHUNK_WINDOWS], axis=0)
            for offset in range(1, FILTER_BYTES):
                windows += self._responses[offset].take(
                    columns[offset:][:CHUNK_WINDOWS], axis=0
                )
            yield windows


def descend(
    weights: Weights,
    minibatches: Iterable[tuple[pa.Array, np.ndarray]],
    learning_rate: float,
) -> Weights:
    """Run one Adam step per minibatch of texts and labels, and return the updated weights."""
    weights = dict(weights)
    exp_avg = dict.fromkeys(weights, 0.0)
    exp_avg_sq = dict.fromkeys(weights, 0.0)
    for step, (texts, labels) in enumerate(minibatches, 1):
        for name, grad in ForwardPass(weights, texts).gradient(labels).items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * grad
            exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * grad**2
            scale = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-4
            weights[name] = (
                weights[name] - learning_rate * exp_avg[name] / (1 - 0.9**step) / scale
            )
    return weights


def _chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlapping chunks of all texts as symbol rows, and the chunk count per text."""
    data, offsets = batches.to_byte_buffers(texts)
    overlap = FILTER_BYTES - 1
    n_chunks = -(-(np.diff(offsets) + overlap) // CHUNK_WINDOWS)
    # A padding chunk after each text keeps repeat detection from crossing text boundaries.
    chunk_offsets = batches.lengths_to_offsets(n_chunks + 1)
    starts = chunk_offsets * CHUNK_WINDOWS + overlap
    padded = np.full(starts[-1], _PADDING, np.uint8)
    for start, src_start, src_end in zip(starts, offsets, offsets[1:]):
        padded[start : start + src_end - src_start] = data[src_start:src_end]
    symbols = padded + np.uint16(256) * _find_repeats(padded)
    chunks = sliding_window_view(symbols, CHUNK_WINDOWS + overlap)[::CHUNK_WINDOWS]
    return chunks[batches.concat_ranges(chunk_offsets[:-1], n_chunks)], n_chunks


def _find_repeats(padded: np.ndarray) -> np.ndarray:
    byte_8grams = np.ndarray(len(padded) - 7, np.uint64, padded, strides=(1,))
    is_repeat = np.zeros(len(padded), bool)
    for start in range(0, len(byte_8grams), _BYTES_PER_BATCH):
        block = byte_8grams[start : start + _BYTES_PER_BATCH + REPEAT_LOOKBACK].copy()
        for lag in range(1, REPEAT_LOOKBACK + 1):
            is_repeat[start + lag : start + len(block)] |= block[lag:] == block[:-lag]
    return is_repeat & (padded != _PADDING)
