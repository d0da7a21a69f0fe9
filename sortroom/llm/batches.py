"""Vectorized helpers for processing batches of texts within a task, with bounded memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most `limit`, or one oversized element."""
    cumulative_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative_weights):
        offset = cumulative_weights[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(cumulative_weights, offset + limit, "right"))
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most `max_bytes` of `text`, or one oversized row."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = to_byte_buffers(batch["text"])
            for row_slice in slice_by_weight(np.diff(offsets), max_bytes):
                yield batch[row_slice]


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and value offsets of a string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offsets. Inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_word_byte_mask(separators: bytes) -> np.ndarray:
    """Return a mask over all 256 byte values that is true for non-separators."""
    return ~np.isin(np.arange(256), list(separators))


def split_words(
    texts: pa.Array, word_byte_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize the texts into maximal runs of word bytes.

    Returns the distinct words as binary values, the dictionary index of each token, and each
    text's offset into the token sequence.
    """
    data, offsets = to_byte_buffers(texts)
    is_word_byte = word_byte_mask[data]
    follows_word_byte = np.zeros(len(data) + 1, bool)
    follows_word_byte[1:] = is_word_byte
    follows_word_byte[offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    word_data = data[is_word_byte]
    words = from_byte_buffers(
        word_data,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_data)),
    )
    encoded = words.dictionary_encode()
    text_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return encoded.dictionary, encoded.indices.to_numpy(), text_offsets


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run ID of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sum_by_index(
    indexes: np.ndarray, counts: np.ndarray, min_length: int = 0
) -> np.ndarray:
    """Sum the counts by zero-based index into an array of at least `min_length` elements."""
    return np.bincount(indexes, counts, min_length).astype(np.int64)


def to_single_row_list(values: pa.Array | np.ndarray) -> pa.Array:
    """Wrap the values in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)
