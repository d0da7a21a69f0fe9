"""Task-local embedding helpers: L2 normalization and int8 quantization."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sortroom.llm import batches


def group_by_length(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Split a batch into batches whose vectors, or quantized codes, have the same length."""
    length_fn = (
        pc.binary_length
        if pa.types.is_binary(batch[column].type)
        else pc.list_value_length
    )
    lengths = length_fn(batch[column])
    return (batch.filter(pc.equal(lengths, length)) for length in lengths.unique())


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale finite, non-zero vectors to unit length without overflow or underflow."""
    scaled = _scale_by_max_abs(to_matrix(vectors))
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def encode(vectors: pa.Array) -> pa.Array:
    """Quantize finite, non-zero vectors to int8 codes, each with a maximum magnitude of 127."""
    codes = np.rint(127 * _scale_by_max_abs(to_matrix(vectors))).astype(np.int8)
    return batches.from_byte_buffers(
        codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
    )


def decode(codes: pa.Array) -> np.ndarray:
    """Dequantize equal-length int8 codes to float32 unit vectors."""
    matrix = (
        batches.to_byte_buffers(codes)[0]
        .view(np.int8)
        .reshape(len(codes), -1)
        .astype(np.float32)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _scale_by_max_abs(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.abs(matrix).max(axis=1, keepdims=True)
