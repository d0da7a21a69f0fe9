"""Shingling, circulant MinHash LSH bands, and exact Jaccard clustering within a block of sets."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from sortroom.llm import batches
from sortroom.llm.documents import WHITE_SPACE

UNIVERSE_BITS = 20

_WORD_BYTES = batches.build_word_byte_mask(WHITE_SPACE.encode())
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 256
_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their shingle sets have a Jaccard similarity of `percent` or more.

    The number of bands is chosen so that a pair exactly at the threshold shares no band with
    probability at most `miss_chance`. This false negative rate drops steeply as similarity rises.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 7
    miss_chance: float = 1e-6
    seed: int = 0

    @property
    def n_bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct `width`-word shingles.

    A text with fewer words has a single shingle, and a text with no words has none.
    """
    words, word_ids, text_offsets = batches.split_words(
        pc.ascii_lower(texts), _WORD_BYTES
    )
    vocabulary = words.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(words)
    )[word_ids]

    # Zero-pad each text so that a short one still fills a shingle.
    padded = np.insert(hashes, np.repeat(text_offsets[1:], width), 0)
    n_windows = len(padded) - width + 1
    window_hashes = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        window_hashes = (
            window_hashes * _ODD_MULTIPLIER + padded[shift : shift + n_windows]
        )

    for text_idx, (offset, n_words) in enumerate(
        zip(text_offsets, np.diff(text_offsets))
    ):
        start = offset + text_idx * width
        shingles = np.sort(
            window_hashes[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        yield shingles[batches.run_start_mask(shingles)]


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022): computes a full signature from only two permutations.

    The first permutes the set's elements over the universe. Coordinate k is the set's minimum under
    the second, circularly shifted by k positions. An element's values for all coordinates are
    therefore contiguous in memory and can be looked up rather than computed.
    """

    def __init__(self, similarity: SimilarityConfig):
        rng = np.random.default_rng(similarity.seed)
        self._shape = (similarity.n_bands, similarity.band_rows)
        n_coordinates = math.prod(self._shape)
        self.scatter = rng.permutation(1 << UNIVERSE_BITS).astype(np.uint32)
        self.circulant = rng.permutation(1 << UNIVERSE_BITS).astype(np.uint32)
        wrapped = np.concatenate([self.circulant, self.circulant[: n_coordinates - 1]])
        self._shifts = sliding_window_view(wrapped, n_coordinates)
        self._weights = rng.integers(1 << 64, size=self._shape, dtype=np.uint64)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty set."""
        elements = self.scatter[shingles >> np.uint64(64 - UNIVERSE_BITS)]
        minima = self._shifts[elements[0]].copy()
        for start in range(0, len(elements), _SHINGLES_PER_BATCH):
            values = self._shifts[elements[start : start + _SHINGLES_PER_BATCH]]
            np.minimum(minima, values.min(axis=0), out=minima)
        return minima

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per signature band, or no keys for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        rows = self.signature(shingles).reshape(self._shape) + 1
        return (rows * self._weights).sum(axis=1).view(np.int64)


def cluster_similar_sets(sets: Sequence[np.ndarray], percent: int) -> np.ndarray:
    """Label each set with the lowest index in its connected component, using exact Jaccard."""
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _count_intersections(sets, sizes)
    adjacency = 100 * intersections >= percent * (
        sizes[:, None] + sizes - intersections
    )
    labels = np.arange(len(sets), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _count_intersections(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shared shingles."""
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs > 1
    rows = batches.lengths_to_run_ids(sizes)[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    n_columns = int(is_shared.sum())
    chunk_size = max(1, min(n_columns, _MATRIX_CELLS // len(sets)))
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((len(sets), chunk_size), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
