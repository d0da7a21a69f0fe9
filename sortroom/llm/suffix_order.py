"""Task-local suffix arrays, longest previous factors and minimizer-based suffix partitioning."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sortroom.llm import batches

RANKED_BYTES = 8

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << 24) - 1)
_SUFFIXES_PER_BATCH = 1 << 15


def split_into_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, depth: int, window_size: int
) -> tuple[np.ndarray, ...]:
    """Group consecutive suffixes of at least `depth` bytes into runs that share an anchor.

    A suffix's anchor is its minimizer: the position, among its first `window_size`, whose next
    `RANKED_BYTES` bytes have the lowest hash. It depends only on content, so suffixes with the same
    first `depth` bytes have it at the same relative offset. Returns each run's text index, its
    start and anchor offsets in `data`, and its suffix count.
    """
    n_suffixes = len(data) - depth + 1
    if n_suffixes <= 0:
        return (np.empty(0, np.int64),) * 4
    padded = np.append(data, np.zeros(RANKED_BYTES, np.uint8))
    ngrams = np.ndarray(len(data), "<u8", padded, strides=(1,))
    starts, anchors = [], []
    for batch_start in range(0, n_suffixes, _SUFFIXES_PER_BATCH):
        n_positions = (
            min(_SUFFIXES_PER_BATCH, n_suffixes - batch_start) + window_size - 1
        )
        hashes = ngrams[batch_start : batch_start + n_positions] * _ODD_MULTIPLIER
        minimizers = _sliding_window_min(
            hashes & ~_POSITION_MASK | np.arange(n_positions, dtype=np.uint64),
            window_size,
        )
        change_idx = np.flatnonzero(batches.run_start_mask(minimizers))
        starts.append(batch_start + change_idx)
        anchors.append(
            batch_start + (minimizers[change_idx] & _POSITION_MASK).astype(np.int64)
        )
    anchors = np.concatenate(anchors)
    is_run_start = batches.run_start_mask(anchors)
    anchors = anchors[is_run_start]
    bounds = np.append(np.concatenate(starts)[is_run_start], n_suffixes)

    # Runs were computed on the concatenated texts. Clip them so no prefix crosses a text boundary.
    eligible_texts = np.flatnonzero(np.diff(offsets) >= depth)
    begin = offsets[eligible_texts]
    end = offsets[eligible_texts + 1] - depth + 1
    first_run = np.searchsorted(bounds, begin, "right") - 1
    n_runs = np.searchsorted(bounds, end) - first_run
    run_idx = batches.concat_ranges(first_run, n_runs)
    text_idx = batches.lengths_to_run_ids(n_runs)
    start = np.maximum(bounds[run_idx], begin[text_idx])
    return (
        eligible_texts[text_idx],
        start,
        anchors[run_idx],
        np.minimum(bounds[run_idx + 1], end[text_idx]) - start,
    )


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each suffix's longest common prefix (LCP) with any suffix listed earlier in `starts`.

    Returns the match lengths, capped at `depth`, and the indices of the earlier suffixes. The best
    match is the nearest earlier suffix to the left or right in the suffix array.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"V{depth}").ravel(), kind="stable")
    prefixes = prefixes[suffix_array]
    mismatches = prefixes[1:] != prefixes[:-1]
    lcp = mismatches.argmax(axis=1)
    lcp[(lcp == 0) & ~mismatches[:, 0]] = depth

    left_length, left_source = _find_previous_smaller(suffix_array, lcp)
    right_length, right_source = _find_previous_smaller(suffix_array[::-1], lcp[::-1])
    source = np.where(left_length >= right_length, left_source, right_source)
    return np.maximum(left_length, right_length), source


def _find_previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's LCP length with its previous smaller value, along with that value.

    `lcp` holds the LCP lengths of adjacent entries. Uses vectorised pointer jumping, tracking the
    minimum LCP over the entries each pointer skips. Results are indexed by suffix.
    """
    positions = np.append(suffix_array, -1)
    pointer = np.arange(len(suffix_array)) - 1
    min_lcp = np.append(0, lcp)
    pending = np.flatnonzero(positions[pointer] > suffix_array)
    while len(pending):
        min_lcp[pending] = np.minimum(min_lcp[pending], min_lcp[pointer[pending]])
        pointer[pending] = pointer[pointer[pending]]
        pending = pending[positions[pointer[pending]] > positions[pending]]
    length = np.empty_like(min_lcp)
    source = np.empty_like(pointer)
    length[suffix_array], source[suffix_array] = min_lcp, positions[pointer]
    return length, source


def _sliding_window_min(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
