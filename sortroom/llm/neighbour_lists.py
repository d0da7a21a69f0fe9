"""Per-task NN-descent steps: generate candidate neighbours within small groups and merge them.

A neighbour's *score* is its cosine similarity, unless it is *near*, i.e. similar enough to be a
candidate link. Near neighbours outrank all others and are ordered by a hash of the pair. A list too
small to hold them all is therefore an unbiased sample, and is not confined to the very closest.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sortroom.llm import batches, vectors

NEIGHBOUR_LISTS_SCHEMA = (
    "node bigint, others array<bigint>, scores array<float>, are_new array<boolean>"
)
NEAR_SCORE = 2.0

_CELLS_PER_BATCH = 1 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _Edges(NamedTuple):
    node: np.ndarray
    other: np.ndarray
    score: np.ndarray
    is_new: np.ndarray

    @classmethod
    def of(cls, lists: pa.RecordBatch) -> "_Edges":
        nodes = np.repeat(lists["node"].to_numpy(), lists["others"].value_lengths())
        return cls(
            nodes, *(np.asarray(column.flatten()) for column in lists.columns[1:])
        )

    def take(self, selection: np.ndarray) -> "_Edges":
        return _Edges(*(column[selection] for column in self))

    def as_lists(self) -> pa.RecordBatch:
        starts = np.flatnonzero(batches.run_start_mask(self.node))
        offsets = np.append(starts, len(self.node))
        lists = (pa.ListArray.from_arrays(offsets, column) for column in self[1:])
        return pa.record_batch(
            [self.node[starts], *lists], ["node", "others", "scores", "are_new"]
        )


@dataclass(frozen=True)
class NeighbourListConfig:
    """List capacity starts at `size` and doubles up to `max_size` while near neighbours fill it."""

    size: int
    max_size: int
    near_cosine: float

    def propose(
        self, members: pa.RecordBatch, group_starts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield each member's top neighbours within its group, given each group's first row index.

        Members have a `node`, its encoded vector `code`, whether it `is_new` to the group, and a
        threshold `bar` that scores must exceed. Pairs of old members were already compared and are
        skipped.
        """
        group_sizes = np.diff(group_starts, append=members.num_rows)
        code_lengths = np.diff(batches.to_byte_buffers(members["code"])[1])[
            group_starts
        ]
        for group_size, code_length in set(
            zip(group_sizes.tolist(), code_lengths.tolist())
        ):
            matching_starts = group_starts[
                (group_sizes == group_size) & (code_lengths == code_length)
            ]
            groups_per_batch = max(
                1, _CELLS_PER_BATCH // (group_size * max(group_size, code_length))
            )
            for offset in range(0, len(matching_starts), groups_per_batch):
                rows = matching_starts[
                    offset : offset + groups_per_batch, None
                ] + np.arange(group_size)
                yield self._best(
                    self._compare(members.take(rows.ravel()), group_size)
                ).as_lists()

    def merge(self, sorted_lists: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge neighbour lists into one list per node. The input must be sorted by node."""
        pending = []
        for batch in sorted_lists:
            merged = self._best(
                _Edges.of(pa.concat_batches([*pending, batch]))
            ).as_lists()
            pending = [merged[-1:].cast(batch.schema)]
            yield merged[:-1]
        yield from (last.cast(merged.schema) for last in pending)

    def _compare(self, members: pa.RecordBatch, group_size: int) -> _Edges:
        nodes, is_new, threshold = (
            np.asarray(members[name]).reshape(-1, group_size, 1)
            for name in ("node", "is_new", "bar")
        )
        unit_vectors = vectors.decode(members["code"]).reshape(
            len(nodes), group_size, -1
        )
        scores = unit_vectors @ unit_vectors.mT
        scores[(nodes == nodes.mT) | ~(is_new | is_new.mT)] = -np.inf
        group, src, dst = near = np.nonzero(scores >= self.near_cosine)
        scores[near] = NEAR_SCORE + _hash_pair_to_uniform(
            nodes[group, src, 0], nodes[group, dst, 0]
        )

        sorted_scores = np.sort(scores, axis=2)
        size_cutoff, max_size_cutoff = (
            sorted_scores[..., [-min(n, group_size)]]
            for n in (self.size, self.max_size)
        )
        cutoff = np.maximum(np.minimum(size_cutoff, NEAR_SCORE), max_size_cutoff)
        group, src, dst = selected = np.nonzero(
            (scores >= cutoff) & (scores > threshold)
        )
        pairs = nodes[group, src, 0], nodes[group, dst, 0]
        return _Edges(*pairs, scores[selected], np.ones(len(group), bool))

    def _best(self, edges: _Edges) -> _Edges:
        """Keep each node's top distinct edges by descending score. Existing neighbours stay old."""
        edges = edges.take(np.lexsort((edges.is_new, edges.other, edges.node)))
        edges = edges.take(
            batches.run_start_mask(edges.node) | batches.run_start_mask(edges.other)
        )
        edges = edges.take(np.lexsort((-edges.score, edges.node)))
        node_idx = np.cumsum(batches.run_start_mask(edges.node)) - 1
        n_near = batches.sum_by_index(node_idx, edges.score >= NEAR_SCORE)
        n_doublings = np.frexp(n_near // self.size)[1]
        capacity = np.minimum(self.size << n_doublings, self.max_size)
        return edges.take(
            batches.concat_ranges(0, np.bincount(node_idx)) < capacity[node_idx]
        )


def _hash_pair_to_uniform(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Hash each node pair to a deterministic pseudo-random number between 0 and 1."""
    mixed = src.view(np.uint64) * _ODD_MULTIPLIER + dst.view(np.uint64)
    return (mixed ^ mixed >> 29) * _ODD_MULTIPLIER / 2.0**64
