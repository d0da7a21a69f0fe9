"""Random forest training on sparse vectors, with a cost proportional to their stored entries.

An email contains about 1% of the terms, so only the terms present are counted. Counts for absent
terms are derived by subtraction from the node total. Rows are grouped into blocks, each with an
inverted index by term that is built once. Each pass then grows all trees by one level: tasks
compute block histograms, the histograms are shuffled by tree, and only the best splits are
collected.

Two sampling choices support this. A row's bootstrap count is derived from a hash of its key, so the
model does not depend on partitioning. All nodes on one level of a tree also share a random subset
of terms. A row visits one node per level, so it still sees a fresh subset at every split.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from sortroom.common.mllib import TreeNode
from sortroom.functions.expressions import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_DEPTH = 30

_ENTRIES_PER_BLOCK = 4 << 20
_BLOCKS_PER_SUM = 16
_SAMPLE_COUNT_BITS = 16
_MIN_GAIN = 1e-14

_BLOCKS_SCHEMA = "row_keys binary, labels binary, sizes binary, by_cell binary"
_COUNTS_SCHEMA = "tree int, n_keys int, key_steps binary, draws binary"
_SPLITS_SCHEMA = (
    "tree int, node int, cell int, gain double, left array<long>, right array<long>"
)

# Maps (level, node) to the best split and its right child's id, for one tree.
_SplitsByNode = dict[tuple[int, int], tuple[Row, int]]


class TreeConfig(NamedTuple):
    """Training parameters. `edges` holds the exclusive lower edges of each term's non-zero bins."""

    edges: np.ndarray
    class_weights: np.ndarray
    n_trees: int
    max_depth: int
    min_leaf_rows: int
    seed: int


class _LevelPlan(NamedTuple):
    """The plan for a tree's next level: previous `splits`, `open_nodes` and candidate `terms`.

    A split is a (node, cell, right child) tuple. Rows with the cell's term in that bin or a higher
    one go right. The left child reuses its parent's id, and the right child gets the next unused
    id. `totals` holds each open node's sample counts by class, taken from its parent's split, so
    only the root's totals need to be computed.
    """

    multiplier: np.uint64
    splits: list[tuple[int, int, int]]
    open_nodes: list[int]
    terms: np.ndarray
    totals: np.ndarray | None = None


def grow_trees(examples: DataFrame, config: TreeConfig) -> list[TreeNode]:
    """Fit trees by Gini impurity on bootstrap samples of all examples and return their roots.

    Each example has a hashed `row_key`, a `label`, and the `cells` produced by
    `weight_bins.encode_feature_cells`. The examples are read once, and each split considers
    sqrt(number of terms) candidate terms.
    """
    if (
        config.n_trees < 1
        or config.min_leaf_rows < 1
        or not 0 <= config.max_depth <= MAX_DEPTH
    ):
        raise ValueError(
            f"A forest needs trees, rows in each leaf and a depth of 0 to {MAX_DEPTH}"
        )
    blocks = _build_indexed_blocks(examples, config.edges.size).persist()
    try:
        splits_by_tree = _grow_by_level(blocks, config)
    finally:
        blocks.unpersist()
    totals = (
        np.add(root.left, root.right)
        for root, _ in (splits[0, 0] for splits in splits_by_tree)
    )
    return [
        _build_subtree(splits, 0, 0, total, config)
        for splits, total in zip(splits_by_tree, totals)
    ]


def bootstrap_table() -> np.ndarray:
    """Build a lookup table from the top bits of a row's hash to its Poisson(1) bootstrap count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(
        cdf, (np.arange(1 << _SAMPLE_COUNT_BITS) + 0.5) / (1 << _SAMPLE_COUNT_BITS)
    )


def _grow_by_level(blocks: DataFrame, config: TreeConfig) -> list[_SplitsByNode]:
    rng = np.random.default_rng(config.seed % 2**64)
    n_terms = len(config.edges)
    multipliers = rng.integers(
        2**64, size=config.n_trees, dtype=np.uint64
    ) | np.uint64(1)
    plans = [
        _LevelPlan(multiplier, [], [0], np.empty(0, int)) for multiplier in multipliers
    ]
    splits_by_tree = [{} for _ in plans]
    for level in range(max(config.max_depth, 1)):
        n_candidates = math.ceil(math.sqrt(n_terms))
        plans = [
            plan._replace(terms=rng.permutation(n_terms)[:n_candidates])
            for plan in plans
        ]
        best_splits = _choose_splits(blocks, plans, config)
        plans = [plan._replace(open_nodes=[]) for plan in plans]
        totals = [[] for _ in plans]
        for split in best_splits:
            right = len(plans[split.tree].splits) + 1
            splits_by_tree[split.tree][level, split.node] = split, right
            if split.cell is not None:
                plans[split.tree].splits.append((split.node, split.cell, right))
                plans[split.tree].open_nodes.extend((split.node, right))
                totals[split.tree].extend((split.left, split.right))
        plans = [
            plan._replace(totals=np.array(counts, np.int64))
            for plan, counts in zip(plans, totals)
        ]
        if not any(plan.open_nodes for plan in plans):
            break
    return splits_by_tree


def _choose_splits(
    blocks: DataFrame, plans: list[_LevelPlan], config: TreeConfig
) -> list[Row]:
    """Find the best split for every open node in a single pass over the blocks."""
    sc = blocks.sparkSession.sparkContext
    broadcast_plans = sc.broadcast([tuple(plan) for plan in plans])

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                (block,) = batch.slice(i, 1).to_pylist()
                yield _compute_block_histograms(
                    block, [_LevelPlan(*plan) for plan in broadcast_plans.value], config
                )

    def find_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        for tree, tree_parts in groupby(parts, lambda part: part["tree"]):
            yield _find_best_splits(
                tree,
                *_merge_histograms(tree_parts),
                _LevelPlan(*broadcast_plans.value[tree]),
                config,
            )

    try:
        return (
            blocks.mapInArrow(compute_histograms, _COUNTS_SCHEMA)
            .repartition(min(config.n_trees, sc.defaultParallelism), "tree")
            .sortWithinPartitions("tree")
            .mapInArrow(find_splits, _SPLITS_SCHEMA)
            .collect()
        )
    finally:
        broadcast_plans.destroy()


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch) + len(batch["cells"].flatten())
        if size >= _ENTRIES_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
    if size:
        yield pa.Table.from_batches(buffer)


def _build_indexed_blocks(examples: DataFrame, n_cells: int) -> DataFrame:
    """Pack the examples into blocks, each with an inverted index from cell to rows.

    A block holds its `row_keys` and `labels`, row indices sorted `by_cell`, and the cell `sizes`.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            cell_lists = block["cells"].combine_chunks()
            cells = cell_lists.flatten().to_numpy().astype(np.min_scalar_type(n_cells))
            row_indices = np.arange(len(block), dtype=np.min_scalar_type(len(block)))
            entry_rows = np.repeat(row_indices, cell_lists.value_lengths().to_numpy())
            packed_block = {
                "row_keys": block["row_key"].to_numpy().tobytes(),
                "labels": _pack_integers(block["label"].to_numpy()),
                "sizes": _pack_integers(np.bincount(cells, minlength=n_cells)),
                "by_cell": _pack_integers(
                    entry_rows.take(np.argsort(cells, kind="stable"))
                ),
            }
            yield pa.RecordBatch.from_pylist([packed_block])

    return examples.mapInArrow(index_partition, _BLOCKS_SCHEMA)


def _compute_block_histograms(
    block: dict[str, bytes], plans: list[_LevelPlan], config: TreeConfig
) -> pa.RecordBatch:
    """Count each tree's bootstrap samples by node, class and candidate cell.

    An extra cell holds the root's total.
    """
    n_bins = config.edges.shape[1]
    n_classes = len(config.class_weights)
    row_keys = np.frombuffer(block["row_keys"], np.uint64)
    sizes = _unpack_integers(block["sizes"], config.edges.size).astype(np.int64)
    offsets = [0, *sizes.cumsum().tolist()]
    bootstrap_counts = bootstrap_table().astype(np.int32)
    by_cell = _unpack_integers(block["by_cell"], offsets[-1])
    n_cells = len(plans[0].terms) * n_bins
    class_keys = _unpack_integers(block["labels"], len(row_keys)).astype(np.int64) * (
        n_cells + 1
    )

    def get_rows_at_or_above(cell: int) -> np.ndarray:
        return by_cell[offsets[cell] : offsets[(cell // n_bins + 1) * n_bins]]

    histograms = []
    for tree, plan in enumerate(plans):
        if not plan.open_nodes:
            continue
        nodes = np.zeros(len(row_keys), np.min_scalar_type(len(plan.splits)))
        for node, cell, right in plan.splits:
            rows = get_rows_at_or_above(cell).astype(np.intp)
            nodes[rows.compress(nodes.take(rows) == node)] = right
        rows_by_term = [
            get_rows_at_or_above(term * n_bins) for term in plan.terms.tolist()
        ]
        n_rows = sizes.reshape(-1, n_bins)[plan.terms].ravel()
        if plan.totals is None:
            rows_by_term.append(np.arange(len(row_keys)))
            n_rows = np.append(n_rows, len(row_keys))
        rows = np.concatenate(rows_by_term, dtype=np.intp)
        hashes = row_keys.take(rows)
        hashes *= plan.multiplier
        hashes >>= np.uint64(64 - _SAMPLE_COUNT_BITS)
        entry_keys = np.multiply(
            nodes.take(rows), n_classes * (n_cells + 1), dtype=np.int64
        )
        entry_keys += class_keys.take(rows)
        entry_keys += np.repeat(np.arange(len(n_rows)), n_rows)
        keys, sums = _sum_by_key(
            [entry_keys], [bootstrap_counts.take(hashes.view(np.int64))]
        )
        histograms.append(
            (
                tree,
                len(keys),
                _pack_integers(np.diff(keys, prepend=0)),
                _pack_integers(sums),
            )
        )
    types = [pa.int32()] * 2 + [pa.binary()] * 2
    columns = [
        pa.array(column, dtype) for column, dtype in zip(zip(*histograms), types)
    ]
    return pa.record_batch(columns, ["tree", "n_keys", "key_steps", "draws"])


def _pack_integers(values: np.ndarray) -> bytes:
    return values.astype(np.min_scalar_type(values.max(initial=0))).tobytes()


def _unpack_integers(data: bytes, n_values: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n_values if n_values else 1}")


def _merge_histograms(parts: Iterable[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Merge one tree's block histograms, a few at a time to limit memory use."""

    def unpack_field(part: dict, name: str) -> np.ndarray:
        return _unpack_integers(part[name], part["n_keys"]).astype(np.int64)

    keys = sums = np.empty(0, np.int64)
    for chunk in batched((part for part in parts if part["n_keys"]), _BLOCKS_PER_SUM):
        keys, sums = _sum_by_key(
            [keys, *(unpack_field(part, "key_steps").cumsum() for part in chunk)],
            [sums, *(unpack_field(part, "draws") for part in chunk)],
        )
    return keys, sums


def _sum_by_key(
    keys: Sequence[np.ndarray], counts: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys with non-zero counts and their sums, which must fit the `counts` dtype."""
    max_key = max(key_chunk.max(initial=0) for key_chunk in keys)
    if max_key < 16 * sum(map(len, keys)):
        sums = np.zeros(max_key + 1, counts[0].dtype)
        for key_chunk, count_chunk in zip(keys, counts):
            np.add.at(sums, key_chunk, count_chunk)
        nonzero_keys = np.flatnonzero(sums > 0)
        return nonzero_keys, sums[nonzero_keys].astype(np.int64)
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    unique_keys, inverse = np.unique(keys[counts > 0], return_inverse=True)
    return unique_keys, np.bincount(inverse, counts[counts > 0]).astype(np.int64)


def _find_best_splits(
    tree: int, keys: np.ndarray, sums: np.ndarray, plan: _LevelPlan, config: TreeConfig
) -> pa.RecordBatch:
    """Return each open node's best split `cell` and the class counts on either side.

    The `cell` is null if no valid split reduces impurity.
    """
    n_bins = config.edges.shape[1]
    weights = config.class_weights
    keys_per_node = len(weights) * (len(plan.terms) * n_bins + 1)
    splits = []

    def compute_purity(class_counts: np.ndarray) -> np.ndarray:
        weighted_counts = class_counts * weights[:, None]
        return (weighted_counts * weighted_counts).sum(axis=0) / weighted_counts.sum(
            axis=0
        )

    for i, node in enumerate(plan.open_nodes):
        start, end = np.searchsorted(
            keys, [node * keys_per_node, (node + 1) * keys_per_node]
        )
        counts = np.zeros(keys_per_node, np.int64)
        counts[keys[start:end] - node * keys_per_node] = sums[start:end]
        cell_counts, total = np.hsplit(counts.reshape(len(weights), -1), [-1])
        if plan.totals is not None:
            total[:, 0] = plan.totals[i]
        bin_counts = cell_counts.reshape(len(weights), -1, n_bins)
        right = (
            bin_counts[..., ::-1].cumsum(axis=2)[..., ::-1].reshape(len(weights), -1)
        )
        n_right = right.sum(axis=0)
        valid_cells = np.flatnonzero(
            np.minimum(n_right, total.sum() - n_right) >= config.min_leaf_rows
        )
        cell = None
        gain = 0.0
        best_right = np.zeros(len(weights), np.int64)
        if len(valid_cells):
            right = right[:, valid_cells]
            gains = (
                compute_purity(total - right)
                + compute_purity(right)
                - compute_purity(total)
            ) / (weights @ total)
            best = gains.argmax()
            if gains[best] > _MIN_GAIN:
                candidate_index, bin_index = divmod(valid_cells[best], n_bins)
                cell = int(plan.terms[candidate_index] * n_bins + bin_index)
                gain, best_right = gains[best], right[:, best]
        splits.append(
            (tree, node, cell, gain, total[:, 0] - best_right, best_right.copy())
        )
    types = [pa.int32()] * 3 + [pa.float64()] + [pa.list_(pa.int64())] * 2
    columns = [pa.array(column, dtype) for column, dtype in zip(zip(*splits), types)]
    return pa.record_batch(columns, ["tree", "node", "cell", "gain", "left", "right"])


def _build_subtree(
    splits: _SplitsByNode,
    level: int,
    node: int,
    class_counts: np.ndarray,
    config: TreeConfig,
) -> TreeNode:
    """Build a node's subtree. As in MLlib, sibling leaves with the same prediction are merged."""
    leaf = TreeNode(class_counts * config.class_weights, int(class_counts.sum()))
    split, right_node = splits.get((level, node), (None, None))
    if split is None or split.cell is None or level == config.max_depth:
        return leaf
    left = _build_subtree(splits, level + 1, node, np.array(split.left), config)
    right = _build_subtree(splits, level + 1, right_node, np.array(split.right), config)
    if (
        not left.children
        and not right.children
        and left.mass.argmax() == right.mass.argmax()
    ):
        return leaf
    term, bin_index = divmod(split.cell, config.edges.shape[1])
    return leaf._replace(
        feature=term,
        threshold=config.edges[term, bin_index],
        gain=split.gain,
        children=(left, right),
    )
