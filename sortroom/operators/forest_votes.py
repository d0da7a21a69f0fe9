"""Vectorized random forest inference: class probabilities for batches of sparse vectors.

MLlib searches a row's vector at every node it visits in every tree, and the term is usually absent.
This module evaluates each distinct split condition once, from the stored entries, into a bitmap
with one bit per row, then applies all splits on a tree level at once with bitwise operations. Votes
are summed in the same order as in MLlib, so the probabilities are bit-for-bit identical.
"""

from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sortroom.common.mllib import Forest
from sortroom.functions.expressions import register_pickle_by_value
from sortroom.operators.weight_bins import stored_entries

register_pickle_by_value(__name__)

_ROWS_PER_BATCH = 1 << 14
_SPLIT_RESULTS_PER_BATCH = 1 << 28
# Small enough to stay in the CPU cache while accumulating over all trees.
_VOTES_PER_BATCH = 1 << 15


class _Tree(NamedTuple):
    """Per-level leaf ids to split, condition ids and right-child leaf ids. Rows start in leaf 0."""

    levels: list[np.ndarray]
    shares_by_leaf: np.ndarray


class _SplitConditions(NamedTuple):
    """One column per term of `thresholds`, padded with infinity, and condition ids (`numbers`)."""

    thresholds: np.ndarray
    numbers: np.ndarray
    n_questions: int


def class_probabilities(forest: Forest) -> Callable[[Column], Column]:
    """Build a UDF that maps non-negative vectors to class probabilities, preserving nulls."""
    (trees, conditions), n_classes = (
        _build_trees(forest.node_table()),
        forest.numClasses,
    )
    batch_size = min(
        _ROWS_PER_BATCH, _SPLIT_RESULTS_PER_BATCH // (conditions.n_questions + 1) + 1
    )

    def predict_probabilities(vectors: pa.Array) -> pa.Array:
        non_null = vectors.drop_null()
        probabilities = np.empty((len(non_null), n_classes))
        for start in range(0, len(non_null), batch_size):
            batch = non_null[start : start + batch_size]
            split_bitmaps = _evaluate_splits(batch, conditions)
            leaves_by_tree = [
                _find_leaves(split_bitmaps, tree)[: len(batch)] for tree in trees
            ]
            probabilities[start : start + batch_size] = _normalize_mass(
                _sum_votes(leaves_by_tree, trees)
            )
        end_offsets = np.cumsum(np.asarray(vectors.is_valid())) * n_classes
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), probabilities.ravel(), mask=vectors.is_null()
        )

    return F.arrow_udf(predict_probabilities, "array<double>")


def _evaluate_splits(
    vectors: pa.StructArray, conditions: _SplitConditions
) -> np.ndarray:
    """Return a bitmap per condition, marking the vectors whose term weight exceeds the threshold."""
    offsets, terms, weights = stored_entries(vectors)
    rows = np.arange(len(vectors))
    n_entries = np.diff(offsets)
    byte_offsets = (rows >> 3).repeat(n_entries)
    bit_masks = np.uint8(128 >> (rows & 7)).repeat(n_entries)
    bitmaps = np.zeros((conditions.n_questions + 1, (len(vectors) + 7) // 8), np.uint8)
    for thresholds, starts in zip(
        conditions.thresholds, conditions.numbers * bitmaps.shape[1]
    ):
        # Higher term indices, which no tree splits on, are clipped to the last column.
        is_above = weights > thresholds.take(terms, mode="clip")
        np.add.at(
            bitmaps.ravel(),
            starts.take(terms, mode="clip") + byte_offsets,
            bit_masks * is_above,
        )
    return bitmaps


def _find_leaves(split_bitmaps: np.ndarray, tree: _Tree) -> np.ndarray:
    """Return the id of the leaf that each row reaches."""
    n_leaves = len(tree.shares_by_leaf)
    leaf_bitmaps = np.empty((n_leaves, split_bitmaps.shape[1]), np.uint8)
    leaf_bitmaps[0] = 255
    for leaves, condition_ids, new_leaves in tree.levels:
        parent_mask = leaf_bitmaps.take(leaves, axis=0)
        right_mask = parent_mask & split_bitmaps.take(condition_ids, axis=0)
        leaf_bitmaps[leaves], leaf_bitmaps[new_leaves] = (
            parent_mask ^ right_mask,
            right_mask,
        )
    leaf_ids = np.zeros(8 * split_bitmaps.shape[1], np.min_scalar_type(n_leaves - 1))
    # The upper half of the leaves gives the id's top bit, and is then ORed into the lower half.
    for bit in reversed(range((n_leaves - 1).bit_length())):
        leaf_bitmaps, upper_half = leaf_bitmaps[: 1 << bit], leaf_bitmaps[1 << bit :]
        leaf_bitmaps[: len(upper_half)] |= upper_half
        leaf_ids += leaf_ids + np.unpackbits(np.bitwise_or.reduce(upper_half))
    return leaf_ids


def _sum_votes(leaves_by_tree: list[np.ndarray], trees: list[_Tree]) -> np.ndarray:
    """Sum the leaf probabilities per row and class, in tree order."""
    votes = np.zeros((len(leaves_by_tree[0]), trees[0].shares_by_leaf.shape[1]))
    batch_size = max(_VOTES_PER_BATCH // votes.shape[1], 1)
    for start in range(0, len(votes), batch_size):
        batch_votes = votes[start : start + batch_size]
        for tree, leaves in zip(trees, leaves_by_tree):
            batch_votes += tree.shares_by_leaf.take(
                leaves[start : start + batch_size], axis=0
            )
    return votes


def _build_trees(nodes: pa.Table) -> tuple[list[_Tree], _SplitConditions]:
    mass = nodes["mass"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    columns = [
        nodes[name].to_pylist() for name in ("left", "right", "feature", "threshold")
    ]
    roots = np.flatnonzero(nodes["id"].to_numpy() == 0).tolist()
    trees = []
    condition_ids = {}
    for root, end in zip(roots, [*roots[1:], len(nodes)]):
        splits, position_by_node, node_by_leaf = defaultdict(list), {0: (0, 0)}, [0]
        for node, (left, right, term, threshold) in enumerate(
            zip(*(c[root:end] for c in columns))
        ):
            if left >= 0:
                level, leaf = position_by_node[node]
                condition_id = condition_ids.setdefault(
                    (term, threshold), len(condition_ids)
                )
                splits[level].append((leaf, condition_id, len(node_by_leaf)))
                position_by_node |= {
                    left: (level + 1, leaf),
                    right: (level + 1, len(node_by_leaf)),
                }
                node_by_leaf[leaf] = left
                node_by_leaf.append(right)
        levels = [np.array(level_splits).T.copy() for level_splits in splits.values()]
        trees.append(_Tree(levels, _normalize_mass(mass[root:end][node_by_leaf])))
    return trees, _index_splits_by_term(condition_ids)


def _index_splits_by_term(
    condition_ids: dict[tuple[int, float], int],
) -> _SplitConditions:
    splits_by_term = defaultdict(list)
    for (term, threshold), condition_id in condition_ids.items():
        splits_by_term[term].append((threshold, condition_id))
    shape = (
        max(map(len, splits_by_term.values()), default=0),
        max(splits_by_term, default=0) + 2,
    )
    thresholds = np.full(shape, np.inf)
    id_matrix = np.full(shape, len(condition_ids))
    for term, splits in splits_by_term.items():
        thresholds[: len(splits), term], id_matrix[: len(splits), term] = zip(*splits)
    return _SplitConditions(thresholds, id_matrix, len(condition_ids))


def _normalize_mass(mass: np.ndarray) -> np.ndarray:
    # Unlike `sum`, `cumsum` adds strictly from left to right.
    totals = mass.cumsum(axis=1)[:, -1:]
    return mass / np.where(totals == 0, 1, totals)
