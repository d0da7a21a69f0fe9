"""Tests for batch forest scoring against MLlib's row-by-row scoring."""

import random
import tracemalloc

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from sortroom.common.mllib import Forest, ForestTrainer, TreeNode
from sortroom.operators import forest_votes
from tests.helpers import table


def test_large_tree_is_scored_level_by_level_and_matches_mllib(spark):
    rng = np.random.default_rng(1)

    def make_random_tree(depth):
        node = TreeNode(rng.random(3), 1)
        if not depth:
            return node
        split = int(rng.integers(30)), float(rng.choice([0.25, 0.5, 0.75])), 0.1
        return TreeNode(
            node.mass,
            1,
            *split,
            (make_random_tree(depth - 1), make_random_tree(depth - 1))
        )

    forest = Forest.from_trees(
        spark,
        [make_random_tree(9), make_random_tree(0), make_random_tree(2)],
        40,
        ForestTrainer(),
    )
    trees, _ = forest_votes._build_trees(forest.node_table())
    assert [len(tree.levels) for tree in trees] == [9, 0, 2]
    vectors = [(Vectors.dense(rng.integers(5, size=40) / 4),) for _ in range(301)]
    batch_probabilities = forest_votes.class_probabilities(forest)(
        F.unwrap_udt("features")
    )
    scored_df = forest.transform(
        spark.createDataFrame(vectors, ["features"]).coalesce(1)
    )
    rows = scored_df.select("probability", batch_probabilities.alias("ours")).collect()
    assert [row.ours for row in rows] == [list(row.probability) for row in rows]
