"""Test the sparse forest trainer for large datasets against MLlib and across partitionings."""

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from sortroom.common.mllib import Forest, ForestTrainer
from sortroom.operators import sparse_forest, weight_bins
from tests.helpers import (
    seed,
    settings,
    table,
)


@pytest.mark.parametrize("min_leaf_rows", [1, 60])
def test_tree_matches_mllib_on_same_sample(spark, monkeypatch, min_leaf_rows):
    # Training is deterministic: both features are split candidates and every row is sampled twice.
    monkeypatch.setattr(sparse_forest, "bootstrap_table", lambda: np.full(1 << 16, 2))
    rng = random.Random(1)
    weights = [0.5, 1.25, 2.0]
    rows = []
    for key in range(600):
        features = rng.choices(range(4), [4, 2, 2, 1], k=2)
        label = (
            rng.randrange(3)
            if rng.random() < 0.3
            else (features[0] + 2 * features[1]) % 3
        )
        rows.append((key, label, Vectors.dense(features), weights[label]))
    train_df = spark.createDataFrame(rows, ["row_key", "label", "features", "weight"])
    train_df = train_df.withColumn("label", train_df.label.cast("int"))
    trainer = ForestTrainer(numTrees=1, bootstrap=False, maxDepth=4, weightCol="weight")
    expected = trainer.setMinInstancesPerNode(min_leaf_rows).fit(
        train_df.union(train_df)
    )

    bin_edges = np.array([[0.5, 1.5, 2.5]] * 2)
    config = sparse_forest.TreeConfig(
        bin_edges, np.array(weights), 1, 4, min_leaf_rows, seed=1
    )
    roots = sparse_forest.grow_trees(
        weight_bins.encode_feature_cells(train_df, bin_edges), config
    )
    actual = Forest.from_trees(spark, roots, 2, trainer)
    assert actual.totalNumNodes > 7
    assert (
        actual.toDebugString.splitlines()[1:] == expected.toDebugString.splitlines()[1:]
    )
    assert list(actual.featureImportances) == pytest.approx(
        list(expected.featureImportances)
    )
    assert (
        actual.transform(train_df).collect() == expected.transform(train_df).collect()
    )


def test_each_tree_samples_rows_and_features_independently(spark):
    train_df = spark.range(2000).selectExpr(
        "xxhash64(id) row_key",
        "int(id % 2) label",
        "if(id % 2 = 1, array(7), array()) cells",
    )
    config = sparse_forest.TreeConfig(
        np.full((100, 1), 0.5), np.ones(2), 400, 1, 1, seed=1
    )
    roots = sparse_forest.grow_trees(train_df, config)
    sample_sizes = [root.n_rows for root in roots]
    assert np.mean(sample_sizes) == pytest.approx(2000, rel=0.005)
    assert np.var(sample_sizes) == pytest.approx(2000, rel=0.25)
    assert np.mean([root.feature == 7 for root in roots]) == pytest.approx(
        10 / 100, abs=0.04
    )


def test_training_data_is_read_once_and_block_size_does_not_affect_trees(
    spark, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    cells_expr = "filter(sequence(0, 3), bit -> getbit(id, bit) = 1) cells"
    train_df = spark.range(0, 640, 1, 2).selectExpr(
        "xxhash64(id) row_key", "int(id % 16) label", cells_expr
    )
    config = sparse_forest.TreeConfig(
        np.full((4, 1), 0.5), np.ones(16), 5, 3, 1, seed=1
    )

    def tree_to_tuple(node):
        return (
            node.feature,
            node.mass.tolist(),
            [tree_to_tuple(child) for child in node.children],
        )

    baseline_roots = sparse_forest.grow_trees(
        train_df.mapInArrow(count_rows, train_df.schema), config
    )
    assert rows_read.value == 640
    assert all(child.children for root in baseline_roots for child in root.children)
    monkeypatch.setattr(sparse_forest, "_ENTRIES_PER_BLOCK", 100)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        small_block_roots = sparse_forest.grow_trees(train_df, config)
    assert list(map(tree_to_tuple, small_block_roots)) == list(
        map(tree_to_tuple, baseline_roots)
    )


def test_non_root_histograms_count_only_rows_with_a_candidate_feature(spark):
    cells_expr = "array(if(id < 50, 0, 1)) cells"
    train_df = spark.range(0, 100, 1, 1).selectExpr(
        "xxhash64(id) row_key", "int(id % 2) label", cells_expr
    )
    (block,) = sparse_forest._build_indexed_blocks(train_df, 3).collect()
    config = sparse_forest.TreeConfig(np.full((3, 1), 0.5), np.ones(2), 2, 2, 1, seed=1)
    root_plan = sparse_forest._LevelPlan(np.uint64(3), [], [0], terms=np.array([2]))
    child_plan = root_plan._replace(
        splits=[(0, 0, 1)], open_nodes=[0, 1], totals=np.full((2, 2), 25)
    )
    histograms = sparse_forest._compute_block_histograms(
        block.asDict(), [root_plan, child_plan], config
    )
    assert histograms["n_keys"].to_pylist() == [2, 0]
