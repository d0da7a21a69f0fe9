"""MLlib random forest wrappers that minimize calls into the JVM.

PySpark's wrappers make tens of thousands of Py4J calls for a model of this size, which adds seconds
to every fit and load. The model and its persistence format are standard MLlib.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sortroom.common.filesystem import ManagedFolder, escape_glob
from sortroom.common.frames import create_local_dataframe
from sortroom.common.scratch import new_scratch_path

_SAVED_TREES_SCHEMA = "treeID int, metadata string, weights double"
_SAVED_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""


class TreeNode(NamedTuple):
    """A tree node with weighted class counts in `mass`. Values above `threshold` go right."""

    mass: np.ndarray
    n_rows: int
    feature: int = -1
    threshold: float | None = None
    gain: float = -1.0
    children: tuple[TreeNode, ...] = ()


class Forest(RandomForestClassificationModel):
    """A fitted random forest that creates its Python tree wrappers lazily.

    PySpark evaluates its cached `trees` property when listing a model's parameters, but skips a
    plain property.
    """

    _nodes: pa.Table | None = None

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        """The decision trees in the forest."""
        return super().trees

    def node_table(self) -> pa.Table:
        """Return each node's `mass`, children, `feature` and `threshold`, sorted by tree and id."""
        if self._nodes is None:
            spark = SparkSession.active()
            folder = ManagedFolder(spark, new_scratch_path(spark, "forest"))
            try:
                self.save(folder.path)
                self._nodes = _read_nodes(escape_glob(folder.path))
            finally:
                folder.remove()
        return self._nodes

    @classmethod
    def load(cls, path: str) -> Forest:
        """Load a random forest saved in MLlib's format."""
        forest = cls(RandomForestClassificationModel.read()._jread.load(path))
        forest._transfer_params_from_java()
        forest._nodes = _read_nodes(path)
        return forest

    @classmethod
    def from_trees(
        cls,
        spark: SparkSession,
        roots: Sequence[TreeNode],
        n_features: int,
        trainer: ForestTrainer,
    ) -> Forest:
        """Build a forest by saving the trees and `trainer` params in MLlib format and reloading."""
        set_params = {
            p.name: trainer.getOrDefault(p) for p in trainer.params if trainer.isSet(p)
        }

        def build_metadata(model_type: str, params: dict, **sizes: int) -> str:
            header = {
                "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
                "timestamp": round(time.time() * 1000),
                "sparkVersion": spark.version,
                "uid": trainer.uid,
            }
            return json.dumps(
                header | {"paramMap": params, "defaultParamMap": {}} | sizes
            )

        sizes = {"numFeatures": n_features, "numClasses": len(roots[0].mass)}
        impurity = {"impurity": trainer.getImpurity()}
        forest_meta = build_metadata(
            "RandomForest", set_params | impurity, numTrees=len(roots), **sizes
        )
        tree_meta = build_metadata("DecisionTree", impurity)
        trees = [(tree_id, tree_meta, 1.0) for tree_id in range(len(roots))]
        nodes = [
            (tree_id, node)
            for tree_id, root in enumerate(roots)
            for node in _serialize_nodes(root)
        ]
        folder = ManagedFolder(spark, new_scratch_path(spark, "forest"))
        try:
            create_local_dataframe(spark, [(forest_meta,)], "value string").write.text(
                f"{folder.path}/metadata"
            )
            create_local_dataframe(spark, trees, _SAVED_TREES_SCHEMA).write.parquet(
                f"{folder.path}/treesMetadata"
            )
            create_local_dataframe(spark, nodes, _SAVED_NODES_SCHEMA).write.parquet(
                f"{folder.path}/data"
            )
            return cls.load(escape_glob(folder.path))
        finally:
            folder.remove()


class ForestTrainer(RandomForestClassifier):
    """MLlib's random forest estimator, returning a `Forest` as its fitted model."""

    def _create_model(self, java_model) -> Forest:
        return Forest(java_model)


def _read_nodes(path: str) -> pa.Table:
    model_df = (
        SparkSession.active().read.schema(_SAVED_NODES_SCHEMA).parquet(f"{path}/data")
    )
    nodes = model_df.select(
        "treeID",
        "nodeData.id",
        F.col("nodeData.impurityStats").alias("mass"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
    )
    return nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])


def _serialize_nodes(root: TreeNode) -> Iterator[tuple]:
    """Yield nodes in MLlib's format, numbered breadth-first so children follow their parent."""
    nodes = [root]
    for node_id, node in enumerate(nodes):
        probs = node.mass / max(node.mass.sum(), np.finfo(float).tiny)
        stats = (
            float(probs.argmax()),
            probs.sum() - probs @ probs,
            node.mass,
            node.n_rows,
        )
        child_ids = (len(nodes), len(nodes) + 1) if node.children else (-1, -1)
        split = (node.feature, [node.threshold] if node.children else [], -1)
        nodes.extend(node.children)
        yield node_id, *stats, node.gain, *child_ids, split
