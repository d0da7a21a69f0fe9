"""Build a nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

Random projection trees initialize each node's neighbour list. Each round then runs a local join
over every pivot's forward and reverse neighbours, comparing neighbours of neighbours, and merges
the resulting candidates into the lists. Only pivots with a new neighbour are processed.

A list grows when it is full of near neighbours. A node whose list is still saturated at the maximum
size is flagged `is_crowded`: its search stops, and `vector_links` counts its links exactly.
Only the quantized codes are shuffled, which are a quarter the size of single-precision vectors.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortroom.common.frames import create_local_dataframe
from sortroom.common.ranking import top_n_per_group
from sortroom.common.scaling import join_salted
from sortroom.llm import batches, vectors
from sortroom.llm.neighbour_lists import (
    NEIGHBOUR_LISTS_SCHEMA,
    NEAR_SCORE,
    NeighbourListConfig,
)
from sortroom.llm.staging import Staging

_TREES_PER_BATCH = 4
_TREE_DEPTH = 63


@dataclass(frozen=True)
class NNDescentConfig:
    """Search parameters for NN-descent.

    Neighbour lists start at size `n_neighbours` and grow up to `max_neighbours`. Codes count as
    near if their cosine similarity is within `code_margin` of the threshold. Iteration stops after
    `max_rounds`, or once the fraction of near neighbours that are new is at most `settled_share`.
    """

    n_neighbours: int = 4
    max_neighbours: int = 64
    n_trees: int = 8
    leaf_size: int = 512
    code_margin: float = 0.005
    max_rounds: int = 16
    settled_share: float = 0.001
    seed: int = 0


class NeighbourGraph:
    """Neighbour graph over `codes` (columns `node` and `code`). `lists` is initially empty."""

    def __init__(
        self,
        codes: DataFrame,
        min_cosine: float,
        descent: NNDescentConfig,
        staging: Staging,
    ):
        self.lists = create_local_dataframe(
            codes.sparkSession, [], NEIGHBOUR_LISTS_SCHEMA
        )
        self._codes = codes.select("node", "code")
        self._descent = descent
        self._staging = staging
        self._trees = itertools.count()
        near_cosine = min_cosine - descent.code_margin
        self._rule = NeighbourListConfig(
            descent.n_neighbours, descent.max_neighbours, near_cosine
        )

    def seed(self, n_trees: int) -> None:
        """Add neighbours that share a leaf in any of `n_trees` new random projection trees."""
        for trees in itertools.batched(
            itertools.islice(self._trees, n_trees), _TREES_PER_BATCH
        ):
            self._merge(self.lists, self._leaf_proposals(trees))

    def descend(self) -> list[int]:
        """Refine the lists to convergence and return the number of near neighbours added per round."""
        n_added = []
        while len(n_added) < self._descent.max_rounds:
            old_lists = self.lists.withColumn(
                "are_new", F.array_repeat(F.lit(False), F.size("others"))
            )
            self._merge(old_lists, self._local_joins())
            near_edges = self.near_edges().filter(~F.col("is_crowded"))
            n_new, n_near = near_edges.agg(F.count_if("is_new"), F.count("*")).first()
            n_added.append(n_new)
            if n_new <= n_near * self._descent.settled_share:
                break
        return n_added

    def near_edges(self) -> DataFrame:
        """Return the near-neighbour edges (`node`, `other`) with each node's `is_crowded` flag."""
        return self._edges().filter(F.col("score") >= NEAR_SCORE)

    def _edges(self) -> DataFrame:
        entries = F.inline(F.arrays_zip("others", "scores", "are_new"))
        is_crowded = self._is_crowded().alias("is_crowded")
        return self.lists.select(
            "node", is_crowded, entries.alias("other", "score", "is_new")
        )

    def _is_crowded(self) -> Column:
        return (F.size("scores") >= self._rule.max_size) & (_last_score() >= NEAR_SCORE)

    def _merge(self, lists: DataFrame, candidates: DataFrame) -> None:
        by_node = (
            lists.union(candidates).repartition("node").sortWithinPartitions("node")
        )
        self.lists = self._staging.write(
            by_node.mapInArrow(self._rule.merge, NEIGHBOUR_LISTS_SCHEMA)
        )
        self._staging.release_shuffles()

    def _leaf_proposals(self, trees: tuple[int, ...]) -> DataFrame:
        """Generate candidates per leaf. Sorting by path groups leaves even in unbalanced trees."""
        list_config = self._rule
        leaf_size = self._descent.leaf_size
        seed = self._descent.seed

        def add_tree_paths(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in (
                group
                for raw in record_batches
                for group in vectors.group_by_length(raw, "code")
            ):
                unit_vectors = vectors.decode(batch["code"])
                for tree in trees:
                    shape = (unit_vectors.shape[1], _TREE_DEPTH)
                    hyperplanes = np.random.default_rng([seed, tree]).standard_normal(
                        shape, np.float32
                    )
                    paths = (unit_vectors @ hyperplanes > 0) @ (
                        1 << np.arange(_TREE_DEPTH)
                    )
                    # Use separate trees for each vector dimensionality.
                    tree_ids = np.full(
                        len(unit_vectors), tree << 32 | unit_vectors.shape[1]
                    )
                    yield batch.append_column("tree", tree_ids).append_column(
                        "path", paths
                    )

        def generate_candidates(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in record_batches:
                tree_starts = np.flatnonzero(
                    batches.run_start_mask(batch["tree"].to_numpy())
                )
                positions = batches.concat_ranges(
                    0, np.diff(tree_starts, append=batch.num_rows)
                )
                yield from list_config.propose(
                    batch, np.flatnonzero(positions % leaf_size == 0)
                )

        return (
            self._codes.mapInArrow(
                add_tree_paths, "node long, code binary, tree long, path long"
            )
            .repartitionByRange("tree", "path", F.hash("node", "tree"))
            .sortWithinPartitions("tree", "path", F.hash("node", "tree"), "node")
            .withColumns({"is_new": F.lit(True), "bar": F.lit(-np.inf)})
            .mapInArrow(generate_candidates, NEIGHBOUR_LISTS_SCHEMA)
        )

    def _local_joins(self) -> DataFrame:
        """Compare each pivot's neighbours and up to `max_size` reverse neighbours, new ones first."""
        list_config = self._rule
        is_crowded = self._is_crowded()

        def generate_candidates(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, starts in _rebatch_by_group(record_batches, "pivot"):
                yield from list_config.propose(batch, starts)

        edges = self._edges().withColumn(
            "is_new", F.col("is_new") & ~F.col("is_crowded")
        )
        order_by = [F.desc("is_new"), F.desc("score"), "node"]
        reverse_edges = top_n_per_group(edges, "other", order_by, list_config.max_size)
        members = (
            edges.select(
                F.col("node").alias("pivot"), F.col("other").alias("node"), "is_new"
            )
            .union(reverse_edges.select("other", "node", "is_new"))
            .union(self.lists.select("node", "node", F.lit(False)))
            .withColumn("has_news", F.max("is_new").over(Window.partitionBy("pivot")))
            .filter("has_news")
            .groupBy("pivot", "node")
            .agg(F.max("is_new").alias("is_new"))
        )
        is_full = (F.size("scores") >= list_config.size) & (_last_score() < NEAR_SCORE)
        threshold = (
            F.when(is_crowded, np.inf).when(is_full, _last_score()).otherwise(-np.inf)
        )
        codes_with_threshold = self._codes.join(
            self.lists.select("node", threshold.alias("bar")), "node"
        )
        return (
            join_salted(
                self._staging.write(members),
                codes_with_threshold,
                "node",
                "pivot",
                "inner",
            )
            .repartition("pivot")
            .sortWithinPartitions("pivot", "node")
            .mapInArrow(generate_candidates, NEIGHBOUR_LISTS_SCHEMA)
        )


def _last_score() -> Column:
    return F.element_at("scores", -1)


def _rebatch_by_group(
    record_batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows without splitting groups, yielding each batch and its group offsets."""
    pending = []
    for batch in record_batches:
        batch = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(batches.run_start_mask(batch[key].to_numpy()))
        pending = [batch[starts[-1] :]]
        yield batch[: starts[-1]], starts[:-1]
    yield from ((last_group, np.zeros(1, np.int64)) for last_group in pending)
