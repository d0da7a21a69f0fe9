"""Convert a graph's near neighbours into similarity links verified in double precision.

Most candidate pairs are verified directly. Nodes flagged `is_crowded` have more links than their
neighbour lists hold, so each connected component of them, a *dense group* (the `crowd` column), is
processed as a whole without materializing its pairs:

- Its *core* lies within half the threshold angle of its centroid. By the triangle inequality all
  core members are linked, so a large cluster of near-duplicates takes linear time.
- Non-core members are compared with all other members, one pair of blocks at a time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.common.ranking import top_n_per_group
from sortroom.common.scaling import join_skewed, join_salted, broadcast_if_small
from sortroom.llm import batches, vectors
from sortroom.llm.components import connected_components
from sortroom.llm.staging import Staging

BLOCK_NODES = 1024

_LINK_COUNTS_SCHEMA = "node bigint, other bigint, n_links bigint"
_NODES_PER_CENTRE = 256
_ROUNDING_MARGIN = 1e-9


def count_links(
    near_edges: DataFrame,
    nodes: DataFrame,
    min_cosine: float,
    block_nodes: int,
    staging: Staging,
) -> DataFrame:
    """Return rows of a `node`, an `other` node reachable from it, and a partial `n_links` count.

    `near_edges` holds the graph's candidate edges, and `nodes` has `node`, `vector` and `n_copies`.
    Each link is weighted by the neighbour's `n_copies`. The rows span the connected components.
    """
    pairs = near_edges.select(
        F.least("node", "other"), F.greatest("node", "other")
    ).toDF("node", "other")
    dense_edges = near_edges.filter("is_crowded")
    if dense_edges.isEmpty():
        return staging.write(
            _check_pairs(staging.write(pairs.distinct()), nodes, min_cosine)
        )

    non_roots = connected_components(dense_edges, staging).toDF("node", "crowd")
    dense_groups = staging.write(
        non_roots.union(non_roots.select("crowd", "crowd").distinct())
    )
    for endpoint, opposite in (("node", "other"), ("other", "node")):
        pairs = join_skewed(
            pairs, dense_groups.toDF(endpoint, f"{endpoint}_crowd"), endpoint, opposite
        )
    in_same_group = (F.col("node_crowd") == F.col("other_crowd")).eqNullSafe(True)
    remaining_pairs = staging.write(
        pairs.filter(~in_same_group).select("node", "other").distinct()
    )
    members = staging.write(
        _flag_core_members(
            nodes.join(broadcast_if_small(dense_groups), "node"), min_cosine
        )
    )
    group_links = _count_dense_group_links(members, min_cosine, block_nodes, staging)
    return staging.write(
        _check_pairs(remaining_pairs, nodes, min_cosine).union(group_links)
    )


def _check_pairs(pairs: DataFrame, nodes: DataFrame, min_cosine: float) -> DataFrame:
    def verify_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            group
            for chunk in record_batches
            for group in vectors.group_by_length(chunk, "node_vector")
        ):
            left, right = (
                vectors.l2_normalize(batch[f"{endpoint}_vector"])
                for endpoint in ("node", "other")
            )
            linked = batch.filter((left * right).sum(axis=1) >= min_cosine)
            for columns in (
                ["node", "other", "other_copies"],
                ["other", "node", "node_copies"],
            ):
                yield pa.record_batch(
                    linked.select(columns).columns, ["node", "other", "n_links"]
                )

    endpoints = broadcast_if_small(
        pairs.select(F.explode(F.array("node", "other")).alias("node"))
    )
    paired_nodes = nodes.join(endpoints, "node", "semi").select(
        "node", "vector", "n_copies"
    )
    for endpoint, opposite in (("node", "other"), ("other", "node")):
        endpoint_attrs = paired_nodes.toDF(
            endpoint, f"{endpoint}_vector", f"{endpoint}_copies"
        )
        pairs = join_salted(pairs, endpoint_attrs, endpoint, opposite, "inner")
    return pairs.mapInArrow(verify_partition, _LINK_COUNTS_SCHEMA)


def _flag_core_members(members: DataFrame, min_cosine: float) -> DataFrame:
    """Add `is_core`. Any centre gives correct results, so the centroid of a small sample is used."""
    core_cosine = math.cos(math.acos(min_cosine) / 2) + _ROUNDING_MARGIN

    def compute_centroid(group: pa.Table) -> pa.Table:
        unit_vectors = vectors.l2_normalize(group.sort_by("node")["vector"])
        centroid = (
            unit_vectors.sum(axis=0)
            if unit_vectors.sum(axis=0).any()
            else unit_vectors[0]
        )
        return pa.table(
            {
                "crowd": group["crowd"][:1],
                "centre": batches.to_single_row_list(centroid),
            }
        )

    def add_core_flag(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            group
            for chunk in record_batches
            for group in vectors.group_by_length(chunk, "vector")
        ):
            cosines = (
                vectors.l2_normalize(batch["vector"])
                * vectors.l2_normalize(batch["centre"])
            ).sum(axis=1)
            yield batch.drop_columns("centre").append_column(
                "is_core", cosines >= core_cosine
            )

    members = members.select("crowd", "node", "vector", "n_copies")
    sample = top_n_per_group(
        members, "crowd", [F.hash("node"), "node"], _NODES_PER_CENTRE
    )
    centroids = sample.groupBy("crowd").applyInArrow(
        compute_centroid, "crowd bigint, centre array<double>"
    )
    with_centroids = join_salted(members, centroids, "crowd", "node", "inner")
    return with_centroids.mapInArrow(
        add_core_flag,
        f"{with_centroids.drop('centre').schema.toDDL()}, is_core boolean",
    )


def _count_dense_group_links(
    members: DataFrame, min_cosine: float, block_nodes: int, staging: Staging
) -> DataFrame:
    is_core = F.col("is_core")
    n_outer = F.col("n_outer_blocks")
    n_core = F.col("n_core_blocks")
    group_stats = members.groupBy("crowd").agg(
        F.ceil(F.count_if(~is_core) / block_nodes).alias("n_outer_blocks"),
        F.ceil(F.count_if(is_core) / block_nodes).alias("n_core_blocks"),
        F.min(F.when(is_core, F.col("node"))).alias("first_in_core"),
        F.sum(F.when(is_core, F.col("n_copies"))).alias("core_copies"),
    )
    members = join_skewed(members, staging.write(group_stats), "crowd", "node", "inner")
    core_links = members.filter(is_core).select(
        "node", "first_in_core", F.col("core_copies") - F.col("n_copies")
    )

    def hash_to_block(n_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("node"), n_blocks)

    def compare_block_pair(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _compare_blocks(tile.sort_by("node"), key[1].as_py(), min_cosine)

    block = F.when(is_core, n_outer + hash_to_block(n_core)).otherwise(
        hash_to_block(n_outer)
    )
    n_paired_blocks = F.when(is_core, n_outer).otherwise(n_outer + n_core)
    return (
        members.filter(n_outer > 0)
        .withColumns(
            {
                "block": block,
                "partner": F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)),
            }
        )
        .withColumn("blocks", F.sort_array(F.array("block", "partner")))
        .select("crowd", "blocks", "block", "node", "vector", "n_copies")
        .groupBy("crowd", "blocks")
        .applyInArrow(compare_block_pair, _LINK_COUNTS_SCHEMA)
        .union(core_links)
    )


def _compare_blocks(tile: pa.Table, blocks: list[int], min_cosine: float) -> pa.Table:
    """Return per-node link counts between two possibly identical blocks, and a spanning forest."""
    nodes = tile["node"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    unit_vectors = vectors.l2_normalize(tile["vector"])
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in blocks
    )
    adjacency = (unit_vectors[left] @ unit_vectors[right].T >= min_cosine) & (
        left[:, None] != right
    )
    n_links = np.zeros(len(nodes), np.int64)
    n_links[left], n_links[right] = (
        adjacency @ n_copies[right],
        n_copies[left] @ adjacency,
    )

    labels = np.arange(len(nodes), dtype=np.int32)
    while True:
        min_labels = labels.copy()
        for src, dst, links in ((left, right, adjacency), (right, left, adjacency.T)):
            neighbour_min = np.where(links, labels[dst], len(nodes)).min(
                axis=1, initial=len(nodes)
            )
            min_labels[src] = np.minimum(min_labels[src], neighbour_min)
        if np.array_equal(min_labels, labels):
            return pa.table({"node": nodes, "other": nodes[labels], "n_links": n_links})
        labels = min_labels[min_labels]
