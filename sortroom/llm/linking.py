"""Exact connected components from candidate neighbourhoods, without materializing pairs.

Each neighbourhood is split into *blocks* of bounded size. A task verifies the edges in its block
against the full sets and returns a spanning forest. Most neighbourhoods fit in one block and need
no further work.

The rest are *large buckets*: many near-duplicates, or many texts that quote the same passage. Their
most central members (hubs) are replicated to every block, which usually connects all true
duplicates. So that no edge is missed, large buckets are then regrouped by `crowd_splitting`, an
exact filter that separates texts sharing only a quotation or template. Where a resulting group
still spans several components, nodes outside the largest are compared with all the others, two
blocks at a time.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortroom.common.ranking import top_n_per_group
from sortroom.common.scaling import join_skewed, broadcast_if_small
from sortroom.llm.components import (
    connected_components,
    merge_components,
    with_components,
)
from sortroom.llm.crowd_splitting import split_large_buckets
from sortroom.llm.minhash import cluster_similar_sets
from sortroom.llm.staging import Staging

BLOCK_NODES = 500

# A set with more shingles than this counts as multiple nodes towards a block's capacity.
_SHINGLES_PER_NODE = 1500
_HUBS_PER_BUCKET = 3


class Linker:
    """Links `sets` (rows of `node` and `shingles`) with Jaccard similarity of `percent` or more."""

    def __init__(
        self, sets: DataFrame, percent: int, block_nodes: int, staging: Staging
    ):
        self._sets = sets
        self._percent = percent
        self._block_nodes = block_nodes
        self._staging = staging
        block_fraction = (
            F.greatest(F.lit(1), F.col("n_shingles") / _SHINGLES_PER_NODE) / block_nodes
        )
        self._n_blocks_filled = F.sum(F.least(F.lit(1), block_fraction)).alias("filled")

    def components(self, members: DataFrame) -> DataFrame:
        """Compute `connected_components` from each member's `leader`, `node` and `n_shingles`."""
        sizes = self._staging.write(
            members.groupBy("leader").agg(self._n_blocks_filled)
        )
        members = join_skewed(members, sizes, "leader", "node")
        blocks = members.select(
            "node", "leader", _assign_block(F.ceil("filled")).alias("block")
        )
        large_buckets = members.filter("filled > 1")
        has_large_buckets = sizes.filter("filled > 1").count() > 0
        if has_large_buckets:
            blocks = blocks.union(_replicate_hubs_to_blocks(large_buckets))
        edges = self._confirm(
            blocks.withColumn("component", F.col("node")), "block", self._sets
        )
        components = connected_components(edges, self._staging)
        if not has_large_buckets:
            return components

        write = self._staging.write
        large_bucket_nodes = write(
            with_components(
                large_buckets.select("node", "n_shingles").distinct(), components
            )
        )
        sets = write(self._sets.join(broadcast_if_small(large_bucket_nodes), "node"))
        neighbourhoods = write(
            split_large_buckets(sets, self._percent, self._block_nodes, self._staging)
        )
        edges = self._confirm(self._block_pairs(neighbourhoods), "block_pair", sets)
        return merge_components(components, edges, self._staging)

    def _block_pairs(self, members: DataFrame) -> DataFrame:
        """Pair blocks so each node outside the largest component is compared with all others."""
        layouts = self._staging.write(
            members.groupBy("leader", "component")
            .agg(self._n_blocks_filled)
            .groupBy("leader")
            .agg(
                F.max_by("component", F.struct("filled", "component")).alias("main"),
                F.ceil(F.max("filled")).alias("n_main"),
                F.ceil(F.sum("filled") - F.max("filled")).alias("n_stray"),
            )
            .filter(F.col("n_stray") > 0)
        )
        is_main = F.col("component") == F.col("main")
        n_main = F.col("n_main")
        n_other = F.col("n_stray")
        block = F.when(is_main, n_other + _assign_block(n_main)).otherwise(
            _assign_block(n_other)
        )
        n_partners = F.when(is_main, n_other).otherwise(n_other + n_main)
        return (
            join_skewed(members, layouts, "leader", "node", "inner")
            .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
            .withColumn("block_pair", F.sort_array(F.array(block, "partner")))
        )

    def _confirm(
        self, members: DataFrame, block_col: str, sets: DataFrame
    ) -> DataFrame:
        """Return edges between the components of nodes connected within each `block_col` group."""
        percent = self._percent

        def find_edges(nodes: pa.Table) -> pa.Table:
            nodes = nodes.sort_by("component")
            components = nodes["component"].to_numpy()
            sets = [shingles.values.to_numpy() for shingles in nodes["shingles"]]
            roots = components[cluster_similar_sets(sets, percent)]
            is_merged = components != roots
            return pa.table({"node": components[is_merged], "other": roots[is_merged]})

        return (
            members.select("leader", block_col, "node", "component")
            .hint("shuffle_hash")
            .join(sets.select("node", "shingles"), "node")
            .groupBy("leader", block_col)
            .applyInArrow(find_edges, "node bigint, other bigint")
        )


def _replicate_hubs_to_blocks(large_buckets: DataFrame) -> DataFrame:
    """Replicate each large bucket's most central nodes to all of its blocks.

    An original shares every band with many of its duplicates, so it is in the most large buckets.
    """
    centrality = F.sum("filled").over(Window.partitionBy("node"))
    order = [F.desc("reach"), "node"]
    hubs = top_n_per_group(
        large_buckets.withColumn("reach", centrality), "leader", order, _HUBS_PER_BUCKET
    )
    return hubs.select(
        "node", "leader", F.explode(F.sequence(F.lit(0), F.ceil("filled") - 1))
    )


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("leader", "node"), n_blocks)
