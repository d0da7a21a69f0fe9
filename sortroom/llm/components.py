"""Connected components using the alternating large-star/small-star method (Kiveris et al., 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.common.scaling import join_skewed, broadcast_if_small
from sortroom.llm.staging import Staging


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """Map each `node` to its `component` (minimum reachable node), given (`node`, `other`) links.

    A component's minimum node has no output row. The edge count never grows, the iteration count
    is roughly logarithmic, and edges of high-degree nodes are aggregated or salted, not collected.
    """
    edges = staging.write(_canonicalize_edges(links, F.col("node"), F.col("other")))
    while not _is_star_forest(edges):
        edges = staging.write(_small_star(staging.write(_large_star(edges))))
    return edges.withColumnRenamed("lower", "component")


def merge_components(
    components: DataFrame, links: DataFrame, staging: Staging
) -> DataFrame:
    """Update a `connected_components` result with additional links between component ids."""
    merged = connected_components(links, staging)
    remapped = join_skewed(
        components, merged.toDF("component", "into"), "component", "node"
    )
    return staging.write(
        merged.union(remapped.select("node", F.coalesce("into", "component")))
    )


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`, defaulting to the node itself."""
    joined = df.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _canonicalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient edges from the higher to the lower node, dropping self-loops and duplicates."""
    edges = df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
    )
    return edges.filter(F.col("node") != F.col("lower")).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "lower")
    joined = join_skewed(edges, min_neighbours, "lower", "node")
    return joined.select("node", F.coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    joined = join_skewed(edges, _get_min_neighbours(edges), "node", "lower")
    src = F.when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lower")
    )
    return _canonicalize_edges(joined, src, F.col("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("lower", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_upper") == 1) & (F.col("n") > 1)).count() == 0
