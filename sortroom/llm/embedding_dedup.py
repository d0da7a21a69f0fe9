"""Deduplicate embeddings by cosine similarity, keeping one per group of near-duplicates.

1. Identical vectors collapse into one *node*, so exact duplicates add no further cost.
2. `nn_descent` finds each node's near neighbours, and `vector_links` turns them into exact links.
3. An audit compares sampled nodes with all others by brute force. While the recall of their links
   is too low, the graph is reseeded from twice as many new trees and NN-descent runs again.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.common.scaling import join_skewed, broadcast_if_small
from sortroom.common.scratch import materialize
from sortroom.llm import vectors
from sortroom.llm.components import connected_components, with_components
from sortroom.llm.documents import row_as_struct
from sortroom.llm.nn_descent import NNDescentConfig, NeighbourGraph
from sortroom.llm.staging import Staging
from sortroom.llm.vector_links import BLOCK_NODES, count_links

logger = logging.getLogger(__name__)

MIN_COSINE = 0.95

_AUDIT_BATCH_ROWS = 512


@dataclass(frozen=True)
class RecallAuditConfig:
    """Audit sample size, target recall and maximum number of retries with a wider search."""

    n_nodes: int = 2000
    min_recall: float = 0.99
    max_widenings: int = 5


@dataclass(frozen=True)
class VectorGroups:
    """Grouping result: one row in `rows` per input row, and the audited recall after each search.

    Recall is the fraction of the audited nodes' links that were found, taken as the lower of the
    micro-average over links and the macro-average over nodes. It is 1 if they have no links.
    """

    rows: DataFrame
    recalls: list[float]


def group_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    descent: NNDescentConfig = NNDescentConfig(),
    audit: RecallAuditConfig = RecallAuditConfig(),
    block_nodes: int = BLOCK_NODES,
) -> VectorGroups:
    """Map each (`vec_id`, `embedding`) row to `vec_id`, `digest`, `n_links` and `component_id`.

    Two rows are linked only if their double-precision cosine similarity is at least `min_cosine`.
    `component_id` is the minimum id reachable from a row, including its own, and is null only if
    all those ids are null. Duplicate rows are linked like any identical vectors. Null, empty and
    zero vectors, and those with null or non-finite elements, have no links. Vectors of different
    lengths are never linked. Links are rarely missed, but which ones may depend on the
    partitioning. A warning is logged if the target recall is never reached.
    """
    with Staging(embeddings.sparkSession) as staging:
        nodes = staging.write(_encode_distinct_vectors(embeddings))
        staging.release_shuffles()
        expected = staging.write(
            _count_links_brute_force(nodes, min_cosine, audit.n_nodes)
        )
        graph = NeighbourGraph(nodes, min_cosine, descent, staging)
        recalls = []
        for attempt in range(audit.max_widenings + 1):
            graph.seed(descent.n_trees << attempt)
            graph.descend()
            link_counts = count_links(
                graph.near_edges(), nodes, min_cosine, block_nodes, staging
            )
            found = staging.write(
                link_counts.groupBy("node").agg(F.sum("n_links").alias("n_found"))
            )
            recalls.append(_compute_recall(expected, found))
            if recalls[-1] >= audit.min_recall:
                break
        else:
            logger.warning("Only %.3f of the audited links were found", recalls[-1])

        linked = nodes.join(broadcast_if_small(found), "node", "left").fillna(
            {"n_found": 0}
        )
        n_links = (F.col("n_found") + F.col("n_copies") - 1).alias("n_links")
        linked = linked.select("node", "digest", "lowest_id", n_links).filter(
            "n_links > 0"
        )
        linked = staging.write(
            with_components(linked, connected_components(link_counts, staging))
        )
        component_ids = linked.groupBy("component").agg(
            F.min("lowest_id").alias("component_id")
        )
        labelled_nodes = staging.write(
            join_skewed(linked, component_ids, "component", "node")
        )
        rows = embeddings.select(F.col("vec_id").cast("long"), _embedding_digest())
        rows = join_skewed(rows, labelled_nodes, "digest", "vec_id").select(
            "vec_id",
            "digest",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        return VectorGroups(materialize(rows), recalls)


def deduplicate_embeddings(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Keep the rows whose id is their component id, including repeated rows, with all columns."""
    groups = group_embeddings(embeddings, min_cosine).rows
    duplicates = groups.filter(~F.col("vec_id").eqNullSafe(F.col("component_id")))
    duplicates = broadcast_if_small(
        duplicates.select(F.struct("vec_id", "digest").alias("key"))
    )
    key = F.struct(
        F.col("vec_id").cast("long").alias("vec_id"), _embedding_digest()
    ).alias("key")
    return (
        embeddings.select(key, row_as_struct())
        .join(duplicates, "key", "anti")
        .select("document.*")
    )


def _embedding_digest() -> Column:
    """Hash a vector to 128 bits. Null if it is empty or has nulls, which Spark's hashes skip."""
    is_valid = (F.size("embedding") > 0) & ~F.exists("embedding", F.isnull)
    halves = (
        F.xxhash64(F.lit(half), "embedding").alias(half) for half in ("high", "low")
    )
    return F.when(is_valid, F.struct(*halves)).alias("digest")


def _encode_distinct_vectors(embeddings: DataFrame) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            group
            for input_batch in batches
            for group in vectors.group_by_length(input_batch, "vector")
        ):
            values = vectors.to_matrix(batch["vector"])
            valid_rows = batch.filter(
                np.isfinite(values).all(axis=1) & values.any(axis=1)
            )
            if valid_rows.num_rows:
                yield valid_rows.append_column(
                    "code", vectors.encode(valid_rows["vector"])
                )

    distinct_vectors = (
        embeddings.select(
            F.col("vec_id").cast("long"), "embedding", _embedding_digest()
        )
        .groupBy("digest")
        .agg(
            F.first("embedding").alias("vector"),
            F.count("*").alias("n_copies"),
            F.min("vec_id").alias("lowest_id"),
        )
        .withColumn("node", F.monotonically_increasing_id())
        .filter(F.isnotnull("digest"))
    )
    return distinct_vectors.mapInArrow(
        encode_batches, f"{distinct_vectors.schema.toDDL()}, code binary"
    )


def _count_links_brute_force(
    nodes: DataFrame, min_cosine: float, sample_size: int
) -> DataFrame:
    """Return `node` and its exact link count, `n_due`, for each sampled node that has links."""
    sample = (
        nodes.orderBy("digest").limit(sample_size).select("node", "vector").toArrow()
    )
    sample_broadcast = nodes.sparkSession.sparkContext.broadcast(
        sample.combine_chunks().to_batches()
    )

    def count_sample_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sample_by_dim = {
            len(group["vector"][0]): (
                group["node"].to_numpy(),
                vectors.l2_normalize(group["vector"]),
            )
            for sample_batch in sample_broadcast.value
            for group in vectors.group_by_length(sample_batch, "vector")
        }
        for batch in (
            group
            for input_batch in batches
            for group in vectors.group_by_length(input_batch, "vector")
        ):
            if len(batch["vector"][0]) not in sample_by_dim:
                continue
            ids, unit_vectors = sample_by_dim[len(batch["vector"][0])]
            n_expected = np.zeros(len(ids), np.int64)
            for offset in range(0, batch.num_rows, _AUDIT_BATCH_ROWS):
                block = batch.slice(offset, _AUDIT_BATCH_ROWS)
                sample_idx, block_idx = np.nonzero(
                    unit_vectors @ vectors.l2_normalize(block["vector"]).T >= min_cosine
                )
                is_other_node = ids[sample_idx] != block["node"].to_numpy()[block_idx]
                np.add.at(
                    n_expected,
                    sample_idx,
                    block["n_copies"].to_numpy()[block_idx] * is_other_node,
                )
            yield pa.record_batch(
                {"node": ids[n_expected > 0], "n_due": n_expected[n_expected > 0]}
            )

    counts = nodes.select("node", "vector", "n_copies").mapInArrow(
        count_sample_links, "node long, n_due long"
    )
    return counts.groupBy("node").agg(F.sum("n_due").alias("n_due"))


def _compute_recall(expected: DataFrame, found: DataFrame) -> float:
    n_nodes, n_expected = expected.agg(F.count("*"), F.sum("n_due")).first()
    if not n_nodes:
        return 1.0
    audited = found.join(F.broadcast(expected), "node")
    n_found, recall_sum = audited.agg(
        F.sum("n_found"), F.sum(found.n_found / expected.n_due)
    ).first()
    return min((n_found or 0) / n_expected, (recall_sum or 0) / n_nodes)
