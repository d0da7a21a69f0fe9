"""Near-duplicate detection and removal, keeping one document per group.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no
   further cost.
2. Nodes that share a MinHash band are candidates. Buckets with the same minimum node are merged
   into one *neighbourhood*, so a set is shuffled once rather than once per band.
3. Full shingle sets are recomputed for the candidates only, and `linking` verifies their edges.
   Candidates are never capped, however large the neighbourhood.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.common.scaling import join_skewed, broadcast_if_small
from sortroom.common.scratch import materialize
from sortroom.llm import batches
from sortroom.llm.components import with_components
from sortroom.llm.documents import KEY_TYPE, doc_key, select_keyed_texts, row_as_struct
from sortroom.llm.linking import BLOCK_NODES, Linker
from sortroom.llm.minhash import CirculantMinHash, SimilarityConfig, iter_shingle_sets
from sortroom.llm.staging import Staging

_BATCH_BYTES = 4 << 20


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return `doc_key`, `doc_id`, `n_shingles` and `keeper` (the group's canonical key) per row.

    A group is a connected component of the similarity graph. Words are split on ASCII whitespace,
    with A-Z lowercased. The canonical document has the lowest `doc_id`, nulls last, with ties
    broken by text hash. A text that is null or has no words matches nothing. Duplicate rows get
    the same result.
    """
    with Staging(docs.sparkSession) as staging:
        signatures = staging.write(_compute_signatures(docs, similarity))
        nodes = staging.write(_deduplicate_sets(signatures))
        members = staging.write(_build_neighbourhoods(nodes, staging))
        staging.release_shuffles()
        sets = staging.write(
            _shingle_candidates(docs, nodes.join(members, "node", "semi"), similarity)
        )
        components = Linker(sets, similarity.percent, block_nodes, staging).components(
            members
        )

        nodes = with_components(
            nodes.select("node", "set_digest", "doc_key"), components
        )
        canonical_keys = nodes.groupBy("component").agg(
            _first_by_doc_key(F.col("doc_key")).alias("keeper")
        )
        canonical_by_set = join_skewed(
            nodes, staging.write(canonical_keys), "component", "node"
        )
        canonical_by_set = staging.write(
            canonical_by_set.select("set_digest", "keeper")
        )
        return materialize(
            join_skewed(signatures, canonical_by_set, "set_digest", "doc_key").select(
                "doc_key",
                "doc_key.doc_id",
                "n_shingles",
                F.coalesce("keeper", "doc_key").alias("keeper"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one canonical row per near-duplicate group, with all its columns.

    If several rows share the canonical id and text, the one whose JSON sorts first is kept.
    """
    duplicate_keys = materialize(
        group_near_duplicates(docs, similarity)
        .groupBy("doc_key", (F.col("doc_key") == F.col("keeper")).alias("is_keeper"))
        .count()
        .filter(~F.col("is_keeper") | (F.col("count") > 1))
    )
    keyed_docs = docs.select(doc_key(), row_as_struct())
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select("doc_key")), "doc_key", "anti"
    )
    repeated_canonical_keys = duplicate_keys.filter("is_keeper").select("doc_key")
    if not repeated_canonical_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(
                broadcast_if_small(repeated_canonical_keys), "doc_key", "semi"
            )
            .groupBy("doc_key")
            .agg(F.min_by("document", F.to_json("document")))
        )
    return deduplicated.select("document.*")


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        minhash = None
        for batch in batches.rebatch_by_text_size(record_batches, _BATCH_BYTES):
            minhash = minhash or CirculantMinHash(similarity)
            sets = list(iter_shingle_sets(batch["text"], similarity.shingle_words))
            yield pa.record_batch(
                {
                    "doc_key": batch["doc_key"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets
                    ],
                    "bands": pa.array(map(minhash.bands, sets), pa.list_(pa.int64())),
                }
            )

    schema = (
        f"doc_key {KEY_TYPE}, n_shingles bigint, set_digest binary, bands array<bigint>"
    )
    return select_keyed_texts(docs).mapInArrow(hash_partition, schema)


def _first_by_doc_key(value: Column) -> Column:
    """Return `value` from the row with the lowest `doc_key`, ordering null ids last."""
    return F.min_by(value, F.struct(F.isnull("doc_key.doc_id"), "doc_key"))


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    return (
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("set_digest")
        .agg(
            _first_by_doc_key(F.struct("doc_key", "n_shingles", "bands")).alias("first")
        )
        .select(F.monotonically_increasing_id().alias("node"), "set_digest", "first.*")
    )


def _build_neighbourhoods(nodes: DataFrame, staging: Staging) -> DataFrame:
    """Return `leader`, `node` and `n_shingles` for nodes in shared buckets, including leaders."""
    node_bands = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    leaders = staging.write(
        node_bands.groupBy("band")
        .agg(F.min("node").alias("leader"), F.count("*").alias("n_nodes"))
        .filter(F.col("n_nodes") > 1)
        .select("band", "leader")
    )
    members = join_skewed(node_bands, leaders, "band", "node", "inner")
    return members.select("leader", "node", "n_shingles").distinct()


def _shingle_candidates(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute shingles for candidates only. Storing all sets takes more space than the text."""

    def shingle_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_text_size(record_batches, _BATCH_BYTES):
            sets = iter_shingle_sets(batch["text"], similarity.shingle_words)
            sets = pa.array([shingles.view(np.int64) for shingles in sets])
            yield pa.record_batch({"node": batch["node"], "shingles": sets})

    return (
        select_keyed_texts(docs)
        .join(broadcast_if_small(candidates.select("doc_key", "node")), "doc_key")
        .select("node", "text")
        .dropDuplicates(["node"])
        .mapInArrow(shingle_partition, "node bigint, shingles array<bigint>")
    )
