"""Batch BM25 ranking of all documents for many query items, using integer arithmetic.

1. Read the corpus totals and the document frequency of each query term from the `term_index`.
2. Partition the items into query *plans* of bounded size, and build each plan's `query_sharing`
   graph of common term sets in a task.
3. Score every plan against every segment. Shared accumulators are computed once and combined along
   the graph, and the task emits only each item's top-k documents for that segment.

Nothing is pruned, so the ranking is exact. Postings are shuffled only if the plans are too large
to broadcast.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.common.ranking import top_n_per_group
from sortroom.common.scaling import join_salted
from sortroom.common.scratch import materialize
from sortroom.llm import batches, term_index
from sortroom.llm.documents import text_or_empty
from sortroom.llm.query_sharing import SharingGraph, build_sharing_graph
from sortroom.llm.staging import Staging
from sortroom.llm.term_index import SEGMENT_BYTES, Segment, split_terms

_SEGMENTS_PER_TILE = 8
_PLAN_COLUMNS = (
    "terms array<binary>, weights array<bigint>, n_shared bigint, term_edges array<bigint>, "
    "node_edges array<bigint>, n_bytes bigint"
)


@dataclass(frozen=True)
class RankingConfig:
    """The number of results per item, and the BM25 parameters k1 (in tenths) and b (in percent)."""

    n_best: int = 10
    k1_tenths: int = 8
    b_percent: int = 90


@dataclass(frozen=True)
class PlanLimits:
    """Memory limits for query plans. They do not affect results.

    A plan holds at most `n_items` items and `n_terms` terms in total, or a single oversized item.
    Plans totalling more than `broadcast_bytes` are shuffled with the segments instead of broadcast.
    """

    n_items: int = 1024
    n_terms: int = 65_536
    broadcast_bytes: int = 32 << 20


def search_documents(
    docs: DataFrame, items: DataFrame, ranking: RankingConfig = RankingConfig()
) -> DataFrame:
    """Build a temporary index over `docs` and run `search` against it."""
    with Staging(docs.sparkSession) as staging:
        return search(staging.write(term_index.build_index(docs)), items, ranking)


def search(
    index: DataFrame,
    items: DataFrame,
    ranking: RankingConfig = RankingConfig(),
    limits: PlanLimits = PlanLimits(),
) -> DataFrame:
    """Return each item's top documents: `item_id`, 1-based `rank`, `doc_id` and a positive `score`.

    For N documents with L terms in total, a term with document frequency df has weight
    w = floor(1000 * ln((2N + 2) / (2df + 1))). A document of n terms has relative length
    m = 100 - b + b * n * N div L. Each distinct item term that occurs tf times in the document adds
    w * (10^9 * tf div (1000 * tf + k1 * m)) to its score.

    Ties are broken by ascending `doc_id`, nulls last. Every corpus row is a document, so a
    duplicated row counts twice and takes two ranks. Rows of `items` with the same `item_id`,
    including null, are merged into one item with the union of their terms. A null or empty text has
    no terms: it matches nothing and is excluded from N. If either table is empty, so is the result.
    """
    n_documents, n_terms = term_index.corpus_size(index)
    id_type = items.schema["item_id"].dataType.simpleString()
    with Staging(index.sparkSession) as staging:
        item_terms = staging.write(_extract_item_terms(items, id_type))
        frequencies = term_index.document_frequencies(index, item_terms)
        matched_terms = staging.write(
            join_salted(item_terms, frequencies, "term", "item_id", "inner")
        )
        plans = staging.write(_build_plans(matched_terms, n_documents, id_type, limits))
        scorer = _Scorer(ranking, n_documents, n_terms, id_type)
        n_plan_bytes = plans.agg(F.sum("n_bytes")).first()[0] or 0
        if n_plan_bytes <= limits.broadcast_bytes:
            candidates = scorer.in_place(index, plans)
        else:
            candidates = scorer.in_tiles(
                index, plans, math.ceil(n_plan_bytes / limits.broadcast_bytes)
            )
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        top_docs = top_n_per_group(
            candidates, "item_id", order, ranking.n_best, place="rank"
        )
        return materialize(top_docs.select("item_id", "rank", "doc_id", "score"))


def _extract_item_terms(items: DataFrame, id_type: str) -> DataFrame:
    def tokenize(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_text_size(record_batches, SEGMENT_BYTES):
            terms, term_ids, text_offsets = split_terms(batch["text"])
            item_ids = batch["item_id"].take(
                batches.lengths_to_run_ids(np.diff(text_offsets))
            )
            yield pa.record_batch({"item_id": item_ids, "term": terms.take(term_ids)})

    texts = items.select("item_id", text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize, f"item_id {id_type}, term binary").distinct()


def _build_plans(
    matched_terms: DataFrame, n_documents: int, id_type: str, limits: PlanLimits
) -> DataFrame:
    """Return one row per plan. Item groups target half a plan's capacity and split on overflow."""

    def build_group_plans(group: pa.Table) -> pa.Table:
        group = group.sort_by([("item_id", "ascending"), ("term", "ascending")])
        n_terms = np.bincount(_dictionary_encode(group["item_id"])[1])
        offsets = batches.lengths_to_offsets(n_terms)
        min_item_size = -(-limits.n_terms // limits.n_items)
        return pa.concat_tables(
            _build_plan(
                group[offsets[item_slice.start] : offsets[item_slice.stop]], n_documents
            )
            for item_slice in batches.slice_by_weight(
                np.maximum(n_terms, min_item_size), limits.n_terms
            )
        )

    n_items, n_pairs = matched_terms.agg(
        F.count_distinct("item_id"), F.count("*")
    ).first()
    n_groups = 1 + 2 * max(n_items // limits.n_items, n_pairs // limits.n_terms)
    idf = F.floor(
        1000 * F.log(F.lit(2.0 * n_documents + 2) / (2 * F.col("n_holders") + 1))
    )
    return (
        matched_terms.withColumn("weight", idf)
        .groupBy(F.pmod(F.xxhash64("item_id"), F.lit(n_groups)))
        .applyInArrow(build_group_plans, f"item_ids array<{id_type}>, {_PLAN_COLUMNS}")
    )


def _build_plan(pairs: pa.Table, n_documents: int) -> pa.Table:
    (item_ids, item_idx), (terms, term_idx) = _dictionary_encode(
        pairs["item_id"]
    ), _dictionary_encode(pairs["term"])
    weights, doc_freqs = np.zeros((2, len(terms)), np.int64)
    weights[term_idx], doc_freqs[term_idx] = pairs["weight"], pairs["n_holders"]
    graph = build_sharing_graph(item_idx, term_idx, doc_freqs / n_documents)
    plan = pa.table(
        {
            "item_ids": batches.to_single_row_list(item_ids),
            "terms": batches.to_single_row_list(terms),
            "weights": batches.to_single_row_list(weights),
            "n_shared": [graph.n_shared],
            "term_edges": batches.to_single_row_list(graph.term_edges.ravel()),
            "node_edges": batches.to_single_row_list(graph.node_edges.ravel()),
        }
    )
    return plan.append_column("n_bytes", [[plan.nbytes]])


def _dictionary_encode(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    encoded = values.combine_chunks().dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class _Scorer:
    """Computes each item's top-k documents within each segment."""

    ranking: RankingConfig
    n_documents: int
    n_terms: int
    id_type: str

    def in_place(self, index: DataFrame, plans: DataFrame) -> DataFrame:
        """Broadcast all plans and score the segments without shuffling them."""
        broadcast_plans = index.sparkSession.sparkContext.broadcast(plans.toArrow())

        def score_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in record_batches:
                yield from self._leaders(Segment.each_of(batch), broadcast_plans.value)

        return index.mapInArrow(score_partition, self._schema)

    def in_tiles(
        self, index: DataFrame, plans: DataFrame, n_plan_blocks: int
    ) -> DataFrame:
        """Cogroup every block of plans with every block of segments and score each pair."""
        n_blocks = {
            "of_plans": n_plan_blocks,
            "of_index": 1 + index.count() // _SEGMENTS_PER_TILE,
        }

        def group_by_tile(
            df: DataFrame, ids_col: str, block_col: str, other_block_col: str
        ):
            block = F.pmod(F.hash(ids_col, "terms"), F.lit(n_blocks[block_col]))
            other_blocks = F.explode(
                F.sequence(F.lit(0), F.lit(n_blocks[other_block_col] - 1))
            )
            return (
                df.withColumn(block_col, block)
                .withColumn(other_block_col, other_blocks)
                .groupBy(*n_blocks)
            )

        def score_tile(segments: pa.Table, tile_plans: pa.Table) -> pa.Table:
            id_type = tile_plans["item_ids"].type.value_type
            schema = pa.schema(
                {"item_id": id_type, "doc_id": "int64", "score": "int64"}
            )
            candidates = self._leaders(Segment.each_of(segments), tile_plans)
            return pa.Table.from_batches(candidates, schema)

        segments = group_by_tile(index, "doc_ids", "of_index", "of_plans")
        tiles = segments.cogroup(
            group_by_tile(plans, "item_ids", "of_plans", "of_index")
        )
        return tiles.applyInArrow(score_tile, self._schema)

    @property
    def _schema(self) -> str:
        return f"item_id {self.id_type}, doc_id bigint, score bigint"

    def _leaders(
        self, segments: Iterable[Segment], plans: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        for segment in segments:
            length_norms = self._damping(segment.lengths)
            for row in range(plans.num_rows):
                item_ids = plans["item_ids"][row].values
                graph = SharingGraph(
                    plans["n_shared"][row].as_py(),
                    len(item_ids),
                    plans["term_edges"][row].values.to_numpy().reshape(-1, 2),
                    plans["node_edges"][row].values.to_numpy().reshape(-1, 2),
                )
                doc_freqs, posting_docs, term_freqs = segment.postings(
                    plans["terms"][row].values
                )
                weights = np.repeat(plans["weights"][row].values.to_numpy(), doc_freqs)
                impacts = weights * (
                    10**9
                    * term_freqs
                    // (1000 * term_freqs + length_norms[posting_docs])
                )
                scores = graph.accumulate(
                    doc_freqs, posting_docs, impacts, len(length_norms)
                )
                item_idx, doc_idx = _top_k_per_row(scores, self.ranking.n_best)
                yield pa.record_batch(
                    {
                        "item_id": item_ids.take(item_idx),
                        "doc_id": segment.doc_ids.take(doc_idx),
                        "score": scores[item_idx, doc_idx],
                    }
                )

    def _damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return k1 times each document's relative length. Intermediate values may exceed int64."""
        b = self.ranking.b_percent
        relative_lengths = (
            100
            - b
            + b * self.n_documents * lengths.astype(object) // max(self.n_terms, 1)
        )
        return self.ranking.k1_tenths * relative_lengths.astype(np.int64)


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, column) indices of each row's top `k` positive scores, leftmost on ties."""
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth, axis=1)[:, kth, None]
    is_above = scores > threshold
    is_tied = scores == threshold
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above
        | is_tied
        & (threshold > 0)
        & (is_tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)
    )
