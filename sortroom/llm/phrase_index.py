"""A positional inverted index of the corpus, supporting exact phrase and proximity search.

The index is partitioned by document: each row is a segment covering a few megabytes of text, with
the positions of all its words. Building and searching therefore need no shuffle, and even the most
frequent term's posting list is distributed as evenly as the corpus.
"""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sortroom.common.scaling import join_skewed, join_salted, broadcast_if_small
from sortroom.common.scratch import materialize
from sortroom.llm import batches
from sortroom.llm.documents import KEY_TYPE, select_keyed_texts

# A word is a run of ASCII digits, lowercase ASCII letters and non-ASCII characters.
INDEX_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = batches.build_word_byte_mask(
    bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
)

SEGMENT_BYTES = 4 << 20
PHRASE_BLOCK_BYTES = 16 << 20
_CANDIDATES_PER_BATCH = 1 << 19

_SEGMENT_SCHEMA = (
    f"doc_keys array<{KEY_TYPE}>, doc_words array<bigint>,"
    " terms array<binary>, term_counts binary, positions binary"
)
_MATCH_SCHEMA = f"doc_key {KEY_TYPE}, start bigint, end bigint"


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build index segments covering every word of every text, lowercasing ASCII letters only.

    `doc_keys` and `doc_words` list a segment's documents and their word counts. `positions` holds
    the sorted positions of each of the `terms` in turn and `term_counts` their frequencies, both
    as 32-bit integers. Write the result with `staging.PARQUET_OPTIONS` before searching it.
    """

    def build_segments(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_text_size(record_batches, segment_bytes):
            terms, term_ids, doc_starts = _words(batch["text"])
            postings = np.sort(
                term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
            )
            yield pa.record_batch(
                {
                    "doc_keys": batches.to_single_row_list(batch["doc_key"]),
                    "doc_words": batches.to_single_row_list(np.diff(doc_starts)),
                    "terms": batches.to_single_row_list(terms),
                    "term_counts": [np.bincount(term_ids).astype("<u4").tobytes()],
                    "positions": [postings.astype("<u4").tobytes()],
                }
            )

    return select_keyed_texts(docs).mapInArrow(build_segments, _SEGMENT_SCHEMA)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return `doc_key` and `n_words` for each indexed document."""
    return index.select(
        F.inline(F.arrays_zip("doc_keys", "doc_words")).alias("doc_key", "n_words")
    )


def search(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    block_bytes: int = PHRASE_BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_key`, `start`, `end` and the `query` row for every match of the `phrase` column.

    A match starts at each position from which the phrase's words appear in order, with at most
    `slop` other words in between, and ends as early as possible. Positions are zero-based word
    offsets within a document, and `end` is exclusive. Null or wordless phrases match nothing.

    The distinct rows of `phrases` are broadcast if they fit in `block_bytes`. Otherwise each is
    joined only to the segments containing its rarest term, which process them one block at a time.
    """
    queries = phrases.filter(F.col("phrase").isNotNull()).select(
        F.struct("*").alias("query")
    )
    queries = queries.distinct().withColumn(
        "n_bytes", F.octet_length(F.to_json("query"))
    )
    schema = StructType.fromDDL(_MATCH_SCHEMA).add(queries.schema["query"])
    if (queries.agg(F.sum("n_bytes")).first()[0] or 0) > block_bytes:
        return _search_by_joins(index, queries, slop, block_bytes, schema)
    broadcast_queries = index.sparkSession.sparkContext.broadcast(queries.toArrow())

    def search_partition(
        segments: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _iter_matches(segments, broadcast_queries.value, slop)

    return index.mapInArrow(search_partition, schema)


def tokenize_for_index(text: Column) -> Column:
    """Split `text` into words using the same tokenization as the index."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(INDEX_WORD_PATTERN), 0)


def _search_by_joins(
    index: DataFrame,
    queries: DataFrame,
    slop: int,
    block_bytes: int,
    schema: StructType,
) -> DataFrame:
    segments = index.withColumn("segment", F.xxhash64("doc_keys"))
    segment_terms = segments.select("segment", F.explode("terms").alias("term"))
    terms = F.array_distinct(tokenize_for_index(F.col("query.phrase"))).cast(
        "array<binary>"
    )
    query_terms = queries.withColumn("term", F.explode(terms))
    term_hashes = broadcast_if_small(
        query_terms.select(F.xxhash64("term").alias("hash")).distinct()
    )
    segment_terms = segment_terms.join(
        term_hashes, F.xxhash64("term") == F.col("hash"), "semi"
    )
    rarest_terms = (
        join_salted(query_terms, segment_terms.groupBy("term").count(), "term", "query")
        .groupBy("query", "n_bytes")
        .agg(F.min(F.struct("count", "term"))["term"].alias("term"))
    )
    routed = materialize(
        join_salted(rarest_terms, segment_terms.distinct(), "term", "query", "inner")
    )
    block_counts = routed.groupBy("segment").agg(
        F.ceil(F.sum("n_bytes") / block_bytes).alias("n_blocks")
    )
    block_counts = materialize(block_counts)
    block = F.pmod(F.xxhash64("query"), "n_blocks").alias("block")
    routed = join_skewed(routed, block_counts, "segment", "query").select(
        "segment", block, "query"
    )
    blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    segments = segments.join(broadcast_if_small(block_counts), "segment").withColumn(
        "block", blocks
    )

    def search_group(group_segments: pa.Table, group_queries: pa.Table) -> pa.Table:
        matches = list(_iter_matches(group_segments.to_batches(), group_queries, slop))
        return pa.Table.from_batches(matches) if matches else pa.table({})

    keys = ("segment", "block")
    return (
        segments.groupBy(*keys)
        .cogroup(routed.groupBy(*keys))
        .applyInArrow(search_group, schema)
    )


def _iter_matches(
    segments: Iterable[pa.RecordBatch], queries: pa.Table, slop: int
) -> Iterator[pa.RecordBatch]:
    query_rows = queries["query"].combine_chunks()
    if not len(query_rows):
        return
    words, word_ids, phrase_starts = _words(query_rows.field("phrase"))
    for row in (row for batch in segments for row in batch.to_struct_array()):
        segment = _Segment(row)
        terms = segment.term_numbers(words)[word_ids]
        for phrase, doc, start, end in segment.matches(terms, phrase_starts, slop):
            doc_keys = row["doc_keys"].values.take(doc)
            yield pa.record_batch(
                {
                    "doc_key": doc_keys,
                    "start": start,
                    "end": end,
                    "query": query_rows.take(phrase),
                }
            )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    return batches.split_words(pc.ascii_lower(texts), _WORD_BYTES)


class _Segment:
    """One index row, with its posting lists in a single array sorted by term and position."""

    def __init__(self, row: pa.StructScalar):
        self._terms = row["terms"].values
        self._counts = np.append(
            np.frombuffer(row["term_counts"].as_buffer(), "<u4"), 0
        )
        self._list_starts = batches.lengths_to_offsets(self._counts)
        self._positions = np.frombuffer(row["positions"].as_buffer(), "<u4")
        postings = batches.lengths_to_run_ids(self._counts) << 32 | self._positions
        self._postings = np.append(postings, 1 << 62)
        self._doc_starts = batches.lengths_to_offsets(
            row["doc_words"].values.to_numpy()
        )

    def term_numbers(self, words: pa.Array) -> np.ndarray:
        """Map words to segment-local term IDs. Missing words share an ID with no postings."""
        term_ids = pc.index_in(words, self._terms.cast(words.type)).fill_null(
            len(self._terms)
        )
        return term_ids.to_numpy().astype(np.int64)

    def matches(
        self, terms: np.ndarray, phrase_starts: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (phrase, document, start, end) arrays for the phrases concatenated in `terms`.

        Candidate starts are the positions of a phrase's rarest term minus its offset in the phrase.
        They are then filtered against the other terms' posting lists, rarest first.
        """
        lengths = np.diff(phrase_starts)
        n_missing = np.diff(
            batches.lengths_to_offsets(self._counts[terms] == 0)[phrase_starts]
        )
        eligible = np.flatnonzero((lengths > 0) & (n_missing == 0))
        token_indices = batches.concat_ranges(
            phrase_starts[eligible], lengths[eligible]
        )
        order = np.lexsort(
            (
                self._counts[terms[token_indices]],
                batches.lengths_to_run_ids(lengths[eligible]),
            )
        )
        by_rarity = np.empty_like(terms)
        by_rarity[token_indices] = token_indices[order]
        rarest = by_rarity[phrase_starts[eligible]]
        n_candidates = self._counts[terms[rarest]]
        for batch in batches.slice_by_weight(
            n_candidates * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            posting_indices = batches.concat_ranges(
                self._list_starts[terms[rarest[batch]]], n_candidates[batch]
            )
            offset = np.repeat(
                rarest[batch] - phrase_starts[eligible[batch]], n_candidates[batch]
            )
            start = (
                (self._positions[posting_indices] - offset)[:, None]
                - np.arange(slop + 1)
            ).ravel()
            phrase = np.repeat(eligible[batch], n_candidates[batch] * (slop + 1))
            candidates = np.sort((phrase << 32 | start)[start >= 0])
            phrase, start = np.divmod(
                candidates[batches.run_start_mask(candidates)], 1 << 32
            )

            for rank in range(0 if slop else 1, lengths[phrase].max(initial=0)):
                token_idx = by_rarity[
                    phrase_starts[phrase] + np.minimum(rank, lengths[phrase] - 1)
                ]
                offset = token_idx - phrase_starts[phrase]
                max_position = start + offset + slop * (offset > 0)
                in_range = self._next(terms[token_idx], start + offset) <= max_position
                phrase, start = phrase[in_range], start[in_range]

            end = self._earliest_end(
                terms, phrase_starts[phrase], lengths[phrase], start
            )
            doc = np.searchsorted(self._doc_starts, start, "right") - 1
            is_match = end <= np.minimum(
                start + lengths[phrase] + slop, self._doc_starts[doc + 1]
            )
            doc_start = self._doc_starts[doc]
            yield phrase[is_match], doc[is_match], (start - doc_start)[is_match], (
                end - doc_start
            )[is_match]

    def _earliest_end(
        self,
        terms: np.ndarray,
        phrase_start: np.ndarray,
        length: np.ndarray,
        start: np.ndarray,
    ) -> np.ndarray:
        end = start.copy()
        for offset in range(length.max(initial=0)):
            is_active = offset < length
            end[is_active] = (
                self._next(terms[phrase_start[is_active] + offset], end[is_active]) + 1
            )
        return end

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after `position`, or a past-the-end sentinel."""
        base = term << 32
        next_posting = self._postings[np.searchsorted(self._postings, base + position)]
        return np.minimum(next_posting - base, 1 << 31)
