"""An inverted index of term frequencies, partitioned by document.

Each row is a *segment* holding the postings for a few megabytes of text. This spreads frequent
terms across all segments and lets a document's full score be computed locally within its segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.common.scaling import broadcast_if_small
from sortroom.llm import batches
from sortroom.llm.documents import repartition_small_input, text_or_empty

SEGMENT_BYTES = 4 << 20
SEGMENT_DOCUMENTS = 2048
SEGMENT_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, terms array<binary>, n_holders array<int>, "
    "holders binary, counts binary"
)

_TERM_BYTES = batches.build_word_byte_mask(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class Segment:
    """An index segment, with documents sorted by ascending id and `lengths` measured in terms.

    Postings are stored in the order of `terms`, and `n_holders` is each term's document frequency.
    Each posting has a segment-local document index in `holders` and a term frequency in `counts`.
    """

    doc_ids: pa.Array
    lengths: np.ndarray
    terms: pa.Array
    n_holders: np.ndarray
    holders: np.ndarray
    counts: np.ndarray

    @classmethod
    def each_of(cls, batch: pa.RecordBatch | pa.Table) -> Iterator["Segment"]:
        """Yield one segment per index row in `batch`."""
        for row_idx in range(batch.num_rows):
            yield cls(
                batch["doc_ids"][row_idx].values,
                batch["lengths"][row_idx].values.to_numpy(),
                batch["terms"][row_idx].values,
                batch["n_holders"][row_idx].values.to_numpy(),
                np.frombuffer(batch["holders"][row_idx].as_buffer(), "<u2"),
                np.frombuffer(batch["counts"][row_idx].as_buffer(), "<u4"),
            )

    def postings(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return document frequencies, document indices and term frequencies for distinct `terms`."""
        query_idx = pc.index_in(self.terms, terms).fill_null(-1).to_numpy()
        matched_idx = np.flatnonzero(query_idx >= 0)
        starts, doc_freqs = np.zeros((2, len(terms)), np.int64)
        starts[query_idx[matched_idx]] = batches.lengths_to_offsets(self.n_holders)[
            matched_idx
        ]
        doc_freqs[query_idx[matched_idx]] = self.n_holders[matched_idx]
        posting_idx = batches.concat_ranges(starts, doc_freqs)
        return (
            doc_freqs,
            self.holders[posting_idx],
            self.counts[posting_idx].astype(np.int64),
        )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII using `batches.split_words`."""
    return batches.split_words(pc.ascii_lower(texts), _TERM_BYTES)


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build index segments for all rows without a shuffle. Persist them for repeated searches."""

    def build_segments(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_text_size(record_batches, segment_bytes):
            for start in range(0, batch.num_rows, SEGMENT_DOCUMENTS):
                yield _build_inverted_segment(
                    batch.slice(start, SEGMENT_DOCUMENTS).sort_by("doc_id")
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return repartition_small_input(texts).mapInArrow(build_segments, SEGMENT_SCHEMA)


def corpus_size(index: DataFrame) -> tuple[int, int]:
    """Return the number of documents with at least one term and the total term occurrences."""
    lengths = index.select(F.explode("lengths").alias("length"))
    return tuple(
        lengths.agg(F.count_if(F.col("length") > 0), F.sum("length")).fillna(0).first()
    )


def document_frequencies(index: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Return `term` and its document frequency (`n_holders`) for each query term in the index.

    Terms are matched by hash, so collisions may add terms that are not in `query_terms`.
    """
    hashes = broadcast_if_small(
        query_terms.select(F.xxhash64("term").alias("hash")).distinct()
    )
    return (
        index.select(
            F.inline(F.arrays_zip("terms", "n_holders")).alias("term", "n_holders")
        )
        .join(hashes, F.xxhash64("term") == F.col("hash"), "semi")
        .groupBy("term")
        .agg(F.sum("n_holders").alias("n_holders"))
    )


def _build_inverted_segment(docs: pa.RecordBatch) -> pa.RecordBatch:
    terms, term_sequence, text_starts = split_terms(docs["text"])
    lengths = np.diff(text_starts)
    term_doc_keys = np.sort(
        term_sequence.astype(np.int64) * SEGMENT_DOCUMENTS
        + batches.lengths_to_run_ids(lengths)
    )
    run_starts = np.flatnonzero(batches.run_start_mask(term_doc_keys))
    term_idx, doc_idx = np.divmod(term_doc_keys[run_starts], SEGMENT_DOCUMENTS)
    return pa.record_batch(
        {
            "doc_ids": batches.to_single_row_list(docs["doc_id"]),
            "lengths": batches.to_single_row_list(lengths),
            "terms": batches.to_single_row_list(terms),
            "n_holders": batches.to_single_row_list(
                np.bincount(term_idx).astype(np.int32)
            ),
            "holders": [doc_idx.astype("<u2").tobytes()],
            "counts": [
                np.diff(run_starts, append=len(term_doc_keys)).astype("<u4").tobytes()
            ],
        }
    )
