"""Deduplicate long substrings across the corpus using longest previous factors (LPF).

A suffix whose LPF is at least `min_bytes` starts a duplicate. Only suffixes that share a prefix of
that length need to be compared, so the suffix array is built in independent *buckets*:

1. Group consecutive suffixes with the same anchor (minimizer) into a *run*. The bytes they all
   share from the anchor onwards form the bucket key. Runs are shuffled as fingerprints, and
   buckets with a single run are skipped.
2. Among runs with identical content, sort only the first and last occurrences. The middle ones
   have the same factors as the last, so a billion copies cost no more to sort than two.
3. Fetch the bytes of these runs, group them by bucket and compute factors from the suffix array.
4. Split any bucket that is too large for one task, using a smaller anchor window and therefore
   longer keys. In the limit, a bucket holds a single string, which has at most two runs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.common.scaling import join_skewed, broadcast_if_small
from sortroom.common.scratch import materialize
from sortroom.llm import batches
from sortroom.llm.documents import KEY_TYPE, select_keyed_texts
from sortroom.llm.staging import Staging
from sortroom.llm.suffix_order import (
    RANKED_BYTES,
    split_into_anchor_runs,
    longest_previous_factors,
)

MIN_BYTES = 400
BUCKET_SUFFIXES = 100_000

_REACH_DIVISOR = 20
_BATCH_BYTES = 4 << 20
_BYTES_PER_GROUP = 1 << 19
_SUFFIXES_PER_SORT = 1 << 11

_RUNS_SCHEMA = (
    f"place struct<doc_key:{KEY_TYPE},start:bigint,origin:bigint>,"
    " n_suffixes bigint, bucket bigint, digest binary"
)
_FACTORS_SCHEMA = f"doc_key {KEY_TYPE}, start bigint, end bigint, is_copy boolean"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, maximal removed `spans` and `kept` bytes.

    A byte is removed if it is part of a substring of `min_bytes` UTF-8 bytes that also occurs
    earlier, ordered by `doc_key` and offset. If `keep_first` is false, first occurrences are
    removed too. Matches may overlap or occur within one document, but never cross documents, and
    all are evaluated against the original input. Spans are byte offsets with an exclusive end, so
    a removal can split a multi-byte character.

    Null text is treated as empty. Rows with the same id and text count as one document, not as
    duplicates of each other.
    """
    if min_bytes < 2 or bucket_suffixes < 2:
        raise ValueError("min_bytes and bucket_suffixes must be at least 2")
    texts = select_keyed_texts(docs)
    with Staging(docs.sparkSession) as staging:
        levels = list(
            _build_partition_levels(texts, min_bytes, bucket_suffixes, staging)
        )
        chunks_to_sort = _union_all(level.to_sort for level in levels)
        n_bytes = sum(level.n_bytes for level in levels)
        factors = staging.write(_sort_buckets(chunks_to_sort, min_bytes, n_bytes))
        spans_to_remove = materialize(
            _union_all([factors, *(level.in_between for level in levels)])
            .filter(F.col("is_copy") | F.lit(not keep_first))
            .groupBy("doc_key")
            .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
        )
        staging.release_shuffles()
    with_spans = texts.join(spans_to_remove.hint("shuffle_hash"), "doc_key", "left")
    return with_spans.withColumn("spans", F.coalesce("spans", F.array())).mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


class _PartitionLevel(NamedTuple):
    """The output of one partitioning pass.

    `to_sort` holds the text chunks to sort, totalling at most `n_bytes`. `in_between` holds the
    spans of duplicate runs between the first and last occurrence.
    """

    to_sort: DataFrame
    n_bytes: int
    in_between: DataFrame


def _build_partition_levels(
    texts: DataFrame, depth: int, max_size: int, staging: Staging
) -> Iterator[_PartitionLevel]:
    """Split texts into bucketed runs, then subdivide oversized buckets until none remain."""
    chunks = texts.withColumn("origin", F.lit(0).cast("long"))
    window_size = max(1, min(depth * 4 // 5, depth - RANKED_BYTES + 1))
    n_bytes = F.col("n_suffixes") + depth - 1
    while True:
        runs = _filter_shared_buckets(
            staging.write(_runs(chunks, depth, window_size)), staging
        )
        first_and_last_runs = staging.write(_select_first_and_last_occurrences(runs))
        end = F.col("place.start") + n_bytes
        middle_spans = runs.join(first_and_last_runs, "place", "anti").select(
            "place.doc_key",
            "place.start",
            end.alias("end"),
            F.lit(True).alias("is_copy"),
        )
        size_aggs = [F.sum("n_suffixes").alias("size"), F.sum(n_bytes).alias("n_bytes")]
        bucket_sizes = staging.write(
            first_and_last_runs.groupBy("bucket").agg(*size_aggs)
        )
        total_bytes, largest_size = (
            bucket_sizes.agg(F.sum("n_bytes"), F.max("size")).fillna(1).first()
        )
        chunks = staging.write(_fetch_run_text(chunks, first_and_last_runs, depth))
        staging.release_shuffles()
        if largest_size <= max_size or window_size == 1:
            yield _PartitionLevel(chunks, total_bytes, middle_spans)
            return
        with_sizes = join_skewed(
            chunks, bucket_sizes.filter(F.col("size") > max_size), "bucket", "text"
        )
        yield _PartitionLevel(
            with_sizes.filter(F.isnull("size")).select(chunks.columns),
            total_bytes,
            middle_spans,
        )
        chunks = with_sizes.filter(F.isnotnull("size")).select(
            "doc_key", "text", "origin"
        )
        window_size = max(1, window_size // _REACH_DIVISOR)


def _filter_shared_buckets(runs: DataFrame, staging: Staging) -> DataFrame:
    shared_buckets = staging.write(
        runs.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return staging.write(join_skewed(runs, shared_buckets, "bucket", "place", "inner"))


def _select_first_and_last_occurrences(runs: DataFrame) -> DataFrame:
    return (
        runs.groupBy("bucket", "digest", "n_suffixes")
        .agg(F.array_distinct(F.array(F.min("place"), F.max("place"))).alias("places"))
        .select("bucket", "n_suffixes", F.explode("places").alias("place"))
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)


def _runs(chunks: DataFrame, depth: int, window_size: int) -> DataFrame:
    """Return each run's position (`place`), `n_suffixes`, `bucket` and content `digest`."""

    def fingerprint_runs(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_text_size(rows, _BATCH_BYTES):
            data, offsets = batches.to_byte_buffers(batch["text"])
            row_idx, start, anchor, n_suffixes = split_into_anchor_runs(
                data, offsets, depth, window_size
            )
            view, origin = memoryview(data), batch["origin"].to_numpy()[row_idx]
            bucket_keys = (
                view[pos : pos + depth - window_size + 1] for pos in anchor.tolist()
            )
            ends = start + n_suffixes + depth - 1
            contents = (
                view[begin:end] for begin, end in zip(start.tolist(), ends.tolist())
            )
            position_fields = [
                batch["doc_key"].take(row_idx),
                origin + start - offsets[row_idx],
                origin,
            ]
            yield pa.record_batch(
                {
                    "place": pa.StructArray.from_arrays(
                        position_fields, ["doc_key", "start", "origin"]
                    ),
                    "n_suffixes": n_suffixes,
                    "bucket": np.fromiter(
                        map(xxhash.xxh3_64_intdigest, bucket_keys), "u8"
                    ).view("i8"),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, contents), pa.binary()
                    ),
                }
            )

    return chunks.mapInArrow(fingerprint_runs, _RUNS_SCHEMA)


def _fetch_run_text(chunks: DataFrame, runs: DataFrame, depth: int) -> DataFrame:
    """Extract each run's text as a new chunk. Source chunks are shuffled once, not once per run."""
    chunk_key = ["doc_key", "origin"]
    run_struct = F.struct("start", "n_suffixes", "bucket")
    runs = runs.select("place.*", "n_suffixes", "bucket")
    runs_by_chunk = runs.groupBy(*chunk_key).agg(
        F.collect_list(run_struct).alias("runs")
    )
    start_pos = F.col("start") - F.col("origin") + 1
    n_bytes = F.col("n_suffixes") + depth - 1
    return (
        chunks.join(
            broadcast_if_small(runs.select(*chunk_key).distinct()), chunk_key, "semi"
        )
        .select(*chunk_key, F.col("text").cast("binary"))
        .dropDuplicates(chunk_key)
        .join(runs_by_chunk.hint("shuffle_hash"), chunk_key)
        .select(*chunk_key, "text", F.inline("runs"))
        .select(
            "doc_key",
            F.substring("text", start_pos.cast("int"), n_bytes.cast("int")).alias(
                "text"
            ),
            F.col("start").alias("origin"),
            "bucket",
        )
    )


def _sort_buckets(chunks: DataFrame, depth: int, n_bytes: int) -> DataFrame:
    """Sort each bucket's suffixes and return duplicate spans (`is_copy`) and their source spans."""

    def find_duplicate_spans(group: pa.Table) -> pa.Table:
        sort_keys = [(name, "ascending") for name in ("bucket", "doc_key", "origin")]
        group = group.sort_by(sort_keys, null_placement="at_start")
        data, offsets = batches.to_byte_buffers(group["text"].combine_chunks())
        n_suffixes = np.diff(offsets) - depth + 1
        starts = batches.concat_ranges(offsets[:-1], n_suffixes)
        is_bucket_start = np.append(
            batches.run_start_mask(group["bucket"].to_numpy()), True
        )
        bounds = batches.lengths_to_offsets(n_suffixes)[is_bucket_start]

        is_copy, is_source = np.zeros((2, len(starts)), bool)
        for bucket_slice in batches.slice_by_weight(
            np.diff(bounds), _SUFFIXES_PER_SORT
        ):
            suffix_slice = slice(bounds[bucket_slice.start], bounds[bucket_slice.stop])
            length, source = longest_previous_factors(data, starts[suffix_slice], depth)
            is_copy[suffix_slice] = length >= depth
            is_source[suffix_slice][source[length >= depth]] = True

        def build_spans(positions: np.ndarray, are_copies: bool) -> pa.Table:
            is_span_start = batches.run_start_mask(
                positions - np.arange(len(positions))
            )
            first = positions[is_span_start]
            last = positions[np.roll(is_span_start, -1)]
            row_idx = np.searchsorted(offsets, first, "right") - 1
            shift = group["origin"].to_numpy()[row_idx] - offsets[row_idx]
            return pa.table(
                {
                    "doc_key": group["doc_key"].take(row_idx),
                    "start": first + shift,
                    "end": last + depth + shift,
                    "is_copy": np.full(len(row_idx), are_copies),
                }
            )

        return pa.concat_tables(
            [build_spans(starts[is_copy], True), build_spans(starts[is_source], False)]
        )

    n_groups = math.ceil(n_bytes / _BYTES_PER_GROUP)
    grouped = chunks.withColumn("group_no", F.pmod("bucket", F.lit(n_groups))).groupBy(
        "group_no"
    )
    return grouped.applyInArrow(find_duplicate_spans, _FACTORS_SCHEMA)


def _remove_spans(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's sorted spans and remove them from its text."""
    for batch in batches.rebatch_by_text_size(rows, _BATCH_BYTES):
        data, offsets = batches.to_byte_buffers(batch["text"])
        row_idx = batches.lengths_to_run_ids(batch["spans"].value_lengths().to_numpy())
        start, end = (
            bound.to_numpy() + offsets[row_idx]
            for bound in batch["spans"].flatten().flatten()
        )
        running_max_end = np.maximum.accumulate(end)
        is_span_start = batches.run_start_mask(row_idx) | (
            start > np.roll(running_max_end, 1)
        )
        row_idx, start, end = (
            row_idx[is_span_start],
            start[is_span_start],
            running_max_end[np.roll(is_span_start, -1)],
        )

        retained_bytes = np.concatenate(
            [data[a:b] for a, b in zip([0, *end], [*start, len(data)])]
        )
        span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
        n_removed_before = batches.lengths_to_offsets(end - start)[span_offsets]
        bounds = [start - offsets[row_idx], end - offsets[row_idx]]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_key"].field("doc_id"),
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": batches.from_byte_buffers(
                    retained_bytes, offsets - n_removed_before
                ),
            }
        )
