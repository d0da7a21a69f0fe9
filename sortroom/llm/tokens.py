"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sortroom.common.scaling import estimate_size_bytes
from sortroom.llm import batches
from sortroom.llm.documents import WHITE_SPACE, repartition_small_input, text_or_empty

ID_TYPE = np.dtype("<u4")
MAX_CACHED_BYTES = 64 << 20

_WORD_BYTES = batches.build_word_byte_mask(WHITE_SPACE.encode())
# Latin-1 letters, which all remain letters when lowercased, followed by optional punctuation.
_PLAIN_WORD = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[[:punct:]]*$"
_BATCH_BYTES = 8 << 20
_BYTES_PER_CALL = 32 << 10
_TASK_BYTES = 128 << 20
_MAX_TASKS = 1 << 30
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Return one row per chunk: `doc_id`, 0-based `piece`, token `start` and `length`, and `ids`.

    Each document is tokenized, terminated with `eos_id` and split every `max_tokens` tokens. `ids`
    holds little-endian unsigned 32-bit integers. Null or empty text produces one chunk containing
    only `eos_id`. Every row is tokenized, including duplicates, regardless of its id.

    `tokenizer_path` points to a `tokenizers` JSON file whose content is broadcast, so executors do
    not need access to the path. Set `by_word` if the tokenizer is uncased, drops whitespace, and
    splits on whitespace and between letters and punctuation. Each task then caches word encodings,
    producing the same ids several times faster.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches.rebatch_by_text_size(record_batches, _BATCH_BYTES):
            encoder = encoder or _Encoder(tokenizer_broadcast.value)
            encode = encoder.encode_by_word if by_word else encoder.encode
            yield _build_chunk_batch(
                batch["doc_id"], encode(batch["text"]), max_tokens, eos_id
            )

    text = F.make_valid_utf8(text_or_empty()).alias("text")
    texts = repartition_small_input(docs.select(F.col("doc_id").cast("long"), text))
    if by_word:
        # Coalesce small partitions, since each task starts with an empty cache.
        n_tasks = min(estimate_size_bytes(texts) // _TASK_BYTES, _MAX_TASKS)
        texts = texts.coalesce(max(spark.sparkContext.defaultParallelism, n_tasks))
    return texts.mapInArrow(tokenize, _PIECES_SCHEMA)


class _Encoder:
    """Tokenizer wrapper that packs each text's token ids into a single binary value."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for text_slice in batches.slice_by_weight(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            strings = (
                texts[text_slice]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            offsets = ids.offsets.to_numpy() * ID_TYPE.itemsize
            encoded.append(
                batches.from_byte_buffers(
                    ids.values.to_numpy().astype(ID_TYPE), offsets
                )
            )
        return pa.concat_arrays(encoded)

    def encode_by_word(self, texts: pa.Array) -> pa.Array:
        words, word_sequence, text_starts = batches.split_words(texts, _WORD_BYTES)
        parts = _split_trailing_punctuation(words).dictionary_encode()
        part_ids = self._cached_ids(parts.dictionary).take(parts.indices)
        word_ids = _concat_by_offsets(part_ids, np.arange(0, len(parts) + 1, 2))
        return _concat_by_offsets(word_ids.take(word_sequence), text_starts)

    def _cached_ids(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._word_ids.nbytes > MAX_CACHED_BYTES:
            # Evict the newer half of the cache, since words seen first tend to be more frequent.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        query_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[query_idx[query_idx >= 0]] = np.flatnonzero(query_idx >= 0)
        uncached_words = words.filter(pa.array(cache_idx < 0))
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._word_ids = pa.concat_arrays([self._word_ids, self.encode(uncached_words)])
        return self._word_ids.take(cache_idx)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two values: its ASCII-lowercased letters and its trailing punctuation.

    Words that do not match `_PLAIN_WORD` are returned unchanged, followed by an empty value.
    """
    words = words.cast(pa.string())
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    stripped_words = pc.if_else(
        is_plain, pc.ascii_rtrim(words, string.punctuation), words
    )
    data, starts = batches.to_byte_buffers(
        pc.if_else(is_plain, pc.ascii_lower(words), words)
    )
    split_offsets = np.repeat(starts, 2)[:-1]
    split_offsets[1::2] += pc.binary_length(stripped_words).to_numpy()
    return batches.from_byte_buffers(data, split_offsets)


def _concat_by_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive offsets."""
    data, starts = batches.to_byte_buffers(values)
    return batches.from_byte_buffers(data, starts[offsets])


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: pa.Array, max_tokens: int, eos_id: int
) -> pa.RecordBatch:
    data, offsets = batches.to_byte_buffers(encoded)
    offsets = offsets // ID_TYPE.itemsize
    ids = np.insert(data.view(ID_TYPE), offsets[1:], eos_id)
    n_tokens = np.diff(offsets) + 1
    n_chunks = -(-n_tokens // max_tokens)
    doc_idx = batches.lengths_to_run_ids(n_chunks)
    chunk_idx = batches.concat_ranges(0, n_chunks)
    length = np.minimum(max_tokens, n_tokens[doc_idx] - chunk_idx * max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * max_tokens,
            "length": length,
            "ids": batches.from_byte_buffers(
                ids, batches.lengths_to_offsets(length) * ID_TYPE.itemsize
            ),
        }
    )
