"""Build a sharded vocabulary of any size and encode texts as blocks of word ids.

Words are hash-partitioned into shards, and a word's id derives from its index in the sorted shard.
Each block sends every distinct word only once, so very frequent words do not skew the shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.llm import batches, parcels
from sortroom.llm.documents import WHITE_SPACE, repartition_small_input, text_or_empty
from sortroom.llm.parcels import Inbox, MessageRouter, make_message

# End-of-text token. Words are never empty, so it cannot collide with one.
_END = pa.array([b""])
_WORD_BYTES = batches.build_word_byte_mask(WHITE_SPACE.encode())


@dataclass(frozen=True)
class Block:
    """A batch of texts, each with an end-of-text token. `sequence` indexes `word_ids` per token."""

    doc_ids: pa.Array
    is_learned: np.ndarray
    n_tokens: np.ndarray
    sequence: np.ndarray
    word_ids: np.ndarray

    @classmethod
    def read(cls, inbox: Inbox) -> "Block":
        id_bytes, id_is_null, is_learned, *token_arrays = inbox.joined("block", 6)
        doc_ids = pa.array(
            id_bytes.astype(np.uint8).view(np.int64), mask=id_is_null > 0
        )
        return cls(doc_ids, is_learned > 0, *token_arrays)


def tokenize(
    docs: DataFrame,
    n_shards: int,
    router: MessageRouter,
    train_filter: Column,
    block_bytes: int,
) -> DataFrame:
    """Tokenize documents into one `text` message per block and `words` messages for the shards.

    Only rows matching `train_filter` contribute to word counts. Materialize the result before use:
    block ids depend on which task reads the rows, so they are non-deterministic.
    """

    def tokenize_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            batches.rebatch_by_text_size(record_batches, block_bytes), first_block_id
        ):
            messages = _tokenize_batch(batch, block_id, n_shards, router)
            yield from parcels.with_sender(block_id, messages).to_batches()

    is_learned = train_filter.eqNullSafe(True).alias("is_learned")
    texts = docs.select(
        F.col("doc_id").cast("long"), is_learned, text_or_empty().alias("text")
    )
    return repartition_small_input(texts).mapInArrow(tokenize_partition, parcels.SCHEMA)


def build_vocabulary(tokenized: DataFrame, router: MessageRouter) -> DataFrame:
    """Return two messages per shard: its sorted `vocabulary` and the matching word `counts`."""

    def merge_word_counts(inbox: Inbox) -> Iterator[pa.Table]:
        words, counts = inbox.joined("words", 2)
        words = words.filter(pa.array(counts > 0)).dictionary_encode()
        counts = counts[counts > 0]
        order = pc.array_sort_indices(words.dictionary)
        yield make_message("vocabulary", inbox.address, words.dictionary.take(order))
        yield make_message(
            "counts", inbox.address, batches.sum_by_index(words.indices, counts)[order]
        )

    return router.exchange(
        merge_word_counts, router.relayed(parcels.filter_by_kind(tokenized, "words"))
    )


def encode(
    tokenized: DataFrame, vocabulary: DataFrame, n_shards: int, router: MessageRouter
) -> DataFrame:
    """Encode texts as one message per `Block`, with word ids of `index * n_shards + shard`.

    Out-of-vocabulary words share the index just past the last word of their shard.
    """

    def look_up_words(inbox: Inbox) -> Iterator[pa.Table]:
        block_ids, requested_words = inbox.questions("words")
        (shard_words,) = inbox.joined("vocabulary", 1)
        indices = np.zeros_like(block_ids)
        if len(requested_words) and len(shard_words):
            indices = (
                pc.index_in(requested_words, shard_words)
                .fill_null(len(shard_words))
                .to_numpy()
            )
        yield router.deal("places", block_ids, indices)

    def assign_word_ids(inbox: Inbox) -> Iterator[pa.Table]:
        *text_arrays, shards = inbox.joined("text", 6)
        (indices,) = inbox.answers("places", 1, shards)
        yield make_message(
            "block", inbox.address, *text_arrays, indices * n_shards + shards
        )

    requests = parcels.filter_by_kind(tokenized, "words")
    vocab_shards = parcels.filter_by_kind(vocabulary, "vocabulary")
    responses = router.relayed(
        router.exchange(look_up_words, router.relayed(requests), vocab_shards)
    )
    return router.exchange(
        assign_word_ids, parcels.filter_by_kind(tokenized, "text"), responses
    )


def _tokenize_batch(
    batch: pa.RecordBatch, block_id: int, n_shards: int, router: MessageRouter
) -> Iterator[pa.Table]:
    words, sequence, text_starts = batches.split_words(
        pc.ascii_lower(batch["text"]), _WORD_BYTES
    )
    sequence = np.insert(sequence, text_starts[1:], len(words))
    words = pa.concat_arrays([words, _END])

    # Give frequent words small indices, which compress best.
    frequency_order = np.argsort(-np.bincount(sequence), kind="stable")
    words = words.take(frequency_order)
    sequence = np.argsort(frequency_order)[sequence]

    is_learned = np.asarray(batch["is_learned"])
    n_tokens = np.diff(text_starts) + 1
    counts = np.bincount(
        sequence[np.repeat(is_learned, n_tokens)], minlength=len(words)
    )
    hashes = map(xxhash.xxh32_intdigest, words.to_numpy(zero_copy_only=False))
    shards = np.fromiter(hashes, np.int64) % n_shards
    id_bytes = batch["doc_id"].fill_null(0).to_numpy().view(np.uint8)
    id_is_null = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    yield make_message(
        "text", block_id, id_bytes, id_is_null, is_learned, n_tokens, sequence, shards
    )
    yield router.deal("words", shards, words, counts)
