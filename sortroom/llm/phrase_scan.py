"""Task-local phrase counting, and a Bloom filter of phrases small enough to share with every task.

A phrase is a word n-gram within one clause of a text, scoped to that text's language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.llm import batches

CLAUSE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"
COUNTS_SCHEMA = "lang string, phrase string, count bigint"

_CLAUSE_BYTES = batches.build_word_byte_mask(CLAUSE_DELIMITERS)
_WORD_BYTES = batches.build_word_byte_mask(CLAUSE_DELIMITERS + WORD_DELIMITERS)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PHRASES_PER_SLOT = 4
_LOOKUPS_PER_BATCH = 1 << 15
_BIT_PATTERNS = np.bitwise_or.reduce(
    np.uint64(1)
    << np.random.default_rng(0).integers(64, size=(3, 4096), dtype=np.uint64)
)


class TokenizedBatch:
    """The flattened words of a `lang` and `text` batch. Phrases are indexed by start position."""

    def __init__(self, batch: pa.RecordBatch):
        data, text_offsets = batches.to_byte_buffers(pc.ascii_lower(batch["text"]))
        boundaries = np.sort(
            np.append(text_offsets, np.flatnonzero(~_CLAUSE_BYTES[data]))
        )
        clauses = batches.from_byte_buffers(data, boundaries)
        self._spellings, self._word, clause_offsets = batches.split_words(
            clauses, _WORD_BYTES
        )
        clause_lengths = np.diff(clause_offsets)
        self._n_left = np.repeat(clause_offsets[1:], clause_lengths) - np.arange(
            len(self._word)
        )

        langs = batch["lang"].dictionary_encode()
        clause_to_text = (
            np.searchsorted(text_offsets[:-1], boundaries[:-1], "right") - 1
        )
        self._langs = langs.dictionary.cast(pa.binary())
        self._lang = np.repeat(langs.indices.to_numpy()[clause_to_text], clause_lengths)

    def starts(self, n_words: int) -> np.ndarray:
        """Return a mask of the word positions where a phrase of length `n_words` starts."""
        return self._n_left >= n_words

    def fingerprints(self, max_words: int) -> Iterator[np.ndarray]:
        """Yield the (language, phrase) hash at every position, for lengths 1 to `max_words`."""
        hashes = _hash_values(self._langs)[self._lang]
        word_hashes = _hash_values(self._spellings)[self._word]
        for offset in range(max_words):
            hashes = hashes + np.roll(word_hashes, -offset)
            hashes *= _ODD_MULTIPLIER
            hashes ^= hashes >> 32
            yield hashes

    def count(self, start_mask: np.ndarray, n_words: int) -> pa.Table:
        """Return the `count` of each phrase of length `n_words` starting at a selected position.

        The `key` is plain text: each word followed by a space, then a line feed and the language.
        """
        starts = np.flatnonzero(start_mask)
        names = [f"word {offset}" for offset in range(n_words)]
        columns = (self._word[starts + offset] for offset in range(n_words))
        table = pa.table([self._lang[starts], *columns], ["lang", *names])
        grouped = table.group_by(table.column_names, use_threads=False)
        lang, *words, counts = grouped.aggregate([([], "count_all")])
        suffixes = pc.binary_join_element_wise(b"", self._langs, b"\n").take(lang)
        keys = pc.binary_join_element_wise(
            *map(self._spellings.take, words), suffixes, b" "
        )
        return pa.table({"key": keys.cast(pa.string()), "count": counts})


def split_keys(counts: DataFrame) -> DataFrame:
    """Split `key` into `lang` and `phrase`, returning rows that match `COUNTS_SCHEMA`."""
    key_parts = F.split("key", "\n", 2)
    return counts.select(
        key_parts[1].alias("lang"), F.rtrim(key_parts[0]).alias("phrase"), "count"
    )


@dataclass(frozen=True)
class PhraseSet:
    """A blocked Bloom filter that sets three bits in one 64-bit slot per phrase.

    It has no false negatives and a few false positives. Hashing is deterministic, so a lookup
    gives the same result in every task.
    """

    slots: np.ndarray

    @classmethod
    def of(cls, phrases: DataFrame, max_words: int, max_bytes: int) -> "PhraseSet":
        """Build a filter from `lang` and `phrase` rows. Tasks compute bitmasks; Spark ORs them."""
        n_slots = min(1 + phrases.count() // _PHRASES_PER_SLOT, max(1, max_bytes // 8))

        def hash_to_slots(
            batch_iter: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batch_iter:
                slots, masks = _bloom_slots_and_masks(
                    compute_fingerprints(batch, max_words), n_slots
                )
                yield pa.record_batch({"slot": slots, "bits": masks.view(np.int64)})

        slot_masks = phrases.select("lang", "phrase").mapInArrow(
            hash_to_slots, "slot bigint, bits bigint"
        )
        merged = (
            slot_masks.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        slots = np.zeros(n_slots, np.int64)
        slots[merged["slot"].to_numpy()] = merged["bits"].to_numpy()
        return cls(slots.view(np.uint64))

    def holds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Test each fingerprint for membership in the filter."""
        is_member = np.empty(len(fingerprints), bool)
        for start in range(0, len(is_member), _LOOKUPS_PER_BATCH):
            chunk = slice(start, start + _LOOKUPS_PER_BATCH)
            slots, masks = _bloom_slots_and_masks(fingerprints[chunk], len(self.slots))
            is_member[chunk] = self.slots[slots] & masks == masks
        return is_member


def compute_fingerprints(phrases: pa.RecordBatch, max_words: int) -> np.ndarray:
    """Fingerprint each `lang` and `phrase` row the same way `TokenizedBatch` does within a text."""
    tokenized = TokenizedBatch(
        pa.record_batch({"lang": phrases["lang"], "text": phrases["phrase"]})
    )
    n_words = pc.count_substring(phrases["phrase"], " ").to_numpy() + 1
    hashes_by_length = np.stack(list(tokenized.fingerprints(max_words)))
    return hashes_by_length[n_words - 1, batches.lengths_to_offsets(n_words)[:-1]]


def _hash_values(values: pa.Array) -> np.ndarray:
    raw_values = values.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, raw_values), np.uint64, len(values)
    )


def _bloom_slots_and_masks(
    fingerprints: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    slots = ((fingerprints >> 32) * n_slots >> 32).view(np.int64)
    return slots, _BIT_PATTERNS[fingerprints.view(np.int64) & len(_BIT_PATTERNS) - 1]
