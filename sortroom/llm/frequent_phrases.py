"""Exact frequent phrase mining using sampling and a negative border (Toivonen, 1996).

1. A sample is mined at a lowered threshold to produce a *proposal* of likely frequent phrases.
2. A full pass counts the proposed phrases and their *negative border*: unproposed phrases whose
   prefix (all but the last word) and suffix (all but the first) were both proposed. It simply
   counts every phrase with both subphrases proposed, so the border is never enumerated.
3. A border phrase that turns out to be frequent is a *failure*: it may be part of frequent phrases
   that were not counted. All phrases found so far form the next proposal, and another pass counts
   only the new candidates. This stops when a pass has no failures, within one pass per length.

The long tail of phrases with a rare subphrase is never materialised or shuffled. Proposals are
broadcast as size-bounded `PhraseSet`s. A saturated set counts more of the tail but misses nothing.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.common.scaling import estimate_size_bytes
from sortroom.llm import batches
from sortroom.llm.documents import repartition_small_input, text_or_empty
from sortroom.llm.phrase_scan import (
    PhraseSet,
    TokenizedBatch,
    compute_fingerprints,
    split_keys,
)
from sortroom.llm.staging import Staging

UNDETERMINED = "und"

_BATCH_BYTES = 4 << 20
_INPUT_BYTES_PER_REDUCE_TASK = 4 << 20
_MAX_REDUCE_TASKS = 200_000

PhraseSelector = Callable[[TokenizedBatch], Iterator[tuple[np.ndarray, int]]]


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining phrases of up to `max_words` seen at least `min_count` times per language.

    The other settings only affect cost. `sample_share` of the documents are sampled, and the scaled
    threshold is multiplied by `sample_slack`. Each pass broadcasts at most `max_set_bytes`.
    """

    min_count: int = 10
    max_words: int = 3
    sample_share: float = 0.25
    sample_slack: float = 0.8
    max_set_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2:
            raise ValueError(
                "Phrases need a count of at least 1 and room for two words"
            )


@dataclass(frozen=True)
class FrequentPhrases:
    """Mining result: `lang`, `phrase` and `count` per frequent phrase, and failures per full pass.

    The empty phrase occurs before every word, so its count is the language's total word count.
    """

    counts: DataFrame
    n_failures: list[int]


def n_words() -> Column:
    """Return the number of words in a non-empty `phrase`."""
    return F.size(F.split("phrase", " "))


def mine_phrases(
    docs: DataFrame, staging: Staging, config: MiningConfig = MiningConfig()
) -> FrequentPhrases:
    """Mine frequent phrases from all rows. The result is valid only while `staging` is open.

    Texts are split into segments on `. , ; : ! ?` and line breaks, then into words on spaces and
    tabs, with A-Z lowercased. Overlapping occurrences and duplicate rows are all counted.
    A null text is treated as empty, and a null `lang` as `und`.
    """
    sc = docs.sparkSession.sparkContext
    max_subphrase_words = config.max_words - 1
    n_partitions = min(
        _MAX_REDUCE_TASKS, estimate_size_bytes(docs) // _INPUT_BYTES_PER_REDUCE_TASK
    )
    n_partitions = max(n_partitions, sc.defaultParallelism)

    def count_frequent(
        df: DataFrame, selector: PhraseSelector, min_count: int
    ) -> DataFrame:
        staging.release_shuffles()
        return staging.write(
            _count_phrases(df, selector, n_partitions).filter(
                F.col("count") >= min_count
            )
        )

    def filter_subphrases(counts: DataFrame) -> DataFrame:
        return counts.filter(
            (F.col("phrase") != "") & (n_words() <= max_subphrase_words)
        )

    def select_all_subphrases(
        tokens: TokenizedBatch,
    ) -> Iterator[tuple[np.ndarray, int]]:
        return (
            (tokens.starts(length), length)
            for length in range(1, max_subphrase_words + 1)
        )

    sample = docs.filter(F.abs(F.xxhash64("doc_id") / 2.0**63) < config.sample_share)
    sample_min_count = math.floor(
        config.min_count * config.sample_share * config.sample_slack
    )
    proposed = count_frequent(sample, select_all_subphrases, sample_min_count)

    proposals = []
    n_failures = []
    frequent = proposed.limit(0)
    while not n_failures or n_failures[-1]:
        proposal = PhraseSet.of(proposed, max_subphrase_words, config.max_set_bytes)
        proposals.append(sc.broadcast(proposal.slots))
        new_counts = count_frequent(
            docs,
            _make_new_candidate_selector(tuple(proposals), max_subphrase_words),
            config.min_count,
        )
        n_failures.append(
            _count_outside_proposal(
                filter_subphrases(new_counts), proposals[-1], max_subphrase_words
            )
        )
        frequent = frequent.union(new_counts)
        proposed = filter_subphrases(frequent)
    for proposal in proposals:
        proposal.destroy()
    staging.release_shuffles()
    return FrequentPhrases(frequent, n_failures)


def _make_new_candidate_selector(
    proposals: Sequence[Broadcast], max_subphrase_words: int
) -> PhraseSelector:
    """Build a selector for phrases where only the latest proposal has both prefix and suffix."""

    def select_new_candidates(
        tokens: TokenizedBatch,
    ) -> Iterator[tuple[np.ndarray, int]]:
        if len(proposals) == 1:
            yield from ((tokens.starts(length), length) for length in (0, 1))
        for length, fingerprints in enumerate(
            tokens.fingerprints(max_subphrase_words), 2
        ):
            *earlier_masks, latest_mask = (
                PhraseSet(proposal.value).holds(fingerprints) for proposal in proposals
            )
            is_candidate = (
                tokens.starts(length) & latest_mask & np.roll(latest_mask, -1)
            )
            for is_proposed in earlier_masks:
                is_candidate &= ~(is_proposed & np.roll(is_proposed, -1))
            yield is_candidate, length

    return select_new_candidates


def _count_phrases(
    docs: DataFrame, selector: PhraseSelector, n_partitions: int
) -> DataFrame:
    """Count the selected phrases, pre-aggregating so that each batch emits a phrase only once."""

    def count_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tokens in map(
            TokenizedBatch, batches.rebatch_by_text_size(record_batches, _BATCH_BYTES)
        ):
            for mask, length in selector(tokens):
                yield from tokens.count(mask, length).to_batches(max_chunksize=100_000)

    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED))
    texts = docs.select(*map(F.make_valid_utf8, (lang, text_or_empty()))).toDF(
        "lang", "text"
    )
    return split_keys(
        repartition_small_input(texts)
        .mapInArrow(count_batches, "key string, count bigint")
        .repartition(n_partitions, "key")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def _count_outside_proposal(
    phrases: DataFrame, proposal: Broadcast, max_words: int
) -> int:
    def drop_proposed(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            yield batch.filter(
                ~PhraseSet(proposal.value).holds(compute_fingerprints(batch, max_words))
            )

    return phrases.mapInArrow(drop_proposed, phrases.schema).count()
