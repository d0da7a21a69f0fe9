"""Fit a hierarchical Pitman-Yor bigram model (Teh, 2006) to a full corpus.

In Chinese restaurant process terms, each context word has a restaurant for the words that follow
it. Each of its tables adds one customer to the shared root restaurant, whose base distribution is
uniform over the vocabulary plus one unknown word. A text's first word has the end token as context.

The seating is sampled by blocked Gibbs sweeps. Given a draw of the root distribution and one
auxiliary variable per restaurant, all bigrams are independent, so they are sharded on both words
to avoid skew from frequent words. Each sweep takes two shuffles: bigram shards resample their
table counts and send them to the word shards, which resample the root and send new draws back.
Only three totals are collected to the driver.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sortroom.llm import parcels, word_ids
from sortroom.llm.batches import sum_by_index
from sortroom.llm.documents import text_or_empty
from sortroom.llm.parcels import Inbox, MessageRouter, make_message
from sortroom.llm.seating import sample_table_counts, sample_table_rates
from sortroom.llm.staging import Staging
from sortroom.llm.word_ids import Block

# A pair of word ids must pack into one signed 64-bit integer.
MAX_WORD_IDS = 3_000_000_000


@dataclass(frozen=True)
class PitmanYorConfig:
    """Sampler settings, plus each level's discount (between 0 and 1) and strength (positive).

    The first `burn_in` sweeps are discarded and the next `n_samples` are kept. There is one bigram
    shard per `shard_bytes` of training text, and one word shard per twice that. `shard_bytes` also
    sets the text block size. With more than `max_direct_shards` bigram shards, messages are routed
    through relays, which does not affect the results.
    """

    discount: float = 0.9
    strength: float = 10.0
    root_discount: float = 0.6
    root_strength: float = 100.0
    burn_in: int = 5
    n_samples: int = 3
    shard_bytes: int = 8 << 20
    max_direct_shards: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class ShardLayout:
    """Maps words and bigrams to shards. A bigram is packed into an integer that sorts by shard."""

    n_word_shards: int
    n_bigram_shards: int
    n_ids: int
    routes: MessageRouter

    @property
    def _span(self) -> int:
        return -(-self.n_ids // self.n_bigram_shards)

    def bigrams(self, block: Block) -> np.ndarray:
        """Encode the bigram ending at each token. The first wraps around to the final end token."""
        quotient, remainder = np.divmod(block.word_ids, self.n_bigram_shards)
        previous = np.roll(block.sequence, 1)
        shard = (remainder[previous] + remainder[block.sequence]) % self.n_bigram_shards
        return (shard * self.n_ids + block.word_ids[previous]) * self._span + quotient[
            block.sequence
        ]

    def words_of(self, bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode bigrams into their first and second word ids."""
        prefix, quotient = np.divmod(bigrams, self._span)
        shard, first = np.divmod(prefix, self.n_ids)
        return (
            first,
            quotient * self.n_bigram_shards + (shard - first) % self.n_bigram_shards,
        )

    def to_bigrams(
        self, kind: str, bigrams: np.ndarray, *arrays: np.ndarray
    ) -> pa.Table:
        """Partition the bigrams and their values into messages by bigram shard."""
        return self.routes.deal(
            kind, bigrams // (self.n_ids * self._span), bigrams, *arrays
        )

    def to_words(self, kind: str, ids: np.ndarray, *arrays: np.ndarray) -> pa.Table:
        """Partition values into messages by word shard, sending ids as shard-local indices."""
        local_indices, shards = np.divmod(ids, self.n_word_shards)
        return self.routes.deal(kind, shards, local_indices, *arrays)


@dataclass(frozen=True)
class Model:
    """A fitted model. Its message DataFrames are valid only while the fit's `Staging` is open.

    `words` holds each shard's `vocabulary`, `counts` and, for sample n, `seating n`: each word's
    root customer and table counts, and the table count of its own restaurant. `bigrams` holds each
    shard's `bigrams` with their counts, and their table counts as `seating n`. `root_totals` holds
    the root's customer and table counts per sample. `blocks` holds all input rows encoded as
    word ids, and `n_bytes` is the total size of their texts.
    """

    settings: PitmanYorConfig
    layout: ShardLayout
    n_tokens: int
    n_words: int
    words: DataFrame
    bigrams: DataFrame
    root_totals: list[tuple[int, int]]
    blocks: DataFrame
    n_bytes: int


def fit_model(
    docs: DataFrame,
    staging: Staging,
    config: PitmanYorConfig = PitmanYorConfig(),
    learn_from: Column | None = None,
) -> Model:
    """Fit the model on the rows matching `learn_from`, or on all rows by default.

    Each text contributes its ASCII-lowercased words and an end token; a null text contributes only
    the end token. Duplicate rows are counted every time. With no training rows, the unknown word
    gets all the probability mass. The result depends only on the texts and the config, not on row
    order or partitioning. Raises `ValueError` if there are over `MAX_WORD_IDS` distinct words.
    """
    learn_from = F.lit(True) if learn_from is None else learn_from
    text_bytes = F.octet_length(text_or_empty()) + 1
    n_bytes, n_train_bytes = docs.agg(
        F.sum(text_bytes), F.sum(F.when(learn_from, text_bytes))
    ).first()
    n_bigram_shards = math.ceil((n_train_bytes or 1) / config.shard_bytes)
    n_word_shards = math.ceil(n_bigram_shards / 2)
    router = MessageRouter(n_bigram_shards, config.max_direct_shards)

    with Staging(docs.sparkSession) as token_staging:
        tokenized = word_ids.tokenize(
            docs, n_word_shards, router, learn_from, config.shard_bytes
        )
        tokenized = token_staging.write(tokenized)
        words = staging.write(word_ids.build_vocabulary(tokenized, router))
        vocab_stats = _compute_vocabulary_stats(words)
        n_ids = (vocab_stats.largest_shard + 1) * n_word_shards
        layout = ShardLayout(n_word_shards, n_bigram_shards, n_ids, router)
        if layout.n_ids > MAX_WORD_IDS:
            raise ValueError(f"Expected at most {MAX_WORD_IDS} distinct words")
        token_staging.release_shuffles()
        blocks = staging.write(word_ids.encode(tokenized, words, n_word_shards, router))
    staging.release_shuffles()
    bigrams = staging.write(_count_bigrams(blocks, layout))

    root_totals = []
    with Staging(docs.sparkSession) as sweep_staging:
        sweeps = _run_gibbs_sweeps(
            bigrams, layout, vocab_stats.n_words, config, sweep_staging
        )
        for sample_index in range(-config.burn_in, config.n_samples):
            sweep_staging.release_shuffles()
            context_messages, root_messages, totals = next(sweeps)
            if sample_index >= 0:
                bigrams = bigrams.union(
                    staging.write(_get_seating_sample(context_messages, sample_index))
                )
                words = words.union(
                    staging.write(_get_seating_sample(root_messages, sample_index))
                )
                root_totals.append((totals.customers, totals.tables))
    return Model(
        settings=config,
        layout=layout,
        n_tokens=vocab_stats.n_tokens,
        n_words=vocab_stats.n_words,
        words=words,
        bigrams=bigrams,
        root_totals=root_totals,
        blocks=blocks,
        n_bytes=n_bytes or 0,
    )


def _compute_vocabulary_stats(words: DataFrame) -> Row:
    def compute_shard_stats(inbox: Inbox) -> pa.Table:
        (counts,) = inbox.joined("counts", 1)
        return pa.table({"tokens": [counts.sum()], "words": [len(counts)]})

    shard_stats = parcels.map_messages(
        compute_shard_stats,
        "tokens long, words long",
        parcels.filter_by_kind(words, "counts"),
    )
    totals = shard_stats.agg(F.sum("tokens"), F.sum("words"), F.max("words"))
    return totals.toDF("n_tokens", "n_words", "largest_shard").fillna(0).first()


def _count_bigrams(blocks: DataFrame, layout: ShardLayout) -> DataFrame:
    def count_block(inbox: Inbox) -> Iterator[pa.Table]:
        block = Block.read(inbox)
        bigrams = layout.bigrams(block)[np.repeat(block.is_learned, block.n_tokens)]
        yield layout.to_bigrams("counted", *np.unique(bigrams, return_counts=True))

    def merge_counts(inbox: Inbox) -> Iterator[pa.Table]:
        keys, partial_counts = inbox.joined("counted", 2)
        bigrams, inverse = np.unique(keys, return_inverse=True)
        yield make_message(
            "bigrams", inbox.address, bigrams, sum_by_index(inverse, partial_counts)
        )

    router = layout.routes
    return router.exchange(
        merge_counts, router.relayed(parcels.map_to_messages(count_block, blocks))
    )


def _get_seating_sample(messages: DataFrame, sample_index: int) -> DataFrame:
    return parcels.filter_by_kind(messages, "seating").withColumn(
        "kind", F.lit(f"seating {sample_index}")
    )


def _run_gibbs_sweeps(
    bigrams: DataFrame,
    layout: ShardLayout,
    n_words: int,
    config: PitmanYorConfig,
    staging: Staging,
) -> Iterator[tuple[DataFrame, DataFrame, Row]]:
    """Yield each Gibbs sweep's context messages, root messages and root totals, indefinitely."""
    # A singleton bigram always has exactly one table, so only repeated bigrams are resampled.
    split_bigrams = staging.write(
        parcels.map_to_messages(partial(_split_singletons, layout=layout), bigrams)
    )
    router = layout.routes
    repeated = parcels.filter_by_kind(split_bigrams, "repeated")
    singletons = router.relayed(parcels.filter_by_kind(split_bigrams, "single"))
    singleton_counts = staging.write(router.exchange(_add_singleton_counts, singletons))

    rng = np.random.default_rng(config.seed)
    base_prob = 1 / (n_words + 1)
    discount = config.root_discount
    strength = config.root_strength
    draws = repeated.limit(0)
    root_totals = Row(tables=n_words, mass=1.0)
    for sweep_index in itertools.count():
        base_mass = rng.gamma(strength + discount * root_totals.tables)
        root_rate = (
            sample_table_rates(root_totals.tables, discount, strength, rng) * base_prob
        )
        total_mass = base_mass + root_totals.mass
        sweep = _SweepContext(
            layout, config, sweep_index, base_mass * base_prob, total_mass, root_rate
        )
        context_messages = staging.write(
            router.exchange(sweep.reseat_contexts, repeated, draws)
        )
        table_counts = router.relayed(
            parcels.filter_by_kind(context_messages, "tables")
        )
        root_messages = staging.write(
            router.exchange(sweep.reseat_root, singleton_counts, table_counts)
        )
        draws = router.relayed(parcels.filter_by_kind(root_messages, "draws"))
        root_totals = _aggregate_root_totals(root_messages)
        yield context_messages, root_messages, root_totals


@dataclass(frozen=True)
class _SweepContext:
    """State shared by one sweep's tasks. Draws are seeded per shard, so retries are deterministic.

    A word's root probability is `(mass + spare_per_word) / total_mass`.
    """

    layout: ShardLayout
    settings: PitmanYorConfig
    number: int
    spare_per_word: float
    total_mass: float
    root_rate: float

    def reseat_contexts(self, inbox: Inbox) -> Iterator[pa.Table]:
        """Sample table counts for a shard's repeated bigrams and send them to both word shards."""
        discount = self.settings.discount
        ids, first, second, customers = inbox.joined("repeated", 4)
        if self.number == 0:
            tables = np.ceil(customers**discount).astype(np.int64)
        else:
            rate, mass = inbox.answers("draws", 2, ids % self.layout.n_word_shards)
            root_probs = (mass.astype(float) + self.spare_per_word) / self.total_mass
            bigram_rates = rate[first] * root_probs[second]
            tables = sample_table_counts(
                customers, bigram_rates, discount, self._random(1, inbox)
            )
        yield make_message("seating", inbox.address, tables)
        tables_by_word = (
            sum_by_index(indices, tables, len(ids)) for indices in (first, second)
        )
        yield self.layout.to_words("tables", ids, *tables_by_word)

    def reseat_root(self, inbox: Inbox) -> Iterator[pa.Table]:
        """Sample root table counts for a shard's words, then their masses and context rates."""
        config = self.settings
        rng = self._random(2, inbox)
        context_tables, customers = inbox.joined("fixed", 2)
        local_indices, tables_as_first, tables_as_second = inbox.joined("tables", 3)
        all_indices = np.append(np.arange(len(customers)), local_indices)
        context_tables = sum_by_index(
            all_indices, np.append(context_tables, tables_as_first)
        )
        customers = sum_by_index(all_indices, np.append(customers, tables_as_second))
        tables = sample_table_counts(
            customers, self.root_rate, config.root_discount, rng
        )
        yield make_message("seating", inbox.address, customers, tables, context_tables)

        mass = rng.gamma(customers - config.root_discount * tables)
        rate = sample_table_rates(context_tables, config.discount, config.strength, rng)
        totals = (values.sum(keepdims=True) for values in (customers, tables, mass))
        yield make_message("totals", inbox.address, *totals)
        draws = (draw.astype(np.float32)[local_indices] for draw in (rate, mass))
        yield self.layout.routes.deal("draws", inbox.questions("tables")[0], *draws)

    def _random(self, phase: int, inbox: Inbox) -> np.random.Generator:
        return np.random.default_rng(
            [self.settings.seed, self.number, phase, inbox.address]
        )


def _split_singletons(inbox: Inbox, layout: ShardLayout) -> Iterator[pa.Table]:
    bigrams, counts = inbox.joined("bigrams", 2)
    pairs = np.stack(layout.words_of(bigrams))
    ids, inverse = np.unique(pairs[:, counts > 1], return_inverse=True)
    yield make_message(
        "repeated", inbox.address, ids, *inverse.reshape(2, -1), counts[counts > 1]
    )
    ids, inverse = np.unique(pairs[:, counts == 1], return_inverse=True)
    tables_by_word = (
        np.bincount(indices, minlength=len(ids)) for indices in inverse.reshape(2, -1)
    )
    yield layout.to_words("single", ids, *tables_by_word)


def _add_singleton_counts(inbox: Inbox) -> Iterator[pa.Table]:
    local_indices, *tables_by_position = inbox.joined("single", 3)
    yield make_message(
        "fixed",
        inbox.address,
        *(sum_by_index(local_indices, tables) for tables in tables_by_position),
    )


def _aggregate_root_totals(root_messages: DataFrame) -> Row:
    names = ["customers", "tables", "mass"]
    shard_totals = parcels.map_messages(
        lambda inbox: pa.table(inbox.joined("totals", 3), names),
        "customers long, tables long, mass double",
        parcels.filter_by_kind(root_messages, "totals"),
    )
    return (
        shard_totals.agg(*(F.sum(name).alias(name) for name in names)).fillna(0).first()
    )
