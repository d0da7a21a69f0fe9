"""Score texts with a sharded Pitman-Yor model that is too large to broadcast.

Each block of texts looks up its distinct words and bigrams in the model's shards to get their
counts and seating samples. Shards are replicated in proportion to the size of the corpus relative
to the training text, so the number of requests per task does not grow with the corpus.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.common.scratch import materialize
from sortroom.llm import batches, parcels, word_ids
from sortroom.llm.documents import text_or_empty
from sortroom.llm.parcels import Inbox
from sortroom.llm.pitman_yor import Model
from sortroom.llm.staging import Staging
from sortroom.llm.word_ids import Block

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def score_texts(model: Model, docs: DataFrame | None = None) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

    `score` is the text's log10 probability, where each token's predictive probability is averaged
    over the model's seating samples. `base_score` is the log10 probability under an add-one unigram
    baseline. A null or empty text is scored as one end token, and identical texts get equal scores.

    If `docs` is omitted, scores all of the model's input rows, including those not used in training.
    """
    with Staging(model.blocks.sparkSession) as staging:
        model = _with_scaled_replication(docs, model)
        blocks = model.blocks if docs is None else _encode(docs, model, staging)
        staging.release_shuffles()
        bigram_stats = staging.write(_look_up_bigrams(blocks, model))
        staging.release_shuffles()
        word_stats = _look_up_words(blocks, model)
        scores = materialize(_score_blocks(model, blocks, bigram_stats, word_stats))
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _with_scaled_replication(docs: DataFrame | None, model: Model) -> Model:
    layout, n_bytes = model.layout, model.n_bytes
    if docs is not None:
        n_bytes = docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0
    n_replicas = max(
        1, n_bytes // (layout.n_bigram_shards * model.settings.shard_bytes)
    )
    return replace(
        model,
        layout=replace(layout, routes=replace(layout.routes, n_copies=n_replicas)),
    )


def _encode(docs: DataFrame, model: Model, staging: Staging) -> DataFrame:
    n_shards = model.layout.n_word_shards
    router = model.layout.routes
    tokenized = word_ids.tokenize(
        docs, n_shards, router, F.lit(False), model.settings.shard_bytes
    )
    with Staging(docs.sparkSession) as token_staging:
        tokenized = token_staging.write(tokenized)
        return staging.write(word_ids.encode(tokenized, model.words, n_shards, router))


def _look_up_bigrams(blocks: DataFrame, model: Model) -> DataFrame:
    """Look up counts for each block's sorted bigrams, and table counts for those seen repeatedly."""
    layout = model.layout
    router = model.layout.routes
    n_samples = model.settings.n_samples

    def build_requests(inbox: Inbox) -> Iterator[pa.Table]:
        bigrams = np.sort(layout.bigrams(Block.read(inbox)))
        yield layout.to_bigrams("asked", bigrams[batches.run_start_mask(bigrams)])

    def handle_requests(inbox: Inbox) -> Iterator[pa.Table]:
        known, counts = inbox.joined("bigrams", 2)
        senders, requested = inbox.questions("asked")
        indices = np.searchsorted(known, requested)
        matched_counts = np.append(counts, 0)[indices] * (
            np.append(known, 0)[indices] == requested
        )
        yield router.deal("counts", senders, matched_counts)
        repeated_idx = (np.cumsum(counts > 1) - 1)[indices[matched_counts > 1]]
        seatings = (
            inbox.joined(f"seating {sample}", 1)[0] for sample in range(n_samples)
        )
        yield router.deal(
            "tables",
            senders[matched_counts > 1],
            *(tables[repeated_idx] for tables in seatings),
        )

    return router.consult(
        handle_requests, parcels.map_to_messages(build_requests, blocks), model.bigrams
    )


def _look_up_words(blocks: DataFrame, model: Model) -> DataFrame:
    """Look up counts for each block's words, followed by three seating statistics per sample."""
    layout, router = model.layout, model.layout.routes
    seating_kinds = [f"seating {sample}" for sample in range(model.settings.n_samples)]

    def build_requests(inbox: Inbox) -> Iterator[pa.Table]:
        yield layout.to_words("asked", Block.read(inbox).word_ids)

    def handle_requests(inbox: Inbox) -> Iterator[pa.Table]:
        stats = inbox.joined("counts", 1)
        stats += [stat for kind in seating_kinds for stat in inbox.joined(kind, 3)]
        senders, indices = inbox.questions("asked")
        yield router.deal(
            "words", senders, *(np.append(stat, 0)[indices] for stat in stats)
        )

    shard_data = parcels.filter_by_kind(model.words, "counts", *seating_kinds)
    return router.consult(
        handle_requests, parcels.map_to_messages(build_requests, blocks), shard_data
    )


def _score_blocks(model: Model, *message_dfs: DataFrame) -> DataFrame:
    layout = model.layout
    settings = model.settings
    root_totals = model.root_totals
    n_tokens = model.n_tokens
    n_outcomes = model.n_words + 1

    def score_block(inbox: Inbox) -> pa.Table:
        block = Block.read(inbox)
        _, bigram_idx = np.unique(layout.bigrams(block), return_inverse=True)
        (customers,) = inbox.joined("counts", 1)
        table_samples = inbox.joined("tables", settings.n_samples)
        context, target = np.empty((2, len(customers)), np.int32)
        context[bigram_idx], target[bigram_idx] = (
            np.roll(block.sequence, 1),
            block.sequence,
        )
        shards = block.word_ids % layout.n_word_shards
        counts, *seating_stats = inbox.answers(
            "words", 1 + 3 * settings.n_samples, shards
        )

        weight = np.zeros(len(customers))
        tables = np.minimum(customers, 1)
        for sample, (total_customers, total_tables) in enumerate(root_totals):
            root_customers, root_tables, context_tables = seating_stats[
                3 * sample : 3 * sample + 3
            ]
            base_mass = (
                settings.root_strength + settings.root_discount * total_tables
            ) / n_outcomes
            parent_prob = (
                root_customers - settings.root_discount * root_tables + base_mass
            )
            parent_prob /= settings.root_strength + total_customers
            tables[customers > 1] = table_samples[sample]
            weight += customers - settings.discount * tables
            weight += (settings.strength + settings.discount * context_tables)[
                context
            ] * parent_prob[target]
        # Every token has exactly one successor, so a context's customer count equals its word count.
        bigram_prob = (
            weight / settings.n_samples / (settings.strength + counts)[context]
        )
        baseline_prob = (counts + 1) / (n_tokens + n_outcomes)

        def sum_per_doc(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                values, batches.lengths_to_offsets(block.n_tokens)[:-1]
            )

        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_tokens": block.n_tokens,
                "n_known": sum_per_doc(np.minimum(counts, 1)[block.sequence]),
                "base_score": sum_per_doc(np.log10(baseline_prob)[block.sequence]),
                "score": sum_per_doc(np.log10(bigram_prob)[bigram_idx]),
            }
        )

    return layout.routes.receive(score_block, _SCORES_SCHEMA, *message_dfs)
