"""Test the Pitman-Yor model against exact enumeration and a sequential Gibbs sampler."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from sortroom.llm import queries
from sortroom.llm.perplexity import score_texts
from sortroom.llm.pitman_yor import PitmanYorConfig, fit_model
from sortroom.llm.seating import sample_table_counts
from sortroom.llm.staging import Staging
from sortroom.llm.stirling import log_stirling
from tests.llm.helpers import (
    make_documents,
    lower_ascii,
    make_edge_case_documents,
    make_edge_case_rows,
    assign_fold,
    count_by_columns,
    words,
)

END_TOKEN = ""
FAST_SETTINGS = PitmanYorConfig(burn_in=1, n_samples=1)


def tokenize(text):
    return [*words(lower_ascii(text)), END_TOKEN]


def fit_and_score(spark, train_df, eval_df, config):
    with Staging(spark) as staging:
        return score_texts(fit_model(train_df, staging, config), eval_df)


def compute_table_count_distribution(n_customers, rate, discount):
    """Return the exact probabilities of 0, 1, 2, ... tables, adding one customer at a time."""
    weights = np.array([0.0, 1.0])
    for n_seated in range(1, n_customers):
        existing_table_weights = weights * (
            n_seated - discount * np.arange(len(weights))
        )
        weights = np.append(existing_table_weights, 0) + np.append(0, weights * rate)
        weights /= weights.sum()
    return weights


class Restaurant:
    """Reference Chinese restaurant process that tracks the size of every table."""

    def __init__(self, discount, strength, parent, rng):
        self.discount = discount
        self.strength = strength
        self.parent = parent
        self.rng = rng
        self.tables = defaultdict(list)

    def new_table_weight(self, word):
        base_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(word)
        )
        return (
            self.strength + self.discount * sum(map(len, self.tables.values()))
        ) * base_prob

    def probability(self, word):
        discounted_count = sum(size - self.discount for size in self.tables[word])
        n_customers = sum(map(sum, self.tables.values()))
        return (discounted_count + self.new_table_weight(word)) / (
            self.strength + n_customers
        )

    def seat(self, word):
        sizes = self.tables[word]
        weights = [size - self.discount for size in sizes] + [
            self.new_table_weight(word)
        ]
        (table,) = self.rng.choices(range(len(weights)), weights)
        if table == len(sizes):
            sizes.append(0)
            if isinstance(self.parent, Restaurant):
                self.parent.seat(word)
        sizes[table] += 1

    def unseat(self, word):
        sizes = self.tables[word]
        (table,) = self.rng.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        if not sizes[table]:
            del sizes[table]
            if isinstance(self.parent, Restaurant):
                self.parent.unseat(word)


def compute_sequential_scores(train_texts, eval_texts, config, n_sweeps=40):
    def get_bigrams(text):
        return list(zip([END_TOKEN, *tokenize(text)], tokenize(text)))

    rng = random.Random(0)
    train_bigrams = [pair for text in train_texts for pair in get_bigrams(text)]
    uniform_prob = 1 / (len({word for _, word in train_bigrams}) + 1)
    root = Restaurant(config.root_discount, config.root_strength, uniform_prob, rng)
    contexts = defaultdict(
        lambda: Restaurant(config.discount, config.strength, root, rng)
    )
    samples = {pair: [] for text in eval_texts for pair in get_bigrams(text)}
    for sweep in range(n_sweeps):
        for prev_word, word in train_bigrams:
            if sweep:
                contexts[prev_word].unseat(word)
            contexts[prev_word].seat(word)
        for prev_word, word in samples:
            samples[prev_word, word].append(contexts[prev_word].probability(word))
    return [
        sum(math.log10(np.mean(samples[p][10:])) for p in get_bigrams(text))
        for text in eval_texts
    ]


def generate_markov_texts(seed, n_texts):
    """Yield texts from a Markov chain in which each word has a few likely successors."""
    rng = random.Random(seed)
    for _ in range(n_texts):
        word_ids = [0]
        for _ in range(30):
            word_ids.append((3 * word_ids[-1] + int(rng.paretovariate(1.2))) % 25)
        yield " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.mark.parametrize("discount", [0.3, 0.9])
def test_table_counts_match_exact_distribution_for_few_customers(discount):
    samples = sample_table_counts(
        np.full(40_000, 7), 1.5, discount, np.random.default_rng(0)
    )
    expected = compute_table_count_distribution(7, 1.5, discount)
    assert np.bincount(samples) / len(samples) == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize("discount", [0.5, 0.9])
@pytest.mark.parametrize("rate", [0.01, 5, 100, 1500, 1e6])
def test_table_counts_match_exact_distribution_for_many_customers(discount, rate):
    samples = sample_table_counts(
        np.full(50_000, 1000), rate, discount, np.random.default_rng(0)
    )
    empirical_cdf = np.bincount(samples, minlength=1001).cumsum() / len(samples)
    assert empirical_cdf == pytest.approx(
        compute_table_count_distribution(1000, rate, discount).cumsum(), abs=0.008
    )


@pytest.mark.parametrize("discount", [0.1, 0.6, 0.9])
def test_stirling_numbers_satisfy_recurrence_across_scales(discount):
    for n in (300, 10**4, 10**6, 10**8):
        table_counts = np.unique(np.geomspace(2, n, 60).astype(np.int64))
        log_existing_table, log_new_table, actual = (
            log_stirling(
                np.full(len(table_counts), n + n_offset),
                table_counts - table_offset,
                discount,
            )
            for n_offset, table_offset in ((0, 0), (0, 1), (1, 0))
        )
        expected = np.logaddexp(
            log_existing_table + np.log(n - discount * table_counts), log_new_table
        ) - math.log(n + 1)
        assert actual == pytest.approx(expected, rel=0, abs=1e-5)
        (log_single_table,) = log_stirling(np.array([n]), np.array([1]), discount)
        expected = (
            math.lgamma(n - discount) - math.lgamma(1 - discount) - math.lgamma(n + 1)
        )
        assert log_single_table == pytest.approx(expected, rel=0, abs=1e-5)


def test_sharded_sampling_matches_sequential_sampling(spark):
    config = PitmanYorConfig(
        0.6, 1.0, 0.5, 1.0, burn_in=4, n_samples=3, shard_bytes=2500
    )
    train_texts = list(generate_markov_texts(1, 100))
    held_out = list(generate_markov_texts(2, 10))
    shuffled = [
        " ".join(random.Random(3).sample(text.split(), 31)) for text in held_out
    ]
    eval_texts = [*held_out, *shuffled, "w0 unheard unheard w1", ""]
    dfs = (
        make_documents(spark, enumerate(texts)) for texts in (train_texts, eval_texts)
    )
    result = fit_and_score(spark, *dfs, config)
    scores = [row.score for row in sorted(result.collect())]
    assert scores == pytest.approx(
        compute_sequential_scores(train_texts, eval_texts, config), rel=0.04
    )
    assert min(scores[:10]) > max(scores[10:20])


def test_relay_routing_does_not_change_scores(spark):
    train_df = make_documents(
        spark, [*enumerate(generate_markov_texts(1, 40)), (40, None)]
    )
    eval_df = make_documents(
        spark, enumerate([*generate_markov_texts(1, 120), "unheard words", ""])
    )
    direct_config = PitmanYorConfig(burn_in=1, n_samples=1, shard_bytes=600)
    direct_rows, relayed_rows = (
        sorted(fit_and_score(spark, train_df, eval_df, config).collect())
        for config in (direct_config, replace(direct_config, max_direct_shards=1))
    )
    assert direct_rows == relayed_rows and len(direct_rows) == 122


def test_scores_are_independent_of_partitioning_and_other_scored_documents(spark):
    train_df = make_documents(spark, enumerate(generate_markov_texts(1, 40)))
    superset_df = make_documents(spark, enumerate(generate_markov_texts(1, 200)))
    config = PitmanYorConfig(burn_in=1, n_samples=1, shard_bytes=1500)
    baseline_scores, superset_scores = (
        [row.score for row in sorted(fit_and_score(spark, *dfs, config).collect())]
        for dfs in (
            (train_df.coalesce(1), train_df),
            (train_df.repartition(5), superset_df),
        )
    )
    assert (
        baseline_scores == pytest.approx(superset_scores[:40])
        and len(superset_scores) == 200
    )


def test_report_matches_brute_force(spark, data_dir, corpus):
    counts = Counter(
        t
        for r in corpus
        if assign_fold(r["doc_id"], 7) != 2
        for t in tokenize(r["text"])
    )
    total = counts.total()
    rows = {
        row.doc_id: row for row in queries.text_likelihoods(spark, data_dir).collect()
    }
    assert len(rows) == len(corpus)
    for document in corpus:
        row, train_counts = rows[document["doc_id"]], [
            counts[token] for token in tokenize(document["text"])
        ]
        assert row.held_out == (assign_fold(row.doc_id, 7) == 2)
        assert (row.n_tokens, row.n_known) == (
            len(train_counts),
            np.count_nonzero(train_counts),
        )
        assert row.train_tokens == total
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in train_counts
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
    held_out = [row for row in rows.values() if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_handles_edge_case_rows(spark):
    result = fit_and_score(
        spark,
        make_edge_case_documents(spark),
        make_edge_case_documents(spark),
        FAST_SETTINGS,
    )
    expected = Counter(
        (doc_id, len(tokenize(text))) for doc_id, text, *_ in make_edge_case_rows()
    )
    assert (
        count_by_columns(result, "doc_id", "n_tokens")
        == count_by_columns(result, "doc_id", "n_known")
        == expected
    )
    assert all(-math.inf < row.score < 0 for row in result.collect())
    assert len(count_by_columns(result.filter("doc_id IN (2, 3, 4)"), "score")) == 1


@pytest.mark.parametrize("given", [[], [(5, "held out")]])
def test_handles_empty_input_and_empty_training_set(spark, given):
    with Staging(spark) as staging:
        model = fit_model(
            make_documents(spark, given), staging, FAST_SETTINGS, F.col("doc_id") < 0
        )
        assert score_texts(model).count() == len(given)
        (row,) = score_texts(model, make_documents(spark, [(1, "two words")])).collect()
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
