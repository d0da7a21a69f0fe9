"""Test phrase mining against brute-force n-gram counts and reference SQL."""

import random
import re
from collections import Counter

import pytest

from sortroom.common.frames import create_local_dataframe
from sortroom.llm import queries, queries_sql
from sortroom.llm.collocations import (
    find_collocations,
    score_phrases,
    get_top_collocations,
)
from sortroom.llm.frequent_phrases import MiningConfig, mine_phrases
from sortroom.llm.phrase_scan import COUNTS_SCHEMA, PhraseSet, compute_fingerprints
from sortroom.llm.staging import Staging
from tests.helpers import assert_matches_sql
from tests.llm.helpers import (
    make_documents,
    lower_ascii,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    count_by_columns,
)

COLUMNS = (
    "lang",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "n_lang_words",
    "score",
)


def count_ngrams(rows, max_words):
    counts = Counter()
    for _, text, _, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, *words[start:end]) for end in ends
                )
    return counts


def brute_force_collocations(rows, min_count=10, max_words=3):
    counts = count_ngrams(rows, max_words)
    candidates = {
        key: n for key, n in counts.items() if len(key) > 2 and n >= min_count
    }
    nested = {
        (lang, *words[start:end])
        for (lang, *words), n in candidates.items()
        for start in range(len(words))
        for end in range(start, len(words) + 1)
        if end - start < len(words) and 100 * n >= 50 * counts[lang, *words[start:end]]
    }
    expected = []
    for lang, *words in candidates.keys() - nested:
        n = counts[lang, *words]
        splits = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        scores = [10**6 * n * n // (left * right) for left, right in splits]
        weakest_split = splits[scores.index(min(scores))]
        expected.append(
            (lang, " ".join(words), n, *weakest_split, counts[(lang,)], min(scores))
        )
    return expected


def generate_random_documents(n_texts):
    rng = random.Random(4)
    words = [
        *generate_text(1, 60).split(),
        "The",
        "É",
        "é",
        "x y",
        "a-b",
        "\U0001d4b3",
        "￮",
    ]
    separators = [*" " * 20, "\t", "  ", ". ", ",", "\r\n", "\x0b", "?!"]
    weights = [1 / rank for rank in range(len(words), 0, -1)]

    def sample_text():
        return "".join(
            word + rng.choice(separators) for word in rng.choices(words, weights, k=80)
        )

    langs = ["en", "en", "und", None, ""]
    return [(n, sample_text(), "site", rng.choice(langs)) for n in range(n_texts)]


def test_report_matches_sql(spark, data_dir):
    result_df = queries.strongest_collocations(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries_sql.STRONGEST_COLLOCATIONS)


@pytest.mark.parametrize(
    "mining, n_passes",
    [
        (MiningConfig(), 2),
        (MiningConfig(sample_share=1.0), 1),
        (MiningConfig(min_count=3, max_words=4, sample_share=0.0), 4),
        (MiningConfig(max_set_bytes=8), 1),
    ],
    ids=["usual", "perfect sample", "no sample", "crowded set"],
)
def test_mining_converges_to_exact_frequent_phrases(spark, mining, n_passes):
    rows = generate_random_documents(400)
    expected = Counter(
        (lang, " ".join(words), n)
        for (lang, *words), n in count_ngrams(rows, mining.max_words).items()
        if n >= mining.min_count
    )
    with Staging(spark) as staging:
        result = mine_phrases(make_documents(spark, rows), staging, mining)
        assert count_by_columns(result.counts, "lang", "phrase", "count") == expected
    assert len(result.n_failures) == n_passes and result.n_failures[-1] == 0


def test_scores_nesting_and_ranks_match_brute_force(spark, no_broadcasts):
    idioms = "new york city. new york. salt mine. salt mine. old salt mine. salt mine."
    tied = "￮￮ z1, \U0001d4b3\U0001d4b3 z2"
    rows = [
        *generate_random_documents(400),
        *((n, f"{idioms} {tied}", "site", "en") for n in range(400, 410)),
    ]
    result_df = find_collocations(make_documents(spark, rows))
    expected = brute_force_collocations(rows)
    assert count_by_columns(result_df, *COLUMNS) == Counter(expected)
    phrases = {row[1] for row in expected}
    assert "new york" not in phrases and {"new york city", "salt mine"} <= phrases

    expected.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    assert count_by_columns(
        get_top_collocations(result_df, 5), "rank", *COLUMNS
    ) == Counter(
        (rank, *row)
        for lang in ("en", "und", "")
        for rank, row in enumerate([row for row in expected if row[0] == lang][:5], 1)
    )


def test_scoring_avoids_int64_overflow_and_breaks_ties_by_first_split(spark):
    n = 10**14
    counts = {
        "": 9 * n,
        "a": n + 1,
        "b": 4 * n,
        "c": n,
        "a b": n + 2,
        "b c": n,
        "a b c": n,
    }
    counts_df = create_local_dataframe(
        spark, [("en", *item) for item in counts.items()], COUNTS_SCHEMA
    )
    expected = ("en", "a b c", n, n + 1, n, 9 * n, 999_999)
    assert count_by_columns(score_phrases(counts_df), *COLUMNS) == {expected: 1}


def test_handles_edge_case_rows_and_overlaps_in_text_larger_than_batch(spark):
    long_rows = [(20, "ha " * 3_000_000, None, None)]
    docs_df = make_edge_case_documents(spark).unionByName(
        make_documents(spark, long_rows), allowMissingColumns=True
    )
    expected = Counter(brute_force_collocations(make_edge_case_rows(), min_count=2))
    expected["und", "ha ha ha", 2_999_998, 3_000_000, 2_999_999, 3_000_080, 999_999] = 1
    assert (
        count_by_columns(
            find_collocations(docs_df, MiningConfig(min_count=2)), *COLUMNS
        )
        == expected
    )


def test_handles_empty_input(spark):
    assert (
        get_top_collocations(find_collocations(make_documents(spark, [])), 5).collect()
        == []
    )


def test_phrase_set_has_no_false_negatives_and_few_false_positives(spark):
    phrases_df = spark.range(4000).selectExpr(
        "'en' AS lang", "concat('a', id, ' b') AS phrase"
    )
    phrase_set = PhraseSet.of(phrases_df, 2, 1 << 20)

    def hit_rate(df):
        (batch,) = df.toArrow().combine_chunks().to_batches()
        return phrase_set.holds(compute_fingerprints(batch, 2)).mean()

    assert (
        hit_rate(phrases_df) == 1
        and hit_rate(phrases_df.selectExpr("'de' AS lang", "phrase")) < 0.03
    )
