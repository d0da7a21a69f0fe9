"""Compare batched term counting and weighting with the row-wise equivalents."""

import random
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors

from sortroom.functions import term_batches
from sortroom.functions.terms import terms, replace_non_ascii_separators
from sortroom.operators.features import TextFeatures, fit_vocabulary, term_counts
from tests.helpers import index_by_key, make_email, table

STOP_WORDS = ["the"]


@pytest.fixture
def emails(spark, monkeypatch):
    monkeypatch.setattr(term_batches, "_BYTES_AT_A_TIME", 300)
    rng = random.Random(1)
    words = ["the", "Café", "東京", "x", *(f"w{i}" for i in range(6))]
    texts = [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(200)]
    texts += [None, "", "the x", "w1 " * 500, "lonely"]
    return table(
        spark,
        "emails",
        [make_email(str(i), full_text=text) for i, text in enumerate(texts)],
    )


def test_vocabulary_is_exact_and_avoids_explode(emails, plan_of):
    total_counts, doc_freqs = Counter(), Counter()
    for row in term_counts(emails, STOP_WORDS).collect():
        total_counts[row.term] += row.n_times
        doc_freqs[row.term] += 1
    top_terms = sorted(total_counts, key=lambda term: (-total_counts[term], term))[:120]
    vocabulary_df = fit_vocabulary(emails, STOP_WORDS, 120)
    assert "Generate" not in plan_of(vocabulary_df)
    assert index_by_key(vocabulary_df, "term", "total_count", "n_emails") == {
        term: (total_counts[term], doc_freqs[term]) for term in top_terms
    }


def test_vectors_match_mllib_exactly(emails):
    features = TextFeatures.fit(emails, STOP_WORDS, 120)
    idf = Vectors.dense(features.idf)
    stages = [
        CountVectorizerModel.from_vocabulary(features.vocabulary, "terms", "counts"),
        ElementwiseProduct(scalingVec=idf, inputCol="counts", outputCol="raw"),
        Normalizer(inputCol="raw", outputCol="expected"),
    ]
    vectorized_df = features.vectorize(emails).withColumn(
        "terms", terms("full_text", STOP_WORDS)
    )
    rows = PipelineModel(stages).transform(vectorized_df).collect()
    assert [row.features for row in rows] == [row.expected for row in rows]


def test_batch_tokenization_handles_unicode_without_regex_extraction(spark, plan_of):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 97),
        *range(0xE000, 0x32000, 41),
    ]
    texts = [
        " ".join(f"a{c}b {c}" for c in map(chr, code_points[offset::50]))
        for offset in range(50)
    ]
    texts += [None, "", "ab", "cd", " ! ", "THE İSTANBUL ΟΔΟΣ snake_case"]
    emails_df = table(
        spark,
        "emails",
        [make_email(str(i), full_text=text) for i, text in enumerate(texts)],
    )
    terms_per_doc = [
        row[0] for row in emails_df.select(terms("full_text", STOP_WORDS)).collect()
    ]
    total_counts = Counter(term for doc_terms in terms_per_doc for term in doc_terms)
    doc_freqs = Counter(term for doc_terms in terms_per_doc for term in set(doc_terms))
    normalized_df = emails_df.select(
        replace_non_ascii_separators("full_text").alias("text")
    )
    counts_df = term_batches.count_terms(normalized_df, STOP_WORDS, range(1, 4))
    assert index_by_key(counts_df, "term", "total_count", "n_emails") == {
        term: (total, doc_freqs[term]) for term, total in total_counts.items()
    }
    features = TextFeatures(STOP_WORDS, ["ab"], [1.0])
    assert "regexp_extract_all" not in plan_of(features.vectorize(emails_df))


def test_trigrams_with_infrequent_suffix_bigram_are_pruned(spark):
    texts_df = spark.createDataFrame(
        [("aa bb cc aa bb dd aa bb",), ("cc",)], "text string"
    )
    counts_df = term_batches.count_terms(
        texts_df, [], range(3, 4), ["aa bb", "bb cc"], at_both_ends=True
    )
    assert index_by_key(counts_df, "term", "total_count") == {"aa bb cc": 1}


@pytest.mark.parametrize("text", ["aa xx yy", "aa xx yy bb cc dd ee ff gg"])
def test_trigram_is_selected_when_suffix_bigram_loses_tiebreak(spark, text):
    emails_df = table(spark, "emails", [make_email("1", full_text=text)])
    expected = sorted(row.term for row in term_counts(emails_df, []).collect())[:4]
    assert "aa xx yy" in expected and "xx yy" not in expected
    assert TextFeatures.fit(emails_df, [], 4).vocabulary == expected


def test_vectorize_does_not_materialize_ngram_strings(spark, monkeypatch):
    monkeypatch.setattr(term_batches, "_runs", None)
    expected = {
        "aa the bb cc": [0, 1],
        "aa other bb cc": [1],
        "aa bb": [],
        "cc zz": [1],
        "": [],
    }
    emails_df = table(
        spark, "emails", [make_email(f"k{text}", full_text=text) for text in expected]
    )
    features = TextFeatures(STOP_WORDS, ["aa bb cc", "cc"], [1.0, 1.0])
    rows = features.vectorize(emails_df.coalesce(1)).collect()
    assert {row.full_text: row.features.indices.tolist() for row in rows} == expected


def test_ascii_text_is_lowercased_in_batch_without_higher_order_functions(
    spark, plan_of
):
    # The invalid UTF-8 byte is synthetic test data.
    raw_df = spark.createDataFrame(
        [(b"AB-Cd",), (b"AB\x80CD",), ("ÄB".encode(),)], "raw binary"
    )
    normalized_df = raw_df.select(
        replace_non_ascii_separators(raw_df.raw.cast("string")).alias("text")
    )
    assert "lambdafunction" not in plan_of(normalized_df)
    counts_df = term_batches.count_terms(normalized_df, [], range(1, 2))
    assert index_by_key(counts_df, "term", "total_count") == {"ab": 2, "cd": 2, "äb": 1}
