"""TF-IDF features over unigrams, bigrams and trigrams."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortroom.common.scaling import collect_bounded, repartition_if_small
from sortroom.common.scratch import materialize
from sortroom.functions.expressions import bind, collection_literal
from sortroom.functions.term_batches import count_terms, make_tfidf_vectorizer
from sortroom.functions.terms import (
    count_term_frequencies,
    terms,
    tokenize,
    replace_non_ascii_separators,
    word_count,
    build_ngrams,
)

VOCABULARY_SIZE = 5000


def stop_word_list(stop_words: DataFrame) -> list[str]:
    """Collect a stop word table into a sorted list."""
    return sorted(row.word for row in collect_bounded(stop_words, "stop words"))


def english_stop_words() -> list[str]:
    """Return Spark's default English stop words, sorted."""
    return sorted(StopWordsRemover.loadDefaultStopWords("english"))


def term_counts(emails: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return one row per email and distinct term, with its `n_words` and `n_times`."""
    return (
        repartition_if_small(emails.select("thread_id", "full_text"))
        .select(
            "thread_id",
            F.inline(count_term_frequencies(terms("full_text", stop_words))),
        )
        .select("thread_id", "term", word_count("term").alias("n_words"), "n_times")
    )


def fit_vocabulary(
    emails: DataFrame, stop_words: Sequence[str], size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the `size` most frequent terms, indexed in code point order, with their smoothed IDF.

    Ties at the cutoff go to the lower term, so the vocabulary does not depend on partitioning.

    A trigram is no more frequent than its prefix bigram and sorts after it, so it can only be
    selected if that bigram is. Unigrams and bigrams are therefore ranked first, and the long tail
    of trigrams is never counted or shuffled. The suffix bigram must also at least tie with the
    cutoff, which prunes more candidates unless `size` or more terms are dropped in that tie.
    """
    n_texts = emails.count()
    repartitioned = repartition_if_small(emails.select("full_text"), sized_like=emails)
    texts = repartitioned.select(
        replace_non_ascii_separators("full_text").alias("text")
    )

    def select_top_terms(counts: DataFrame, n_terms: int) -> DataFrame:
        return counts.orderBy(F.desc("total_count"), "term").limit(n_terms)

    top_short_terms = materialize(
        select_top_terms(count_terms(texts, stop_words, range(1, 3)), 2 * size)
    )
    ranked = sorted(top_short_terms.collect(), key=lambda row: -row.total_count)
    cutoff = min((row.total_count for row in ranked[:size]), default=0)
    candidates = [row.term for row in ranked if row.total_count >= cutoff]
    bigrams = [term for term in candidates if " " in term]
    trigram_counts = count_terms(
        texts, stop_words, range(3, 4), bigrams, len(candidates) < 2 * size
    )
    most_frequent = select_top_terms(top_short_terms.unionByName(trigram_counts), size)
    return most_frequent.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).alias("term_index"),
        "total_count",
        "n_emails",
        (F.log(F.lit(1.0 + n_texts) / (1 + F.col("n_emails"))) + 1).alias("idf"),
    )


def frequent_terms(
    emails: DataFrame, stop_words: Sequence[str], size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the `size` most frequent terms without counting the long tail of trigrams.

    A trigram is at most as frequent as either of its bigrams, so unigrams and bigrams are ranked
    first, and only trigrams made of two top bigrams are counted and shuffled. The counts are
    exact; tie-breaking at the cutoff can differ from `fit_vocabulary`.
    """
    texts = repartition_if_small(emails.select("full_text"))

    def select_top_terms(counts: DataFrame) -> DataFrame:
        return counts.orderBy(F.desc("count"), "term").limit(size)

    short_terms = texts.select(
        F.explode(terms("full_text", stop_words, 2)).alias("term")
    )
    top_short_terms = materialize(select_top_terms(short_terms.groupBy("term").count()))
    bigram_lookup = F.broadcast(
        top_short_terms.select(F.col("term").alias("pair"))
    )  # At most `size` rows.

    trigrams = bind(
        tokenize("full_text", stop_words), lambda words: build_ngrams(words, 3)
    )
    candidates = texts.select(F.explode(trigrams).alias("term"))
    for delimiter_count in (2, -2):
        bigram = F.substring_index("term", " ", delimiter_count)
        candidates = candidates.join(
            bigram_lookup, bigram == F.col("pair"), "left_semi"
        )
    return select_top_terms(
        top_short_terms.unionByName(candidates.groupBy("term").count())
    ).select(
        "term", word_count("term").alias("n_words"), F.col("count").alias("est_count")
    )


def vector_entries(vector_col: str) -> Column:
    """Return the stored entries of a vector column as an array of `term_index`, `weight` structs."""
    # Dense vectors have no indices, so fall back to the array position.
    return bind(
        F.unwrap_udt(vector_col),
        lambda vector: F.transform(
            vector["values"],
            lambda weight, i: F.struct(
                F.coalesce(vector["indices"][i], i).alias("term_index"),
                weight.alias("weight"),
            ),
        ),
    )


@dataclass(frozen=True)
class TextFeatures:
    """A fitted vocabulary that converts text to an L2-normalized TF-IDF vector."""

    stop_words: list[str]
    vocabulary: list[str]
    idf: list[float]

    @classmethod
    def fit(
        cls, emails: DataFrame, stop_words: Sequence[str], size: int = VOCABULARY_SIZE
    ) -> TextFeatures:
        """Fit on the `full_text` of the given emails."""
        fitted = fit_vocabulary(emails, stop_words, size).select(
            "term_index", "term", "idf"
        )
        rows = sorted(fitted.collect())
        return cls(
            list(stop_words), [row.term for row in rows], [row.idf for row in rows]
        )

    @cached_property
    def _vectorizer(self) -> Callable[[Column], Column]:
        # MLlib needs at least one feature. The empty string is never a term.
        return make_tfidf_vectorizer(
            self.vocabulary or [""], self.idf or [1.0], self.stop_words
        )

    def vector(self, condition: Column | None = None) -> Column:
        """Return the sparse vector of `full_text`. Rows failing `condition` get null at no cost."""
        text = replace_non_ascii_separators("full_text")
        return self._vectorizer(text if condition is None else F.when(condition, text))

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add a sparse `features` vector computed from `full_text`, without a shuffle."""
        return df.withColumn("features", self.vector())

    def term_weights(self, emails: DataFrame) -> DataFrame:
        """Explode the TF-IDF vectors into one row per email and vocabulary term it contains."""
        vectors = self.vectorize(
            repartition_if_small(emails.select("thread_id", "full_text"))
        )
        term = F.get(collection_literal(self.vocabulary, "array<string>"), "term_index")
        return (
            vectors.select("thread_id", F.inline(vector_entries("features")))
            .filter(F.col("weight") > 0)
            .select("thread_id", term.alias("term"), "term_index", "weight")
        )
