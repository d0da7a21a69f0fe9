"""Queries for the classifier's inputs: n-grams, vocabulary, TF-IDF weights and classes."""

from pyspark.sql import DataFrame, SparkSession

from sortroom.operators import features
from sortroom.operators.classifier import term_bins, weigh_classes
from sortroom.operators.selection import labeled_emails
from sortroom.sources.tables import read_emails, read_table


def ngram_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams, bigrams and trigrams in each email."""
    return features.term_counts(
        read_emails(spark, data_dir), _read_stop_words(spark, data_dir)
    )


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 most frequent terms in labeled emails, with document frequency and IDF."""
    labeled_df = labeled_emails(read_emails(spark, data_dir))
    return features.fit_vocabulary(labeled_df, _read_stop_words(spark, data_dir))


def vocabulary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5,000 terms without counting every trigram; ties at the cutoff may differ."""
    labeled_df = labeled_emails(read_emails(spark, data_dir))
    return features.frequent_terms(labeled_df, _read_stop_words(spark, data_dir))


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each email's L2-normalized TF-IDF weights, fitted on the labeled emails."""
    emails_df = read_emails(spark, data_dir)
    vectorizer = features.TextFeatures.fit(
        labeled_emails(emails_df), _read_stop_words(spark, data_dir)
    )
    return vectorizer.term_weights(emails_df)


def weight_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's candidate split thresholds, based on per-term weight quantiles."""
    return term_bins(read_emails(spark, data_dir), _read_stop_words(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights so that all categories contribute equally to training."""
    return weigh_classes(read_emails(spark, data_dir))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category to its index in the model's probability vectors."""
    return class_weights(spark, data_dir).select("class_index", "category")


def _read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return features.stop_word_list(read_table(spark, data_dir, "stop_words"))
