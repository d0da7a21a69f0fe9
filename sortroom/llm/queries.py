"""Predefined report queries. Each runs one operator over the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroom.llm import (
    collocations,
    decontamination,
    embedding_dedup,
    language_id,
    lexical_search,
    line_dedup,
    near_dedup,
    packing,
    perplexity,
    pitman_yor,
    quality_classifier,
    quality_rules,
    secret_scan,
    substring_dedup,
    tokens,
)
from sortroom.llm.documents import in_fold, read_corpus_table
from sortroom.llm.minhash import SimilarityConfig
from sortroom.llm.staging import Staging

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
MIN_QUALITY_SCORE = 0.3
COLLOCATIONS_PER_LANGUAGE = 2000


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    contamination = decontamination.find_contamination(
        _read_documents(spark, sf_dir), benchmark
    )
    return contamination.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        _hash_strings(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the secrets in each document, treating it as a repository owned by its source.

    `base_sha256` covers the non-speculative kinds, and `spans` also includes speculative findings
    classified as live based on ownership. `live_spans` lists the actionable findings.
    """

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column | str) -> Column:
        return F.transform(
            findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    kinds = [
        detector.kind for detector in secret_scan.DETECTORS if not detector.speculative
    ]
    return secret_scan.find_secrets(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            _array_size(filter_findings("kind", kind)).alias(f"n_{kind}")
            for kind in kinds
        ),
        _hash_strings(format_spans(filter_findings("kind", *kinds))).alias(
            "base_sha256"
        ),
        F.array_join(format_spans("findings"), ",").alias("spans"),
        _array_size(filter_findings("verdict", "example")).alias("n_examples"),
        _array_size(filter_findings("verdict", "live")).alias("n_live"),
        F.array_join(format_spans(filter_findings("verdict", "live")), ",").alias(
            "live_spans"
        ),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity, labelling each group with its lowest id."""
    groups = near_dedup.group_near_duplicates(
        _read_documents(spark, sf_dir), SimilarityConfig(percent=85)
    )
    return groups.select(
        "doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        F.col("keeper.doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules."""
    return quality_rules.evaluate_documents(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        _array_size("removed_lines").alias("n_removed_lines"),
        "depleted",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each chunk's position after sequence packing, with a checksum instead of token ids."""
    return packing.pack(
        training_pieces(_read_documents(spark, sf_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into chunks that fit a sequence, with token `ids` and their checksum.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokens.tokenize_and_chunk(
        docs, tokenizer_path, SEQUENCE_TOKENS, by_word=True
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = _read_documents(spark, sf_dir)
    held_out = in_fold(5, 0)
    models = language_id.fit_languages(docs.filter(~held_out))
    return language_id.identify_languages(docs, models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = _read_documents(spark, sf_dir)
    held_out = in_fold(5, 0)
    labels = read_corpus_table(spark, sf_dir, "labels")
    weights = quality_classifier.fit_classifier(docs, labels.filter(~held_out))
    return quality_classifier.score_quality(docs, weights).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's duplicate substring statistics and a hash of the remaining text."""
    deduplicated = substring_dedup.remove_duplicate_substrings(
        _read_documents(spark, sf_dir), keep_first=False
    )
    n_removed = F.col("n_bytes") - F.octet_length("kept")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (n_removed > 0).alias("has_repeats"),
        (n_removed / F.greatest("n_bytes", F.lit(1))).alias("removed_share"),
    )


def texts_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document and count the lines removed."""
    return line_dedup.mark_boilerplate(_read_documents(spark, sf_dir)).select(
        "doc_id",
        F.col("n_lines").cast("long"),
        _array_size("removed_lines").alias("n_removed_lines"),
        "document.text",
    )


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each text's likelihood under a bigram model, with a seventh of the corpus held out."""
    docs = _read_documents(spark, sf_dir)
    held_out = in_fold(7, 2)
    with Staging(spark) as staging:
        model = pitman_yor.fit_model(docs, staging, learn_from=~held_out)
        scores = perplexity.score_texts(model)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return lexical_search.search_documents(_read_documents(spark, sf_dir), benchmark)


def strongest_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations per language.

    `a` is the phrase count, `l` and `r` are the counts of the left and right parts at its
    lowest-scoring split, and `n` is the language's total word count.
    """
    scored_phrases = collocations.find_collocations(_read_documents(spark, sf_dir))
    return collocations.get_top_collocations(
        scored_phrases, COLLOCATIONS_PER_LANGUAGE
    ).select(
        "lang",
        F.col("rank").cast("long"),
        "phrase",
        F.col("count").alias("a"),
        F.col("left_count").alias("l"),
        F.col("right_count").alias("r"),
        F.col("n_lang_words").alias("n"),
        "score",
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group embeddings at 0.95 cosine similarity, reporting link counts and the audited recall."""
    groups = embedding_dedup.group_embeddings(
        read_corpus_table(spark, sf_dir, "embeddings")
    )
    return groups.rows.select(
        "vec_id",
        "n_links",
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
        F.lit(groups.recalls[-1]).alias("audited_recall"),
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents")


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")


def _hash_strings(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
