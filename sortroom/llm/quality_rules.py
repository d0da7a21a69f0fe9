"""Filter out documents that are short, repetitive, or mostly host-level boilerplate."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.functions.expressions import bind, expand_with_pushdown_barrier
from sortroom.llm.documents import (
    WORD_PATTERN,
    repartition_small_input,
    row_as_struct,
    text_or_empty,
)
from sortroom.llm.host_lines import (
    remove_lines,
    find_frequent_lines,
    page_key,
    unpack_documents,
)

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet.

    A line is boilerplate if it appears in more than `max_line_documents` documents of a host. On a
    small host the threshold drops to `small_host_share` of its documents, but not below
    `min_line_documents`. It is multiplied by `short_line_factor` for lines with fewer than
    `short_line_chars` characters, since those recur by chance. With `copies_count_once`, identical
    texts count as one document.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_line_documents: int = 200
    min_line_documents: int = 5
    small_host_share: float = 0.1
    short_line_chars: int = 12
    short_line_factor: int = 4
    max_removed_percent: int = 50
    copies_count_once: bool = False


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return each row's quality metrics, `kept` flag, and `document` with frequent lines removed.

    Words are delimited by ASCII whitespace. `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`
    and `n_repeat_words` are computed on the original text, and `base_failed` flags text that is
    too short or too repetitive. `removed_lines` holds the zero-based indices of lines over their
    host's threshold, and a document is `depleted` if they made up too much of its line characters.
    A document is kept if neither flag is set; a value exactly at a threshold passes.

    A null or empty text has no words and fails. Documents with a null host are grouped as one
    host, and duplicate rows count once towards the line thresholds.
    """
    docs = repartition_small_input(docs)
    frequent_lines = find_frequent_lines(
        docs,
        host_col,
        _normalise_lines(text_or_empty()),
        _exceeds_line_limit(rules),
        rules.copies_count_once,
    )
    pages = docs.select(
        page_key(host_col),
        "doc_id",
        row_as_struct(),
        expand_with_pushdown_barrier(_compute_quality_metrics()),
    )
    n_words = F.col("n_words")
    line_chars = F.col("line_chars")
    removed_chars = _array_sum(
        F.transform("removed_lines", lambda index: line_chars[index])
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeated_percent * n_words
    is_mostly_boilerplate = (
        100 * removed_chars > rules.max_removed_percent * _array_sum(line_chars)
    )
    return (
        remove_lines(pages, frequent_lines)
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn("depleted", is_mostly_boilerplate)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
        .drop("doc_key", "line_chars")
    )


def filter_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return all columns of the rows that pass `evaluate_documents`, minus frequent lines."""
    return unpack_documents(evaluate_documents(docs, rules, host_col).filter("kept"))


def _normalise_lines(text: Column) -> Column:
    """Split text into lowercased lines with ASCII digits, punctuation and whitespace removed."""
    return F.split(
        F.regexp_replace(F.lower(text), r"[\x00-\x09\x0B-\x60\x7B-\x7F]+", ""), "\n"
    )


def _exceeds_line_limit(rules: QualityRules) -> Column:
    scaled_limit = rules.small_host_share * F.col("n_host_pages")
    limit = F.least(
        F.lit(rules.max_line_documents),
        F.greatest(F.lit(rules.min_line_documents), scaled_limit),
    )
    factor = F.when(
        F.col("n_chars") < rules.short_line_chars, rules.short_line_factor
    ).otherwise(1)
    return F.col("n_pages") > factor * limit


def _compute_quality_metrics() -> Column:
    text = text_or_empty()
    lines = F.split(text, "\n")
    non_blank_lines = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": bind(
                non_blank_lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            F.transform(lines, F.length).alias("line_chars"),
        )

    return bind(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Sorting keeps this cheap for long texts."""

    def hash_ngram(start: Column) -> Column:
        ngram_hash = F.xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(ngram_hash.alias("content"), start.alias("start"))

    def find_duplicates(ngrams: Column) -> Column:
        return F.filter(
            ngrams,
            lambda ngram, i: (F.get(ngrams, i - 1)["content"] == ngram["content"])
            | (F.get(ngrams, i + 1)["content"] == ngram["content"]),
        )

    def count_covered_words(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(REPEAT_WINDOW), F.get(starts, i + 1) - start
            ),
        )

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), hash_ngram
    )
    starts = F.sort_array(bind(F.sort_array(ngrams), find_duplicates)["start"])
    n_covered = _array_sum(bind(starts, count_covered_words))
    return F.when(F.size(words) > REPEAT_WINDOW, n_covered).otherwise(0)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
