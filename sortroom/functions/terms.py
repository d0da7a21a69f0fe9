"""Tokenize text and extract its terms: unigrams, bigrams and trigrams."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortroom.functions.expressions import bind
from sortroom.functions.text import lower_or_empty, null_to_empty

# Two or more Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
MAX_WORDS_PER_TERM = 3

# The range check rejects most characters, so few are tested against the Unicode classes.
_NON_ASCII_SEPARATOR_PATTERN = r"[\x{80}-\x{10FFFF}&&[^\p{L}\p{N}]]"


def tokenize(text: Column | str, stop_words: Sequence[str]) -> Column:
    """Return the lowercased tokens of the full text in order, excluding stop words."""
    words = F.regexp_extract_all(lower_or_empty(text), F.lit(TOKEN_PATTERN), 0)
    return (
        F.filter(words, lambda word: ~word.isin(*stop_words)) if stop_words else words
    )


def replace_non_ascii_separators(text: Column | str) -> Column:
    """Replace each non-ASCII character that cannot be part of a token with a space.

    The result can be tokenized at the byte level, and only A-Z still need lowercasing.
    Pure ASCII text is returned unchanged.
    """
    value = null_to_empty(text)
    is_ascii = (F.length(value) == F.octet_length(value)) & F.is_valid_utf8(value)
    return F.when(is_ascii, value).otherwise(
        F.regexp_replace(lower_or_empty(text), _NON_ASCII_SEPARATOR_PATTERN, " ")
    )


def build_ngrams(words: Column, length: int) -> Column:
    """Return all space-joined n-grams of `length` words. `words` must be bound (see `bind`)."""
    if length == 1:
        return words
    first_words = F.slice(words, 1, F.greatest(F.size(words) - (length - 1), F.lit(0)))
    return F.transform(
        first_words,
        lambda word, i: F.concat_ws(
            " ", word, *(words[i + offset] for offset in range(1, length))
        ),
    )


def terms(
    text: Column | str, stop_words: Sequence[str], max_words: int = MAX_WORDS_PER_TERM
) -> Column:
    """Return every term occurrence in the text. Terms can span punctuation and stop words."""
    return bind(
        tokenize(text, stop_words),
        lambda words: F.concat(
            *(build_ngrams(words, n) for n in range(1, max_words + 1))
        ),
    )


def count_term_frequencies(occurrences: Column) -> Column:
    """Return each distinct `term` with its count `n_times`, computed per row to avoid a shuffle."""

    def run_length_encode(sorted_terms: Column) -> Column:
        run_ends = F.filter(
            F.transform(sorted_terms, lambda _, i: i),
            lambda i: ~sorted_terms[i].eqNullSafe(F.get(sorted_terms, i + 1)),
        )
        return bind(run_ends, lambda bound: _runs(sorted_terms, bound))

    return bind(F.sort_array(occurrences), run_length_encode)


def _runs(sorted_terms: Column, run_ends: Column) -> Column:
    return F.transform(
        run_ends,
        lambda end, i: F.struct(
            sorted_terms[end].alias("term"),
            (end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1)))
            .cast("long")
            .alias("n_times"),
        ),
    )


def word_count(term: Column | str) -> Column:
    """Return the number of words in a term."""
    return F.octet_length(term) - F.octet_length(F.replace(term, F.lit(" "))) + 1
