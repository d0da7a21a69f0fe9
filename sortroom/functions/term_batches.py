"""Vectorized term counting and TF-IDF weighting over batches of texts.

Input must be preprocessed with `terms.replace_non_ascii_separators`. Within a batch, words and
n-grams are dictionary-encoded, so counting builds each distinct term's string once and TF-IDF
weighting never builds it.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sortroom.functions.expressions import register_pickle_by_value
from sortroom.functions.terms import MAX_WORDS_PER_TERM

register_pickle_by_value(__name__)

_BYTES_AT_A_TIME = 4 << 20
_LOWER_OR_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() or chr(byte) == "_" else 32
    for byte in range(256)
).lower()


def count_terms(
    texts_df: DataFrame,
    stop_words: Sequence[str],
    n_words: range,
    prefixes: Sequence[str] | None = None,
    at_both_ends: bool = False,
) -> DataFrame:
    """Return each `term` of `n_words` words with its `total_count` and document count `n_emails`.

    If `prefixes` is given, only terms that extend one of them by a word are counted. If
    `at_both_ends` is set, a trigram must also end with one of them.
    """
    all_prefixes = (
        None
        if prefixes is None
        else _get_term_prefixes(f"{term} " for term in prefixes)
    )
    stop_array = pa.array(stop_words, pa.string())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in _slice_texts(batch[0])):
            ngrams = _runs(chunk, stop_array, all_prefixes, at_both_ends)
            for terms, term_ids, rows in islice(ngrams, n_words[0] - 1, n_words[-1]):
                _, doc_term_ids, _ = _count_pairs(rows, term_ids)
                counts = [np.bincount(term_ids), np.bincount(doc_term_ids)]
                yield pa.record_batch(
                    [terms, *counts], ["term", "total_count", "n_emails"]
                )

    return (
        texts_df.mapInArrow(
            count_partition, "term string, total_count long, n_emails long"
        )
        .groupBy("term")
        .agg(
            F.sum("total_count").alias("total_count"),
            F.sum("n_emails").alias("n_emails"),
        )
    )


def make_tfidf_vectorizer(
    vocabulary: Sequence[str], idf: Sequence[float], stop_words: Sequence[str]
) -> Callable[[Column], Column]:
    """Build a UDF that maps texts to L2-normalized sparse TF-IDF vectors, preserving nulls."""
    find_terms = _make_term_finder(vocabulary)
    n_terms = len(vocabulary)
    idf_weights = np.array(idf)
    stop_array = pa.array(stop_words, pa.string())
    fields = list(to_arrow_type(VectorUDT.sqlType()))

    def compute_tfidf(texts: pa.Array) -> pa.Array:
        rows, indexes, term_counts = _count_pairs(
            *find_terms(*_tokenize_batch(texts, stop_array))
        )
        weights = term_counts * idf_weights[indexes]
        weights /= np.sqrt(np.bincount(rows, weights * weights))[rows]
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        arrays = [
            np.zeros(len(texts), np.int8),
            np.full(len(texts), n_terms, np.int32),
            pa.ListArray.from_arrays(offsets, indexes.astype(np.int32)),
            pa.ListArray.from_arrays(offsets, weights),
        ]
        typed_arrays = [
            pa.array(values).cast(field.type) for values, field in zip(arrays, fields)
        ]
        return pa.StructArray.from_arrays(
            typed_arrays, fields=fields, mask=texts.is_null()
        )

    def vectorize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute_tfidf(chunk) for chunk in _slice_texts(texts)])

    return F.arrow_udf(vectorize, VectorUDT())


def _make_term_finder(
    vocabulary: Sequence[str],
) -> Callable[..., tuple[np.ndarray, np.ndarray]]:
    """Build a function mapping `_tokenize_batch` output to each match's row and vocabulary index.

    Term prefixes are assigned IDs per n-gram length. A longer n-gram is looked up by the IDs of
    its prefix and its last word, in a table no larger than the vocabulary.
    """
    vocab_index = {tuple(term.split(" ")): i for i, term in enumerate(vocabulary)}
    vocab_words = sorted({word for term in vocab_index for word in term})
    word_table = pa.array(vocab_words, pa.string())
    base = len(vocab_words) + 1
    id_by_ngram = {(word,): i for i, word in enumerate(vocab_words)}
    word_indexes = np.array(
        [vocab_index.get(ngram, -1) for ngram in id_by_ngram], np.int64
    )
    ngram_tables = []
    for length in range(2, MAX_WORDS_PER_TERM + 1):
        ngrams = sorted({term[:length] for term in vocab_index if len(term) >= length})
        keys = pa.array(
            [
                id_by_ngram[ngram[:-1]] * base + id_by_ngram[ngram[-1:]]
                for ngram in ngrams
            ],
            "int64",
        )
        ngram_tables.append(
            (keys, np.array([vocab_index.get(ngram, -1) for ngram in ngrams], np.int64))
        )
        id_by_ngram |= {ngram: i for i, ngram in enumerate(ngrams)}

    def lookup_indexes(values: pa.Array, table: pa.Array) -> np.ndarray:
        return pc.index_in(values, table).fill_null(-1).to_numpy().astype(np.int64)

    def find_terms(
        words: pa.Array, ids: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        word_ids = lookup_indexes(words, word_table).take(ids)
        next_word_ids = np.roll(word_ids, -1)
        next_word_ids[np.diff(rows, append=-1) != 0] = -1
        end_positions = np.flatnonzero(word_ids >= 0)
        ids = word_ids.take(end_positions)
        matches = [(end_positions, word_indexes.take(ids))]
        for keys, indexes in ngram_tables:
            ids = lookup_indexes(
                pa.array(ids * base + next_word_ids.take(end_positions)), keys
            )
            extendable = np.flatnonzero(ids >= 0)
            end_positions = end_positions.take(extendable) + 1
            ids = ids.take(extendable)
            matches.append((end_positions, indexes.take(ids)))
        end_positions, indexes = map(np.concatenate, zip(*matches))
        in_vocab = np.flatnonzero(indexes >= 0)
        return rows.take(end_positions.take(in_vocab)), indexes.take(in_vocab)

    return find_terms


def _get_term_prefixes(terms: Iterable[str]) -> pa.Array:
    """Return the distinct word-level proper prefixes of the terms."""
    prefixes = {
        term[:i] for term in terms for i, char in enumerate(term) if char == " "
    }
    return pa.array(sorted(prefixes), pa.string())


def _slice_texts(texts: pa.Array) -> list[pa.Array]:
    end_offsets = pc.binary_length(texts).fill_null(0).to_numpy().cumsum()
    split_points = np.flatnonzero(np.diff(end_offsets // _BYTES_AT_A_TIME)) + 1
    return [
        texts[start:stop]
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def _count_pairs(rows: np.ndarray, term_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct (row, term ID) pairs in ascending order, with their counts."""
    n_bits = int(term_ids.max(initial=0)).bit_length()
    packed_pairs = rows << n_bits | term_ids
    downcast_pairs = packed_pairs.astype(
        np.min_scalar_type(packed_pairs.max(initial=0))
    )
    distinct, counts = np.unique(downcast_pairs, return_counts=True)
    distinct = distinct.astype(np.int64)
    return distinct >> n_bits, distinct & ((1 << n_bits) - 1), counts


def _tokenize_batch(
    texts: pa.Array, stop_words: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize like `terms.tokenize`, returning distinct words and each token's word ID and row."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    normalized = (
        texts.buffers()[2][offsets[0] : offsets[-1]]
        .to_pybytes()
        .translate(_LOWER_OR_SPACE)
    )
    buffers = map(pa.py_buffer, [(offsets - offsets[0]).astype(np.int32), normalized])
    token_lists = pc.ascii_split_whitespace(
        pa.StringArray.from_buffers(len(texts), *buffers)
    )
    encoded = token_lists.flatten().dictionary_encode()
    tokens = encoded.dictionary
    token_ids = encoded.indices.to_numpy()
    is_word = (pc.utf8_length(tokens).to_numpy() > 1) & ~np.asarray(
        pc.is_in(tokens, stop_words)
    )
    word_positions = np.flatnonzero(is_word.take(token_ids))
    rows = token_lists.value_parent_indices().to_numpy()
    return (
        tokens.filter(is_word),
        (is_word.cumsum() - 1).take(token_ids[word_positions]),
        rows[word_positions],
    )


def _runs(
    texts: pa.Array, stop_words: pa.Array, prefixes: pa.Array | None, at_both_ends: bool
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the distinct terms and each occurrence's term ID and row.

    If `prefixes` is given, only those n-grams are extended. If `at_both_ends` is set, trigrams
    must also end with one of them.
    """
    words, word_ids, rows = _tokenize_batch(texts, stop_words)
    has_next = np.diff(rows, append=-1) == 0
    terms = words
    term_ids = word_ids
    end_positions = np.arange(len(word_ids))
    yield terms, term_ids, rows
    for length in range(1, MAX_WORDS_PER_TERM):
        can_extend = has_next[end_positions]
        if prefixes is not None:
            is_prefix = np.asarray(pc.is_in(terms, prefixes))[term_ids]
            can_extend &= is_prefix
            if at_both_ends and length > 1:
                is_prefix_end = np.zeros(len(rows) + 1, bool)
                is_prefix_end[end_positions] = is_prefix
                can_extend &= is_prefix_end[1:][end_positions]
        extendable = np.flatnonzero(can_extend)
        end_positions = end_positions[extendable] + 1
        encoded = pa.array(
            term_ids[extendable] * len(words) + word_ids[end_positions]
        ).dictionary_encode()
        prefix_ids, last_word_ids = np.divmod(encoded.dictionary.to_numpy(), len(words))
        terms = pc.binary_join_element_wise(
            terms.take(prefix_ids), words.take(last_word_ids), " "
        )
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        yield terms, term_ids, rows[end_positions]
