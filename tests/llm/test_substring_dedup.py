"""Tests for substring deduplication against a brute-force sliding-window count."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from sortroom.llm import queries
from sortroom.llm.substring_dedup import remove_duplicate_substrings
from sortroom.llm.suffix_order import longest_previous_factors
from tests.llm.helpers import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    count_by_columns,
)


def brute_force_deduplicate(texts, min_length, keep_first):
    """Yield the removed spans and the remaining bytes for each text, in order."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(t[i : i + min_length])
        for t in texts
        for i in range(len(t) - min_length + 1)
    )
    seen = set()
    for text in texts:
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            window_hash = hash(text[i : i + min_length])
            if counts[window_hash] > 1:
                removed[i : i + min_length] |= window_hash in seen or not keep_first
                seen.add(window_hash)
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        yield list(map(tuple, spans.tolist())), np.frombuffer(text, "u1")[
            ~removed
        ].tobytes()


def assert_matches_brute_force(spark, texts, min_length, keep_first, **options):
    result = remove_duplicate_substrings(
        make_documents(spark, enumerate(texts)), min_length, keep_first, **options
    )
    actual = [
        ([tuple(span) for span in row.spans], row.kept)
        for row in sorted(result.collect())
    ]
    assert actual == list(brute_force_deduplicate(texts, min_length, keep_first))


def test_longest_previous_factors_match_brute_force():
    rng = random.Random(1)
    text = bytes(rng.choices(b"ab\0", weights=[6, 3, 1], k=300))
    depth = 9
    starts = np.arange(len(text) - depth + 1)
    lengths, sources = longest_previous_factors(
        np.frombuffer(text, "u1"), starts, depth
    )
    for i in starts:
        longest = max(
            n for n in range(depth + 1) if n == 0 or text.find(text[i : i + n]) < i
        )
        assert lengths[i] == longest
        if longest:
            assert sources[i] < i and text.startswith(text[i : i + longest], sources[i])


def test_repeated_passages_query_matches_brute_force(spark, data_dir, corpus):
    expected = Counter()
    for row, (spans, remaining) in zip(
        corpus, brute_force_deduplicate([r["text"] for r in corpus], 400, False)
    ):
        n_bytes = len(row["text"].encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected[
            row["doc_id"], n_bytes, n_bytes - len(remaining), len(spans), digest
        ] += 1
    result = queries.repeated_passages(spark, data_dir)
    assert count_by_columns(result, "*") == Counter(
        (*row, row[2] > 0, row[2] / max(row[1], 1)) for row in expected.elements()
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_min_length_overlaps_and_document_boundaries(spark, keep_first):
    passage = generate_text(1, 200).replace("é", "p")
    texts = [
        f"<{passage[:400]}>",
        f"({passage[:400]})",
        f"<{passage[500:899]}>",
        f"({passage[500:899]})",
        passage[900:1100],
        passage[1100:1300],
        passage[900:1300],
        "x" * 400,
        "y" * 401,
        "héllo " * 300,
        f"{generate_text(2, 80)} {generate_text(3, 30)} {generate_text(2, 80)}",
        *[generate_text(4, 150)] * 5,
    ]
    assert_matches_brute_force(spark, texts, 400, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_splitting_skewed_buckets_preserves_results(spark, no_broadcasts, keep_first):
    rng = random.Random(2)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 30)))

    passage = generate_text(1, 30)
    excerpts = (passage[rng.randint(0, 20) : rng.randint(60, 90)] for _ in range(150))
    texts = [generate_noise() + excerpt + generate_noise() for excerpt in excerpts]
    assert_matches_brute_force(spark, texts, 64, keep_first, bucket_suffixes=4)


def test_handles_edge_case_rows(spark):
    expected = Counter(
        (doc_id, (text or "").encode()) for doc_id, text, *_ in make_edge_case_rows()
    )
    result = remove_duplicate_substrings(
        make_edge_case_documents(spark), keep_first=False
    )
    assert count_by_columns(result, "doc_id", "kept") == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []
