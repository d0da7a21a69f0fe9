"""Test the phrase index and decontamination against a brute-force sliding-window search."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from sortroom.common.frames import create_local_dataframe
from sortroom.llm import queries
from sortroom.llm.decontamination import drop_contaminated, find_contamination
from sortroom.llm.phrase_index import build_index, search
from tests.llm.helpers import (
    make_documents,
    lower_ascii,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    count_by_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_for_index(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_contamination(texts, items):
    """Yield the word count, sorted hit positions and sorted matching item IDs for each text."""
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_words = tokenize_for_index(text)
        for i in range(max(len(item_words) - 9, min(len(item_words), 1))):
            ids_by_ngram[tuple(item_words[i : i + 10])] |= {item_id} - {None}
    widths = {len(ngram) for ngram in ids_by_ngram}
    for text in texts:
        words, hit_positions, item_ids = tokenize_for_index(text), set(), set()
        for i, width in (
            (i, width) for width in widths for i in range(len(words) - width + 1)
        ):
            if (ngram := tuple(words[i : i + width])) in ids_by_ngram:
                hit_positions.update(range(i, i + width))
                item_ids |= ids_by_ngram[ngram]
        yield len(words), sorted(hit_positions), sorted(item_ids)


def find_near_matches(words, phrase, slop):
    for start in (i for i, word in enumerate(words) if [word] == phrase[:1]):
        window = iter(enumerate(words[start : start + len(phrase) + slop], start + 1))
        ends = [
            next((end for end, word in window if word == term), None) for term in phrase
        ]
        if ends[-1]:
            yield start, ends[-1]


def test_report_matches_brute_force(spark, data_dir, corpus):
    items = [
        tuple(r.values())
        for r in pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    ]
    expected = Counter()
    for row, (n_words, hits, ids) in zip(
        corpus, brute_force_contamination([r["text"] for r in corpus], items)
    ):
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        expected[row["doc_id"], n_words, len(hits), len(ids), digest, bool(hits)] += 1
    assert count_by_columns(queries.benchmark_overlap(spark, data_dir), "*") == expected
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_and_proximity_search_across_segments_and_blocks(spark, slop):
    rng = random.Random(slop)

    def sample_text(max_words):
        return " ".join(
            rng.choices("abcde", [20, 8, 4, 2, 1], k=rng.randint(0, max_words))
        )

    texts = [sample_text(40) for _ in range(40)]
    phrases = {sample_text(6) for _ in range(40)} | {"a z", "..."}
    index = build_index(make_documents(spark, enumerate(texts)), segment_bytes=150)
    phrases_df = create_local_dataframe(
        spark, [(phrase,) for phrase in [*phrases, None, "a z"]], "phrase string"
    )
    matches_df = search(index, phrases_df, slop, block_bytes=400)
    assert count_by_columns(
        matches_df, "doc_key.doc_id", "query.phrase", "start", "end"
    ) == Counter(
        (doc_id, phrase, *span)
        for doc_id, text in enumerate(texts)
        for phrase in phrases
        for span in find_near_matches(text.split(), tokenize_for_index(phrase), slop)
    )


def test_handles_edge_case_rows_and_benchmark_items(spark):
    long_doc_words = generate_text(9, 60_000, 15).split()
    items = [
        (10, ", ".join(long_doc_words[-12:]).replace("a", "A")),
        (9, " ".join(long_doc_words[-10:])),
        (9, " ".join(long_doc_words[-10:])),
        (11, " ".join([*long_doc_words[:9], "differs"])),
        (None, " ".join(generate_text(6, 100).split()[:3])),
        (12, "Àb 𝒳Y\u00a0Z"),
        (13, "àb"),
        (
            14,
            " ".join(
                [generate_text(7, 80).split()[-1], generate_text(8, 80).split()[0]]
            ),
        ),
        (15, None),
        (16, "?!"),
    ]
    docs_df = make_edge_case_documents(spark).coalesce(1)
    benchmark_df = create_local_dataframe(spark, items, BENCHMARK_SCHEMA)
    expected = list(
        zip(
            make_edge_case_rows(),
            brute_force_contamination([row[1] for row in make_edge_case_rows()], items),
        )
    )
    actual = find_contamination(docs_df, benchmark_df).collect()
    assert Counter(
        str((r.doc_id, (r.n_words, r.hit_words, r.item_ids))) for r in actual
    ) == Counter(str((row[0], result)) for row, result in expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    expected_clean = Counter(
        row[:2] for row in make_edge_case_rows() if row[0] not in (6, 8, -9)
    )
    assert count_by_columns(clean_df, "doc_id", "text") == expected_clean


def test_handles_empty_inputs(spark):
    benchmark_df, empty_df = (
        create_local_dataframe(spark, rows, BENCHMARK_SCHEMA)
        for rows in ([(1, "a b")], [])
    )
    assert drop_contaminated(make_documents(spark, []), benchmark_df).collect() == []
    assert drop_contaminated(make_documents(spark, [(1, "a b")]), empty_df).count() == 1
    assert (
        drop_contaminated(
            make_documents(spark, [(1, None), (2, "!")]), benchmark_df
        ).count()
        == 2
    )


def test_handles_many_benchmark_items_with_shared_prefix(spark):
    instruction = generate_text(1, 40)
    text_expr = f"concat('{instruction} ', id) AS text"
    benchmark_df = spark.range(10_000).selectExpr("id AS item_id", text_expr)
    docs_df = make_documents(
        spark, [(n, f"{instruction} and " * 20) for n in range(10)]
    )
    result_df = find_contamination(docs_df, benchmark_df).selectExpr(
        "size(hit_words)", "size(item_ids)"
    )
    assert count_by_columns(result_df, "*") == {(800, 10_000): 10}
