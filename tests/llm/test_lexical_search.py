"""Test ranked search against brute-force BM25 scoring and a SQL reference."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sortroom.common.frames import create_local_dataframe
from sortroom.common.scratch import materialize
from sortroom.llm import queries, queries_sql
from sortroom.llm.lexical_search import (
    PlanLimits,
    RankingConfig,
    search,
    search_documents,
)
from sortroom.llm.query_sharing import build_sharing_graph
from sortroom.llm.term_index import SEGMENT_DOCUMENTS, build_index
from tests.helpers import assert_matches_sql
from tests.llm.helpers import (
    make_documents,
    lower_ascii,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    count_by_columns,
)

COLUMNS = ("item_id", "rank", "doc_id", "score")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_bm25(rows, items, top_k=10, k1=8, b=90):
    doc_term_counts = [
        (row[0], Counter(terms(row[1]))) for row in rows if terms(row[1])
    ]
    n_documents = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id] |= set(terms(text))

    def score(query_terms, counts):
        length_norm = 100 - b + b * counts.total() * n_documents // n_terms
        return sum(
            math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in query_terms & counts.keys()
        )

    expected = Counter()
    for item_id, query_terms in terms_by_item.items():
        hits = [
            (doc_id, score(query_terms, counts)) for doc_id, counts in doc_term_counts
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        top_hits = enumerate(hits[:top_k], 1)
        expected.update((item_id, rank, *hit) for rank, hit in top_hits if hit[1] > 0)
    return expected


def make_item_table(spark, items, id_type="long"):
    return create_local_dataframe(
        spark, items, f"item_id {id_type}, text string"
    ).selectExpr("*", "1 AS term")


def generate_zipf_texts(seed, n_texts, max_words):
    rng = random.Random(seed)
    vocabulary = generate_text(0, 300).split()
    weights = [1 / rank for rank in range(1, 301)]
    lengths = (rng.randint(0, max_words) for _ in range(n_texts))
    return list(
        enumerate("-".join(rng.choices(vocabulary, weights, k=n)) for n in lengths)
    )


def test_report_matches_sql_and_brute_force(spark, data_dir, corpus):
    result = queries.best_documents(spark, data_dir)
    assert_matches_sql(result, data_dir, queries_sql.BEST_DOCUMENTS)
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()
    rows = [(row["doc_id"], row["text"]) for row in corpus]
    assert count_by_columns(result, *COLUMNS) == brute_force_bm25(rows, items)


@pytest.mark.parametrize(
    "sizes", [PlanLimits(7, 60), PlanLimits(16, 400, broadcast_bytes=5000)]
)
def test_matches_brute_force_with_many_segments_and_plans(spark, no_broadcasts, sizes):
    rows = generate_zipf_texts(1, 300, 80)
    items = generate_zipf_texts(2, 60, 120)
    index = materialize(build_index(make_documents(spark, rows), segment_bytes=3000))
    assert index.count() > 20
    result = search(
        index, make_item_table(spark, items), RankingConfig(4, 12, 75), sizes
    )
    assert count_by_columns(result, *COLUMNS) == brute_force_bm25(
        rows, items, 4, 12, 75
    )


def test_breaks_ties_by_lowest_id_within_and_across_segments(spark):
    rows = [(-n, "rare" if n % 2 else "other") for n in range(3 * SEGMENT_DOCUMENTS)]
    docs = make_documents(spark, [(None, "rare"), *rows]).coalesce(1)
    result = search_documents(
        docs, make_item_table(spark, [("q", "RARE rare")], "string")
    )
    assert count_by_columns(result, *COLUMNS) == brute_force_bm25(
        [(None, "rare"), *rows], [("q", "rare")]
    )


def test_term_in_every_document_returns_no_hits(spark):
    docs = make_documents(spark, [(n, "the") for n in range(600)])
    assert search_documents(docs, make_item_table(spark, [(1, "the")])).collect() == []


def test_handles_edge_case_rows(spark):
    items = [
        *((n, generate_text(n, 20)) for n in (1, 5, 6, 7, 9)),
        (7, generate_text(8, 5)),
        (None, "àb Àb 12"),
        (10, None),
        (11, "?!"),
        (12, "unheard"),
        (13, generate_text(9, 70_000)),
    ]
    result = search_documents(
        make_edge_case_documents(spark), make_item_table(spark, items)
    )
    assert count_by_columns(result, *COLUMNS) == brute_force_bm25(
        make_edge_case_rows(), items
    )


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [(1, "")])]
)
def test_empty_documents_or_queries_return_no_hits(spark, rows, items):
    assert (
        search_documents(
            make_documents(spark, rows), make_item_table(spark, items)
        ).collect()
        == []
    )


@pytest.mark.parametrize("max_shared", [0, 6, 1024])
def test_sharing_graph_accumulates_each_query_term_once(max_shared):
    query_term_mask = (
        np.random.default_rng(3).random((50, 40)) < 0.9 / np.arange(1, 41) ** 0.5
    )
    graph = build_sharing_graph(
        *np.nonzero(query_term_mask), np.full(40, 0.5), max_shared
    )
    ones = np.ones(40, np.int64)
    assert graph.n_shared <= max_shared
    assert np.array_equal(
        graph.accumulate(ones, np.arange(40), ones, 40), query_term_mask
    )


def test_sharing_graph_sums_common_terms_once_and_nests_shared_sets():
    instruction = range(30)
    topics = [range(30, 35), range(35, 40)]
    query_terms = [
        [*instruction, *topics[query % 2], 40 + query] for query in range(100)
    ]
    pairs = np.array(
        [
            (query, term)
            for query, term_ids in enumerate(query_terms)
            for term in term_ids
        ]
    )
    graph = build_sharing_graph(*pairs.T, np.full(140, 0.1))
    assert len(graph.term_edges) == 140
    assert graph.n_shared == 5 and len(graph.node_edges) == 2 * 2 + 100
