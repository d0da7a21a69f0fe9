"""Test near-duplicate grouping against an all-pairs comparison of shingle sets."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sortroom.common.frames import create_local_dataframe
from sortroom.llm import queries
from sortroom.llm.components import connected_components
from sortroom.llm.linking import Linker
from sortroom.llm.minhash import (
    UNIVERSE_BITS,
    CirculantMinHash,
    SimilarityConfig,
    iter_shingle_sets,
)
from sortroom.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from sortroom.llm.staging import Staging
from tests.llm.helpers import (
    make_documents,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    count_by_columns,
    words,
)


def get_shingles(text):
    tokens = words(lower_ascii(text))
    return {
        tuple(tokens[i : i + 5])
        for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(texts, min_jaccard_pct):
    """Return a Counter of (document ID, shingle count, lowest ID in the group) tuples."""
    shingle_sets = {
        doc_id: set(map(hash, get_shingles(text))) for doc_id, text in texts.items()
    }
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in itertools.combinations(shingle_sets.items(), 2)
        if 0 < min_jaccard_pct * max(len(a), len(b)) <= 100 * min(len(a), len(b))
        and (100 + min_jaccard_pct) * len(a & b) >= min_jaccard_pct * (len(a) + len(b))
    ]
    return Counter(
        (n, len(shingle_sets[n]), min_id)
        for n, min_id in find_connected_components(shingle_sets, edges).items()
    )


def assert_matches_brute_force(spark, texts, **options):
    groups = group_near_duplicates(
        make_documents(spark, enumerate(texts)), SimilarityConfig(85), **options
    )
    expected = brute_force_duplicate_groups(dict(enumerate(texts)), 85)
    assert count_by_columns(groups, "doc_id", "n_shingles", "keeper.doc_id") == expected


def apply_random_edits(text, n_edits, rng):
    tokens = text.split()
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"edit{rng.random()}"
    return " ".join(tokens)


def test_each_signature_value_is_minimum_under_circular_shift():
    minhash = CirculantMinHash(SimilarityConfig())
    texts = [generate_text(1, 1000), f"{generate_text(1, 750)} {generate_text(2, 250)}"]
    shingles_a, shingles_b = iter_shingle_sets(pa.array(texts), 5)
    elements = minhash.scatter[shingles_a >> np.uint64(64 - UNIVERSE_BITS)]
    signature = minhash.signature(shingles_a)
    for shift in (0, 1, 100, len(signature) - 1):
        assert signature[shift] == np.roll(minhash.circulant, -shift)[elements].min()
    assert np.mean(signature == minhash.signature(shingles_b)) == pytest.approx(
        0.6, abs=0.07
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path_nodes = rng.sample(range(100), 100)
    edges = [*itertools.pairwise(path_nodes), *((199, n) for n in range(100, 200))]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    with Staging(spark) as staging:
        result = connected_components(
            create_local_dataframe(spark, edges, "node long, other long"), staging
        )
        expected = find_connected_components(range(300), edges).items()
        assert count_by_columns(result, "*") == Counter(
            (node, min_id) for node, min_id in expected if node != min_id
        )


def test_report_matches_brute_force(spark, data_dir, corpus):
    expected = brute_force_duplicate_groups(
        {row["doc_id"]: row["text"] for row in corpus}, 85
    )
    report = queries.near_duplicate_groups(spark, data_dir)
    assert count_by_columns(report, "*") == Counter(
        (*row, row[0] == row[2]) for row in expected
    )


def test_handles_threshold_boundary_short_texts_and_transitive_matches(spark):
    tokens = generate_text(3, 400).split()
    texts = [
        *(
            generate_text(seed, n_words)
            for seed in range(100, 300)
            for n_words in (21, 24)
        ),
        *(generate_text(2, n_words) for n_words in (88, 104)),
        *(" ".join(tokens[start : start + 200]) for start in range(0, 200, 10)),
        *["One two", "one\ttwo ", "one two three", "two one", "É", "é", "", " "],
    ]
    assert_matches_brute_force(spark, texts)


def test_splitting_large_groups_preserves_matches(spark, no_broadcasts):
    rng = random.Random(2)
    original = generate_text(1, 150)
    passage = generate_text(2, 100)
    edited_copies = [
        apply_random_edits(original, rng.randint(1, 4), rng) for _ in range(120)
    ]
    shared_prefix_texts = [f"{passage} {generate_text(10 + n, 15)}" for n in range(60)]
    near_duplicates = [
        apply_random_edits(text, 1, rng)
        for text in edited_copies[:30] + shared_prefix_texts[:20]
    ]
    assert_matches_brute_force(
        spark,
        [*edited_copies, *shared_prefix_texts, *near_duplicates, *[original] * 50],
        block_nodes=6,
    )


def test_candidate_verification_scales_linearly_with_many_similar_documents(
    spark, monkeypatch
):
    rng = random.Random(3)
    original = generate_text(1, 150)
    passage = generate_text(2, 120)
    edited_copies = [
        apply_random_edits(original, rng.choice([2, 3]), rng) for _ in range(1500)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_text(10 + n, 30)}" for n in range(1500)
    ]
    candidate_counts = []
    original_confirm = Linker._confirm

    def confirm_spy(self, members, *args):
        candidate_counts.append(members.count())
        return original_confirm(self, members, *args)

    monkeypatch.setattr(Linker, "_confirm", confirm_spy)
    docs = make_documents(
        spark, enumerate([original, *edited_copies, *shared_prefix_texts])
    )
    groups = group_near_duplicates(docs, SimilarityConfig(85), block_nodes=25)
    assert groups.filter("keeper.doc_id = 0").count() > 700
    assert sum(candidate_counts) < 3000 * SimilarityConfig(85).n_bands / 2


def test_handles_edge_case_rows(spark):
    duplicate_rows = [
        (None, generate_text(1, 120, 12)),
        (7, generate_text(7, 80) + " more"),
        (5, generate_text(9, 59_000)),
    ]
    docs = make_edge_case_documents(spark).unionByName(
        make_documents(spark, duplicate_rows), allowMissingColumns=True
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert count_by_columns(deduplicated_df, "doc_id") == Counter(
        (n,) for n in [1, 2, 3, 4, 5, 6, 7, 7, -9, None, None]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
