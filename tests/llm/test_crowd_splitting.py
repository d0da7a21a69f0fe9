"""Test that templated documents split into small buckets without losing near-duplicate pairs."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sortroom.llm.crowd_splitting import split_large_buckets
from sortroom.llm.linking import BLOCK_NODES
from sortroom.llm.minhash import iter_shingle_sets
from sortroom.llm.staging import Staging


def generate_template_shingles(n_docs, n_values, typo_rate=0.0):
    """Generate shingle sets for documents based on a 200-word template with 12 variable fields."""
    rng, texts = np.random.default_rng(n_docs), []
    for doc_id in range(n_docs):
        words = [f"word{position}" for position in range(200)]
        for position in range(10, 200, 16):
            words[position] = f"field{position}-{rng.integers(n_values)}"
        if rng.random() < typo_rate:
            words[rng.integers(200)] = f"typo{doc_id}"
            words = words[: rng.integers(190, 201)]
        texts.append(" ".join(words))
    return [
        shingles.view(np.int64) for shingles in iter_shingle_sets(pa.array(texts), 5)
    ]


def neighbourhoods(spark, shingle_sets, threshold_percent, max_strays):
    nodes = np.arange(len(shingle_sets))
    sizes = [len(shingles) for shingles in shingle_sets]
    table = pa.table(
        {
            "node": nodes,
            "n_shingles": sizes,
            "component": nodes,
            "shingles": shingle_sets,
        }
    )
    nodes_by_leader = defaultdict(list)
    with Staging(spark) as staging:
        nodes_df = staging.write(spark.createDataFrame(table))
        for row in (
            split_large_buckets(nodes_df, threshold_percent, max_strays, staging)
            .toArrow()
            .to_pylist()
        ):
            nodes_by_leader[row["leader"]].append(row["node"])
    return list(nodes_by_leader.values())


def compute_jaccard_adjacency(shingle_sets, threshold_percent):
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary, columns = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    incidence = np.zeros((len(shingle_sets), len(vocabulary)), np.float32)
    incidence[np.repeat(np.arange(len(shingle_sets)), sizes), columns] = 1
    overlap = (incidence @ incidence.T).astype(np.int64)
    return np.triu(
        100 * overlap >= threshold_percent * (sizes[:, None] + sizes - overlap), 1
    )


@pytest.mark.parametrize("percent, n_values, typo_share", [(85, 6, 0.2), (80, 2, 0.0)])
def test_every_near_duplicate_pair_shares_a_bucket(
    spark, percent, n_values, typo_share
):
    shingle_sets = generate_template_shingles(1500, n_values, typo_share)
    shares_bucket = np.zeros((len(shingle_sets), len(shingle_sets)), bool)
    for nodes in neighbourhoods(spark, shingle_sets, percent, max_strays=30):
        shares_bucket[np.ix_(nodes, nodes)] = True
    adjacency = compute_jaccard_adjacency(shingle_sets, percent)
    assert adjacency.sum() >= 5
    assert shares_bucket[adjacency].all()


def test_comparison_count_scales_subquadratically(spark):
    def count_comparisons(n_docs):
        buckets = neighbourhoods(
            spark, generate_template_shingles(n_docs, 6), 85, BLOCK_NODES
        )
        return sum(len(nodes) ** 2 for nodes in buckets)

    baseline_count = count_comparisons(2000)
    scaled_count = count_comparisons(8000)
    print(baseline_count, scaled_count)
    assert 0 < scaled_count <= 6 * baseline_count
