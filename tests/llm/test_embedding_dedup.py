"""Test embedding grouping against all-pairs cosine similarity, using synthetic vectors."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sortroom.common.frames import create_local_dataframe
from sortroom.llm import queries, queries_sql, vectors
from sortroom.llm.embedding_dedup import (
    RecallAuditConfig,
    deduplicate_embeddings,
    group_embeddings,
)
from sortroom.llm.neighbour_lists import NEAR_SCORE, NeighbourListConfig
from sortroom.llm.nn_descent import NNDescentConfig, NeighbourGraph
from sortroom.llm.staging import Staging
from tests.helpers import assert_matches_sql, settings
from tests.llm.helpers import count_by_columns

COLUMNS = ("vec_id", "n_links", "component_id")
SCHEMA = "vec_id long, embedding array<double>"
N_DIMENSIONS = 32


def generate_cluster(rng, n_vectors, noise, centre=None):
    centre = rng.standard_normal(N_DIMENSIONS) if centre is None else centre
    return centre + noise * rng.standard_normal((n_vectors, N_DIMENSIONS))


def generate_arc_vectors(cosine, n_vectors, axis):
    """Generate coplanar unit vectors with the given cosine similarity between consecutive ones."""
    angles = np.arccos(cosine) * np.arange(n_vectors)
    rows = np.zeros((n_vectors, N_DIMENSIONS))
    rows[:, axis], rows[:, axis + 1] = np.cos(angles), np.sin(angles)
    return rows


def compute_cosine_adjacency(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(matrix), dtype=bool)


def brute_force_components(matrix):
    adjacency = compute_cosine_adjacency(matrix)
    components = np.full(len(matrix), -1)
    for root in range(len(matrix)):
        frontier = [root] if components[root] < 0 else []
        while len(frontier):
            components[frontier] = root
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (components < 0)
            )
    return Counter(
        zip(range(len(matrix)), adjacency.sum(axis=1).tolist(), components.tolist())
    )


def table(spark, matrix):
    return create_local_dataframe(spark, list(enumerate(matrix.tolist())), SCHEMA)


def test_report_matches_sql_on_sample_with_duplicates(spark, data_dir, tmp_path):
    rng = np.random.default_rng(0)
    sample = vectors.l2_normalize(
        pq.read_table(f"{data_dir}/embeddings.parquet")["embedding"]
    )
    copies = sample[np.r_[0:60, 0:20, [70] * 30, [71] * 150]]
    matrix = np.vstack(
        [sample, sample[:5], copies + 0.02 * rng.standard_normal(copies.shape)]
    )
    columns = {
        "vec_id": rng.permutation(len(matrix)),
        "embedding": list(matrix.astype("f4")),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    result_df = queries.embedding_groups(spark, str(tmp_path))
    assert_matches_sql(result_df, tmp_path, queries_sql.EMBEDDING_GROUPS)


def test_groups_dense_clusters_chains_and_borderline_pairs_across_blocks(
    spark, no_broadcasts
):
    rng = np.random.default_rng(1)
    nearby_centres = 6 * generate_arc_vectors(0.97, 2, axis=6)
    matrix = np.vstack(
        [
            rng.standard_normal((300, N_DIMENSIONS)),
            np.repeat(generate_cluster(rng, 150, 0.01), 2, axis=0),
            generate_cluster(rng, 120, 0.17),
            *(generate_cluster(rng, 70, 0.01, centre) for centre in nearby_centres),
            generate_cluster(rng, 12, 0.05),
            generate_arc_vectors(0.96, 12, axis=0),
            generate_arc_vectors(0.95 + 1e-9, 2, axis=2),
            generate_arc_vectors(0.95 - 1e-9, 2, axis=4),
        ]
    )
    small_config = NNDescentConfig(max_neighbours=16, n_trees=4, leaf_size=48)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}):
        groups = group_embeddings(
            table(spark, matrix), descent=small_config, block_nodes=25
        )
    assert count_by_columns(groups.rows, *COLUMNS) == brute_force_components(matrix)
    assert groups.recalls == [1.0]


def test_nn_descent_finds_edges_missed_by_seeding(spark):
    rng = np.random.default_rng(2)
    matrix = np.vstack([generate_cluster(rng, 30, 0.12) for _ in range(20)])
    encoded = vectors.encode(pa.array(list(matrix))).to_pylist()
    codes_df = create_local_dataframe(
        spark, list(enumerate(encoded)), "node long, code binary"
    )
    true_edges = set(zip(*np.nonzero(compute_cosine_adjacency(matrix))))
    with Staging(spark) as staging:
        graph = NeighbourGraph(
            codes_df, 0.95, NNDescentConfig(n_trees=3, leaf_size=6), staging
        )
        graph.seed(3)
        assert (
            len(true_edges & set(count_by_columns(graph.near_edges(), "node", "other")))
            < len(true_edges) / 2
        )
        n_added = graph.descend()
        assert true_edges <= set(count_by_columns(graph.near_edges(), "node", "other"))
    assert n_added[0] > len(true_edges) / 4


def test_failed_recall_audit_widens_search(spark):
    rng = np.random.default_rng(3)
    matrix = np.vstack([generate_cluster(rng, 2, 0.2) for _ in range(600)])
    low_recall_config = NNDescentConfig(
        n_neighbours=2, n_trees=1, leaf_size=32, max_rounds=1
    )
    groups = group_embeddings(
        table(spark, matrix),
        descent=low_recall_config,
        audit=RecallAuditConfig(min_recall=0.9),
    )
    assert groups.recalls[0] < 0.9 <= groups.recalls[-1]
    n_found = sum(row.n_links for row in groups.rows.collect())
    assert groups.recalls[-1] == pytest.approx(
        n_found / compute_cosine_adjacency(matrix).sum()
    )


@pytest.mark.parametrize("n_near, size", [(0, 4), (3, 4), (4, 8), (9, 16), (40, 32)])
def test_saturated_neighbour_list_grows(n_near, size):
    scores = np.float32([NEAR_SCORE] * n_near + [0.5] * (60 - n_near))
    batches = [
        pa.record_batch(
            {"node": [7], "others": [[n]], "scores": [[score]], "are_new": [[True]]}
        )
        for n, score in enumerate(scores)
    ]
    (merged,) = pa.Table.from_batches(
        NeighbourListConfig(4, 32, 0.9).merge(batches)
    ).to_pylist()
    assert merged["others"] == list(range(size))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None, 2.0],
        [np.nan, 1.0],
        [np.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 100),
        (5, [1.0, 2.0]),
        (5, [1.0, 2.0]),
        (-3, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
        (5, [-1.0, -2.0]),
        (6, [1.0, 2.0, 0.0]),
        (None, [3.0]),
        (7, [1.0] * 5000),
        (8, [2.0] * 5000),
    ]
    extra_columns = (
        f"'mine' AS {name}" for name in ("node", "digest", "key", "n_links", "document")
    )
    embeddings_df = create_local_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", *extra_columns
    )
    linked_rows = [
        (5, 3, -3),
        (5, 3, -3),
        (-3, 3, -3),
        (None, 3, -3),
        (7, 1, 7),
        (8, 1, 7),
    ]
    singleton_ids = [*range(100, 112), 5, 6, None]
    expected = Counter(
        [*linked_rows, *((vec_id, 0, vec_id) for vec_id in singleton_ids)]
    )
    assert count_by_columns(group_embeddings(embeddings_df).rows, *COLUMNS) == expected

    deduped_df = deduplicate_embeddings(embeddings_df)
    assert deduped_df.columns == embeddings_df.columns
    assert count_by_columns(deduped_df, "vec_id", "key") == Counter(
        (n, "mine") for n in [*singleton_ids, -3, 7]
    )


def test_handles_empty_input(spark):
    groups = group_embeddings(create_local_dataframe(spark, [], SCHEMA))
    assert groups.rows.collect() == [] and groups.recalls == [1.0]
