"""Test the byte-level CNN using a reference convolution, finite differences and held-out accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sortroom.common.frames import create_local_dataframe
from sortroom.llm import quality_classifier, queries
from sortroom.llm.byte_network import (
    CHUNK_WINDOWS,
    FILTER_BYTES,
    ForwardPass,
    init_weights,
)
from sortroom.llm.quality_classifier import (
    TrainingConfig,
    fit_classifier,
    score_quality,
)
from tests.llm.helpers import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    assign_fold,
    count_by_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
TEXTS = ["", "a", generate_text(1, 19), generate_text(2, 900), "#" * 124, "é" * 300]


@pytest.fixture
def weights():
    rng = np.random.default_rng(1)
    return {
        name: rng.normal(0, 0.3, param.shape) for name, param in init_weights(0).items()
    }


def compute_reference_probability(weights, text):
    padding = b"\xff" * (FILTER_BYTES - 1)
    data = padding + text.encode()
    data += b"\xff" * (-len(data) % CHUNK_WINDOWS) + padding
    lookahead = data + b"\xff" * 8
    repeat_flags = (
        lookahead.find(lookahead[i : i + 8], max(0, i - 24)) < i
        for i in range(len(data))
    )
    embeddings = weights["embedding"][
        [b + 256 * (is_repeat and b < 0xFF) for b, is_repeat in zip(data, repeat_flags)]
    ]
    windows = [
        embeddings[i : i + FILTER_BYTES] for i in range(len(data) - len(padding))
    ]
    conv_output = (
        np.einsum("wpe,pef->wf", windows, weights["filters"]) + weights["filter_bias"]
    )
    pooled = (
        np.maximum(conv_output, 0)
        .reshape(-1, CHUNK_WINDOWS, conv_output.shape[1])
        .max(axis=1)
    )
    logit = np.append(pooled.mean(axis=0), pooled.max(axis=0)) @ weights["output"]
    return 1 / (1 + np.exp(-logit - weights["output_bias"][0]))


def test_forward_pass_matches_reference_convolution(weights):
    expected = [compute_reference_probability(weights, text) for text in TEXTS]
    assert ForwardPass(weights, pa.array(TEXTS)).probabilities == pytest.approx(
        expected, abs=1e-5
    )


def test_gradient_matches_finite_differences(weights):
    labels = np.array([0, 1, 1, 0, 0.5, 1])
    step = 1e-6
    gradient = ForwardPass(weights, pa.array(TEXTS)).gradient(labels)

    def compute_loss(perturbed_weights):
        scores = np.array(
            [
                compute_reference_probability(weights | perturbed_weights, text)
                for text in TEXTS
            ]
        )
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, values in weights.items():
        direction = np.random.default_rng(2).normal(size=values.shape)
        loss_delta = compute_loss({name: values + step * direction}) - compute_loss(
            {name: values - step * direction}
        )
        assert (gradient[name] * direction).sum() == pytest.approx(
            loss_delta / step / 2, rel=1e-3
        )


def test_held_out_recall_exceeds_threshold_for_each_class(spark, data_dir, corpus):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    true_labels = {row["doc_id"]: row["quality"] for row in labels}
    rows = queries.quality_scores(spark, data_dir).collect()
    assert len(rows) == len(corpus)
    for row in rows:
        assert row.held_out == (assign_fold(row.doc_id, 5) == 0)
        assert row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        is_correct = [
            r.predicted == label
            for r in rows
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert sum(is_correct) / len(is_correct) > 0.85


def test_report_scores_match_reference_convolution(
    spark, small_data_dir, weights, monkeypatch
):
    train_ids = []

    def fake_fit(docs, labels):
        train_ids.extend(row.doc_id for row in labels.collect())
        return weights

    monkeypatch.setattr(quality_classifier, "fit_classifier", fake_fit)
    rows = queries.quality_scores(spark, small_data_dir).collect()
    documents = pq.read_table(f"{small_data_dir}/documents.parquet").to_pylist()
    expected = {
        row["doc_id"]: compute_reference_probability(weights, row["text"] or "")
        for row in documents
    }
    assert {row.doc_id: row.score for row in rows} == pytest.approx(expected, abs=1e-5)
    assert train_ids and all(assign_fold(doc_id, 5) for doc_id in train_ids)


def test_training_learns_trailing_noise_and_is_independent_of_partitioning(spark):
    rows = [(n, generate_text(n, 60) + " $$$ ### " * (n % 2)) for n in range(60)]
    labels = create_local_dataframe(
        spark, [(n, 1 - n % 2) for n in range(60)], LABELS_SCHEMA
    )
    config = TrainingConfig(max_documents=50, n_passes=3)
    model = fit_classifier(make_documents(spark, rows), labels, training=config)
    retrained_model = fit_classifier(
        make_documents(spark, rows[::-1]).repartition(3), labels, training=config
    )
    assert all(np.array_equal(model[name], retrained_model[name]) for name in model)
    eval_df = make_documents(
        spark,
        [(1, generate_text(99, 5000)), (2, generate_text(99, 5000) + " $$$ ### ")],
    )
    clean_row, noisy_row = sorted(score_quality(eval_df, model).collect())
    assert clean_row.score > 0.5 > noisy_row.score


def test_handles_edge_case_rows(spark):
    label_rows = [
        (1, 1),
        (1, 0),
        (2, 0),
        (3, None),
        (None, 1),
        (6, 1),
        (6, 1),
        (7, 1),
        (404, 0),
    ]
    docs = make_edge_case_documents(spark)
    config = TrainingConfig(n_passes=1, n_steps=3)
    model = fit_classifier(
        docs, create_local_dataframe(spark, label_rows, LABELS_SCHEMA), training=config
    )
    result = score_quality(docs, model)
    assert count_by_columns(result, "doc_id") == Counter(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 < row.score < 1 for row in result.collect())
    assert len(count_by_columns(result.filter("doc_id IN (2, 3)"), "score")) == 1


def test_handles_empty_input(spark):
    untrained_model = fit_classifier(
        make_documents(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(make_documents(spark, []), untrained_model).collect() == []
    assert (
        score_quality(make_documents(spark, [(1, "text")]), untrained_model)
        .first()
        .score
        == 0.5
    )
