"""Tests for classifier training, persistence and scoring on small email stores."""

import json
import random
import shutil

import pytest
from pyspark.ml.linalg import Vectors

from sortroom import schemas
from sortroom.common.frames import create_local_dataframe
from sortroom.operators import scoring, weight_bins
from sortroom.plans import rules, training
from sortroom.run import Run
from tests.helpers import (
    NOW,
    index_by_key,
    new_run,
    seed,
    table,
    make_topical_emails,
)

OFFERED_CATEGORIES = [
    {"category": "Bank", "list_order": 1},
    {"category": "Trips", "list_order": 2},
]


def make_call_log(spark, **categories):
    """Build a call log with one synthetic reply assigning each thread ID its given category."""
    results = [
        {"threadId": k, "category": name, "confidence": 1}
        for k, name in categories.items()
    ]
    call = {
        "call_id": 1,
        "asked_ids": list(categories),
        "reply": json.dumps({"results": results}),
    }
    return table(spark, "teacher_calls", [call])


def test_quantization_uses_per_term_quantiles_regardless_of_partitioning(spark):
    weights = [
        (n / 1000, 0.0 if n % 2 else 1e-3 * n / 1000, 0.5) for n in range(1, 1001)
    ]
    vectors = [Vectors.dense(row) for row in weights[:500]]
    vectors += [Vectors.sparse(4, dict(enumerate(row))) for row in weights[500:]]
    examples_df = spark.createDataFrame(
        [(vector, 1.0) for vector in vectors], ["features", "weight"]
    )
    levels_df = weight_bins.choose_quantization_levels(
        weight_bins.sketch_weights(examples_df), 7
    )
    levels = index_by_key(levels_df, "term_index", "grades")
    assert levels[0] == pytest.approx([0.001, 0.1, 0.3, 0.5, 0.7, 0.9], rel=0.03)
    assert levels[1] == pytest.approx([2e-6, 1e-4, 3e-4, 5e-4, 7e-4, 9e-4], rel=0.03)
    assert levels[2] == [0.5]
    recomputed_df = weight_bins.choose_quantization_levels(
        weight_bins.sketch_weights(examples_df.repartition(3)), 7
    )
    assert index_by_key(recomputed_df, "term_index", "grades") == levels

    def find_nearest_level(term, weight):
        return min([0.0, *levels[term]], key=lambda level: abs(level - weight))

    quantized_rows = weight_bins.quantize_features(examples_df, levels_df, 4).collect()
    for row, original in zip(quantized_rows, weights, strict=True):
        errors = [
            abs(row.features[term] - weight) for term, weight in enumerate(original)
        ]
        assert errors == pytest.approx(
            [abs(find_nearest_level(*pair) - pair[1]) for pair in enumerate(original)]
        )


def test_correction_updates_only_manual_label_of_matching_key(
    spark, workspace, tmp_path
):
    seed(tmp_path, emails=make_topical_emails())
    expected = index_by_key(workspace.emails.read(), "thread_id")
    rows = [(1, "Bank0", "Trips"), (2, "bank0", "X"), (2, "bank0", "X"), (3, None, "X")]
    corrections_df = create_local_dataframe(spark, rows, schemas.CORRECTIONS)
    assert (
        training.correct_labels(workspace, corrections_df, new_run()).counters["set"]
        == 1
    )
    assert (
        training.correct_labels(workspace, corrections_df, Run()).counters["unchanged"]
        == 1
    )

    expected["Bank0"] |= {"manual_category": "Trips", "updated_at": NOW}
    assert index_by_key(workspace.emails.read(), "thread_id") == expected
    reject_reasons = index_by_key(workspace.quarantine.read(), "record_id", "reason")
    assert reject_reasons == {2: "unknown_key", 3: "no_key"}
