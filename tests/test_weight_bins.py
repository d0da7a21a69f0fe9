"""Compare the batched term weight sketch with a per-entry aggregation."""

import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from sortroom.operators import weight_bins
from sortroom.operators.features import vector_entries
from tests.helpers import settings


@pytest.mark.parametrize("cells_held", [50, 100_000])
def test_sketch_is_exact_and_avoids_explode(spark, monkeypatch, plan_of, cells_held):
    monkeypatch.setattr(weight_bins, "_CELLS_HELD", cells_held)
    rng = random.Random(1)
    rows = [(Vectors.dense([0.0, 1.0] * 4), 3.0)]
    for i in range(600):
        entries = {
            term_index: rng.random() ** 3 for term_index in rng.sample(range(8), i % 5)
        }
        rows.append((Vectors.sparse(8, entries), rng.choice([0.3, 1.0, 41.7])))
    examples_df = spark.createDataFrame(rows, ["features", "weight"]).coalesce(2)
    mass = F.ceil(F.col("weight") * weight_bins.MASS_PER_WEIGHT).alias("mass")
    expected_df = (
        examples_df.select(mass, F.inline(vector_entries("features")))
        .filter("weight > 0")
        .groupBy(
            "term_index",
            F.floor(F.log2("weight") * weight_bins.CELLS_PER_DOUBLING + 0.5),
        )
        .agg(F.sum("mass"), F.min("weight"))
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        sketch_df = weight_bins.sketch_weights(examples_df)
        assert sorted(sketch_df.collect()) == sorted(expected_df.collect())
    assert "Generate" not in plan_of(sketch_df)


def test_task_accumulates_batches_in_place_as_weight_range_grows(spark, monkeypatch):
    monkeypatch.setattr(weight_bins, "_by_cell", None)
    entries_per_row = [{0: 0.5}, {2: 0.125}, {0: 0.501, 1: 4.0}, {}]
    rows = [(Vectors.sparse(3, entries), 1.0) for entries in entries_per_row]
    examples_df = spark.createDataFrame(rows, ["features", "weight"]).coalesce(1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        sketch_rows = sorted(weight_bins.sketch_weights(examples_df).collect())
    unit_mass = weight_bins.MASS_PER_WEIGHT
    assert sketch_rows == [
        (0, -32, 2 * unit_mass, 0.5),
        (1, 64, unit_mass, 4.0),
        (2, -96, unit_mass, 0.125),
    ]
