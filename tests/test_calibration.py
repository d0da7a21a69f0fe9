"""Tests for calibrating confidence scores into probabilities of a correct prediction."""

import math

import pytest

from sortroom.common.frames import create_local_dataframe
from sortroom.operators.calibration import calibrate
from sortroom.queries import store, store_sql
from tests.helpers import assert_matches_sql, index_by_key

PREDICTIONS_SCHEMA = "confidence double, correct boolean"


def test_stored_label_calibration_matches_closed_form(spark, data_dir):
    calibrated_df = store.stored_label_calibration(spark, data_dir)
    assert calibrated_df.count() > 10
    assert_matches_sql(calibrated_df, data_dir, store_sql.CALIBRATED_CONFIDENCES)


def test_non_monotonic_bins_are_pooled_by_weighted_mean(spark):
    valid_rows = [
        (0.0, False),
        (0.3, True),
        (0.5, True),
        (0.6, False),
        (0.7, False),
        (1.0, True),
    ]
    invalid_rows = [
        (None, True),
        (0.3, None),
        (-0.1, True),
        (1.5, False),
        (math.nan, True),
    ]
    calibrated_df = calibrate(
        create_local_dataframe(spark, valid_rows + invalid_rows, PREDICTIONS_SCHEMA),
        n_steps=4,
    )
    metric_columns = (
        "n_emails",
        "n_correct",
        "chance_correct",
        "coverage",
        "precision",
    )
    assert index_by_key(calibrated_df, "min_confidence", *metric_columns) == {
        0.0: pytest.approx((1, 0, 0, 1, 3 / 6)),
        0.25: pytest.approx((1, 1, 2 / 4, 5 / 6, 3 / 5)),
        0.5: pytest.approx((3, 1, 2 / 4, 4 / 6, 2 / 4)),
        1.0: pytest.approx((1, 1, 1, 1 / 6, 1)),
    }


def test_empty_input_returns_no_bins(spark):
    calibrated_df = calibrate(create_local_dataframe(spark, [], PREDICTIONS_SCHEMA))
    assert calibrated_df.isEmpty() and "chance_correct" in calibrated_df.columns
