"""Confidence calibration: map a confidence score to the probability that a prediction is correct.

A forest of shallow trees spreads its votes across classes, so it can be very underconfident.
Predictions with ground truth are binned by confidence, and an isotonic regression over the bins
gives calibrated probabilities that are non-decreasing in confidence.
"""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortroom.common.scratch import materialize

N_STEPS = 200


def evaluate_machine_labels(emails: DataFrame) -> DataFrame:
    """Return each machine label's `confidence` and `correct` flag (null without a manual label)."""
    is_correct = F.col("ai_category") == F.col("manual_category")
    return emails.select(
        F.col("ai_confidence").alias("confidence"), is_correct.alias("correct")
    )


def calibrate(predictions: DataFrame, n_steps: int = N_STEPS) -> DataFrame:
    """Return one row per non-empty `confidence` bin, keyed by its `min_confidence`.

    Each row has the bin's `n_emails`, `n_correct` and fitted `chance_correct`, plus the `coverage`
    and `precision` at a threshold of `min_confidence`. Rows are included only if `correct` is not
    null and the confidence is between 0 and 1. The predictions are scanned once, and only the
    counts for at most `n_steps` + 1 bins are shuffled.
    """
    confidence = F.col("confidence")
    n_emails = F.col("n_emails")
    bins = materialize(
        predictions.filter(confidence.between(0, 1) & F.isnotnull("correct"))
        .groupBy((F.floor(confidence * n_steps) / n_steps).alias("min_confidence"))
        .agg(F.count("*").alias("n_emails"), F.count_if("correct").alias("n_correct"))
    )
    cumulative_window = Window.orderBy(F.desc("min_confidence"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_covered = F.sum(n_emails).over(cumulative_window)
    return _with_calibrated_probabilities(bins).select(
        *bins.columns,
        "chance_correct",
        (n_covered / F.sum(n_emails).over(total_window)).alias("coverage"),
        (F.sum("n_correct").over(cumulative_window) / n_covered).alias("precision"),
    )


def _with_calibrated_probabilities(bins: DataFrame) -> DataFrame:
    rates = bins.withColumn("rate", F.col("n_correct") / F.col("n_emails"))
    if rates.isEmpty():
        return rates.withColumnRenamed("rate", "chance_correct")
    regression = IsotonicRegression(
        featuresCol="min_confidence",
        labelCol="rate",
        weightCol="n_emails",
        predictionCol="chance_correct",
    )
    return regression.fit(rates).transform(rates)
