"""Score stored emails with a trained classifier and evaluate its predictions."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.common.frames import create_local_dataframe
from sortroom.common.scaling import repartition_if_small
from sortroom.common.scratch import materialize
from sortroom.functions.expressions import with_pushdown_barrier
from sortroom.operators.classifier import CLASS_SCHEMA, ForestSettings, TextClassifier
from sortroom.operators.merging import set_machine_label
from sortroom.operators.overrides import SenderOverrides
from sortroom.operators.rule_matching import SENDER, RuleList, apply_rules
from sortroom.operators.selection import (
    effective_category,
    is_manual,
    labeled_emails,
    scorable_emails,
    sender_matches,
)
from sortroom.run import Run

PROBABILITY_TOLERANCE = 1e-12
FIT_REPORT_SCHEMA = f"{CLASS_SCHEMA}, n_terms int, n_trees int, n_correct long"
HOLDOUT_SCHEMA = (
    "thread_id string, actual string, known_class boolean, "
    "predicted string, confidence double, correct boolean"
)
CLASS_REPORT_SCHEMA = (
    "category string, n_train long, support long, n_predicted long, n_correct long, "
    "precision double, recall double"
)


def rescore(
    stored: DataFrame,
    model: TextClassifier,
    overrides: SenderOverrides,
    run: Run,
    include_manual: bool = False,
) -> DataFrame:
    """Recompute the machine labels of stored emails in a single pass, without a join.

    Manually labeled emails keep their machine label unless `include_manual` is set. Adds
    `old_category`, plus `model_category` and `model_confidence` as predicted before overrides.
    """
    in_scope = F.lit(True) if include_manual else ~is_manual()
    scored = _with_label(model.score(stored, in_scope), overrides)
    with_old_category = scored.withColumn("old_category", F.col("ai_category"))
    return set_machine_label(with_old_category, in_scope, F.col("label"), run).drop(
        "label"
    )


def decision_source() -> Column:
    """Return "rule" if a sender rule set the label, else "model" (even if routed to review)."""
    return F.when(F.col("decided_by") == "rule", "rule").otherwise("model")


def fit_report(emails: DataFrame, model: TextClassifier) -> DataFrame:
    """Return the model's classes, each with its count of correctly classified labeled emails."""
    correct_counts = (
        model.score(repartition_if_small(labeled_emails(emails)))
        .groupBy("category")
        .agg(
            F.count_if(F.col("model_category") == F.col("category")).alias("n_correct")
        )
    )
    model_stats = {
        "n_terms": F.lit(len(model.features.vocabulary)),
        "n_trees": F.lit(model.forest.getNumTrees),
    }
    classes = create_local_dataframe(
        emails.sparkSession, model.classes, CLASS_SCHEMA
    ).withColumns(model_stats)
    return classes.join(correct_counts, "category", "left").fillna({"n_correct": 0})


def spot_check(
    emails: DataFrame, model: TextClassifier, search_terms: Sequence[str]
) -> DataFrame:
    """Summarize the predicted categories of emails whose sender contains each search term."""
    matches_stored = F.col("model_category") == effective_category()
    return (
        model.score(repartition_if_small(sender_matches(emails, search_terms)))
        .groupBy("needle", "model_category")
        .agg(
            F.count("*").alias("n_emails"),
            F.count_if(matches_stored).alias("n_as_stored"),
            F.avg("model_confidence").alias("mean_confidence"),
        )
    )


def compare_model_scores(
    emails: DataFrame, fitted_model: TextClassifier, loaded_model: TextClassifier
) -> DataFrame:
    """Score each email with two copies of a model and flag whether the results are `identical`."""
    fitted_scores = fitted_model.score(repartition_if_small(emails)).select(
        "thread_id",
        "full_text",
        F.col("model_category").alias("category"),
        F.col("model_confidence").alias("confidence"),
        F.col("probabilities").alias("expected"),
    )
    diffs = F.zip_with(
        "expected", "probabilities", lambda expected, actual: F.abs(expected - actual)
    )
    is_close = F.forall(
        diffs, lambda diff: F.coalesce(diff <= PROBABILITY_TOLERANCE, F.lit(False))
    )
    return loaded_model.score(fitted_scores).select(
        "thread_id",
        "category",
        "confidence",
        F.col("model_category").alias("loaded_category"),
        F.col("model_confidence").alias("loaded_confidence"),
        F.size("probabilities").alias("n_classes"),
        ((F.col("category") == F.col("model_category")) & is_close).alias("identical"),
    )


def holdout_predictions(
    emails: DataFrame,
    stop_words: Sequence[str],
    cutoff: datetime,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train on emails stored before `cutoff` and score the labeled emails stored at or after it."""
    is_before_cutoff = F.col("created_at") < F.lit(cutoff)
    model = TextClassifier.fit(emails.filter(is_before_cutoff), stop_words, settings)
    return model.score(
        repartition_if_small(labeled_emails(emails.filter(~is_before_cutoff)))
    ).select(
        "thread_id",
        F.col("category").alias("actual"),
        F.col("category").isin(model.categories).alias("known_class"),
        F.col("model_category").alias("predicted"),
        F.col("model_confidence").alias("confidence"),
        (F.col("model_category") == F.col("category")).alias("correct"),
    )


def holdout_class_report(
    emails: DataFrame,
    stop_words: Sequence[str],
    cutoff: datetime,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute per-category precision, recall and underlying counts for `holdout_predictions`."""
    predictions = materialize(holdout_predictions(emails, stop_words, cutoff, settings))
    metric_inputs = {
        "n_train": labeled_emails(emails.filter(F.col("created_at") < cutoff)).select(
            "category"
        ),
        "support": predictions.select("actual"),
        "n_predicted": predictions.select("predicted"),
        "n_correct": predictions.filter("correct").select("actual"),
    }
    tagged_dfs = (
        df.withColumn("counted_as", F.lit(name)) for name, df in metric_inputs.items()
    )
    return (
        reduce(lambda acc, df: acc.union(df), tagged_dfs)
        .groupBy("category")
        .agg(
            *(
                F.count_if(F.col("counted_as") == name).alias(name)
                for name in metric_inputs
            )
        )
        .withColumn("precision", F.try_divide("n_correct", "n_predicted"))
        .withColumn("recall", F.try_divide("n_correct", "support"))
    )


def rule_agreement(
    emails: DataFrame,
    model: TextClassifier,
    overrides: SenderOverrides,
    rules: RuleList,
) -> DataFrame:
    """Compare the rule-based and model categories for each email without a manual label."""
    scored = _with_label(
        model.score(apply_rules(scorable_emails(emails), rules)), overrides
    )
    return scored.select(
        "thread_id",
        F.col("rule.match_on").eqNullSafe(SENDER).alias("by_sender"),
        (F.col("label.decided_by") == "rule").alias("by_override"),
        F.col("rule.category").alias("rule_category"),
        F.col("label.category").alias("model_category"),
        (F.col("rule.category") == F.col("label.category")).alias("agree"),
    )


def _with_label(scored: DataFrame, overrides: SenderOverrides) -> DataFrame:
    label = overrides.resolve(
        overrides.rule_for("sender")["category"],
        F.col("model_category"),
        F.col("model_confidence"),
    )
    return scored.drop("probabilities").withColumn(
        "label", with_pushdown_barrier(label)
    )
