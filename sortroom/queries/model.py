"""Queries for classifier training, scoring and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroom.common.frames import create_local_dataframe
from sortroom.common.scaling import repartition_if_small
from sortroom.operators import calibration, doubts, scoring, threads
from sortroom.operators.classifier import NotEnoughLabelsError
from sortroom.operators.features import stop_word_list
from sortroom.operators.overrides import SenderOverrides
from sortroom.operators.rule_matching import RuleList
from sortroom.operators.selection import is_manual
from sortroom.plans import rules, sync, training
from sortroom.queries.store import SPOT_CHECK_SENDERS
from sortroom.queries.trial import (
    HOLDOUT_START,
    get_shared_model_store,
    create_trained_workspace,
    create_trial_run,
    create_trial_workspace,
)
from sortroom.sources.models import ModelStore
from sortroom.sources.tables import read_emails, read_table

SYNC_COLUMNS = (
    "is_new",
    "sender",
    "full_text",
    "decided_by",
    "ai_category",
    "ai_confidence",
    "label_name",
)


def forest_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model used by the scoring queries, and report its fit per class."""
    workspace = create_trial_workspace(
        spark, data_dir, get_shared_model_store(spark, data_dir)
    )
    try:
        model = training.train(workspace, create_trial_run())
    except NotEnoughLabelsError:
        return create_local_dataframe(spark, [], scoring.FIT_REPORT_SCHEMA)
    return scoring.fit_report(workspace.emails.read(), model)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each email's scores before and after saving and reloading a newly fitted model."""
    workspace = create_trial_workspace(spark, data_dir)
    fitted_model = training.train(workspace, create_trial_run())
    loaded_model = ModelStore(spark, workspace.models.versions.path).load()
    return scoring.compare_model_scores(
        workspace.emails.read(), fitted_model, loaded_model
    )


def classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on older labeled emails and return predictions for the newer holdout set."""
    stop_words = stop_word_list(read_table(spark, data_dir, "stop_words"))
    try:
        return scoring.holdout_predictions(
            read_emails(spark, data_dir), stop_words, HOLDOUT_START
        )
    except NotEnoughLabelsError:
        return create_local_dataframe(spark, [], scoring.HOLDOUT_SCHEMA)


def classifier_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on older labeled emails and report per-class metrics for the newer holdout set."""
    stop_words = stop_word_list(read_table(spark, data_dir, "stop_words"))
    try:
        return scoring.holdout_class_report(
            read_emails(spark, data_dir), stop_words, HOLDOUT_START
        )
    except NotEnoughLabelsError:
        return create_local_dataframe(spark, [], scoring.CLASS_REPORT_SCHEMA)


def classifier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holdout accuracy per confidence bin and at or above each confidence threshold."""
    return calibration.calibrate(classifier_holdout(spark, data_dir))


def doubtful_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's 200 most uncertain distinct texts, at most five per sender."""
    workspace = create_trained_workspace(spark, data_dir)
    overrides = SenderOverrides.from_table(workspace.sender_overrides.read())
    scored_df = doubts.compute_margins(
        workspace.emails.read(), workspace.models.load(), overrides
    )
    return doubts.select_most_uncertain(scored_df)


def predict_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score emails without a manual label and return predictions before and after overrides."""
    return training.predict(
        create_trained_workspace(spark, data_dir), create_trial_run()
    ).rows.select(
        "thread_id",
        (F.col("decided_by") == "rule").alias("by_rule"),
        "model_category",
        "model_confidence",
        "ai_category",
        "ai_confidence",
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's top 500 terms by feature importance."""
    return (
        create_trained_workspace(spark, data_dir).models.load().important_terms(spark)
    )


def top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's top three categories for each fetched thread, before overrides."""
    model = create_trained_workspace(spark, data_dir).models.load()
    fetches_df = read_table(spark, data_dir, "thread_fetches")
    latest_df = threads.latest_threads(
        threads.parse_fetches(fetches_df, create_trial_run())
    )
    top_classes_df = model.likeliest_classes(
        repartition_if_small(latest_df, sized_like=fetches_df)
    )
    return top_classes_df.select(
        "thread_id", "place", "fetch_id", "category", "probability"
    )


def sender_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's predictions for a few known senders, before overrides."""
    model = create_trained_workspace(spark, data_dir).models.load()
    return scoring.spot_check(read_emails(spark, data_dir), model, SPOT_CHECK_SENDERS)


def distill_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distill the saved model and labeled emails into a single list of interpretable rules."""
    return rules.distill_rules(
        create_trained_workspace(spark, data_dir), create_trial_run()
    ).rows


def rules_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the distilled rules agree with their source model on each email's category."""
    workspace = create_trained_workspace(spark, data_dir)
    return scoring.rule_agreement(
        workspace.emails.read(),
        workspace.models.load(),
        SenderOverrides.from_table(workspace.sender_overrides.read()),
        RuleList.from_table(rules.distill_rules(workspace, create_trial_run()).rows),
    )


def teach_train_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run teacher labeling, training and prediction, and return each email's label lineage."""
    calls_df = read_table(spark, data_dir, "teacher_calls")
    decided_by = F.when(is_manual(), "manual").otherwise(scoring.decision_source())
    return training.learn(
        create_trial_workspace(spark, data_dir), calls_df, create_trial_run()
    ).rows.select(
        "thread_id",
        "label_source",
        "trained_as",
        decided_by.alias("decided_by"),
        "final_category",
    )


def self_training_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the label changes in each round of retraining the model on its own predictions."""
    return training.retrain_until_converged(
        create_trial_workspace(spark, data_dir), create_trial_run()
    ).rows


def sync_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store, score and label the unread inbox threads in one sync cycle, and return them."""
    fetches_df = read_table(spark, data_dir, "thread_fetches")
    job = sync.sync_once(
        create_trained_workspace(spark, data_dir), fetches_df, create_trial_run()
    )
    return job.rows.select("thread_id", *SYNC_COLUMNS)


def backlog_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all threads without a user label and return the outcome for each."""
    fetches_df = read_table(spark, data_dir, "thread_fetches")
    return sync.process_backlog(
        create_trained_workspace(spark, data_dir), fetches_df, create_trial_run()
    ).rows
