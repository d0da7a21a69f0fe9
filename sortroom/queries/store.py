"""Queries over the email store: scans, queues, spot checks and category reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroom.operators import calibration, category_reports, selection
from sortroom.plans import training
from sortroom.plans.summary import summarize_jobs
from sortroom.queries.trial import create_trial_run, create_trial_workspace
from sortroom.sources.tables import read_emails, read_table

SPOT_CHECK_SENDERS = ("PARCEL", "vaultimbo", "CAFÉ", "no_reply%")


def emails_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored emails, unchanged, using the declared schema."""
    return read_emails(spark, data_dir)


def unlabeled_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next emails queued for the teacher, with and without reclassification."""
    emails_df = read_emails(spark, data_dir)
    new_df = selection.next_pending_emails(emails_df).withColumn("queue", F.lit("new"))
    reclassify_df = selection.next_pending_emails(
        emails_df, reclassify=True
    ).withColumn("queue", F.lit("reclassify"))
    return new_df.unionByName(reclassify_df).select(
        "queue", "thread_id", "place", "sender", "subject", "snippet", "full_text"
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labeled emails with their effective category, preferring manual to machine labels."""
    return selection.labeled_emails(read_emails(spark, data_dir)).select(
        "thread_id",
        "sender",
        "full_text",
        "category",
        selection.is_manual().alias("is_manual"),
    )


def prediction_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emails eligible for scoring, including previously scored ones."""
    scorable_df = selection.scorable_emails(read_emails(spark, data_dir))
    return scorable_df.select("thread_id", "sender", "full_text")


def thin_text_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emails with under 100 bytes of text, flagging those that can be refetched."""
    short_text_df = selection.short_text_emails(read_emails(spark, data_dir))
    return short_text_df.select(
        "thread_id", "sender", "subject", "n_bytes", "refetchable"
    )


def refetchable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thread IDs to fetch from the mail service before a backfill."""
    return (
        thin_text_candidates(spark, data_dir).filter("refetchable").select("thread_id")
    )


def sender_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and one sample email for each spot-check sender substring."""
    return selection.search_senders(read_emails(spark, data_dir), SPOT_CHECK_SENDERS)


def category_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 emails per manual category for human review."""
    sample_df = selection.manual_label_sample(read_emails(spark, data_dir))
    return sample_df.select(
        "thread_id", "manual_category", "place", "sender", "subject", "snippet"
    )


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emails per category in use, flagging the categories offered to the teacher."""
    offered_categories_df = read_table(spark, data_dir, "offered_categories")
    return category_reports.categories_in_use(
        read_emails(spark, data_dir), offered_categories_df
    )


def machine_manual_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of manual versus machine categories."""
    return category_reports.confusion_matrix(read_emails(spark, data_dir))


def stored_label_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report agreement between stored machine and manual labels by confidence bin and threshold."""
    return calibration.calibrate(
        calibration.evaluate_machine_labels(read_emails(spark, data_dir))
    )


def sender_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders per category to show where 20 sender rules would suffice."""
    return category_reports.estimate_distinct_senders(read_emails(spark, data_dir))


def confidence_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence quantiles per category to show where the classifier is uncertain."""
    return category_reports.confidence_quantiles(read_emails(spark, data_dir))


def predictions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an external classifier's latest predictions and return the stored labels."""
    feed_df = read_table(spark, data_dir, "prediction_feed")
    workspace = create_trial_workspace(spark, data_dir)
    training.merge_predictions(workspace, feed_df, create_trial_run())
    return workspace.emails.read().select(
        "thread_id",
        "prediction_id",
        "ai_category",
        "ai_confidence",
        "manual_category",
        "updated_at",
    )


def manual_labels_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the prediction feed as manual corrections and return the stored labels."""
    workspace = create_trial_workspace(spark, data_dir)
    corrections_df = read_table(spark, data_dir, "prediction_feed").select(
        F.col("prediction_id").alias("correction_id"), "thread_id", "category"
    )
    job = training.correct_labels(workspace, corrections_df, create_trial_run())
    outcomes_df = job.rows.select(
        "thread_id", "correction_id", "action", "old_category"
    )
    old_category = F.when(F.isnull("action"), F.col("manual_category")).otherwise(
        F.col("old_category")
    )
    return (
        workspace.emails.read()
        .join(outcomes_df, "thread_id", "left")
        .select(
            "thread_id",
            "correction_id",
            F.coalesce("action", F.lit("unchanged")).alias("action"),
            old_category.alias("old_category"),
            "manual_category",
            "ai_category",
            "ai_confidence",
            "updated_at",
        )
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the counters for the import, backfill, teaching, labeling and cleanup jobs."""
    return summarize_jobs(
        create_trial_workspace(spark, data_dir),
        read_table(spark, data_dir, "thread_fetches"),
        read_table(spark, data_dir, "mbox_entries"),
        read_table(spark, data_dir, "teacher_calls"),
        create_trial_run(),
    )
