"""Reports that compare mailbox labels with the email store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.functions.dates import utc_day
from sortroom.functions.text import null_to_empty
from sortroom.operators.catalog import machine_labels, user_labels
from sortroom.operators.mailbox import (
    UNREAD,
    has_label,
    label_set,
    with_matching_labels,
)
from sortroom.operators.selection import effective_category


def count_label_usage(mailbox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every user label with its usage counts, `n_threads` and `n_messages`."""
    usage_counts = (
        mailbox.select("thread_id", F.explode(label_set()).alias("label_id"))
        .groupBy("label_id")
        .agg(
            F.count_distinct("thread_id").alias("n_threads"),
            F.count("*").alias("n_messages"),
        )
    )
    return user_labels(catalog).join(usage_counts, "label_id", "left").fillna(0)


def compare_label_usage(before: DataFrame, after: DataFrame) -> DataFrame:
    """Derive each label name's status from `count_label_usage` before and after a relabeling.

    `after` must have an `is_new` column flagging the labels created by the relabeling.
    """
    n_before = F.col("n_threads_before")
    n_after = F.col("n_threads")
    status = (
        F.when(n_after.isNull(), "deleted")
        .when(n_before.isNull(), "created")
        .when(F.col("is_new"), "recreated")
        .otherwise("kept")
    )
    return (
        before.select("label_name", F.col("n_threads").alias("n_threads_before"))
        .join(after, "label_name", "full")
        .select(
            "label_name",
            status.alias("status"),
            n_before,
            n_after.alias("n_threads_after"),
            F.col("n_messages").alias("n_messages_after"),
        )
        .fillna(0)
    )


def label_drift(mailbox: DataFrame, catalog: DataFrame, emails: DataFrame) -> DataFrame:
    """Return threads that lack their machine category's label or have a stale category label."""
    expected_labels = machine_labels(emails)
    categories = emails.select(F.col("ai_category").alias("label_name")).distinct()
    category_labels = user_labels(catalog).join(categories, "label_name", "left_semi")
    actual_labels = (
        with_matching_labels(mailbox, category_labels)
        .select("thread_id", F.explode_outer("carried.label_name").alias("name"))
        .groupBy("thread_id")
        .agg(F.collect_set("name").alias("names"))
    )
    expected_name = F.col("label_name")
    return (
        expected_labels.join(actual_labels, "thread_id")
        .select(
            "thread_id",
            expected_name.alias("ai_category"),
            (~F.array_contains("names", expected_name)).alias("is_missing"),
            F.sort_array(F.array_remove("names", expected_name)).alias("stale_labels"),
        )
        .filter(F.col("is_missing") | (F.size("stale_labels") > 0))
    )


def unread_by_month(mailbox: DataFrame, emails: DataFrame) -> DataFrame:
    """Count messages, threads and unread messages per category and UTC month."""
    month_start = F.trunc(utc_day("received_at"), "month").alias("month_start")
    thread_months = mailbox.groupBy("thread_id", month_start).agg(
        F.count("*").alias("n_messages"),
        F.count_if(has_label(UNREAD)).alias("n_unread"),
    )
    thread_categories = emails.select(
        "thread_id",
        effective_category().alias("category"),
        F.when(effective_category().isNull(), "unlabeled")
        .otherwise("labeled")
        .alias("status"),
    )
    return (
        thread_months.join(thread_categories, "thread_id", "left")
        .groupBy(
            F.coalesce("status", F.lit("unstored")).alias("status"),
            null_to_empty("category").alias("category"),
            "month_start",
        )
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.count("*").alias("n_threads"),
            F.sum("n_unread").alias("n_unread"),
        )
        .withColumn("unread_share", F.col("n_unread") / F.col("n_messages"))
    )
