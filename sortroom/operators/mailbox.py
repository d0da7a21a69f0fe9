"""Operators for querying, adding and removing message labels.

Messages can be heavily skewed by thread. Thread-level data is therefore combined with messages
only through partial aggregation or `join_skewed`, never through a per-thread window over messages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortroom.common.scaling import join_skewed, salt
from sortroom.functions.expressions import collection_literal
from sortroom.operators.catalog import user_labels

INBOX = "INBOX"
UNREAD = "UNREAD"

# Lookups in a map literal are linear scans, so larger catalogs use a join instead.
MAX_INLINE_LABELS = 1000


def label_set() -> Column:
    """Return a message's sorted, distinct, non-null label ids. A null array is treated as empty."""
    return F.sort_array(
        F.array_except(F.coalesce("label_ids", F.array()), F.array(F.lit(None)))
    )


def has_label(label_id: Column | str) -> Column:
    """Return whether a message has the label. The result is never null."""
    return F.coalesce(F.array_contains("label_ids", label_id), F.lit(False))


def with_matching_labels(mailbox: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `carried`: the `label_id` and `label_name` of each message label found in `labels`."""
    labels = labels.select("label_id", "label_name")
    label_rows = labels.take(MAX_INLINE_LABELS + 1)
    if len(label_rows) <= MAX_INLINE_LABELS:
        names_by_id = collection_literal(dict(label_rows), "map<string, string>")
        label_structs = F.transform(
            label_set(),
            lambda label_id: F.struct(
                label_id.alias("label_id"),
                F.try_element_at(names_by_id, label_id).alias("label_name"),
            ),
        )
        matching_labels = F.filter(
            label_structs, lambda label: label["label_name"].isNotNull()
        )
        return mailbox.withColumn("carried", matching_labels)
    message_label_ids = mailbox.select(
        "message_id", F.explode(label_set()).alias("label_id")
    )
    labels_by_message = (
        join_skewed(message_label_ids, labels, "label_id", "message_id", "inner")
        .groupBy("message_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("label_id", "label_name"))).alias(
                "carried"
            )
        )
    )
    return mailbox.join(labels_by_message, "message_id", "left").withColumn(
        "carried", F.coalesce("carried", F.array())
    )


def with_label_names(mailbox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add sorted `label_names`, falling back to the id for labels missing from the catalog."""
    unknown_ids = F.array_except(label_set(), "carried.label_id")
    names = F.sort_array(F.array_union("carried.label_name", unknown_ids))
    return (
        with_matching_labels(mailbox, catalog)
        .withColumn("label_names", names)
        .drop("carried")
    )


def threads_with_labels(
    mailbox: DataFrame, label_ids: Sequence[str] = (INBOX, UNREAD)
) -> DataFrame:
    """Return threads with a message that has all `label_ids` (by default, unread inbox threads)."""
    is_match = F.lit(True)
    for label_id in label_ids:
        is_match &= has_label(label_id)
    return (
        mailbox.groupBy("thread_id")
        .agg(
            F.count_if(is_match).alias("n_matching"),
            F.count("*").alias("n_messages"),
            F.max(F.when(is_match, F.col("received_at"))).alias("last_received_at"),
        )
        .filter(F.col("n_matching") > 0)
    )


def filter_unread_inbox(threads: DataFrame, mailbox: DataFrame) -> DataFrame:
    """Filter `threads` (one row per thread) to those with an unread message in the inbox."""
    unread_threads = (
        mailbox.filter(has_label(INBOX) & has_label(UNREAD))
        .select("thread_id")
        .distinct()
    )
    return threads.join(unread_threads, "thread_id", "left_semi")


def threads_without_user_labels(mailbox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return threads in which no message has a user label, with their `n_messages`."""
    return (
        with_matching_labels(mailbox, user_labels(catalog))
        .groupBy("thread_id")
        .agg(
            F.count("*").alias("n_messages"),
            F.max(F.size("carried")).alias("most_labels"),
        )
        .filter(F.col("most_labels") == 0)
        .drop("most_labels")
    )


def add_labels(
    mailbox: DataFrame, assignments: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Apply each thread's `label_name` to all its messages. The label must exist in the catalog.

    Adds `is_assigned` for messages in those threads and `added` where the message lacked the label.
    """
    labels = catalog.select("label_name", "label_id")
    with_assignments = join_skewed(
        mailbox,
        assignments.select("thread_id", "label_name"),
        "thread_id",
        "message_id",
    )
    label_id = F.col("label_id")
    needs_label = label_id.isNotNull() & ~has_label(label_id)
    updated_ids = F.array_append(F.coalesce("label_ids", F.array()), label_id)
    return (
        join_skewed(with_assignments, labels, "label_name", "message_id")
        .withColumns(
            {
                "label_ids": F.when(needs_label, updated_ids).otherwise(
                    F.col("label_ids")
                ),
                "is_assigned": label_id.isNotNull(),
                "added": needs_label,
            }
        )
        .drop("label_name", "label_id")
    )


def strip_labels(mailbox: DataFrame, labels: DataFrame) -> DataFrame:
    """Remove the given labels from every message. Adds `n_stripped`."""
    return (
        with_matching_labels(mailbox, labels)
        .withColumns(
            {
                "label_ids": F.array_except(label_set(), "carried.label_id"),
                "n_stripped": F.size("carried"),
            }
        )
        .drop("carried")
    )


def mark_read(mailbox: DataFrame) -> DataFrame:
    """Remove the UNREAD label from every message that has it. Adds `was_unread`."""
    was_unread = has_label(UNREAD)
    remaining_ids = F.when(was_unread, F.array_remove(label_set(), UNREAD))
    return mailbox.withColumns(
        {
            "label_ids": remaining_ids.otherwise(F.col("label_ids")),
            "was_unread": was_unread,
        }
    )


def with_thread_size(messages: DataFrame, name: str) -> DataFrame:
    """Add the thread's message count as column `name`, using salted aggregation to handle skew."""
    salted = messages.withColumn("salt", salt("message_id"))
    total = F.sum("count").over(Window.partitionBy("thread_id")).alias(name)
    thread_sizes = (
        salted.groupBy("thread_id", "salt").count().select("thread_id", "salt", total)
    )
    return salted.join(thread_sizes, ["thread_id", "salt"]).drop("salt")
