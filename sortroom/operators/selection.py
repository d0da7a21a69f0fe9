"""Filters and queries over the email store: labeled emails, pending emails and spot checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.common.frames import create_local_dataframe
from sortroom.common.ranking import top_n_per_group
from sortroom.functions.expressions import bind, collection_literal, is_one_of

QUEUE_LENGTH = 200
SAMPLE_SIZE = 20
MIN_TEXT_BYTES = 100
# The mail service can look up a thread only by its hex id, not by a Message-ID.
REFETCHABLE_KEY_PATTERN = r"\A[0-9a-fA-F]{16,}\z"


def effective_category() -> Column:
    """Return the manual label, falling back to the machine label. A blank label still counts."""
    return F.coalesce("manual_category", "ai_category")


def is_manual() -> Column:
    """Return whether the email has a manual label."""
    return F.col("manual_category").isNotNull()


def is_unlabeled() -> Column:
    """Return whether the email has neither a manual nor a machine label."""
    return F.col("manual_category").isNull() & F.col("ai_category").isNull()


def text_bytes() -> Column:
    """Return the length of the email's text in UTF-8 bytes, or 0 if it is null."""
    return F.coalesce(F.octet_length("full_text"), F.lit(0))


def has_short_text(min_bytes: int = MIN_TEXT_BYTES) -> Column:
    """Return whether the email's text is too short to classify."""
    return text_bytes() < min_bytes


def is_refetchable() -> Column:
    """Return whether the email's thread can be refetched from the mail service."""
    return F.col("thread_id").rlike(REFETCHABLE_KEY_PATTERN)


def labeled_emails(emails: DataFrame) -> DataFrame:
    """Return the labeled emails with their effective `category`."""
    return emails.filter(~is_unlabeled()).withColumn("category", effective_category())


def scorable_emails(emails: DataFrame) -> DataFrame:
    """Return the emails eligible for model scoring: those without a manual label."""
    return emails.filter(~is_manual())


def short_text_emails(emails: DataFrame, min_bytes: int = MIN_TEXT_BYTES) -> DataFrame:
    """Return the emails with text shorter than `min_bytes`. Adds `n_bytes` and `refetchable`."""
    return emails.filter(has_short_text(min_bytes)).withColumns(
        {"n_bytes": text_bytes(), "refetchable": is_refetchable()}
    )


def pending_emails(emails: DataFrame, reclassify: bool = False) -> DataFrame:
    """Return the teacher's queue: unlabeled emails, plus machine-labeled ones if `reclassify`."""
    return scorable_emails(emails) if reclassify else emails.filter(is_unlabeled())


def next_pending_emails(
    emails: DataFrame, reclassify: bool = False, limit: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the first `limit` of the `pending_emails` in key order, with their rank in `place`.

    Only the keys are sorted. The selected keys are pushed down into the scan of the other columns.
    """
    key_rows = (
        pending_emails(emails, reclassify)
        .select("thread_id")
        .orderBy("thread_id")
        .take(limit)
    )
    keys = [key for (key,) in key_rows]
    rank = F.array_position(
        collection_literal(keys, "array<string>"), F.col("thread_id")
    )
    return emails.filter(is_one_of("thread_id", keys)).withColumn(
        "place", rank.cast("int")
    )


def manual_label_sample(emails: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Return the first `size` emails by key in each manual category, with their rank in `place`."""
    return top_n_per_group(
        emails.filter(is_manual()), "manual_category", ["thread_id"], size
    )


def sender_matches(emails: DataFrame, search_terms: Sequence[str]) -> DataFrame:
    """Match senders by case-insensitive literal substring, returning a row per email and `needle`."""
    entries = collection_literal(
        [
            {"needle": term, "lowered": term.lower()}
            for term in dict.fromkeys(search_terms)
        ],
        "array<struct<needle: string, lowered: string>>",
    )
    matches = bind(
        F.lower("sender"),
        lambda sender: F.filter(
            entries, lambda entry: sender.contains(entry["lowered"])
        ),
    )
    return emails.withColumn("needle", F.explode(matches["needle"]))


def search_senders(emails: DataFrame, search_terms: Sequence[str]) -> DataFrame:
    """Return the number of `sender_matches` and the match with the lowest key per search term.

    The search scans only keys and senders. Text is read only for the few emails returned.
    """
    matches = sender_matches(emails, search_terms)
    match_stats = matches.groupBy("needle").agg(F.count("*"), F.min("thread_id"))
    stats_by_term = {
        term: (n_matches, key) for term, n_matches, key in match_stats.collect()
    }
    summary = create_local_dataframe(
        emails.sparkSession,
        [(term, *stats_by_term.get(term, (0, None))) for term in search_terms],
        "needle string, n_matches long, thread_id string",
    )
    sample_emails = emails.filter(
        F.col("thread_id").isin([key for _, key in stats_by_term.values()])
    )
    return summary.join(sample_emails, "thread_id", "left").select(
        *summary.columns, "sender", "subject", "full_text"
    )
