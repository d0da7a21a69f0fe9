"""Labeling budgets and prompts for the teacher, a language model that labels emails."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.common.ranking import add_row_numbers
from sortroom.common.scaling import MAX_BROADCAST_ROWS, collect_bounded
from sortroom.functions.expressions import collection_literal
from sortroom.functions.text import null_to_empty
from sortroom.operators.selection import is_manual, is_unlabeled

# Target number of machine labels, emails per request and maximum text length per email.
DEFAULT_TARGET = 2000
BATCH_SIZE = 10
SHOWN_TEXT_LENGTH = 2000

_INSTRUCTIONS = """\
You are sorting a mailbox. Give every email below exactly one of these categories:
{categories}

Reply with a JSON object and nothing else. Its "results" array has one object per email, with
"threadId" (copied from the email), "category" (copied from the list), "confidence" (a number
from 0 to 1) and "reason" (at most 12 words).

The emails to sort:
"""


def category_list(categories: DataFrame) -> list[str]:
    """Collect the candidate categories in prompt order."""
    rows = collect_bounded(
        categories.select("list_order", "category"), "offered categories"
    )
    return [row.category for row in sorted(rows)]


def compute_labeling_budgets(
    emails: DataFrame, targets: Sequence[int], batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Count the emails and batches left to send for each target number of machine labels."""
    counts = emails.agg(
        F.count_if(~is_manual() & ~is_unlabeled()).alias("n_machine_only"),
        F.count_if(is_unlabeled()).alias("n_unlabeled"),
    )
    return (
        counts.select(
            F.explode(collection_literal(list(targets), "array<long>")).alias("target"),
            "*",
        )
        .withColumn(
            "n_needed", F.greatest(F.col("target") - F.col("n_machine_only"), F.lit(0))
        )
        .withColumn("n_to_ask", F.least("n_needed", "n_unlabeled"))
        .withColumn("n_batches", F.ceil(F.col("n_to_ask") / batch_size))
    )


def build_payloads(emails: DataFrame) -> DataFrame:
    """Build each email's JSON `payload` for the teacher, along with its truncated `sent_text`."""
    record = F.struct(
        F.col("thread_id").alias("threadId"),
        F.col("sender").alias("from"),
        "subject",
        "snippet",
        F.col("sent_text").alias("full_text"),
    )
    return (
        emails.withColumn(
            "sent_text", F.substring(null_to_empty("full_text"), 1, SHOWN_TEXT_LENGTH)
        )
        .withColumn("payload", F.to_json(record, {"ignoreNullFields": "false"}))
        .select("thread_id", "sent_text", "payload")
    )


def build_prompt_batches(
    emails: DataFrame,
    categories: Sequence[str],
    max_emails: int | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Batch the emails in `thread_id` order and build one `prompt` per batch.

    `max_emails` optionally limits the total. Only keys are sorted; text is joined afterwards.
    """
    ranked_keys = add_row_numbers(emails.select("thread_id"), ["thread_id"], "place")
    if max_emails is not None:
        ranked_keys = ranked_keys.filter(F.col("place") <= max_emails)
        if max_emails <= MAX_BROADCAST_ROWS:
            ranked_keys = F.broadcast(ranked_keys)
    instructions = _INSTRUCTIONS.format(
        categories=json.dumps(list(categories), ensure_ascii=False)
    )
    records = F.array_join("members.payload", ",")
    return (
        build_payloads(emails)
        .join(ranked_keys, "thread_id")
        .groupBy(F.ceil(F.col("place") / batch_size).alias("batch_no"))
        .agg(
            F.sort_array(F.collect_list(F.struct("thread_id", "payload"))).alias(
                "members"
            )
        )
        .select(
            "batch_no",
            F.size("members").alias("n_emails"),
            F.col("members.thread_id").alias("thread_ids"),
            F.concat(F.lit(f"{instructions}["), records, F.lit("]")).alias("prompt"),
        )
    )
