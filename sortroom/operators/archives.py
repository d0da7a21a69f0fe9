"""Parse raw archive messages into email rows keyed by Message-ID.

The input is a table of entries: `entry_id` (the order within an archive), `archive_name` and
`raw_message`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.common.ranking import descending_sort_key
from sortroom.common.scaling import repartition_if_small
from sortroom.functions.dates import wall_clock
from sortroom.functions.expressions import bind, expand_with_pushdown_barrier
from sortroom.functions.markup import archive_text, thread_text
from sortroom.functions.raw_message import (
    decode_encoded_words,
    get_first_header,
    extract_header_block,
    message_bodies,
)
from sortroom.functions.text import null_to_empty
from sortroom.schemas import CONTENT_COLUMNS

# Maximum stored lengths, in characters, for emails imported from archives.
SNIPPET_LENGTH = 250
FULL_TEXT_LENGTH = 30_000
RAW_BODY_LENGTH = 50_000

_HEADERS = {
    "message_id": "Message-ID",
    "date_text": "Date",
    "subject": "Subject",
    "sender": "From",
}


def with_headers(entries: DataFrame) -> DataFrame:
    """Add `message_id`, `date_text`, and the decoded `subject` and `sender`."""
    return _with_raw_headers(repartition_if_small(entries)).withColumns(
        _decoded_headers()
    )


def with_bodies(entries: DataFrame) -> DataFrame:
    """Add `text_body` and `html_body`, using an empty string for a missing body."""
    return repartition_if_small(entries).select(
        "*", expand_with_pushdown_barrier(message_bodies("raw_message"))
    )


def extract_html_texts(entries: DataFrame) -> DataFrame:
    """Filter to entries with an HTML body and extract its `thread_text` and `archive_text`."""
    return (
        with_bodies(entries)
        .filter(F.col("html_body") != "")
        .withColumns(
            {
                "thread_text": thread_text("html_body"),
                "archive_text": archive_text("html_body"),
            }
        )
    )


def with_text_fields(bodies: DataFrame) -> DataFrame:
    """Add the truncated `snippet`, `full_text` and `raw_body` to the output of `with_bodies`."""
    preferred_body = F.when(F.col("html_body") != "", F.col("html_body")).otherwise(
        F.col("text_body")
    )
    return (
        bodies.withColumn("clean_text", archive_text(preferred_body))
        .withColumns(
            {
                "snippet": F.substring("clean_text", 1, SNIPPET_LENGTH),
                "full_text": F.substring("clean_text", 1, FULL_TEXT_LENGTH),
                "raw_body": F.substring("html_body", 1, RAW_BODY_LENGTH),
            }
        )
        .drop("clean_text")
    )


def parse_entries(entries: DataFrame) -> DataFrame:
    """Parse all entries. Invalid entries get a `reject_reason` and keep their `raw_content`.

    The functions below take this result as input, so a job parses its messages only once.
    """
    has_bad_date = (F.col("date_text") != "") & F.col("sent_at").isNull()
    reject_reason = F.when(null_to_empty("message_id") == "", "no_message_id").when(
        has_bad_date, "bad_date"
    )
    validated = (
        _with_raw_headers(repartition_if_small(entries))
        .withColumn("sent_at", wall_clock("date_text"))
        .withColumn("reject_reason", reject_reason)
    )
    # Use a single projection so all three columns share one round trip to the Python worker.
    decoded = validated.withColumns(
        {**_decoded_headers(), "bodies": message_bodies("raw_message")}
    )
    return with_text_fields(decoded.select("*", "bodies.*")).select(
        "entry_id",
        "archive_name",
        F.col("message_id").alias("thread_id"),
        *CONTENT_COLUMNS,
        "reject_reason",
        F.when(F.col("reject_reason").isNotNull(), F.col("raw_message")).alias(
            "raw_content"
        ),
    )


def accepted_entries(parsed: DataFrame) -> DataFrame:
    """Return one email row per accepted entry, without deduplicating by Message-ID."""
    return parsed.filter(F.col("reject_reason").isNull()).drop(
        "reject_reason", "raw_content"
    )


def rejected_entries(parsed: DataFrame) -> DataFrame:
    """Return one quarantine row per rejected entry."""
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        F.lit("mbox").alias("source"),
        F.col("entry_id").alias("record_id"),
        F.col("archive_name").alias("origin"),
        F.col("reject_reason").alias("reason"),
        "raw_content",
    )


def select_new_messages(parsed: DataFrame, emails: DataFrame) -> DataFrame:
    """Return one email row per `thread_id` that is not already in `emails`.

    Deduplication is equivalent to importing the archives sequentially in name order: each key is
    taken from the first archive that contains it, using its last message in that archive.
    """
    message = F.struct("entry_id", "archive_name", *CONTENT_COLUMNS)
    precedence = F.struct("archive_name", descending_sort_key("entry_id"))
    return (
        accepted_entries(parsed)
        .groupBy("thread_id")
        .agg(F.min_by(message, precedence).alias("message"))
        .join(emails.select("thread_id"), "thread_id", "left_anti")
        .select("thread_id", "message.*")
    )


def import_ledger(parsed: DataFrame, inserted: DataFrame) -> DataFrame:
    """Count import outcomes per archive, given the inserted rows from `select_new_messages`."""
    key_counts = parsed.groupBy("archive_name", "thread_id").agg(
        F.count("*").alias("n_entries"), F.count("reject_reason").alias("n_rejected")
    )
    inserted_keys = inserted.select(
        "archive_name", "thread_id", F.lit(True).alias("won")
    )
    n_accepted = F.col("n_entries") - F.col("n_rejected")
    return (
        key_counts.join(inserted_keys, ["archive_name", "thread_id"], "left")
        .groupBy("archive_name")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            F.sum("n_rejected").alias("n_rejected"),
            F.sum(F.when(F.col("won"), 0).otherwise(n_accepted)).alias("n_known"),
            F.count("won").alias("n_inserted"),
            F.sum(F.when(F.col("won"), n_accepted - 1).otherwise(0)).alias(
                "n_superseded"
            ),
        )
    )


def _with_raw_headers(entries: DataFrame) -> DataFrame:
    headers = bind(
        extract_header_block(F.col("raw_message")),
        lambda block: F.struct(
            *(
                get_first_header(block, header).alias(name)
                for name, header in _HEADERS.items()
            )
        ),
    )
    return entries.select("*", expand_with_pushdown_barrier(headers))


def _decoded_headers() -> dict[str, Column]:
    return {name: decode_encoded_words(name) for name in ("subject", "sender")}
