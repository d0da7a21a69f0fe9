"""Queries over the raw sources: thread documents and archive messages."""

from pyspark.sql import DataFrame, SparkSession

from sortroom.operators import archives, threads
from sortroom.plans import ingest
from sortroom.queries.trial import create_trial_run, create_trial_workspace
from sortroom.schemas import CONTENT_COLUMNS
from sortroom.sources.tables import read_emails, read_table


def header_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the subject, sender and date headers from each thread document."""
    return threads.extract_header_fields(read_table(spark, data_dir, "thread_fetches"))


def date_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each thread's Date header as the sender's local time, falling back to the run time."""
    dates_df = header_fields(spark, data_dir).select("fetch_id", "date_text")
    return threads.normalize_dates(dates_df, create_trial_run())


def payload_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the body from each thread document's MIME tree, preferring plain text to HTML."""
    return threads.extract_payload_bodies(read_table(spark, data_dir, "thread_fetches"))


def mime_part_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the MIME parts of each thread's first message to help debug body extraction."""
    return threads.flatten_mime_parts(read_table(spark, data_dir, "thread_fetches"))


def header_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive message's ID, date, subject and sender, decoding MIME encoded-words."""
    return archives.with_headers(read_table(spark, data_dir, "mbox_entries")).select(
        "entry_id", "message_id", "date_text", "subject", "sender"
    )


def mime_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plain-text and HTML bodies of each archive message, excluding attachments."""
    bodies_df = archives.with_bodies(read_table(spark, data_dir, "mbox_entries"))
    return bodies_df.select("entry_id", "text_body", "html_body")


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each HTML message to single-line text with both the thread and archive cleaners."""
    texts_df = archives.extract_html_texts(read_table(spark, data_dir, "mbox_entries"))
    return texts_df.select("entry_id", "thread_text", "archive_text")


def text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snippet, text and raw body of each archive message, including rejected ones."""
    texts_df = archives.with_text_fields(mime_bodies(spark, data_dir))
    return texts_df.select("entry_id", "snippet", "full_text", "raw_body")


def mbox_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archive messages as cleaned email rows, quarantining invalid messages."""
    entries_df = read_table(spark, data_dir, "mbox_entries")
    valid_df = ingest.ingest_entries(
        create_trial_workspace(spark, data_dir), entries_df, create_trial_run()
    )
    return valid_df.select("entry_id", "thread_id", *CONTENT_COLUMNS)


def import_new_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an import by returning the message that would be inserted for each new key."""
    parsed_df = archives.parse_entries(read_table(spark, data_dir, "mbox_entries"))
    return archives.select_new_messages(parsed_df, read_emails(spark, data_dir)).select(
        "thread_id",
        "archive_name",
        "entry_id",
        "sender",
        "subject",
        "sent_at",
        "snippet",
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected document or message with its first validation failure."""
    job = ingest.validate_sources(
        create_trial_workspace(spark, data_dir),
        read_table(spark, data_dir, "thread_fetches"),
        read_table(spark, data_dir, "mbox_entries"),
        create_trial_run(),
    )
    return job.rows.drop("raw_content")


def emails_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each thread's latest fetch and return all stored emails with the action per row."""
    fetches_df = read_table(spark, data_dir, "thread_fetches")
    workspace = create_trial_workspace(spark, data_dir)
    job = ingest.upsert_threads(workspace, fetches_df, create_trial_run())
    actions_df = workspace.emails.rows.brought_near(
        job.rows.select("thread_id", "action")
    )
    emails_df = workspace.emails.read().join(actions_df, "thread_id", "left")
    return emails_df.fillna({"action": "unchanged"}).select(
        "thread_id",
        "action",
        *CONTENT_COLUMNS,
        "ai_category",
        "ai_confidence",
        "manual_category",
        "created_at",
        "updated_at",
    )


def enrich_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return short-text emails after backfilling them from thread documents where possible."""
    fetches_df = read_table(spark, data_dir, "thread_fetches")
    job = ingest.backfill_text(
        create_trial_workspace(spark, data_dir), fetches_df, create_trial_run()
    )
    return job.rows.select("thread_id", "status", "snippet", "full_text", "raw_body")
