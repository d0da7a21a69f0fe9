"""Declared schemas of every table and document. Nothing is ever inferred from files."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
TIMESTAMP = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, kind) for name, kind in fields.items()])


EMAILS = _struct(
    thread_id=TEXT,
    id=LONG,
    sender=TEXT,
    subject=TEXT,
    sent_at=TimestampNTZType(),
    snippet=TEXT,
    full_text=TEXT,
    raw_body=TEXT,
    ai_category=TEXT,
    ai_confidence=DoubleType(),
    manual_category=TEXT,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)

# What an ingest replaces in a stored email.
CONTENT_COLUMNS = ("sender", "subject", "sent_at", "snippet", "full_text", "raw_body")

# Where a stored email's values came from. They sit in the email's own row so that a value
# and the version that guards it against late input are always committed together.
PROVENANCE = _struct(
    inserted_by=TEXT,
    content_by=TEXT,
    fetch_id=LONG,
    prediction_id=LONG,
    decided_by=TEXT,
)
STORED_EMAILS = StructType(EMAILS.fields + PROVENANCE.fields)

# What can be written without an email's text, and the two tables that the store is kept as.
LABEL_COLUMNS = (
    "ai_category",
    "ai_confidence",
    "manual_category",
    "updated_at",
    "fetch_id",
    "prediction_id",
    "decided_by",
)
EMAIL_ROWS = StructType(
    [
        *STORED_EMAILS,
        *_struct(text_bytes=IntegerType(), has_text=BooleanType(), revision=LONG),
    ]
)
EMAIL_LABELS = StructType(
    [EMAIL_ROWS[name] for name in ("thread_id", *LABEL_COLUMNS, "revision")]
)

# The columns whose changes are published. In `new_values`, those that did not change are null.
TRACKED_COLUMNS = (*CONTENT_COLUMNS, "ai_category", "ai_confidence")
CHANGE_LOG = _struct(
    thread_id=TEXT,
    job_no=LONG,
    job=TEXT,
    run_id=TEXT,
    changed_at=TIMESTAMP,
    action=TEXT,
    changed_columns=ArrayType(TEXT),
    old_category=TEXT,
    new_category=TEXT,
    new_values=StructType([EMAILS[name] for name in TRACKED_COLUMNS]),
)

THREAD_FETCHES = _struct(
    fetch_id=LONG, thread_id=TEXT, fetched_at=TIMESTAMP, thread_json=TEXT
)
MBOX_ENTRIES = _struct(entry_id=LONG, archive_name=TEXT, raw_message=BinaryType())
MAILBOX = _struct(
    message_id=TEXT, thread_id=TEXT, label_ids=ArrayType(TEXT), received_at=TIMESTAMP
)
PREDICTION_FEED = _struct(
    prediction_id=LONG,
    thread_id=TEXT,
    category=TEXT,
    confidence=DoubleType(),
    predicted_at=TIMESTAMP,
)
TEACHER_CALLS = _struct(
    call_id=LONG,
    batch_id=LONG,
    asked_ids=ArrayType(TEXT),
    called_at=TIMESTAMP,
    error_text=TEXT,
    reply=TEXT,
)
TEACHER_LOG = StructType([*TEACHER_CALLS, *_struct(job=TEXT)])
TEACHER_JOBS = _struct(kind=TEXT, n_finished=LONG)
TEACHER_RESULTS = ArrayType(
    _struct(
        thread_id=TEXT,
        category=TEXT,
        confidence=DoubleType(),
        reason=TEXT,
        result_json=TEXT,
    )
)
CORRECTIONS = _struct(correction_id=LONG, thread_id=TEXT, category=TEXT)

LABEL_CATALOG = _struct(label_id=TEXT, label_name=TEXT, label_type=TEXT)
SENDER_OVERRIDES = _struct(
    priority=LONG, pattern=TEXT, category=TEXT, reserved=BooleanType()
)
TRIAGE_RULES = _struct(priority=LONG, match_on=TEXT, pattern=TEXT, category=TEXT)
OFFERED_CATEGORIES = _struct(category=TEXT, list_order=LONG)
STOP_WORDS = _struct(word=TEXT)
CANDIDATE_TERMS = _struct(term=TEXT, term_rank=LONG)

INPUT_TABLES = {
    "emails": EMAILS,
    "thread_fetches": THREAD_FETCHES,
    "mbox_entries": MBOX_ENTRIES,
    "mailbox": MAILBOX,
    "prediction_feed": PREDICTION_FEED,
    "teacher_calls": TEACHER_CALLS,
    "label_catalog": LABEL_CATALOG,
    "sender_overrides": SENDER_OVERRIDES,
    "triage_rules": TRIAGE_RULES,
    "offered_categories": OFFERED_CATEGORIES,
    "stop_words": STOP_WORDS,
    "candidate_terms": CANDIDATE_TERMS,
}

QUARANTINE = _struct(
    source=TEXT, record_id=LONG, origin=TEXT, reason=TEXT, raw_content=BinaryType()
)
IMPORT_LEDGER = _struct(
    archive_name=TEXT,
    n_entries=LONG,
    n_rejected=LONG,
    n_known=LONG,
    n_inserted=LONG,
    n_superseded=LONG,
)
TRIAGE_LEDGER = _struct(
    thread_id=TEXT,
    fetch_id=LONG,
    priority=LONG,
    label_name=TEXT,
    n_messages=LONG,
    n_marked_read=LONG,
)
TRAINING_HISTORY = _struct(
    round_no=IntegerType(),
    n_trained=LONG,
    n_scored=LONG,
    n_by_rule=LONG,
    n_changed=LONG,
    settled=BooleanType(),
)
BACKLOG = _struct(thread_id=TEXT, fetch_id=LONG, batch_no=LONG)
BACKLOG_LEDGER = _struct(run_id=TEXT, batch_no=LONG, n_fetched=LONG, n_labeled=LONG)
SYNCED_THREADS = _struct(thread_id=TEXT)
CYCLE_LOG = _struct(
    run_id=TEXT,
    service=TEXT,
    cycle_no=LONG,
    started_at=TIMESTAMP,
    status=TEXT,
    error_text=TEXT,
    counters=MapType(TEXT, LONG),
)
SENDER_RULES = _struct(
    category=TEXT, sender=TEXT, place=IntegerType(), n_emails=LONG, n_total=LONG
)
SENDER_COUNTS = _struct(sender=TEXT, category=TEXT, n_emails=LONG)
PURE_SENDERS = _struct(sender=TEXT, category=TEXT, n_emails=LONG, n_total=LONG)
FETCH_LEDGER = _struct(
    fetch_id=LONG,
    thread_id=TEXT,
    fetch_day=DateType(),
    is_parsed=BooleanType(),
    has_bad_date=BooleanType(),
)
SYNC_COUNTERS = _struct(
    fetch_day=DateType(),
    n_fetched=LONG,
    n_parsed=LONG,
    n_rejected=LONG,
    n_bad_dates=LONG,
    n_unstored=LONG,
)

# A struct cannot contain itself, so a part keeps its children as JSON text, to be read
# under this same schema one level at a time.
_PART_BODY = _struct(data=TEXT, attachmentId=TEXT)
MIME_PARTS = ArrayType(_struct(mimeType=TEXT, body=_PART_BODY, parts=TEXT))
_PAYLOAD = _struct(
    mimeType=TEXT,
    headers=ArrayType(_struct(name=TEXT, value=TEXT)),
    body=_PART_BODY,
    parts=MIME_PARTS,
)
THREAD_DOCUMENT = _struct(messages=ArrayType(_struct(snippet=TEXT, payload=_PAYLOAD)))
MESSAGES_AS_TEXT = _struct(messages=ArrayType(TEXT))
