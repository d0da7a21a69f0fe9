"""Parse raw thread documents from the mail service into email rows.

Only a thread's first message is used. Parsing is row-wise and needs no shuffle; duplicate
fetches and older fetches of a thread are dropped afterwards, by aggregation.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.common.ranking import get_latest_per_key
from sortroom.common.scaling import repartition_if_small
from sortroom.functions.dates import wall_clock
from sortroom.functions.encoding import base64url_text
from sortroom.functions.expressions import bind, expand_with_pushdown_barrier
from sortroom.functions.json_text import parse_strict_json_object
from sortroom.functions.markup import thread_text
from sortroom.functions.part_tree import PLAIN, flatten_parts, extract_text_parts
from sortroom.functions.text import null_to_empty
from sortroom.run import Run
from sortroom.schemas import MESSAGES_AS_TEXT, THREAD_DOCUMENT

# Default values for missing headers.
DEFAULT_SUBJECT = "No Subject"
DEFAULT_SENDER = "Unknown Sender"


def full_text(
    subject: Column | str, sender: Column | str, body: Column | str
) -> Column:
    """Build the model input for a thread: its subject and sender, followed by its body."""
    return F.concat(
        F.lit("Subject: "),
        null_to_empty(subject),
        F.lit("\nSender: "),
        null_to_empty(sender),
        F.lit("\n\n"),
        body,
    )


def deduplicate_fetches(df: DataFrame) -> DataFrame:
    """Deduplicate by `fetch_id`. Rows with the same id are identical, so any one can be kept."""
    return df.dropDuplicates(["fetch_id"])


def extract_header_fields(fetches: DataFrame) -> DataFrame:
    """Extract `subject`, `sender` and `date_text` from each fetch with valid headers."""
    return deduplicate_fetches(
        _with_headers(_with_document(fetches))
        .filter("has_sound_headers")
        .select("fetch_id", "thread_id", "subject", "sender", "date_text")
    )


def normalize_dates(df: DataFrame, run: Run) -> DataFrame:
    """Parse `date_text` into `sent_at`, using the run's timestamp if it is not `readable`."""
    return df.withColumn("sent_at", _sent_at()).withColumns(
        {
            "sent_at": F.coalesce("sent_at", run.wall_clock),
            "readable": F.col("sent_at").isNotNull(),
        }
    )


def extract_payload_bodies(fetches: DataFrame) -> DataFrame:
    """Extract the `body` and its `body_source` from each fetch that has a payload."""
    with_payload = _with_document(fetches).filter(F.col("payload").isNotNull())
    return deduplicate_fetches(
        _with_body(with_payload).select("fetch_id", "thread_id", "body_source", "body")
    )


def flatten_mime_parts(fetches: DataFrame) -> DataFrame:
    """Return one row per nested MIME part of each fetch, at any depth."""
    parts = _with_document(fetches).select(
        "fetch_id", F.inline(flatten_parts(F.col("payload")))
    )
    return parts.select(
        "fetch_id",
        F.array_join(F.col("path").cast("array<string>"), ".").alias("part_path"),
        (F.size("path") - 1).alias("depth"),
        F.element_at("path", -1).alias("part_index"),
        F.coalesce("mime_type", F.lit("unknown")).alias("mime_type"),
        F.coalesce("data_length", F.lit(0)).cast("long").alias("data_length"),
        "attachment_id",
    ).distinct()


def parse_fetches(fetches: DataFrame, run: Run) -> DataFrame:
    """Parse every input row. Invalid rows get a `reject_reason` and keep their `raw_content`.

    The functions below take this result as input, so a job parses its documents only once.
    """
    parsed = normalize_dates(_with_headers(_with_body(_with_document(fetches))), run)
    reject_reason = (
        F.when(F.col("fetch_id").isNull() | F.col("thread_id").isNull(), "no_key")
        .when(F.col("document_fault").isNotNull(), F.col("document_fault"))
        .when(~F.col("has_sound_headers"), "bad_headers")
        .when(F.col("body_source") == "bad_data", "bad_data")
    )
    return parsed.withColumn("reject_reason", reject_reason).select(
        "fetch_id",
        "thread_id",
        "fetched_at",
        "sender",
        "subject",
        "sent_at",
        "readable",
        "snippet",
        "body",
        "reject_reason",
        F.when(F.col("reject_reason").isNotNull(), F.col("thread_json")).alias(
            "raw_content"
        ),
    )


def accepted_fetches(parsed: DataFrame) -> DataFrame:
    """Return one email row per accepted fetch."""
    return _as_emails(deduplicate_fetches(_select_accepted(parsed)))


def latest_threads(parsed: DataFrame) -> DataFrame:
    """Return one email row per thread, from its accepted fetch with the highest `fetch_id`."""
    return _as_emails(
        get_latest_per_key(_select_accepted(parsed), ["thread_id"], F.col("fetch_id"))
    )


def latest_bodies(parsed: DataFrame) -> DataFrame:
    """Return each thread's latest non-null `body` and its `snippet`, even with invalid headers."""
    usable = parsed.filter(F.col("body").isNotNull() & F.col("fetch_id").isNotNull())
    versions = usable.select("thread_id", "fetch_id", "snippet", "body")
    return get_latest_per_key(versions, ["thread_id"], F.col("fetch_id")).drop(
        "fetch_id"
    )


def rejected_fetches(parsed: DataFrame) -> DataFrame:
    """Return one quarantine row per rejected fetch, keyed by content hash if it has no id."""
    return (
        parsed.filter(F.col("reject_reason").isNotNull())
        .select(
            F.lit("thread").alias("source"),
            F.coalesce("fetch_id", F.xxhash64("raw_content")).alias("record_id"),
            null_to_empty("thread_id").alias("origin"),
            F.col("reject_reason").alias("reason"),
            F.col("raw_content").cast("binary"),
        )
        .dropDuplicates(["record_id"])
    )


def _select_accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNull()).select(
        "fetch_id", "thread_id", "sender", "subject", "sent_at", "snippet", "body"
    )


def _as_emails(accepted: DataFrame) -> DataFrame:
    # Both columns contain the body, so add them after the shuffle to avoid shuffling it twice.
    text_columns = {
        "full_text": full_text("subject", "sender", "body"),
        "raw_body": F.col("body"),
    }
    return accepted.withColumns(text_columns).drop("body")


def _with_document(fetches: DataFrame) -> DataFrame:
    return repartition_if_small(fetches).select(
        "*", expand_with_pushdown_barrier(_first_message())
    )


def _with_headers(documents: DataFrame) -> DataFrame:
    return documents.withColumns(_header_columns())


def _with_body(documents: DataFrame) -> DataFrame:
    return documents.select("*", expand_with_pushdown_barrier(_body()))


# These expressions are cached because they take hundreds of JVM calls to build, and a service
# needs them in every cycle.


@cache
def _first_message() -> Column:
    def extract_fields(document: Column) -> Column:
        messages = document["messages"]
        message = F.get(messages, 0)
        error_code = (
            F.when(document.isNull(), "bad_json")
            .when(messages.isNull() | (F.size(messages) == 0), "no_messages")
            .when(message["payload"].isNull(), "no_payload")
        )
        return F.struct(
            error_code.alias("document_fault"),
            null_to_empty(message["snippet"]).alias("snippet"),
            message["payload"].alias("payload"),
        )

    # Only the first message is used, so if parsing fails, retry without the later messages.
    raw_json = F.col("thread_json")
    first_message_json = F.get(
        parse_strict_json_object(raw_json, MESSAGES_AS_TEXT)["messages"], 0
    )
    fallback_json = F.concat(F.lit('{"messages":['), first_message_json, F.lit("]}"))
    parse_attempts = (
        parse_strict_json_object(text, THREAD_DOCUMENT)
        for text in (raw_json, fallback_json)
    )
    return bind(F.coalesce(*parse_attempts), extract_fields)


@cache
def _header_columns() -> dict[str, Column]:
    headers = F.col("payload.headers")

    def get_last_value(name: str, default: str) -> Column:
        matches = F.filter(headers, lambda header: F.lower(header["name"]) == name)
        return F.coalesce(F.try_element_at(matches, F.lit(-1))["value"], F.lit(default))

    is_valid = F.forall(
        headers, lambda header: header["name"].isNotNull() & header["value"].isNotNull()
    )
    return {
        "has_sound_headers": F.coalesce(is_valid, F.lit(False)),
        "subject": get_last_value("subject", DEFAULT_SUBJECT),
        "sender": get_last_value("from", DEFAULT_SENDER),
        "date_text": get_last_value("date", ""),
    }


@cache
def _sent_at() -> Column:
    return wall_clock("date_text")


@cache
def _body() -> Column:
    decoded_parts = F.transform(
        extract_text_parts(F.col("payload")),
        lambda part: F.struct(
            (part["mimeType"] == PLAIN).alias("is_plain"),
            base64url_text(part["body"]["data"]).alias("text"),
        ),
    )
    return bind(decoded_parts, _preferred_body)


def _preferred_body(parts: Column) -> Column:
    def build_body(source: str, text: Column) -> Column:
        return F.struct(F.lit(source).alias("body_source"), text.alias("body"))

    plain_parts = F.filter(parts, lambda part: part["is_plain"])
    return (
        F.when(
            F.exists(parts, lambda part: part["text"].isNull()),
            build_body("bad_data", F.lit(None)),
        )
        .when(
            F.size(plain_parts) > 0,
            build_body("plain", F.array_join(plain_parts["text"], "\n")),
        )
        .when(
            F.size(parts) > 0,
            build_body("html", thread_text(F.array_join(parts["text"], "\n"))),
        )
        .otherwise(build_body("none", F.when(F.col("payload").isNotNull(), "")))
    )
