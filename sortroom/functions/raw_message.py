"""Extract headers and bodies from raw RFC 5322 messages.

Headers are extracted with regular expressions in the JVM. Spark has no built-ins for encoded words
or MIME bodies, so those use Python's `email` package in Arrow UDFs.
"""

import email
import email.errors
import email.header
import email.message
import itertools
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from sortroom.functions.expressions import register_pickle_by_value
from sortroom.functions.text import REPLACEMENT_CHARACTER

register_pickle_by_value(__name__)

# A line break that is followed by neither a header name nor a continuation.
_END_OF_HEADERS = r"\n(?![!-9;-~]*:|[ \t])"
_ENCODED_WORD = r"=\?[^?\s]*\?[bBqQ]\?[^\r\n]*?\?="
_ADJACENT_ENCODED_WORDS = rf"{_ENCODED_WORD}(?:\s*{_ENCODED_WORD})*"
_HEADER_FOLD = r"\r?\n\s*"
_BODIES_SCHEMA = (
    StructType().add("text_body", StringType()).add("html_body", StringType())
)


def extract_header_block(raw_message: Column) -> Column:
    """Return the top-level headers, each prefixed by a line feed. Non-ASCII bytes become U+FFFD."""
    head = raw_message.cast("string")
    for blank_line in ("\n\n", "\n\r\n"):
        head = F.substring_index(head, blank_line, 1)
    latin1_head = F.concat(F.lit("\n"), F.decode(head.cast("binary"), "ISO-8859-1"))
    block = F.regexp_extract(latin1_head, rf"(?s)\A(.*?)(?:{_END_OF_HEADERS}|\z)", 1)
    return F.regexp_replace(block, r"[^\x00-\x7f]", REPLACEMENT_CHARACTER)


def get_first_header(header_block: Column | str, name: str) -> Column:
    """Return the first value of header `name` (case-insensitive), still folded, or null."""
    pattern = rf"(?is)\n{re.escape(name)}:[ \t]*(.*?)\r*(?:\n(?![ \t])|\z)"
    return F.get(F.regexp_extract_all(header_block, F.lit(pattern), 1), 0)


def decode_encoded_words(value: Column | str) -> Column:
    """Decode a header value's RFC 2047 encoded words, or leave it unchanged if any is malformed.

    Decoding also unfolds the value: line breaks within plain text become spaces, and all others
    are removed.
    """

    def decode_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            [raw and _decode_value(raw) for raw in values.to_pylist()], pa.string()
        )

    return F.arrow_udf(decode_batch, StringType())(value)


def _decode_value(value: str) -> str:
    segments = re.split(f"({_ADJACENT_ENCODED_WORDS})", value)
    if len(segments) == 1 or not value.isascii():
        return value
    try:
        segments[1::2] = map(_decode_adjacent_words, segments[1::2])
    except (LookupError, TypeError, ValueError, email.errors.MessageError):
        return value
    segments[::2] = (
        " ".join(filter(None, re.split(_HEADER_FOLD, text))) for text in segments[::2]
    )
    return "".join(segments)


def _decode_adjacent_words(encoded: str) -> str:
    words = [
        email.header.decode_header(word)[0]
        for word in re.findall(_ENCODED_WORD, encoded)
    ]
    # Senders split multi-byte characters across words, so bytes are joined before decoding.
    text = "".join(
        b"".join(content for content, _ in group).decode(charset, "ignore")
        for charset, group in itertools.groupby(words, key=lambda word: word[1])
    )
    # Charsets such as UTF-7 can yield lone surrogates, which Spark strings cannot represent.
    return text.encode("utf-8", "ignore").decode("utf-8")


def message_bodies(raw_message: Column | str) -> Column:
    """Return a struct of the message's `text_body` and `html_body`, excluding attachments."""

    def extract_batch(messages: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_bodies(message) for message in messages.to_pylist()],
            pa.struct([("text_body", pa.string()), ("html_body", pa.string())]),
        )

    return F.arrow_udf(extract_batch, _BODIES_SCHEMA)(raw_message)


def _extract_bodies(raw_message: bytes) -> tuple[str, str]:
    try:
        contents = _extract_inline_contents(email.message_from_bytes(raw_message))
    except Exception:
        # The parser raises many exception types on pathological nesting or parameters. Treat
        # such a message as having no body rather than failing the job.
        return "", ""
    text_body = "".join(
        text for content_type, text in contents if content_type == "text/plain"
    )
    html_body = "".join(
        text for content_type, text in contents if content_type != "text/plain"
    )
    return text_body, html_body


def _extract_inline_contents(message: email.message.Message) -> list[tuple[str, str]]:
    parts = [message]
    if message.is_multipart():
        parts = [
            part
            for part in message.walk()
            if part.get_content_type() in ("text/plain", "text/html")
            and "attachment" not in str(part.get("Content-Disposition", ""))
        ]
    return [
        (
            part.get_content_type(),
            (part.get_payload(decode=True) or b"").decode("utf-8", "ignore"),
        )
        for part in parts
    ]
