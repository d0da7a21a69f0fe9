"""Decoding of the base64url data in thread documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortroom.functions.expressions import bind
from sortroom.functions.text import REPLACEMENT_CHARACTER, replace_each


def base64url_text(data: Column) -> Column:
    """Decode padded base64url data to UTF-8 text, returning null if it cannot be decoded."""
    standard_b64 = replace_each(data, {"-": "+", "_": "/"})
    is_padded = F.octet_length(data) % 4 == 0
    return decode_utf8(
        F.when(is_padded, F.try_to_binary(standard_b64, F.lit("base64")))
    )


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode a binary column as UTF-8, dropping invalid bytes."""
    return bind(
        raw_bytes.cast("string"),
        lambda text: F.when(F.is_valid_utf8(text), text).otherwise(
            _drop_invalid_bytes(text)
        ),
    )


def _drop_invalid_bytes(text: Column) -> Column:
    # Spark replaces invalid bytes with U+FFFD, so escape any existing U+FFFD first to preserve it.
    escaped = replace_each(text, {"%": "%p", REPLACEMENT_CHARACTER: "%r"})
    return replace_each(
        F.make_valid_utf8(escaped),
        {REPLACEMENT_CHARACTER: "", "%r": REPLACEMENT_CHARACTER, "%p": "%"},
    )
