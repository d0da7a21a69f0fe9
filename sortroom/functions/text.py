"""Null-safe, Unicode-aware text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches any Unicode whitespace character. Java's \s covers only ASCII whitespace.
WHITE_SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
REPLACEMENT_CHARACTER = "\ufffd"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_or_empty(text: Column | str) -> Column:
    """Lowercase the text, treating null as ''. Shared by matching and feature extraction."""
    return F.lower(null_to_empty(text))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return null_to_empty(text).rlike(rf"\A{WHITE_SPACE}*\z")


def trim_white_space(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_replace(text, rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def collapse_white_space(text: Column | str) -> Column:
    """Collapse each run of whitespace, including line breaks, to one space and trim the ends."""
    return F.trim(F.regexp_replace(text, f"{WHITE_SPACE}+", " "))


def replace_each(text: Column, replacements: dict[str, str]) -> Column:
    """Apply the literal replacements sequentially."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
