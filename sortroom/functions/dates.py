"""Email date parsing and UTC date extraction, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortroom.functions.expressions import bind, collection_literal
from sortroom.functions.text import collapse_white_space

MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
FIRST_TWO_DIGIT_YEAR_OF_1900S = 69
SECONDS_PER_DAY = 86_400

# Matches an RFC 2822 date with collapsed whitespace. Group 1 captures the day through the seconds.
_MAIL_DATE_PATTERN = (
    r"(?i)\A(?:[a-z]+ ?, ?)?"
    r"(\d{1,2} [a-z]{3} (?:\d{4}|\d{2}) \d{1,2} ?: ?\d{2}(?: ?: ?[0-5]\d)?)"
    r"(?: ?[+-]\d{4}| [a-z]{1,5})?(?: ?\(.*\))?\z"
)


def wall_clock(date_text: Column | str) -> Column:
    """Parse a Date header into the sender's local time, or null if it is malformed or invalid.

    The time zone is discarded rather than applied, and the weekday is not validated.
    """
    datetime_text = F.regexp_extract(
        collapse_white_space(date_text), _MAIL_DATE_PATTERN, 1
    )
    return bind(F.split(F.lower(datetime_text), "[ :]+"), _build_timestamp)


def _build_timestamp(fields: Column) -> Column:
    day, month, year, hour, minute, second = (
        F.get(fields, index) for index in range(6)
    )
    return F.try_make_timestamp_ntz(
        _expand_year(year),
        F.array_position(collection_literal(MONTHS, "array<string>"), month).cast(
            "int"
        ),
        day.try_cast("int"),
        hour.try_cast("int"),
        minute.try_cast("int"),
        F.coalesce(second.try_cast("int"), F.lit(0)),
    )


def _expand_year(year_text: Column) -> Column:
    year = year_text.try_cast("int")
    century = F.when(year < FIRST_TWO_DIGIT_YEAR_OF_1900S, 2000).otherwise(1900)
    return F.when(F.length(year_text) == 2, year + century).when(year > 0, year)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
