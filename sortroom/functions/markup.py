"""Convert HTML to single-line text. The content of style and script elements is preserved."""

import html
import html.entities
import sys
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortroom.functions.expressions import bind, collection_literal
from sortroom.functions.text import REPLACEMENT_CHARACTER, collapse_white_space

# HTML tag patterns for thread documents and archives.
THREAD_TAG_PATTERN = "<[^<]+?>"
ARCHIVE_TAG_PATTERN = "<[^>]+>"

# Legacy entities are also valid without a semicolon. They are the most common ones, so they
# come first in the lookup table, which is scanned linearly.
_LEGACY_ENTITY_NAMES = [name for name in html.entities.html5 if not name.endswith(";")]
_NAMED_ENTITIES = {
    f"&{name}": html.entities.html5[name]
    for name in [
        *(f"{legacy};" for legacy in _LEGACY_ENTITY_NAMES),
        *html.entities.html5,
    ]
}
# HTML drops or remaps control characters, which are all below U+00A0.
_LOW_CODE_POINTS = [html.unescape(f"&#{code_point};") for code_point in range(0xA0)]


def thread_text(markup: Column | str) -> Column:
    """Clean HTML for thread ingestion: strip tags, then decode character entities once."""
    return collapse_white_space(
        decode_entities(F.regexp_replace(markup, THREAD_TAG_PATTERN, " "))
    )


def archive_text(markup: Column | str) -> Column:
    """Clean HTML for archive ingestion: strip anything in angle brackets and keep entities."""
    # No tag starts after the last '>', and searching there would take quadratic time.
    tail = F.substring_index(markup, ">", -1)
    head = F.substr(markup, F.lit(1), F.length(markup) - F.length(tail))
    return collapse_white_space(
        F.concat(F.regexp_replace(head, ARCHIVE_TAG_PATTERN, " "), tail)
    )


def decode_entities(text: Column | str) -> Column:
    """Decode named and numeric HTML5 entities, leaving unknown ones unchanged."""
    entity_map = collection_literal(_NAMED_ENTITIES, "map<string, string>")
    legacy_pattern = "|".join(sorted(_LEGACY_ENTITY_NAMES, key=len, reverse=True))

    def lookup_entity(entity: Column) -> Column:
        return F.try_element_at(entity_map, entity)

    def decode_segment(segment: Column) -> Column:
        return F.coalesce(
            _decode_leading_entity(segment, "&[A-Za-z0-9]+;", lookup_entity),
            _decode_leading_entity(
                segment, "&#(?:[0-9]+|[xX][0-9a-fA-F]+);?", _decode_numeric_entity
            ),
            _decode_leading_entity(segment, f"&(?:{legacy_pattern})", lookup_entity),
            segment,
        )

    return F.array_join(F.transform(F.split(text, "(?=&)"), decode_segment), "")


def _decode_leading_entity(
    segment: Column, pattern: str, decode: Callable[[Column], Column]
) -> Column:
    """Return the segment with its leading entity decoded, or null if it has none."""
    return bind(
        F.regexp_extract(segment, rf"\A{pattern}", 0),
        lambda entity: F.when(
            entity != "",
            F.concat(decode(entity), F.substr(segment, F.length(entity) + 1)),
        ),
    )


def _decode_numeric_entity(entity: Column) -> Column:
    # Eight significant digits are enough to detect an out-of-range code point.
    digits = F.regexp_extract(entity, "#[xX]?0*([0-9a-fA-F]{1,8})", 1)
    code_point = F.when(entity.rlike("[xX]"), F.conv(digits, 16, 10)).otherwise(digits)
    return bind(code_point.cast("long"), _decode_code_point)


def _decode_code_point(number: Column) -> Column:
    is_invalid = (number > sys.maxunicode) | number.between(0xD800, 0xDFFF)
    is_noncharacter = number.between(0xFDD0, 0xFDEF) | (number % 0x10000 >= 0xFFFE)
    low_code_points = collection_literal(_LOW_CODE_POINTS, "array<string>")
    utf32_with_bom = F.unhex(F.format_string("0000FEFF%08X", number))
    return (
        F.when(
            number < len(_LOW_CODE_POINTS), F.get(low_code_points, number.cast("int"))
        )
        .when(is_invalid, REPLACEMENT_CHARACTER)
        .when(is_noncharacter, "")
        .otherwise(F.decode(utf32_with_bom, "UTF-32"))
    )
