"""Strict JSON parsing.

Spark's JSON readers stop after the first value and ignore trailing content. The text is therefore
wrapped in an envelope ending in a sentinel field, which the reader only reaches if the text is
exactly one value. The sentinel has a random name, so the input cannot spoof it.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

from sortroom.functions.expressions import bind

# By default the reader rejects strings over 20 million characters, and bodies can be longer.
ANY_STRING_LENGTH = {"maxStringLen": str(2**31 - 1)}

_SENTINEL_FIELD = f"closed_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    **ANY_STRING_LENGTH,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _wrap_in_envelope(text: Column) -> Column:
    return F.concat(F.lit('{"items":['), text, F.lit(f'],"{_SENTINEL_FIELD}":true}}'))


def parse_strict_json_object(text: Column, schema: StructType) -> Column:
    """Parse JSON text, returning null unless it is one complete object matching `schema`."""
    envelope_schema = (
        StructType()
        .add("items", ArrayType(schema))
        .add(_SENTINEL_FIELD, BooleanType())
        .add("corrupt", StringType())
    )

    def unwrap_envelope(parsed: Column) -> Column:
        is_valid = (
            parsed[_SENTINEL_FIELD]
            & parsed["corrupt"].isNull()
            & (F.size(parsed["items"]) == 1)
        )
        return F.when(is_valid, F.get(parsed["items"], 0))

    return bind(
        F.from_json(_wrap_in_envelope(text), envelope_schema, _STRICT_JSON_OPTIONS),
        unwrap_envelope,
    )
