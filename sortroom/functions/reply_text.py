"""Extract the JSON payload from a teacher model's free-text reply.

Implemented in Python because the task that calls the teacher must validate each reply in order
to retry immediately. Logged replies use the same parser, so both paths stay consistent.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sortroom.functions.expressions import register_pickle_by_value
from sortroom.schemas import TEACHER_RESULTS

register_pickle_by_value(__name__)

CODE_FENCE = "```"
CODE_FENCE_LANGUAGE = "json"


def results_in(reply: str | None) -> list | None:
    """Return the `results` array of the first strict JSON candidate, or None if it has none.

    For duplicate keys in an object, the last value is used.
    """
    for candidate in _iter_json_candidates(reply or ""):
        try:
            parsed = json.loads(
                candidate, parse_int=float, parse_constant=_reject_json_constant
            )
        except (ValueError, RecursionError):
            continue
        results = parsed.get("results") if isinstance(parsed, dict) else None
        return results if isinstance(results, list) else None
    return None


def parse_reply_results(reply: Column | str) -> Column:
    """Parse each reply into structs using `results_in`. Missing or mistyped fields are null."""

    def parse_batch(replies: pa.Array) -> pa.Array:
        parsed = map(results_in, replies.to_pylist())
        typed = [
            results and [_coerce_result(result) for result in results]
            for results in parsed
        ]
        return pa.array(typed, to_arrow_type(TEACHER_RESULTS))

    return F.arrow_udf(parse_batch, TEACHER_RESULTS)(F.make_valid_utf8(reply))


def replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which Spark strings cannot represent, with question marks."""
    return text.encode("utf-8", "replace").decode("utf-8")


def _iter_json_candidates(reply: str) -> Iterator[str]:
    """Yield the first fenced block, the outermost bracketed span, then that span minus fences."""
    if len(segments := reply.split(CODE_FENCE, 2)) == 3:
        has_language_tag = (
            segments[1][: len(CODE_FENCE_LANGUAGE)].lower() == CODE_FENCE_LANGUAGE
        )
        yield (
            segments[1][len(CODE_FENCE_LANGUAGE) :] if has_language_tag else segments[1]
        )
    spans = [
        (reply.find(opener), reply.rfind(closer)) for opener, closer in ("{}", "[]")
    ]
    if valid_spans := [(start, end) for start, end in spans if 0 <= start < end]:
        start, end = min(valid_spans)
        span = reply[start : end + 1]
        yield span
        yield span.replace(CODE_FENCE_LANGUAGE, "").replace("`", "")


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _coerce_result(result: object) -> dict:
    fields = result if isinstance(result, dict) else {}
    string_fields = {
        name: replace_lone_surrogates(value)
        for name, value in fields.items()
        if isinstance(value, str)
    }
    confidence = fields.get("confidence")
    return {
        "thread_id": string_fields.get("threadId"),
        "category": string_fields.get("category"),
        "confidence": confidence if isinstance(confidence, float) else None,
        "reason": string_fields.get("reason"),
        "result_json": json.dumps(result),
    }
