"""Search a text for many literal substrings at once."""

from collections import defaultdict
from collections.abc import Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from sortroom.functions.expressions import bind, collection_literal
from sortroom.functions.text import lower_or_empty

# `contains` scans the text once per pattern. Above roughly this many patterns, a single
# Aho-Corasick pass is cheaper, even with the Python UDF overhead.
MAX_PATTERNS_FOR_CONTAINS = 12


def find_matching_patterns(text: Column | str, patterns: Mapping[int, str]) -> Column:
    """Return the IDs of the patterns found in the lowercased text, in no guaranteed order."""
    if len(patterns) <= MAX_PATTERNS_FOR_CONTAINS or not any(patterns.values()):
        return _match_with_contains(lower_or_empty(text), patterns)
    return _match_with_automaton(lower_or_empty(text), patterns)


def _match_with_contains(text: Column, patterns: Mapping[int, str]) -> Column:
    entries = collection_literal(
        [
            {"number": pattern_id, "pattern": pattern}
            for pattern_id, pattern in patterns.items()
        ],
        "array<struct<number: int, pattern: string>>",
    )
    return bind(
        text,
        lambda bound: F.filter(entries, lambda entry: bound.contains(entry["pattern"])),
    )["number"]


def _match_with_automaton(text: Column, patterns: Mapping[int, str]) -> Column:
    ids_by_pattern = defaultdict(list)
    for pattern_id, pattern in patterns.items():
        ids_by_pattern[pattern].append(pattern_id)
    empty_pattern_ids = ids_by_pattern.pop("", [])
    automaton = ahocorasick.Automaton()
    for pattern, pattern_ids in ids_by_pattern.items():
        automaton.add_word(pattern, pattern_ids)
    automaton.make_automaton()

    def find_matches(value: str) -> list[int]:
        matched_ids = set(empty_pattern_ids)
        for _, pattern_ids in automaton.iter(value):
            matched_ids.update(pattern_ids)
        return list(matched_ids)

    def match_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_matches(value) for value in texts.to_pylist()], pa.list_(pa.int32())
        )

    return F.arrow_udf(match_batch, ArrayType(IntegerType()))(text)
