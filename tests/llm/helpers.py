"""Helpers for building small test corpora."""

import random
import re
import zlib
from collections import Counter

from sortroom.common.frames import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *"doc_key document row salt kept n_words removed_lines host line node score".split(),
    *"label spans origin length start count".split(),
    "a.b",
]


def make_documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text[, source[, lang]]) tuples."""
    padded_rows = [(*row, *("site", "en")[len(row) - 2 :]) for row in rows]
    records = [
        (doc_id, text, lang, source) for doc_id, text, source, lang in padded_rows
    ]
    return create_local_dataframe(spark, records, DOCUMENTS_SCHEMA)


def generate_text(seed, n_words, words_per_line=None):
    """Generate a text of random words that are unlikely to repeat across seeds."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnoé"
    tokens = [
        "".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(n_words)
    ]
    step = words_per_line or max(n_words, 1)
    return "\n".join(
        " ".join(tokens[start : start + step]) for start in range(0, n_words, step)
    )


def make_edge_case_rows():
    """Return rows with nulls, empty and very long texts, a duplicate row and a duplicate ID."""
    return [
        (1, generate_text(1, 120, 12), "a", "en"),
        (2, None, "a", "en"),
        (3, "", None, None),
        (4, " \t\n\r\x0b\x0c", "a", "de"),
        (None, generate_text(5, 90, 9), None, "de"),
        (6, generate_text(6, 100, 10), "b", "de"),
        (6, generate_text(6, 100, 10), "b", "de"),
        (7, generate_text(7, 80), "b", None),
        (7, generate_text(8, 80), "b", "en"),
        (8, generate_text(9, 60_000, 15), "a", "en"),
        (-9, "ÀB 𝒳y\u00a0z İ ΑΣ \x00 e\u0301 12", "a", "fr"),
        (None, None, None, None),
    ]


def make_edge_case_documents(spark):
    """Build a DataFrame from `make_edge_case_rows`, adding columns with conflicting names."""
    extra_columns = (f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return make_documents(spark, make_edge_case_rows()).selectExpr("*", *extra_columns)


def count_by_columns(df, *columns):
    """Count the rows for each distinct combination of values in the given columns."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds
