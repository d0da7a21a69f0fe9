"""DuckDB SQL fragments shared by the reference queries."""

WHITE_SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
RUN_TIME = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
HOLDOUT_START = "TIMESTAMPTZ '2025-11-01 00:00:00+00'"

LABELED_EMAILS = """(
    SELECT *, coalesce(manual_category, ai_category) AS category
    FROM emails
    WHERE coalesce(manual_category, ai_category) IS NOT NULL
)"""


def lowercase_sql(text: str) -> str:
    """Return SQL to lowercase `text`, with null as '' and Unicode dotted I/final sigma rules."""
    dotted = f"replace(coalesce({text}, ''), 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def is_not_blank(text: str) -> str:
    """Return a SQL predicate that is true if `text` is neither null nor blank."""
    return f"NOT regexp_full_match({text}, '{WHITE_SPACE}*')"
