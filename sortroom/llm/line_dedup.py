"""Boilerplate removal: drop lines that appear on a large fraction of a site's pages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.llm.documents import WHITE_SPACE, row_as_struct, text_or_empty
from sortroom.llm.host_lines import (
    remove_lines,
    find_frequent_lines,
    page_key,
    unpack_documents,
)


@dataclass(frozen=True)
class BoilerplateRule:
    """A line is boilerplate if it appears on more than `max_ratio` of a host's pages.

    It must also appear on at least `min_pages` pages, or a small host would lose all its lines.
    With `copies_count_once`, pages with identical text count as one, so a heavily duplicated
    article is not mistaken for boilerplate and is left for document deduplication.
    """

    max_ratio: float = 0.01
    min_pages: int = 4
    copies_count_once: bool = False


def mark_boilerplate(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule(), host_col: str = "source"
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `removed_lines` (0-based) and the cleaned `document` per row.

    Lines are split on line feeds and trimmed before comparison. A line counts once per page, and
    every occurrence of a boilerplate line is removed. Blank lines and lines at exactly `max_ratio`
    are kept. Null hosts are treated as a single host. A null or empty text counts as a page and is
    left unchanged; a page containing only boilerplate becomes empty. Duplicate rows count once.
    """
    lines = F.split(text_or_empty(), "\n")
    n_pages = F.col("n_pages")
    removals = find_frequent_lines(
        docs,
        host_col,
        F.transform(lines, lambda line: F.btrim(line, F.lit(WHITE_SPACE))),
        (n_pages >= rule.min_pages)
        & (n_pages / F.col("n_host_pages") > rule.max_ratio),
        rule.copies_count_once,
    )
    pages = docs.select(
        page_key(host_col), "doc_id", F.size(lines).alias("n_lines"), row_as_struct()
    )
    return remove_lines(pages, removals).select(
        "doc_id", "n_lines", "removed_lines", "document"
    )


def strip_boilerplate(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule(), host_col: str = "source"
) -> DataFrame:
    """Remove the lines found by `mark_boilerplate`, keeping all rows and columns of `docs`."""
    return unpack_documents(mark_boilerplate(docs, rule, host_col))
