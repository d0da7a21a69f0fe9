"""Per-host line frequency counting and line removal.

Lines are represented as 64-bit hashes. Counts are aggregated before any shuffle and joined back
with a broadcast or salted join, so skew from a huge host or a common line does not overload a task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.common.scaling import join_skewed
from sortroom.common.scratch import materialize
from sortroom.functions.expressions import bind
from sortroom.llm.documents import doc_key
from sortroom.llm.staging import Staging


def page_key(host_col: str) -> Column:
    """Build a host-scoped `doc_key`: the same id and text on another host is a different page."""
    return doc_key(F.col(host_col))


def find_frequent_lines(
    docs: DataFrame,
    host_col: str,
    lines: Column,
    is_frequent: Column,
    copies_count_once: bool,
) -> DataFrame:
    """Return `doc_key` and `removed_lines` (sorted, 0-based) for pages with frequent lines.

    `lines` is the array of a text's lines, normalised for comparison; empty lines are never
    frequent. `is_frequent` is a predicate over a line's `n_chars`, `n_pages` (the host's pages that
    contain it) and `n_host_pages` (the host's total). Null hosts are treated as a single host.
    """
    page_id = F.col("doc_key.text_hash" if copies_count_once else "doc_key")
    keys = [page_key(host_col), F.xxhash64(host_col).alias("host")]
    with Staging(docs.sparkSession) as staging:
        occurrences = staging.write(
            docs.select(*keys, F.posexplode_outer(lines).alias("line_no", "content"))
            .filter(F.col("content") != "")
            .select(
                "doc_key",
                "host",
                "line_no",
                F.xxhash64("host", "content").alias("line"),
                F.length("content").alias("n_chars"),
            )
        )
        host_counts = staging.write(
            docs.select(*keys)
            .groupBy("host")
            .agg(F.count_distinct(page_id).alias("n_host_pages"))
        )
        repeated_lines = (
            occurrences.groupBy("host", "line", "n_chars")
            .agg(F.count_distinct(page_id).alias("n_pages"))
            .filter(F.col("n_pages") > 1)
        )
        frequent_lines = staging.write(
            join_skewed(repeated_lines, host_counts, "host", "line")
            .filter(is_frequent)
            .select("line")
        )
        return materialize(
            join_skewed(occurrences, frequent_lines, "line", "doc_key", "inner")
            .groupBy("doc_key")
            .agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
        )


def remove_lines(pages: DataFrame, removals: DataFrame) -> DataFrame:
    """Join `removed_lines` onto `pages` and remove those lines from `document.text`."""
    line_numbers = F.col("removed_lines")
    text = F.col("document.text").cast("string")

    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining, lambda i: lines[i]), "\n")

    cleaned = F.when(line_numbers.isNull(), text).otherwise(
        bind(F.split(text, "\n"), join_remaining_lines)
    )
    # `removals` grows with the corpus, so never broadcast it. A hash join avoids sorting the text.
    return pages.join(removals.hint("shuffle_hash"), "doc_key", "left").withColumns(
        {
            "document": F.col("document").withField("text", cleaned),
            "removed_lines": F.coalesce(line_numbers, F.array()),
        }
    )


def unpack_documents(pages: DataFrame) -> DataFrame:
    """Restore the input columns, recomputing an int or bigint `n_chars` if lines were removed."""
    document = F.col("document")
    n_chars_type = dict(pages.select("document.*").dtypes).get("n_chars")
    if n_chars_type in ("int", "bigint"):
        updated = document.withField(
            "n_chars", F.length("document.text").cast(n_chars_type)
        )
        document = F.when(F.size("removed_lines") > 0, updated).otherwise(document)
    return pages.select(F.inline(F.array(document)))
