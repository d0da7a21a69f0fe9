"""Test quality rules and boilerplate removal against plain Python, SQL and hand-computed cases."""

import re
from collections import Counter

import duckdb
import pytest

from sortroom.llm import queries, queries_sql
from sortroom.llm.line_dedup import BoilerplateRule, strip_boilerplate
from sortroom.llm.quality_rules import (
    QualityRules,
    evaluate_documents,
    filter_quality_documents,
)
from tests.llm.helpers import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    count_by_columns,
    words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
FOOTER = "Subscribe to our newsletter today"


def compute_text_metrics(text):
    text, tokens = text or "", words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def count_pages_per_line(corpus, normalize):
    """Yield (row, host page count, [(line, host pages containing the normalized line), ...])."""
    line_keys_by_page = [
        {(row["source"], normalize(line)) for line in row["text"].split("\n")}
        for row in corpus
    ]
    page_counts = Counter(key for keys in line_keys_by_page for key in keys if key[1])
    pages_per_host = Counter(row["source"] for row in corpus)
    for row in corpus:
        lines = [
            (line, page_counts[row["source"], normalize(line)])
            for line in row["text"].split("\n")
        ]
        yield row, pages_per_host[row["source"]], lines


def collect_texts_by_id(df):
    return dict(df.select("doc_id", "text").collect())


def test_quality_report_matches_brute_force(spark, data_dir, corpus):
    report = queries.quality_verdicts(spark, data_dir)
    expected = Counter(
        (row["doc_id"], *compute_text_metrics(row["text"])) for row in corpus
    )
    assert count_by_columns(report, "doc_id", *METRIC_COLUMNS) == expected

    def normalize(line):
        return re.sub(r"[\x00-\x60\x7B-\x7F]", "", line.lower())

    expected_verdicts = Counter()
    for row, n_host_pages, lines in count_pages_per_line(corpus, normalize):
        limit = min(200, max(5, 0.1 * n_host_pages))
        limits = {
            line: limit * (4 if len(normalize(line)) < 12 else 1) for line, _ in lines
        }
        removed_lines = [line for line, n_pages in lines if n_pages > limits[line]]
        is_mostly_boilerplate = 2 * sum(map(len, removed_lines)) > sum(
            len(line) for line, _ in lines
        )
        expected_verdicts[
            row["doc_id"],
            len(removed_lines),
            not (is_mostly_boilerplate or compute_text_metrics(row["text"])[-1]),
        ] += 1
    assert (
        count_by_columns(report, "doc_id", "n_removed_lines", "kept")
        == expected_verdicts
    )


def test_boilerplate_report_matches_brute_force(spark, data_dir, corpus):
    expected = Counter()
    for row, n_host_pages, lines in count_pages_per_line(
        corpus, lambda line: line.encode().strip()
    ):
        retained_lines = [
            line
            for line, n_pages in lines
            if n_pages < 4 or 100 * n_pages <= n_host_pages
        ]
        expected[
            row["doc_id"],
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        ] += 1
    assert (
        count_by_columns(queries.texts_without_boilerplate(spark, data_dir), "*")
        == expected
    )


def test_metrics_at_boundary_values(spark):
    texts = [
        *(generate_text(1, n_words) for n_words in (1, 3, 49, 50)),
        *(
            f"{generate_text(2, 15)} {generate_text(3, n_filler_words)} {generate_text(2, 15)}"
            for n_filler_words in (29, 30)
        ),
        "a a a a",
        "a b c A b c",
        "x\n\n \n \nx\r\nx\nx \n<#>|\u00a0𝒳",
        "again and " * 50_000,
    ]
    rows = [(n, text, f"host{n}") for n, text in enumerate(texts)]
    expected = Counter((n, *compute_text_metrics(text)) for n, text in enumerate(texts))
    assert (
        count_by_columns(
            evaluate_documents(make_documents(spark, rows)), "doc_id", *METRIC_COLUMNS
        )
        == expected
    )


def test_removes_frequent_lines_and_mostly_boilerplate_documents(spark, no_broadcasts):
    notice = generate_text(0, 70)
    rows = [
        *(
            (n, f"{FOOTER.upper()}, {n}!\n{generate_text(n, 60)}\nOk", "big")
            for n in range(1, 5)
        ),
        *((n, f"{generate_text(n, 80)}\n{notice}", "big") for n in range(5, 8)),
        (8, f"{notice}\n{generate_text(8, 60)}", "big"),
        *(
            (n, f"{FOOTER}\n{generate_text(n, 60)}\n{FOOTER}", "other")
            for n in range(9, 12)
        ),
    ]
    rules = QualityRules(max_line_documents=3, small_host_share=1)
    assert collect_texts_by_id(
        filter_quality_documents(make_documents(spark, rows), rules)
    ) == {
        **{n: f"{generate_text(n, 60)}\nOk" for n in range(1, 5)},
        **{n: generate_text(n, 80) for n in range(5, 8)},
        **{n: text for n, text, host in rows if host == "other"},
    }


def test_small_host_has_lower_line_frequency_threshold(spark):
    rows = [
        (n, f"{generate_text(n, 60)}\n{FOOTER * (n % 100 < 6)}", host)
        for host, doc_ids in {"small": range(59), "larger": range(100, 160)}.items()
        for n in doc_ids
    ]
    flagged_df = evaluate_documents(make_documents(spark, rows)).filter(
        "size(removed_lines) > 0"
    )
    assert sorted(row.doc_id for row in flagged_df.collect()) == list(range(6))


def test_boilerplate_report_matches_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = Counter(
            connection.sql(queries_sql.TEXTS_WITHOUT_BOILERPLATE).fetchall()
        )
    assert (
        count_by_columns(queries.texts_without_boilerplate(spark, data_dir), "*")
        == expected
    )
    assert any(row[2] for row in expected)


def test_boilerplate_is_detected_per_host(spark, no_broadcasts):
    def make_host_rows(first_id, host, n_menu_pages, n_null_pages):
        texts = [f" Menu\r\npage {n}\n\nMenu" for n in range(n_menu_pages)] + [
            None
        ] * n_null_pages
        return [(first_id + n, text, host) for n, text in enumerate(texts)]

    rows = [*make_host_rows(0, None, 3, 3), (9, "Menu", None)]
    rows += [*make_host_rows(10, "half", 4, 4), *make_host_rows(20, "tiny", 3, 0)]
    docs = make_documents(spark, rows).selectExpr(
        "*", "CAST(length(text) AS long) AS n_chars"
    )
    cleaned_df = strip_boilerplate(docs, BoilerplateRule(max_ratio=0.5))
    changed_texts = {n: f"page {n}\n" for n in range(3)} | {9: ""}
    assert (
        collect_texts_by_id(cleaned_df)
        == {doc_id: text for doc_id, text, _ in rows} | changed_texts
    )
    assert cleaned_df.filter("n_chars <> length(text)").count() == 0


@pytest.mark.parametrize(("count_once", "left"), [(True, "an article"), (False, "")])
def test_duplicate_documents_are_optionally_counted_once(spark, count_once, left):
    docs = make_documents(spark, [(n, "an article") for n in range(10)])
    cleaned_df = strip_boilerplate(docs, BoilerplateRule(copies_count_once=count_once))
    assert count_by_columns(cleaned_df, "text") == {(left,): 10}


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    expected = Counter(
        (row[0], *compute_text_metrics(row[1])) for row in make_edge_case_rows()
    )
    assert (
        count_by_columns(evaluate_documents(docs), "doc_id", *METRIC_COLUMNS)
        == expected
    )
    filtered_df = filter_quality_documents(docs)
    cleaned_df = strip_boilerplate(docs, BoilerplateRule(min_pages=2))
    assert filtered_df.dtypes == cleaned_df.dtypes == docs.dtypes
    assert count_by_columns(filtered_df, "*") == count_by_columns(
        docs.filter("length(text) > 100"), "*"
    )
    assert count_by_columns(cleaned_df, "*") == count_by_columns(docs, "*")


def test_handles_empty_input(spark):
    assert filter_quality_documents(make_documents(spark, [])).collect() == []
    assert strip_boilerplate(make_documents(spark, [])).collect() == []
