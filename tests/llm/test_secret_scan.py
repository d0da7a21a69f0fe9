"""Test secret detection against Python regular expressions and hand-computed ownership cases."""

import hashlib
import re
from collections import Counter, defaultdict

from sortroom.common.frames import create_local_dataframe
from sortroom.llm import queries
from sortroom.llm.secret_scan import PLACEHOLDER, find_secrets
from tests.llm.helpers import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    count_by_columns,
)

# All credentials in this file are fake test values.
ACCESS_KEY = "AKIA" + "Q7W8E9R0T1Y2U3I4"
HEX_KEY = "9f3a61c07be2d845"
OPAQUE_KEY = "Zq8Lm2Xv7Rt4Kp9Wn3Hy6Js1Gu"

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE_PATTERNS = {
    "assign": (f"(?ai){ASSIGNMENT_PATTERN}", 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
HEURISTIC_PATTERNS = {
    "url": (r"(?a)://[^\s/:@]+:([^\s/@]+)@", 1, 8),
    "opaque": ("[A-Za-z0-9+/_-]+", 0, 24),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_chars) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_chars
    ]
    return sorted(spans, key=lambda span: span[1])


def test_report_matches_brute_force(spark, data_dir, corpus):
    expected = Counter()
    for row in corpus:
        spans = find_reference_spans(row["text"])
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*s) for s in spans).encode()
        ).hexdigest()
        expected[
            row["doc_id"],
            *(sum(s[0] == kind for s in spans) for kind in BASE_PATTERNS),
            digest,
        ] += 1
    report = queries.secret_findings(spark, data_dir)
    assert count_by_columns(report, *report.columns[:5]) == expected
    assert report.filter("n_live > 0").count() > 0


def test_report_spans_and_verdicts_match_brute_force(spark, tmp_path, corpus):
    rows = [(row["doc_id"], row["text"], row["source"]) for row in corpus]
    rows += [(-n, f"{HEX_KEY} {OPAQUE_KEY[::-1]}", f"owner{n}") for n in (1, 2, 3)]
    rows += [(-10 - n, ACCESS_KEY, f"owner{n % 2}") for n in range(10)]
    rows.append(
        (-4, f"é {OPAQUE_KEY} db://admin:h7Tq92mZp@host token=changeme12345", None)
    )
    candidates = defaultdict(list)
    docs_by_secret = defaultdict(set)
    for doc_id, text, source in rows:
        for kind, (pattern, group, min_chars) in (
            BASE_PATTERNS | HEURISTIC_PATTERNS
        ).items():
            for match in re.finditer(pattern, text or ""):
                if len(match[group]) >= min_chars:
                    candidates[doc_id].append((kind, *match.span(), match[group]))
                    docs_by_secret[match[group]].add((source, doc_id))

    def classify_secret(secret):
        n_owners = len({source for source, _ in docs_by_secret[secret]})
        if n_owners >= 3 or (n_owners == 2 and len(docs_by_secret[secret]) >= 10):
            return "example"
        has_letters_and_digits = re.search("[A-Za-z]", secret) and re.search(
            "[0-9]", secret
        )
        is_random = (
            has_letters_and_digits
            and len(set(secret)) >= 7
            and not re.search(PLACEHOLDER, secret)
        )
        return "live" if is_random else "inert"

    expected = Counter()
    for doc_id, *_ in rows:
        classified = [
            (kind, f"{kind}:{start}:{end}", classify_secret(secret))
            for kind, start, end, secret in sorted(
                candidates[doc_id], key=lambda candidate: candidate[1]
            )
        ]
        findings = [
            (span, verdict)
            for kind, span, verdict in classified
            if kind in BASE_PATTERNS or verdict == "live"
        ]
        live_spans = ",".join(span for span, verdict in findings if verdict == "live")
        n_examples = sum(verdict == "example" for _, verdict in findings)
        expected[
            doc_id, ",".join(span for span, _ in findings), live_spans, n_examples
        ] += 1
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = queries.secret_findings(spark, str(tmp_path))
    assert (
        count_by_columns(report, "doc_id", "spans", "live_spans", "n_examples")
        == expected
    )


def test_spans_at_length_boundaries_and_with_non_bmp_characters(spark):
    texts = [
        f"𝒳é PassWord = '{HEX_KEY}' 𝒳 {ACCESS_KEY}",
        f"{HEX_KEY} {HEX_KEY[:15]} {ACCESS_KEY[:17]} {ACCESS_KEY[:18]}",
        'api_key":"abcdefghijk apikey: abcdefghijkl',
        "token=secret = abcdefghijklmnop",
        "toKen=abcdefghijklmnop".replace("K", "\u212a"),
        f"é {HEX_KEY}" * 20_000,
    ]
    rows = sorted(find_secrets(make_documents(spark, enumerate(texts))).collect())
    actual = [[(f.kind, f.start, f.end) for f in row.findings] for row in rows]
    assert actual == [find_reference_spans(text) for text in texts]


def test_ownership_separates_examples_from_live_credentials(spark, no_broadcasts):
    rows = [
        *((n, f"{HEX_KEY} {OPAQUE_KEY[::-1]}", "app", f"owner{n}") for n in range(3)),
        *(
            (10 + n, f"{ACCESS_KEY} {OPAQUE_KEY}", f"repo{n % 12}", "solo")
            for n in range(24)
        ),
        (50, "password=changeme12345 db://admin:h7Tq92mZp@host", "app", None),
    ]
    docs = create_local_dataframe(
        spark, rows + rows[:1], "doc_id long, text string, repo string, who string"
    )
    findings_by_doc = {
        row.doc_id: [
            (f.kind, f.n_repositories, f.n_owners, f.verdict) for f in row.findings
        ]
        for row in find_secrets(docs, "repo", "who").collect()
    }
    assert findings_by_doc[0] == [("hex", 3, 3, "example")]
    assert findings_by_doc[10] == [("access", 12, 1, "live"), ("opaque", 12, 1, "live")]
    assert findings_by_doc[50] == [("assign", 1, 1, "inert"), ("url", 1, 1, "live")]


def test_handles_edge_case_rows(spark):
    null_id_docs = make_documents(spark, [(None, HEX_KEY, None, None)] * 2)
    result = find_secrets(
        make_edge_case_documents(spark).unionByName(
            null_id_docs, allowMissingColumns=True
        )
    )
    expected = Counter((row[0], 0) for row in make_edge_case_rows()) + Counter(
        {(None, 1): 2}
    )
    assert (
        count_by_columns(result.selectExpr("doc_id", "size(findings)"), "*") == expected
    )


def test_handles_empty_input(spark):
    assert find_secrets(make_documents(spark, [])).collect() == []
