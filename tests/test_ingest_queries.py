"""Test the ingest queries on the sample mailbox against a pure Python reference."""

import pytest

from sortroom.queries import ingest, store
from tests import brute_force
from tests.helpers import assert_same_rows, load


@pytest.fixture(scope="module")
def fetches(data_dir):
    return brute_force.parse_fetches(load(data_dir, "thread_fetches"))


@pytest.fixture(scope="module")
def entries(data_dir):
    return [brute_force.parse_entry(entry) for entry in load(data_dir, "mbox_entries")]


@pytest.fixture
def stored(data_dir):
    return brute_force.InMemoryEmailStore(load(data_dir, "emails"))


@pytest.mark.parametrize("query", [ingest.header_fields, ingest.date_normalize])
def test_headers_and_dates(spark, data_dir, fetches, query):
    assert_same_rows(
        query(spark, data_dir), [row for row in fetches if "subject" in row]
    )


def test_payload_bodies(spark, data_dir, fetches):
    with_payload = [row for row in fetches if "payload" in row]
    assert_same_rows(ingest.payload_body(spark, data_dir), with_payload)


def test_mime_part_inventory(spark, data_dir, fetches):
    expected = [
        {
            "fetch_id": row["fetch_id"],
            "part_path": ".".join(map(str, path)),
            "depth": len(path) - 1,
            "part_index": path[-1],
            "mime_type": (
                "unknown" if part.get("mimeType") is None else part["mimeType"]
            ),
            "data_length": len((part.get("body") or {}).get("data") or ""),
            "attachment_id": (part.get("body") or {}).get("attachmentId"),
        }
        for row in fetches
        for path, part, _ in brute_force.walk_mime_parts(row.get("payload", {}))
    ]
    assert_same_rows(ingest.mime_part_inventory(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query", [ingest.header_decode, ingest.mime_bodies, ingest.text_fields]
)
def test_parses_every_mbox_entry(spark, data_dir, entries, query):
    assert_same_rows(query(spark, data_dir), entries)


def test_html_to_text(spark, data_dir, entries):
    expected = [
        {
            "entry_id": row["entry_id"],
            "thread_text": brute_force.thread_text(row["html_body"]),
            "archive_text": brute_force.archive_text(row["html_body"]),
        }
        for row in entries
        if row["html_body"]
    ]
    assert_same_rows(ingest.html_to_text(spark, data_dir), expected)


def test_mbox_ingest_returns_accepted_entries(spark, data_dir, entries):
    accepted = [row for row in entries if not row["reason"]]
    assert_same_rows(ingest.mbox_ingest(spark, data_dir), accepted)


def test_reports_rejected_records_from_both_sources(spark, data_dir, fetches, entries):
    sources = [
        ("thread", fetches, "fetch_id", "thread_id"),
        ("mbox", entries, "entry_id", "archive_name"),
    ]
    expected = [
        {
            "source": source,
            "record_id": row[key],
            "origin": row[origin],
            "reason": row["reason"],
        }
        for source, rows, key, origin in sources
        for row in rows
        if row["reason"]
    ]
    assert_same_rows(ingest.ingest_rejects(spark, data_dir), expected)


def test_import_preview(spark, data_dir, entries, stored):
    stored.import_archives(entries)
    new_rows = [row for row in stored.rows.values() if row["is_new"]]
    assert_same_rows(ingest.import_new_only(spark, data_dir).drop("entry_id"), new_rows)


def test_upsert(spark, data_dir, fetches, stored):
    stored.upsert(fetches)
    assert_same_rows(ingest.emails_upsert(spark, data_dir), stored.rows.values())


def test_backfill(spark, data_dir, fetches, stored):
    assert_same_rows(ingest.enrich_backfill(spark, data_dir), stored.backfill(fetches))
