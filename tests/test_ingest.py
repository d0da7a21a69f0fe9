"""Tests for ingestion on small edge-case inputs. All documents and messages are synthetic."""

import json
import random
import time
from datetime import datetime

from sortroom.operators import archives, threads
from sortroom.plans import ingest
from sortroom.sources.thread_export import read_thread_export, write_thread_export
from tests import brute_force
from tests.helpers import (
    NOW,
    STORED_AT,
    write_archive,
    assert_same_rows,
    index_by_key,
    make_thread_document,
    make_email,
    make_fetch,
    load,
    make_message,
    new_run,
    seed,
    stopping_at,
    table,
    make_text_part,
)

HEX_KEY = "0123456789abcDEF"


def make_multipart(*parts):
    return {"mimeType": "multipart/mixed", "parts": list(parts)}


def make_fetches_df(spark, documents):
    rows = [
        make_fetch(fetch_id, key, text)
        for fetch_id, (key, text) in enumerate(documents.items())
    ]
    return table(spark, "thread_fetches", rows + rows)


def test_extracts_bodies_in_order_at_any_depth(spark):
    nested_part = make_text_part("deep")
    for _ in range(60):
        nested_part = make_multipart(None, nested_part)
    html_part = make_text_part("<p>a&amp;b</p> <b>c</b>", "text/html")
    cases = {
        "single": (make_text_part(" as  is\n"), ("plain", " as  is\n")),
        "deep": (
            make_multipart(nested_part, html_part, make_text_part("last")),
            ("plain", "deep\nlast"),
        ),
        "html": (
            make_multipart(html_part, make_text_part(""), html_part),
            ("html", "a&b c a&b c"),
        ),
        "hidden": (
            make_multipart(html_part | {"parts": [make_text_part("no")]}),
            ("html", "a&b c"),
        ),
        "no parts": (make_text_part("no") | {"parts": []}, ("none", "")),
        "null parts": (make_text_part("yes") | {"parts": None}, ("plain", "yes")),
        "untyped": (
            make_multipart({"parts": [make_text_part("yes")]}),
            ("plain", "yes"),
        ),
        "other case": (make_text_part("no", "TEXT/PLAIN"), ("none", "")),
        "only bad bytes": (
            make_multipart(make_text_part(b"\xff"), html_part),
            ("plain", ""),
        ),
        "cut": (
            make_multipart(make_text_part("a"), html_part | {"body": {"data": "YQ"}}),
            ("bad_data", None),
        ),
    }
    fetches_df = make_fetches_df(
        spark,
        {name: make_thread_document(payload) for name, (payload, _) in cases.items()},
    )
    assert index_by_key(
        threads.extract_payload_bodies(fetches_df), "thread_id", "body_source", "body"
    ) == {name: expected for name, (_, expected) in cases.items()}


def test_large_nested_body_is_not_truncated(spark, tmp_path):
    payload = make_multipart(make_multipart(make_text_part("x" * 16_000_000)))
    fetches_df = table(
        spark, "thread_fetches", [make_fetch(1, "a", make_thread_document(payload))]
    )
    write_thread_export(fetches_df, str(tmp_path / "export"))
    bodies_df = threads.extract_payload_bodies(
        read_thread_export(spark, str(tmp_path / "export"))
    )
    assert bodies_df.selectExpr("length(body)").collect() == [(16_000_000,)]


def test_random_mime_trees_match_recursive_reference(spark):
    rng = random.Random(3)

    def make_random_tree(depth):
        content = rng.choice(["", "a", "<b>é</b>&lt;", b"\xff", '["parts"]'])
        node = make_text_part(
            content, rng.choice(["text/plain", "text/html", "x", "x", None])
        )
        if rng.random() < 0.02:
            node["body"] = rng.choice([None, {"data": "cut"}])
        if depth and rng.random() < 0.8:
            node["parts"] = [
                make_random_tree(depth - 1) for _ in range(rng.randrange(4))
            ]
        return node

    payloads = {str(i): make_random_tree(6) for i in range(400)}
    fetches_df = make_fetches_df(
        spark,
        {name: make_thread_document(payload) for name, payload in payloads.items()},
    )
    assert index_by_key(
        threads.extract_payload_bodies(fetches_df), "thread_id", "body_source", "body"
    ) == {name: brute_force.extract_body(payload) for name, payload in payloads.items()}
    paths = (
        threads.flatten_mime_parts(fetches_df).select("fetch_id", "part_path").collect()
    )
    assert sorted(paths) == sorted(
        (int(name), ".".join(map(str, path)))
        for name, payload in payloads.items()
        for path, _, _ in brute_force.walk_mime_parts(payload)
    )


def test_parse_entries_handles_randomly_corrupted_messages(spark, small_data_dir):
    rng = random.Random(4)
    fuzz_tokens = b'\xff \x00 \x0c \r \n =? ?= " *0*= -- ; ='.split(b" ")
    corrupted_entries = []
    for entry in load(small_data_dir, "mbox_entries") * 20:
        raw = bytearray(entry["raw_message"])
        for _ in range(10):
            offset = rng.randrange(min(len(raw), 700))
            raw[offset : offset + rng.randrange(3)] = rng.choice(fuzz_tokens)
        corrupted_entries.append(
            entry | {"entry_id": len(corrupted_entries), "raw_message": bytes(raw)}
        )
    parsed_df = archives.parse_entries(table(spark, "mbox_entries", corrupted_entries))
    texts = index_by_key(parsed_df, "entry_id", "full_text")
    assert len(texts) == len(corrupted_entries) and None not in texts.values()


def test_flatten_mime_parts_includes_children_of_any_mime_type(spark):
    attachment = {"mimeType": "", "body": {"attachmentId": "x"}}
    payload = make_multipart(
        make_text_part("abc") | {"parts": [None, attachment]}, make_multipart()
    )
    parts_df = threads.flatten_mime_parts(
        make_fetches_df(spark, {"a": make_thread_document(payload), "b": "{}"})
    )
    columns = ("depth", "part_index", "mime_type", "data_length", "attachment_id")
    assert index_by_key(parts_df, "part_path", *columns) == {
        "0": (0, 0, "text/plain", 4, None),
        "0.0": (1, 0, "unknown", 0, None),
        "0.1": (1, 1, "", 0, "x"),
        "1": (0, 1, "multipart/mixed", 0, None),
    }


def test_ingests_valid_documents_and_quarantines_invalid(spark, workspace):
    invalid_documents = {
        "bad_json": make_thread_document({})[:-1],
        "no_messages": '{"error": {"code": 404}}',
        "no_payload": '{"messages": [null, {"payload": {}}]}',
        "bad_headers": json.dumps(
            {"messages": [{"payload": {"headers": [{"name": "To"}]}}]}
        ),
        "bad_data": make_thread_document(
            {"mimeType": "text/plain", "body": {"data": "Y"}}
        ),
    }
    valid_documents = {
        "bare": make_thread_document({}),
        "full": make_thread_document(
            make_text_part("hi"),
            subject="1",
            SUBJECT="2",
            From="",
            Date="2 Jan 24 10:00",
        ),
    }
    ingested_df = ingest.ingest_threads(
        workspace,
        make_fetches_df(spark, invalid_documents | valid_documents),
        new_run(),
    )
    assert index_by_key(ingested_df, "thread_id", "sent_at", "full_text") == {
        "bare": (
            datetime(2026, 1, 1),
            "Subject: No Subject\nSender: Unknown Sender\n\n",
        ),
        "full": (datetime(2024, 1, 2, 10), "Subject: 2\nSender: \n\nhi"),
    }
    assert index_by_key(
        workspace.quarantine.read(), "origin", "reason", "raw_content"
    ) == {reason: (reason, text.encode()) for reason, text in invalid_documents.items()}


def test_upsert_replaces_content_keeps_labels_and_is_idempotent(
    spark, workspace, tmp_path
):
    seed(
        tmp_path,
        emails=[make_email("a", raw_body="old", manual_category="M"), make_email("b")],
    )
    rows = [
        make_fetch(2, "a", make_thread_document({})),
        make_fetch(
            1, "a", make_thread_document(make_text_part("earlier")), fetched_at=NOW
        ),
        make_fetch(3, "a", "{"),
        make_fetch(4, "B", make_thread_document(make_text_part("new"))),
    ]
    fetches_df = table(spark, "thread_fetches", rows)
    upserted_df = ingest.upsert_threads(workspace, fetches_df, new_run()).rows
    columns = ("action", "raw_body", "manual_category", "created_at", "updated_at")
    assert index_by_key(upserted_df, "thread_id", *columns) == {
        "a": ("updated", "", "M", STORED_AT, NOW),
        "B": ("inserted", "new", None, NOW, NOW),
    }
    stored_df = workspace.emails.read()
    expected = index_by_key(upserted_df, "thread_id", *columns[1:]) | {
        "b": (None, None, STORED_AT, STORED_AT)
    }
    assert index_by_key(stored_df, "thread_id", *columns[1:]) == expected
    rerun_job = ingest.upsert_threads(workspace, fetches_df, new_run())
    assert rerun_job.counters == {"inserted": 0, "updated": 0}
    assert_same_rows(workspace.emails.read(), stored_df)


def test_upsert_ignores_stale_fetch_after_newer_no_op_fetch(spark, workspace):
    for fetch_id, text in ((5, "same"), (9, "same"), (7, "late")):
        fetches_df = table(
            spark,
            "thread_fetches",
            [make_fetch(fetch_id, "a", make_thread_document(make_text_part(text)))],
        )
        ingest.upsert_threads(workspace, fetches_df, new_run())
    assert index_by_key(workspace.emails.read(), "fetch_id", "raw_body") == {9: "same"}
    assert len(workspace.emails.rows.versions.current()) == 1


def test_backfill_uses_byte_length_and_does_not_require_headers(
    spark, workspace, tmp_path
):
    keys = [HEX_KEY, HEX_KEY[1:], HEX_KEY + "0", HEX_KEY + "1", HEX_KEY + "\n"]
    texts = ["x" * 99, None, "é" * 50, "", ""]
    seed(
        tmp_path,
        emails=[make_email(k, subject="S", full_text=t) for k, t in zip(keys, texts)],
    )
    headerless_document = json.dumps(
        {"messages": [{"payload": make_text_part("body")}]}
    )
    rows = [
        make_fetch(n, key, headerless_document) for n, key in enumerate(keys[:3])
    ] + [make_fetch(9, HEX_KEY, None)]
    job = ingest.backfill_text(
        workspace, table(spark, "thread_fetches", rows), new_run()
    )
    assert job.counters == {"skipped": 2, "no_document": 1, "enriched": 1}
    assert index_by_key(workspace.emails.read(), "thread_id", "full_text") == dict(
        zip(keys, ["Subject: S\nSender: \n\nbody", *texts[1:]])
    )


def test_import_deduplicates_to_last_message_in_first_archive(workspace, tmp_path):
    seed(tmp_path, emails=[make_email("<old>", full_text="stored")])
    archive_dir = tmp_path / "archives"
    write_archive(
        archive_dir / "B",
        ("<k>", "first"),
        ("<k>", "last"),
        ("<old>", "no"),
        ("", "no key"),
    )
    write_archive(
        archive_dir / "a", ("<k>", "later archive"), ("<K>", "a <b@example.com> c")
    )
    with stopping_at(workspace.emails):
        ingest.import_archives(workspace, str(archive_dir), new_run())
    job = ingest.import_archives(workspace, str(archive_dir), new_run())
    expected_counters = {
        "parsed": 5,
        "rejected": 1,
        "already_stored": 1,
        "new": 2,
        "skipped_files": 0,
    }
    assert job.counters == expected_counters
    assert (
        ingest.import_archives(workspace, str(archive_dir), new_run()).counters["new"]
        == 0
    )
    stored_texts = index_by_key(workspace.emails.read(), "thread_id", "full_text")
    assert stored_texts == {"<old>": "stored", "<k>": "last", "<K>": "a c"}
    quarantined = index_by_key(
        workspace.quarantine.read(), "origin", "record_id", "reason"
    )
    assert quarantined == {"B": (4, "no_message_id")}


def test_import_skips_and_counts_marker_files_and_partial_uploads(workspace, tmp_path):
    archive_dir = tmp_path / "archives"
    write_archive(archive_dir / "_old.mbox", ("<old>", "kept"))
    write_archive(archive_dir / "a.mbox._COPYING_", ("<k>", "first half"))
    write_archive(archive_dir / "_temporary" / "0" / "b.mbox", ("<b>", "first half"))
    (archive_dir / "_SUCCESS").touch()
    (archive_dir / ".DS_Store").write_bytes(b"\0\1Bud1\nFrom x\nMessage-ID: <junk>\n\n")
    job = ingest.import_archives(workspace, str(archive_dir), new_run())
    assert (job.counters["new"], job.counters["skipped_files"]) == (1, 4)
    write_archive(archive_dir / "a.mbox", ("<k>", "first half and second"))
    ingest.import_archives(workspace, str(archive_dir), new_run())
    stored_texts = index_by_key(workspace.emails.read(), "thread_id", "full_text")
    assert stored_texts == {"<old>": "kept", "<k>": "first half and second"}
    assert {version.kind for version in workspace.emails.rows.versions.committed()} == {
        "changes"
    }


def test_refresh_resumes_after_last_completed_stage(spark, workspace, tmp_path):
    unread_message = make_message("m", "t", ["INBOX", "UNREAD"])
    seed(
        tmp_path,
        emails=[make_email(HEX_KEY), make_email("z")],
        mailbox=[unread_message],
    )
    write_archive(tmp_path / "archives" / "a", ("<k>", "text"))
    fetches_df = make_fetches_df(
        spark,
        dict.fromkeys(
            ["t", "read", HEX_KEY], make_thread_document(make_text_part("hi"))
        ),
    )
    with stopping_at(workspace.emails, after_writes=2):
        ingest.refresh_store(
            workspace, str(tmp_path / "archives"), fetches_df, new_run("r")
        )
    job = ingest.refresh_store(
        workspace, str(tmp_path / "not read again"), fetches_df, new_run("r")
    )
    assert index_by_key(job.rows, "thread_id", "is_new", "last_stage") == {
        "<k>": (True, "import"),
        "t": (True, "upsert"),
        HEX_KEY: (False, "backfill"),
        "z": (False, "none"),
    }


def test_parse_fetches_ignores_malformed_messages_after_first(spark):
    (valid_message,) = json.loads(make_thread_document(make_text_part("hi")))[
        "messages"
    ]
    invalid_message = {"payload": {"headers": 3}}
    documents = [
        json.dumps({"messages": messages})
        for messages in (
            [valid_message, invalid_message, 7],
            [invalid_message, valid_message],
        )
    ]
    rows = [make_fetch(n, "a", document) for n, document in enumerate(documents)]
    parsed_df = threads.parse_fetches(table(spark, "thread_fetches", rows), new_run())
    results = index_by_key(parsed_df, "fetch_id", "body", "reject_reason")
    assert results == {0: ("hi", None), 1: (None, "bad_json")}


def test_wide_mime_tree_is_traversed_within_time_limit(spark):
    wide_document = make_thread_document(
        {"parts": [{"parts": [make_text_part("x") | {"headers": []}] * 20_000}]}
    )
    fetches_df = table(spark, "thread_fetches", [make_fetch(1, "a", wide_document)])
    start_time = time.perf_counter()
    assert threads.extract_payload_bodies(fetches_df).first().body == "\n".join(
        "x" * 20_000
    )
    assert threads.flatten_mime_parts(fetches_df).count() == 20_001
    assert time.perf_counter() - start_time < 30
