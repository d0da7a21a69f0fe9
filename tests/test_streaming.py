"""Streaming query recovery after a mid-batch interruption and restart. All input is synthetic."""

import json
from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest

from sortroom.plans import upkeep
from sortroom.streaming import arrivals, inbox, monitoring, store
from sortroom.streaming.cycles import Schedule
from tests.helpers import (
    OVERRIDES,
    STOP_MESSAGE,
    STORED_AT,
    write_archive,
    make_arrow_table,
    index_by_key,
    make_thread_document,
    make_email,
    failing_at,
    make_fetch,
    label_names,
    make_message,
    seed,
    settings,
    stopping_after,
    stopping_at,
    table,
    make_text_part,
)


@pytest.fixture
def serve(spark, tmp_path):
    """Return a factory for callables that write an input file and run a query to completion."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def make_runner(start, workspace, table_name, **options):
        def run_batch(*rows):
            file_name = f"{len(list(input_dir.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(table_name, list(rows)), input_dir / file_name
            )
            stream_df = arrivals.read_table_stream(spark, str(input_dir), table_name)
            start(workspace, stream_df, **options).awaitTermination()

        return run_batch

    return make_runner


@pytest.fixture(autouse=True)
def little_state(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class WatchedFolder:
    """A streaming source directory. Each delivery adds a fetches file and two invalid files."""

    def __init__(self, spark, tmp_path):
        self._folder = tmp_path / "watched"
        self._numbers = count()
        self._folder.mkdir()
        self.fetches = arrivals.read_table_stream(
            spark, str(self._folder), "thread_fetches"
        )

    def deliver(self, *rows):
        staging_dir = self._folder.parent / f"delivery{next(self._numbers)}"
        staging_dir.mkdir()
        pq.write_table(
            make_arrow_table("thread_fetches", list(rows)),
            staging_dir / "fetches.parquet",
        )
        (staging_dir / "notes.txt").write_text("not a table")
        (staging_dir / "cut off.parquet").write_text("PAR1")
        staging_dir.rename(self._folder / staging_dir.name)


@contextmanager
def running(start):
    """Run a streaming query for the block, yielding a function that awaits the next micro-batch."""
    query = start(Schedule("50 milliseconds"))
    batch_ids = count()

    def await_batch():
        batch_id = next(batch_ids)
        while batch_id not in (
            p.batchId for p in query.recentProgress if "addBatch" in p.durationMs
        ):
            query.processAllAvailable()

    try:
        yield await_batch
    finally:
        query.stop()


def make_text_fetch(fetch_id, thread_id, text, **headers):
    return make_fetch(
        fetch_id, thread_id, make_thread_document(make_text_part(text), **headers)
    )


def test_late_fetch_does_not_overwrite_newer_record(spark, workspace, tmp_path):
    seed(
        tmp_path, emails=[make_email("a", manual_category="M"), make_email("untouched")]
    )
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    batches = [
        [make_text_fetch(5, "a", "newest"), make_text_fetch(1, "b", "first")],
        [
            make_text_fetch(4, "a", "late"),
            make_text_fetch(2, "b", "second"),
            make_fetch(6, "a", "{"),
        ],
        [make_text_fetch(1, "b", "first"), make_fetch(6, "a", "{")],
    ]
    for i, rows in enumerate(batches):
        lines = [
            json.dumps(row | {"fetched_at": STORED_AT.isoformat()}) for row in rows
        ]
        (export_dir / f"{i}.json").write_text("\n".join(lines))
    fetches_df = arrivals.read_thread_export_stream(
        spark, str(export_dir), files_per_cycle=1
    )
    with stopping_at(workspace.emails, after_writes=1):
        store.start_thread_upserts(workspace, fetches_df).awaitTermination()
    store.start_thread_upserts(workspace, fetches_df).awaitTermination()

    stored = index_by_key(
        workspace.emails.read(), "thread_id", "fetch_id", "raw_body", "manual_category"
    )
    assert stored == {
        "a": (5, "newest", "M"),
        "b": (2, "second", None),
        "untouched": (None,) * 3,
    }
    assert index_by_key(workspace.quarantine.read(), "record_id", "reason") == {
        6: "bad_json"
    }


def test_thread_is_triaged_once_by_first_matching_fetch(
    spark, serve, workspace, tmp_path
):
    unread_labels = ["INBOX", "UNREAD"]
    messages = [
        make_message("1", "a", unread_labels),
        make_message("2", "a", []),
        make_message("3", "b", unread_labels),
    ]
    seed(tmp_path, mailbox=messages)
    rule_rows = [
        {"priority": 1, "match_on": "sender", "pattern": "bank", "category": "Bank"},
        {"priority": 2, "match_on": "body", "pattern": "sale", "category": "Offers"},
    ]
    rules_df = table(spark, "triage_rules", rule_rows)
    run_batch = serve(inbox.start_triage, workspace, "thread_fetches", rules=rules_df)
    with stopping_at(workspace.mailbox):
        run_batch(
            make_text_fetch(1, "a", "hello"),
            make_text_fetch(2, "a", "SALE"),
            make_text_fetch(3, "a", "", From="bank"),
        )
    run_batch(
        make_text_fetch(4, "a", "", From="bank"),
        make_text_fetch(5, "b", "", Subject="sale"),
    )

    ledger_df = workspace.triage_ledger.read()
    assert index_by_key(ledger_df, *ledger_df.columns) == {
        "a": (2, 2, "AI/Offers", 2, 1)
    }
    assert label_names(workspace) == {
        "1": ["AI/Offers", "INBOX"],
        "2": ["AI/Offers"],
        "3": unread_labels,
    }


def test_prediction_merge_applies_corrections_and_keeps_highest_id(
    serve, workspace, tmp_path
):
    emails = [
        make_email("a"),
        make_email("b", ai_category="Old"),
        make_email("c", sender="CodeHost"),
    ]
    seed(tmp_path, emails=emails, sender_overrides=OVERRIDES)

    def make_prediction(prediction_id, thread_id, category):
        return {
            "prediction_id": prediction_id,
            "thread_id": thread_id,
            "category": category,
        }

    run_batch = serve(store.start_prediction_merges, workspace, "prediction_feed")
    with stopping_at(workspace.emails):
        run_batch(
            make_prediction(9, "a", "Me"),
            make_prediction(1, "b", "New"),
            make_prediction(2, None, "X"),
        )
    run_batch(
        make_prediction(3, "a", "Late"),
        make_prediction(4, "b", None),
        make_prediction(5, "c", "X"),
    )
    assert index_by_key(
        workspace.emails.read(), "thread_id", "ai_category", "decided_by"
    ) == {
        "a": ("Other/Review", "guard"),
        "b": (None, "model"),
        "c": ("Work", "rule"),
    }


def test_import_ledger_recovers_from_interruption_after_insert(
    spark, workspace, tmp_path
):
    seed(tmp_path, emails=[make_email("<old>")])
    archive_dir = tmp_path / "archives"
    write_archive(
        archive_dir / "a",
        ("<k>", "1"),
        ("<old>", "2"),
        ("<k>", "3"),
        ("", "4"),
        ("<old>", "5"),
    )
    with stopping_at(workspace.import_ledger):
        store.start_archive_imports(workspace, str(archive_dir)).awaitTermination()
    write_archive(archive_dir / "b", ("<k>", "6"), ("<new>", "7"))
    store.start_archive_imports(workspace, str(archive_dir)).awaitTermination()

    ledger_df = workspace.import_ledger.read()
    assert index_by_key(ledger_df, *ledger_df.columns) == {
        "a": (5, 1, 2, 1, 1),
        "b": (2, 0, 1, 1, 0),
    }
    stored = index_by_key(workspace.emails.read(), "thread_id", "full_text")
    assert stored == {"<old>": None, "<k>": "3", "<new>": "7"}


def test_archive_import_handles_unusual_file_names_and_skips_non_archives(
    workspace, tmp_path
):
    archive_dir = tmp_path / "archives"
    unusual_names = ["_old.mbox", "10:00.mbox", "plain.gz", "2023/.Sent"]
    for name in [*unusual_names, "a.mbox._COPYING_", "_temporary/0/b"]:
        write_archive(archive_dir / name, (f"<{name}>", "text"))
    (archive_dir / "_SUCCESS").touch()
    (archive_dir / ".DS_Store").write_bytes(b"\0\1Bud1")
    with running(
        partial(store.start_archive_imports, workspace, str(archive_dir))
    ) as await_batch:
        await_batch()
        write_archive(archive_dir / "_later", ("<later>", "text"))
        write_archive(tmp_path / "visible", ("<visible>", "text"))
        (tmp_path / "visible").rename(archive_dir / "visible")
        await_batch()
    store.start_archive_imports(workspace, str(archive_dir)).awaitTermination()
    imported = index_by_key(
        workspace.import_ledger.read(), "archive_name", "n_inserted"
    )
    assert imported == dict.fromkeys([*unusual_names, "_later", "visible"], 1)
    assert workspace.emails.read().count() == 6 and not workspace.cycle_log.exists()


def test_failed_batch_is_saved_and_retried_before_later_batches(
    spark, workspace, tmp_path
):
    seed(
        tmp_path, mailbox=[make_message(key, key, ["INBOX", "UNREAD"]) for key in "abc"]
    )
    rule_rows = [
        {"priority": priority, "match_on": "body", "pattern": word, "category": word}
        for priority, word in enumerate(["early", "late"])
    ]
    source = WatchedFolder(spark, tmp_path)
    rules_df = table(spark, "triage_rules", rule_rows)
    start = partial(inbox.start_triage, workspace, source.fetches, rules_df)
    with running(start) as await_batch:
        with failing_at(workspace.triage_ledger):
            source.deliver(make_text_fetch(1, "a", "early"))
            await_batch()
        source.deliver(make_text_fetch(2, "a", "late"), make_text_fetch(3, "b", "late"))
        await_batch()
        with failing_at(workspace.mailbox):
            source.deliver(make_text_fetch(4, "c", "early"))
            await_batch()
    assert "UNREAD" in label_names(workspace)["c"]
    start().awaitTermination()

    expected = {"a": "AI/early", "b": "AI/late", "c": "AI/early"}
    assert label_names(workspace) == {
        key: [name, "INBOX"] for key, name in expected.items()
    }
    log = index_by_key(workspace.cycle_log.read(), "cycle_no", "status", "error_text")
    assert log == dict.fromkeys([1, 3], ("failed", f"InterruptedError: {STOP_MESSAGE}"))
    *old_versions, _ = workspace.parked_batches("triage").committed()
    assert {version.path for version in old_versions} <= set(
        upkeep.list_superseded_folders(workspace)
    )


def test_sender_rule_is_retracted_and_republished(serve, workspace):
    def make_sender_emails(thread_ids, category):
        return [
            make_email(thread_id, sender="s", ai_category=category)
            for thread_id in thread_ids
        ]

    def read_sender_rules():
        return index_by_key(
            workspace.sender_rules.read(), "sender", "n_emails", "n_total"
        )

    run_batch = serve(
        monitoring.start_sender_rules, workspace, "emails", may_repeat=True
    )
    run_batch(*make_sender_emails("abc", "A"))
    assert read_sender_rules() == {"s": (3, 3)}
    run_batch(*make_sender_emails("cd", "A"), *make_sender_emails("e", "B"))
    assert read_sender_rules() == {}
    with stopping_after(workspace.sender_rules):
        run_batch(*make_sender_emails("f", "A"))
    run_batch(*make_sender_emails("fg", "A"))
    assert read_sender_rules() == {"s": (6, 7)}


def test_sync_counters_deduplicate_fetches_across_batches_and_replays(
    serve, workspace, tmp_path
):
    seed(tmp_path, emails=[make_email("stored")])
    dated_fetch = make_text_fetch(1, "stored", "hi", Date="2 Jan 2024 10:00")
    late_fetch = make_fetch(3, "stored", None, STORED_AT - timedelta(seconds=1))
    run_batch = serve(monitoring.start_sync_counters, workspace, "thread_fetches")
    with stopping_after(workspace.sync_counters):
        run_batch(dated_fetch, dated_fetch, make_text_fetch(2, "new", "hi"))
    run_batch(dated_fetch, late_fetch)
    counters_df = workspace.sync_counters.read()
    assert index_by_key(counters_df, *counters_df.columns) == {
        date(2025, 1, 1): (2, 2, 0, 1, 1),
        date(2024, 12, 31): (1, 0, 1, 0, 0),
    }
