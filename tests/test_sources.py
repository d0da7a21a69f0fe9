"""Test readers, writers and stored tables. All messages are synthetic."""

import gzip
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sortroom import schemas
from sortroom.common import filesystem, scratch
from sortroom.common.frames import create_local_dataframe
from sortroom.operators import threads
from sortroom.plans import upkeep
from sortroom.run import Run
from sortroom.sources import mbox, thread_export
from sortroom.sources.layout import TableLayout, BucketSizing
from sortroom.sources.stored_table import ConcurrentWriteError, StoredTable
from sortroom.sources.tables import read_emails, read_table
from tests.helpers import (
    STORED_AT,
    write_archive,
    index_by_key,
    make_thread_document,
    make_fetch,
    make_message,
    new_run,
    collect_rows,
    seed,
    settings,
    table,
    make_text_part,
)

KEY_VALUE_SCHEMA = "key string, value int"
EDGE_CASE_FILENAMES = [
    *("_old.mbox", ".Sent", "a.mbox.gz", "2024-01-01T10:00.mbox", "_100%+ [é]"),
    *("2023/Inbox", "2024/Inbox", ".hidden/Inbox"),
]


@pytest.fixture(params=["plain", "partitioned", "bucketed"])
def stored(spark, tmp_path, request):
    return StoredTable(
        spark,
        str(tmp_path / "Ann's table [1]"),
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        ["key"],
        max_change_sets=3,
        layout=TableLayout("key", stays_in_joins=request.param == "bucketed"),
        sizing=BucketSizing(min_buckets=1 if request.param == "plain" else 4),
    )


def make_key_value_df(spark, **values):
    return create_local_dataframe(spark, list(values.items()), KEY_VALUE_SCHEMA)


def test_missing_store_reads_as_empty(spark, tmp_path):
    emails_df = read_emails(spark, str(tmp_path))
    assert (emails_df.schema, emails_df.count()) == (schemas.EMAILS, 0)


def test_label_columns_missing_from_old_files_are_null(spark, tmp_path):
    pq.write_table(
        pa.table({"thread_id": ["a"], "sender": [""]}), tmp_path / "emails.parquet"
    )
    emails_df = read_emails(spark, str(tmp_path))
    assert index_by_key(emails_df, "thread_id", "sender", "manual_category") == {
        "a": ("", None)
    }


def test_last_write_wins_across_compactions(spark, stored):
    stored.replace(make_key_value_df(spark, a=1, b=1, c=1), Run())
    snapshot_df = stored.read()
    for changes in ({"b": 2, "d": 2}, {"b": None}, {"d": 3}, {"d": 5}, {"d": 4}):
        stored.upsert(make_key_value_df(spark, **changes), Run())
    assert index_by_key(stored.read(), "key", "value") == {
        "a": 1,
        "b": None,
        "c": 1,
        "d": 4,
    }
    assert len(stored.versions.current()) == 3
    assert index_by_key(snapshot_df, "key", "value") == {"a": 1, "b": 1, "c": 1}


def test_many_small_commits_never_rewrite_the_whole_table(spark, stored):
    stored.replace(make_key_value_df(spark, old=0), Run())
    for i in range(20):
        stored.upsert(make_key_value_df(spark, **{f"k{i}": i}), Run())
    history = stored.versions.committed()
    assert [version.kind for version in history].count("whole") == 1
    assert (
        sum(
            pq.read_table(version.path.removeprefix("file:")).num_rows
            for version in history
        )
        < 80
    )
    reopened = StoredTable(spark, stored.versions.path, stored.schema, stored.key)
    assert len(reopened.versions.current()) <= 4
    assert index_by_key(reopened.read(), "key", "value") == {"old": 0} | {
        f"k{n}": n for n in range(20)
    }


def test_empty_change_set_is_committed_but_never_read(spark, stored):
    stored.upsert(make_key_value_df(spark), new_run("empty"))
    assert stored.is_written_by(new_run("empty")) and stored.versions.current() == []


def test_version_history_is_listed_only_once(spark, stored, monkeypatch):
    stored.replace(make_key_value_df(spark, a=1), Run())
    listed_paths, find = [], filesystem.find
    monkeypatch.setattr(
        filesystem, "find", lambda *args: listed_paths.append(args[1]) or find(*args)
    )
    stored.upsert(stored.read(), Run())
    assert set(listed_paths) == {f"{stored.versions.path}/v000000002"}


def test_table_maintenance_preserves_rows_and_superseded_folders(
    spark, workspace, tmp_path
):
    for key in "ab":
        workspace.mailbox.upsert(
            table(spark, "mailbox", [make_message(key, "t", [])]), Run()
        )
    assert upkeep.list_superseded_folders(workspace) == []
    assert upkeep.compact_tables(workspace, Run()) == ["mailbox"]
    superseded = upkeep.list_superseded_folders(workspace)
    assert len(superseded) == 2 and all(
        filesystem.exists(spark, folder) for folder in superseded
    )
    upkeep.export_tables(workspace, str(tmp_path / "export"))
    exported_df = read_table(spark, str(tmp_path / "export"), "mailbox")
    assert index_by_key(exported_df, "message_id", "received_at") == {
        "a": STORED_AT,
        "b": STORED_AT,
    }


def test_load_table_rejects_duplicate_keys(workspace, tmp_path):
    input_dir = tmp_path / "edited"
    input_dir.mkdir()
    path = str(input_dir / "stop_words.parquet")
    seed(input_dir, stop_words=[{"word": "the"}])
    upkeep.load_table(workspace, "stop_words", path, Run())
    seed(input_dir, stop_words=[{"word": "of"}] * 2)
    with pytest.raises(ValueError, match="repeated"):
        upkeep.load_table(workspace, "stop_words", path, Run())
    assert workspace.stop_words.read().collect() == [("the",)]


def test_upsert_is_idempotent_per_run(spark, stored):
    stored.upsert(make_key_value_df(spark, a=1), new_run("same"))
    retry_df = stored.upsert(make_key_value_df(spark, a=2), new_run("same"))
    assert (
        index_by_key(retry_df, "key", "value")
        == index_by_key(stored.read(), "key", "value")
        == {"a": 1}
    )


def test_failed_write_preserves_previous_version(spark, stored):
    stored.replace(make_key_value_df(spark, a=1), Run())
    failing_df = spark.range(4).select(
        F.col("id").cast("string").alias("key"),
        F.when(F.col("id") < 3, 0).otherwise(F.raise_error("stopped")).alias("value"),
    )
    with pytest.raises(PySparkException, match="stopped"):
        stored.replace(failing_df, new_run("retried"))
    assert index_by_key(stored.read(), "key", "value") == {"a": 1}
    stored.replace(make_key_value_df(spark, b=2), new_run("retried"))
    assert index_by_key(stored.read(), "key", "value") == {"b": 2}


def test_write_from_stale_snapshot_is_rejected(spark, stored):
    concurrent_writer = StoredTable(
        spark, stored.versions.path, stored.schema, stored.key
    )
    stale_df = stored.read()
    concurrent_writer.upsert(make_key_value_df(spark, a=1), Run())
    with pytest.raises(ConcurrentWriteError):
        stored.replace(stale_df, Run())
    assert index_by_key(stored.compact(Run()), "key", "value") == {"a": 1}


def test_write_rejects_schema_mismatch(spark, stored):
    with pytest.raises(ValueError, match="value"):
        stored.replace(make_key_value_df(spark, a=1).drop("value"), Run())


def test_staged_files_use_application_folder_and_are_deleted_on_exit(spark):
    with scratch.staged(make_key_value_df(spark, a=1)) as staged_df:
        (path,) = staged_df.inputFiles()
        assert scratch.get_application_folder(spark).removeprefix("file:") in path
    assert not filesystem.exists(spark, path)


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        filesystem.ManagedFolder(spark, str(tmp_path))


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_mbox_round_trip_preserves_messages(spark, tmp_path, split_bytes):
    rng = random.Random(2)
    lines = [b"\n", b"\r\n", b"From: a\n", b">From b\n", b"From\n", b"\xff\xfe\x00\n"]
    lines.append(b"longer than a split " * 12 + b"\n")
    archives = {
        name: [b"".join(rng.choices(lines, k=rng.randint(1, 4))) for _ in range(size)]
        for name, size in {"big.mbox": 60, "a+b 100%é.mbox": 3, "one": 1}.items()
    }
    entries = [
        {"entry_id": 1000 * i + len(name), "archive_name": name, "raw_message": raw}
        for name, messages in archives.items()
        for i, raw in enumerate(messages)
    ]
    rng.shuffle(entries)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        spark, no_coalesce_conf | {"spark.sql.files.maxPartitionBytes": split_bytes}
    ):
        assert (
            mbox.write_mbox(table(spark, "mbox_entries", entries), str(tmp_path)) == 3
        )
        actual = collect_rows(mbox.read_mbox(spark, str(tmp_path)))
    assert {path.name for path in tmp_path.iterdir()} == set(archives)
    assert sorted(
        (r["archive_name"], r["entry_id"], r["raw_message"]) for r in actual
    ) == sorted(
        (name, i, raw)
        for name, messages in archives.items()
        for i, raw in enumerate(messages, 1)
    )


@pytest.mark.parametrize("names", [EDGE_CASE_FILENAMES, ["_alone"]])
def test_mbox_round_trip_handles_edge_case_filenames(spark, tmp_path, names):
    for name in names:
        write_archive(tmp_path / "in put" / name, ("<k>", name))
    entries_df = mbox.read_mbox(spark, str(tmp_path / "in put"))
    expected = {name: f"Message-ID: <k>\n\n{name}\n".encode() for name in names}
    assert index_by_key(entries_df, "archive_name", "raw_message") == expected

    mbox.write_mbox(entries_df, str(tmp_path / "output"))
    reloaded_df = mbox.read_mbox(spark, str(tmp_path / "output"))
    assert index_by_key(reloaded_df, "archive_name", "raw_message") == expected


@pytest.mark.parametrize("name", ["packed.gz", ".Sent"])
def test_read_mbox_accepts_single_file_path(spark, tmp_path, name):
    content = b"From x\nA: 1\n\n"
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith("gz") else content
    )
    entries_df = mbox.read_mbox(spark, str(tmp_path / name))
    assert index_by_key(entries_df, "archive_name", "raw_message") == {name: b"A: 1\n"}


def test_read_mbox_tolerates_preamble_and_missing_trailing_blank_line(spark, tmp_path):
    (tmp_path / "odd").write_bytes(b"junk\nFrom \xe9\xe9 x\nA: 1\n\nFrom y\nA: 2\n")
    (tmp_path / "empty").write_bytes(b"")
    entries_df = mbox.read_mbox(spark, str(tmp_path))
    assert index_by_key(entries_df, "entry_id", "raw_message") == {
        1: b"A: 1\n",
        2: b"A: 2\n",
    }


def test_malformed_export_line_is_rejected_without_affecting_others(spark, tmp_path):
    fetches = [
        make_fetch(1, "a", make_thread_document(make_text_part("hi\n😀"))),
        make_fetch(2, "b", None),
    ]
    folder = tmp_path / "export"
    thread_export.write_thread_export(
        table(spark, "thread_fetches", fetches), str(folder)
    )
    assert index_by_key(
        thread_export.read_thread_export(spark, str(folder)), "fetch_id"
    ) == {fetch["fetch_id"]: fetch for fetch in fetches}
    (folder / "cut.json").write_text('{"fetch_id": 3, "thread_id": "c", "thread_js')
    parsed_df = threads.parse_fetches(
        thread_export.read_thread_export(spark, str(folder)), new_run()
    )
    assert index_by_key(
        threads.rejected_fetches(parsed_df), "reason", "raw_content"
    ) == {
        "bad_json": None,
        "no_key": b'{"fetch_id": 3, "thread_id": "c", "thread_js',
    }
