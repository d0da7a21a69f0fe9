"""Helpers for building small test inputs and comparing results."""

import base64
import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from sortroom import schemas
from sortroom.operators.mailbox import with_label_names
from sortroom.run import Run

STOP_MESSAGE = "stopped by the test"
STORED_AT = datetime(2025, 1, 1, tzinfo=UTC)
NOW = datetime(2026, 1, 1, tzinfo=UTC)
OVERRIDES = [
    {"priority": 4, "pattern": "auctions", "category": "Shopping", "reserved": False},
    {"priority": 1, "pattern": "owner@example.com", "category": "Me", "reserved": True},
    {
        "priority": 2,
        "pattern": "partner@example.com",
        "category": "Partner",
        "reserved": True,
    },
    {"priority": 3, "pattern": "codehost", "category": "Work", "reserved": False},
]
TOPICS = {
    "Bank": "loan interest balance",
    "Trips": "flight hotel luggage",
    "Me": "diary memo idea",
}


def new_run(run_id=None):
    return Run(run_id, NOW) if run_id else Run(time=NOW)


@contextmanager
def settings(spark, changed):
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_at(stored_table, after_writes=0):
    """Inject a failure just before a commit to the table and assert that the block raises it."""
    with failing_at(stored_table, after_writes), pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        yield


@contextmanager
def failing_at(stored_table, after_writes=0):
    """Within the block, allow `after_writes` commits to the table and fail the rest."""
    allowed_writes = iter(range(after_writes))

    def commit_or_fail(commit, *args):
        if next(allowed_writes, None) is None:
            raise InterruptedError(STOP_MESSAGE)
        return commit(*args)

    with _intercept_commits(stored_table, commit_or_fail):
        yield


@contextmanager
def stopping_after(stored_table):
    """Inject a failure just after a commit to the table and assert that the block raises it."""

    def commit_then_fail(commit, *args):
        commit(*args)
        raise InterruptedError(STOP_MESSAGE)

    with _intercept_commits(stored_table, commit_then_fail), pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        yield


@contextmanager
def _intercept_commits(stored_table, around):
    with pytest.MonkeyPatch.context() as patch:
        for part in stored_table.parts:
            patch.setattr(
                part.versions, "commit", partial(around, part.versions.commit)
            )
        yield


@contextmanager
def unreadable(files):
    """Temporarily overwrite the files with zeros so that any job reading them fails."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    try:
        for file, content in contents.items():
            file.write_bytes(bytes(len(content)))
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)


def list_table_files(stored_table):
    """List the Parquet files in a table's current versions."""
    version_dirs = (
        Path(v.path.removeprefix("file:")) for v in stored_table.versions.current()
    )
    return [
        file for version_dir in version_dirs for file in version_dir.rglob("*.parquet")
    ]


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts using the named input schema. Omitted columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schemas.INPUT_TABLES[name]))


def table(spark, name, rows):
    return spark.createDataFrame(
        make_arrow_table(name, rows), schemas.INPUT_TABLES[name]
    )


def seed(data_dir, **tables):
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), Path(data_dir) / f"{name}.parquet")


def load(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def make_email(thread_id, **columns):
    return {
        "thread_id": thread_id,
        "created_at": STORED_AT,
        "updated_at": STORED_AT,
        **columns,
    }


def make_topical_emails():
    """Build labeled emails whose text uniquely identifies their category."""
    return [
        make_email(f"{category}{n}", full_text=text, ai_category=category)
        for category, text in TOPICS.items()
        for n in range(8)
    ]


def make_message(message_id, thread_id, label_ids):
    return {
        "message_id": message_id,
        "thread_id": thread_id,
        "label_ids": label_ids,
        "received_at": STORED_AT,
    }


def label(label_id, name, label_type="user"):
    return {"label_id": label_id, "label_name": name, "label_type": label_type}


def make_text_part(content, mime_type="text/plain"):
    raw = content if isinstance(content, bytes) else content.encode()
    return {
        "mimeType": mime_type,
        "body": {"data": base64.urlsafe_b64encode(raw).decode()},
    }


def make_thread_document(payload, **headers):
    header_list = [{"name": name, "value": value} for name, value in headers.items()]
    return json.dumps(
        {"messages": [{"snippet": "…", "payload": {"headers": header_list, **payload}}]}
    )


def make_fetch(fetch_id, thread_id, thread_json, fetched_at=STORED_AT):
    return {
        "fetch_id": fetch_id,
        "thread_id": thread_id,
        "fetched_at": fetched_at,
        "thread_json": thread_json,
    }


def write_archive(path, *messages):
    """Write an mbox file from (Message-ID, body) pairs."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"From x\nMessage-ID: {key}\n\n{body}\n\n" for key, body in messages)
    )


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def index_by_key(result, key, *columns):
    """Map a unique key to one column value, a tuple of values, or the whole row by default."""
    rows = collect_rows(result)
    assert len({row[key] for row in rows}) == len(rows)
    if len(columns) == 1:
        return {row[key]: row[columns[0]] for row in rows}
    return {
        row[key]: tuple(row[name] for name in columns) if columns else row
        for row in rows
    }


def label_names(workspace):
    labeled_df = with_label_names(
        workspace.mailbox.read(), workspace.label_catalog.read()
    )
    return index_by_key(labeled_df, "message_id", "label_names")


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_same_rows(actual, expected):
    """Assert rows match on the columns of `actual`, in any order. Floats use rel_tol=1e-9."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    assert len(actual) == len(expected)
    columns = list(actual[0]) if actual else []

    def sort_key(row):
        values = [row[name] for name in columns]
        return [
            repr(value) for value in values if not isinstance(value, float | datetime)
        ]

    for got, want in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        mismatches = {
            c: (got[c], want[c]) for c in columns if not _values_match(got[c], want[c])
        }
        assert not mismatches, f"in {got[columns[0]]!r}"


def assert_matches_sql(result_df, data_dir, query):
    actual = result_df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert [t.id for t in actual.schema.types] == [t.id for t in expected.schema.types]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected
