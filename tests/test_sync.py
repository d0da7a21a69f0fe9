"""Tests for a single sync cycle and backlog processing on a small synthetic mailbox."""

import pytest

from sortroom.plans import sync
from sortroom.sources.models import ModelNotFoundError
from tests.helpers import (
    TOPICS,
    index_by_key,
    make_thread_document,
    make_email,
    make_fetch,
    label,
    label_names,
    make_message,
    new_run,
    seed,
    table,
    make_text_part,
)

UNREAD_INBOX_LABELS = ["INBOX", "UNREAD"]


@pytest.fixture
def fetches(spark, tmp_path):
    seed(
        tmp_path,
        emails=[make_email("manual", manual_category="By hand", ai_category="Old")],
        label_catalog=[label("1", "Keep")],
        mailbox=[
            make_message("new1", "new", UNREAD_INBOX_LABELS),
            make_message("new2", "new", None),
            make_message("manual", "manual", UNREAD_INBOX_LABELS),
            make_message("broken", "broken", UNREAD_INBOX_LABELS),
            make_message("read", "read", []),
            make_message("labeled", "labeled", ["1"]),
        ],
    )
    valid_document = make_thread_document(make_text_part(TOPICS["Trips"]))
    rows = [
        make_fetch(i, thread_id, valid_document)
        for i, thread_id in enumerate(["new", "manual", "read", "labeled"])
    ]
    return table(spark, "thread_fetches", [*rows, make_fetch(9, "broken", "{")])


def test_without_model_sync_applies_stored_categories_and_backlog_raises(
    workspace, fetches
):
    job = sync.sync_once(workspace, fetches, new_run())
    assert index_by_key(job.rows, "thread_id", "label_name") == {
        "new": None,
        "manual": "Old",
    }
    assert label_names(workspace)["manual"] == ["INBOX", "Old", "UNREAD"]
    with pytest.raises(ModelNotFoundError):
        sync.process_backlog(workspace, fetches, new_run())
