"""Tests for the change log of the four keyed jobs against a row-by-row diff of the store."""

import pytest

from sortroom.operators.changes import replay_changes
from sortroom.plans.change_log import update_and_publish
from sortroom.queries.teacher_sql import VALIDATED_RESULTS
from sortroom.schemas import EMAILS, TRACKED_COLUMNS
from sortroom.sources.mbox import write_mbox
from sortroom.sources.tables import read_table
from sortroom.workspace import Workspace
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    load,
    new_run,
    run_sql,
    stopping_after,
    stopping_at,
)

COLUMNS = (
    "job",
    "thread_id",
    "action",
    "changed_columns",
    "old_category",
    "new_category",
)


def compute_expected_changes(data_dir):
    store = brute_force.InMemoryEmailStore(load(data_dir, "emails"))
    fetches = load(data_dir, "thread_fetches")

    def merge_teacher_labels():
        results = run_sql(
            data_dir, f"FROM ({VALIDATED_RESULTS}) ORDER BY call_id, result_no"
        )
        for result in results.to_pylist():
            if result["verdict"] == "accepted" and result["thread_id"] in store.rows:
                label = {
                    "ai_category": result["category"],
                    "ai_confidence": result["confidence"],
                }
                store.rows[result["thread_id"]] |= label

    jobs = {
        "mbox_import": lambda: store.import_archives(load(data_dir, "mbox_entries")),
        "enrich_backfill": lambda: store.backfill(fetches),
        "emails_upsert": lambda: store.upsert(fetches),
        "teacher_replies_merge": merge_teacher_labels,
    }
    for job_name, run_job in jobs.items():
        snapshot = {key: dict(row) for key, row in store.rows.items()}
        run_job()
        for key, row in store.rows.items():
            old_row = snapshot.get(key, {})
            if changed_columns := sorted(
                name for name in TRACKED_COLUMNS if row[name] != old_row.get(name)
            ):
                action = "updated" if old_row else "inserted"
                categories = (old_row.get("ai_category"), row["ai_category"])
                yield dict(
                    zip(COLUMNS, (job_name, key, action, changed_columns, *categories))
                )


@pytest.fixture(scope="module")
def updated(spark, data_dir, tmp_path_factory):
    """Return a workspace whose update was interrupted and resumed twice, and its update function."""
    base_dir = tmp_path_factory.mktemp("update")
    workspace = Workspace(spark, str(base_dir / "workspace"), data_dir)
    write_mbox(read_table(spark, data_dir, "mbox_entries"), str(base_dir / "archives"))
    tables = [
        read_table(spark, data_dir, name)
        for name in ("thread_fetches", "teacher_calls")
    ]

    def run_update(run_id):
        return update_and_publish(
            workspace, str(base_dir / "archives"), *tables, new_run(run_id)
        )

    with stopping_at(workspace.change_log, after_writes=1):
        run_update("first")
    with stopping_after(workspace.change_log):
        run_update("first")
    run_update("first")
    return workspace, run_update


def test_changes_are_logged_exactly_once(updated, data_dir):
    workspace, run_update = updated
    expected = list(compute_expected_changes(data_dir))
    assert len({change["job"] for change in expected}) == 4
    assert_same_rows(workspace.change_log.read().select(*COLUMNS), expected)
    assert_same_rows(run_update("first").rows.select(*COLUMNS), expected)


def test_writes_only_emails_with_logged_changes(updated):
    workspace, run_update = updated
    steps = ("import", "backfill", "upsert", "merge-replies")
    written_dfs = (
        workspace.emails.rows_written_by(new_run(f"first.update.{step}"))
        for step in steps
    )
    assert [df.count() for df in written_dfs] == list(
        run_update("first").counters.values()
    )
    versions = [
        version
        for part in workspace.emails.parts
        for version in part.versions.current()
    ]
    assert {version.kind for version in versions} == {"changes"}


def test_replaying_change_log_on_seed_emails_reproduces_store(spark, updated, data_dir):
    workspace, _ = updated
    replayed_df = replay_changes(
        read_table(spark, data_dir, "emails"), workspace.change_log.read()
    )
    assert_same_rows(replayed_df, workspace.emails.read().select(EMAILS.names))
