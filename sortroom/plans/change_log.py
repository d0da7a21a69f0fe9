"""Update the email store from all sources and publish each job's changes to the change log."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from sortroom.operators.changes import build_change_log
from sortroom.plans import ingest, teaching
from sortroom.plans.report import JobReport, report
from sortroom.run import Run
from sortroom.workspace import Workspace


def update_and_publish(
    workspace: Workspace,
    archive_path: str,
    fetches: DataFrame,
    calls: DataFrame,
    run: Run,
) -> JobReport:
    """Import archives, backfill, upsert threads and merge the teacher's answers, in that order.

    Each job writes only inserted or changed emails, which are then published to the change log
    with their new values. A restart skips jobs that are already logged. A job that committed but
    was not yet logged reports the same rows again, so each change is logged exactly once.
    Reports this run's change log entries.
    """
    run = run.step("update")
    change_log = workspace.change_log
    jobs = {
        "mbox_import": partial(ingest.import_archives, workspace, archive_path),
        "enrich_backfill": partial(ingest.backfill_text, workspace, fetches),
        "emails_upsert": partial(ingest.upsert_threads, workspace, fetches),
        "teacher_replies_merge": partial(
            teaching.merge_replies, workspace, calls, only_changes=True
        ),
    }
    published = {}
    for name, job in jobs.items():
        published[name] = change_log.rows_written_by(run.step(name))
        if published[name] is None:
            changes = build_change_log(
                job(run).rows, name, change_log.versions.last_number() + 1, run
            )
            published[name] = change_log.upsert(changes, run.step(name))
    counters = {name: changes.count() for name, changes in published.items()}
    return report(
        run, reduce(lambda acc, df: acc.union(df), published.values()), **counters
    )
