"""Jobs that ingest mbox archives and thread documents into the email store."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.common.scratch import materialize, staged
from sortroom.operators import archives, merging, threads
from sortroom.operators.mailbox import filter_unread_inbox
from sortroom.plans.report import JobReport, count_where, report
from sortroom.run import Run
from sortroom.sources import mbox
from sortroom.sources.archive_files import list_archives
from sortroom.sources.stored_table import BatchKeys
from sortroom.workspace import Workspace


@contextmanager
def parsed_fetches(
    workspace: Workspace, fetches: DataFrame, run: Run
) -> Iterator[DataFrame]:
    """Parse and stage thread documents for a `with` block, quarantining invalid ones."""
    with staged(threads.parse_fetches(fetches, run)) as parsed:
        workspace.quarantine.upsert(
            threads.rejected_fetches(parsed), run.step("threads")
        )
        yield parsed


@contextmanager
def parsed_archives(
    workspace: Workspace, records: DataFrame, run: Run
) -> Iterator[DataFrame]:
    """Parse and stage mbox records for a `with` block, quarantining invalid ones."""
    with mbox.staged_entries(records) as entries, staged(
        archives.parse_entries(entries)
    ) as parsed:
        workspace.quarantine.upsert(
            archives.rejected_entries(parsed), run.step("archives")
        )
        yield parsed


def upsert_fetched_threads(
    workspace: Workspace, fetched: DataFrame, keys: BatchKeys, run: Run
) -> DataFrame:
    """Return the post-upsert email rows for the fetched threads, which must all be in `keys`.

    Threads are aligned with the store's buckets, so stored text is not shuffled at any batch size.
    """
    store = workspace.emails
    return merging.upsert_emails(store.read(keys), store.rows.aligned(fetched), run)


def upsert_inbox_threads(
    workspace: Workspace, parsed: DataFrame, run: Run
) -> DataFrame:
    """Return the post-upsert email rows for the unread inbox threads in `parsed`."""
    keys = workspace.mailbox.keys_in(parsed)
    unread = filter_unread_inbox(
        threads.latest_threads(parsed), workspace.mailbox.read(keys)
    )
    return upsert_fetched_threads(workspace, unread, keys, run)


def insert_new_messages(workspace: Workspace, parsed: DataFrame, run: Run) -> DataFrame:
    """Insert and return the archive messages with new keys, without rewriting the store."""
    new_messages = archives.select_new_messages(
        parsed, workspace.emails.look_up(parsed)
    )
    return workspace.emails.upsert(merging.as_new_emails(new_messages, run), run)


def ingest_threads(workspace: Workspace, fetches: DataFrame, run: Run) -> DataFrame:
    """Return one email row per valid fetch and quarantine the rest. The store is not modified."""
    parsed = materialize(threads.parse_fetches(fetches, run))
    workspace.quarantine.upsert(
        threads.rejected_fetches(parsed), run.step("ingest-threads")
    )
    return threads.accepted_fetches(parsed)


def ingest_entries(workspace: Workspace, entries: DataFrame, run: Run) -> DataFrame:
    """Return one email row per valid entry and quarantine the rest. The store is not modified."""
    parsed = materialize(archives.parse_entries(entries))
    workspace.quarantine.upsert(
        archives.rejected_entries(parsed), run.step("ingest-entries")
    )
    return archives.accepted_entries(parsed)


def validate_sources(
    workspace: Workspace, fetches: DataFrame, entries: DataFrame, run: Run
) -> JobReport:
    """Validate both raw sources and quarantine invalid records with their raw content."""
    run = run.step("validate")
    rejects = threads.rejected_fetches(threads.parse_fetches(fetches, run)).unionByName(
        archives.rejected_entries(archives.parse_entries(entries))
    )
    written = workspace.quarantine.upsert(rejects, run)
    source = F.col("source")
    return report(
        run,
        written,
        **count_where(written, threads=source == "thread", messages=source == "mbox")
    )


def import_archives(workspace: Workspace, path: str, run: Run) -> JobReport:
    """Insert messages with new keys from the mbox files at `path`. Reports the inserted emails.

    Marker files and incomplete uploads are skipped and counted as `skipped_files`.
    """
    run = run.step("import")
    listing = list_archives(workspace.spark, path)
    with parsed_archives(
        workspace, mbox.scan_records(workspace.spark, listing), run
    ) as parsed:
        written = insert_new_messages(workspace, parsed, run)
        reason = F.col("reject_reason")
        counters = count_where(
            parsed, parsed=reason.isNull(), rejected=reason.isNotNull()
        )
    n_new = written.count()
    counters |= {
        "already_stored": workspace.emails.rows.read().count() - n_new,
        "new": n_new,
    }
    return report(run, written, **counters, skipped_files=len(listing.skipped))


def upsert_threads(workspace: Workspace, fetches: DataFrame, run: Run) -> JobReport:
    """Upsert each thread's latest valid fetch. Reports the inserted and updated emails.

    If the content is unchanged, only the fetch id is written, so that stale fetches are ignored.
    """
    run, store = run.step("upsert"), workspace.emails
    with parsed_fetches(workspace, fetches, run) as parsed:
        latest = threads.latest_threads(parsed)
        keys = store.rows.keys_in(parsed)
        with staged(
            upsert_fetched_threads(workspace, latest, keys, run).filter("is_written")
        ) as merged:
            store.update_labels(
                merged.filter(~F.col("is_changed")), run.step("unchanged")
            )
            written = store.upsert(merged.filter("is_changed"), run)
    action = F.col("action")
    counters = count_where(
        written, inserted=action == "inserted", updated=action == "updated"
    )
    return report(run, written, **counters)


def backfill_text(workspace: Workspace, fetches: DataFrame, run: Run) -> JobReport:
    """Backfill short text from thread documents. Reports each short-text email with its `status`.

    Only short-text emails are read, and only those whose text changes are written.
    """
    run = run.step("backfill")
    store = workspace.emails
    bodies = threads.latest_bodies(threads.parse_fetches(fetches, run))
    attempted = materialize(merging.backfill_short_text(store.read_thin(), bodies, run))
    written = store.upsert(attempted.filter("is_changed"), run)
    # After a restart, emails written by the interrupted attempt may no longer have short text.
    results = written.unionByName(attempted.join(written, "thread_id", "left_anti"))
    by_status = {
        name: F.col("status") == name for name in ("skipped", "no_document", "enriched")
    }
    return report(run, results, **count_where(results, **by_status))


def refresh_store(
    workspace: Workspace, archive_path: str, fetches: DataFrame, run: Run
) -> JobReport:
    """Import archives, upsert the unread inbox threads, then backfill short text.

    Each stage commits only the rows that it wrote. Reports the full table with `is_new` and the
    `last_stage` that wrote each row.
    """
    run = run.step("refresh")
    emails = workspace.emails
    stages = {name: run.step(name) for name in ("import", "upsert", "backfill")}
    import_step, upsert_step, backfill_step = stages.values()

    if not emails.is_written_by(import_step):
        records = mbox.scan_records(
            workspace.spark, list_archives(workspace.spark, archive_path)
        )
        with parsed_archives(workspace, records, run) as parsed:
            insert_new_messages(workspace, parsed, import_step)
    if not emails.is_written_by(backfill_step):
        with parsed_fetches(workspace, fetches, run) as parsed:
            upserted = upsert_inbox_threads(workspace, parsed, upsert_step)
            emails.upsert(upserted.filter("is_written"), upsert_step)
            bodies = threads.latest_bodies(parsed)
            backfilled = merging.backfill_short_text(
                emails.read_thin(), bodies, backfill_step
            )
            emails.upsert(backfilled.filter("is_written"), backfill_step)

    def get_stage_name(run_id_col: str) -> Column:
        return F.coalesce(
            *(F.when(F.col(run_id_col) == s.id, name) for name, s in stages.items())
        )

    final = emails.read().withColumns(
        {
            "is_new": get_stage_name("inserted_by").isNotNull(),
            "last_stage": F.coalesce(get_stage_name("content_by"), F.lit("none")),
        }
    )
    counters = count_where(final, new="is_new", written=F.col("last_stage") != "none")
    return report(run, final, **counters)
