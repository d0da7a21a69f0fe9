"""End-to-end jobs that ingest thread documents, score them and apply labels in the mailbox."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom import schemas
from sortroom.common.frames import create_local_dataframe
from sortroom.common.ranking import add_row_numbers
from sortroom.common.scaling import broadcast_if_small, repartition_if_small
from sortroom.common.scratch import materialize
from sortroom.functions.text import is_blank
from sortroom.operators import catalog, mailbox, scoring, threads
from sortroom.operators.classifier import TextClassifier
from sortroom.operators.overrides import SenderOverrides
from sortroom.operators.selection import is_manual
from sortroom.plans.ingest import (
    parsed_fetches,
    upsert_fetched_threads,
    upsert_inbox_threads,
)
from sortroom.plans.labeling import label_threads
from sortroom.plans.report import JobReport, count_where, report
from sortroom.plans.training import rescore_store
from sortroom.run import Run
from sortroom.sources.layout import get_bucket_sort_key
from sortroom.workspace import Workspace

logger = logging.getLogger(__name__)

THREADS_PER_BATCH = 500_000


def rescore_if_trained(workspace: Workspace, emails: DataFrame, run: Run) -> DataFrame:
    """Rescore the emails with the saved model, or return them unchanged if there is none."""
    if not _has_model(workspace):
        return emails
    overrides = SenderOverrides.from_table(workspace.sender_overrides.read())
    return scoring.rescore(emails, workspace.models.load(), overrides, run)


def add_sync_outcome(
    workspace: Workspace, synced: DataFrame, is_new: Column
) -> DataFrame:
    """Add `is_new`, `label_name` and `decided_by` (rule, model or kept) to the synced emails."""
    is_label_preserved = is_manual() | F.lit(not workspace.models.exists())
    return synced.withColumns(
        {
            "is_new": is_new,
            "decided_by": F.when(is_label_preserved, "kept").otherwise(
                scoring.decision_source()
            ),
            "label_name": catalog.machine_label_name(),
        }
    )


def sync_once(workspace: Workspace, fetches: DataFrame, run: Run) -> JobReport:
    """Upsert the unread inbox threads, rescore the entire store and label those threads.

    Reports the synced emails with `is_new`, `decided_by` and their assigned `label_name`.
    """
    run = run.step("sync")
    with parsed_fetches(workspace, fetches, run) as parsed:
        batch = workspace.emails.upsert(
            upsert_inbox_threads(workspace, parsed, run), run
        )
    is_new = F.col("action") == "inserted"
    counters = count_where(batch, synced=F.lit(True), new=is_new)
    labels = batch
    if _has_model(workspace):
        keys = broadcast_if_small(batch.select("thread_id"))
        labels = rescore_store(workspace, run.step("score")).join(
            keys, "thread_id", "left_semi"
        )
        labels = materialize(labels.select("thread_id", *schemas.LABEL_COLUMNS))
        batch = batch.drop(*schemas.LABEL_COLUMNS).join(labels, "thread_id")
    labeled = label_threads(workspace, labels, run)
    synced = add_sync_outcome(workspace, batch, is_new)
    return report(run, synced, **counters, messages_labeled=labeled.count())


def process_backlog(
    workspace: Workspace,
    fetches: DataFrame,
    run: Run,
    threads_per_batch: int = THREADS_PER_BATCH,
) -> JobReport:
    """Upsert, score and label every thread without a user label, even if it has a manual category.

    The backlog is snapshotted at the start and each thread is attempted once, so the job always
    terminates. Completed batches are recorded in the backlog ledger and skipped on restart.
    Reports one row per backlog thread.
    """
    run = run.step("backlog")
    model = workspace.models.load()
    overrides = SenderOverrides.from_table(workspace.sender_overrides.read())
    backlog = workspace.backlog.rows_written_by(run)
    if backlog is None:
        backlog = _write_backlog(workspace, fetches, threads_per_batch, run)

    n_batches = backlog.agg(F.max("batch_no")).first()[0] or 0
    for batch_no in range(1, n_batches + 1):
        step = run.step(str(batch_no))
        if not workspace.backlog_ledger.is_written_by(step):
            batch = backlog.filter(
                (F.col("batch_no") == batch_no) & F.isnotnull("fetch_id")
            )
            counters = _process_backlog_batch(
                workspace, batch, model, overrides, step
            ).counters
            entry = (run.id, batch_no, counters["fetched"], counters["labeled"])
            ledger_row = create_local_dataframe(
                workspace.spark, [entry], schemas.BACKLOG_LEDGER
            )
            workspace.backlog_ledger.upsert(ledger_row, step)
    return report(
        run,
        _get_backlog_outcomes(backlog, workspace.emails.read(), run),
        batches=n_batches,
    )


def _has_model(workspace: Workspace) -> bool:
    if not (is_trained := workspace.models.exists()):
        logger.warning(
            "No model has been trained yet, so stored categories stay as they are"
        )
    return is_trained


def _write_backlog(
    workspace: Workspace, fetches: DataFrame, threads_per_batch: int, run: Run
) -> DataFrame:
    """Write and return every backlog thread with its `batch_no` and latest content, if any.

    The table is partitioned by batch, and each batch covers a contiguous range of buckets, so it
    reads only its own partition here and its own buckets of the store and the mailbox.
    """
    unlabeled = mailbox.threads_without_user_labels(
        workspace.mailbox.read(), workspace.label_catalog.read()
    )
    sort_keys = [get_bucket_sort_key("thread_id"), "thread_id"]
    numbered = add_row_numbers(unlabeled.select("thread_id"), sort_keys, "place")
    batch_no = F.ceil(F.col("place") / threads_per_batch)
    batched = numbered.select("thread_id", batch_no.alias("batch_no"))
    with parsed_fetches(workspace, fetches, run) as parsed:
        backlog = batched.join(threads.latest_threads(parsed), "thread_id", "left")
        return workspace.backlog.replace(backlog, run)


def _process_backlog_batch(
    workspace: Workspace,
    batch: DataFrame,
    model: TextClassifier,
    overrides: SenderOverrides,
    run: Run,
) -> JobReport:
    merged = upsert_fetched_threads(
        workspace, batch, workspace.emails.rows.keys_in(batch), run
    )
    repartitioned = repartition_if_small(merged, sized_like=batch)
    scored = scoring.rescore(repartitioned, model, overrides, run, include_manual=True)
    written = workspace.emails.upsert(scored, run)
    label_threads(workspace, written, run)
    counters = count_where(
        written, fetched=F.lit(True), labeled=~is_blank("ai_category")
    )
    return report(run, written, **counters)


def _get_backlog_outcomes(backlog: DataFrame, emails: DataFrame, run: Run) -> DataFrame:
    was_attempted = F.col("was_tried")
    return (
        backlog.select("thread_id", F.isnotnull("fetch_id").alias("was_tried"))
        .join(emails, "thread_id", "left")
        .select(
            "thread_id",
            F.when(was_attempted, scoring.decision_source())
            .otherwise("skipped")
            .alias("decided_by"),
            F.col("inserted_by")
            .startswith(f"{run.id}.")
            .eqNullSafe(True)
            .alias("is_new"),
            "manual_category",
            F.when(was_attempted, F.col("ai_category")).alias("category"),
            F.when(was_attempted, F.col("ai_confidence")).alias("confidence"),
            (was_attempted & ~is_blank("ai_category")).alias("labeled"),
        )
    )
