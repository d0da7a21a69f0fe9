"""A sync service that keeps the entire email store scored and backfills after a model outage.

Incoming emails are stored before the model is loaded, so a missing or corrupt model loses no data.
Normally a micro-batch scores and labels only its own threads. A backfill is needed after an
unsuccessful micro-batch, a restart, or an external write to the model or a table the service
depends on. The next micro-batch then rescores the store and labels every thread synced so far.
"""

from contextlib import AbstractContextManager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortroom.common.scaling import repartition_if_small
from sortroom.common.scratch import staged
from sortroom.operators.selection import is_unlabeled
from sortroom.plans.ingest import parsed_fetches, upsert_inbox_threads
from sortroom.plans.labeling import count_unlabeled_threads, label_threads
from sortroom.plans.sync import rescore_if_trained
from sortroom.plans.training import rescore_store
from sortroom.run import Run
from sortroom.sources.stored_table import BatchKeys
from sortroom.streaming.cycles import Outcome, Schedule, start_cycles
from sortroom.workspace import Workspace

COUNTERS = ("n_batch", "n_inserted", "n_unlabeled", "n_pending")

_SERVICE_NAME = "full-sync"


def start_full_sync(
    workspace: Workspace, fetches: DataFrame, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Run the equivalent of `sync_once` on all fetches so far in each cycle and log the outcome."""
    return start_cycles(
        workspace, _SERVICE_NAME, fetches, _FullSyncService(workspace).cycle, schedule
    )


def get_cycle_history(workspace: Workspace) -> DataFrame:
    """Return the `cycle_no`, `status`, `error_text` and counters of each cycle.

    The status is ok, no_model, failed, or idle if no thread has been synced yet. `n_batch` counts
    the threads synced so far and `n_inserted` the emails inserted by the cycle. `n_unlabeled` and
    `n_pending` count the emails left without a category and synced threads left without a label.
    """
    counter_columns = (
        F.try_element_at("counters", F.lit(name)).alias(name) for name in COUNTERS
    )
    cycles_df = workspace.cycle_log.read().filter(F.col("service") == _SERVICE_NAME)
    return cycles_df.select("cycle_no", "status", "error_text", *counter_columns)


class _FullSyncService:
    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._in_step_at: list[int] | None = None
        self._n_synced = 0

    def cycle(self, batch_df: DataFrame, run: Run) -> Outcome:
        email_store = self._workspace.emails
        synced_threads = self._workspace.synced_threads
        needs_backfill, self._in_step_at = self._in_step_at != self._versions(), None

        with parsed_fetches(self._workspace, batch_df, run) as parsed_df:
            upserted_df = email_store.upsert(
                upsert_inbox_threads(self._workspace, parsed_df, run), run
            )
        keys = synced_threads.keys_in(upserted_df)
        new_threads_df = synced_threads.upsert(
            keys.rows.join(synced_threads.read(keys), "thread_id", "left_anti"), run
        )
        if needs_backfill:
            keys = synced_threads.keys_in(synced_threads.read())
        self._n_synced = (
            keys.rows.count()
            if needs_backfill
            else self._n_synced + new_threads_df.count()
        )

        # A replay may have more work than the first attempt, so use a new run to redo these writes.
        new_run = Run(time=run.time)
        try:
            outcome = Outcome(self._score(keys, needs_backfill, upserted_df, new_run))
        except Exception as error:
            outcome = Outcome.of_error(error, run)

        with self._categories(keys) as categories_df:
            if outcome.status in ("ok", "no_model"):
                try:
                    label_threads(self._workspace, categories_df, new_run)
                except Exception as error:
                    outcome = Outcome.of_error(error, run)
            counts = (
                self._n_synced,
                upserted_df.filter(F.col("action") == "inserted").count(),
                (email_store.read() if needs_backfill else categories_df)
                .filter(is_unlabeled())
                .count(),
                count_unlabeled_threads(self._workspace, categories_df),
            )
        if outcome.status == "ok":
            self._in_step_at = self._versions()
        return replace(outcome, counters=dict(zip(COUNTERS, counts)))

    def _score(
        self, keys: BatchKeys, needs_backfill: bool, upserted_df: DataFrame, run: Run
    ) -> str:
        """Score the emails matching `keys`, or all emails in a backfill, and return the status."""
        workspace = self._workspace
        if not self._n_synced:
            return "idle"
        has_model = workspace.models.exists()
        if has_model and needs_backfill:
            rescore_store(workspace, run)
        elif has_model:
            emails_df = repartition_if_small(
                workspace.emails.read(keys), sized_like=upserted_df
            )
            workspace.emails.update_labels(
                rescore_if_trained(workspace, emails_df, run), run
            )
        return "ok" if has_model else "no_model"

    def _categories(self, keys: BatchKeys) -> AbstractContextManager[DataFrame]:
        emails_df = self._workspace.emails.read(keys)
        return staged(emails_df.select("thread_id", "ai_category", "manual_category"))

    def _versions(self) -> list[int]:
        workspace = self._workspace
        tables = (
            workspace.mailbox,
            workspace.label_catalog,
            workspace.sender_overrides,
        )
        dependencies = (workspace.models, *workspace.emails.parts, *tables)
        return [
            max((v.number for v in dependency.versions.current()), default=0)
            for dependency in dependencies
        ]
