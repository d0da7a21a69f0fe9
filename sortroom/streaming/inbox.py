"""Streaming services that classify incoming unread inbox threads using a model or rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortroom.common.scaling import repartition_if_small
from sortroom.operators import mailbox, triage
from sortroom.operators.rule_matching import RuleList
from sortroom.plans.ingest import parsed_fetches, upsert_inbox_threads
from sortroom.plans.labeling import create_missing_labels, label_threads
from sortroom.plans.sync import rescore_if_trained, add_sync_outcome
from sortroom.run import Run
from sortroom.streaming.cycles import Schedule, start_cycles
from sortroom.workspace import Workspace

_SYNC_SERVICE_NAME = "sync"


def start_sync(
    workspace: Workspace, fetches: DataFrame, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Store, score and label incoming unread inbox threads, leaving them unread.

    Each micro-batch scores only its own threads, using the latest saved model. A thread whose
    fetch is a duplicate or stale is scored and labeled from its stored content.
    """

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        with parsed_fetches(workspace, batch_df, run) as parsed_df:
            to_score_df = repartition_if_small(
                upsert_inbox_threads(workspace, parsed_df, run), sized_like=parsed_df
            )
            written_df = workspace.emails.upsert(
                rescore_if_trained(workspace, to_score_df, run), run
            )
        label_threads(workspace, written_df, run)

    return start_cycles(workspace, _SYNC_SERVICE_NAME, fetches, process_batch, schedule)


def get_synced_emails(workspace: Workspace) -> DataFrame:
    """Return the emails whose content the sync service wrote, with `is_new` and `label_name`."""

    def is_written_by_sync(run_id_column: str) -> Column:
        return (
            F.col(run_id_column).startswith(f"{_SYNC_SERVICE_NAME}-").eqNullSafe(True)
        )

    synced_df = workspace.emails.read().filter(is_written_by_sync("content_by"))
    return add_sync_outcome(
        workspace, synced_df, is_new=is_written_by_sync("inserted_by")
    )


def start_triage(
    workspace: Workspace,
    fetches: DataFrame,
    rules: DataFrame,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Label each incoming unread inbox thread that matches a rule, and mark it as read.

    A thread is triaged once, based on its earliest matching fetch. Each micro-batch commits its
    decisions to the triage ledger before applying them, so a replay applies the same decisions.
    """
    rule_list = RuleList.from_table(rules)

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        with parsed_fetches(workspace, batch_df, run) as parsed_df:
            keys = workspace.mailbox.keys_in(parsed_df)
            messages_df = workspace.mailbox.read(keys)
            ledger_df = workspace.triage_ledger.read(keys)
            new_matches_df = triage.first_rule_matches(parsed_df, rule_list).join(
                ledger_df, "thread_id", "left_anti"
            )
            decisions_df = workspace.triage_ledger.upsert(
                triage.build_triage_decisions(new_matches_df, messages_df), run
            )
            labels_df = create_missing_labels(workspace, decisions_df, run)
            triaged_df = mailbox.add_labels(
                messages_df, decisions_df, labels_df
            ).filter("is_assigned")
            workspace.mailbox.upsert(mailbox.mark_read(triaged_df), run)

    return start_cycles(workspace, "triage", fetches, process_batch, schedule)
