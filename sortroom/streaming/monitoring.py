"""Streaming services that incrementally maintain small summary tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sortroom.operators import fetch_counters, rule_mining, threads
from sortroom.run import Run
from sortroom.streaming.cycles import Schedule, start_cycles
from sortroom.workspace import Workspace


def start_sender_rules(
    workspace: Workspace,
    emails: DataFrame,
    schedule: Schedule = Schedule(),
    may_repeat: bool = False,
) -> StreamingQuery:
    """Publish sender rules mined from all emails seen so far after each micro-batch.

    Spark's state store holds one count per sender and category, so old emails are never reread.
    A micro-batch re-evaluates only the senders whose counts changed, then ranks the stored table
    of pure senders. Set `may_repeat` to deduplicate the input, which also keeps every key in state.
    """
    if may_repeat:
        projected_df = emails.select(
            "thread_id", "sender", "ai_category", "manual_category"
        )
        emails = projected_df.dropDuplicates(["thread_id"])

    def process_batch(updated_counts_df: DataFrame, run: Run) -> None:
        if workspace.sender_counts.is_written_by(run):
            # Spark commits a micro-batch's state only if the batch is evaluated, even on replay.
            updated_counts_df.write.format("noop").mode("append").save()
        upserted_df = workspace.sender_counts.upsert(updated_counts_df, run)
        current_pure_df = rule_mining.pure_senders(
            workspace.sender_counts.look_up(upserted_df)
        )
        # Senders that are no longer pure are overwritten with a tombstone (null category).
        previous_pure_df = (
            workspace.pure_senders.look_up(upserted_df).dropna().select("sender")
        )
        workspace.pure_senders.upsert(
            current_pure_df.join(previous_pure_df, "sender", "full"), run
        )
        ranked_df = rule_mining.rank_pure_senders(
            workspace.pure_senders.read().dropna()
        )
        workspace.sender_rules.replace(ranked_df, run)

    counts_df = rule_mining.count_senders(emails)
    return start_cycles(
        workspace, "sender-rules", counts_df, process_batch, schedule, "update"
    )


def start_sync_counters(
    workspace: Workspace, fetches: DataFrame, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Count incoming fetches per UTC day: total, parsed, rejected, invalid date and not yet stored.

    Each micro-batch records its new fetches in the fetch ledger and adds only those to the
    counters, so a fetch is counted once however late its duplicates arrive. Unlike deduplication
    in the state store, this combines large numbers of duplicates before the shuffle.
    """

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        counted_df = workspace.fetch_ledger.look_up(batch_df)
        outcomes_df = fetch_counters.fetch_outcomes(
            threads.parse_fetches(batch_df, run)
        )
        new_fetches_df = workspace.fetch_ledger.upsert(
            outcomes_df.join(counted_df, "fetch_id", "left_anti"), run
        )
        counters_df = workspace.sync_counters.read()
        emails_df = workspace.emails.look_up(new_fetches_df)
        workspace.sync_counters.replace(
            fetch_counters.update_daily_counters(
                counters_df, new_fetches_df, emails_df
            ),
            run,
        )

    return start_cycles(workspace, "sync-counters", fetches, process_batch, schedule)
