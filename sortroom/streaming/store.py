"""Streaming services that update the email store. Each micro-batch writes only changed rows."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortroom.common.frames import create_local_dataframe
from sortroom.functions.expressions import with_pushdown_barrier
from sortroom.operators import archives, merging, threads
from sortroom.operators.overrides import SenderOverrides
from sortroom.plans.ingest import (
    insert_new_messages,
    parsed_archives,
    parsed_fetches,
    upsert_fetched_threads,
)
from sortroom.run import Run
from sortroom.sources import mbox
from sortroom.sources.archive_files import HIDDEN_NAMES_GLOB, list_archives
from sortroom.streaming.arrivals import read_archive_stream
from sortroom.streaming.cycles import Schedule, start_cycles
from sortroom.workspace import Workspace

_ARCHIVE_SERVICE_NAME = "archive-imports"


def start_thread_upserts(
    workspace: Workspace, fetches: DataFrame, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Upsert incoming thread documents, ignoring stale and duplicate fetches."""

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        with parsed_fetches(workspace, batch_df, run) as parsed_df:
            keys = workspace.emails.rows.keys_in(parsed_df)
            merged_df = upsert_fetched_threads(
                workspace, threads.latest_threads(parsed_df), keys, run
            )
            workspace.emails.upsert(merged_df.filter("is_written"), run)

    return start_cycles(workspace, "thread-upserts", fetches, process_batch, schedule)


def start_prediction_merges(
    workspace: Workspace, feed: DataFrame, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Apply sender overrides to incoming predictions and store the latest one per email."""

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        overrides = SenderOverrides.from_table(workspace.sender_overrides.read())
        resolved_label = overrides.resolve(
            overrides.rule_for("sender")["category"],
            F.col("prediction.category"),
            F.col("prediction.confidence"),
        )
        stored_df = workspace.emails.look_up(batch_df)
        predicted_df = (
            merging.attach_predictions(stored_df, merging.latest_predictions(batch_df))
            .filter(F.col("prediction").isNotNull())
            .withColumn("label", with_pushdown_barrier(resolved_label))
        )
        merged_df = merging.store_predictions(predicted_df, run, F.col("label")).drop(
            "label"
        )
        workspace.emails.update_labels(merged_df.filter("is_written"), run)

    return start_cycles(workspace, "prediction-merges", feed, process_batch, schedule)


def start_archive_imports(
    workspace: Workspace,
    folder: str,
    schedule: Schedule = Schedule(),
    files_per_cycle: int | None = None,
) -> StreamingQuery:
    """Import each incoming mbox file once and record what it added in the import ledger.

    Marker files and in-progress uploads are skipped. A streaming source cannot read archives with
    names like `_old.mbox` or containing a colon, so those are imported from a copy. The service
    scans the whole folder for them at startup, then only top-level hidden entries per micro-batch.
    """
    spark = workspace.spark
    ledger = workspace.import_ledger
    processed_names = set()

    def import_records(records_df: DataFrame, run: Run) -> None:
        with parsed_archives(workspace, records_df, run) as parsed_df:
            inserted_df = insert_new_messages(workspace, parsed_df, run)
            ledger.upsert(archives.import_ledger(parsed_df, inserted_df), run)

    def import_unstreamable_archives(top_level_glob: str | None) -> None:
        listing = list_archives(spark, folder, top_level_glob)
        if not (candidate_names := set(listing.misread) - processed_names):
            return
        names_df = create_local_dataframe(
            spark, [(name,) for name in candidate_names], "archive_name string"
        )
        if new_names := sorted(
            candidate_names
            - {entry.archive_name for entry in ledger.look_up(names_df).collect()}
        ):
            digest = hashlib.sha256(repr(new_names).encode()).hexdigest()
            records_df = mbox.scan_records(
                spark, listing._replace(readable=[], misread=new_names)
            )
            import_records(
                records_df, Run(f"{_ARCHIVE_SERVICE_NAME}-{digest}", schedule.clock())
            )
        processed_names.update(candidate_names)

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        import_unstreamable_archives(HIDDEN_NAMES_GLOB)
        import_records(batch_df, run)

    import_unstreamable_archives(None)
    records_df = read_archive_stream(spark, folder, files_per_cycle)
    return start_cycles(
        workspace, _ARCHIVE_SERVICE_NAME, records_df, process_batch, schedule
    )
