"""Run a job on each micro-batch (a cycle) with exactly-once semantics.

A long-running service survives a failed micro-batch: it logs the error and saves the input to the
workspace's retry queue (`parked_batches`). Each later cycle first retries the queued batches, oldest
first and with their original run IDs, so they complete in order and no write is repeated.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sortroom import schemas
from sortroom.common import filesystem
from sortroom.common.frames import create_local_dataframe
from sortroom.functions.reply_text import replace_lone_surrogates
from sortroom.plans.report import log_counters
from sortroom.run import Run
from sortroom.sources.versions import CHANGE_SET, SNAPSHOT
from sortroom.workspace import Workspace

logger = logging.getLogger(__name__)

FAILED = "failed"
MAX_ERROR_LENGTH = 2000

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class Schedule:
    """Trigger settings: run every `interval`, such as '5 minutes', or use `availableNow` if unset.

    `clock` supplies the timestamp for the rows that a micro-batch writes.
    """

    interval: str | None = None
    clock: Callable[[], datetime] = partial(datetime.now, UTC)


@dataclass(frozen=True)
class Outcome:
    """The result of a micro-batch, as recorded in the workspace's cycle log."""

    status: str
    error_text: str | None = None
    counters: dict[str, int] = field(default_factory=dict)

    @classmethod
    def of_error(cls, error: Exception, run: Run) -> "Outcome":
        """Log the error and return a failed outcome that describes it."""
        logger.error("%s failed", run.id, exc_info=error)
        return cls(
            FAILED,
            replace_lone_surrogates(
                f"{type(error).__name__}: {error}"[:MAX_ERROR_LENGTH]
            ),
        )


def start_cycles(
    workspace: Workspace,
    service_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Run], Outcome | None],
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and a run derived from its ID.

    After a restart, Spark replays the last micro-batch with the same batch ID. It gets the same
    run ID, so committed writes are skipped and only the remaining ones are executed.

    Failures and any outcome returned by `process_batch` are recorded in the cycle log. An error
    terminates the query only with the `availableNow` trigger, or if the batch cannot be saved for
    retry. The batch is then reprocessed on the next start.
    """
    spark = workspace.spark
    retry_queue = workspace.parked_batches(service_name)

    def retry_failed_batches() -> None:
        pending_versions = [
            version for version in retry_queue.current() if version.kind == CHANGE_SET
        ]
        for version in pending_versions:
            batch_df = spark.read.schema(stream_df.schema).parquet(
                filesystem.escape_glob(version.path)
            )
            process_batch(batch_df, Run(version.run_id, schedule.clock()))
        if pending_versions:
            retry_queue.commit(lambda folder: (SNAPSHOT, 1), Run())

    def save_failed_batch(batch_df: DataFrame, folder: str) -> tuple[str, int]:
        batch_df.write.parquet(folder)
        return CHANGE_SET, 1

    def run_cycle(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        run = Run(f"{service_name}-{query_id}-{batch_id}", schedule.clock())
        try:
            retry_failed_batches()
            outcome = process_batch(batch_df, run)
        except Exception as error:
            if not schedule.interval:
                raise
            outcome = Outcome.of_error(error, run)
            retry_queue.commit(partial(save_failed_batch, batch_df), run)
        if outcome:
            log_entry = (
                run.id,
                service_name,
                batch_id + 1,
                run.time,
                *vars(outcome).values(),
            )
            log_df = create_local_dataframe(spark, [log_entry], schemas.CYCLE_LOG)
            workspace.cycle_log.upsert(log_df, run.step(outcome.status))
        log_counters(run, cycle=batch_id, **(outcome.counters if outcome else {}))

    try:
        retry_failed_batches()
    except Exception:
        if not schedule.interval:
            raise
        logger.exception("The parked batches of %s still fail", service_name)

    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(run_cycle)
        .outputMode(output_mode)
        .option("checkpointLocation", workspace.checkpoint_path(service_name))
        .trigger(**trigger)
        .start()
    )
