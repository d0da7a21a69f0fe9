"""Call the teacher in waves (bounded groups of batches) and log every reply under its job.

While a wave runs, each reply is saved as a separate file in the wave's folder. The wave is then
appended to the teacher log as Parquet and its folder is deleted, so only one wave's files exist at
a time. An interrupted wave is recovered by the next job and logged under the original job's name.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.common import filesystem
from sortroom.common.scratch import staged
from sortroom.operators import teacher_calls
from sortroom.operators.teacher_calls import (
    RETRY_BACKOFF_SECONDS,
    MAX_ATTEMPTS,
    Teacher,
)
from sortroom.run import Run
from sortroom.workspace import Workspace


@dataclass(frozen=True)
class CallSettings:
    """Concurrency limit, retry backoff in seconds when the teacher is busy, and wave size."""

    concurrency: int = 8
    busy_waits: tuple[float, float, float] = RETRY_BACKOFF_SECONDS
    batches_per_wave: int = 2000


def get_job_calls(workspace: Workspace, job: str) -> DataFrame:
    """Return the logged calls for a job."""
    return workspace.teacher_log.read().filter(F.col("job") == job)


def call_teacher_in_waves(
    workspace: Workspace,
    job: str,
    batches: DataFrame,
    teacher: Teacher,
    settings: CallSettings,
) -> None:
    """Send batches from `build_prompt_batches` and log the calls, continuing the id sequences."""
    last_ids = workspace.teacher_log.read().agg(F.max("call_id"), F.max("batch_id"))
    last_call_id, last_batch_id = last_ids.fillna(0).first()
    batch_offset = F.col("batch_no") - 1
    requests = batches.select(
        F.floor(batch_offset / settings.batches_per_wave).alias("wave_no"),
        (batch_offset + last_batch_id + 1).alias("batch_id"),
        (batch_offset * MAX_ATTEMPTS + last_call_id + 1).alias("first_call_id"),
        F.col("thread_ids").alias("asked_ids"),
        "prompt",
    )
    with staged(requests.repartition("wave_no"), part="wave_no") as staged_requests:
        for wave_no in range(staged_requests.agg(F.max("wave_no") + 1).first()[0] or 0):
            path = f"{workspace.replies_path}/{job}.{uuid.uuid4().hex}"
            folder = filesystem.ManagedFolder(workspace.spark, path)
            wave = staged_requests.filter(F.col("wave_no") == wave_no)
            teacher_calls.call_teacher(
                wave, teacher, path, settings.concurrency, settings.busy_waits
            )
            _log_wave(workspace, path)
            folder.remove()


def recover_interrupted_waves(workspace: Workspace) -> None:
    """Append unlogged replies from interrupted runs to the log. Their folders are not deleted."""
    for folder in _list_wave_folders(workspace):
        if not workspace.teacher_log.is_written_by(_get_run_from_folder(folder)):
            _log_wave(workspace, folder)


def list_logged_wave_folders(workspace: Workspace) -> list[str]:
    """List the folders of interrupted waves that are already logged and safe to delete."""
    log = workspace.teacher_log
    return [
        folder
        for folder in _list_wave_folders(workspace)
        if log.is_written_by(_get_run_from_folder(folder))
    ]


def _log_wave(workspace: Workspace, folder: str) -> None:
    run = _get_run_from_folder(folder)
    calls = teacher_calls.read_saved_calls(workspace.spark, folder).hint("rebalance")
    workspace.teacher_log.upsert(
        calls.withColumn("job", F.lit(run.id.partition(".")[0])), run
    )


def _list_wave_folders(workspace: Workspace) -> list[str]:
    return filesystem.find(workspace.spark, workspace.replies_path, "*")


def _get_run_from_folder(folder: str) -> Run:
    return Run(folder.rpartition("/")[2])
