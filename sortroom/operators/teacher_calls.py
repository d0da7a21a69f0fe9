"""Call the teacher model with retries, and audit call logs against the retry policy."""

import json
import time
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroom.common import filesystem
from sortroom.common.frames import create_local_dataframe
from sortroom.common.ranking import top_n_per_group
from sortroom.common.scaling import repartition_if_small
from sortroom.common.task_files import SharedFolder
from sortroom.functions.expressions import collection_literal, register_pickle_by_value
from sortroom.functions.reply_text import results_in, replace_lone_surrogates
from sortroom.operators.teacher_replies import is_answered
from sortroom.schemas import TEACHER_CALLS

register_pickle_by_value(__name__)

Teacher = Callable[[str], str | None]

# Errors containing RETRYABLE_STATUS are retried with backoff, unusable replies immediately.
MAX_ATTEMPTS = 4
RETRYABLE_STATUS = "503"
RETRY_BACKOFF_SECONDS = (5, 10, 15)


def is_retryable() -> Column:
    """Return whether a logged call failed with a retryable error."""
    return F.coalesce(F.col("error_text").contains(RETRYABLE_STATUS), F.lit(False))


def is_fatal() -> Column:
    """Return whether a logged call failed with a non-retryable error, which ends its batch."""
    return F.col("error_text").isNotNull() & ~is_retryable()


def call_teacher(
    requests: DataFrame,
    teacher: Teacher,
    checkpoint_dir: str,
    concurrency: int,
    backoff_seconds: Sequence[float] = RETRY_BACKOFF_SECONDS,
) -> None:
    """Send each request's `prompt` until it is answered, fails or exhausts its retries.

    `requests` also has `batch_id`, `asked_ids` and the `first_call_id` for its attempts. At most
    `concurrency` calls are in flight. Each outcome is written to `checkpoint_dir` immediately, so a
    retried task reuses it instead of repeating the call.
    """
    qualified_path = filesystem.qualify_path(requests.sparkSession, checkpoint_dir)

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        checkpoints = SharedFolder(qualified_path)
        for batch in batches:
            for request in batch.to_pylist():
                _call_with_retries(request, teacher, checkpoints, backoff_seconds)
            yield batch.select(["batch_id"])

    partitioned = requests.repartition(concurrency, "batch_id").sortWithinPartitions(
        "batch_id"
    )
    partitioned.mapInArrow(send_requests, "batch_id long").write.format("noop").mode(
        "append"
    ).save()


def read_saved_calls(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Read the calls that `call_teacher` has saved so far as call log rows."""
    if not filesystem.exists(spark, checkpoint_dir):
        return create_local_dataframe(spark, [], TEACHER_CALLS)
    return spark.read.schema(TEACHER_CALLS).json(
        filesystem.escape_glob(checkpoint_dir), mode="FAILFAST"
    )


def _call_with_retries(
    request: dict,
    teacher: Teacher,
    checkpoints: SharedFolder,
    backoff_seconds: Sequence[float],
) -> None:
    batch_fields = {name: request[name] for name in ("batch_id", "asked_ids")}
    delays = [*backoff_seconds[: MAX_ATTEMPTS - 1], 0]
    for call_id, delay in enumerate(delays, request["first_call_id"]):
        name = f"{call_id}.json"
        if checkpoints.has(name):
            with checkpoints.open(name) as file:
                call = json.loads(file.read())
        else:
            call = (
                batch_fields
                | {"call_id": call_id}
                | _call_once(teacher, request["prompt"])
            )
            with checkpoints.create(name) as file:
                file.write(json.dumps(call).encode())
        if RETRYABLE_STATUS in call.get("error_text", ""):
            time.sleep(delay)
        elif "error_text" in call or results_in(call["reply"]) is not None:
            return


def _call_once(teacher: Teacher, prompt: str) -> dict:
    call = {"called_at": datetime.now(UTC).isoformat()}
    try:
        reply = teacher(prompt)
        return call | {
            "reply": None if reply is None else replace_lone_surrogates(reply)
        }
    except Exception as error:
        # The teacher is caller-supplied code, so any exception must fail only this batch.
        return call | {
            "error_text": replace_lone_surrogates(str(error) or type(error).__name__)
        }


def batch_outcomes(calls: DataFrame) -> DataFrame:
    """Return each batch's outcome and the total backoff that the retry policy requires.

    The outcome is answered, failed, exhausted or open.
    """
    verdict = F.when(is_fatal(), "failed").when(is_answered(), "answered")
    classified_calls = repartition_if_small(calls).select(
        "batch_id", "call_id", is_retryable().alias("busy"), verdict.alias("verdict")
    )
    first_attempts = (
        top_n_per_group(
            classified_calls, "batch_id", ["call_id"], MAX_ATTEMPTS, place="number"
        )
        .groupBy("batch_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("number", "call_id", "busy", "verdict"))
            ).alias("attempts")
        )
    )
    terminal_attempt = F.get(
        F.filter("attempts", lambda attempt: attempt["verdict"].isNotNull()), 0
    )
    n_attempts = F.coalesce(terminal_attempt["number"], F.size("attempts"))
    fallback_outcome = F.when(F.col("n_calls") >= MAX_ATTEMPTS, "exhausted").otherwise(
        "open"
    )
    delays = F.zip_with(
        F.slice("attempts", 1, n_attempts),
        collection_literal(list(RETRY_BACKOFF_SECONDS), "array<int>"),
        lambda attempt, delay: F.coalesce(F.when(attempt["busy"], delay), F.lit(0)),
    )
    return (
        calls.groupBy("batch_id")
        .agg(F.count("*").alias("n_calls"))
        .join(first_attempts, "batch_id")
        .select(
            "batch_id",
            F.coalesce(terminal_attempt["verdict"], fallback_outcome).alias("outcome"),
            "n_calls",
            n_attempts.alias("n_attempts"),
            terminal_attempt["call_id"].alias("deciding_call_id"),
            F.aggregate(delays, F.lit(0), lambda total, delay: total + delay).alias(
                "wait_seconds"
            ),
        )
    )
