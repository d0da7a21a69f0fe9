"""Parse and validate the teacher model's free-text replies before they are stored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.common.ranking import get_latest_per_key
from sortroom.common.scaling import repartition_if_small
from sortroom.functions.expressions import with_pushdown_barrier
from sortroom.functions.reply_text import parse_reply_results

ACCEPTED = "accepted"


def is_answered() -> Column:
    """Return whether a logged call succeeded with a usable reply."""
    return F.col("error_text").isNull() & parse_reply_results("reply").isNotNull()


def parse_replies(calls: DataFrame) -> DataFrame:
    """Return one row per result in each usable reply. Missing or mistyped fields are null."""
    return _parse(calls).filter(F.col("result_no").isNotNull())


def validate_replies(calls: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return each result with its `verdict`: accepted, or the first check that it fails.

    An unusable reply also produces one row, with a null `result_no`.
    """

    def fails(check: Column) -> Column:
        return ~F.coalesce(check, F.lit(False))

    verdict = (
        F.when(F.col("result_no").isNull(), "unusable_reply")
        .when(fails(F.array_contains("asked_ids", F.col("thread_id"))), "not_asked")
        .when(fails(F.col("category").isin(list(categories))), "not_offered")
        .when(fails(F.col("confidence").between(0, 1)), "bad_confidence")
        .otherwise(ACCEPTED)
    )
    raw_content = F.when(
        F.col("verdict") != ACCEPTED, F.coalesce("result_json", "reply")
    )
    return (
        _parse(calls)
        .withColumn("verdict", with_pushdown_barrier(verdict))
        .withColumn("raw_content", raw_content)
        .drop("asked_ids", "reply", "result_json")
    )


def accepted_answers(validated: DataFrame) -> DataFrame:
    """Return the latest accepted result for each email."""
    accepted = validated.filter(F.col("verdict") == ACCEPTED).select(
        "thread_id", "call_id", "result_no", "category", "confidence"
    )
    return get_latest_per_key(accepted, ["thread_id"], F.struct("call_id", "result_no"))


def rejected_answers(validated: DataFrame) -> DataFrame:
    """Return one quarantine row per unusable reply and per rejected result."""
    result_origin = F.concat(F.lit("result "), F.col("result_no").cast("string"))
    return validated.filter(F.col("verdict") != ACCEPTED).select(
        F.lit("teacher").alias("source"),
        F.col("call_id").alias("record_id"),
        F.coalesce(result_origin, F.lit("reply")).alias("origin"),
        F.col("verdict").alias("reason"),
        F.col("raw_content").cast("binary"),
    )


def _parse(calls: DataFrame) -> DataFrame:
    return (
        repartition_if_small(calls.filter(F.col("error_text").isNull()))
        .select(
            "call_id",
            "asked_ids",
            "reply",
            with_pushdown_barrier(parse_reply_results("reply")).alias("results"),
        )
        .select("*", F.posexplode_outer("results").alias("index", "result"))
        .filter(F.col("index").isNotNull() | F.col("results").isNull())
        .select("*", (F.col("index") + 1).alias("result_no"), "result.*")
        .drop("results", "index", "result")
    )
