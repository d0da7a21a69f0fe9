"""Keyed updates and upserts for the email store, expressed as DataFrame transformations.

`stored` has the columns of `schemas.STORED_EMAILS` and may be the full table or only the rows
for the affected keys. Only `store_corrections` modifies manual categories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.common.ranking import get_latest_per_key
from sortroom.common.scaling import join_skewed, broadcast_if_small
from sortroom.functions.text import null_to_empty
from sortroom.operators.selection import is_refetchable, has_short_text
from sortroom.operators.threads import full_text
from sortroom.run import Run
from sortroom.schemas import CONTENT_COLUMNS, CORRECTIONS, STORED_EMAILS


def update_where(
    stored: DataFrame,
    where: Column,
    values: dict[str, Column],
    provenance: dict[str, Column],
    run: Run,
) -> DataFrame:
    """Set `values` and `provenance`, including null values, on the rows matching `where`.

    Adds `is_written` for matching rows, plus `is_changed` and the sorted `changed_columns` where
    `values` differ from the stored ones. `updated_at` is set only on changed rows, so the update
    is idempotent.
    """
    is_written = F.coalesce(where, F.lit(False))
    new_values = F.struct(*(value.alias(name) for name, value in values.items()))
    is_changed = is_written & ~new_values.eqNullSafe(F.struct(*values))
    changed_names = (
        F.when(~values[name].eqNullSafe(F.col(name)), name) for name in sorted(values)
    )
    assignments = {
        name: F.when(is_written, value).otherwise(F.col(name))
        for name, value in (values | provenance).items()
    }
    return stored.withColumns(
        {
            **assignments,
            "updated_at": F.when(is_changed, run.instant).otherwise(
                F.col("updated_at")
            ),
            "is_written": is_written,
            "is_changed": is_changed,
            "changed_columns": F.when(
                is_changed, F.split(F.concat_ws(" ", *changed_names), " ")
            ),
        }
    )


def set_machine_label(
    stored: DataFrame, where: Column, label: Column, run: Run, **provenance: Column
) -> DataFrame:
    """Set the machine label from a (category, confidence, decided_by) struct via `update_where`."""
    values = {"ai_category": label["category"], "ai_confidence": label["confidence"]}
    return update_where(
        stored, where, values, {"decided_by": label["decided_by"], **provenance}, run
    )


def as_new_emails(content: DataFrame, run: Run) -> DataFrame:
    """Convert rows with a key and content to unlabeled stored emails created by this run."""
    audit_columns = {
        "created_at": run.instant,
        "updated_at": run.instant,
        "inserted_by": F.lit(run.id),
        "content_by": F.lit(run.id),
    }
    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in STORED_EMAILS
        if field.name not in content.columns
    }
    return content.withColumns(missing_columns | audit_columns)


def upsert_emails(stored: DataFrame, threads: DataFrame, run: Run) -> DataFrame:
    """Upsert content from `threads` into the stored emails, returning only the rows for its keys.

    `threads` must have one row per key. Labels are preserved, as is content from the same or a
    later fetch. Adds `action`: inserted, updated or unchanged.
    """
    incoming = threads.select(
        "thread_id", F.struct("fetch_id", *CONTENT_COLUMNS).alias("incoming")
    )
    existing = stored.withColumn("was_stored", F.lit(True))
    return _merge_content(incoming.join(existing, "thread_id", "left"), run)


def _merge_content(joined: DataFrame, run: Run) -> DataFrame:
    incoming = F.col("incoming")
    is_new = F.isnull("was_stored")
    merged = update_where(
        joined,
        where=_supersedes(incoming["fetch_id"], F.col("fetch_id")),
        values={name: incoming[name] for name in CONTENT_COLUMNS},
        provenance={
            "fetch_id": incoming["fetch_id"],
            "content_by": F.lit(run.id),
            "inserted_by": F.when(is_new, run.id).otherwise(F.col("inserted_by")),
            "created_at": F.when(is_new, run.instant).otherwise(F.col("created_at")),
        },
        run=run,
    )
    action = (
        F.when(is_new, "inserted")
        .when(F.col("is_changed"), "updated")
        .otherwise("unchanged")
    )
    return merged.withColumn("action", action).drop("incoming", "was_stored")


def latest_predictions(feed: DataFrame) -> DataFrame:
    """Deduplicate a feed, keeping the prediction with the highest `prediction_id` for each key."""
    keyed = feed.filter(F.col("thread_id").isNotNull()).drop("predicted_at")
    return get_latest_per_key(keyed, ["thread_id"], F.col("prediction_id"))


def attach_predictions(stored: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left-join `predictions` (one row per key) to the stored rows as a `prediction` struct."""
    prediction = F.struct(
        "prediction_id", "category", "confidence", F.lit("feed").alias("decided_by")
    )
    thread_predictions = predictions.select("thread_id", prediction.alias("prediction"))
    return stored.join(broadcast_if_small(thread_predictions), "thread_id", "left")


def store_predictions(
    emails: DataFrame, run: Run, label: Column | None = None
) -> DataFrame:
    """Store each email's attached `prediction`, unless the same or a later one is already stored.

    Stores the corrected `label` if given, otherwise the prediction as is, without validation.
    """
    prediction = F.col("prediction")
    return set_machine_label(
        emails,
        where=_supersedes(prediction["prediction_id"], F.col("prediction_id")),
        label=prediction if label is None else label,
        run=run,
        prediction_id=prediction["prediction_id"],
    ).drop("prediction")


def store_answers(stored: DataFrame, answers: DataFrame, run: Run) -> DataFrame:
    """Store the teacher's answers (one per key). Adds `call_id` and `old_category`."""
    answer = F.struct("category", "confidence", F.lit("teacher").alias("decided_by"))
    thread_answers = answers.select("thread_id", "call_id", answer.alias("answer"))
    joined = stored.withColumn("old_category", F.col("ai_category")).join(
        broadcast_if_small(thread_answers), "thread_id", "left"
    )
    is_answered = F.col("call_id").isNotNull()
    return set_machine_label(joined, is_answered, F.col("answer"), run).drop("answer")


def store_corrections(stored: DataFrame, corrections: DataFrame, run: Run) -> DataFrame:
    """Set each key's manual category from its latest correction; a null category clears it.

    Adds `correction_id`, `old_category` and `action`: set, changed, cleared or unchanged.
    """
    latest_corrections = get_latest_per_key(
        corrections, ["thread_id"], F.col("correction_id")
    )
    joined = stored.withColumn("old_category", F.col("manual_category")).join(
        broadcast_if_small(latest_corrections), "thread_id", "left"
    )
    values = {"manual_category": F.col("category")}
    corrected = update_where(joined, F.isnotnull("correction_id"), values, {}, run)
    action = (
        F.when(~F.col("is_changed"), "unchanged")
        .when(F.isnull("old_category"), "set")
        .when(F.isnull("category"), "cleared")
        .otherwise("changed")
    )
    return corrected.withColumn("action", action).drop("category")


def rejected_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return one quarantine row per correction with a null id, a null key or an unknown key."""
    raw_content = F.to_json(F.struct(*CORRECTIONS.names))
    has_null_key = F.isnull("correction_id") | F.isnull("thread_id")
    stored_keys = stored.select("thread_id", F.lit(True).alias("is_stored"))
    return (
        join_skewed(corrections, stored_keys, "thread_id", "correction_id")
        .filter(has_null_key | F.isnull("is_stored"))
        .select(
            F.lit("correction").alias("source"),
            F.coalesce("correction_id", F.xxhash64(raw_content)).alias("record_id"),
            null_to_empty("thread_id").alias("origin"),
            F.when(has_null_key, "no_key").otherwise("unknown_key").alias("reason"),
            raw_content.cast("binary").alias("raw_content"),
        )
        .distinct()
    )


def backfill_short_text(stored: DataFrame, bodies: DataFrame, run: Run) -> DataFrame:
    """Return only the short-text emails, backfilled from `bodies` (one row per key) if possible.

    The text is rebuilt with the stored subject and sender. Adds `status`: enriched, no_document,
    or skipped if the key cannot be refetched.
    """
    documents = bodies.select(
        "thread_id", F.struct("snippet", "body").alias("document")
    )
    body = F.col("document.body")
    backfilled = update_where(
        stored.filter(has_short_text()).join(documents, "thread_id", "left"),
        where=is_refetchable() & body.isNotNull(),
        values={
            "snippet": F.col("document.snippet"),
            "full_text": full_text("subject", "sender", body),
            "raw_body": body,
        },
        provenance={"content_by": F.lit(run.id)},
        run=run,
    )
    status = (
        F.when(F.col("is_written"), "enriched")
        .when(is_refetchable(), "no_document")
        .otherwise("skipped")
    )
    return backfilled.withColumn("status", status).drop("document")


def _supersedes(incoming_version: Column, stored_version: Column) -> Column:
    return incoming_version.isNotNull() & (
        stored_version.isNull() | (incoming_version > stored_version)
    )
