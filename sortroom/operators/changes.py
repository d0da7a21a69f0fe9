"""Change data capture: log a job's changes to the store so another system can replay them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.run import Run
from sortroom.schemas import CHANGE_LOG, EMAILS, TRACKED_COLUMNS


def build_change_log(written: DataFrame, job: str, job_no: int, run: Run) -> DataFrame:
    """Return one `CHANGE_LOG` row per email that a job reports as inserted or changed.

    Rows that did not go through `merging.update_where` are treated as inserts. No diff or join is
    needed, since each write reports what it changed.
    """
    input_columns = set(written.columns)

    def col_or_default(name: str, default: Column) -> Column:
        return F.col(name) if name in input_columns else default

    def get_new_value(name: str) -> Column:
        value = col_or_default(name, F.lit(None).cast(EMAILS[name].dataType))
        return F.when(F.array_contains("changed_columns", name), value).alias(name)

    action = col_or_default(
        "action", F.lit("updated" if "changed_columns" in input_columns else "inserted")
    )
    non_null_names = (
        F.when(F.isnotnull(name), name)
        for name in sorted(input_columns.intersection(TRACKED_COLUMNS))
    )
    changed_columns = col_or_default(
        "changed_columns", F.array_compact(F.array(*non_null_names))
    )
    return (
        written.withColumns({"action": action, "changed_columns": changed_columns})
        .filter(F.isnotnull("changed_columns"))
        .withColumns(
            {
                "job_no": F.lit(job_no).cast("long"),
                "job": F.lit(job),
                "run_id": F.lit(run.id),
                "changed_at": F.col("updated_at"),
                "old_category": col_or_default("old_category", F.col("ai_category")),
                "new_category": F.col("ai_category"),
                "new_values": F.struct(*map(get_new_value, TRACKED_COLUMNS)),
            }
        )
        .select(CHANGE_LOG.names)
    )


def replay_changes(emails: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change log to a snapshot of the store, using each column's latest change by `job_no`."""

    def get_latest_change(name: str) -> Column:
        change = F.struct("job_no", F.col("new_values")[name].alias("value"))
        return F.max(F.when(F.array_contains("changed_columns", name), change)).alias(
            name
        )

    def apply_change(name: str) -> Column:
        change = F.col("net")[name]
        return F.when(change.isNotNull(), change["value"]).otherwise(F.col(name))

    inserted_at = F.when(F.col("action") == "inserted", F.col("changed_at"))
    timestamps = (
        F.min(inserted_at).alias("created_at"),
        F.max_by("changed_at", "job_no").alias("last"),
    )
    net_changes = F.struct(*map(get_latest_change, TRACKED_COLUMNS), *timestamps).alias(
        "net"
    )
    return (
        emails.join(changes.groupBy("thread_id").agg(net_changes), "thread_id", "full")
        .withColumns({name: apply_change(name) for name in TRACKED_COLUMNS})
        .withColumn("created_at", F.coalesce("created_at", "net.created_at"))
        .withColumn("updated_at", F.coalesce("net.last", "updated_at"))
        .select(emails.columns)
    )
