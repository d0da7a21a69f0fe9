"""Dry-run metrics: what each job would do if run in isolation on the current workspace."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.common.scratch import materialize
from sortroom.operators import (
    archives,
    catalog,
    mailbox,
    merging,
    teacher_replies,
    threads,
)
from sortroom.operators.teacher_requests import category_list
from sortroom.run import Run
from sortroom.workspace import Workspace


def summarize_jobs(
    workspace: Workspace,
    fetches: DataFrame,
    entries: DataFrame,
    calls: DataFrame,
    run: Run,
) -> DataFrame:
    """Return the `total` for each `job` and `metric`, including zeros. No table is modified."""
    emails = workspace.emails.read()
    messages = workspace.mailbox.read()
    categories = category_list(workspace.offered_categories.read())
    summaries = [
        _import_totals(entries, emails),
        *_thread_totals(fetches, emails, run),
        _teaching_totals(calls, categories, emails),
        *_mailbox_totals(messages, workspace.label_catalog.read(), emails),
    ]
    return reduce(DataFrame.unionByName, summaries)


def _aggregate_metrics(job: str, df: DataFrame, **metrics: Column) -> DataFrame:
    """Return one row per metric. Unpivoting with `inline` needs only a single pass over `df`."""
    pairs = [
        F.struct(F.lit(name).alias("metric"), F.col(name).alias("total"))
        for name in metrics
    ]
    totals = [
        F.coalesce(total, F.lit(0)).alias(name) for name, total in metrics.items()
    ]
    return df.agg(*totals).select(F.lit(job).alias("job"), F.inline(F.array(*pairs)))


def _import_totals(entries: DataFrame, emails: DataFrame) -> DataFrame:
    counts_by_key = (
        archives.parse_entries(entries)
        .groupBy("thread_id")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_if(F.col("reject_reason").isNull()).alias("n_parsed"),
        )
    )
    stored_keys = emails.select("thread_id", F.lit(True).alias("is_stored"))
    return _aggregate_metrics(
        "mbox_import",
        counts_by_key.join(stored_keys, "thread_id", "full"),
        entries=F.sum("n_entries"),
        parsed=F.sum("n_parsed"),
        stored=F.count("is_stored"),
        inserted=F.count_if((F.col("n_parsed") > 0) & F.col("is_stored").isNull()),
    )


def _thread_totals(fetches: DataFrame, emails: DataFrame, run: Run) -> list[DataFrame]:
    # The counts only depend on whether a body exists, so drop the text before materializing.
    parsed = materialize(
        threads.parse_fetches(fetches, run).select(
            "fetch_id",
            "thread_id",
            "reject_reason",
            F.lit("").alias("snippet"),
            F.when(F.col("body").isNotNull(), "").alias("body"),
        )
    )
    status = F.col("status")
    return [
        _aggregate_metrics(
            "thread_ingest",
            threads.deduplicate_fetches(parsed),
            fetched=F.count("*"),
            parsed=F.count_if(F.col("reject_reason").isNull()),
        ),
        _aggregate_metrics(
            "enrich_backfill",
            merging.backfill_short_text(emails, threads.latest_bodies(parsed), run),
            thin=F.count("*"),
            skipped=F.count_if(status == "skipped"),
            enriched=F.count_if(status == "enriched"),
        ),
    ]


def _teaching_totals(
    calls: DataFrame, categories: list[str], emails: DataFrame
) -> DataFrame:
    validated = teacher_replies.validate_replies(calls, categories)
    labeled = teacher_replies.accepted_answers(validated).join(
        emails, "thread_id", "left_semi"
    )
    return _aggregate_metrics("teacher_replies_merge", labeled, taught=F.count("*"))


def _mailbox_totals(
    messages: DataFrame, labels: DataFrame, emails: DataFrame
) -> list[DataFrame]:
    assignments = catalog.machine_labels(emails)
    updated_catalog = materialize(catalog.ensure_labels(labels, assignments))
    changed = mailbox.add_labels(messages, assignments, updated_catalog).filter("added")
    unread = mailbox.mark_read(messages).filter("was_unread")
    flagged = catalog.flag_category_labels(labels, emails)
    return [
        _aggregate_metrics(
            "labels_apply", changed, threads_changed=F.count_distinct("thread_id")
        ),
        _aggregate_metrics(
            "label_cleanup", flagged, labels_deleted=F.count_if("is_category")
        ),
        _aggregate_metrics("label_cleanup", unread, messages_read=F.count("*")),
        _aggregate_metrics(
            "mark_read", unread, threads_read=F.count_distinct("thread_id")
        ),
    ]
