"""Triage unread inbox threads by applying a rule list directly to their parsed documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.common.ranking import get_latest_per_key, descending_sort_key
from sortroom.functions.expressions import with_pushdown_barrier
from sortroom.operators.mailbox import INBOX, UNREAD, has_label
from sortroom.operators.rule_matching import RuleList

LABEL_PREFIX = "AI/"


def first_rule_matches(parsed: DataFrame, rules: RuleList) -> DataFrame:
    """Return each thread's earliest accepted fetch that matches a rule, along with that `rule`."""
    matches = (
        parsed.filter(F.col("reject_reason").isNull())
        .select(
            "thread_id",
            "fetch_id",
            with_pushdown_barrier(rules.first_match("sender", "body")).alias("rule"),
        )
        .filter(F.col("rule").isNotNull())
    )
    return get_latest_per_key(matches, ["thread_id"], descending_sort_key("fetch_id"))


def build_triage_decisions(matches: DataFrame, mailbox: DataFrame) -> DataFrame:
    """Filter `first_rule_matches` to unread inbox threads, adding the label and message counts."""
    unread_inbox_threads = (
        mailbox.groupBy("thread_id")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(has_label(UNREAD)).alias("n_marked_read"),
            F.bool_or(has_label(UNREAD) & has_label(INBOX)).alias("is_waiting"),
        )
        .filter("is_waiting")
    )
    return matches.join(unread_inbox_threads, "thread_id").select(
        "thread_id",
        "fetch_id",
        "rule.priority",
        F.concat(F.lit(LABEL_PREFIX), "rule.category").alias("label_name"),
        "n_messages",
        "n_marked_read",
    )
