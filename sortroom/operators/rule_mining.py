"""Mine human-readable sender and keyword rules from labeled emails.

Emails are aggregated to counts first. To avoid skew by sender or category, each later window
either has at most one row per category or is limited to a few rows per task before its shuffle.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortroom.common.ranking import top_n_per_group
from sortroom.common.scaling import collect_bounded, repartition_if_small
from sortroom.functions.expressions import collection_literal
from sortroom.functions.substrings import find_matching_patterns
from sortroom.operators.rule_matching import BODY, SENDER
from sortroom.operators.selection import labeled_emails

# Thresholds for a sender or keyword to qualify as a rule, and per-category rule limits.
MIN_SENDER_EMAILS = 3
SENDER_SHARE_ABOVE = Fraction(4, 5)
SENDERS_PER_CATEGORY = 20
KEYWORD_EMAILS_ABOVE = 5
KEYWORD_CONTRAST = 3
KEYWORDS_PER_CATEGORY = 30
MIN_KEYWORD_LENGTH = 4


def count_senders(emails: DataFrame) -> DataFrame:
    """Count labeled emails per category and exact sender. Also supports streaming DataFrames."""
    with_sender = labeled_emails(emails).filter(F.col("sender").isNotNull())
    return with_sender.groupBy("category", "sender").agg(F.count("*").alias("n_emails"))


def pure_senders(
    sender_counts: DataFrame,
    min_emails: int = MIN_SENDER_EMAILS,
    share_threshold: Fraction = SENDER_SHARE_ABOVE,
) -> DataFrame:
    """Return senders with one dominant category. Shares are compared using integer arithmetic."""
    n_emails = F.col("n_emails")
    n_total = F.col("n_total")
    return (
        sender_counts.withColumn(
            "n_total", F.sum(n_emails).over(Window.partitionBy("sender"))
        )
        .filter(n_emails >= min_emails)
        .filter(
            n_emails * share_threshold.denominator > n_total * share_threshold.numerator
        )
        .select(
            "sender", "category", n_emails, n_total, (n_emails / n_total).alias("share")
        )
    )


def top_senders(
    sender_counts: DataFrame, limit: int = SENDERS_PER_CATEGORY
) -> DataFrame:
    """Return the most frequent `pure_senders` per category, with their rank in `place`."""
    return rank_pure_senders(pure_senders(sender_counts), limit)


def rank_pure_senders(
    senders: DataFrame, limit: int = SENDERS_PER_CATEGORY
) -> DataFrame:
    """Rank senders like `top_senders`, starting from the output of `pure_senders`."""
    order_by = [F.desc("n_emails"), "sender"]
    return top_n_per_group(senders, "category", order_by, limit).select(
        "category", "sender", "place", "n_emails", "n_total"
    )


def count_keywords(emails: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the labeled emails whose text contains each candidate term as a substring, per category.

    `candidates` has `term` and `term_rank` columns. Each text is scanned once for all terms.
    """
    term_rows = collect_bounded(
        candidates.select("term", "term_rank"), "candidate terms"
    )
    term_indices = find_matching_patterns(
        "full_text", dict(enumerate(row.term for row in term_rows))
    )
    candidate = F.get(
        collection_literal(
            [row.asDict() for row in term_rows],
            "array<struct<term: string, term_rank: long>>",
        ),
        "term_no",
    )
    return (
        repartition_if_small(labeled_emails(emails))
        .select("category", F.explode(term_indices).alias("term_no"))
        .groupBy("term_no", "category")
        .agg(F.count("*").alias("n_emails"))
        .withColumn("candidate", candidate)
        .select("candidate.*", "category", "n_emails")
    )


def select_discriminative_keywords(
    keyword_counts: DataFrame,
    count_threshold: int = KEYWORD_EMAILS_ABOVE,
    ratio_threshold: int = KEYWORD_CONTRAST,
) -> DataFrame:
    """Return terms that occur in far more emails in one category than in all others combined."""
    n_inside = F.col("n_emails")
    n_outside = F.sum(n_inside).over(Window.partitionBy("term")) - n_inside
    return (
        keyword_counts.withColumn("n_outside", n_outside)
        .filter(
            (n_inside > count_threshold)
            & (n_inside > ratio_threshold * F.col("n_outside"))
        )
        .withColumnRenamed("n_emails", "n_inside")
    )


def top_keywords(
    keyword_counts: DataFrame, limit: int = KEYWORDS_PER_CATEGORY
) -> DataFrame:
    """Return the top-ranked discriminative terms per category, with their rank in `place`."""
    keywords = select_discriminative_keywords(keyword_counts)
    return top_n_per_group(keywords, "category", ["term_rank", "term"], limit).select(
        "category", "term", "place", "term_rank", "n_inside", "n_outside"
    )


def mine_rules(
    emails: DataFrame,
    candidates: DataFrame | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Mine a prioritized rule list: sender rules, then keyword rules from `candidates`, if given.

    `categories` restricts which categories get rules, but counts still use all labeled emails.
    Each rule includes its counts in and outside its category as `n_inside` and `n_outside`.
    """
    rules = _build_sender_rules(top_senders(count_senders(emails)))
    if candidates is not None:
        rules = rules.unionByName(
            _build_keyword_rules(top_keywords(count_keywords(emails, candidates)))
        )
    if categories is not None:
        rules = rules.filter(F.col("category").isin(list(categories)))
    # This unpartitioned window runs in a single task, but has at most 50 rules per category.
    priority_window = Window.orderBy(F.col("match_on") != SENDER, "category", "place")
    return rules.select(
        F.row_number().over(priority_window).cast("long").alias("priority"),
        "match_on",
        F.translate("pattern", "\r\n", "  ").alias("pattern"),
        "category",
        "term_rank",
        "n_inside",
        "n_outside",
    )


def _build_sender_rules(senders: DataFrame) -> DataFrame:
    return senders.filter(F.col("sender") != "").select(
        F.lit(SENDER).alias("match_on"),
        F.lower("sender").alias("pattern"),
        "category",
        "place",
        F.lit(None).cast("long").alias("term_rank"),
        F.col("n_emails").alias("n_inside"),
        (F.col("n_total") - F.col("n_emails")).alias("n_outside"),
    )


def _build_keyword_rules(keywords: DataFrame) -> DataFrame:
    return (
        keywords.filter(F.length("term") >= MIN_KEYWORD_LENGTH)
        .withColumn("match_on", F.lit(BODY))
        .withColumnRenamed("term", "pattern")
    )
