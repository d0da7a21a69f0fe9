"""Uncertainty sampling for active learning: select the most informative emails to label.

Uncertainty is measured by the *margin* between the top two class probabilities. Identical texts
get identical margins and emails from one sender get similar ones, so a plain ranking would spend
the whole budget on one newsletter. Texts are therefore deduplicated, and each sender has a quota.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.common.ranking import top_n_per_group
from sortroom.common.scaling import repartition_if_small
from sortroom.functions.text import null_to_empty
from sortroom.operators.classifier import TextClassifier
from sortroom.operators.overrides import SenderOverrides
from sortroom.operators.selection import scorable_emails

MAX_UNCERTAIN_EMAILS = 1_000_000


@dataclass(frozen=True)
class SamplingBudget:
    """Maximum number of emails to sample, in total and per sender."""

    n_emails: int = 200
    per_sender: int = 5

    def __post_init__(self) -> None:
        if not 0 <= self.n_emails <= MAX_UNCERTAIN_EMAILS or self.per_sender < 1:
            raise ValueError(
                f"Pick 0 to {MAX_UNCERTAIN_EMAILS} emails, and 1 or more per sender"
            )


def compute_margins(
    emails: DataFrame, model: TextClassifier, overrides: SenderOverrides
) -> DataFrame:
    """Compute `model_category` and `margin` for emails with no manual label or sender override.

    The text is replaced by its `text_digest`. A single-class model has no second-best class, so
    its margin is the probability of its only class.
    """
    candidates = scorable_emails(emails).filter(overrides.rule_for("sender").isNull())
    second_best_prob = F.get(F.sort_array("probabilities", asc=False), 1)
    return model.score(
        repartition_if_small(candidates.select("thread_id", "sender", "full_text"))
    ).select(
        "thread_id",
        "sender",
        "model_category",
        (F.col("model_confidence") - F.coalesce(second_best_prob, F.lit(0.0))).alias(
            "margin"
        ),
        F.unhex(F.md5(null_to_empty("full_text"))).alias("text_digest"),
    )


def select_most_uncertain(
    scored: DataFrame,
    budget: SamplingBudget = SamplingBudget(),
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Select the `compute_margins` rows with the smallest margins, breaking ties by lowest key.

    Identical texts are deduplicated to the lowest `thread_id` and counted in `n_copies`. A text is
    skipped if any of its `thread_id`s is in `excluded`. All null senders share one quota.
    Deduplication, quotas and the budget are each applied map-side first, so frequent texts or
    senders do not cause skew.
    """
    flagged = scored.withColumn("is_settled", F.lit(False))
    if excluded is not None:
        excluded_keys = excluded.select(
            "thread_id", F.lit(True).alias("is_settled")
        ).distinct()
        flagged = scored.join(excluded_keys, "thread_id", "left").fillna(
            {"is_settled": False}
        )
    first_row = F.min(
        F.struct("thread_id", "sender", "model_category", "margin")
    ).alias("first")
    deduplicated = (
        flagged.groupBy("text_digest")
        .agg(
            first_row,
            F.count("*").alias("n_copies"),
            F.bool_or("is_settled").alias("is_settled"),
        )
        .filter(~F.col("is_settled"))
        .select("first.*", "n_copies")
    )
    sort_keys = ["margin", "thread_id"]
    within_quota = top_n_per_group(
        deduplicated, "sender", sort_keys, budget.per_sender
    ).drop("place")
    return within_quota.orderBy(*sort_keys).limit(budget.n_emails)
