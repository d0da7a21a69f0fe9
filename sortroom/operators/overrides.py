"""Fixed sender rules, defined by the mailbox owner, that take precedence over any prediction."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.common.scaling import join_skewed, collect_bounded
from sortroom.functions.expressions import bind
from sortroom.operators.rule_matching import SENDER, Rule, RuleList

REVIEW_CATEGORY = "Other/Review"


@dataclass(frozen=True)
class SenderOverrides:
    """Sender rules and the `reserved` categories that only those rules may assign."""

    rules: RuleList
    reserved: frozenset[str]

    @classmethod
    def from_table(cls, overrides: DataFrame) -> SenderOverrides:
        """Load overrides from a table of `priority`, `pattern`, `category` and `reserved`."""
        rows = collect_bounded(overrides, "sender overrides")
        return cls(
            RuleList(
                Rule(row.priority, SENDER, row.pattern, row.category) for row in rows
            ),
            frozenset(row.category for row in rows if row.reserved),
        )

    def rule_for(self, sender: Column | str) -> Column:
        """Return the first rule whose pattern is a substring of the lowercased sender, or null."""
        return self.rules.first_match(sender, F.lit(""))

    def resolve(
        self, rule_category: Column, category: Column, confidence: Column
    ) -> Column:
        """Apply the overrides to a prediction, returning a (category, confidence, decided_by) struct.

        A matching rule takes precedence, with confidence 1.0. If no rule matches, a reserved
        category is replaced with `REVIEW_CATEGORY` and the predicted confidence is kept.
        """

        def build_label(
            label_category: Column, label_confidence: Column, decided_by: str
        ) -> Column:
            return F.struct(
                label_category.alias("category"),
                label_confidence.alias("confidence"),
                F.lit(decided_by).alias("decided_by"),
            )

        review_label = build_label(F.lit(REVIEW_CATEGORY), confidence, "guard")
        fallback_label = F.when(
            category.isin(sorted(self.reserved)), review_label
        ).otherwise(build_label(category, confidence, "model"))
        rule_label = bind(
            rule_category,
            lambda name: F.when(
                name.isNotNull(), build_label(name, F.lit(1.0), "rule")
            ),
        )
        return F.coalesce(rule_label, fallback_label)


def resolve_feed(
    feed: DataFrame, emails: DataFrame, overrides: SenderOverrides
) -> DataFrame:
    """Return the distinct predictions for stored emails, with the overrides applied."""
    rule_categories = emails.select(
        "thread_id", overrides.rule_for("sender")["category"].alias("rule_category")
    )
    predictions = (
        feed.filter(F.col("thread_id").isNotNull())
        .select("prediction_id", "thread_id", "category", "confidence")
        .distinct()
    )
    label = overrides.resolve(
        F.col("rule_category"), F.col("category"), F.col("confidence")
    )
    return (
        join_skewed(predictions, rule_categories, "thread_id", "prediction_id", "inner")
        .select("prediction_id", "thread_id", label.alias("label"))
        .select("prediction_id", "thread_id", "label.*")
    )
