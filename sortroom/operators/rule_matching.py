"""Rule-based email classification using an ordered list of literal sender and body patterns."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.common.scaling import collect_bounded, repartition_if_small
from sortroom.functions.expressions import collection_literal
from sortroom.functions.substrings import find_matching_patterns
from sortroom.schemas import TRIAGE_RULES

SENDER = "sender"
BODY = "body"


class Rule(NamedTuple):
    """Assigns `category` to emails whose lowercased `match_on` text contains `pattern`."""

    priority: int
    match_on: str
    pattern: str
    category: str


class RuleList:
    """Rules in priority order, compiled to column expressions to avoid a join when matching."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = sorted(rules)

    @classmethod
    def from_table(cls, rules: DataFrame) -> RuleList:
        """Load rules from a table of `priority`, `match_on`, `pattern` and `category`."""
        return cls(
            Rule(*row) for row in collect_bounded(rules.select(*Rule._fields), "rules")
        )

    def matches(self, sender: Column | str, body: Column | str) -> Column:
        """Return the zero-based positions of all matching rules."""
        return F.concat(
            find_matching_patterns(sender, self._patterns(SENDER)),
            find_matching_patterns(body, self._patterns(BODY)),
        )

    def first_match(self, sender: Column | str, body: Column | str) -> Column:
        """Return the matching rule with the lowest `priority` value as a struct, or null."""
        return self.rule_at(F.array_min(self.matches(sender, body)))

    def rule_at(self, position: Column | str) -> Column:
        """Return the rule at `position` as a struct."""
        rules = [rule._asdict() for rule in self.rules]
        return F.get(
            collection_literal(rules, f"array<{TRIAGE_RULES.simpleString()}>"), position
        )

    def _patterns(self, match_on: str) -> dict[int, str]:
        return {
            i: rule.pattern
            for i, rule in enumerate(self.rules)
            if rule.match_on == match_on
        }


def stored_body() -> Column:
    """Return the plain-text body of a stored email. Archive emails store HTML in `raw_body`."""
    is_archive_mail = F.col("thread_id").startswith("<")
    return F.when(is_archive_mail, F.col("full_text")).otherwise(F.col("raw_body"))


def apply_rules(emails: DataFrame, rules: RuleList) -> DataFrame:
    """Add the first matching `rule` to each stored email, or null if none matches."""
    return repartition_if_small(emails).withColumn(
        "rule", rules.first_match("sender", stored_body())
    )
