"""Queries that apply, mine and evaluate sender and keyword rules."""

from pyspark.sql import DataFrame, SparkSession

from sortroom.operators import rule_mining, rule_review
from sortroom.operators.overrides import SenderOverrides, resolve_feed
from sortroom.operators.rule_matching import RuleList, apply_rules
from sortroom.plans.rules import export_rules
from sortroom.queries.trial import (
    HOLDOUT_START,
    create_trial_run,
    create_trial_workspace,
)
from sortroom.schemas import TRIAGE_RULES
from sortroom.sources.tables import read_emails, read_table


def hard_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sender override, if any, that applies to each email."""
    rule = _read_overrides(spark, data_dir).rule_for("sender")
    with_rule_df = read_emails(spark, data_dir).withColumn("rule", rule)
    return with_rule_df.select("thread_id", "rule.priority", "rule.category")


def resolve_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply sender overrides to the feed and suppress model predictions of reserved categories."""
    feed_df = read_table(spark, data_dir, "prediction_feed")
    return resolve_feed(
        feed_df, read_emails(spark, data_dir), _read_overrides(spark, data_dir)
    )


def sender_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labeled emails by sender and category."""
    return rule_mining.count_senders(read_emails(spark, data_dir))


def sender_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return senders with at least three, and over 80%, of their labeled emails in one category."""
    return rule_mining.pure_senders(sender_category_counts(spark, data_dir))


def sender_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent senders that reliably predict each category."""
    return rule_mining.top_senders(sender_category_counts(spark, data_dir))


def keyword_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labeled emails containing each candidate term, by category."""
    return _count_keywords(spark, data_dir).drop("term_rank")


def keyword_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate terms over three times as frequent in one category as in all the rest."""
    return rule_mining.select_discriminative_keywords(
        keyword_category_counts(spark, data_dir)
    )


def keyword_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 30 discriminative keywords per category, ranked in candidate list order."""
    return rule_mining.top_keywords(_count_keywords(spark, data_dir))


def rules_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mined sender and keyword rules as published, in a single prioritized list."""
    published_df = export_rules(
        create_trial_workspace(spark, data_dir), create_trial_run()
    ).rows
    return published_df.select(TRIAGE_RULES.names)


def rules_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first active rule that matches each stored email."""
    with_rule_df = apply_rules(
        read_emails(spark, data_dir), _read_active_rules(spark, data_dir)
    )
    return with_rule_df.select(
        "thread_id", "rule.priority", "rule.match_on", "rule.category"
    )


def rules_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the match count, first-match count and precision of each active rule."""
    return rule_review.audit_rules(
        read_emails(spark, data_dir), _read_active_rules(spark, data_dir)
    )


def sender_rules_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sender rules from older emails and report their coverage and accuracy on newer ones."""
    return rule_review.backtest_sender_rules(
        read_emails(spark, data_dir), HOLDOUT_START
    )


def rules_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emails whose category would change if newly mined rules replaced the active ones."""
    emails_df = read_emails(spark, data_dir)
    mined_rules_df = rule_mining.mine_rules(
        emails_df, read_table(spark, data_dir, "candidate_terms")
    )
    return rule_review.compare_rule_lists(
        emails_df,
        _read_active_rules(spark, data_dir),
        RuleList.from_table(mined_rules_df),
    )


def _read_overrides(spark: SparkSession, data_dir: str) -> SenderOverrides:
    return SenderOverrides.from_table(read_table(spark, data_dir, "sender_overrides"))


def _read_active_rules(spark: SparkSession, data_dir: str) -> RuleList:
    return RuleList.from_table(read_table(spark, data_dir, "triage_rules"))


def _count_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    candidates_df = read_table(spark, data_dir, "candidate_terms")
    return rule_mining.count_keywords(read_emails(spark, data_dir), candidates_df)
