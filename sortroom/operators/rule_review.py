"""Evaluate rule lists against stored emails, before and after deployment."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.common.scaling import repartition_if_small
from sortroom.functions.expressions import with_pushdown_barrier
from sortroom.operators.rule_matching import RuleList, stored_body
from sortroom.operators.rule_mining import mine_rules
from sortroom.operators.selection import effective_category, labeled_emails


def audit_rules(emails: DataFrame, rules: RuleList) -> DataFrame:
    """Count how often each rule matches, is the first match and assigns the correct category."""
    matches = (
        repartition_if_small(emails)
        .select(
            effective_category().alias("actual"),
            with_pushdown_barrier(rules.matches("sender", stored_body())).alias(
                "positions"
            ),
        )
        .withColumn("winner", F.array_min("positions"))
        .select("actual", "winner", F.explode("positions").alias("position"))
    )
    is_first_match = F.col("position") == F.col("winner")
    is_correct = F.col("actual") == rules.rule_at("position")["category"]
    counts = matches.groupBy("position").agg(
        F.count("*").alias("n_matches"),
        F.count_if(is_first_match).alias("n_wins"),
        F.count_if(is_first_match & F.col("actual").isNotNull()).alias("n_judged"),
        F.count_if(is_first_match & is_correct).alias("n_correct"),
    )
    positions = emails.sparkSession.range(len(rules.rules), numPartitions=1)
    status = F.when(F.col("n_matches") == 0, "dead").when(
        F.col("n_wins") == 0, "shadowed"
    )
    return (
        positions.select(F.col("id").cast("int").alias("position"))
        .join(counts, "position", "left")
        .fillna(0)
        .withColumn("rule", rules.rule_at("position"))
        .select(
            "rule.*",
            "n_matches",
            "n_wins",
            "n_judged",
            "n_correct",
            F.try_divide("n_correct", "n_judged").alias("hit_rate"),
            status.otherwise("active").alias("status"),
        )
    )


def backtest_sender_rules(emails: DataFrame, cutoff: datetime) -> DataFrame:
    """Mine sender rules from emails stored before `cutoff`; evaluate per category on the rest."""
    is_before_cutoff = F.col("created_at") < F.lit(cutoff)
    rules = RuleList.from_table(mine_rules(emails.filter(is_before_cutoff)))
    return (
        labeled_emails(emails.filter(~is_before_cutoff))
        .select(
            "category",
            rules.first_match("sender", F.lit(""))["category"].alias("given"),
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("n_emails"),
            F.count("given").alias("n_matched"),
            F.count_if(F.col("given") == F.col("category")).alias("n_correct"),
        )
        .withColumns(
            {
                "coverage": F.col("n_matched") / F.col("n_emails"),
                "hit_rate": F.try_divide("n_correct", "n_matched"),
            }
        )
    )


def compare_rule_lists(
    emails: DataFrame, old_rules: RuleList, new_rules: RuleList
) -> DataFrame:
    """Return the emails whose category would change if `new_rules` replaced `old_rules`."""
    matched_rules = F.struct(
        old_rules.first_match("sender", stored_body()).alias("old"),
        new_rules.first_match("sender", stored_body()).alias("new"),
    )
    old_rule = F.col("rule.old")
    new_rule = F.col("rule.new")
    effect = (
        F.when(old_rule.isNull(), "gained")
        .when(new_rule.isNull(), "lost")
        .otherwise("moved")
    )
    return (
        repartition_if_small(emails)
        .withColumn("rule", with_pushdown_barrier(matched_rules))
        .filter(~old_rule["category"].eqNullSafe(new_rule["category"]))
        .select(
            "thread_id",
            old_rule["priority"].alias("old_priority"),
            old_rule["category"].alias("old_category"),
            new_rule["priority"].alias("new_priority"),
            new_rule["category"].alias("new_category"),
            effect.alias("effect"),
            effective_category().alias("stored_category"),
        )
    )
