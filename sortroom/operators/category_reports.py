"""Reports on the categories in the store and on the quality of its machine labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortroom.operators.selection import is_manual, labeled_emails, scorable_emails

# 2^14 buckets give a standard error below 1%.
SENDER_SKETCH_LOG_SIZE = 14
# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def categories_in_use(emails: DataFrame, offered_categories: DataFrame) -> DataFrame:
    """Count emails per effective category and flag the categories the teacher model may assign."""
    offered_flags = offered_categories.select(
        "category", F.lit(True).alias("is_offered")
    )
    return (
        labeled_emails(emails)
        .groupBy("category")
        .agg(
            F.count("*").alias("n_emails"), F.count("manual_category").alias("n_manual")
        )
        .join(offered_flags, "category", "left")
        .fillna({"is_offered": False})
    )


def confusion_matrix(emails: DataFrame) -> DataFrame:
    """Cross-tabulate manual and machine categories. Diagonal shares are recall and precision."""

    def normalize_by(label_col: str) -> Column:
        return F.col("n_emails") / F.sum("n_emails").over(Window.partitionBy(label_col))

    return (
        emails.filter(is_manual() & F.col("ai_category").isNotNull())
        .groupBy("manual_category", "ai_category")
        .agg(
            F.count("*").alias("n_emails"),
            F.avg(F.when(_has_valid_confidence(), F.col("ai_confidence"))).alias(
                "mean_confidence"
            ),
        )
        .select(
            "manual_category",
            "ai_category",
            "n_emails",
            normalize_by("manual_category").alias("share_of_manual"),
            normalize_by("ai_category").alias("share_of_machine"),
            "mean_confidence",
        )
    )


def estimate_distinct_senders(emails: DataFrame) -> DataFrame:
    """Estimate the distinct sender count per category and across all labeled emails."""
    # Hash the senders because the HLL sketch skips empty strings, which are valid senders.
    sender_hash = F.when(F.col("sender").isNotNull(), F.xxhash64("sender"))
    per_category = (
        labeled_emails(emails)
        .groupBy("category")
        .agg(
            F.count("*").alias("n_emails"),
            F.hll_sketch_agg(sender_hash, SENDER_SKETCH_LOG_SIZE).alias("sketch"),
        )
    )
    overall = per_category.agg(
        F.coalesce(F.sum("n_emails"), F.lit(0)).alias("n_emails"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return (
        per_category.withColumn("scope", F.lit("category"))
        .unionByName(
            overall.withColumns({"scope": F.lit("all"), "category": F.lit("")})
        )
        .withColumn("est_senders", F.hll_sketch_estimate("sketch"))
        .select("scope", "category", "n_emails", "est_senders")
    )


def confidence_quantiles(emails: DataFrame) -> DataFrame:
    """Estimate confidence quantiles per machine category, excluding manually labeled emails."""
    estimates = F.percentile_approx(
        "ai_confidence", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        scorable_emails(emails)
        .filter(F.col("ai_category").isNotNull() & _has_valid_confidence())
        .groupBy("ai_category")
        .agg(F.count("*").alias("n_emails"), estimates.alias("estimates"))
        .withColumns({name: F.col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )


def _has_valid_confidence() -> Column:
    return F.col("ai_confidence").between(0, 1)
