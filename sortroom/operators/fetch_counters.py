"""Daily counters of the thread documents that the sync service receives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.functions.dates import utc_day
from sortroom.schemas import SYNC_COUNTERS


def fetch_outcomes(parsed: DataFrame) -> DataFrame:
    """Return one row per distinct fetch, with its UTC day, thread and parse status."""
    is_parsed = F.col("reject_reason").isNull()
    return (
        parsed.filter(F.col("fetch_id").isNotNull())
        .select(
            "fetch_id",
            "thread_id",
            utc_day("fetched_at").alias("fetch_day"),
            is_parsed.alias("is_parsed"),
            (is_parsed & ~F.col("readable")).alias("has_bad_date"),
        )
        .distinct()
    )


def update_daily_counters(
    counters: DataFrame, outcomes: DataFrame, emails: DataFrame
) -> DataFrame:
    """Return the daily counters incremented with new rows from `fetch_outcomes`."""
    stored_keys = emails.select("thread_id", F.lit(True).alias("is_stored"))
    # Pre-aggregate to one row per day and thread so a hot key does not skew the join.
    increments = (
        outcomes.groupBy("fetch_day", "thread_id")
        .agg(
            F.count("*").alias("n_fetched"),
            F.count_if("is_parsed").alias("n_parsed"),
            F.count_if(~F.col("is_parsed")).alias("n_rejected"),
            F.count_if("has_bad_date").alias("n_bad_dates"),
        )
        .join(stored_keys, "thread_id", "left")
        .withColumn(
            "n_unstored", F.when(F.col("is_stored"), 0).otherwise(F.col("n_parsed"))
        )
        .select(SYNC_COUNTERS.names)
    )
    totals = [
        F.sum(name).alias(name) for name in SYNC_COUNTERS.names if name != "fetch_day"
    ]
    return counters.unionByName(increments).groupBy("fetch_day").agg(*totals)
