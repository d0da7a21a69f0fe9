"""Tests that approximate queries match exact results within their error bounds."""

from collections import defaultdict

from pyspark.sql import functions as F

from sortroom.operators import category_reports
from sortroom.queries import features, features_sql, store
from sortroom.queries.common_sql import LABELED_EMAILS
from tests.helpers import index_by_key, make_email, load, collect_rows, run_sql, table


def test_approx_vocabulary_matches_exact_except_for_ties(spark, data_dir):
    query = f"""
        SELECT term, n_words, sum(n_times)::BIGINT AS n
        FROM ({features_sql.TERM_COUNTS}) JOIN {LABELED_EMAILS} USING (thread_id) GROUP BY ALL
    """
    exact = index_by_key(run_sql(data_dir, query).to_pylist(), "term", "n", "n_words")
    estimated = index_by_key(
        features.vocabulary_approx(spark, data_dir), "term", "est_count", "n_words"
    )
    assert estimated.items() <= exact.items()
    assert (
        sorted(n for n, _ in estimated.values())
        == sorted(n for n, _ in exact.values())[-5000:]
    )


def test_distinct_sender_estimate_is_within_five_percent(spark, data_dir):
    query = f"""
        SELECT if(category IS NULL, 'all', 'category') AS scope, coalesce(category, '') AS name,
            count(*) AS n_emails, count(DISTINCT sender) AS n_senders
        FROM {LABELED_EMAILS} GROUP BY ROLLUP (category)
    """
    exact = {(r["scope"], r["name"]): r for r in run_sql(data_dir, query).to_pylist()}
    estimated = collect_rows(store.sender_reach_approx(spark, data_dir))
    assert len(estimated) == len(exact)
    for row in estimated:
        expected = exact[row["scope"], row["category"]]
        assert row["n_emails"] == expected["n_emails"]
        assert (
            abs(row["est_senders"] - expected["n_senders"])
            <= 0.05 * expected["n_senders"]
        )


def test_distinct_sender_estimate_handles_null_empty_and_high_cardinality(spark):
    rows = [
        make_email("1", ai_category="null"),
        make_email("2", ai_category="empty", sender=""),
    ]
    small_df = table(spark, "emails", rows)
    large_df = spark.range(200_000).select(
        F.col("id").cast("string").alias("sender"), F.lit("many").alias("ai_category")
    )
    estimates_df = category_reports.estimate_distinct_senders(
        small_df.unionByName(large_df, allowMissingColumns=True)
    )
    estimates = index_by_key(estimates_df, "category", "est_senders")
    assert (estimates["null"], estimates["empty"]) == (0, 1)
    assert all(190_000 < estimates[name] < 210_000 for name in ("many", ""))
    assert category_reports.estimate_distinct_senders(small_df.limit(0)).collect() == [
        ("all", "", 0, 0)
    ]


def test_confidence_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    confidences_by_category = defaultdict(list)
    for row in load(data_dir, "emails"):
        is_valid = row["ai_confidence"] is not None and 0 <= row["ai_confidence"] <= 1
        if (
            row["manual_category"] is None
            and row["ai_category"] is not None
            and is_valid
        ):
            confidences_by_category[row["ai_category"]].append(row["ai_confidence"])
    estimated = index_by_key(
        store.confidence_quantiles_approx(spark, data_dir), "ai_category"
    )
    assert {category: row["n_emails"] for category, row in estimated.items()} == {
        category: len(values) for category, values in confidences_by_category.items()
    }
    for category, values in confidences_by_category.items():
        n, ranked = len(values), list(enumerate(sorted(values), 1))
        for column, quantile in category_reports.QUANTILES.items():
            within_tolerance = [
                value
                for rank, value in ranked
                if abs(rank - quantile * n) <= n / 100 + 1
            ]
            assert estimated[category][column] in within_tolerance
