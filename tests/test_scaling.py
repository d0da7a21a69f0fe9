"""Force the large-input code paths on small inputs and check key query plans."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sortroom.common import scaling
from sortroom.common.ranking import add_row_numbers
from sortroom.operators.features import fit_vocabulary
from sortroom.queries import ingest, rules, store
from sortroom.workspace import Workspace
from tests.helpers import index_by_key, make_email, seed, table


def test_skewed_join_distributes_hot_key_evenly(spark, nothing_is_small):
    skewed_df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") < 3000, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(6000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("fact")
    )
    joined_df = scaling.join_skewed(skewed_df, lookup_df, "key", "id")
    actual = index_by_key(
        joined_df.withColumn("task", F.spark_partition_id()), "id", "fact", "task"
    )
    expected = [0] * 3000 + [-n for n in range(3000, 6000)] + [None] * 3000
    assert [actual[n][0] for n in range(9000)] == expected
    assert (
        max(Counter(partition for _, partition in actual.values()).values())
        < 1.25 * 9000 / 8
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, nothing_is_small):
    numbered_df = add_row_numbers(
        spark.range(1000).repartition(3), [F.desc("id")], "place"
    )
    assert len(numbered_df.inputFiles()) == 8
    assert index_by_key(numbered_df, "id", "place") == {
        n: 1000 - n for n in range(1000)
    }


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(scaling.collect_bounded(spark.range(3), "rules", limit=3)) == 3
    with pytest.raises(scaling.TooManyRowsError):
        scaling.collect_bounded(spark.range(4), "rules", limit=3)


def test_lookup_with_few_keys_uses_predicate_pushdown(
    spark, data_dir, tmp_path, plan_of
):
    batch_df = table(
        spark,
        "emails",
        [make_email("b"), make_email("a"), make_email(None)] * scaling.MAX_PUSHED_KEYS,
    )
    matched_df = Workspace(spark, str(tmp_path), data_dir).emails.look_up(batch_df)
    assert "PushedFilters: [In(thread_id, [a,b])]" in plan_of(matched_df)


@pytest.mark.parametrize("max_keys", [2, 100])
def test_lookup_returns_only_requested_keys(
    spark, workspace, tmp_path, monkeypatch, max_keys
):
    monkeypatch.setattr(scaling, "MAX_PUSHED_KEYS", max_keys)
    requested = [make_email(key) for key in ("", "it's \\ ${x}", "é😀")]
    seed(tmp_path, emails=[*requested, make_email("between")])
    matched_df = workspace.emails.look_up(table(spark, "emails", requested * 2))
    assert set(index_by_key(matched_df, "thread_id")) == {
        row["thread_id"] for row in requested
    }


@pytest.mark.parametrize("max_keys", [2, 100])
def test_lookup_keys_are_reusable_across_tables(
    spark, data_dir, tmp_path, monkeypatch, max_keys
):
    monkeypatch.setattr(scaling, "MAX_PUSHED_KEYS", max_keys)
    workspace = Workspace(spark, str(tmp_path), data_dir)
    tables = (workspace.emails, workspace.mailbox)
    key_counts = [
        Counter(key for (key,) in t.read().select("thread_id").collect())
        for t in tables
    ]
    requested = sorted(key_counts[0] & key_counts[1])[:50:10]
    keys = workspace.mailbox.keys_in(
        table(spark, "emails", [make_email(key) for key in requested])
    )
    for df, counts in zip((t.read(keys) for t in tables), key_counts):
        assert Counter(row.thread_id for row in df.collect()) == {
            k: counts[k] for k in requested
        }


def test_joined_batch_is_repartitioned_across_cores(spark, data_dir, tmp_path):
    batch_df = Workspace(spark, str(tmp_path), data_dir).emails.read()
    joined_df = batch_df.join(
        batch_df.select("thread_id").distinct(), "thread_id", "left"
    )
    counts_df = (
        scaling.repartition_if_small(joined_df, sized_like=batch_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert len(partition_sizes) >= min(2, spark.sparkContext.defaultParallelism)
    assert sum(partition_sizes) == batch_df.count()


def test_unlabeled_queue_reads_text_only_for_top_rows(spark, data_dir, plan_of):
    plan = plan_of(store.unlabeled_queue(spark, data_dir))
    assert plan.count("PushedFilters: [In(thread_id") == 2


def test_mime_part_inventory_does_not_shuffle_thread_json(spark, data_dir, plan_of):
    assert "first(thread_json" not in plan_of(
        ingest.mime_part_inventory(spark, data_dir)
    )


def test_trigram_tied_at_vocabulary_cutoff_is_not_pruned(spark):
    emails_df = table(spark, "emails", [make_email("a", full_text="aa zz yy")])
    assert set(index_by_key(fit_vocabulary(emails_df, [], 3), "term")) == {
        "aa",
        "aa zz",
        "aa zz yy",
    }


def test_sender_rules_prune_text_columns(spark, data_dir, plan_of):
    plan = plan_of(rules.sender_rules(spark, data_dir))
    assert (
        "ReadSchema: struct<sender:string,ai_category:string,manual_category:string>"
        in plan
    )


def test_category_sample_applies_limit_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(store.category_sample(spark, data_dir))
    assert "20, Partial" in plan
    assert "PushedFilters: [IsNotNull(manual_category)]" in plan


def test_filters_do_not_repeat_parsing(spark, data_dir, plan_of):
    plan_nodes = plan_of(ingest.header_fields(spark, data_dir)).split("\n\n")
    # One parse, plus two fallbacks in the same expression for documents that fail to parse.
    assert [
        node.count("from_json(") for node in plan_nodes if "from_json(" in node
    ] == [3]
    assert plan_of(ingest.html_to_text(spark, data_dir)).count(") ArrowEvalPython") == 1


def test_lookup_with_many_keys_avoids_shuffle(
    spark, workspace, tmp_path, monkeypatch, plan_of
):
    monkeypatch.setattr(scaling, "MAX_PUSHED_KEYS", 1)
    seed(tmp_path, emails=[make_email(key) for key in "abcde"])
    batch_df = table(spark, "emails", [make_email(key) for key in "aacez"])
    matched_df = workspace.emails.look_up(batch_df)
    assert "hashpartitioning" not in plan_of(matched_df)
    assert sorted(row.thread_id for row in matched_df.collect()) == ["a", "c", "e"]


def test_fit_vocabulary_skips_repartition_when_every_core_has_an_input_split(
    spark, workspace, tmp_path, monkeypatch, plan_of
):
    seed(
        tmp_path,
        emails=[make_email(str(n), full_text=f"word{n} and more") for n in range(200)],
    )
    emails_df = workspace.emails.read()
    bytes_per_core = (
        scaling.estimate_size_bytes(emails_df) // spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(scaling, "_FULL_SPLIT_BYTES", bytes_per_core // 2)
    monkeypatch.setattr(scaling, "_MIN_BYTES_PER_TASK", 1)
    assert "RoundRobinPartitioning" not in plan_of(fit_vocabulary(emails_df, [], 10))


def test_key_filter_uses_range_without_distinct_for_high_cardinality_batch(
    spark, monkeypatch
):
    batch_df = spark.range(5, 500_000)
    condition, is_exact = scaling.build_key_filter(
        batch_df.select((batch_df.id % 2 * 7).alias("id")), "id"
    )
    assert is_exact and [
        row.id for row in spark.range(9).filter(condition).collect()
    ] == [0, 7]
    monkeypatch.setattr(type(batch_df), "distinct", None)
    condition, is_exact = scaling.build_key_filter(batch_df, "id")
    assert (
        not is_exact
        and spark.range(600_000).filter(condition).count() == batch_df.count()
    )
