"""Tests for scan, shuffle and write behavior on tables large enough to be bucketed.

All email data is synthetic.
"""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from sortroom.common.frames import create_local_dataframe
from sortroom.operators import threads
from sortroom.plans import ingest, training
from sortroom.run import Run
from sortroom.sources.layout import TableLayout, BucketSizing, get_bucket_id
from sortroom.sources.stored_table import StoredTable
from sortroom.streaming import arrivals
from sortroom.workspace import Workspace
from tests.helpers import (
    TOPICS,
    make_arrow_table,
    make_thread_document,
    make_email,
    make_fetch,
    list_table_files,
    make_message,
    new_run,
    seed,
    settings,
    table,
    make_text_part,
)

N_BUCKETS = 4
KEYS = [f"{n:016x}" for n in range(60)]


def make_fetches_df(spark, keys, first_id=1):
    valid_document = make_thread_document(make_text_part(TOPICS["Bank"] + "." * 100))
    rows = [
        make_fetch(fetch_id, key, valid_document)
        for fetch_id, key in enumerate(keys, first_id)
    ]
    return table(spark, "thread_fetches", rows)


def upsert_predictions(workspace, **categories):
    version = workspace.emails.labels.versions.last_number()
    rows = [
        {"prediction_id": version, "thread_id": k, "category": c}
        for k, c in categories.items()
    ]
    feed_df = table(workspace.spark, "prediction_feed", rows)
    return training.merge_predictions(workspace, feed_df, new_run())


def get_files_in_other_buckets(keys, *tables):
    """Return the tables' files in buckets that none of the keys hash to."""
    keys_df = create_local_dataframe(
        tables[0].spark, [(key,) for key in keys], "key string"
    )
    key_buckets = {
        f"bucket={n}"
        for (n,) in keys_df.select(get_bucket_id("key", N_BUCKETS)).collect()
    }
    assert all(tbl.n_buckets == N_BUCKETS for tbl in tables)
    return [
        file
        for tbl in tables
        for file in list_table_files(tbl)
        if file.parent.name not in key_buckets
    ]


def run_stream(start_query, workspace, input_dir, fetches_df, *options):
    input_dir.mkdir(exist_ok=True)
    file_name = f"{len(list(input_dir.iterdir()))}.parquet"
    pq.write_table(
        make_arrow_table("thread_fetches", fetches_df.toArrow().to_pylist()),
        input_dir / file_name,
    )
    stream_df = arrivals.read_table_stream(
        workspace.spark, str(input_dir), "thread_fetches"
    )
    start_query(workspace, stream_df, *options).awaitTermination()


def test_backfill_reads_and_writes_only_short_text_rows(spark, tmp_path, plan_of):
    keys = [f"{n:016x}" for n in range(20_000)]
    emails = [
        make_email(key, full_text=key * (n % 100 and 9)) for n, key in enumerate(keys)
    ]
    seed(tmp_path, emails=emails)
    sizing = BucketSizing(min_buckets=2)
    workspace = Workspace(
        spark, str(tmp_path / "workspace"), str(tmp_path), sizing=sizing
    )
    workspace.emails.compact(Run())

    short_text_df = workspace.emails.read_thin()
    assert len(
        short_text_df.collect()
    ) == 200 and "LessThan(text_bytes,100)" in plan_of(short_text_df)
    scan = short_text_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    one_page_per_file_rows = 2 * 2000
    assert scan.metrics().apply("numOutputRows").value() <= one_page_per_file_rows

    job = ingest.backfill_text(
        workspace, make_fetches_df(spark, keys[:201]), new_run("r")
    )
    assert job.counters == {"skipped": 0, "no_document": 197, "enriched": 3}
    assert workspace.emails.rows_written_by(new_run("r.backfill")).count() == 3
    assert workspace.emails.read_thin().count() == 197
    resumed_job = ingest.backfill_text(
        workspace, make_fetches_df(spark, keys[:201]), new_run("r")
    )
    assert resumed_job.counters == job.counters


def test_table_rebuckets_on_growth_and_splits_hot_key(spark, tmp_path):
    def make_skewed_df(start, end):
        thread_expr = "if(id % 3 = 0, 'hot', md5(string(id))) AS thread"
        return spark.range(start, end, 1, 8).selectExpr(
            "md5(string(-id)) AS key", thread_expr
        )

    stored_table = StoredTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("key string, thread string"),
        ["key"],
        layout=TableLayout("thread"),
        sizing=BucketSizing(bucket_bytes=300_000),
    )
    stored_table.upsert(make_skewed_df(0, 300), Run())
    assert stored_table.n_buckets == 1
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k"}):
        stored_table.upsert(make_skewed_df(0, 30_000), Run())
    assert stored_table.n_buckets == 8 and stored_table.read().count() == 30_000
    assert (
        max(pq.read_metadata(file).num_rows for file in list_table_files(stored_table))
        < 10_000
    )
    stored_table.upsert(make_skewed_df(30_000, 30_003), Run())
    assert [version.kind for version in stored_table.versions.current()] == [
        "whole",
        "changes",
    ]
    assert stored_table.look_up(make_skewed_df(0, 2)).count() == 10_002
