"""Benchmark decontamination: detect training documents that contain benchmark text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.common.scaling import join_salted, broadcast_if_small
from sortroom.common.scratch import materialize
from sortroom.functions.expressions import bind
from sortroom.llm import phrase_index
from sortroom.llm.documents import doc_key, row_as_struct, text_or_empty
from sortroom.llm.staging import Staging

WINDOW_WORDS = 10


def build_benchmark_windows(
    benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct `phrase` of `window_size` consecutive words with its source `item_ids`.

    An item shorter than the window yields one phrase, and an item with no words yields none.
    """

    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.lit(1), F.size(words) - window_size + 1)
        )
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, window_size), " ")
        )

    words = phrase_index.tokenize_for_index(text_or_empty())
    return (
        benchmark.select(
            "item_id", F.explode_outer(bind(words, build_ngrams)).alias("phrase")
        )
        .filter(F.col("phrase") != "")
        .groupBy("phrase")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `hit_words` in benchmark windows and their `item_ids`.

    `benchmark` has `item_id` and `text`. Matching ignores ASCII case and punctuation, and allows up
    to `slop` extra words within a window. `hit_words` contains sorted, 0-based word positions.

    Null or empty texts have no words and no hits, and matches never span documents. Items with a
    null id produce hits but are not listed. Duplicate items and rows do not affect the results.
    """
    with Staging(docs.sparkSession) as staging:
        index = staging.write(phrase_index.build_index(docs))
        hits = _find_hits(
            index,
            staging.write(build_benchmark_windows(benchmark, window_size)),
            slop,
            staging,
        )
        return materialize(
            phrase_index.get_indexed_documents(index)
            .join(hits, "doc_key", "left")
            .select(
                "doc_key",
                "doc_key.doc_id",
                "n_words",
                F.coalesce("hit_words", F.array()).alias("hit_words"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
            )
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a hit, preserving all columns."""
    contamination = find_contamination(docs, benchmark, window_size, slop)
    contaminated_keys = broadcast_if_small(
        contamination.filter(F.size("hit_words") > 0).select("doc_key")
    )
    return (
        docs.select(doc_key(), row_as_struct())
        .join(contaminated_keys, "doc_key", "anti")
        .select("document.*")
    )


def _find_hits(
    index: DataFrame, windows: DataFrame, slop: int, staging: Staging
) -> DataFrame:
    """Aggregate hits by document. Item lists are keyed by hash and joined once per document."""

    def union_arrays(arrays: Column | str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    windows = windows.withColumn("listing", F.unhex(F.md5(F.to_json("item_ids"))))
    hits = staging.write(
        phrase_index.search(index, windows.drop("item_ids"), slop)
        .groupBy("doc_key")
        .agg(
            union_arrays(F.sequence("start", F.col("end") - 1)).alias("hit_words"),
            F.collect_set("query.listing").alias("listings"),
        )
    )
    item_lists = windows.select("listing", "item_ids").dropDuplicates(["listing"])
    doc_list_keys = hits.select("doc_key", F.explode("listings").alias("listing"))
    items_by_doc = join_salted(doc_list_keys, item_lists, "listing", "doc_key").groupBy(
        "doc_key"
    )
    return hits.drop("listings").join(
        items_by_doc.agg(union_arrays("item_ids").alias("item_ids")), "doc_key"
    )
