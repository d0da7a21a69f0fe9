"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, including any extra ones. Documents are evaluated in
full regardless of length, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from sortroom.common.scratch import materialize
from sortroom.llm import (
    decontamination,
    line_dedup,
    near_dedup,
    packing,
    quality_rules,
    queries,
)
from sortroom.llm.documents import read_corpus_table
from sortroom.llm.staging import Staging


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove overly frequent lines and filter out low-quality documents.

    Drops documents that are null, short or repetitive, or that lose too much text to line removal.
    Exact duplicates count once towards the line limits, so that deduplication can later keep one.
    """
    rules = quality_rules.QualityRules(copies_count_once=True)
    return quality_rules.filter_quality_documents(docs, rules)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines. All rows are kept, and null text stays null."""
    return line_dedup.strip_boilerplate(
        docs, line_dedup.BoilerplateRule(copies_count_once=True)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster, and all documents with no words."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the `benchmark` table. Documents with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences, returning one row per chunk with its token `ids`.

    `packing.assemble_sequences` needs only these rows to build the sequences. Null text yields just
    the end token, and long documents are split into multiple chunks.
    """
    return packing.pack(queries.training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with Staging(spark) as staging:
        for stage in filter_stages:
            docs = staging.write(stage(spark, docs, sf_dir))
            staging.release_shuffles()
        return materialize(final_stage(spark, docs, sf_dir))
