"""Helpers for reading corpus tables and identifying documents without shuffling their text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroom.common import filesystem
from sortroom.common.scaling import repartition_if_small
from sortroom.sources.tables import get_table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"
KEY_TYPE = "struct<doc_id:bigint,text_hash:bigint>"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `benchmark`, `labels` or `embeddings` table from a data directory."""
    return spark.read.parquet(
        filesystem.escape_glob(get_table_path(data_dir, table_name))
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_key(*extra_cols: Column) -> Column:
    """Build a composite key from `doc_id` and a hash of the text and any extra columns.

    Unlike a row number, it is deterministic across scans and retries. Unlike `doc_id` alone, it
    works as a join key when ids are null or duplicated. Keys sort by id first.
    """
    key = F.struct(F.col("doc_id"), F.xxhash64(text_or_empty(), *extra_cols))
    return key.cast(KEY_TYPE).alias("doc_key")


def row_as_struct() -> Column:
    """Pack all columns into a `document` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("document")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `doc_key` and `text` of each row."""
    return repartition_small_input(
        docs.select(doc_key(), text_or_empty().alias("text"))
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition the input across the available cores if it comes from a single small file."""
    repartitioned = repartition_if_small(df)
    # Check the size first to avoid listing the input files of a large table.
    return (
        repartitioned if repartitioned is not df and len(df.inputFiles()) == 1 else df
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the decimal `doc_id` modulo `n_folds` is `fold`. True for null ids."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % n_folds
    return F.coalesce(remainder == fold, F.lit(True))
