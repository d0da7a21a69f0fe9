"""Read and write thread exports: JSON Lines files with one fetch and its document per line.

The document is stored as a string so that a truncated one can still be traced to its fetch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sortroom.functions.json_text import ANY_STRING_LENGTH
from sortroom.schemas import THREAD_FETCHES

EXPORT_LINE_SCHEMA = StructType(
    [*THREAD_FETCHES.fields, StructField("broken_line", StringType())]
)
EXPORT_OPTIONS = {
    **ANY_STRING_LENGTH,
    "columnNameOfCorruptRecord": "broken_line",
    "recursiveFileLookup": "true",
}


def read_thread_export(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read fetches from the export files at `path`."""
    return convert_to_fetches(
        spark.read.schema(EXPORT_LINE_SCHEMA).options(**EXPORT_OPTIONS).json(path)
    )


def convert_to_fetches(lines_df: DataFrame) -> DataFrame:
    """Convert export lines to fetches. Corrupt records get null keys so ingest quarantines them."""
    is_valid = F.col("broken_line").isNull()
    return lines_df.select(
        F.when(is_valid, F.col("fetch_id")).alias("fetch_id"),
        F.when(is_valid, F.col("thread_id")).alias("thread_id"),
        "fetched_at",
        F.coalesce("broken_line", "thread_json").alias("thread_json"),
    )


def write_thread_export(fetches_df: DataFrame, output_dir: str) -> None:
    """Write fetches as export files into a new folder."""
    fetches_df.select(THREAD_FETCHES.names).write.json(
        output_dir, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )
