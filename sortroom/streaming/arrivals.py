"""Streaming file sources that read a folder recursively with explicit schemas.

Files must appear atomically, for example by being moved into the folder. `files_per_cycle` limits
the number of files per micro-batch. Files that cannot be decoded are skipped, and the executor logs
a warning. To fail on them instead, set `spark.sql.files.ignoreCorruptFiles` to false.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from sortroom import schemas
from sortroom.sources import mbox, thread_export


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_cycle: int | None = None,
) -> DataFrame:
    """Stream rows from incoming Parquet files using the schema of the named input table."""
    return (
        _create_stream_reader(spark, files_per_cycle)
        .schema(schemas.INPUT_TABLES[table_name])
        .parquet(folder)
    )


def read_thread_export_stream(
    spark: SparkSession, folder: str, files_per_cycle: int | None = None
) -> DataFrame:
    """Stream fetches from incoming JSON export files."""
    reader = _create_stream_reader(spark, files_per_cycle).options(
        **thread_export.EXPORT_OPTIONS
    )
    return thread_export.convert_to_fetches(
        reader.schema(thread_export.EXPORT_LINE_SCHEMA).json(folder)
    )


def read_archive_stream(
    spark: SparkSession, folder: str, files_per_cycle: int | None = None
) -> DataFrame:
    """Stream records from incoming mbox files. A file is never split across micro-batches."""
    reader = _create_stream_reader(spark, files_per_cycle).options(**mbox.MBOX_OPTIONS)
    return mbox.add_file_metadata(reader.text(folder), folder)


def _create_stream_reader(
    spark: SparkSession, files_per_cycle: int | None
) -> DataStreamReader:
    ignore_corrupt_files = spark.conf.get("spark.sql.files.ignoreCorruptFiles", "true")
    reader = spark.readStream.options(
        recursiveFileLookup=True, ignoreCorruptFiles=ignore_corrupt_files
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_cycle)
        if files_per_cycle
        else reader
    )
