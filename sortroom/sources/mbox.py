"""Read and write mbox files.

Each archive entry consists of a line starting with 'From ', the message bytes and a trailing
line feed. Spark's text source splits files on those lines, so even a single large archive
is read in parallel, and it preserves bytes that are not valid UTF-8.
"""

import itertools
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortroom.common import filesystem
from sortroom.common.scaling import broadcast_if_small
from sortroom.common.scratch import materialize, new_scratch_path, staged
from sortroom.common.task_files import SharedFolder
from sortroom.functions.expressions import register_pickle_by_value
from sortroom.sources.archive_files import (
    SEPARATOR,
    ArchiveListing,
    archive_name,
    escape_path,
    list_archives,
    create_readable_copies,
)

register_pickle_by_value(__name__)

MBOX_OPTIONS = {"lineSep": f"\n{SEPARATOR}", "recursiveFileLookup": "true"}

_SEPARATOR_LINE = b"From MAILER-DAEMON Thu Jan  1 00:00:00 1970\n"
_COPY_BUFFER_BYTES = 8 << 20
_PART_FILE_SCHEMA = pa.schema(
    [("archive_name", pa.string()), ("first_id", pa.int64()), ("name", pa.string())]
)


def read_mbox(spark: SparkSession, path: str) -> DataFrame:
    """Read messages from the mbox files at or under `path`, preserving their exact bytes.

    Columns: `archive_name` (the file path relative to `path`), `entry_id` (the message's 1-based
    position in its file) and `raw_message`.
    """
    return _number_entries(
        materialize(_add_read_position(scan_records(spark, list_archives(spark, path))))
    )


def scan_records(spark: SparkSession, listing: ArchiveListing) -> DataFrame:
    """Read separator-delimited records from the listed archives, using escaped copies if needed."""

    def read_files(folder: str, paths: list[str]) -> DataFrame:
        reader = spark.read.options(**MBOX_OPTIONS)
        return add_file_metadata(
            reader.text([filesystem.escape_glob(input_path) for input_path in paths]),
            folder,
        )

    path, folder, readable_names, misread_names, _ = listing
    if not misread_names:
        return read_files(folder, [path])
    scratch_path = create_readable_copies(spark, folder, misread_names)
    return read_files(folder, [f"{folder}/{name}" for name in readable_names]).union(
        read_files(scratch_path, [scratch_path])
    )


def add_file_metadata(records_df: DataFrame, folder: str) -> DataFrame:
    """Add the file path, archive name and split offset to batch or streaming text records."""
    return records_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        archive_name(records_df.sparkSession, folder).alias("archive_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        "value",
    )


@contextmanager
def staged_entries(records: DataFrame) -> Iterator[DataFrame]:
    """Yield `read_mbox` rows from `add_file_metadata` output, valid only in the `with` block."""
    with staged(_add_read_position(records)) as staged_df:
        yield _number_entries(staged_df)


def _add_read_position(records: DataFrame) -> DataFrame:
    separator_length = F.octet_length(F.substring_index("value", "\n", 1))
    return records.select(
        "file_path",
        "archive_name",
        "split_start",
        F.monotonically_increasing_id().alias("position"),
        F.col("value").startswith(SEPARATOR).alias("has_separator"),
        F.substr(F.col("value").cast("binary"), separator_length + 2).alias("content"),
    )


def _number_entries(records: DataFrame) -> DataFrame:
    """Number materialized records sequentially within each file, using per-split offsets."""
    # Only a file's first record retains its separator. Without one, it is a preamble, not a message.
    has_preamble = (F.col("split_start") == 0) & ~F.min_by("has_separator", "position")
    file_window = Window.partitionBy("file_path")
    cumulative_count = F.sum("n_messages").over(file_window.orderBy("split_start"))
    split_offsets_df = (
        records.groupBy("file_path", "split_start")
        .agg(
            (F.count("*") - has_preamble.cast("long")).alias("n_messages"),
            F.max("position").alias("last_position"),
        )
        .select(
            "file_path",
            "split_start",
            (cumulative_count - F.col("last_position")).alias("shift"),
            F.sum("n_messages").over(file_window).alias("n_in_file"),
        )
    )
    entry_id = F.col("position") + F.col("shift")
    content = F.col("content")
    raw_message = F.when(
        entry_id == F.col("n_in_file"), _strip_trailing_blank_line(content)
    )
    return (
        records.join(broadcast_if_small(split_offsets_df), ["file_path", "split_start"])
        .filter(entry_id >= 1)
        .select(
            entry_id.alias("entry_id"),
            "archive_name",
            raw_message.otherwise(content).alias("raw_message"),
        )
    )


def _strip_trailing_blank_line(content: Column) -> Column:
    trimmed = F.substr(content, F.lit(1), F.octet_length(content) - 1)
    return F.when(F.endswith(content, F.lit(b"\n\n")), trimmed).otherwise(content)


def write_mbox(entries_df: DataFrame, folder: str) -> int:
    """Write one mbox file per `archive_name`, in `entry_id` order, and return the file count.

    Large archives are sorted and written as part files in parallel, so only the final
    concatenation runs in a single task. File names that Spark cannot read are escaped.
    """
    spark = entries_df.sparkSession
    staging_folder = filesystem.ManagedFolder(
        spark, new_scratch_path(spark, "mbox-pieces")
    )
    source = filesystem.qualify_path(spark, staging_folder.path)
    target = filesystem.qualify_path(spark, folder)
    filesystem.make_folder(spark, folder)
    try:
        return (
            entries_df.select("archive_name", "entry_id", "raw_message")
            .orderBy("archive_name", "entry_id")
            .mapInArrow(
                partial(_write_part_files, source),
                "archive_name string, first_id long, name string",
            )
            .groupBy("archive_name")
            .agg(
                F.sort_array(F.collect_list(F.struct("first_id", "name")))[
                    "name"
                ].alias("pieces")
            )
            .mapInArrow(
                partial(_concatenate_part_files, source, target), "archive_name string"
            )
            .count()
        )
    finally:
        staging_folder.remove()


def _write_part_files(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = SharedFolder(location)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for archive, group in itertools.groupby(
        entries, key=lambda entry: entry["archive_name"]
    ):
        first_entry = next(group)
        part_name = uuid.uuid4().hex
        with folder.create(part_name) as part_file:
            for entry in itertools.chain([first_entry], group):
                part_file.write(_SEPARATOR_LINE + entry["raw_message"] + b"\n")
        yield pa.record_batch(
            [[archive], [first_entry["entry_id"]], [part_name]],
            schema=_PART_FILE_SCHEMA,
        )


def _concatenate_part_files(
    source: str, target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    staging_folder = SharedFolder(source)
    output_folder = SharedFolder(target)
    for batch in batches:
        for archive in batch.to_pylist():
            name = archive["archive_name"]
            if {"", ".", ".."} & set((name or "").split("/")):
                raise ValueError(f"{name!r} is not a path below the folder")
            with output_folder.create(escape_path(name)) as output_file:
                for part_name in archive["pieces"]:
                    with staging_folder.open(part_name) as part_file:
                        shutil.copyfileobj(part_file, output_file, _COPY_BUFFER_BYTES)
        yield batch.select(["archive_name"])
