"""Archive file discovery and escaping for file names that Spark would skip or misread.

An archive's name is its path relative to the input folder. Spark ignores names starting with `_` or
`.`, cannot open some that contain a colon, and infers compression from the extension. All readers
and writers here use an *escaped* form of such names, percent-encoded and ending in `.escaped`.
"""

import re
import shutil
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sortroom.common import filesystem
from sortroom.common.frames import create_local_dataframe
from sortroom.common.scratch import new_scratch_path
from sortroom.common.task_files import UNFINISHED_SUFFIX, SharedFolder
from sortroom.functions.expressions import register_pickle_by_value
from sortroom.functions.text import replace_each

register_pickle_by_value(__name__)

SEPARATOR = "From "
ESCAPED_SUFFIX = ".escaped"
HIDDEN_NAMES_GLOB = "[_.]*"

_HIDDEN_PATTERN = re.compile(r"(\A|/)[_.]")
# Temporary paths that the Hadoop shell, its output committers and this library use while writing.
_IN_PROGRESS_PATTERN = re.compile(
    rf"\._COPYING_(/|\Z)|(\A|/)_temporary/|{re.escape(UNFINISHED_SUFFIX)}\Z"
)
_UNREADABLE_PATTERN = re.compile(r"(\A|/)[_.]|:|\._COPYING_(/|\Z)")
# File extensions that make Spark's text reader apply a compression codec.
_COMPRESSED_PATTERN = re.compile(
    r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\Z", re.IGNORECASE
)


class ArchiveListing(NamedTuple):
    """Files at or under `path`, listed by their paths relative to `folder`.

    Spark can read `readable` archives directly, while `misread` ones need escaped names. `skipped`
    holds in-progress uploads and hidden files with no leading mbox separator, such as `_SUCCESS`.
    """

    path: str
    folder: str
    readable: list[str]
    misread: list[str]
    skipped: list[str]


def escape_path(relative_path: str) -> str:
    """Escape the segments of a relative path where needed."""

    def escape_segment(segment: str) -> str:
        if not (
            _UNREADABLE_PATTERN.search(segment)
            or _COMPRESSED_PATTERN.search(segment)
            or segment.endswith(ESCAPED_SUFFIX)
        ):
            return segment
        return (
            re.sub(r"\A[_.]|[%:]", lambda match: f"%{ord(match[0]):02X}", segment)
            + ESCAPED_SUFFIX
        )

    return "/".join(map(escape_segment, relative_path.split("/")))


def archive_name(spark: SparkSession, folder: str) -> Column:
    """Return each row's archive name: its unescaped source file path relative to `folder`."""

    def percent_decode(text: Column) -> Column:
        return F.try_url_decode(replace_each(text, {"+": "%2B"}))

    def unescape_segment(segment: Column) -> Column:
        stem = F.left(segment, F.length(segment) - len(ESCAPED_SUFFIX))
        return F.coalesce(
            F.when(segment.endswith(ESCAPED_SUFFIX), percent_decode(stem)), segment
        )

    prefix_pattern = rf"\A[^/]*(//[^/]*)?(/[^/]+){{{filesystem.depth(spark, folder)}}}/"
    relative_path = percent_decode(
        F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    )
    return F.array_join(F.transform(F.split(relative_path, "/"), unescape_segment), "/")


def list_archives(
    spark: SparkSession, path: str, top_level_glob: str | None = None
) -> ArchiveListing:
    """List and classify the files at or under `path`, optionally filtering top-level entries."""
    folder, names = filesystem.list_files_recursive(spark, path, top_level_glob)
    listing = ArchiveListing(path, folder, [], [], [])

    def starts_with_separator(name: str) -> bool:
        return filesystem.starts_with(spark, f"{folder}/{name}", SEPARATOR)

    for name in names:
        if _IN_PROGRESS_PATTERN.search(name):
            listing.skipped.append(name)
        elif ":" in name:
            listing.misread.append(name)
        elif _HIDDEN_PATTERN.search(name):
            (
                listing.misread if starts_with_separator(name) else listing.skipped
            ).append(name)
        elif _COMPRESSED_PATTERN.search(name) and starts_with_separator(name):
            listing.misread.append(name)
        else:
            listing.readable.append(name)
    return listing


def create_readable_copies(spark: SparkSession, folder: str, names: list[str]) -> str:
    """Copy files on executors to a scratch folder under escaped names, and return its path."""
    scratch_path = filesystem.qualify_path(spark, new_scratch_path(spark, "archives"))

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = SharedFolder(folder)
        target = SharedFolder(scratch_path)
        for batch in batches:
            for name in batch["name"].to_pylist():
                with source.open(name) as input_file, target.create(
                    escape_path(name)
                ) as output_file:
                    shutil.copyfileobj(input_file, output_file)
            yield batch

    names_df = create_local_dataframe(spark, [(name,) for name in names], "name string")
    names_df.mapInArrow(copy_files, names_df.schema).write.format("noop").mode(
        "append"
    ).save()
    return scratch_path
