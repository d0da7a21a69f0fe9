"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    filesystem, hadoop_path = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    return filesystem.globStatus(hadoop_path) or []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match the glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    )


def has_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under `folder` matches the glob pattern."""
    return len(_glob_status(spark, folder, pattern)) > 0


def n_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def list_files_recursive(
    spark: SparkSession, path: str, top: str | None = None
) -> tuple[str, list[str]]:
    """Return the base folder and the sorted relative paths of all files at or under `path`.

    The base folder is `path` itself, or its parent if `path` is a file. Unlike Spark's own listing,
    this includes names that start with `_` or `.`. The glob pattern `top` filters the folder's
    top-level entries.
    """
    filesystem, hadoop_path = _resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        raise FileNotFoundError(f"There is no file or folder at {path}")
    root = filesystem.getFileStatus(hadoop_path)
    folder = (
        root.getPath() if root.isDirectory() else root.getPath().getParent()
    ).toString()
    files, pending = [], [root]
    if top:
        glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(top)
        pending = list(filesystem.listStatus(hadoop_path, glob_filter))
    while pending:
        status = pending.pop()
        if status.isDirectory():
            pending.extend(filesystem.listStatus(status.getPath()))
        else:
            files.append(status.getPath().toString().removeprefix(folder).lstrip("/"))
    return folder, sorted(files)


def starts_with(spark: SparkSession, path: str, prefix: str) -> bool:
    """Return whether the file's contents start with the given ASCII prefix."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return all(stream.read() == ord(char) for char in prefix)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute path."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).depth()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and host that Spark would use."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the file or folder at the path is rewritten."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return path
    modified_at = filesystem.getFileStatus(hadoop_path).getModificationTime()
    return f"{path}:{modified_at}:{n_bytes(spark, path)}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.create(hadoop_path, False).close()


class ManagedFolder:
    """A library-owned folder that must not exist yet. The library deletes only managed folders."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._filesystem, self._target = _resolve_path(spark, path)
        if self._filesystem.exists(self._target):
            raise FileExistsError(path)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._filesystem.delete(self._target, True)

    def remove_at_exit(self) -> None:
        """Create the folder and mark it for deletion when the Spark application exits."""
        self._filesystem.mkdirs(self._target)
        self._filesystem.deleteOnExit(self._target)
