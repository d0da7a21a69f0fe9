"""Intermediate tables stored in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage, protects it against executor loss, and lets downstream
steps read only the columns they need.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sortroom.common.filesystem import ManagedFolder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(f"Set {CHECKPOINT_SETTING} to a folder that all executors share")


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, which is deleted when the application exits."""
    checkpoint_dir = _get_checkpoint_dir(spark).rstrip("/")
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        folder = ManagedFolder(spark, f"{checkpoint_dir}/sortroom-{uuid.uuid4().hex}")
        folder.remove_at_exit()
        _application_folders[cache_key] = folder.path
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch folder."""
    return f"{get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back. The files last until the application exits."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def staged(rows: DataFrame, part: str | None = None) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block, optionally partitioned by `part`."""
    folder = ManagedFolder(
        rows.sparkSession, new_scratch_path(rows.sparkSession, "stage")
    )
    try:
        yield _write_and_read(rows, folder.path, part)
    finally:
        folder.remove()


def _write_and_read(rows: DataFrame, path: str, part: str | None = None) -> DataFrame:
    rows.write.parquet(path, partitionBy=part)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
