"""Workspace maintenance: compact, load and export tables, and list obsolete folders."""

from pyspark.sql import functions as F

from sortroom.plans.teacher_waves import list_logged_wave_folders
from sortroom.run import Run
from sortroom.sources.tables import get_table_path
from sortroom.sources.versions import CHANGE_SET
from sortroom.workspace import Workspace


def compact_tables(workspace: Workspace, run: Run) -> list[str]:
    """Compact each table that has change sets into a full snapshot, and return the table names."""
    compacted = []
    for name, table in workspace.tables.items():
        versions = (
            version for part in table.parts for version in part.versions.current()
        )
        if any(version.kind == CHANGE_SET for version in versions):
            table.compact(run)
            compacted.append(name)
    return compacted


def load_table(workspace: Workspace, name: str, path: str, run: Run) -> None:
    """Overwrite a table with the Parquet files at `path`. Raises `ValueError` on duplicate keys."""
    table = workspace.tables[name]
    df = workspace.spark.read.schema(table.schema).parquet(path)
    if duplicate := df.groupBy(*table.key).count().filter(F.col("count") > 1).first():
        raise ValueError(f"A key of {name} is repeated: {duplicate.asDict()}")
    table.replace(df, run.step("load"))


def export_tables(workspace: Workspace, data_dir: str) -> None:
    """Export every table to `data_dir` as plain Parquet. The table paths must not already exist."""
    for name, table in workspace.tables.items():
        table.read().write.parquet(get_table_path(data_dir, name))


def list_superseded_folders(workspace: Workspace) -> list[str]:
    """List the folders that are safe to delete once no job is running or waiting to be resumed.

    The retention policy for old versions is up to the owner, so nothing is deleted here.
    """
    histories = [
        *(part.versions for table in workspace.tables.values() for part in table.parts),
        *map(workspace.parked_batches, workspace.streams_that_parked()),
        workspace.models.versions,
    ]
    old_versions = [folder for history in histories for folder in history.superseded()]
    return old_versions + list_logged_wave_folders(workspace)
