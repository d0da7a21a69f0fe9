"""Temporary staging tables scoped to a single operator call.

Tables are stored in the cluster's shared checkpoint directory, so they truncate lineage and
survive executor loss.
"""

import itertools

from pyspark.sql import DataFrame, SparkSession

from sortroom.common.filesystem import ManagedFolder, escape_glob
from sortroom.common.scratch import new_scratch_path

# Keep row groups small even with multi-megabyte rows, so readers never load many such rows at once.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "200",
}


class Staging:
    """Context manager that deletes its staging tables on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ManagedFolder(spark, new_scratch_path(spark, "staging"))
        self._numbers = itertools.count()

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def write(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to Parquet and return a DataFrame backed by the written files."""
        path = f"{self._folder.path}/{next(self._numbers)}"
        df.write.options(**PARQUET_OPTIONS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(escape_glob(path))

    def release_shuffles(self) -> None:
        """Trigger a driver GC to free executor shuffle files for the tables written so far.

        Spark deletes shuffle files once their plan is garbage-collected, but by default it
        triggers a GC only every 30 minutes.
        """
        self._spark._jvm.System.gc()
