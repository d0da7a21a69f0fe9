"""Table partitioning and bucketing to minimize scans and shuffles.

Large tables are partitioned by *bucket*, a hash of the lookup key, so a small batch reads only the
partitions for its keys. All tables use Spark's hash function and a power-of-two bucket count, so a
batch's bucket IDs are computed once for all tables, and tables can be registered as bucketed.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sortroom.common import filesystem
from sortroom.common.frames import create_local_dataframe

BUCKET = "bucket"
MAX_BUCKETS = 1 << 16

_MAX_NAMED_BUCKETS = MAX_BUCKETS // 4
_WRITE_OPTIONS = {
    # Bloom filters let a lookup of a few threads skip nearly all row groups.
    "parquet.bloom.filter.enabled#thread_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    # Rows are sorted, so small pages let a lookup skip most data in the remaining row groups.
    "parquet.page.row.count.limit": "2000",
    # Each version has its own commit marker, so Hadoop's is not needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def get_bucket_id(key: Column | str, n_buckets: int = MAX_BUCKETS) -> Column:
    """Return the key's bucket ID. Its ID for a smaller bucket count is this ID modulo that count."""
    return F.pmod(F.hash(key), F.lit(n_buckets))


def get_bucket_sort_key(key: Column | str) -> Column:
    """Return a sort key that keeps each bucket's keys contiguous, regardless of bucket count."""
    return F.reverse(F.bin(get_bucket_id(key) + MAX_BUCKETS))


@dataclass(frozen=True)
class BucketSizing:
    """Target bucket size and minimum bucket count for a table."""

    bucket_bytes: int = 64 << 20
    min_buckets: int = 1

    def buckets_for(self, n_bytes: int) -> int:
        """Return the power-of-two bucket count for a table of `n_bytes`."""
        required_buckets = max(1, self.min_buckets, -(-n_bytes // self.bucket_bytes))
        return min(MAX_BUCKETS, 1 << (required_buckets - 1).bit_length())


@dataclass(frozen=True)
class TableLayout:
    """Physical layout: bucketed by `lookup_key`, with files sorted by `leading` and then that key.

    With `stays_in_joins`, reads and writes also use Spark bucketing, so a join on the key shuffles
    only the other side. Each bucket is then read by a single task, so the key must be unique.
    Tables read one partition at a time set `part` to partition by that column instead of by bucket.
    """

    lookup_key: str
    leading: tuple[str, ...] = ()
    stays_in_joins: bool = False
    part: str | None = None

    def write(self, df: DataFrame, folder: str, n_buckets: int) -> int:
        """Write to a new folder and return the bucket count. A count of 1 means no bucketing."""
        spark = df.sparkSession
        sort_columns = [*self.leading, self.lookup_key]
        output_df = df
        partition_columns = [self.part] if self.part else []
        if n_buckets > 1:
            # Rebalancing coalesces small buckets into one task and splits any skewed by a hot key.
            rebalanced_df = df.hint("rebalance", n_buckets, self.lookup_key)
            output_df = rebalanced_df.withColumn(
                BUCKET, get_bucket_id(self.lookup_key, n_buckets)
            )
            partition_columns = [BUCKET]
        writer = output_df.sortWithinPartitions(
            *partition_columns, *sort_columns
        ).write.options(**_WRITE_OPTIONS)
        if n_buckets > 1 and self.stays_in_joins:
            with _temporary_table(spark) as table_name:
                writer = writer.bucketBy(n_buckets, self.lookup_key).sortBy(
                    *sort_columns
                )
                # Spark reads the new table back and must not interpret its path as a glob.
                path_options = {
                    "path": filesystem.qualify_path(spark, folder),
                    "__globPaths__": False,
                }
                writer.saveAsTable(
                    table_name, "parquet", partitionBy=partition_columns, **path_options
                )
        else:
            writer.parquet(folder, partitionBy=partition_columns)
        if partition_columns and not filesystem.has_match(
            spark, folder, f"{partition_columns[0]}=*"
        ):
            # An empty partitioned write creates no files, so add one to preserve the schema.
            create_local_dataframe(spark, [], df.schema).write.parquet(folder, "append")
            return 1
        return n_buckets

    def scan(
        self,
        spark: SparkSession,
        folders: Sequence[str],
        schema: StructType,
        n_buckets: int,
        bucket_ids: frozenset[int] | None = None,
    ) -> DataFrame:
        """Read sibling folders, adding a `folder` column with each row's source folder name.

        Pass `bucket_ids` to prune partitions, so other buckets are neither listed nor read.
        """
        parent = filesystem.escape_glob(folders[0].rpartition("/")[0])
        path_glob = f"{parent}/{_build_glob_alternation(folder.rpartition('/')[2] for folder in folders)}"
        is_pruned = bucket_ids is not None and len(bucket_ids) < min(
            n_buckets, _MAX_NAMED_BUCKETS
        )
        if is_pruned:
            path_glob += (
                f"/{BUCKET}={_build_glob_alternation(map(str, sorted(bucket_ids)))}"
            )
        try:
            if n_buckets > 1 and self.stays_in_joins:
                df = self._bucketed(spark, path_glob, schema, n_buckets)
            else:
                reader = spark.read.schema(schema).option(
                    "recursiveFileLookup", not self.part
                )
                df = reader.parquet(path_glob)
        except AnalysisException as error:
            if not is_pruned or error.getCondition() != "PATH_NOT_FOUND":
                raise
            return create_local_dataframe(spark, [], schema).withColumn(
                "folder", F.lit("")
            )
        depth = 3 if n_buckets > 1 or self.part else 2
        relative_path = F.substring_index("_metadata.file_path", "/", -depth)
        return df.select(
            *schema.names, F.substring_index(relative_path, "/", 1).alias("folder")
        )

    def _bucketed(
        self, spark: SparkSession, path_glob: str, schema: StructType, n_buckets: int
    ) -> DataFrame:
        location = path_glob.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
                f"OPTIONS (recursiveFileLookup 'true') "
                f"CLUSTERED BY ({self.lookup_key}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)


def _build_glob_alternation(names: Iterator[str]) -> str:
    return "{" + ",".join(names) + "}"


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark bucketing requires a catalog table.

    The table is dropped on exit, which affects neither its files nor DataFrames created from it.
    """
    table_name = f"sortroom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
