"""A keyed Parquet table that supports full overwrites and upserts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sortroom.common import filesystem, scaling
from sortroom.common.frames import create_local_dataframe
from sortroom.run import Run
from sortroom.sources.layout import BUCKET, TableLayout, BucketSizing, get_bucket_id
from sortroom.sources.versions import (
    CHANGE_SET,
    NO_CHANGES,
    SNAPSHOT,
    Version,
    VersionedFolder,
)

MAX_CHANGE_SETS = 24
# Rebucket a table once it needs this many times its current bucket count, so rewrites are rare.
GROWTH_FACTOR = 4


class ConcurrentWriteError(RuntimeError):
    """Another job committed since the last read, and this write would overwrite its changes."""


class BatchKeys:
    """The keys in a batch, used to filter table lookups."""

    def __init__(self, batch_df: DataFrame, key: str):
        self.key = key
        self.rows = batch_df.select(key)
        self.condition, self.is_exact = scaling.build_key_filter(batch_df, key)

    @cached_property
    def fit_broadcast(self) -> bool:
        """Whether the keys are small enough to broadcast without deduplication."""
        return scaling.fits_broadcast(self.rows)

    @cached_property
    def buckets(self) -> list[int]:
        """The distinct bucket IDs of the keys at the maximum bucket count."""
        return [
            bucket
            for (bucket,) in self.rows.select(get_bucket_id(self.key))
            .distinct()
            .collect()
        ]


class WriteGuard:
    """Tracks a group of tables' versions as of the last read, to detect concurrent writes."""

    def __init__(self):
        self.folders: list[VersionedFolder] = []
        self.last_read: list[list[Version]] | None = None

    def now(self) -> list[list[Version]]:
        """Return the current versions of every tracked table."""
        return [folder.current() for folder in self.folders]


class StoredTable:
    """A merge-on-read table with one row per key: the latest snapshot plus later change sets.

    Until a snapshot is written, the Parquet files at `seed_path` serve as a read-only base.
    Both `replace` and `upsert` return the committed rows, including any columns outside the
    schema, so a job can report on its output without recomputing it.
    A write fails if another job has written to this table, or to one that shares its `guard`,
    since this instance last read it.

    The default `layout` is optimized for lookups by the first key column. All current versions
    have the same bucket count, which depends on the table size. If the count is far too low after
    a write, such as the first write on top of a large seed, the write also triggers `compact`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        seed_path: str | None = None,
        max_change_sets: int = MAX_CHANGE_SETS,
        layout: TableLayout | None = None,
        sizing: BucketSizing = BucketSizing(),
        guard: WriteGuard | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.layout = layout or TableLayout(self.key[0])
        self.versions = VersionedFolder(spark, path)
        self._seed_path = seed_path
        self._max_change_sets = max_change_sets
        self._sizing = sizing
        self._sizes: dict[str, int] = {}
        self._guard = guard or WriteGuard()
        self._guard.folders.append(self.versions)

    @property
    def parts(self) -> list[StoredTable]:
        """The physical tables that store this table's columns."""
        return [self]

    @property
    def n_buckets(self) -> int:
        """The table's bucket count. Seed data counts as a single bucket."""
        if current_versions := self.versions.current():
            return current_versions[0].n_buckets
        return 1 if self._is_seeded() else self._buckets_needed()

    def exists(self) -> bool:
        """Return whether the table has been written or seeded, even if it is empty."""
        return bool(self.versions.current()) or self._is_seeded()

    def read(self, keys: BatchKeys | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by `keys`. Later writes do not affect them."""
        self._guard.last_read = self._guard.now()
        df = self._overlay(self.versions.current(), self._rests_on_seed(), keys)
        if keys is None or keys.is_exact:
            return df
        if keys.fit_broadcast:
            return df.join(F.broadcast(keys.rows), keys.key, "left_semi")
        return df.join(self.brought_near(keys.rows.distinct()), keys.key, "left_semi")

    def look_up(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows whose lookup key is in the batch, scanning as little as possible."""
        return self.read(self.keys_in(batch_df))

    def keys_in(self, batch_df: DataFrame) -> BatchKeys:
        """Extract the batch's lookup keys, for `read` on this or any table with the same key."""
        key_field = self.schema[self.layout.lookup_key]
        return BatchKeys(
            batch_df.select(F.col(key_field.name).cast(key_field.dataType)),
            key_field.name,
        )

    def aligned(self, df: DataFrame) -> DataFrame:
        """Co-partition uniquely keyed rows with this table so a join does not shuffle the table."""
        if not self._stays_in_joins():
            return df
        return df.repartition(self.n_buckets, self.layout.lookup_key)

    def brought_near(self, narrow_df: DataFrame) -> DataFrame:
        """Broadcast a narrow DataFrame if small, or co-partition it. Avoids sorting stored rows."""
        if scaling.fits_broadcast(narrow_df):
            return F.broadcast(narrow_df)
        return (
            self.aligned(narrow_df).hint("shuffle_hash")
            if self._stays_in_joins()
            else narrow_df
        )

    def replace(self, df: DataFrame, run: Run) -> DataFrame:
        """Overwrite the table with `df`."""
        written_df = self._commit(df, run, SNAPSHOT)
        self.grow(run)
        return written_df

    def upsert(self, df: DataFrame, run: Run) -> DataFrame:
        """Insert or replace rows by key without rewriting the rest of the table."""
        written_df = self._commit(df, run, CHANGE_SET)
        self.grow(run)
        change_sets = [
            version for version in self.versions.current() if version.kind == CHANGE_SET
        ]
        if len(change_sets) > self._max_change_sets:
            self._merge_latest(change_sets, run.step("merge"))
        return written_df

    def compact(self, run: Run) -> DataFrame:
        """Compact the table into a single snapshot, with a bucket count suited to its size."""
        return self._commit(self.read(), run.step("compact"), SNAPSHOT)

    def grow(self, run: Run) -> None:
        """Rebucket the table with `compact` if its bucket count is too low."""
        required_buckets = self._buckets_needed()
        n_buckets = self.n_buckets
        if required_buckets >= GROWTH_FACTOR * n_buckets or n_buckets < min(
            required_buckets, self._sizing.min_buckets
        ):
            self.compact(run.step("grow"))

    def is_written_by(self, run: Run) -> bool:
        """Return whether this run has already committed its write."""
        return self.versions.written_by(run) is not None

    def rows_written_by(self, run: Run) -> DataFrame | None:
        """Return the rows this run committed, with all columns, or None if it has no commit."""
        version = self.versions.written_by(run)
        return self._written(version.path) if version else None

    def _overlay(
        self, versions: list[Version], include_seed: bool, keys: BatchKeys | None
    ) -> DataFrame:
        """Return the latest row per key. Only change set keys are shuffled or broadcast."""
        key_filter = keys.condition if keys else F.lit(True)
        source_dfs = [self._scan(versions, self.schema, keys)] if versions else []
        if include_seed:
            seed_df = self.spark.read.schema(self.schema).parquet(
                filesystem.escape_glob(self._seed_path)
            )
            source_dfs.append(seed_df.withColumn("folder", F.lit("")))
        if not source_dfs:
            return create_local_dataframe(self.spark, [], self.schema)
        df = (
            source_dfs[0].union(source_dfs[1]) if source_dfs[1:] else source_dfs[0]
        ).filter(key_filter)
        if later_versions := versions if include_seed else versions[1:]:
            key_columns = dict.fromkeys([*self.key, self.layout.lookup_key])
            changed_keys_df = self._scan(
                later_versions,
                StructType([self.schema[name] for name in key_columns]),
                keys,
            )
            changed_keys_df = self.brought_near(
                changed_keys_df.filter(key_filter).withColumnRenamed("folder", "later")
            )
            key_conditions = [df[name] == changed_keys_df[name] for name in self.key]
            df = df.join(
                changed_keys_df,
                [*key_conditions, F.col("folder") < F.col("later")],
                "left_anti",
            )
        return df.drop("folder")

    def _scan(
        self, versions: list[Version], schema: StructType, keys: BatchKeys | None
    ) -> DataFrame:
        n_buckets = versions[0].n_buckets
        bucket_ids = None
        if keys and n_buckets > 1:
            bucket_ids = frozenset(bucket % n_buckets for bucket in keys.buckets)
        folders = [version.path for version in versions]
        return self.layout.scan(self.spark, folders, schema, n_buckets, bucket_ids)

    def _merge_latest(self, change_sets: list[Version], run: Run) -> None:
        """Merge the newest change sets, stopping at one that spans more writes than all of them.

        Each row is therefore rewritten only O(log n) times, and the snapshot is never rewritten.
        """
        older = change_sets[:-2]
        to_merge = change_sets[-2:]
        while (
            older
            and older[-1].number - older[-1].first
            <= to_merge[-1].number - to_merge[0].first
        ):
            to_merge.insert(0, older.pop())
        self._guard.last_read = self._guard.now()
        self._commit(
            self._overlay(to_merge, False, None), run, CHANGE_SET, to_merge[0].first
        )

    def _commit(
        self, df: DataFrame, run: Run, kind: str, first_version: int | None = None
    ) -> DataFrame:
        column_types = dict(df.dtypes)
        invalid_columns = [
            f.name
            for f in self.schema
            if column_types.get(f.name) != f.dataType.simpleString()
        ]
        if invalid_columns:
            raise ValueError(
                f"Missing or mistyped columns for {self.versions.path}: {invalid_columns}"
            )
        expected_versions, self._guard.last_read = self._guard.last_read, None

        def write_version(folder: str) -> tuple[str, int]:
            n_buckets = self._buckets_needed() if kind == SNAPSHOT else self.n_buckets
            n_buckets = self.layout.write(df, folder, n_buckets)
            if expected_versions is not None and expected_versions != self._guard.now():
                raise ConcurrentWriteError(
                    f"{self.versions.path} changed since it was read"
                )
            is_noop = kind == CHANGE_SET and self._written(folder, df.schema).isEmpty()
            return NO_CHANGES if is_noop else kind, n_buckets

        return self._written(
            self.versions.commit(write_version, run, first_version).path, df.schema
        )

    def _written(self, folder: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(filesystem.escape_glob(folder)).drop(BUCKET)

    def _buckets_needed(self) -> int:
        if self.layout.part:
            return 1
        paths = [version.path for version in self.versions.current()]
        paths += [self._seed_path] if self._rests_on_seed() else []
        self._sizes = {
            path: self._sizes.get(path) or filesystem.n_bytes(self.spark, path)
            for path in paths
        }
        return self._sizing.buckets_for(sum(self._sizes.values()))

    def _stays_in_joins(self) -> bool:
        return self.layout.stays_in_joins and self.n_buckets > 1

    def _is_seeded(self) -> bool:
        return bool(self._seed_path) and filesystem.exists(self.spark, self._seed_path)

    def _rests_on_seed(self) -> bool:
        has_snapshot = any(
            version.kind == SNAPSHOT for version in self.versions.current()
        )
        return not has_snapshot and self._is_seeded()
