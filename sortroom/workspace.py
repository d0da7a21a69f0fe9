"""The tables and model for one mailbox, stored under a single root folder."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from sortroom import schemas
from sortroom.common import filesystem
from sortroom.sources.email_store import EmailStore
from sortroom.sources.layout import TableLayout, BucketSizing
from sortroom.sources.models import ModelStore
from sortroom.sources.stored_table import StoredTable
from sortroom.sources.tables import get_table_path
from sortroom.sources.versions import VersionedFolder


class Workspace:
    """The tables and model store that jobs read and write.

    A table that has not been written yet is read from `NAME.parquet` in `seed_dir`, or is empty.
    `seed_dir` is never modified. To share a model between workspaces, pass them the same
    `models`. `sizing` determines each table's bucket count; its minimum applies only to
    tables with a `thread_id` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed_dir: str | None = None,
        models: ModelStore | None = None,
        sizing: BucketSizing = BucketSizing(),
    ):
        if seed_dir and not filesystem.exists(spark, str(seed_dir)):
            raise FileNotFoundError(f"There is no seed folder at {seed_dir}")
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._seed_dir = seed_dir
        self._sizing = sizing
        self.models = models or ModelStore(spark, f"{self.root}/model")

        thread_layout = TableLayout("thread_id")
        batch_layout = TableLayout("thread_id", part="batch_no")
        self.emails = EmailStore(spark, self.root, self._seed_path("emails"), sizing)
        self.mailbox = self._table(
            "mailbox", schemas.MAILBOX, "message_id", layout=thread_layout
        )
        self.label_catalog = self._table(
            "label_catalog", schemas.LABEL_CATALOG, "label_id"
        )

        self.sender_overrides = self._settings("sender_overrides")
        self.triage_rules = self._settings("triage_rules")
        self.offered_categories = self._settings("offered_categories")
        self.stop_words = self._settings("stop_words")
        self.candidate_terms = self._settings("candidate_terms")

        self.mined_rules = self._table("mined_rules", schemas.TRIAGE_RULES, "priority")
        self.sender_rules = self._table(
            "sender_rules", schemas.SENDER_RULES, "category", "sender"
        )
        self.sender_counts = self._table(
            "sender_counts", schemas.SENDER_COUNTS, "sender", "category"
        )
        self.pure_senders = self._table("pure_senders", schemas.PURE_SENDERS, "sender")
        self.teacher_log = self._table("teacher_log", schemas.TEACHER_LOG, "call_id")
        self.teacher_jobs = self._table("teacher_jobs", schemas.TEACHER_JOBS, "kind")
        self.change_log = self._table(
            "change_log", schemas.CHANGE_LOG, "thread_id", "job_no"
        )
        self.cycle_log = self._table("cycle_log", schemas.CYCLE_LOG, "run_id")
        self.synced_threads = self._table(
            "synced_threads", schemas.SYNCED_THREADS, "thread_id"
        )
        self.import_ledger = self._table(
            "import_ledger", schemas.IMPORT_LEDGER, "archive_name"
        )
        self.triage_ledger = self._table(
            "triage_ledger", schemas.TRIAGE_LEDGER, "thread_id"
        )
        self.backlog = self._table(
            "backlog", schemas.BACKLOG, "thread_id", layout=batch_layout
        )
        self.backlog_ledger = self._table(
            "backlog_ledger", schemas.BACKLOG_LEDGER, "run_id", "batch_no"
        )
        self.training_history = self._table(
            "training_history", schemas.TRAINING_HISTORY, "round_no"
        )
        self.fetch_ledger = self._table(
            "fetch_ledger", schemas.FETCH_LEDGER, "fetch_id"
        )
        self.sync_counters = self._table(
            "sync_counters", schemas.SYNC_COUNTERS, "fetch_day"
        )
        self.quarantine = self._table(
            "quarantine", schemas.QUARANTINE, "source", "origin", "record_id"
        )

    @property
    def tables(self) -> dict[str, StoredTable | EmailStore]:
        """All tables by name."""
        table_types = StoredTable | EmailStore
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, table_types)
        }

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which must be kept with the tables it wrote."""
        return f"{self.root}/checkpoints/{stream_name}"

    @property
    def replies_path(self) -> str:
        """The staging path for teacher replies that are not yet logged, one folder per wave."""
        return f"{self.root}/teacher_replies"

    def parked_batches(self, stream_name: str) -> VersionedFolder:
        """Return the retry queue that holds the input of a stream's failed micro-batches."""
        return VersionedFolder(self.spark, f"{self.root}/parked/{stream_name}")

    def streams_that_parked(self) -> list[str]:
        """Return the names of the streams that have ever saved a batch for retry."""
        folders = filesystem.find(self.spark, f"{self.root}/parked", "*")
        return [folder.rpartition("/")[2] for folder in folders]

    def _table(
        self,
        name: str,
        schema: StructType,
        *key: str,
        layout: TableLayout | None = None,
    ) -> StoredTable:
        path = f"{self.root}/{name}"
        seed_path = self._seed_path(name)
        sizing = (
            self._sizing
            if "thread_id" in schema.names
            else BucketSizing(self._sizing.bucket_bytes)
        )
        return StoredTable(
            self.spark, path, schema, key, seed_path, layout=layout, sizing=sizing
        )

    def _seed_path(self, name: str) -> str | None:
        return get_table_path(self._seed_dir, name) if self._seed_dir else None

    def _settings(self, name: str) -> StoredTable:
        schema = schemas.INPUT_TABLES[name]
        return self._table(name, schema, schema.names[0])
