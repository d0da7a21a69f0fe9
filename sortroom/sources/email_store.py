"""The email store, split into two tables so that label updates never rewrite email text.

`rows` holds each full email as of its last content write. `labels` holds the few narrow, frequently
updated columns for emails that have had a label-only write. `revision` increases with every write,
and reads take an email's labels from the table with the higher revision. Each write therefore
targets a single table and needs no cross-table lock.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroom import schemas
from sortroom.operators.selection import MIN_TEXT_BYTES, has_short_text, text_bytes
from sortroom.run import Run
from sortroom.sources.layout import TableLayout, BucketSizing
from sortroom.sources.stored_table import BatchKeys, StoredTable, WriteGuard

_KEY = "thread_id"
_METADATA_COLUMNS = set(schemas.EMAIL_ROWS.names) - set(schemas.STORED_EMAILS.names)
_NON_LABEL_COLUMNS = set(schemas.EMAIL_ROWS.names) - set(schemas.EMAIL_LABELS.names)


class EmailStore:
    """Stores one `schemas.STORED_EMAILS` row per thread, with a `StoredTable`-like interface.

    Selecting only label columns does not read email text, and `update_labels` does not write it.
    """

    schema = schemas.STORED_EMAILS
    key = [_KEY]

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed_path: str | None,
        sizing: BucketSizing = BucketSizing(),
    ):
        create_table = partial(
            StoredTable, spark, key=self.key, sizing=sizing, guard=WriteGuard()
        )
        # Sort short-text emails first in each file so a length filter can skip the other pages.
        layout = TableLayout(_KEY, leading=("has_text",), stays_in_joins=True)
        self.rows = create_table(
            f"{root}/emails", schemas.EMAIL_ROWS, seed_path=seed_path, layout=layout
        )
        self.labels = create_table(f"{root}/email_labels", schemas.EMAIL_LABELS)
        self.parts = [self.rows, self.labels]

    def read(self, keys: BatchKeys | None = None) -> DataFrame:
        """Read the current emails, optionally filtered to `keys`."""
        return self._with_labels(self.rows.read(keys), keys)

    def look_up(self, batch_df: DataFrame) -> DataFrame:
        """Return the emails matching the batch's keys, scanning as little data as possible."""
        return self.read(self.rows.keys_in(batch_df))

    def read_thin(self) -> DataFrame:
        """Read short-text emails, prefiltering on the stored length (null for seed rows)."""
        text_length = F.col("text_bytes")
        candidates_df = self.rows.read().filter(
            text_length.isNull() | (text_length < MIN_TEXT_BYTES)
        )
        return self._with_labels(candidates_df.filter(has_short_text()), None)

    def upsert(self, emails_df: DataFrame, run: Run) -> DataFrame:
        """Upsert emails, including their labels."""
        return self.rows.upsert(self._as_rows(emails_df), run).drop(*_METADATA_COLUMNS)

    def replace(self, emails_df: DataFrame, run: Run) -> DataFrame:
        """Overwrite the store with the given emails."""
        written_df = self.rows.replace(self._as_rows(emails_df), run)
        if self.labels.exists():
            revision_row = written_df.select("revision").first()
            is_newer = (
                F.col("revision") > revision_row[0] if revision_row else F.lit(False)
            )
            self.labels.replace(self.labels.read().filter(is_newer), run.step("labels"))
        return written_df.drop(*_METADATA_COLUMNS)

    def update_labels(self, emails_df: DataFrame, run: Run) -> DataFrame:
        """Upsert labels for existing emails. Return the written labels and any extra columns."""
        written_df = self.labels.upsert(self._as_labels(emails_df), run)
        self.rows.grow(run)
        return written_df.drop(*_METADATA_COLUMNS)

    def replace_labels(self, emails_df: DataFrame, run: Run) -> DataFrame:
        """Overwrite labels without reading the old ones. The input must cover all stored emails."""
        written_df = self.labels.replace(self._as_labels(emails_df), run)
        self.rows.grow(run)
        return written_df.drop(*_METADATA_COLUMNS)

    def compact(self, run: Run) -> DataFrame:
        """Compact all change sets and labels into a single snapshot."""
        return self.replace(self.read(), run.step("compact"))

    def is_written_by(self, run: Run) -> bool:
        """Return whether the run has already committed its write."""
        return any(table.is_written_by(run) for table in self.parts)

    def rows_written_by(self, run: Run) -> DataFrame | None:
        """Return the result of the run's write, or None if it has not committed one."""
        for table in self.parts:
            if table.is_written_by(run):
                return table.rows_written_by(run).drop(*_METADATA_COLUMNS)
        return None

    def _with_labels(self, emails_df: DataFrame, keys: BatchKeys | None) -> DataFrame:
        if self.labels.exists():
            label_struct = F.struct(*schemas.LABEL_COLUMNS, "revision").alias("apart")
            labels_df = self.rows.brought_near(
                self.labels.read(keys).select(_KEY, label_struct)
            )
            is_newer = F.col("apart.revision") > F.coalesce("revision", F.lit(0))
            emails_df = emails_df.join(labels_df, _KEY, "left").withColumns(
                {
                    name: F.when(is_newer, F.col(f"apart.{name}")).otherwise(
                        F.col(name)
                    )
                    for name in schemas.LABEL_COLUMNS
                }
            )
        return emails_df.select(self.schema.names)

    def _as_rows(self, emails_df: DataFrame) -> DataFrame:
        return emails_df.withColumns(
            {
                "text_bytes": text_bytes(),
                "has_text": ~has_short_text(),
                "revision": self._next_revision(),
            }
        )

    def _as_labels(self, emails_df: DataFrame) -> DataFrame:
        return emails_df.drop(*_NON_LABEL_COLUMNS).withColumn(
            "revision", self._next_revision()
        )

    def _next_revision(self) -> Column:
        return F.lit(
            1 + sum(table.versions.last_number() for table in self.parts)
        ).cast("long")
