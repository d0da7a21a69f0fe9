"""Run ID and timestamp for a single job execution."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Run:
    """A single job execution.

    Table writes are idempotent: each is committed under the run ID and skipped if already
    committed. Restarting an interrupted job with the same ID therefore resumes it.
    `time` is the timestamp recorded on rows that the run inserts or updates.
    """

    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    time: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", self.id):
            raise ValueError(
                f"A run id takes letters, digits, '_', '.' and '-', not {self.id!r}"
            )
        if self.time.tzinfo is None:
            raise ValueError("The time of a run needs a time zone")

    def step(self, name: str) -> Run:
        """Return a child run for the named step, which commits and resumes independently."""
        return Run(f"{self.id}.{name}", self.time)

    @property
    def instant(self) -> Column:
        """The run time as a timestamp literal."""
        return F.lit(self.time)

    @property
    def wall_clock(self) -> Column:
        """The run time as a UTC `timestamp_ntz`, regardless of the session time zone."""
        naive_utc = self.time.astimezone(UTC).replace(tzinfo=None)
        return F.lit(naive_utc.isoformat()).cast("timestamp_ntz")
