"""Versioned output folders with atomic commits.

Each write goes to a new folder and becomes visible only once its commit marker exists. Nothing is
overwritten, so an interrupted write leaves earlier versions intact. The marker records the ID of
the run that wrote the version, so a restarted run can tell which writes it already committed.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from sortroom.common import filesystem
from sortroom.run import Run

SNAPSHOT = "whole"
CHANGE_SET = "changes"
NO_CHANGES = "nothing"

_COMMIT_MARKER = "_COMMITTED"
_VERSION_FOLDER_GLOB = "v[0-9]*"
_DESCRIPTION_PATTERN = re.compile(
    r"(?P<kind>[a-z]+?)(-(?P<first>\d+))?(x(?P<n_buckets>\d+))?"
)


@dataclass(frozen=True)
class Version:
    """A committed write: a `SNAPSHOT`, a `CHANGE_SET` on top of earlier versions, or `NO_CHANGES`.

    It covers the version numbers from `first` through `number`.
    """

    path: str
    number: int
    first: int
    kind: str
    run_id: str
    n_buckets: int


class VersionedFolder:
    """The version history of one table or model.

    The full history is listed once and then refreshed incrementally, so the cost per micro-batch
    stays constant however long a service runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._finished: dict[int, Version] = {}
        self._by_run: dict[str, Version] = {}
        self._unfinished: set[int] = set()
        self._last_number = 0

    def committed(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        self._catch_up()
        return [self._finished[number] for number in sorted(self._finished)]

    def current(self) -> list[Version]:
        """Return the latest snapshot, if any, and the change sets after it, oldest first."""
        self._catch_up()
        versions, number = [], self._last_number
        while number:
            version = self._finished.get(number)
            if version and version.kind != NO_CHANGES:
                versions.append(version)
                number = version.first
            number -= 1
        return versions[::-1]

    def last_number(self) -> int:
        """Return the highest version number, committed or not. It increases with every write."""
        self._catch_up()
        return self._last_number

    def superseded(self) -> list[str]:
        """Return the folders superseded by a current version, including uncommitted ones."""
        superseded_ranges = [
            range(version.first, version.number) for version in self.current()
        ]
        folders = filesystem.find(self.spark, self.path, _VERSION_FOLDER_GLOB)
        return [
            folder
            for folder in folders
            if any(
                _parse_version_number(folder) in numbers
                for numbers in superseded_ranges
            )
        ]

    def written_by(self, run: Run) -> Version | None:
        """Return the version committed by this run, if any."""
        self._catch_up()
        return self._by_run.get(run.id)

    def commit(
        self,
        write_version: Callable[[str], tuple[str, int]],
        run: Run,
        first_version: int | None = None,
    ) -> Version:
        """Write and commit a new version, unless this run has already committed one.

        `write_version` writes to the given folder and returns the version's kind and bucket count.
        When merging change sets, `first_version` is the earliest version number they cover.
        """
        if existing_version := self.written_by(run):
            return existing_version
        folder = self._folder(self._last_number + 1)
        kind, n_buckets = write_version(folder)
        description = (
            kind + (f"-{first_version}" if first_version else "") + f"x{n_buckets}"
        )
        filesystem.create_marker(
            self.spark, f"{folder}/{_COMMIT_MARKER}.{description}.{run.id}"
        )
        return self.written_by(run)

    def _catch_up(self) -> None:
        if not filesystem.exists(self.spark, self._folder(self._last_number)):
            numbers = set(
                map(
                    _parse_version_number,
                    filesystem.find(self.spark, self.path, _VERSION_FOLDER_GLOB),
                )
            )
            self._finished, self._by_run = {}, {}
            self._unfinished, self._last_number = numbers, max(numbers, default=0)
        while filesystem.exists(self.spark, self._folder(self._last_number + 1)):
            self._last_number += 1
            self._unfinished.add(self._last_number)
        for number in sorted(self._unfinished):
            for marker_path in filesystem.find(
                self.spark, self._folder(number), f"{_COMMIT_MARKER}.*"
            ):
                version = _parse_commit_marker(marker_path)
                self._finished[number] = self._by_run[version.run_id] = version
                self._unfinished.discard(number)

    def _folder(self, number: int) -> str:
        return f"{self.path}/v{number:09d}"


def _parse_version_number(folder: str) -> int:
    return int(folder.rpartition("/v")[2])


def _parse_commit_marker(marker_path: str) -> Version:
    folder, _, filename = marker_path.rpartition("/")
    _, description, run_id = filename.split(".", 2)
    kind, first_version, n_buckets = _DESCRIPTION_PATTERN.fullmatch(description).group(
        "kind", "first", "n_buckets"
    )
    number = _parse_version_number(folder)
    first_version = 1 if kind == SNAPSHOT else int(first_version or number)
    return Version(folder, number, first_version, kind, run_id, int(n_buckets or 1))
