"""Files that tasks write themselves, in a folder that all executors share."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs

from sortroom.functions.expressions import register_pickle_by_value

register_pickle_by_value(__name__)

UNFINISHED_SUFFIX = ".unfinished"

_BUFFER_BYTES = 1 << 20


class SharedFolder:
    """A folder, given with its scheme, as a task sees it. Names never imply compression."""

    def __init__(self, location: str):
        scheme, _, rest = location.partition(":")
        if scheme == "file":
            self._store = pyarrow.fs.LocalFileSystem()
            self._path = rest
        else:
            uri = location.replace("s3a://", "s3://", 1)
            self._store, self._path = pyarrow.fs.FileSystem.from_uri(uri)

    def has(self, name: str) -> bool:
        """Whether there is a finished file with this name."""
        return self._store.get_file_info(f"{self._path}/{name}").is_file

    def open(self, name: str) -> pa.NativeFile:
        """The file, for reading."""
        return self._store.open_input_stream(f"{self._path}/{name}", compression=None)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """A file to write. A task can stop or run twice, so only a finished file gets the name."""
        target = f"{self._path}/{name}"
        parent = posixpath.dirname(target)
        unfinished = f"{parent}/.{uuid.uuid4().hex}{UNFINISHED_SUFFIX}"
        self._store.create_dir(parent)
        with self._store.open_output_stream(unfinished, None, _BUFFER_BYTES) as output:
            yield output
        self._store.move(unfinished, target)
