"""Sequential spill files that a single task attempt writes, reads back and deletes.

The files are stored under the shared folder, so executors need no local disk for them. They are
private to the task attempt, and a retry gets a new folder.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa

from listenlake.workers import file_system


class SpillFolder:
    """A temporary folder under `parent`, created on first write and deleted on context exit."""

    def __init__(self, parent: str):
        self._system, path = file_system(parent)
        self._path = f"{path}/{uuid.uuid4().hex}"
        self._made = False

    def __enter__(self) -> "SpillFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        if self._made:
            self._system.delete_dir(self._path)

    @contextmanager
    def writer(
        self, name: str, schema: pa.Schema
    ) -> Iterator[pa.RecordBatchStreamWriter]:
        """Open a new spill file and yield a writer that appends batches to it."""
        if not self._made:
            self._system.create_dir(self._path)
            self._made = True
        with self._system.open_output_stream(f"{self._path}/{name}") as file:
            with pa.ipc.new_stream(file, schema) as writer:
                yield writer

    def drain(self, name: str) -> Iterator[pa.RecordBatch]:
        """Yield a spill file's batches in order, then delete the file."""
        with self._system.open_input_stream(f"{self._path}/{name}") as file:
            yield from pa.ipc.open_stream(file)
        self._system.delete_file(f"{self._path}/{name}")
