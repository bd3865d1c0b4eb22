"""Files that tasks write or read by byte range, on any store that Arrow can reach."""

from __future__ import annotations

import hashlib
import re
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext


class TaskFile:
    """A file that stays hidden until it is complete, and is then named after its content.

    A lost task thus leaves nothing that looks finished, and no attempt can change bytes that
    another one has already reported.
    """

    def __init__(self, folder: str) -> None:
        self.size = 0
        self._store, self._folder = _resolve_filesystem(folder)
        self._store.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.draft"
        self._stream = self._store.open_output_stream(
            self._draft, None, buffer_size=2**20
        )
        self._digest = hashlib.sha256()

    def append(self, data: bytes) -> tuple[int, int]:
        """Add bytes, and return their offset and length."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)
        return self.size - len(data), len(data)

    def finish(self, extension: str) -> str:
        """Make the file visible and return its name."""
        self._stream.close()
        task = TaskContext.get().partitionId()
        name = f"{task:06d}-{self._digest.hexdigest()[:24]}.{extension}"
        self._store.move(self._draft, f"{self._folder}/{name}")
        return name


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reads at any offset."""
    store, path = _resolve_filesystem(uri)
    return store.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
