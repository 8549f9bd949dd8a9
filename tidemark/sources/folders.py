"""Folder operations and small JSON metadata files stored next to tables, on any file system the session can access."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_type(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(self._path_type(path))

    @property
    def uri(self) -> str:
        return self._path.toUri().toASCIIString()

    @property
    def arrow_uri(self) -> str:
        """The ``uri`` with Hadoop's ``s3a`` and ``s3n`` schemes mapped to Arrow's ``s3``."""
        return re.sub(r"^s3[an]:", "s3:", self.uri)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def take_in(self, path: str, name: str) -> None:
        """Move ``path`` (on the same file system) into this folder as ``name``, which must not already exist."""
        self._rename(self._path_type(path), self._child(name))

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield a staging path that replaces this folder if the block exits without an error.

        Any existing folder is backed up under the sibling ``_replaced`` folder.
        """
        parent = self._path.getParent()
        name = self._path.getName()
        suffix = uuid.uuid4().hex
        # Readers of the parent folder ignore names that start with an underscore.
        staging_root = self._path_type(parent, f"_draft-{suffix}")
        staging_path = self._path_type(staging_root, "table")
        try:
            yield staging_path.toString()
            if self._files.exists(self._path):
                self._rename(
                    self._path, self._path_type(parent, f"_replaced/{suffix}/{name}")
                )
            self._rename(staging_path, self._path)
        finally:
            self._files.delete(staging_root, True)

    def read_note(self, name: str) -> dict:
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_note(self, name: str, content: dict) -> None:
        """Atomically create a JSON metadata file. An existing file is never overwritten."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"Another writer has created {name} in {self.uri}.")

    def _rename(self, source, target) -> None:
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(
                f"{source.toString()} could not be renamed to {target.toString()}."
            )

    def _child(self, name: str):
        return self._path_type(self._path, name)


class Journal:
    """An append-only log of sequentially numbered JSON files. The latest entry holds the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._length = self._count_notes()
        self.latest: dict | None = (
            self._folder.read_note(self._name(self._length)) if self._length else None
        )

    def append(self, entry: dict) -> None:
        """Append a new state. Fails if another writer has appended since this journal was opened."""
        self._folder.add_note(self._name(self._length + 1), entry)
        self._length += 1
        self.latest = entry

    def _count_notes(self) -> int:
        """Count entries with an exponential search, because listing a long-lived journal is slow."""
        length, stride = 0, 1
        while stride:
            if self._folder.has(self._name(length + stride)):
                length, stride = length + stride, stride * 2
            else:
                stride //= 2
        return length

    @staticmethod
    def _name(sequence_number: int) -> str:
        return f"{sequence_number:010d}.json"
