"""Directory listing and small-file I/O on any file system that Spark can read."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession

_CHUNK_BYTES = 8192


class FileEntry(NamedTuple):
    """A file or folder in a listing."""

    name: str
    path: str
    is_folder: bool
    size: int
    modified: int


def join(folder: str, *segments: str) -> str:
    """Join path segments onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *segments])


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers treat this file name as hidden and skip it."""
    return name.startswith(("_", "."))


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """Wrapper around the Hadoop file system for ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(str(location)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return ``path`` as a URI, with illegal characters escaped."""
        return self._path(path).toUri().toString()

    def entries(self, path: str, hidden: bool = False) -> list[FileEntry]:
        """List a folder's entries, sorted by name.

        A file path returns its own entry, and a missing path returns an empty list. Names matching
        `is_hidden` are included only if ``hidden`` is true.
        """
        if not self.exists(path):
            return []
        listing = []
        for status in self._system.listStatus(self._path(path)):
            location = status.getPath().toString()
            name = location.rpartition("/")[2]
            if hidden or not is_hidden(name):
                metadata = (
                    status.isDirectory(),
                    status.getLen(),
                    status.getModificationTime(),
                )
                listing.append(FileEntry(name, location, *metadata))
        return sorted(listing)

    def signature(self, path: str) -> str:
        """Hash names, sizes and modification times to detect a rewritten file or part file."""
        metadata = [
            (entry.name, entry.size, entry.modified) for entry in self.entries(path)
        ]
        return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]

    def size(self, path: str) -> int:
        """Return the total size in bytes of the file or folder at ``path``."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def make_transient_folder(self, parent: str) -> str:
        """Create a uniquely named temporary folder in ``parent``, deleted on application exit."""
        folder = join(parent, uuid.uuid4().hex)
        self.make_folder(folder)
        self._system.deleteOnExit(self._path(folder))
        return folder

    def remove_transient_folder(self, folder: str) -> None:
        """Immediately delete a folder created by `make_transient_folder`. Ignore other paths."""
        if self._system.cancelDeleteOnExit(self._path(folder)):
            self._system.delete(self._path(folder), True)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def chunks(self, path: str) -> Iterator[bytes]:
        """Yield a file's bytes in small chunks, so callers can inspect just the beginning."""
        with closing(self._system.open(self._path(path))) as stream:
            while chunk := stream.readNBytes(_CHUNK_BYTES):
                yield bytes(chunk)

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        return b"".join(self.chunks(path)).decode()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, which must not already exist."""
        temp_path = join(path.rpartition("/")[0], f"_draft-{uuid.uuid4().hex}")
        self.set_text(temp_path, text)
        self.move(temp_path, path)

    def set_text(self, path: str, text: str) -> None:
        """Create or overwrite a small text file."""
        with closing(self._system.create(self._path(path), True)) as stream:
            stream.write(bytearray(text.encode()))
