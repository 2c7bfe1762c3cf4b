"""Directory operations on any file system accessible to the Spark session."""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@dataclass(frozen=True)
class FileEntry:
    name: str
    is_folder: bool
    modified_at: datetime


class Folder:
    """A directory on a Hadoop-compatible file system. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._parse = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._parse(self.path)
        self._fs = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> Folder:
        return self._at(f"{self.path}/{name}")

    def _at(self, path: str) -> Folder:
        """Return a ``Folder`` for another path on the same file system, reusing the file system handle."""
        other = copy.copy(self)
        other.path = path.rstrip("/")
        other._location = self._parse(other.path)
        return other

    def beside(self, name: str) -> Folder:
        """Insert ``name`` before the last path segment, so that ``a/b`` becomes ``a/NAME/b``."""
        parent, separator, basename = self.path.rpartition("/")
        return self._at(f"{parent}{separator}{name}/{basename}")

    @property
    def qualified(self) -> str:
        """The absolute path with its scheme and host."""
        return self._fs.makeQualified(self._location).toString()

    @property
    def absolute(self) -> str:
        """The absolute path without scheme and host."""
        return self._fs.makeQualified(self._location).toUri().getPath()

    @property
    def arrow_uri(self) -> str:
        """The URI that tasks use to access the directory through an Arrow file system."""
        return (
            self.absolute
            if self.qualified.startswith("file:")
            else re.sub("^s3[an]:", "s3:", self.qualified)
        )

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def entries(self) -> list[FileEntry]:
        """List the direct children sorted by name, or return an empty list if the directory does not exist."""
        statuses = self._fs.listStatus(self._location) if self.exists() else []
        entries = (
            FileEntry(
                status.getPath().getName(),
                status.isDirectory(),
                datetime.fromtimestamp(
                    status.getModificationTime() / 1000, timezone.utc
                ),
            )
            for status in statuses
        )
        return sorted(entries, key=lambda entry: entry.name)

    def mark(self, name: str, text: str = "") -> None:
        """Write the marker file ``name`` in this directory."""
        with closing(self._fs.create((self / name)._location, True)) as stream:
            stream.write(text.encode())

    def text_of(self, name: str) -> str:
        """Read the contents of a marker file written by ``mark``."""
        with closing(self._fs.open((self / name)._location)) as stream:
            return stream.readAllBytes().decode()

    def has(self, name: str) -> bool:
        return (self / name).exists()

    def move_to(self, target: Folder) -> None:
        """Rename the directory or file to ``target``, which must not exist."""
        self._fs.mkdirs(target._location.getParent())
        if target.exists() or not self._fs.rename(self._location, target._location):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a unique staging subdirectory that is deleted on success and kept for recovery on failure."""
        staging_dir = self / uuid.uuid4().hex
        yield staging_dir
        self._fs.delete(staging_dir._location, True)
