"""Helpers for directories and small metadata files on any Hadoop-compatible file system."""

import re
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that ``name`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", name)


class ManagedFolders:
    """Tracks the directories created by this run. The library never deletes anything else."""

    def __init__(self):
        self._paths: set[str] = set()

    def new(self, parent: "Folder", prefix: str) -> "Folder":
        """Register and return a uniquely named directory under ``parent``."""
        folder = parent / f"{prefix}{uuid4()}"
        self._paths.add(folder.path)
        return folder

    def remove(self, folder: "Folder") -> None:
        """Delete a managed directory or one of its direct children. Other paths are ignored."""
        if folder.path in self._paths or folder.path.rpartition("/")[0] in self._paths:
            folder._file_system.delete(folder._path_class(folder.path), True)


@dataclass(frozen=True)
class Folder:
    """A directory identified by a local path or a Hadoop URI such as ``hdfs://`` or ``s3a://``."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which is unambiguous across machines and libraries."""
        return self._file_system.makeQualified(self._path_class(self.path)).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries matching a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def has(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._file_system.exists(self._entry(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._file_system.getContentSummary(
            self._path_class(self.path)
        ).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._file_system.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file using ``create_bytes``."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_path = self._entry(f"_draft-{uuid4().hex}")
        target_path = self._entry(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def _matches(self, pattern: str):
        return self._file_system.globStatus(self._entry(pattern)) or []

    def _entry(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self):
        return self._path_class(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )
