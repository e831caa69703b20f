"""Folder operations on any file system that Spark can access.

Output is written to a hidden staging folder and then renamed into place, so readers never see
partial output. This requires a file system with atomic renames, such as HDFS or an object store
with a hierarchical namespace.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

_GENERATION_PREFIX = "generation="


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


@dataclass(frozen=True)
class Folder:
    """A path on one of the session's file systems. ``folder / name`` is a subfolder."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def pattern(self) -> str:
        """The glob-escaped path to pass to Spark's readers."""
        return escape_glob(self.path)

    def is_local(self) -> bool:
        """Return whether the path is on the local file system."""
        return self._file_system.getUri().getScheme() == "file"

    def absolute_path(self) -> str:
        """Return the path for non-Spark readers: a full URI, or a plain path if it is local."""
        qualified = self._file_system.makeQualified(self._hadoop_path)
        return qualified.toUri().getPath() if self.is_local() else qualified.toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``; empty if the folder is missing."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if name.startswith(prefix))

    def n_entries(self) -> int:
        """Count the folder's direct children. Much cheaper than listing their names."""
        return (
            len(self._file_system.listStatus(self._hadoop_path)) if self.exists() else 0
        )

    def generation(self, number: int) -> "Folder":
        """Return the subfolder for a generation.

        Data that is replaced in full is versioned in numbered subfolders; the highest is current.
        """
        return self / f"{_GENERATION_PREFIX}{number:09d}"

    def last_generation(self) -> int:
        """Return the latest generation number, or 0 if there is none."""
        # Glob results are sorted, so only the last has to be fetched from the JVM.
        statuses = self._glob(f"{_GENERATION_PREFIX}*")
        return (
            int(statuses[-1].getPath().getName().removeprefix(_GENERATION_PREFIX))
            if statuses
            else 0
        )

    def next_generation(self) -> "Folder":
        """Return the subfolder for the next generation."""
        return self.generation(self.last_generation() + 1)

    def matches(self, pattern: str) -> list[list[str]]:
        """Return the relative paths that match a glob pattern, each as a list of components."""
        depth = pattern.count("/") + 1
        return [
            status.getPath().toString().split("/")[-depth:]
            for status in self._glob(pattern)
        ]

    def size(self) -> int:
        """Return the folder's total size in bytes, including subfolders, or 0 if it is missing."""
        if not self.exists():
            return 0
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def rename_to(self, target: "Folder") -> None:
        """Move the folder to a path that must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a new subfolder hidden from Spark's readers, deleted on exit unless renamed."""
        staging_folder = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_folder
        finally:
            staging_folder._file_system.delete(staging_folder._hadoop_path, True)

    @contextmanager
    def temporary(self) -> Iterator["Folder"]:
        """Yield a new subfolder. Data written to it in the block is deleted on application exit."""
        temp_folder = self / f"postmill-temporary-{uuid.uuid4().hex}"
        try:
            yield temp_folder
        finally:
            temp_folder._file_system.deleteOnExit(temp_folder._hadoop_path)

    def _glob(self, pattern: str):
        return (
            self._file_system.globStatus(
                self._to_hadoop_path(f"{self.pattern}/{pattern}")
            )
            or ()
        )

    def _to_hadoop_path(self, path: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)

    @cached_property
    def _hadoop_path(self):
        return self._to_hadoop_path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
