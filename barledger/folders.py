"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path that supports listing, creation and marker files, but not deletion."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, so that equivalent paths compare equal."""
        return self._file_system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._handle)

    def create(self) -> None:
        if not self._file_system.mkdirs(self._handle):
            raise OSError(f"cannot create {self.path}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._handle)
        return sorted(entry.getPath().getName() for entry in entries)

    def mark(self, marker: str, text: str = "") -> None:
        """Write a small marker file to the directory."""
        with closing(self._file_system.create((self / marker)._handle, True)) as stream:
            stream.write(text.encode())

    def change_mark(self, old: str, new: str) -> None:
        if not self._file_system.rename((self / old)._handle, (self / new)._handle):
            raise OSError(f"cannot change the marker {old} to {new} in {self.path}")

    def move_into(self, target: Folder, name: str) -> None:
        """Move the entry `name` into `target`, which must not already contain that name."""
        target.create()
        if not self._file_system.rename((self / name)._handle, (target / name)._handle):
            raise OSError(f"cannot move {name} from {self.path} to {target.path}")


class OwnedFolder(Folder):
    """A new, uniquely named directory. Only these are deleted, by the run that created them."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._file_system.delete(self._handle, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._handle)
