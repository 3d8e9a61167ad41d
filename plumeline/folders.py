"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory that can be listed, read and written. Deletion is only available on `OwnedFolder`."""

    def __init__(
        self, spark: SparkSession, path: str, filesystem: JavaObject | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = filesystem or self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}", self._files)

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def has_match(self, pattern: str) -> bool:
        return bool(self._files.globStatus(self._location.suffix(f"/{pattern}")))

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names that start with `prefix`, or an empty list if the folder is missing."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def numbers(self, partition_key: str) -> list[int]:
        """Return the integer values of entries named `<partition_key>=<value>`, in ascending order."""
        return sorted(
            int(name.partition("=")[2]) for name in self.names(f"{partition_key}=")
        )

    def size(self) -> tuple[int, int]:
        """Return the file count and total size in bytes, including subfolders."""
        summary = self._files.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._location.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, raising an error if it already exists."""
        stream = self._files.create(self._location.suffix(f"/{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def set_modified(self, name: str, epoch_ms: int) -> None:
        self._files.setTimes(self._location.suffix(f"/{name}"), epoch_ms, -1)

    def move_to(self, target: Folder) -> None:
        """Rename this folder to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def draft(self) -> OwnedFolder:
        """Return a new hidden sibling folder for staging. Spark readers skip it, so partial output is never visible."""
        return OwnedFolder(
            self.spark,
            f"{self._location.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )

    def commit(self, write_fn: Callable[[Folder], None]) -> OwnedFolder:
        """Create this folder atomically: `write_fn` populates a staging folder, which is then renamed into place."""
        staging_dir = self.draft()
        try:
            write_fn(staging_dir)
            return staging_dir.commit_as(self)
        except Exception:
            staging_dir.remove()
            raise


class OwnedFolder(Folder):
    """A folder created by the current run, and therefore safe to delete."""

    def commit_as(self, target: Folder) -> OwnedFolder:
        self.move_to(target)
        return OwnedFolder(self.spark, target.path)

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)
