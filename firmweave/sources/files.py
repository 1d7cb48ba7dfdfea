"""Hadoop FileSystem wrappers for file operations that Spark has no API for."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._new_path(path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._file_system.makeQualified(self._location).toUri().getPath()

    def qualified_path(self) -> str:
        """Return the path with its scheme and host, independent of the working directory."""
        return self._file_system.makeQualified(self._location).toString()

    def uri(self) -> str:
        """Return the full URI, which readers can resolve without knowing Hadoop's default file system."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    def subfolders_holding(self, file_name: str, prefix: str = "") -> list[str]:
        """Return the sorted names of the subfolders that start with `prefix` and contain `file_name`."""
        statuses = self._file_system.globStatus(
            self._new_path(self._location, f"{prefix}*/{file_name}")
        )
        return sorted(
            status.getPath().getParent().getName() for status in statuses or ()
        )

    def subfolders(self) -> list[str]:
        statuses = self._file_system.globStatus(self._new_path(self._location, "*"))
        return sorted(
            status.getPath().getName()
            for status in statuses or ()
            if status.isDirectory()
        )

    def size_in_bytes(self) -> int:
        return self._file_system.getContentSummary(self._location).getLength()

    def read_text(self, file_name: str) -> str:
        stream = self._file_system.open(self._new_path(self._location, file_name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, file_name: str, text: str) -> None:
        """Create a small file atomically, by writing a temporary file and renaming it."""
        temp_path = self._new_path(self._location, f"_draft-{uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(
            temp_path, self._new_path(self._location, file_name)
        ):
            raise OSError(f"could not create {file_name} in {self._location}")


class OwnedFolder(Folder):
    """A uniquely named folder that this run creates under `parent`. A run may only delete folders it owns."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex[:16]}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)
