"""Paths on any file system accessible through Spark's Hadoop configuration."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory path. Used for metadata and small text files only, never table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._hadoop_path.getFileSystem(hadoop_conf)

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI that other file libraries expect."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """List this directory's non-hidden entry names, sorted; empty if it doesn't exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self) -> Location:
        """Create this directory and its parents if they are missing."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def make_temporary_folder(self, prefix: str) -> Location:
        """Create a unique subdirectory. Only that subdirectory is deleted on application exit."""
        temp_dir = (self / f"{prefix}-{uuid.uuid4().hex}").make_folder()
        temp_dir._file_system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    def rename_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self) -> str:
        """Read the full contents of a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory by renaming a staging file."""
        staging_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(staging_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_file.rename_to(self / name)
