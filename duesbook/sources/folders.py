"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._path.getFileSystem(hadoop_conf)

    def _child(self, name: str):
        return self._path_type(self._path, name)

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._file_system.exists(self._child(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None."""
        matches = self._file_system.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Replace the suffix of matching files, since Spark's writers choose their own."""
        for status in self._file_system.globStatus(self._child(f"*{old_suffix}")):
            name = status.getPath().getName()
            self.move(name, name.removesuffix(old_suffix) + new_suffix)

    def move(self, name: str, new_name: str) -> None:
        """Move a file or directory to a new relative path, failing if the target exists."""
        target = self._child(new_name)
        self._file_system.mkdirs(target.getParent())
        if self.has(new_name) or not self._file_system.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"{target.toString()} was written by another job")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._file_system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_name = f"_{uuid.uuid4().hex}.part"
        with closing(self._file_system.create(self._child(temp_name), False)) as stream:
            stream.write(bytearray(text.encode()))
        self.move(temp_name, name)
