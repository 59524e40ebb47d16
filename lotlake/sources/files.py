"""Lightweight metadata operations on any Hadoop-compatible file system."""

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        unqualified_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = unqualified_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(unqualified_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def depth(self) -> int:
        """The number of segments in the absolute path."""
        return self._path.depth()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        if self.exists():
            raise FileExistsError(str(self))
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"could not create {self}")

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    @contextmanager
    def work_folder(self) -> Iterator["Location"]:
        """Yield a unique temporary path in this directory. It is deleted on success and kept on failure."""
        temp_dir = self / uuid.uuid4().hex
        yield temp_dir
        self._fs.delete(temp_dir._path, True)
