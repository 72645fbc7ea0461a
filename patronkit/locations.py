"""Directory access on any Spark-readable file system, since PySpark has no API for it."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = frozenset("*?[]{}\\")


class Location:
    """A directory accessed through the Hadoop FileSystem API. It does not have to exist."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        if _GLOB_CHARACTERS.intersection(folder):
            raise ValueError(
                f"Spark would take the folder name {folder!r} for a pattern"
            )
        sc = spark.sparkContext
        self._path_type = sc._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_type(folder)
        self._files = self._root.getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path with its scheme, as it appears in Spark's file paths."""
        return self._files.makeQualified(self._root).toString().rstrip("/")

    def find(self, pattern: str) -> Iterator[str]:
        """Yield the paths that match a glob pattern, relative to the directory."""
        prefix = f"{self.qualified()}/"
        for status in (
            self._files.globStatus(self._path_type(self._root, pattern)) or ()
        ):
            yield status.getPath().toString().removeprefix(prefix)

    def files(self) -> Iterator[tuple[str, int]]:
        """Yield the name and size of each file in the directory, non-recursively."""
        for status in self._files.listStatus(self._root):
            if status.isFile():
                yield status.getPath().getName(), status.getLen()

    def size_of(self, name: str) -> int | None:
        """Return a file's size in bytes, or ``None`` if it does not exist."""
        path = self._path_type(self._root, name)
        return (
            self._files.getFileStatus(path).getLen()
            if self._files.exists(path)
            else None
        )

    def read_bytes(self, name: str) -> bytes:
        """Read the full contents of a file in the directory."""
        with closing(self._files.open(self._path_type(self._root, name))) as stream:
            return bytes(stream.readAllBytes())

    def read_json(self, name: str) -> Any:
        """Parse a small JSON file, or return ``None`` if it does not exist."""
        return None if self.size_of(name) is None else json.loads(self.read_bytes(name))

    def write_json_once(self, name: str, value: Any) -> Any:
        """Write a small JSON file if it does not exist, and return the file's parsed contents.

        The file is written to a temporary path and then renamed, so it can act as a commit marker.
        """
        if self.size_of(name) is None:
            temp_path = self._path_type(self._root, f"{name}.{uuid.uuid4().hex}.draft")
            with closing(self._files.create(temp_path, False)) as stream:
                stream.write(json.dumps(value, indent=2).encode())
            if not self._files.rename(temp_path, self._path_type(self._root, name)):
                raise OSError(f"could not write {name} in {self.qualified()}")
        return self.read_json(name)


class TemporaryFolder(Location):
    """A uniquely named temporary directory under ``parent``, deleted when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/temporary-{uuid.uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)
        self.path: str = self._root.toString()

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._root, True)
