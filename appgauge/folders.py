"""Hadoop file system operations that Spark's readers and writers do not provide."""

import json
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Exceptions raised by checksummed file systems when reading a partially written file.
_TRUNCATED_FILE_ERRORS = ("ChecksumException", "EOFException")


class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._to_path(self.path)).toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return (
            self.has(".")
            and self._files.getFileStatus(self._to_path(self.path)).isDirectory()
        )

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with this name."""
        return self._files.exists(self._to_path(self.path, name))

    def names(self, subfolder: str = ".") -> list[str]:
        """List the entry names in the directory or one of its subdirectories, in sorted order."""
        if not self.has(subfolder):
            return []
        entries = self._files.listStatus(self._to_path(self.path, subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self.put(name, b"")

    def put(self, name: str, content: bytes) -> None:
        """Write a small file."""
        stream = self._files.create(self._to_path(self.path, name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def put_json(self, name: str, value: Any) -> None:
        """Write a small JSON file."""
        self.put(name, json.dumps(value).encode())

    def get_json(self, name: str) -> Any:
        """Read a JSON file. Return None if it is missing, still being written or truncated by an interrupted write."""
        if not self.has(name):
            return None
        stream = self._files.open(self._to_path(self.path, name))
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                in _TRUNCATED_FILE_ERRORS
            ):
                return None
            raise
        finally:
            stream.close()
