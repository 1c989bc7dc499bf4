"""Basic file operations for any Hadoop-compatible file system."""

import json
import posixpath
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, posixpath.join(self.uri, name))

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def full_uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def size(self) -> int:
        """Return the file size in bytes."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).getLen()

    def names(self, prefix: str = "") -> list[str]:
        """List the folder's entries that start with ``prefix``, sorted and without the prefix."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder. The target must not exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def write_bytes(self, content: bytes) -> None:
        """Write a small file to this path, overwriting any existing file."""
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def write_note(self, metadata: dict) -> None:
        """Write a small JSON object to this path, overwriting any existing file."""
        self.write_bytes(json.dumps(metadata).encode())

    def read_note(self) -> dict | None:
        """Return the JSON object at this path, or None if it is missing or partially written."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()
