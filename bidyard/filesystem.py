"""Small-file I/O and directory listing on any file system that Spark supports."""

from __future__ import annotations

import re
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

# Spark treats these as glob characters in a path unless they are escaped.
GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def literal_path(uri: str) -> str:
    """Decode `uri` and escape glob characters so that Spark reads only that file."""
    return GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri))


class Location:
    """A local or remote file or directory, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which is interpreted the same way on every machine."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def changed_at(self) -> int:
        """Return the modification time of the file or directory listing, in epoch milliseconds."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file in this directory without overwriting an existing file."""
        temp_file = self / f".{name}.{uuid4().hex}"
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: Location) -> None:
        """Rename to `target`, which must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(target.path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
