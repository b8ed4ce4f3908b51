"""Hadoop file system operations that DataFrame readers and writers do not provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, using the cluster's default scheme and host if omitted."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(self._path)]
            if self.exists()
            else []
        )

    def last_match(self) -> str | None:
        """Expand this path as a glob and return the name of the last match in sort order, or None."""
        matches = self._files.globStatus(self._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read the whole file as text. Intended for small files."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        parent_dir, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{parent_dir}/.{name}.{uuid.uuid4().hex}")
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self.path} was written by someone else")

    def make_temporary_folder(self) -> None:
        """Create this directory and mark it for deletion on application exit. Fail if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete this path. Callers should only delete paths they created themselves."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
