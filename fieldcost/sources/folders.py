"""Folder utilities for any file system that Spark can write to."""

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed via the session's Hadoop config. For metadata and small files only."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._new_path(path)
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(location)
        self.path = self._location.toString()

    def create_temporary(self) -> Callable[[], None]:
        """Create the folder, which must not already exist, and return a function that deletes it.

        If that function is never called, the folder is deleted when the application exits.
        """
        if self._files.exists(self._location):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

        def remove() -> None:
            self._files.cancelDeleteOnExit(self._location)
            self._files.delete(self._location, True)

        return remove

    def exists(self) -> bool:
        """Check whether the path exists and is a directory."""
        return self._files.isDirectory(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._location).getLength()

    def holds(self, name: str) -> bool:
        """Check whether the folder contains an entry with this name."""
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def is_mounted(self) -> bool:
        """Check whether the folder is on a local or mounted file system, not a remote store."""
        return self.path.startswith("file:")

    def names(self) -> Iterator[str]:
        """Yield entry names, non-recursively. Listings of remote stores are paginated."""
        entries = self._files.listStatusIterator(self._location)
        while entries.hasNext():
            yield entries.next().getPath().getName()

    def subfolders(self) -> list[str]:
        """Return the names of the immediate subfolders."""
        entries = self._files.listStatus(self._location)
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def _child(self, name: str):
        return self._new_path(self._location, name)


def read_row_group_sizes(spark: SparkSession, uri: str) -> list[int]:
    """Read the row count of each row group from a Parquet file's footer."""
    jvm = spark._jvm
    parquet = spark._jvm.org.apache.parquet.hadoop
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    input_file = parquet.util.HadoopInputFile.fromPath(
        path, spark._jsc.hadoopConfiguration()
    )
    reader = parquet.ParquetFileReader.open(input_file)
    try:
        return [group.getRowCount() for group in reader.getRowGroups()]
    finally:
        reader.close()
