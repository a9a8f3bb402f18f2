"""Directory listings and small-file I/O on any file system Spark supports: local, HDFS or an object store."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Entry(NamedTuple):
    """A file or directory in a listing. `path` is absolute, and `size` is in bytes."""

    name: str
    path: str
    is_folder: bool
    size: int


class FileSystem:
    """Minimal wrapper around the Hadoop FileSystem API. Does not support deletion."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, qualified_path: str) -> str:
        """Return the path in the URI format Spark uses for `_metadata.file_path`."""
        return self._path(qualified_path).toUri().toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def entries(self, directory: str) -> list[Entry]:
        """List a directory's direct children, sorted by name. Return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = []
        for status in self._fs.listStatus(self._path(directory)):
            path = status.getPath().toString()
            entries.append(
                Entry(
                    path.rpartition("/")[2], path, status.isDirectory(), status.getLen()
                )
            )
        return sorted(entries)

    def first_line(self, path: str) -> str:
        """Read a file up to its first line feed."""
        stream = self._fs.open(self._path(path))
        try:
            buffer = b""
            while b"\n" not in buffer and (chunk := stream.readNBytes(4096)):
                buffer += chunk
        finally:
            stream.close()
        return buffer.partition(b"\n")[0].decode(errors="replace")

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        temp_path = f"{path}.draft"
        stream = self._fs.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise `FileExistsError` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"Could not rename {source} to {target}")
