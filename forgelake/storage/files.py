"""Directory operations built on the Hadoop FileSystem API, so they work on any storage that Spark can write to."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._store = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._store.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The percent-encoded path, for libraries that expect a URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._store.exists(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory called ``name``."""
        return self._store.exists(self._child(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names that match a glob pattern, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return sorted(
            entry.getPath().getName()
            for entry in self._store.listStatus(self._path, glob_filter)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory, recursively."""
        return self._store.getContentSummary(self._path).getLength()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._store.mkdirs(self._path)

    def mark(self, name: str) -> None:
        """Atomically create an empty marker file in the directory."""
        self._store.create(self._child(name)).close()

    def write(self, name: str, content: bytes) -> None:
        """Write a small file to the directory, failing if it already exists."""
        stream = self._store.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def marked_at(self, name: str) -> int | None:
        """Return a file's modification time in epoch milliseconds, or None if it does not exist."""
        return (
            self._store.getFileStatus(self._child(name)).getModificationTime()
            if self.holds(name)
            else None
        )

    def _child(self, name: str):
        return self._new_path(self._path, name)


class ManagedFolder(Folder):
    """A new directory created and owned by this object. The library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.create()

    def remove(self) -> None:
        """Delete the directory, starting with ``_SUCCESS`` so that a partially deleted copy never looks complete."""
        self._store.delete(self._child("_SUCCESS"), False)
        self._store.delete(self._path, True)
