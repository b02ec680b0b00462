"""File operations for table storage, built on the Hadoop FileSystem API."""

import uuid
from functools import partial

from pyspark.sql import SparkSession


class Location:
    """A file or folder on a local, HDFS or object-store path."""

    def __init__(self, spark: SparkSession, path: str):
        self._java_class = partial(getattr, spark._jvm)
        self._path = self._java_class("org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, so it resolves consistently on every node."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Concatenate in the JVM, since fetching thousands of names individually over Py4J would take seconds.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._path)
        )
        joined_paths = (
            self._java_class("scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(path.rpartition("/")[2] for path in joined_paths.splitlines())

    def touch(self) -> None:
        """Create an empty file, failing if it exists."""
        self._file_system.create(self._path, False).close()

    def move_to(self, path: str) -> None:
        """Move this file or folder to ``path`` on the same file system, failing if the target exists."""
        target = self._java_class("org.apache.hadoop.fs.Path")(path)
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            self._path, target
        ):
            raise OSError(f"Could not move {self._path.toString()} to {path}.")


class TemporaryFolder(Location):
    """A randomly named temporary folder under ``parent``, deleted on ``close`` or application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/shelfwatch-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def close(self) -> None:
        """Delete the folder immediately."""
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)
