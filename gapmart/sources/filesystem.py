"""A minimal wrapper around the Hadoop FileSystem API, for any storage that Spark supports."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class StoragePath:
    """A path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isDirectory()

    def children(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"could not create {self._path}")

    def move_to(self, path: str) -> None:
        """Move this file or directory to `path`, which must not already exist."""
        target = self._new_path(path)
        if self._system.exists(target) or not self._system.rename(self._path, target):
            raise OSError(f"could not move {self._path} to {target}")

    @contextmanager
    def temporary(self) -> Iterator[None]:
        """Create this directory, which must not already exist, and delete it on exit."""
        if self.exists() or not self._system.mkdirs(self._path):
            raise OSError(f"could not create {self._path}")
        try:
            yield
        finally:
            self.remove_own()

    def remove_own(self) -> None:
        """Recursively delete this directory. Use only on one the caller created in this run."""
        self._system.delete(self._path, True)
