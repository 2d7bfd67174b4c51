"""Folder operations on any file system Spark supports: local, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class DiskUsage(NamedTuple):
    files: int
    size: int


class StoragePath:
    """A file or folder, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._store = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._store.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._store.listStatus(self._path)
        )

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the matching paths."""
        return [
            entry.getPath().toString()
            for entry in self._store.globStatus(self._path) or []
        ]

    def some_data_file(self) -> str:
        """Return the name of any file under this folder that Spark does not treat as hidden."""
        files = self._store.listFiles(self._path, True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
        raise FileNotFoundError(f"{self} holds no data files")

    def usage(self) -> DiskUsage:
        """Return the recursive file count and total size in bytes for this path."""
        summary = self._store.getContentSummary(self._path)
        return DiskUsage(summary.getFileCount(), summary.getLength())

    def make_folder(self) -> None:
        self._store.mkdirs(self._path)

    def make_transient_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(f"{self} already exists")
        self.make_folder()
        self._store.deleteOnExit(self._path)

    @contextmanager
    def temporary_folder(self) -> Iterator[None]:
        """Create a new folder that is deleted when the context exits."""
        self.make_transient_folder()
        try:
            yield
        finally:
            self._store.delete(self._path, True)
            self._store.cancelDeleteOnExit(self._path)

    def make_marker(self) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._store.create(self._path, False).close()

    def move_to(self, target: "StoragePath") -> None:
        if not self._store.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")
