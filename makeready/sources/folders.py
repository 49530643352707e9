"""Folder operations on any Hadoop-compatible file system."""

from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._location)

    def holds(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under the folder."""
        return self._files.exists(self._location.suffix(f"/{relative_path}"))

    def names(self) -> list[str]:
        """Return the names of the folder's children, or an empty list if it does not exist."""
        children = self._files.listStatus(self._location) if self.exists() else []
        return [child.getPath().getName() for child in children]

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._files.mkdirs(self._location)

    def matches(self, pattern: str) -> Sequence[JavaObject]:
        """Return the Hadoop file statuses of paths under the folder that match a glob pattern."""
        return self._files.globStatus(self._location.suffix(f"/{pattern}")) or []

    def read_text(self, name: str) -> str:
        """Read a small text file from the folder."""
        with closing(self._files.open(self._location.suffix(f"/{name}"))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in the folder."""
        temp_path = self._location.suffix(f"/{name}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        self._rename(temp_path, self._location.suffix(f"/{name}"))

    def move_to(self, path: str) -> None:
        """Move the folder to ``path``, which must not already exist."""
        target = self._hadoop_path(path)
        self._files.mkdirs(target.getParent())
        self._rename(self._location, target)

    def remove(self) -> None:
        """Recursively delete the folder. Use only for scratch folders created by this run."""
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the folder on application exit. Use only for scratch folders created by this run."""
        self._files.deleteOnExit(self._location)

    def _rename(self, source: JavaObject, target: JavaObject) -> None:
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"could not move {source} to {target}")
