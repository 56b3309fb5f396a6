"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

import re
import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join_path(base_dir: str, *parts: str) -> str:
    """Join path components onto a base directory."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


class Folder:
    """A directory on HDFS, in an object store or on local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._entry().getFileSystem(hadoop_conf)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._system.isFile(self._entry())

    def file_size(self) -> int:
        """Return the file size in bytes, or 0 if the path is not a regular file."""
        return (
            self._system.getFileStatus(self._entry()).getLen() if self.is_file() else 0
        )

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._entry())

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of entries matching a glob pattern."""
        statuses = self._system.globStatus(self._entry(pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def write_text(self, name: str, content: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._entry(name), False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Move an entry within the directory, atomically if the file system's rename is atomic."""
        target = self._entry(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._entry(name), target
        ):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def remember(self, name: str, value: object) -> str:
        """Persist a setting if absent and return the stored value, so that all runs share it."""
        if not self.find(f"{name}-*"):
            self.write_text(f"{name}-{value}")
        return self.find(f"{name}-*")[0].removeprefix(f"{name}-")

    def _entry(self, *parts: str):
        return self._as_path(join_path(self.path, *parts))


class TemporaryFolder(Folder):
    """A directory with a unique random name, so it only contains data from this run."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, join_path(parent, f"temporary-{uuid.uuid4().hex}"))

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._entry(), True)


class VersionedFolder(Folder):
    """A directory that stores each version of its contents in a numbered subdirectory.

    The latest subdirectory with a ``_SUCCESS`` marker is the current version. Unlike an overwrite,
    which deletes first, a failed write here does not affect readers or previous versions.
    """

    def __init__(self, spark: SparkSession, path: str, prefix: str = "version"):
        super().__init__(spark, path)
        self._prefix = prefix
        self._own: list[str] = []

    def current(self) -> str | None:
        """Return the name of the latest committed version, or None if there is none."""
        committed = (
            marker.partition("/")[0] for marker in self.find(f"*/{SUCCESS_MARKER}")
        )
        return max(filter(self._number, committed), key=self._number, default=None)

    def reserve(self) -> str:
        """Return the subdirectory name for the next version."""
        return f"{self._prefix}-{max(map(self._number, self.find('*')), default=0) + 1:06d}"

    def written(self, name: str) -> None:
        """Record a version as written by this instance."""
        self._own.append(name)

    def prune(self, keep: int) -> None:
        """Delete versions written by this instance, retaining the latest ``keep`` of them."""
        while len(self._own) > keep:
            self._system.delete(self._entry(self._own.pop(0)), True)

    def strangers(self) -> list[str]:
        """List entries that do not match the version naming pattern."""
        return [name for name in self.find("*") if not self._number(name)]

    def _number(self, name: str) -> int:
        match = re.fullmatch(rf"{re.escape(self._prefix)}-([0-9]{{6,}})", name)
        return int(match[1]) if match else 0
