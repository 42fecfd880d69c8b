"""Folder operations and ``_SUCCESS`` markers for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


class HadoopFolder:
    """A file system path resolved with the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]

    def __truediv__(self, name: str) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.path}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def create(self) -> None:
        """Create the folder and any missing parents."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def discard(self) -> None:
        """Delete this path recursively. Only use on paths that the caller named and created in the current run."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def names(self) -> list[str]:
        """Return the sorted entry names. Intended for listing versions or month partitions, not data files."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def subfolders(self) -> list[HadoopFolder]:
        """Return the immediate subfolders."""
        file_system, path = self._resolve()
        return [
            self / status.getPath().getName()
            for status in file_system.listStatus(path)
            if status.isDirectory()
        ]

    def is_complete(self) -> bool:
        """Return whether the folder has a ``_SUCCESS`` marker from a Spark write or ``mark_complete``."""
        return (self / _SUCCESS_MARKER).exists()

    def mark_complete(self) -> None:
        """Create the ``_SUCCESS`` marker, which Spark also writes unless it is disabled on the cluster."""
        file_system, path = (self / _SUCCESS_MARKER)._resolve()
        file_system.createNewFile(path)

    def version(self, number: int) -> HadoopFolder:
        """Return the subfolder for the given version number."""
        return self / f"{number:010d}"

    def version_numbers(self) -> list[int]:
        """Return all version numbers in ascending order, including incomplete versions."""
        return [int(name) for name in self.names() if name.isdigit()]

    def next_version(self) -> HadoopFolder:
        """Return the subfolder for the version after the highest existing one."""
        return self.version(max(self.version_numbers(), default=0) + 1)

    def current_version(self) -> HadoopFolder | None:
        """Return the subfolder of the latest complete version, or ``None`` if there is none."""
        versions = map(self.version, reversed(self.version_numbers()))
        return next((version for version in versions if version.is_complete()), None)
