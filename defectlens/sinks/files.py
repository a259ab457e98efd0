"""Directory operations for any Hadoop-compatible filesystem."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._to_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory, or 0 if it's missing."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def count_subfolders(self) -> int:
        return self._files.getContentSummary(self._path).getDirectoryCount() - 1

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self, pattern: str = "*", subfolder: str = ".") -> list[str]:
        """Return the sorted entry names matching a glob, or ``[]`` if the directory is missing."""
        path = self._to_path(self._path, subfolder)
        if not self._files.exists(path):
            return []
        entries = self._files.listStatus(path, self._to_filter(pattern))
        return sorted(entry.getPath().getName() for entry in entries)

    def claim(self, subfolder: str, marker_name: str) -> bool:
        """Try to create ``subfolder`` with an empty marker file and return whether it succeeded.

        Only one concurrent writer succeeds: later renames end up nested inside the first directory.
        """
        temp_path = self._to_path(self._path, f"draft-{uuid.uuid4().hex}")
        self._files.create(self._to_path(temp_path, marker_name), False).close()
        self._files.rename(temp_path, self._to_path(self._path, subfolder))
        return marker_name in self.names(subfolder=subfolder)

    def move_in(self, source_path: str, name: str) -> None:
        """Move a file or directory on the same filesystem into this directory."""
        self.create()
        if not self._files.rename(
            self._to_path(source_path), self._to_path(self._path, name)
        ):
            raise OSError(f"could not move {source_path} to {self.path}/{name}")
