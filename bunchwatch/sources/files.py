"""File system operations missing from the DataFrame API, for any storage Spark can write to."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._io = spark._jvm.org.apache.commons.io.IOUtils
        self._util = spark._jvm.org.apache.hadoop.fs.FileUtil
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def glob(self, base_dir: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``base_dir`` that match ``pattern``."""
        statuses = self._fs.globStatus(self._path(f"{escape_glob(base_dir)}/{pattern}"))
        return sorted(status.getPath().toString() for status in statuses or [])

    def version(self, path: str) -> str:
        """Return a file or directory fingerprint that changes on overwrite or append."""
        status = self._fs.getFileStatus(self._path(path))
        summary = self._fs.getContentSummary(self._path(path))
        stats = (
            status.getModificationTime(),
            summary.getFileCount(),
            summary.getLength(),
        )
        return f"{self.qualified(path)}@{stats}"

    def copy(self, source_dir: str, target_dir: str) -> None:
        """Copy a directory recursively, skipping hidden files as they are still being written."""
        self.make_folder(target_dir)
        for status in self._fs.globStatus(
            self._path(f"{escape_glob(source_dir)}/[^.]*")
        ):
            source = status.getPath()
            target = f"{target_dir}/{source.getName()}"
            if status.isDirectory():
                self.copy(source.toString(), target)
            else:
                hadoop_conf = self._fs.getConf()
                self._util.copy(
                    self._fs, source, self._fs, self._path(target), False, hadoop_conf
                )

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._fs.open(self._path(path))
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.pending"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, path: str, new_path: str) -> None:
        """Move a file written by this run to its final path."""
        if not self._fs.rename(self._path(path), self._path(new_path)):
            raise OSError(f"Could not create {new_path}")

    def remove(self, path: str) -> None:
        """Recursively delete a directory created by this run."""
        self._fs.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Mark a directory created by this run for deletion when the application exits."""
        self._fs.deleteOnExit(self._path(path))
