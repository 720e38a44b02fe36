"""Minimal file system wrapper for the readers and writers, using the session's Hadoop configuration."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class HadoopFileSystem:
    spark: SparkSession

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def size(self, path: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        fs, hadoop_path = self._resolve(path)
        temp_path = hadoop_path.suffix(".draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path.toString(), path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        fs, hadoop_path = self._resolve(path)
        if self.exists(new_path) or not fs.rename(
            hadoop_path, self._resolve(new_path)[1]
        ):
            raise OSError(f"Could not create {new_path}.")

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )
