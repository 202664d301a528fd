"""File operations that the DataFrame API lacks, on any file system Spark is configured for."""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class HadoopFileStore:
    """Wraps Hadoop's ``FileSystem`` for listing, renaming and small text file I/O. Paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(".").getFileSystem(spark._jsc.hadoopConfiguration())

    def find(self, directory: str, pattern: str) -> Iterator[str]:
        """Yield the paths matching a glob pattern, relative to ``directory`` and in descending order."""
        escaped_dir = re.sub(r"[][{}*?\\]", r"\\\g<0>", f"{self._root}/{directory}")
        matches = (
            self._fs.globStatus(self._path_class(f"{escaped_dir}/{pattern}")) or []
        )
        for index in reversed(range(len(matches))):
            yield "/".join(
                matches[index]
                .getPath()
                .toString()
                .split("/")[-1 - pattern.count("/") :]
            )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. ``target`` must not already exist."""
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._path(source), destination
        ):
            raise FileExistsError(
                f"cannot create {self._root}/{target}; is another job writing there?"
            )

    def _path(self, relative_path: str):
        return self._path_class(f"{self._root}/{relative_path}")
