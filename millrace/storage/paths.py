"""Paths on any shared file system, accessed through the Hadoop FileSystem API."""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{child}")

    @property
    def name(self) -> str:
        return self._text.rsplit("/", 1)[-1]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark readers match it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self._text)

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    @cached_property
    def _path(self):
        return self._java_class("org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(
            self._spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _java_class(self, name: str):
        return getattr(self._spark._jvm, name)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        """Rename to ``target``, which must not exist."""
        # Hadoop moves a folder *into* an existing target, so a nested folder means a concurrent writer won the race.
        if (
            target.exists()
            or not self._files.rename(self._path, target._path)
            or (target / self.name).exists()
        ):
            raise FileExistsError(
                f"cannot move {self} to {target}; is another job writing there?"
            )

    def remove(self) -> None:
        """Delete recursively. Use only on paths that the caller created in this run."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)
