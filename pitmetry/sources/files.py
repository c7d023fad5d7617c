"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import re
from contextlib import closing

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._java_class("org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, with the scheme and host that Spark would use."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a single file."""
        return self._system.isFile(self._path(path))

    def row_groups(self, path: str) -> int:
        """Return the number of row groups in a Parquet file, which limits its read parallelism."""
        input_file_class = self._java_class(
            "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        input_file = input_file_class.fromPath(self._path(path), self._system.getConf())
        with closing(
            self._java_class("org.apache.parquet.hadoop.ParquetFileReader").open(
                input_file
            )
        ) as reader:
            return len(reader.getRowGroups())

    def glob(self, directory: str, *patterns: str) -> list[str]:
        """Return sorted paths matching any pattern, relative to ``directory``. Patterns must have the same depth."""
        if not patterns:
            return []
        pattern = patterns[0] if len(patterns) == 1 else "{" + ",".join(patterns) + "}"
        matches = self._system.globStatus(
            self._path(f"{literal_glob(directory)}/{pattern}")
        )
        if not matches:
            return []
        # Join the paths in the JVM, since fetching thousands individually over Py4J takes seconds.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        listing = (
            self._java_class("scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        depth = patterns[0].count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\0")
        )

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they don't exist."""
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file. Fails if it already exists."""
        self._system.create(self._path(path), False).close()

    def remove_folder(self, path: str) -> None:
        """Delete a directory recursively. Use only on directories created by the current run."""
        self._system.delete(self._path(path), True)

    def _java_class(self, name: str) -> JavaClass:
        return getattr(self._jvm, name)
