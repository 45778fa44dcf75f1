"""Directory listing and small-file I/O for any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, split


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark reads a path such as 'file [1].txt' literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_whole_files(
    spark: SparkSession, folders: Sequence[str], pattern: str = "*"
) -> DataFrame:
    """Read each matching file's ``folder``, ``name``, ``modification`` time and UTF-8 ``text``.

    Spark skips empty files, which failed downloads often leave behind. They are included here
    with null ``modification`` and ``text``.
    """
    files_df = spark.read.load(
        list(map(literal_path, folders)), "binaryFile", pathGlobFilter=pattern
    )
    path_parts = split("path", "/")
    contents_df = files_df.select(
        element_at(path_parts, -2).alias("folder"),
        element_at(path_parts, -1).alias("name"),
        col("modificationTime").cast("timestamp_ntz").alias("modification"),
        col("content").cast("string").alias("text"),
    )
    listed_files = [unquote(path).split("/")[-2:] for path in files_df.inputFiles()]
    if len(listed_files) == files_df.count():
        return contents_df
    names_df = spark.createDataFrame(listed_files, "folder string, name string")
    return contents_df.unionByName(
        names_df.join(contents_df, names_df.columns, "left_anti"),
        allowMissingColumns=True,
    )


class HadoopFolder:
    """A folder accessed using the session's Hadoop configuration. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def url(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._entry("")).toString()

    def path_of(self, name: str) -> str:
        """Return the path of the named file or subfolder."""
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._entry(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List sorted entry names in this folder or a subfolder, excluding those Spark ignores."""
        if not self.holds(subfolder):
            return []
        entries = self._files.listStatus(self._entry(subfolder))
        names = (entries[i].getPath().getName() for i in range(len(entries)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def first_line(self, name: str, encoding: str = "UTF-8") -> str:
        """Read the first line of a file, or of the first part file if ``name`` is a folder."""
        if self._files.getFileStatus(self._entry(name)).isDirectory():
            part_files = self.names(name)
            return (
                self.first_line(f"{name}/{part_files[0]}", encoding)
                if part_files
                else ""
            )
        java_io = self.spark._jvm.java.io
        with closing(self._files.open(self._entry(name))) as stream:
            reader = java_io.BufferedReader(java_io.InputStreamReader(stream, encoding))
            return reader.readLine() or ""

    def add_file(self, name: str, content: str | bytes = "") -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        if self.holds(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(self.path_of(name))

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(self.path_of(name))
