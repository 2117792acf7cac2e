"""File utilities for any Hadoop-compatible file system available to Spark."""

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


class TemporaryFolder(NamedTuple):
    """A temporary folder created by this application. The library never deletes other paths."""

    path: str
    remove: Callable[[], None]


class HadoopFiles:
    """Wrapper around the session's Hadoop FileSystem API that accepts string paths."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``folder`` that match a glob pattern."""
        fs, hadoop_path = self._locate(f"{literal_path(folder)}/{pattern}")
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def make_folder(self, path: str) -> str:
        """Create a folder if it does not exist and return its fully qualified path."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        return fs.makeQualified(hadoop_path).toString()

    def make_temporary_folder(self, parent: str, prefix: str) -> TemporaryFolder:
        """Create a uniquely named folder, deleted on application exit unless removed earlier."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

        def remove() -> None:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)

        return TemporaryFolder(path, remove)

    def move(self, source: str, target: str) -> None:
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file via a staging path so readers never see a partial write."""
        staging_path = _make_hidden_sibling_path(path, "draft")
        fs, hadoop_path = self._locate(staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._swap(staging_path, path)

    def publish(self, path: str, write_fn: Callable[[str], None]) -> None:
        """Publish the output of ``write_fn`` to ``path``, replacing any existing output.

        Spark's overwrite mode deletes before it writes, so a failed rerun would lose the last
        successful output. Instead, existing output stays in place until the new write completes,
        and is then moved to a hidden sibling path that readers ignore.
        """
        if not self.exists(path):
            write_fn(path)
            return
        staging_path = _make_hidden_sibling_path(path, "draft")
        write_fn(staging_path)
        self._swap(staging_path, path)

    def _swap(self, staging_path: str, path: str) -> None:
        if self.exists(path):
            self.move(path, _make_hidden_sibling_path(path, "previous"))
        self.move(staging_path, path)


def literal_path(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet datasets with an explicit schema. The result is empty if no paths are given."""
    return spark.read.schema(schema).parquet(*map(literal_path, paths))


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses zstd for smaller Parquet files than Spark's default codec."""
    return df.write.option("compression", "zstd")


def _make_hidden_sibling_path(path: str, prefix: str) -> str:
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}.{prefix}-{name}-{uuid.uuid4().hex[:12]}"
