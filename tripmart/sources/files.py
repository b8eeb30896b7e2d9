"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape a path so that Spark and Hadoop do not interpret it as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def find(
    spark: SparkSession, folder: str, pattern: str, files_only: bool = False
) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob, relative to that folder."""
    filesystem, glob = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(status.getPath().toString().split("/")[-depth:])
        for status in filesystem.globStatus(glob) or ()
        if not files_only or status.isFile()
    )


class NewFolder:
    """A folder created by this process. It must not already exist, so it is safe to remove."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._filesystem, self._made = _resolve_hadoop_path(spark, path)
        if self._filesystem.exists(self._made):
            raise FileExistsError(path)
        self._filesystem.mkdirs(self._made)

    def remove(self) -> None:
        self._filesystem.delete(self._made, True)
        self._filesystem.cancelDeleteOnExit(self._made)


class TemporaryFolder(NewFolder):
    """A new, randomly named folder under ``parent`` that is deleted on process exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/tripmart-{uuid4().hex}")
        self._filesystem.deleteOnExit(self._made)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
