"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this process's subfolder of the shared folder."""
    return (
        f"{_get_process_folder(spark, get_shared_folder(spark))}/{prefix}-{uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate lineage and provide size statistics."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, "stage"))


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` for a ``with`` block, then delete it so streams do not leak files."""
    spark = df.sparkSession
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    try:
        yield _write_and_read(df, f"{folder.path}/rows")
    finally:
        folder.remove()


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))


@cache
def _get_process_folder(spark: SparkSession, parent: str) -> str:
    return files.TemporaryFolder(spark, parent).path
