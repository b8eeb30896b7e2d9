"""Spark session setup and concurrent job execution on a shared session."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
OPEN_FILE_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    # A Python worker needs several times the batch size in memory when parsing pages.
    ARROW_BATCH_BYTES: "2m",
    # Each task writes to few month partitions, so it can keep a writer open for each and skip
    # the sort.
    OPEN_FILE_WRITERS: "8",
    # Capturing the Python call site of every column triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The library needs no particular time zone or ANSI setting."""
    builder = SparkSession.builder.appName("tripmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_CONF, **(conf or {})}).getOrCreate()


def set_default_conf(spark: SparkSession, key: str) -> None:
    """Apply the library default for ``key`` to an externally created session, if it is unset."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, _DEFAULT_CONF[key])


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs can use idle task slots.

    Every job is allowed to finish before the first failure is raised.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
