"""A Parquet table with atomic writes.

Spark's overwrite mode deletes the old files first and cannot read the table it replaces. Here
each write goes to a new numbered folder instead, and is committed once Spark adds the
``_SUCCESS`` marker. An interrupted write therefore leaves the table unchanged. Concurrent
writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmart.errors import TableMissing
from tripmart.schemas import Schema, to_ddl
from tripmart.session import OPEN_FILE_WRITERS, set_default_conf
from tripmart.sources import files

_REPLACE = "replace"
_APPEND = "append"
_PARTITIONS = "partitions"


class _Write(NamedTuple):
    number: int
    mode: str
    token: str

    @classmethod
    def of_path(cls, path: str) -> _Write:
        number, mode, token = path.split("/")[0].removeprefix("write=").split("-", 2)
        return cls(int(number), mode, token)

    @property
    def folder(self) -> str:
        return f"write={self.number:09d}-{self.mode}-{self.token}"


class Table:
    """A versioned Parquet table. Write methods return the written rows, read back from storage.

    A write may include an idempotency ``token`` identifying its input, such as a micro-batch ID.
    A write with the same token as the latest commit is skipped, which makes replays safe.

    A partitioned table requires a declared schema and a non-null partition column. For other
    tables the schema is optional and defaults to that of the latest write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | None = None,
        partition_by: str | None = None,
    ) -> None:
        if partition_by and partition_by not in (schema or {}):
            raise ValueError(
                f"partition column {partition_by!r} must be declared in the schema"
            )
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._written_schemas: dict[str, Schema] = {}
        self._own_folders: dict[str, files.NewFolder] = {}

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return bool(self._finished_writes())

    def token(self) -> str:
        """Return the latest commit's token, or an empty string if there is no token or commit."""
        writes = self._finished_writes()
        return writes[-1].token if writes else ""

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not change the returned DataFrame."""
        writes = self._finished_writes()
        if not writes:
            raise TableMissing(f"no table at {self.path}")
        schema = self.schema or self._written_schemas.get(writes[-1].folder)
        return self._scan(self._live_folders(writes), schema)

    def read_or_empty(self) -> DataFrame:
        """Like ``read``, but return an empty DataFrame for a missing table with a declared schema."""
        if self.schema and not self.exists():
            return self._scan([], self.schema)
        return self.read()

    def replace(self, df: DataFrame, token: str = "") -> DataFrame:
        """Overwrite the entire table with ``df``."""
        return self._write(df, _REPLACE, token)

    def append(self, df: DataFrame, token: str = "") -> DataFrame:
        """Append ``df``, creating the table if it does not exist."""
        return self._write(df, _APPEND, token)

    def replace_partitions(self, df: DataFrame, token: str = "") -> DataFrame:
        """Overwrite only the partitions present in ``df``."""
        if not self.partition_by:
            raise ValueError(f"{self.path} is not partitioned")
        return self._write(df, _PARTITIONS, token)

    def merge(
        self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> bool:
        """Overwrite the partitions present in ``changes`` with ``combine(existing, changes)``.

        ``changes`` is evaluated twice. If it is empty, skip the write and return ``False``.
        """
        existing = self.read_or_empty()
        if self.exists():
            partitions = [
                value
                for (value,) in changes.select(self.partition_by).distinct().collect()
            ]
            existing = existing.filter(col(self.partition_by).isin(partitions))
            has_changes = bool(partitions)
        else:
            has_changes = not changes.isEmpty()
        if has_changes:
            self.replace_partitions(
                combine(existing, changes).hint("rebalance", self.partition_by)
            )
        return has_changes

    def discard_own_superseded(self) -> None:
        """Delete folders written by this instance that later writes have fully superseded."""
        writes = self._finished_writes()
        # Keep the last full overwrite: it masks earlier writes even if all its partitions are superseded.
        retained = {folder.split("/")[0] for folder in self._live_folders(writes)}
        retained.update(
            [write.folder for write in writes if write.mode == _REPLACE][-1:]
        )
        for folder in list(self._own_folders)[:-1]:
            if folder not in retained:
                self._own_folders.pop(folder).remove()

    def _write(self, df: DataFrame, mode: str, token: str) -> DataFrame:
        schema = self.schema or dict(df.dtypes)
        if token and token == self.token():
            return self._scan([self._finished_writes()[-1].folder], schema)
        latest_version = max(
            (write.number for write in self._started_writes()), default=0
        )
        folder = _Write(latest_version + 1, mode, token).folder
        if self.schema:
            df = df.selectExpr(
                *(f"CAST({name} AS {dtype})" for name, dtype in schema.items())
            )
        if self.partition_by:
            set_default_conf(df.sparkSession, OPEN_FILE_WRITERS)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        output_folder = files.NewFolder(self.spark, f"{self.path}/{folder}")
        writer.parquet(output_folder.path, mode="append", partitionBy=self.partition_by)
        self._own_folders[folder] = output_folder
        self._written_schemas = {folder: schema}
        return self._scan([folder], schema)

    def _started_writes(self) -> list[_Write]:
        return [
            _Write.of_path(path)
            for path in files.find(self.spark, self.path, "write=*")
        ]

    def _finished_writes(self) -> list[_Write]:
        markers = files.find(self.spark, self.path, "write=*/_SUCCESS")
        return [_Write.of_path(marker) for marker in markers]

    def _live_folders(self, writes: list[_Write]) -> list[str]:
        base_version = max(
            (write.number for write in writes if write.mode == _REPLACE), default=0
        )
        active_writes = {write for write in writes if write.number >= base_version}
        if not self.partition_by:
            return sorted(write.folder for write in active_writes)
        by_partition: dict[str, list[str]] = {}
        for folder in files.find(
            self.spark, self.path, f"write=*/{self.partition_by}=*"
        ):
            write, partition = _Write.of_path(folder), folder.split("/")[1]
            if write in active_writes:
                previous_folders = (
                    by_partition.get(partition, []) if write.mode == _APPEND else []
                )
                by_partition[partition] = [*previous_folders, folder]
        return [folder for folders in by_partition.values() for folder in folders]

    def _scan(self, folders: list[str], schema: Schema | None) -> DataFrame:
        if not folders:
            null_columns = (
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()
            )
            return self.spark.range(0).selectExpr(*null_columns).limit(0)
        reader = self.spark.read.option("basePath", self.path)
        paths = [files.escape_glob(f"{self.path}/{folder}") for folder in folders]
        if schema is None:
            return reader.parquet(*paths).drop("write")
        return reader.schema(to_ddl(schema)).parquet(*paths).selectExpr(*schema)
