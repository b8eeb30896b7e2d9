"""Monthly trip files and monthly catalog tables."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring, substring_index

from tripmart import schemas
from tripmart.errors import LoadRefused, TableMissing
from tripmart.operators.partitioning import prepare_partitioned_write
from tripmart.operators.relational import union_all
from tripmart.sources import files

_MONTH_PATTERN = re.compile(r"\d{4}-(0[1-9]|1[0-2])")
_MONTH_TABLE_PATTERN = re.compile(r"green_(?P<month>0[1-9]|1[0-2])_(?P<year>\d{4})")


def parse_months(month_list: str) -> list[str]:
    """Split ``"2026-03, 2026-04"`` into sorted, distinct months. There is no default list."""
    months = sorted({month.strip() for month in month_list.split(",")} - {""})
    if not months:
        raise LoadRefused("the month list is empty")
    malformed = [month for month in months if not _MONTH_PATTERN.fullmatch(month)]
    if malformed:
        raise LoadRefused(f"months must be written YYYY-MM, got {malformed}")
    return months


@dataclass(frozen=True)
class MonthlyFiles:
    """A landing folder with one Parquet file, or one folder of files, per month."""

    folder: str
    name_pattern: str = "green_tripdata_{month}.parquet"

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[\w=. -]+\{month\}[^/{}]*", self.name_pattern, re.ASCII):
            raise ValueError(
                "a name pattern is a plain prefix, {month} and an optional suffix"
            )

    def path(self, month: str) -> str:
        return f"{self.folder}/{self.name_pattern.format(month=month)}"

    def landed(self, spark: SparkSession) -> list[str]:
        """List the months available in the landing folder."""
        prefix, suffix = self.name_pattern.split("{month}")
        names = files.find(
            spark,
            self.folder,
            f"{files.escape_glob(prefix)}*{files.escape_glob(suffix)}",
        )
        months = (name.removeprefix(prefix).removesuffix(suffix) for name in names)
        return [month for month in months if _MONTH_PATTERN.fullmatch(month)]


def scan_monthly_parquet(
    spark: SparkSession, landing: MonthlyFiles, months: Iterable[str]
) -> DataFrame:
    """Read the given months into one DataFrame, deriving ``source_month`` from the file path."""
    paths = [files.escape_glob(landing.path(month)) for month in months]
    trips = spark.read.schema(schemas.to_ddl(schemas.TRIP_FILE)).parquet(*paths)
    prefix = quote(landing.name_pattern.partition("{month}")[0], safe="=")
    path_suffix = substring_index("_metadata.file_path", f"/{prefix}", -1)
    return trips.withColumn("source_month", substring(path_suffix, 1, len("YYYY-MM")))


def write_monthly_parquet(trips: DataFrame, folder: str) -> MonthlyFiles:
    """Write ``trips`` unchanged to a new landing folder, partitioned by ``source_month``."""
    prepare_partitioned_write(trips, "source_month").write.partitionBy(
        "source_month"
    ).parquet(folder)
    return MonthlyFiles(folder, "source_month={month}")


def monthly_table_name(month: str) -> str:
    year, month_number = month.split("-")
    return f"green_{month_number}_{year}"


def find_monthly_tables(
    spark: SparkSession, database: str | None = None
) -> dict[str, DataFrame]:
    """Return the ``green_MM_YYYY`` catalog tables and views keyed by month; raise if none exist."""
    tables = {}
    listing = spark.sql(f"SHOW TABLES IN `{database}`" if database else "SHOW TABLES")
    for row in listing.collect():
        match = _MONTH_TABLE_PATTERN.fullmatch(row.tableName)
        if match and not (database and row.isTemporary):
            name = f"`{database}`.{row.tableName}" if database else row.tableName
            tables[f"{match['year']}-{match['month']}"] = spark.table(name)
    if not tables:
        raise TableMissing("there is no table named green_MM_YYYY")
    return tables


def scan_monthly_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Union the monthly tables by column name, deriving ``source_month`` from each table name."""
    tables = find_monthly_tables(spark, database).items()
    return union_all(df.withColumn("source_month", lit(month)) for month, df in tables)
