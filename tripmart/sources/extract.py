"""Readers for source tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas
from tripmart.sources import files

SOURCE_TABLES = {
    "green_trips": schemas.TRIPS,
    "trip_redelivery": schemas.TRIPS,
    "taxi_zones": schemas.ZONES,
    "zone_files": schemas.ZONE_FILES,
    "city_weather": schemas.WEATHER,
    "weather_hours": schemas.BOROUGH_WEATHER,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "advisory_pages": schemas.ADVISORY_PAGES,
    "advisory_entries": schemas.ADVISORY_ENTRIES,
    "study_trips": schemas.TRIPS,
    "study_entries": schemas.ADVISORY_ENTRIES,
}


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(schemas.to_ddl(SOURCE_TABLES[name])).parquet(
        _source_path(data_dir, name)
    )


def read_source_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a source table with the schema inferred from its files, for profiling."""
    return spark.read.parquet(_source_path(data_dir, name))


def stream_source(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a source table as a stream, picking up new files as they arrive."""
    reader = spark.readStream.schema(schemas.to_ddl(SOURCE_TABLES[name]))
    # The streaming file source rejects a plain path to one file; a glob matches files and folders.
    glob = f"{files.escape_glob(str(data_dir))}/{{{name}.parquet}}"
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(glob)


def _source_path(data_dir: str, name: str) -> str:
    return files.escape_glob(f"{data_dir}/{name}.parquet")
