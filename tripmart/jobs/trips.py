"""Jobs for loading and cleaning trips."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmart.errors import LoadRefused, TableMissing
from tripmart.operators import trips as cleaning
from tripmart.operators.incremental import find_new_rows_null_safe
from tripmart.operators.partitioning import prepare_partitioned_write
from tripmart.operators.relational import create_literal_df
from tripmart.operators.trips import rows_per_month
from tripmart.periods import Period
from tripmart.schemas import LINEAGE, TRIP_FILE, TRIP_KEY, TRIPS, to_ddl
from tripmart.sources.trip_files import (
    MonthlyFiles,
    monthly_table_name,
    find_monthly_tables,
    parse_months,
    scan_monthly_parquet,
    scan_monthly_tables,
)
from tripmart.sources.warehouse import TRIP_SOURCE, Warehouse

log = logging.getLogger(__name__)

MONTH_LOAD_SCHEMA = {
    "source_month": "string",
    "status": "string",
    "rows_inserted": "bigint",
    "rows_held": "bigint",
}


class MonthLoadResult(NamedTuple):
    """Load result for one month. A month without a file is ``SKIPPED`` and has no row counts."""

    source_month: str
    status: str
    rows_inserted: int | None = None
    rows_held: int | None = None


class TripLoadResult(NamedTuple):
    inserted: DataFrame
    months: list[MonthLoadResult]


def load_trip_months(
    warehouse: Warehouse, landing: MonthlyFiles, month_list: str
) -> TripLoadResult:
    """Load the files for a comma-separated list of months into the raw trips table.

    Missing files are skipped because they may be published late. An empty file aborts the entire
    load before anything is written.
    """
    spark = warehouse.spark
    requested_months = set(parse_months(month_list))
    available_months = sorted(requested_months.intersection(landing.landed(spark)))
    skipped = [
        MonthLoadResult(month, "SKIPPED")
        for month in sorted(requested_months.difference(available_months))
    ]
    for result in skipped:
        log.warning("skipped %s: no such file", landing.path(result.source_month))
    if not available_months:
        return TripLoadResult(create_literal_df(spark, [], TRIPS), skipped)

    incoming_df = scan_monthly_parquet(spark, landing, available_months)
    monthly_counts = rows_per_month(incoming_df)
    if empty_months := sorted(set(available_months).difference(monthly_counts)):
        raise LoadRefused(f"the trip files of {empty_months} have no rows")
    inserted_df, loaded = merge_trips(warehouse, incoming_df, monthly_counts)
    return TripLoadResult(inserted_df, sorted(loaded + skipped))


def merge_trips(
    warehouse: Warehouse,
    incoming_df: DataFrame,
    monthly_counts: Mapping[str, int] | None = None,
) -> TripLoadResult:
    """Insert the incoming trips not already in their month partition, in one atomic write.

    Only the key columns of the incoming months are read from the table. The merge is insert-only:
    a corrected tip is ignored, while a corrected fare changes the key and inserts a new trip. Pass
    ``monthly_counts`` to reuse an already computed ``rows_per_month(incoming_df)``.
    """
    table = warehouse.raw_trips
    monthly_counts = monthly_counts or rows_per_month(incoming_df)
    month_filter = col("source_month").isin(*monthly_counts)
    if table.exists():
        existing_df = table.read().filter(month_filter)
        merge_keys = ["source_month", *TRIP_KEY]
        incoming_df = find_new_rows_null_safe(
            existing_df, incoming_df, merge_keys, sum(monthly_counts.values())
        )
    incoming_df = prepare_partitioned_write(
        incoming_df, "source_month", len(monthly_counts)
    )
    inserted_df = table.append(warehouse.stamp(incoming_df, TRIP_SOURCE))
    summary = summarize_load(
        monthly_counts, inserted_df, table.read().filter(month_filter)
    )
    for result in summary:
        log.info("raw trips: %s", result)
        if not result.rows_held:
            raise TableMissing(
                f"the raw trips of {result.source_month} are empty after their load"
            )
    return TripLoadResult(inserted_df, summary)


def summarize_load(
    months: Collection[str], inserted_df: DataFrame, stored_df: DataFrame
) -> list[MonthLoadResult]:
    inserted_counts = rows_per_month(inserted_df)
    total_counts = rows_per_month(stored_df)
    return [
        MonthLoadResult(m, "OK", inserted_counts.get(m, 0), total_counts.get(m, 0))
        for m in sorted(months)
    ]


def merge_into_catalog(
    warehouse: Warehouse, database: str, incoming_df: DataFrame
) -> None:
    """Merge raw trips like ``merge_trips``, but into one catalog table per month.

    Data files are stored in the warehouse, so a later session can re-register a table to read them.
    """
    spark = warehouse.spark
    catalog_dir = f"{warehouse.root}/catalog"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {catalog_dir!r}")
    schema_ddl = to_ddl(TRIP_FILE | LINEAGE)
    for month, row_count in sorted(rows_per_month(incoming_df).items()):
        table_name = f"`{database}`.{monthly_table_name(month)}"
        if not spark.catalog.tableExists(table_name):
            location = f"{catalog_dir}/{monthly_table_name(month)}"
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet LOCATION {location!r}"
            )
        batch_df = incoming_df.filter(col("source_month") == month)
        existing_df = spark.table(table_name)
        if existing_df.inputFiles():
            batch_df = find_new_rows_null_safe(
                existing_df, batch_df, TRIP_KEY, row_count
            )
        warehouse.stamp(batch_df, TRIP_SOURCE).select(
            *existing_df.columns
        ).write.insertInto(table_name)


def clean_catalog_trips(warehouse: Warehouse, database: str | None = None) -> DataFrame:
    """Run ``clean_trips`` on the monthly catalog tables, deriving the period from their names."""
    window = Period.of_months(find_monthly_tables(warehouse.spark, database))
    return clean_trips(
        warehouse, scan_monthly_tables(warehouse.spark, database), window
    )


def clean_trips(
    warehouse: Warehouse, raw_df: DataFrame, window: Period | None = None
) -> DataFrame:
    """Overwrite the clean trips table with the valid rows of ``raw_df``, preserving lineage."""
    monthly_counts = rows_per_month(raw_df)
    if not monthly_counts and not window:
        raise TableMissing("there is no month of raw trips to clean")
    partitioned_df = prepare_partitioned_write(
        raw_df, "source_month", len(monthly_counts)
    )
    valid_df = cleaning.clean_trips(
        partitioned_df, window or Period.of_months(monthly_counts)
    )
    clean_df = warehouse.clean_trips.replace(valid_df)
    raw_count = sum(monthly_counts.values())
    clean_count = clean_df.count()
    log.info(
        "clean trips: %d rows before, %d after, %d excluded",
        raw_count,
        clean_count,
        raw_count - clean_count,
    )
    return clean_df


def quarantine_trips(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with the rows that ``clean_trips`` excludes."""
    rejected_df = cleaning.rejected_trips(raw_df, cleaning.get_loaded_period(raw_df))
    return warehouse.rejected_trips.replace(
        prepare_partitioned_write(rejected_df, "source_month")
    )


def stage_trips(
    warehouse: Warehouse,
    raw_df: DataFrame,
    window: Period,
    month_list: str | None = None,
) -> DataFrame:
    """Overwrite the strict staging table from the listed raw months, or all months by default."""
    if month_list is not None:
        raw_df = raw_df.filter(col("source_month").isin(parse_months(month_list)))
    return warehouse.staged_trips.replace(cleaning.stage_trips_strict(raw_df, window))
