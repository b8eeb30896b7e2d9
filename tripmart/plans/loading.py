"""Plans that populate the raw layer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tripmart import schemas
from tripmart.functions.wallclock import timestamp_ntz_literal
from tripmart.jobs import advisories, trips, weather, zones
from tripmart.operators.relational import create_literal_df
from tripmart.sources import weather_json
from tripmart.sources.extract import read_source
from tripmart.sources.scratch import new_scratch_path
from tripmart.sources.trip_files import (
    MonthlyFiles,
    parse_months,
    write_monthly_parquet,
)
from tripmart.sources.warehouse import Warehouse


def load_trip_months(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    expected_months: str = "2026-03,2026-04,2026-05,2026-06",
) -> DataFrame:
    """Load the monthly trip files twice to demonstrate that the load is idempotent.

    All expected months are requested, plus any other month that has a file. The result has one
    row per run and month; an expected month without a file is ``SKIPPED``.
    """
    expected = parse_months(expected_months)
    warehouse = Warehouse(spark, warehouse_dir)
    landing_files = _write_monthly_files(spark, data_dir, "green_trips")
    months = ",".join([*expected, *landing_files.landed(spark)])
    rows = [
        (run_no, *month_result)
        for run_no in (1, 2)
        for month_result in trips.load_trip_months(
            warehouse, landing_files, months
        ).months
    ]
    return create_literal_df(spark, rows, {"run_no": "int"} | trips.MONTH_LOAD_SCHEMA)


def merge_trip_redelivery(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge redelivered monthly files into the raw trips and return the inserted rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    trips.merge_trips(warehouse, read_source(spark, data_dir, "green_trips"))
    landing_files = _write_monthly_files(spark, data_dir, "trip_redelivery")
    months = landing_files.landed(spark)
    if not months:
        return create_literal_df(spark, [], schemas.TRIPS)
    load_result = trips.load_trip_months(warehouse, landing_files, ",".join(months))
    return load_result.inserted.select(*schemas.TRIPS)


def load_weather_json(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten the weather API's JSON responses into one raw row per response and hour."""
    responses_df = read_source(spark, data_dir, "weather_responses")
    weather_df = weather.load_weather(Warehouse(spark, warehouse_dir), responses_df)
    return weather_df.select("response_id", "hour_no", *schemas.WEATHER)


def rejected_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected weather responses with their rejection reasons so they can be refetched."""
    parsed_df = weather_json.parse_responses(
        read_source(spark, data_dir, "weather_responses")
    )
    return weather_json.rejected_responses(parsed_df)


def upsert_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    second_load_from: date = date(2026, 5, 1),
) -> DataFrame:
    """Upsert two overlapping weather batches and report how the second changed each hourly row."""
    warehouse = Warehouse(spark, warehouse_dir)
    responses_df = read_source(spark, data_dir, "weather_responses")
    is_first_batch = col("fetched_at") < timestamp_ntz_literal(second_load_from)
    first_batch_id = f"before {second_load_from}"
    second_batch_id = f"from {second_load_from}"
    weather.upsert_weather(
        warehouse, responses_df.filter(is_first_batch), first_batch_id
    )
    weather_df = weather.upsert_weather(
        warehouse, responses_df.filter(~is_first_batch), second_batch_id
    )
    change_type = (
        when(col("written_by") != second_batch_id, "kept")
        .when(col("inserted_by") == second_batch_id, "inserted")
        .otherwise("updated")
    )
    return weather_df.select(
        *schemas.WEATHER, "response_id", change_type.alias("change_type")
    )


def weather_after_high_water(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load only hours after the high-water mark and count the rows each daily run skips."""
    responses_df = read_source(spark, data_dir, "weather_responses")
    return weather.load_after_high_water(Warehouse(spark, warehouse_dir), responses_df)


def load_zone_lookup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load the single lookup file in each drop folder and report why any folder was rejected.

    The version in ``folder`` (by default the last valid folder by name) overwrites the raw zones.
    """
    zone_files_df = read_source(spark, data_dir, "zone_files")
    return zones.load_zone_editions(
        Warehouse(spark, warehouse_dir), zone_files_df, folder
    ).verdicts


def load_advisory_pages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the saved pages into the raw log, which has one row per entry and scrape date."""
    pages_df = read_source(spark, data_dir, "advisory_pages")
    log_df = advisories.load_pages(Warehouse(spark, warehouse_dir), pages_df)
    return log_df.select(*schemas.ADVISORY_LOG)


def _write_monthly_files(
    spark: SparkSession, data_dir: str, source: str
) -> MonthlyFiles:
    return write_monthly_parquet(
        read_source(spark, data_dir, source), new_scratch_path(spark, source)
    )
