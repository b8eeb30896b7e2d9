"""Plans that populate the clean layer, reading from persisted raw tables when available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas
from tripmart.jobs import advisories, trips, zones
from tripmart.operators import trips as trip_operators
from tripmart.operators import weather
from tripmart.operators.history import get_row_id_column
from tripmart.periods import STUDY_PERIOD, Period
from tripmart.plans.inputs import Inputs
from tripmart.sources.extract import read_source


def clean_trips(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Drop invalid trips across all months, standardise column types and add the duration.

    A trip is invalid if its pickup is outside the loaded months, its dropoff precedes its pickup,
    or its distance exceeds 100,000 miles. Null values do not fail these rules.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    return trips.clean_trips(inputs.warehouse, inputs.raw_trips).select(
        *schemas.CLEAN_TRIPS
    )


def rejected_trips(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw trips excluded by cleaning, with all rejection reasons for each."""
    inputs = Inputs(spark, data_dir, warehouse_dir)
    return trips.quarantine_trips(inputs.warehouse, inputs.raw_trips).drop(
        *schemas.LINEAGE
    )


def stage_trips_strict(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    months: str | None = None,
) -> DataFrame:
    """Stage trips with strict validation, which also drops rows with a null time or distance."""
    inputs = Inputs(spark, data_dir, warehouse_dir)
    return trips.stage_trips(inputs.warehouse, inputs.raw_trips, period, months)


def flag_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add six anomaly flags to the clean trips so that each report can apply its own filters."""
    clean_df = Inputs(spark, data_dir).clean_trips.select(*schemas.CLEAN_TRIPS)
    return trip_operators.flag_trip_anomalies(clean_df)


def clean_weather(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Standardise the hourly weather, dropping exact duplicates and rows with no timestamp."""
    inputs = Inputs(spark, data_dir, warehouse_dir)
    return inputs.warehouse.clean_weather.replace(
        weather.clean_weather(inputs.raw_weather)
    )


def clean_zones(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Trim and capitalise the names in the zone lookup."""
    inputs = Inputs(spark, data_dir, warehouse_dir)
    return zones.clean_zones(inputs.warehouse, inputs.raw_zones)


def exclude_invalid_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the zone lookup files, dropping rows with an invalid ID or a blank name."""
    return zones.screen_zone_editions(read_source(spark, data_dir, "zone_files"))


def clean_advisory_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate daily scrapes to one row per advisory: dates seen, times seen and current flag."""
    inputs = Inputs(spark, data_dir, warehouse_dir)
    entries_df = inputs.advisory_entries
    history_df = advisories.update_history(
        inputs.warehouse, entries_df, get_row_id_column(entries_df)
    )
    return history_df.select(*schemas.ADVISORY_HISTORY)
