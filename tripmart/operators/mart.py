"""The star schema: one trip fact table and four dimensions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_format, hour, month, year

from tripmart.functions.wallclock import (
    from_epoch_hours,
    hour_key,
    to_epoch_hours,
    is_weekend,
)
from tripmart.operators.trips import duration_hundredths, trip_seconds
from tripmart.schemas import DROPOFF, PICKUP, WEATHER_MEASURES

# Valid trip durations for the fact table: one minute to one day, inclusive.
MIN_TRIP_SECONDS = 60
MAX_TRIP_SECONDS = 86_400


class StarSchema(NamedTuple):
    """The five tables of the mart."""

    fact_trip: DataFrame
    dim_zone: DataFrame
    dim_date: DataFrame
    dim_weather: DataFrame
    dim_advisory: DataFrame


def fact_trip(clean_trips: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build the fact table from trips of valid duration, keeping unknown zones and duplicates."""
    pickup, dropoff = col(PICKUP), col(DROPOFF)
    return clean_trips.filter(
        trip_seconds().between(MIN_TRIP_SECONDS, MAX_TRIP_SECONDS)
    ).select(
        *passthrough_columns,
        col("pulocationid").alias("pu_location_id"),
        col("dolocationid").alias("do_location_id"),
        hour_key(pickup).alias("pickup_date_hour_key"),
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        hour(pickup).alias("pickup_hour"),
        hour(dropoff).alias("dropoff_hour"),
        "passenger_count",
        "trip_distance",
        (duration_hundredths() / 100).alias("trip_duration_min"),
        "fare_amount",
        "total_amount",
    )


def dim_date(clean_trips: DataFrame) -> DataFrame:
    """Build the date dimension with one row per distinct pickup hour."""
    pickup = col(PICKUP)
    hours = (
        clean_trips.filter(pickup.isNotNull())
        .select(to_epoch_hours(pickup).alias("hour"))
        .distinct()
    )
    hour_start = from_epoch_hours(col("hour"))
    day = hour_start.cast("date")
    return hours.select(
        hour_key(hour_start).alias("date_hour_key"),
        day.alias("full_date"),
        hour(hour_start).alias("pickup_hour"),
        year(day).alias("year"),
        month(day).alias("month"),
        F.day(day).alias("day"),
        date_format(day, "EEEE").alias("day_of_week"),
        is_weekend(hour_start).alias("is_weekend"),
    )


def dim_weather(clean_weather: DataFrame) -> DataFrame:
    """Build the hourly weather dimension for one location, keeping all conflicting readings."""
    time = col("observation_time")
    return clean_weather.filter(time.isNotNull()).select(
        hour_key(time).alias("date_hour_key"),
        time.cast("date").alias("observation_date"),
        hour(time).alias("observation_hour"),
        *WEATHER_MEASURES,
    )


def dim_zone(clean_zones: DataFrame) -> DataFrame:
    """Build the pickup and dropoff zone dimension, dropping null ids but keeping placeholders."""
    valid_zones = clean_zones.filter(col("location_id").isNotNull())
    return valid_zones.select("location_id", "borough", "zone", "service_zone")


def dim_advisory(history: DataFrame) -> DataFrame:
    """Build the dimension of all advisories. Missing dates default to the week first seen."""
    return history.filter(col("closure_bk").isNotNull()).select(
        col("closure_bk").alias("advisory_id"),
        "section_id",
        col("entry_type").alias("advisory_type"),
        col("advisory_text").alias("description"),
        "borough",
        "location_name",
        "street_name",
        "from_street",
        "to_street",
        coalesce("effective_from", "advisory_week_start").alias("effective_from"),
        coalesce("effective_to", "advisory_week_end").alias("effective_to"),
    )


def join_pickup_zone(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_borough`` and ``pickup_zone``, dropping rows with an unknown zone."""
    return facts.join(_zone_role(zones, "pu_location_id", "pickup"), "pu_location_id")


def join_zone_roles(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and dropoff borough and zone, dropping rows where either zone is unknown."""
    dropoff_zones = _zone_role(zones, "do_location_id", "dropoff")
    return join_pickup_zone(facts, zones).join(dropoff_zones, "do_location_id")


def join_on_hour(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Inner join facts to an hourly dimension on pickup hour, producing one row per match."""
    renamed_dimension = dimension.withColumnRenamed(
        "date_hour_key", "pickup_date_hour_key"
    )
    return facts.join(renamed_dimension, "pickup_date_hour_key")


def _zone_role(zones: DataFrame, join_key: str, role: str) -> DataFrame:
    return zones.select(
        col("location_id").alias(join_key),
        col("borough").alias(f"{role}_borough"),
        col("zone").alias(f"{role}_zone"),
    )
