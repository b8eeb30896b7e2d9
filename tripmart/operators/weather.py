"""Cleaning and deduplicating hourly weather, and joining it to trips."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    to_date,
    trim,
)

from tripmart.functions.conditions import worst_condition
from tripmart.functions.text import normalize_name
from tripmart.functions.wallclock import to_epoch_hours
from tripmart.operators.partitioning import broadcast_if_small
from tripmart.operators.relational import all_of, dedupe_by_key, find_missing_keys
from tripmart.schemas import WEATHER, WEATHER_KEY, WEATHER_MEASURES


class Place(NamedTuple):
    latitude: float | None
    longitude: float | None


def clean_weather(raw_weather: DataFrame) -> DataFrame:
    """Drop null timestamps and exact duplicates. Conflicting readings are kept for validation."""
    readings = raw_weather.select(*WEATHER).filter(col("observation_time").isNotNull())
    return readings.withColumns(
        {
            "timezone": trim("timezone"),
            "weather_code": col("weather_code").try_cast("int"),
        }
    ).distinct()


def get_best_covered_location(weather: DataFrame) -> Place:
    """Return the location with the most rows, breaking ties by lowest latitude, then longitude."""
    tiebreakers = [asc_nulls_last(name) for name in Place._fields]
    top_row = (
        weather.groupBy(*Place._fields)
        .count()
        .orderBy(desc("count"), *tiebreakers)
        .first()
    )
    return Place(top_row.latitude, top_row.longitude) if top_row else Place(None, None)


def filter_by_location(weather: DataFrame, location: Place) -> DataFrame:
    """Filter to one location. Using several for the city would count each trip multiple times."""
    return weather.filter(
        all_of(
            col(name).eqNullSafe(value) for name, value in location._asdict().items()
        )
    )


def drop_null_key_hours(readings: DataFrame) -> DataFrame:
    """Drop hourly readings with a null location or timestamp."""
    return readings.filter(all_of(col(name).isNotNull() for name in WEATHER_KEY))


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate by location and time, keeping the last reading of the latest fetched response."""
    newest_first = [desc("fetched_at"), desc("response_id"), desc("hour_no")]
    return dedupe_by_key(drop_null_key_hours(readings), WEATHER_KEY, newest_first)


def weather_revisions(readings: DataFrame) -> DataFrame:
    """Count redelivered and revised hours per date, with the largest temperature change.

    An incremental load based on a high-water mark would miss these revisions.
    """
    measures = struct(*WEATHER_MEASURES)
    hourly_stats = (
        drop_null_key_hours(readings)
        .groupBy(*WEATHER_KEY)
        .agg(
            (count("*") > 1).alias("is_repeated"),
            (F.min(measures) != F.max(measures)).alias("is_revised"),
            (F.max("temperature_2m") - F.min("temperature_2m")).alias(
                "temperature_change"
            ),
        )
    )
    return hourly_stats.groupBy(
        to_date("observation_time").alias("observation_date")
    ).agg(
        count("*").alias("hours"),
        count_if("is_repeated").alias("repeated_hours"),
        count_if("is_revised").alias("revised_hours"),
        F.max("temperature_change").alias("max_temperature_change"),
    )


def hourly_conditions(weather: DataFrame, *group_cols: str) -> DataFrame:
    """Return the worst condition and highest temperature per epoch ``hour`` and ``group_cols``.

    Joining this instead of the readings prevents fan-out from duplicate or conflicting rows.
    """
    observation_time = col("observation_time")
    return (
        weather.filter(observation_time.isNotNull())
        .groupBy(*group_cols, to_epoch_hours(observation_time).alias("hour"))
        .agg(
            worst_condition().alias("weather_condition"),
            F.max("temperature_2m").alias("temperature_2m"),
        )
    )


def join_weather_both_ends(
    fact: DataFrame, zones: DataFrame, weather: DataFrame
) -> DataFrame:
    """Add pickup and dropoff weather to each trip, joining on borough and hour."""
    borough_weather = weather.withColumn("borough", normalize_name("borough")).dropna(
        subset="borough"
    )
    conditions = broadcast_if_small(hourly_conditions(borough_weather, "borough"))
    trips = fact.select(
        "pu_location_id", "do_location_id", "pickup_datetime", "dropoff_datetime"
    )
    for prefix, zone_id_col in (
        ("pickup", "pu_location_id"),
        ("dropoff", "do_location_id"),
    ):
        borough_lookup = zones.select(
            col("location_id").alias(zone_id_col),
            normalize_name("borough").alias("borough"),
        )
        trips = (
            trips.join(borough_lookup, zone_id_col, "left")
            .withColumn("hour", to_epoch_hours(col(f"{prefix}_datetime")))
            .join(conditions, ["borough", "hour"], "left")
            .select(
                *trips.columns,
                col("temperature_2m").alias(f"{prefix}_temperature"),
                col("weather_condition").alias(f"{prefix}_condition"),
            )
        )
    return trips


def find_unmatched_boroughs(zones: DataFrame, weather: DataFrame) -> DataFrame:
    """Return boroughs found only in ``zones`` or only in ``weather``; their trips get no weather."""

    def find_only_in(side: str, *tables: DataFrame) -> DataFrame:
        boroughs, other_boroughs = (
            df.select(normalize_name("borough").alias("borough")).dropna()
            for df in tables
        )
        return find_missing_keys(boroughs, other_boroughs, "borough").withColumn(
            "only_in", lit(side)
        )

    return find_only_in("zones", zones, weather).union(
        find_only_in("weather", weather, zones)
    )
