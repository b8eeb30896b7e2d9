"""Cleaning the zone lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    trim,
    when,
)

from tripmart.functions.text import title_case

# Exceptions to title casing, by column.
CANONICAL_SPELLINGS = {
    "borough": ("EWR",),
    "zone": ("SoHo", "LaGuardia Airport", "JFK Airport", "DUMBO/Vinegar Hill"),
    "service_zone": ("EWR",),
}


def has_valid_id() -> Column:
    """Check whether the raw ``locationid`` (numeric or string) is a valid 32-bit integer."""
    digits = regexp_extract(
        col("locationid").cast("string"), r"\A\s*([+-]?\d+)\s*\z", 1
    )
    return digits.try_cast("int").isNotNull()


def has_names() -> Column:
    return (trim("borough") != "") & (trim("zone") != "")


def exclude_invalid_zones(raw_zones: DataFrame) -> DataFrame:
    """Drop rows with an invalid id or a blank borough or zone. Placeholder names are kept."""
    return raw_zones.filter(has_valid_id() & has_names())


def clean_zones(raw_zones: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Standardise the names of every raw zone, with ``passthrough_cols`` as the leading columns."""
    return raw_zones.select(
        *passthrough_cols,
        col("locationid").try_cast("bigint").alias("location_id"),
        *(
            title_case(name, spellings).alias(name)
            for name, spellings in CANONICAL_SPELLINGS.items()
        ),
    )


def zone_changes(
    old_zones: DataFrame, new_zones: DataFrame, fact: DataFrame
) -> DataFrame:
    """Compare two versions of the zone dimension, with pickup and dropoff counts per zone."""
    previous_zones = old_zones.selectExpr(
        "location_id", "borough AS old_borough", "zone AS old_zone", "1 AS was"
    )
    trip_endpoints = fact.select(posexplode(array("pu_location_id", "do_location_id")))
    trip_counts = trip_endpoints.groupBy(col("col").alias("location_id")).agg(
        count_if(col("pos") == 0).alias("pickup_trips"),
        count_if(col("pos") == 1).alias("dropoff_trips"),
    )
    change_type = (
        when(isnull("was"), "added").when(isnull("stays"), "removed").otherwise("kept")
    )
    return (
        previous_zones.join(
            new_zones.withColumn("stays", lit(1)), "location_id", "full"
        )
        .join(trip_counts, "location_id", "left")
        .fillna(0, trip_counts.columns[1:])
        .withColumn("change_type", change_type)
        .drop("was", "stays")
    )
