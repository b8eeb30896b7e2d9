"""Trip cleaning: rejection rules, anomaly flags and type casts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, rint

from tripmart.functions.exact import round2
from tripmart.functions.wallclock import whole_seconds_between
from tripmart.operators.relational import any_of, holds
from tripmart.periods import Period
from tripmart.schemas import (
    CLEAN_TRIPS,
    DROPOFF,
    PICKUP,
    REJECTION_REASONS,
    TRIP_CODES,
    TRIP_MEASURES,
)

# Distances above this limit indicate a meter fault.
MAX_MILES = 100_000

# Suspicious trips are kept and flagged. A condition that evaluates to null gives a false flag.
ANOMALY_FLAGS = {
    "flag_vendor6_incomplete": "vendorid = 6 AND ratecodeid IS NULL",
    "flag_zero_duration_nonzero_distance": "trip_duration_min = 0 AND trip_distance > 0",
    "flag_no_real_dropoff": "trip_duration_min = 0 AND trip_distance = 0 AND fare_amount > 0",
    "flag_negative_fare": "fare_amount < 0 OR total_amount < 0",
    "flag_negative_tip": "tip_amount < 0",
    "flag_zero_passengers": "passenger_count = 0",
}


def rows_per_month(trips: DataFrame) -> dict[str, int]:
    """Count rows per ``source_month`` without reading any other column."""
    return dict(trips.groupBy("source_month").count().collect())


def get_loaded_period(trips: DataFrame) -> Period:
    """Return the period the loaded months span. Pickup times are too unreliable to define it."""
    return Period.of_months(rows_per_month(trips))


def trip_seconds() -> Column:
    return whole_seconds_between(col(PICKUP), col(DROPOFF))


def duration_hundredths() -> Column:
    """Return the trip duration in hundredths of a minute.

    Unrounded values are multiples of 1/3, so rounding ties cannot occur.
    """
    return rint(trip_seconds() * 100 / 60).cast("bigint")


def rejection_reasons(window: Period) -> dict[str, Column]:
    """Map each rejection reason to its predicate on raw trips. Null results count as false."""
    return {
        "outside_window": holds(~window.contains(col(PICKUP))),
        "dropoff_before_pickup": holds(col(DROPOFF) < col(PICKUP)),
        "distance_too_large": holds(col("trip_distance") > MAX_MILES),
    }


def is_rejected() -> Column:
    """Check whether any of a row's ``rejection_reasons`` columns is true."""
    return any_of(col(reason) for reason in REJECTION_REASONS)


def rejected_trips(trips: DataFrame, window: Period) -> DataFrame:
    """Return invalid trips with their raw values and a flag for each rejection reason."""
    return trips.withColumns(rejection_reasons(window)).filter(is_rejected())


def exclude_invalid_trips(trips: DataFrame, window: Period) -> DataFrame:
    """Return the exact complement of ``rejected_trips``, using filters that can be pushed down."""
    pickup = col(PICKUP)
    distance = col("trip_distance")
    return trips.filter(
        (pickup.isNull() | window.contains(pickup))
        & (distance.isNull() | (distance <= MAX_MILES))
        & ~holds(col(DROPOFF) < pickup)
    )


def with_trip_duration(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration_min``, which is null on overflow or if either timestamp is null."""
    minutes = duration_hundredths().try_cast("decimal(10,0)") * lit(Decimal("0.01"))
    return trips.withColumn(
        "trip_duration_min", minutes.cast(CLEAN_TRIPS["trip_duration_min"])
    )


def cast_trips(trips: DataFrame) -> DataFrame:
    """Cast code columns to 32-bit integers (null on overflow) and round distances and amounts."""
    code_cols = {name: col(name).try_cast("int") for name in TRIP_CODES}
    return trips.withColumns(code_cols | {name: round2(name) for name in TRIP_MEASURES})


def clean_trips(trips: DataFrame, window: Period) -> DataFrame:
    """Return valid trips cast to the clean types, keeping duplicates, nulls and extra columns."""
    return with_trip_duration(cast_trips(exclude_invalid_trips(trips, window)))


def stage_trips_strict(trips: DataFrame, window: Period) -> DataFrame:
    """Return clean trips that have both timestamps and a distance, without lineage columns."""
    valid_trips = trips.filter(
        window.contains(col(PICKUP))
        & (col(DROPOFF) >= col(PICKUP))
        & (col("trip_distance") <= MAX_MILES)
    )
    return with_trip_duration(cast_trips(valid_trips)).select(*CLEAN_TRIPS)


def flag_trip_anomalies(trips: DataFrame) -> DataFrame:
    """Add the six ``ANOMALY_FLAGS`` to clean trips."""
    return trips.withColumns(
        {flag: holds(expr(condition)) for flag, condition in ANOMALY_FLAGS.items()}
    )
