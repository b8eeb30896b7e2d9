"""Match trips to the active advisory in their pickup borough.

A range join on the borough would compare each trip with a fifth of all advisories. However, the
match depends only on the borough, the date and whether the pickup is exactly at midnight, so the
highest-priority advisories are precomputed into a daily calendar that trips can equi-join.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from tripmart.functions.text import normalize_name
from tripmart.functions.wallclock import is_midnight
from tripmart.operators.mart import join_pickup_zone
from tripmart.operators.partitioning import broadcast_if_small
from tripmart.periods import EMPTY_PERIOD, Period

# The advisory type reported for a trip that no advisory covers.
NO_ADVISORY = "None"

RIDE_KEY_COLUMNS = (
    "pu_location_id",
    "do_location_id",
    "pickup_datetime",
    "dropoff_datetime",
)


def pickup_period(fact: DataFrame) -> Period:
    """Return the period from the first pickup date through the last."""
    first, last = fact.agg(F.min("pickup_datetime"), F.max("pickup_datetime")).first()
    return (
        Period(first.date(), last.date() + timedelta(days=1)) if first else EMPTY_PERIOD
    )


def deduplicate_rides(fact: DataFrame) -> DataFrame:
    """Deduplicate fact rows by ride key, keeping the minimum duration and total amount."""
    return fact.groupBy(*RIDE_KEY_COLUMNS).agg(
        F.min("trip_duration_min").alias("trip_duration_min"),
        F.min("total_amount").alias("total_amount"),
    )


def pickup_day_columns() -> list[Column]:
    """Return the ``day`` and ``at_midnight`` columns required by ``join_active_advisories``."""
    pickup = col("pickup_datetime")
    return [pickup.cast("date").alias("day"), is_midnight(pickup).alias("at_midnight")]


def build_advisory_calendar(advisories: DataFrame, period: Period) -> DataFrame:
    """Select the advisory per ``borough_key`` and ``day`` by latest start date, then lowest id.

    ``at_day_start`` applies at 00:00:00, when advisories that end on that day are still active;
    ``during_day`` applies for the rest of the day.
    """
    candidate = struct(
        (-unix_date("effective_from")).alias("age"), "advisory_id", "advisory_type"
    )
    last_day = date_sub("effective_to", when(col("with_last_day"), 0).otherwise(1))
    date_ranges = (
        advisories.withColumn("with_last_day", explode(lit([True, False])))
        .select(
            normalize_name("borough").alias("borough_key"),
            "with_last_day",
            greatest("effective_from", lit(period.start)).alias("first_day"),
            least(last_day, lit(period.last_day)).alias("last_day"),
            candidate.alias("winner"),
        )
        .filter(_has_valid_date_range() & (col("first_day") <= col("last_day")))
        .groupBy("borough_key", "with_last_day", "first_day", "last_day")
        .agg(F.min("winner").alias("winner"))
    )
    # Among ranges with the same start, each applies only after higher-priority ones end. Trimming
    # them bounds the exploded row count by the calendar size, regardless of the advisory count.
    higher_priority_window = (
        Window.partitionBy("borough_key", "with_last_day", "first_day")
        .orderBy("winner")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed_start = greatest(
        "first_day", date_add(F.max("last_day").over(higher_priority_window), 1)
    )
    return (
        date_ranges.withColumn("leads_from", trimmed_start)
        .filter(col("leads_from") <= col("last_day"))
        .withColumn("day", explode(sequence("leads_from", "last_day")))
        .groupBy("borough_key", "day")
        .agg(
            F.min(when(col("with_last_day"), col("winner"))).alias("at_day_start"),
            F.min(when(~col("with_last_day"), col("winner"))).alias("during_day"),
        )
    )


def join_active_advisories(
    pickups: DataFrame, zones: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Join rows with ``pu_location_id`` and the ``pickup_day_columns`` to the advisory calendar.

    ``advisory_id`` treats an advisory as expired after 00:00:00 on its last day; the ``whole_day_``
    columns include that entire day. Rows with an unknown zone are dropped, and none is duplicated.
    """
    with_borough = join_pickup_zone(pickups, zones).withColumn(
        "borough_key", normalize_name("pickup_borough")
    )
    whole_day = col("at_day_start")
    advisory = when(col("at_midnight"), whole_day).otherwise(col("during_day"))
    return with_borough.join(calendar, ["borough_key", "day"], "left").select(
        *pickups.columns,
        "pickup_borough",
        advisory["advisory_id"].alias("advisory_id"),
        coalesce(advisory["advisory_type"], lit(NO_ADVISORY)).alias("advisory_type"),
        whole_day["advisory_id"].alias("whole_day_advisory_id"),
        coalesce(whole_day["advisory_type"], lit(NO_ADVISORY)).alias(
            "whole_day_advisory_type"
        ),
    )


def latest_advisory_per_trip(
    fact: DataFrame,
    zones: DataFrame,
    advisories: DataFrame,
    period: Period | None = None,
) -> DataFrame:
    """Return one row per ride from a known zone, with its advisory under both end-date rules."""
    rides = fact.select(*RIDE_KEY_COLUMNS).distinct().select("*", *pickup_day_columns())
    calendar = broadcast_if_small(
        build_advisory_calendar(advisories, period or pickup_period(fact))
    )
    matched = join_active_advisories(rides, zones, calendar)
    return matched.select(
        *RIDE_KEY_COLUMNS, "advisory_id", "advisory_type", "whole_day_advisory_id"
    )


def active_advisory_counts(
    advisories: DataFrame, period: Period, *group_cols: str
) -> DataFrame:
    """Count ``active`` advisories per ``borough_key``, ``group_cols`` and calendar ``day``.

    Each advisory contributes +1 on its first day and -1 the day after its last. Only the running
    total is exploded to days, so long ranges cost no more than short ones. Zero counts are omitted.
    """
    keys = ["borough_key", *group_cols]
    start = greatest("effective_from", lit(period.start))
    end_exclusive = date_add(least("effective_to", lit(period.last_day)), 1)
    deltas = array(
        struct(start.alias("since"), lit(1).alias("step")),
        struct(end_exclusive.alias("since"), lit(-1).alias("step")),
    )
    date_window = Window.partitionBy(*keys).orderBy("since")
    return (
        advisories.filter(_has_valid_date_range() & (start < end_exclusive))
        .select(
            normalize_name("borough").alias("borough_key"), *group_cols, inline(deltas)
        )
        .groupBy(*keys, "since")
        .agg(F.sum("step").alias("step"))
        .withColumn("active", F.sum("step").over(date_window))
        .withColumn("until", date_sub(lead("since").over(date_window), 1))
        .filter(col("active") > 0)
        .select(*keys, explode(sequence("since", "until")).alias("day"), "active")
    )


def _has_valid_date_range() -> Column:
    """Check that both effective dates are non-null and the range is not reversed."""
    return col("effective_from") <= col("effective_to")
