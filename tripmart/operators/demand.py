"""Demand and revenue metrics by weather, advisory activity and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, hour, to_date, when

from tripmart.functions.exact import correlation, exact_mean, exact_sum
from tripmart.functions.text import normalize_name
from tripmart.functions.wallclock import from_epoch_hours, to_epoch_hours, is_weekend
from tripmart.operators.advisory_calendar import active_advisory_counts, pickup_period
from tripmart.operators.mart import join_pickup_zone
from tripmart.operators.relational import any_of, sum_or_zero
from tripmart.operators.subtotals import compute_subtotals, rollup_measure, trip_count
from tripmart.operators.weather import hourly_conditions
from tripmart.periods import Period
from tripmart.schemas import PICKUP


def weather_demand_rates(
    fact: DataFrame, weather: DataFrame, period: Period
) -> DataFrame:
    """Compute trips per observed hour by weather condition, weekend flag and hour of day.

    Normalizing by observed hours keeps rare conditions from looking like low demand.
    """
    hourly_weather = hourly_conditions(
        weather.filter(period.contains(col("observation_time")))
    )
    pickups = fact.groupBy(to_epoch_hours(col("pickup_datetime")).alias("hour")).count()
    hour_start = from_epoch_hours(col("hour"))
    return (
        hourly_weather.join(pickups, "hour", "left")
        .groupBy(
            "weather_condition",
            is_weekend(hour_start).alias("is_weekend"),
            hour(hour_start).alias("pickup_hour"),
        )
        .agg(
            count("*").alias("hours_observed"),
            sum_or_zero("count").alias("total_trips"),
        )
        .withColumn("trips_per_hour", col("total_trips") / col("hours_observed"))
    )


def advisory_volume_correlation(
    fact: DataFrame,
    zones: DataFrame,
    advisories: DataFrame,
    period: Period | None = None,
) -> DataFrame:
    """Correlate each borough's daily advisory count with its pickups and mean trip duration."""
    daily_by_zone = compute_subtotals(
        fact, "pu_location_id", to_date("pickup_datetime").alias("day")
    )
    daily_by_borough = (
        join_pickup_zone(daily_by_zone, zones.dropna(subset="borough"))
        .groupBy(col("pickup_borough").alias("borough"), "day")
        .agg(
            trip_count().alias("pickups"),
            (
                rollup_measure("trip_duration_min").hundredths.cast("double")
                / trip_count()
            ).alias("duration"),
        )
        .withColumn("borough_key", normalize_name("borough"))
    )
    advisory_counts = active_advisory_counts(advisories, period or pickup_period(fact))
    return (
        daily_by_borough.join(advisory_counts, ["borough_key", "day"], "left")
        .fillna({"active": 0})
        .groupBy("borough")
        .agg(
            count("*").alias("days"),
            avg("active").alias("avg_active_advisories"),
            correlation("active", "pickups").alias("trips_correlation"),
            correlation("active", "duration").alias("duration_correlation"),
        )
    )


def flag_aware_daily_kpis(flagged_trips: DataFrame) -> DataFrame:
    """Compute daily KPIs, excluding flagged rows only from the measures their flags affect."""

    def null_if_flagged(measure: str, *flags: str) -> Column:
        return when(~any_of(col(flag) for flag in flags), col(measure))

    is_refund = col("flag_negative_fare")
    passengers = null_if_flagged(
        "passenger_count", "flag_zero_passengers", "flag_vendor6_incomplete"
    )
    minutes = null_if_flagged(
        "trip_duration_min", "flag_zero_duration_nonzero_distance"
    )
    return flagged_trips.groupBy(to_date(PICKUP).alias("pickup_date")).agg(
        count("*").alias("total_trips"),
        count_if(is_refund).alias("refund_trips"),
        exact_sum(when(is_refund, col("total_amount"))).alias("refund_amount"),
        exact_sum(null_if_flagged("total_amount", "flag_negative_fare")).alias(
            "gross_revenue"
        ),
        exact_mean(null_if_flagged("tip_amount", "flag_negative_tip")).alias("avg_tip"),
        exact_mean(passengers).alias("avg_passengers"),
        exact_mean(null_if_flagged("trip_distance", "flag_no_real_dropoff")).alias(
            "avg_distance_miles"
        ),
        exact_mean(minutes).alias("avg_duration_minutes"),
    )


def daily_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare trips and revenue in two fact table snapshots, for each pickup date in ``after``."""

    def aggregate_daily(fact: DataFrame, suffix: str) -> DataFrame:
        return fact.groupBy(to_date("pickup_datetime").alias("pickup_date")).agg(
            count("*").alias(f"trips_{suffix}"),
            exact_sum("total_amount").alias(f"revenue_{suffix}"),
        )

    joined = (
        aggregate_daily(after, "after")
        .join(aggregate_daily(before, "before"), "pickup_date", "left")
        .fillna(0)
    )
    return joined.select(
        "pickup_date", "trips_before", "trips_after", "revenue_before", "revenue_after"
    )
