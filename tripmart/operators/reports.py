"""The six published reports. Sums and means are computed exactly before rounding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tripmart.functions.conditions import weather_condition
from tripmart.functions.exact import FixedPointSum, exact_mean, weighted_mean
from tripmart.functions.wallclock import is_weekend
from tripmart.operators.advisory_calendar import (
    build_advisory_calendar,
    deduplicate_rides,
    join_active_advisories,
    pickup_day_columns,
    pickup_period,
)
from tripmart.operators.mart import (
    StarSchema,
    join_on_hour,
    join_pickup_zone,
    join_zone_roles,
)
from tripmart.operators.subtotals import mean, compute_subtotals, total, trip_count
from tripmart.periods import Period


def borough_flow_totals(subtotals: DataFrame) -> DataFrame:
    """Aggregate subtotals that already have both borough columns into ``borough_flows`` totals."""
    return subtotals.groupBy("pickup_borough", "dropoff_borough").agg(
        trip_count().alias("total_trips"),
        total("trip_distance").alias("total_distance_miles"),
        total("total_amount").alias("total_revenue"),
    )


def borough_flows(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Report trips, miles and revenue per borough pair, in descending order of trip count."""
    route_subtotals = compute_subtotals(fact, "pu_location_id", "do_location_id")
    flows = borough_flow_totals(join_zone_roles(route_subtotals, zones))
    return flows.orderBy(desc("total_trips"), "pickup_borough", "dropoff_borough")


def top_pickup_zones(
    fact: DataFrame, zones: DataFrame, top: int | None = None
) -> DataFrame:
    """Rank pickup zones by trip count, grouped by borough and zone name. Return all by default."""
    ranked = (
        join_pickup_zone(compute_subtotals(fact, "pu_location_id"), zones)
        .groupBy("pickup_borough", "pickup_zone")
        .agg(
            trip_count().alias("total_trips"),
            mean("trip_distance").alias("avg_trip_distance_miles"),
            total("total_amount").alias("total_revenue"),
        )
        .orderBy(desc("total_trips"), "pickup_borough", "pickup_zone")
    )
    return ranked if top is None else ranked.limit(top)


def temporal_patterns(fact: DataFrame) -> DataFrame:
    """Report demand, duration and fare by hour of day, with weekdays before weekends."""
    return (
        fact.groupBy(
            "pickup_hour", is_weekend(col("pickup_datetime")).alias("is_weekend")
        )
        .agg(
            count("*").alias("total_trips"),
            F.sum("passenger_count").alias("total_passengers"),
            exact_mean("trip_duration_min").alias("avg_duration_minutes"),
            exact_mean("fare_amount").alias("avg_fare_amount"),
        )
        .orderBy("is_weekend", "pickup_hour")
    )


def weather_impact(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Report trips by weather condition at pickup, in descending order of trip count.

    A trip is counted once per reading in its pickup hour and dropped if there is none; the mart
    checks report the effect on the total. Average temperature is weighted by trip count.
    """
    avg_temperature = weighted_mean(col("temperature_2m"), col("trips"), places=1)
    condition = weather_condition(col("snowfall"), col("precipitation"))
    return (
        join_on_hour(compute_subtotals(fact, "pickup_date_hour_key"), weather)
        .groupBy(condition.alias("weather_condition"))
        .agg(
            avg_temperature.alias("avg_temperature_c"),
            trip_count().alias("total_trips"),
            mean("trip_distance").alias("avg_distance_miles"),
            mean("trip_duration_min").alias("avg_duration_minutes"),
        )
        .orderBy(desc("total_trips"), "weather_condition")
    )


def advisory_impact(
    fact: DataFrame,
    zones: DataFrame,
    advisories: DataFrame,
    period: Period | None = None,
    whole_last_day: bool = False,
) -> DataFrame:
    """Report rides by pickup borough and active advisory type (``None`` if there is no advisory).

    ``period`` must cover all pickups and is derived from the data if omitted. An advisory ends at
    00:00 on its last day, unless ``whole_last_day`` is set.
    """
    daily_subtotals = compute_subtotals(
        deduplicate_rides(fact), "pu_location_id", *pickup_day_columns()
    )
    calendar = build_advisory_calendar(advisories, period or pickup_period(fact))
    matched = join_active_advisories(daily_subtotals, zones, calendar)
    advisory_type = col(
        "whole_day_advisory_type" if whole_last_day else "advisory_type"
    )
    return (
        matched.groupBy(
            col("pickup_borough").alias("borough"), advisory_type.alias("advisory_type")
        )
        .agg(
            trip_count().alias("total_trips"),
            mean("trip_duration_min").alias("avg_duration_minutes"),
            mean("total_amount").alias("avg_total_fare"),
        )
        .orderBy("borough", "advisory_type")
    )


def kpi_summary(fact: DataFrame) -> DataFrame:
    """Return the headline KPIs as a single row, even if there are no trips."""
    revenue = FixedPointSum.of("total_amount")
    miles = FixedPointSum.of("trip_distance")
    return fact.agg(
        count("*").alias("total_trips"),
        F.sum("passenger_count").alias("total_passengers"),
        revenue.total().alias("total_revenue_usd"),
        exact_mean("fare_amount").alias("avg_fare_usd"),
        miles.mean().alias("avg_distance_miles"),
        exact_mean("trip_duration_min").alias("avg_duration_minutes"),
        revenue.per(miles).alias("revenue_per_mile"),
    )


def all_reports(star: StarSchema) -> dict[str, DataFrame]:
    """Build every report for a mart, keyed by table name."""
    fact, zones = star.fact_trip, star.dim_zone
    return {
        "borough_flows": borough_flows(fact, zones),
        "top_pickup_zones": top_pickup_zones(fact, zones),
        "temporal_patterns": temporal_patterns(fact),
        "weather_impact": weather_impact(fact, star.dim_weather),
        "advisory_impact": advisory_impact(fact, zones, star.dim_advisory),
        "kpi_summary": kpi_summary(fact),
    }
