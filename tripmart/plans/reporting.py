"""Trip reporting plans: the six published reports, followed by additional analyses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import advisory_calendar, demand, reports, weather, zone_flows
from tripmart.operators.trips import flag_trip_anomalies
from tripmart.periods import STUDY_PERIOD, Period
from tripmart.plans.inputs import Inputs
from tripmart.sources.extract import read_source
from tripmart.sources.warehouse import VALIDATION

log = logging.getLogger(__name__)


def borough_flows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report trips, miles and revenue by pickup and dropoff borough."""
    inputs = Inputs(spark, data_dir, warehouse_dir)
    report_df = reports.borough_flows(inputs.fact_trip, inputs.dim_zone)
    return inputs.warehouse.report("borough_flows").replace(report_df)


def top_pickup_zones(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report trips, mean distance and revenue per pickup zone, busiest first."""
    inputs = Inputs(spark, data_dir, warehouse_dir)
    report_df = reports.top_pickup_zones(inputs.fact_trip, inputs.dim_zone)
    return inputs.warehouse.report("top_pickup_zones").replace(report_df)


def temporal_patterns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report trips, passengers, duration and fare by hour of day, for weekdays and weekends."""
    inputs = Inputs(spark, data_dir, warehouse_dir)
    report_df = reports.temporal_patterns(inputs.fact_trip)
    return inputs.warehouse.report("temporal_patterns").replace(report_df)


def weather_impact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the number, distance and duration of trips in snow, rain and dry weather."""
    inputs = Inputs(spark, data_dir, warehouse_dir)
    report_df = reports.weather_impact(inputs.fact_trip, inputs.dim_weather)
    return inputs.warehouse.report("weather_impact").replace(report_df)


def advisory_impact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    whole_last_day: bool = False,
) -> DataFrame:
    """Report trips, duration and fare per borough by the type of advisory active at pickup."""
    inputs = Inputs(spark, data_dir, warehouse_dir)
    report_df = reports.advisory_impact(
        inputs.fact_trip,
        inputs.dim_zone,
        inputs.dim_advisory,
        inputs.fact_period,
        whole_last_day,
    )
    return inputs.warehouse.report("advisory_impact").replace(report_df)


def kpi_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report KPIs across all trips in a single row."""
    inputs = Inputs(spark, data_dir, warehouse_dir)
    report_df = reports.kpi_summary(inputs.fact_trip)
    return inputs.warehouse.report("kpi_summary").replace(report_df)


def flag_aware_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue and averages, separating refunds and excluding flagged values."""
    return demand.flag_aware_daily_kpis(
        flag_trip_anomalies(Inputs(spark, data_dir).clean_trips)
    )


def latest_advisory_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to the most recent advisory active in its pickup borough."""
    inputs = Inputs(spark, data_dir)
    return advisory_calendar.latest_advisory_per_trip(
        inputs.fact_trip, inputs.dim_zone, inputs.dim_advisory, inputs.window
    )


def advisory_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily advisory counts with trip volume and duration per borough."""
    inputs = Inputs(spark, data_dir)
    return demand.advisory_volume_correlation(
        inputs.fact_trip, inputs.dim_zone, inputs.dim_advisory, inputs.window
    )


def weather_at_both_ends(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join borough weather at pickup and dropoff without dropping or duplicating trips.

    Boroughs that appear on only one side of the join are written to a validation table.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    readings_df = inputs.source("weather_hours")
    table = inputs.warehouse.table(VALIDATION, "one_sided_boroughs")
    unmatched_df = table.replace(
        weather.find_unmatched_boroughs(inputs.dim_zone, readings_df)
    )
    log.info(
        "%d boroughs occur on only one side; see %s", unmatched_df.count(), table.path
    )
    return weather.join_weather_both_ends(
        inputs.fact_trip, inputs.dim_zone, readings_df
    )


def weather_demand_rates(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compare trips per hour across weather conditions at the same time of day."""
    inputs = Inputs(spark, data_dir)
    return demand.weather_demand_rates(
        inputs.fact_trip, inputs.source("city_weather"), period
    )


def top_zone_flows(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank the busiest destinations for each pickup zone."""
    return zone_flows.top_zone_flows(Inputs(spark, data_dir).fact_trip, top)


def approx_route_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration percentiles per route, robust to outliers from meters left running."""
    return zone_flows.route_durations(Inputs(spark, data_dir).fact_trip)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank over the zone-to-zone graph of all raw trips."""
    return zone_flows.zone_flow_rank(read_source(spark, data_dir, "green_trips"))
