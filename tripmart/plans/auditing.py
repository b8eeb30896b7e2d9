"""Plans that profile and audit the sources and reconcile rows across layers."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.keys import identity_columns
from tripmart.operators import gaps, outliers, weather
from tripmart.operators.incremental import find_ignored_corrections
from tripmart.operators.relational import compare_tables, union_with_labels
from tripmart.operators.trips import stage_trips_strict
from tripmart.periods import STUDY_END, STUDY_PERIOD, Period
from tripmart.plans.inputs import Inputs
from tripmart.quality import profile, trip_audits, trip_checks
from tripmart.quality.mart_checks import find_orphan_keys
from tripmart.schemas import CLEAN_TRIPS, DROPOFF, PICKUP, TRIP_KEY, WEATHER_KEY
from tripmart.sources.extract import read_source, read_source_with_inferred_schema
from tripmart.sources.warehouse import Warehouse
from tripmart.sources.weather_json import parse_responses, explode_hourly_readings

log = logging.getLogger(__name__)


def profile_raw_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute exact column profiles for every raw table, profiling trips by month."""
    table_names = ("weather_hours", "taxi_zones", "advisory_entries")
    tables = {
        name: read_source_with_inferred_schema(spark, data_dir, name)
        for name in table_names
    }
    trips = read_source_with_inferred_schema(spark, data_dir, "green_trips")
    return Warehouse(spark, warehouse_dir).profile.replace(
        profile.profile_tables(tables, trips)
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile large raw tables cheaply, with exact null counts and approximate distinct counts."""
    table_names = ("green_trips", "weather_hours", "advisory_entries")
    tables = {
        name: read_source_with_inferred_schema(spark, data_dir, name)
        for name in table_names
    }
    return profile.sketch_tables(tables)


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows and duplicate keys in each raw source."""
    keys_by_table = {
        "green_trips": TRIP_KEY,
        "weather_hours": WEATHER_KEY,
        "taxi_zones": ["zone"],
        "advisory_entries": ["scrape_date", *identity_columns()],
    }
    counts_by_table = {
        name: profile.count_duplicates(read_source(spark, data_dir, name), key_cols)
        for name, key_cols in keys_by_table.items()
    }
    return union_with_labels(counts_by_table, "table_name")


def compare_clean_with_staging(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """List rows whose occurrence counts differ between the clean trips and strict staging."""
    inputs = Inputs(spark, data_dir)
    clean_trips = inputs.clean_trips.select(*CLEAN_TRIPS)
    staged_trips = stage_trips_strict(inputs.source("green_trips"), period)
    row_counts = clean_trips.count(), staged_trips.count()
    log.info("comparing %d clean rows with %d staged rows", *row_counts)
    return compare_tables(
        clean_trips, staged_trips, ("clean", "staging"), sum(row_counts)
    )


def staging_offenders(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return one row per staged trip and failed staging check."""
    staged_trips = stage_trips_strict(
        read_source(spark, data_dir, "green_trips"), period
    )
    return trip_checks.staging_offenders(staged_trips)


def reconcile_trip_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly trip counts across the raw, clean and fact layers."""
    inputs = Inputs(spark, data_dir)
    return trip_audits.reconcile_trip_layers(
        inputs.source("green_trips"), inputs.window
    )


def ignored_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List redelivered trips with updates that the merge ignores, such as a corrected tip."""
    inputs = Inputs(spark, data_dir)
    existing_trips = inputs.source("green_trips")
    redelivered_trips = inputs.source("trip_redelivery")
    return find_ignored_corrections(
        existing_trips, redelivered_trips, ["source_month", *TRIP_KEY]
    )


def one_sided_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the boroughs that have zones but no weather, or weather but no zones."""
    inputs = Inputs(spark, data_dir)
    return weather.find_unmatched_boroughs(
        inputs.dim_zone, inputs.source("weather_hours")
    )


def unmatched_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact table's orphan zone and hour keys, counting the trips that reports drop."""
    inputs = Inputs(spark, data_dir)
    dimensions = {"dim_zone": inputs.dim_zone, "dim_weather": inputs.dim_weather}
    return find_orphan_keys(inputs.fact_trip, dimensions).drop("dimension")


def distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clean trips whose distance lies outside the exact IQR fences."""
    clean_trips = Inputs(spark, data_dir).clean_trips
    trip_distances = clean_trips.select(
        PICKUP, DROPOFF, "pulocationid", "dolocationid", "trip_distance"
    )
    return outliers.iqr_outliers(trip_distances, "trip_distance")


def approx_distance_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distance quartiles from a sketch, and count the trips outside the IQR fences."""
    return outliers.distance_fence_summary(Inputs(spark, data_dir).clean_trips)


def outlier_cap_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each proposed distance or duration cap affects trip counts, means and revenue."""
    return outliers.outlier_cap_options(Inputs(spark, data_dir).clean_trips)


def vendor_fare_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fares by vendor to detect fares unrelated to distance, or all-zero tips."""
    return trip_audits.summarize_fares_by_vendor(
        read_source(spark, data_dir, "green_trips")
    )


def null_patterns_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which trip columns are null together, and count each pattern by vendor."""
    return trip_audits.count_null_patterns_by_vendor(
        read_source(spark, data_dir, "green_trips")
    )


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match negative fares to the charges they reverse, to identify unmatched refunds."""
    return trip_audits.match_refunds(read_source(spark, data_dir, "green_trips"))


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours per date with conflicting readings across overlapping weather responses."""
    parsed_responses = parse_responses(
        read_source(spark, data_dir, "weather_responses")
    )
    return weather.weather_revisions(explode_hourly_readings(parsed_responses))


def weather_gaps(
    spark: SparkSession, data_dir: str, now: datetime = STUDY_END
) -> DataFrame:
    """Find the missing weather hours for each location, so that they can be backfilled."""
    return gaps.weather_gaps(read_source(spark, data_dir, "weather_hours"), now)
