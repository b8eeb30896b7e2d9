"""End-to-end warehouse pipeline, from the source tables to the reports and the scorecard."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tripmart.jobs import advisories, mart, trips, validation, zones
from tripmart.operators.history import get_row_id_column
from tripmart.operators.relational import (
    attach_totals,
    union_with_labels,
    sum_or_zero,
    union_all,
)
from tripmart.operators.reports import weather_impact
from tripmart.operators.weather import (
    Place,
    get_best_covered_location,
    clean_weather,
    filter_by_location,
)
from tripmart.periods import Period
from tripmart.quality.profile import profile_tables
from tripmart.schemas import LINEAGE, PICKUP
from tripmart.session import run_concurrently
from tripmart.sources.extract import read_source
from tripmart.sources.scratch import materialize
from tripmart.sources.table import Table
from tripmart.sources.trip_files import monthly_table_name, find_monthly_tables
from tripmart.sources.warehouse import (
    ADVISORY_SOURCE,
    CLEAN,
    MART,
    REPORTS,
    VALIDATION,
    WEATHER_SOURCE,
    ZONE_SOURCE,
    Warehouse,
)

log = logging.getLogger(__name__)

Outputs = dict[str, DataFrame]


def run_all_layers(warehouse: Warehouse, data_dir: str, period: Period) -> DataFrame:
    """Ingest the source tables into the raw layer, then run ``build_from_raw``."""
    land_sources(warehouse, data_dir)
    return build_from_raw(warehouse, period)


def build_from_raw(warehouse: Warehouse, period: Period) -> DataFrame:
    """Run every stage downstream of the raw layer and return each job's output row count.

    Each stage reads only persisted upstream output and runs its independent jobs concurrently. An
    error aborts the run after the current stage. Writes are atomic and idempotent, so a failed run
    can simply be restarted. ``period`` is the pickup date range that the checks expect.
    """
    profile_df = profile_raw(warehouse)
    clean_outputs = clean_sources(warehouse)
    check_outputs = validate_clean(warehouse, period)
    star_schema = mart.build_mart(warehouse)
    reports = mart.publish_reports(warehouse)
    scorecard_df = validation.publish_scorecard(warehouse)
    return _summarize_layers(
        {
            CLEAN: clean_outputs,
            VALIDATION: {
                "profile_raw_tables": profile_df,
                **check_outputs,
                "quality_scorecard": scorecard_df,
            },
            MART: {f"build_{name}": df for name, df in star_schema._asdict().items()},
            REPORTS: reports,
        }
    )


def report_on_readings(
    warehouse: Warehouse, location: Place | None = None
) -> DataFrame:
    """Clean and validate the latest stored readings, then build the weather dimension and report.

    A single ``location`` represents the city, by default the one with the best coverage. The
    result includes that location and the number of trips in hours for which it has no reading.
    """
    raw_df = warehouse.newest_readings.read_or_empty()
    fact_df = warehouse.fact_trip.read()
    clean_df = warehouse.clean_weather.replace(clean_weather(raw_df))
    validation.validate_weather(warehouse, clean_df)
    location = Place(*location) if location else get_best_covered_location(clean_df)
    city_weather_df = warehouse.clean_city_weather.replace(
        filter_by_location(clean_df, location)
    )
    dim_weather_df = mart.build_dim_weather(warehouse, city_weather_df)
    report_df = warehouse.report("weather_impact").replace(
        weather_impact(fact_df, dim_weather_df)
    )
    hourly_counts_df = fact_df.groupBy(
        col("pickup_date_hour_key").alias("date_hour_key")
    ).count()
    unmatched_df = hourly_counts_df.join(dim_weather_df, "date_hour_key", "left_anti")
    totals_df = unmatched_df.agg(
        *(
            lit(coord).cast("double").alias(name)
            for name, coord in location._asdict().items()
        ),
        sum_or_zero("count").alias("trips_without_weather"),
    )
    return attach_totals(report_df, totals_df)


def build_trips_from_catalog(
    warehouse: Warehouse, database: str | None = None
) -> DataFrame:
    """Build clean trips and facts from the monthly catalog tables, and summarize all three layers.

    Returns one row per table and batch, with its row count and pickup time range.
    """
    clean_df = trips.clean_catalog_trips(warehouse, database)
    fact_df = mart.build_fact_trip(warehouse, clean_df)
    raw_tables = find_monthly_tables(warehouse.spark, database)
    tables_with_lineage = {
        monthly_table_name(month): df for month, df in raw_tables.items()
    }
    tables_with_lineage["green_taxi"] = clean_df
    tables = {
        name: df.select("batch_id", PICKUP) for name, df in tables_with_lineage.items()
    }
    tables["fact_trip"] = fact_df.selectExpr(
        "NULL AS batch_id", f"pickup_datetime AS {PICKUP}"
    )
    return materialize(
        union_with_labels(tables, "table_name")
        .groupBy("table_name", "batch_id")
        .agg(
            count("*").alias("row_count"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )


def land_sources(warehouse: Warehouse, data_dir: str) -> None:
    """Load the raw layer, merging trips by month and overwriting the other tables."""
    spark = warehouse.spark
    trips_df = read_source(spark, data_dir, "green_trips")

    def make_refresh_job(
        table: Table, source_name: str, source_system: str
    ) -> Callable[[], DataFrame]:
        source_df = read_source(spark, data_dir, source_name)
        return lambda: table.replace(warehouse.stamp(source_df, source_system))

    run_concurrently(
        spark,
        lambda: trips.merge_trips(warehouse, trips_df).inserted,
        make_refresh_job(warehouse.raw_weather, "weather_hours", WEATHER_SOURCE),
        make_refresh_job(warehouse.raw_city_weather, "city_weather", WEATHER_SOURCE),
        make_refresh_job(warehouse.raw_zones, "taxi_zones", ZONE_SOURCE),
        make_refresh_job(
            warehouse.advisory_entries, "advisory_entries", ADVISORY_SOURCE
        ),
    )


def profile_raw(warehouse: Warehouse) -> DataFrame:
    """Profile the raw tables, excluding lineage columns."""

    def read_without_lineage(table: Table) -> DataFrame:
        return table.read().drop(*LINEAGE)

    tables = {
        "weather_hours": read_without_lineage(warehouse.raw_weather),
        "taxi_zones": read_without_lineage(warehouse.raw_zones),
        "advisory_entries": read_without_lineage(_get_raw_advisories_table(warehouse)),
    }
    return warehouse.profile.replace(
        profile_tables(tables, read_without_lineage(warehouse.raw_trips))
    )


def clean_sources(warehouse: Warehouse) -> Outputs:
    """Build the clean layer. City weather falls back to the location with the most readings."""

    def clean_weather_tables() -> DataFrame:
        weather_df = warehouse.clean_weather.replace(
            clean_weather(warehouse.raw_weather.read())
        )
        if warehouse.raw_city_weather.exists():
            city_weather_df = clean_weather(warehouse.raw_city_weather.read())
        else:
            city_weather_df = filter_by_location(
                weather_df, get_best_covered_location(weather_df)
            )
        warehouse.clean_city_weather.replace(city_weather_df)
        return weather_df

    def rebuild_advisory_history() -> DataFrame:
        entries_df = _get_raw_advisories_table(warehouse).read()
        return advisories.update_history(
            warehouse, entries_df, get_row_id_column(entries_df), from_scratch=True
        )

    return _run_stage(
        warehouse,
        clean_trips=lambda: trips.clean_trips(warehouse, warehouse.raw_trips.read()),
        clean_weather=clean_weather_tables,
        clean_zones=lambda: zones.clean_zones(warehouse, warehouse.raw_zones.read()),
        clean_advisory_history=rebuild_advisory_history,
    )


def validate_clean(warehouse: Warehouse, period: Period) -> Outputs:
    trips_df = warehouse.clean_trips.read()
    weather_df = warehouse.clean_weather.read()
    raw_zones_df = warehouse.raw_zones.read()
    clean_zones_df = warehouse.clean_zones.read()
    entries_df = _get_raw_advisories_table(warehouse).read()
    history_df = warehouse.advisory_history.read()
    return _run_stage(
        warehouse,
        check_trips=lambda: validation.validate_trips(warehouse, trips_df, period),
        check_weather=lambda: validation.validate_weather(warehouse, weather_df),
        check_zones=lambda: validation.validate_zones(
            warehouse, raw_zones_df, clean_zones_df
        ),
        check_advisories=lambda: validation.validate_advisories(
            warehouse, entries_df, history_df
        ),
    )


def _get_raw_advisories_table(warehouse: Warehouse) -> Table:
    """Return the pre-extracted entries table, falling back to the log parsed from saved pages."""
    entries_table = warehouse.advisory_entries
    return entries_table if entries_table.exists() else warehouse.advisory_log


def _run_stage(warehouse: Warehouse, **jobs: Callable[[], DataFrame]) -> Outputs:
    log.info("running %s", ", ".join(jobs))
    return dict(zip(jobs, run_concurrently(warehouse.spark, *jobs.values())))


def _summarize_layers(layers: Mapping[str, Outputs]) -> DataFrame:
    null_total = lit(None).cast("bigint")
    return union_all(
        output_df.agg(
            lit(layer).alias("layer"),
            lit(job_name).alias("job_name"),
            count("*").alias("row_count"),
            (sum_or_zero("total_trips") if layer == REPORTS else null_total).alias(
                "total_trips"
            ),
        )
        for layer, outputs in layers.items()
        for job_name, output_df in outputs.items()
    )
