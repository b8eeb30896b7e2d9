"""Plans that run data quality checks and build views and dashboards from the results."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.jobs import mart, validation
from tripmart.operators.mart import StarSchema
from tripmart.operators.reports import all_reports
from tripmart.operators.trips import stage_trips_strict
from tripmart.periods import STUDY_END, STUDY_PERIOD, Period
from tripmart.plans.inputs import Inputs
from tripmart.quality import dashboards
from tripmart.quality import release_gate as gate
from tripmart.session import run_concurrently
from tripmart.sources.extract import read_source


def check_trips(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Run 26 data quality checks on the clean trips."""
    inputs = Inputs(spark, data_dir, warehouse_dir)
    return validation.validate_trips(inputs.warehouse, inputs.clean_trips, period)


def check_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = STUDY_END,
) -> DataFrame:
    """Run 20 data quality checks on the clean hourly weather."""
    inputs = Inputs(spark, data_dir, warehouse_dir, now)
    return validation.validate_weather(inputs.warehouse, inputs.clean_weather)


def check_zones(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run 13 data quality checks on the zone lookup."""
    inputs = Inputs(spark, data_dir, warehouse_dir)
    return validation.validate_zones(
        inputs.warehouse, inputs.raw_zones, inputs.clean_zones
    )


def check_advisories(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    today: date = STUDY_END.date(),
) -> DataFrame:
    """Run 10 data quality checks on the raw advisory log and its history."""
    inputs = Inputs(spark, data_dir, warehouse_dir)
    entries = inputs.advisory_entries
    return validation.validate_advisories(
        inputs.warehouse, entries, inputs.advisory_history, today
    )


def check_staging_contract(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Run the eight contract checks on the strict staging table, and store the failing rows."""
    inputs = Inputs(spark, data_dir, warehouse_dir)
    table = inputs.warehouse.staged_trips
    staged_trips = (
        table.read()
        if inputs.holds(table)
        else stage_trips_strict(inputs.raw_trips, period)
    )
    return validation.validate_staging(inputs.warehouse, staged_trips)


def check_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the mart: unique dimension keys, no orphan facts, and reports counting all trips."""
    inputs = Inputs(spark, data_dir, warehouse_dir)
    warehouse = inputs.warehouse

    def read_or_build_table(name: str) -> DataFrame:
        table = getattr(warehouse, name)
        if inputs.holds(table):
            return table.read()
        if table is warehouse.fact_trip:
            return mart.build_fact_trip(warehouse, inputs.clean_trips)
        return table.replace(getattr(inputs, name))

    star_schema = StarSchema(
        *run_concurrently(
            spark, *(partial(read_or_build_table, name) for name in StarSchema._fields)
        )
    )
    return validation.validate_mart(warehouse, star_schema, all_reports(star_schema))


def quality_scorecard(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = STUDY_END,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Run the clean layer's four check suites, and union their 69 stored results into one view."""
    inputs = Inputs(spark, data_dir, warehouse_dir, now)
    warehouse = inputs.warehouse
    raw_zones = inputs.raw_zones
    entries = inputs.advisory_entries
    run_concurrently(
        spark,
        lambda: validation.validate_trips(warehouse, inputs.clean_trips, period),
        lambda: validation.validate_weather(warehouse, inputs.clean_weather),
        lambda: validation.validate_zones(warehouse, raw_zones, inputs.clean_zones),
        lambda: validation.validate_advisories(
            warehouse, entries, inputs.advisory_history
        ),
    )
    return validation.publish_scorecard(warehouse)


def clean_quality_dashboard(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the clean layer's checks overall, by status, and by dataset and status."""
    return dashboards.build_dashboard(quality_scorecard(spark, data_dir, warehouse_dir))


def mart_quality_dashboard(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the mart's checks overall, by status, by dataset and status, and by dimension."""
    return dashboards.build_dashboard(
        check_mart(spark, data_dir, warehouse_dir), by_dimension=True
    )


def quality_open_issues(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    datasets: Collection[str] | None = None,
    statuses: Collection[str] | None = None,
) -> DataFrame:
    """List the clean layer's check failures and warnings, most severe first."""
    scorecard = quality_scorecard(spark, data_dir, warehouse_dir)
    return dashboards.get_open_issues(scorecard, datasets, statuses)


def release_gate(
    spark: SparkSession, data_dir: str, now: datetime = STUDY_END
) -> DataFrame:
    """Evaluate each release rule on the raw sources to decide whether data can be published."""
    source_names = ("green_trips", "weather_hours", "taxi_zones", "advisory_entries")
    return gate.evaluate_release_gate(
        *(read_source(spark, data_dir, name) for name in source_names), now
    )
