"""Run data quality check suites and publish the results. Failed checks never fail the job."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from tripmart.operators.mart import StarSchema
from tripmart.periods import Period
from tripmart.quality.advisory_checks import check_advisories
from tripmart.quality.checks import sort_by_severity
from tripmart.quality.dashboards import combine_results, status_totals
from tripmart.quality.mart_checks import check_mart
from tripmart.quality.trip_checks import (
    check_staging_contract,
    check_trips,
    staging_offenders,
)
from tripmart.quality.weather_checks import check_weather
from tripmart.quality.zone_checks import check_zones
from tripmart.sources import files
from tripmart.sources.table import Table
from tripmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SCORECARD_VIEW = "clean_layer_quality"


def validate_trips(
    warehouse: Warehouse, clean_df: DataFrame, period: Period
) -> DataFrame:
    return _publish(warehouse.trip_checks, check_trips(clean_df, period))


def validate_weather(warehouse: Warehouse, clean_df: DataFrame) -> DataFrame:
    return _publish(warehouse.weather_checks, check_weather(clean_df, warehouse.now()))


def validate_zones(
    warehouse: Warehouse, raw_df: DataFrame, clean_df: DataFrame
) -> DataFrame:
    return _publish(warehouse.zone_checks, check_zones(raw_df, clean_df))


def validate_advisories(
    warehouse: Warehouse,
    raw_log: DataFrame,
    history: DataFrame,
    today: date | None = None,
) -> DataFrame:
    results = check_advisories(raw_log, history, today or warehouse.now().date())
    return _publish(warehouse.advisory_checks, results)


def validate_mart(
    warehouse: Warehouse, star: StarSchema, reports: Mapping[str, DataFrame]
) -> DataFrame:
    return _publish(warehouse.mart_checks, check_mart(star, reports))


def validate_staging(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    """Write the staging contract test results and the failing rows to separate tables."""
    warehouse.staging_offenders.replace(staging_offenders(staged_df))
    return warehouse.staging_tests.replace(check_staging_contract(staged_df))


def publish_scorecard(
    warehouse: Warehouse, view_name: str = SCORECARD_VIEW
) -> DataFrame:
    """Union the stored results of the four suites and register a view over their latest runs.

    The view stays current because Spark re-resolves a SQL view on every query. Each suite run
    writes exactly one file, so the latest write with any visible rows is complete.
    """
    suites = {
        "Green Taxi": warehouse.trip_checks,
        "Weather": warehouse.weather_checks,
        "Taxi Zones": warehouse.zone_checks,
        "Traffic Advisory": warehouse.advisory_checks,
    }
    scorecard = combine_results(
        {dataset: table.read() for dataset, table in suites.items()}
    )
    latest_run_queries = (f"""
        SELECT {", ".join(scorecard.columns)}
        FROM (SELECT *, '{dataset}' AS dataset, max(write) OVER () AS latest
              FROM parquet.`{files.escape_glob(table.path)}`)
        WHERE write = latest
        """ for dataset, table in suites.items())
    query = "UNION ALL".join(latest_run_queries)
    warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS {query}")
    return scorecard


def _publish(table: Table, results: DataFrame) -> DataFrame:
    written_df = table.replace(sort_by_severity(results))
    totals = status_totals(written_df).first()
    level = logging.WARNING if totals.fail_checks else logging.INFO
    log.log(level, "%s: %s", table.name, totals.asDict())
    return written_df
