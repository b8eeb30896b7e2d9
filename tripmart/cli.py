"""Command-line interface for running plans and loading landed files into a warehouse."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.errors import LoadRefused, TableMissing
from tripmart.jobs import advisories, end_to_end, trips, weather, zones
from tripmart.operators.relational import create_literal_df
from tripmart.operators.weather import Place
from tripmart.periods import STUDY_PERIOD, Period
from tripmart.plans.catalog import all_plans
from tripmart.session import start_session
from tripmart.sources.pages import scan_landed_pages
from tripmart.sources.trip_files import MonthlyFiles
from tripmart.sources.warehouse import Warehouse
from tripmart.sources.weather_json import scan_weather_responses

Job = Callable[..., DataFrame]


def load_trip_files(
    spark: SparkSession, folder: str, warehouse_dir: str, months: str
) -> DataFrame:
    """Merge the given months' green_tripdata_YYYY-MM.parquet files into the raw trips table."""
    result = trips.load_trip_months(
        Warehouse(spark, warehouse_dir), MonthlyFiles(folder), months
    )
    return create_literal_df(spark, result.months, trips.MONTH_LOAD_SCHEMA)


def load_weather_files(
    spark: SparkSession, folder: str, warehouse_dir: str
) -> DataFrame:
    """Overwrite the raw weather table with hourly readings from a folder of JSON files."""
    responses = scan_weather_responses(spark, folder)
    return weather.load_weather(Warehouse(spark, warehouse_dir), responses)


def load_zone_folder(spark: SparkSession, folder: str, warehouse_dir: str) -> DataFrame:
    """Overwrite the raw zones table with a landing folder's single CSV, JSON or Parquet lookup."""
    return zones.load_zone_folder(Warehouse(spark, warehouse_dir), folder)


def load_page_files(spark: SparkSession, folder: str, warehouse_dir: str) -> DataFrame:
    """Run the daily advisory job on HTML files whose names end in their scrape date."""
    pages_df = scan_landed_pages(spark, folder)
    return advisories.run_daily_job(Warehouse(spark, warehouse_dir), pages_df)


def build_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    now: datetime | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Build the clean layer, checks, mart and reports from the files loaded so far."""
    return end_to_end.build_from_raw(Warehouse(spark, warehouse_dir, now), period)


def build_from_catalog(
    spark: SparkSession, warehouse_dir: str, database: str | None = None
) -> DataFrame:
    """Build the clean trips and fact tables from the catalog tables named green_MM_YYYY."""
    return end_to_end.build_trips_from_catalog(
        Warehouse(spark, warehouse_dir), database
    )


def sql(spark: SparkSession, warehouse_dir: str, query: str) -> DataFrame:
    """Run Spark SQL on the warehouse tables, registered as views such as mart_fact_trip."""
    Warehouse(spark, warehouse_dir).register_views()
    return spark.sql(query)


def _period(text: str) -> Period:
    start, end = map(date.fromisoformat, text.split(".."))
    return Period(start, end)


def _place(text: str) -> Place:
    return Place(*map(float, text.split(",")))


# argparse parsing and help options for each parameter type annotation.
_ARGUMENT_TYPES = {
    "str": {"type": str},
    "int": {"type": int, "metavar": "N"},
    "bool": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "datetime": {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    "Period": {"type": _period, "metavar": "START..END"},
    "Place": {"type": _place, "metavar": "LATITUDE,LONGITUDE"},
    "Collection[str]": {"nargs": "+"},
}


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    type_name = parameter.annotation.removesuffix(" | None")
    options = _ARGUMENT_TYPES[type_name]
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
        return
    if parameter.default is not None and type_name != parameter.annotation:
        options = options | {"nargs": "?"}
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **options
    )


def _warehouse_jobs() -> list[Job]:
    loaders = (load_trip_files, load_weather_files, load_zone_folder, load_page_files)
    return [*loaders, build_warehouse, build_from_catalog, sql, *all_plans().values()]


def build_parser(jobs: Sequence[Job] | None = None) -> argparse.ArgumentParser:
    """Build a subcommand from each job's signature. Defaults to all plans and warehouse jobs."""
    parser = argparse.ArgumentParser(prog="tripmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs or _warehouse_jobs():
        name, doc = job.__name__, inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--output", help="also write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] | None = None) -> int:
    arguments = vars(build_parser(jobs).parse_args(argv))
    job, output_path, num_rows = (
        arguments.pop(name) for name in ("job", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log = logging.getLogger("tripmart")
    log.setLevel(logging.INFO)
    spark = start_session()
    try:
        result_df = job(spark, **arguments)
    except (LoadRefused, TableMissing) as exc:
        log.error("%s", exc)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    result_df.show(num_rows, truncate=60)
    return 0
