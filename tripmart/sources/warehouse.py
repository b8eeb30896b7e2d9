"""Table definitions, storage paths and partitioning for the layered warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripmart import schemas
from tripmart.schemas import LINEAGE, SOURCE_MONTH, Schema
from tripmart.sources import files
from tripmart.sources.scratch import new_scratch_path
from tripmart.sources.table import Table

RAW = "raw"
CLEAN = "clean"
MART = "mart"
REPORTS = "bi_visualization"
VALIDATION = "validation"
LIVE = "live"

# Values of the source_system lineage column.
TRIP_SOURCE = "green_taxi_files"
WEATHER_SOURCE = "weather_service"
ZONE_SOURCE = "taxi_zone_lookup"
ADVISORY_SOURCE = "weekly_traffic_advisory"


def add_lineage_columns(df: DataFrame, source_system: str, now: datetime) -> DataFrame:
    """Add the source system, ingestion timestamp and batch ID to every row."""
    return df.withColumns(
        {
            "source_system": lit(source_system),
            "ingested_at": lit(now),
            "batch_id": lit(f"{now:%Y%m%d_%H%M%S}"),
        }
    )


class Warehouse:
    """A table registry with one folder per layer under ``root``, created on first write.

    Without a ``root``, the warehouse uses a scratch path in the session's shared folder. Passing
    ``now`` freezes the clock used for lineage columns and timeliness checks.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, now: datetime | None = None
    ) -> None:
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self._fixed_time = now
        self._declared: dict[str, Table] = {}

        trips = schemas.TRIPS | LINEAGE
        clean_trips = SOURCE_MONTH | schemas.CLEAN_TRIPS | LINEAGE
        rejected_trips = trips | schemas.REJECTION_REASONS
        fact_trip = SOURCE_MONTH | schemas.FACT_TRIP
        readings = schemas.WEATHER | schemas.WEATHER_FETCH | {"week": "date"} | LINEAGE
        revisions = readings | {"inserted_by": "string", "written_by": "string"}
        latest_readings = readings | {"hour_no": "int"}
        zone_snapshots = schemas.ZONE_SNAPSHOTS | LINEAGE
        advisory_log = schemas.ADVISORY_LOG | {"scrape_month": "string"} | LINEAGE
        history = schemas.ADVISORY_HISTORY | {"first_month": "date"} | LINEAGE

        self.raw_trips = self.table(RAW, "trips", trips, "source_month")
        self.raw_weather = self.table(RAW, "weather")
        self.raw_city_weather = self.table(RAW, "city_weather")
        self.first_readings = self.table(
            RAW, "weather_first_readings", readings, "week"
        )
        self.revised_readings = self.table(
            RAW, "weather_revised_readings", revisions, "week"
        )
        self.newest_readings = self.table(
            RAW, "weather_newest_readings", latest_readings, "week"
        )
        self.rejected_responses = self.table(RAW, "rejected_weather_responses")
        self.raw_zones = self.table(RAW, "zones")
        self.zone_editions = self.table(RAW, "zone_editions", zone_snapshots)
        self.advisory_entries = self.table(RAW, "advisory_entries")
        self.advisory_log = self.table(
            RAW, "advisory_log", advisory_log, "scrape_month"
        )
        self.parsed_pages = self.table(RAW, "parsed_pages")

        self.clean_trips = self.table(CLEAN, "trips", clean_trips, "source_month")
        self.rejected_trips = self.table(
            CLEAN, "rejected_trips", rejected_trips, "source_month"
        )
        self.staged_trips = self.table(CLEAN, "staged_trips")
        self.clean_weather = self.table(CLEAN, "weather")
        self.clean_city_weather = self.table(CLEAN, "city_weather")
        self.clean_zones = self.table(CLEAN, "zones")
        self.advisory_history = self.table(
            CLEAN, "advisory_history", history, "first_month"
        )

        self.fact_trip = self.table(MART, "fact_trip", fact_trip, "source_month")
        self.dim_advisory = self.table(MART, "dim_advisory")
        self.dim_date = self.table(MART, "dim_date")
        self.dim_weather = self.table(MART, "dim_weather")
        self.dim_zone = self.table(MART, "dim_zone")

        self.profile = self.table(VALIDATION, "profile")
        self.trip_checks = self.table(VALIDATION, "trip_checks")
        self.weather_checks = self.table(VALIDATION, "weather_checks")
        self.zone_checks = self.table(VALIDATION, "zone_checks")
        self.advisory_checks = self.table(VALIDATION, "advisory_checks")
        self.mart_checks = self.table(VALIDATION, "mart_checks")
        self.staging_tests = self.table(VALIDATION, "staging_tests")
        self.staging_offenders = self.table(VALIDATION, "staging_offenders")
        self.advisory_ledger = self.table(VALIDATION, "advisory_ledger")

    def table(
        self,
        layer: str,
        name: str,
        schema: Schema | None = None,
        partition_by: str | None = None,
    ) -> Table:
        """Get or register a table. Calls without a schema reuse any existing definition."""
        path = f"{self.root}/{layer}/{name}"
        if schema or path not in self._declared:
            self._declared[path] = Table(self.spark, path, schema, partition_by)
        return self._declared[path]

    def register_views(self) -> list[str]:
        """Register each batch table's current snapshot as a ``<layer>_<table>`` temporary view."""
        layers = ",".join((RAW, CLEAN, MART, REPORTS, VALIDATION))
        views = []
        for folder in files.find(self.spark, self.root, f"{{{layers}}}/*"):
            table = self.table(*folder.split("/"))
            if table.exists():
                views.append(folder.replace("/", "_"))
                table.read().createOrReplaceTempView(views[-1])
        return views

    def report(self, name: str) -> Table:
        return self.table(REPORTS, name)

    def now(self) -> datetime:
        return self._fixed_time or datetime.now()

    def stamp(self, df: DataFrame, source_system: str) -> DataFrame:
        return add_lineage_columns(df, source_system, self.now())
