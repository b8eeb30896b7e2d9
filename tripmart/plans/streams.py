"""Plans that run a streaming query over all available files and return its output table.

When rerun with the same ``warehouse_dir``, each resumes from its checkpoint and reads only new
files. Results are independent of arrival order, batch boundaries and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas
from tripmart.periods import STUDY_PERIOD, Period
from tripmart.plans.inputs import Inputs
from tripmart.sources.extract import stream_source
from tripmart.sources.warehouse import Warehouse
from tripmart.streaming import advisories, trips, weather


def stream_trip_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest initial and redelivered trips, deduplicating within each month."""
    initial_stream = stream_source(spark, data_dir, "green_trips")
    trip_stream = initial_stream.unionByName(
        stream_source(spark, data_dir, "trip_redelivery")
    )
    live_table = trips.ingest_trips(Warehouse(spark, warehouse_dir), trip_stream)
    return live_table.result().select(*schemas.TRIPS)


def stream_hourly_demand(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate trips, passengers and revenue per pickup zone and hour."""
    trip_stream = stream_source(spark, data_dir, "green_trips")
    live_table = trips.hourly_demand(Warehouse(spark, warehouse_dir), trip_stream)
    return live_table.result().select(*trips.HOURLY_DEMAND)


def stream_borough_flows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Clean incoming trips, join them to zones and incrementally update the borough flow report."""
    trip_stream = stream_source(spark, data_dir, "green_trips")
    inputs = Inputs(spark, data_dir, warehouse_dir)
    return trips.borough_flows(
        inputs.warehouse, trip_stream, inputs.dim_zone, period
    ).result()


def stream_trip_quality(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Quarantine invalid trips as they arrive, with running counts per month and vendor."""
    trip_stream = stream_source(spark, data_dir, "green_trips")
    return trips.trip_quality(
        Warehouse(spark, warehouse_dir), trip_stream, period
    ).result()


def stream_weather_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten incoming weather responses and upsert the latest reading per location and hour."""
    response_stream = stream_source(spark, data_dir, "weather_responses")
    live_table = weather.upsert_readings(
        Warehouse(spark, warehouse_dir), response_stream
    )
    return live_table.result().select(*weather.LATEST_READINGS)


def stream_weather_demand(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join the trip and weather streams by hour, regardless of arrival order."""
    trip_stream = stream_source(spark, data_dir, "green_trips")
    weather_stream = stream_source(spark, data_dir, "city_weather")
    return weather.weather_demand(
        Warehouse(spark, warehouse_dir), trip_stream, weather_stream
    ).result()


def stream_page_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse incoming advisory pages and insert new entries into the raw log."""
    page_stream = stream_source(spark, data_dir, "advisory_pages")
    live_table = advisories.ingest_pages(Warehouse(spark, warehouse_dir), page_stream)
    return live_table.result().select(
        "advisory_sk",
        "scrape_date",
        "section_id",
        "location_name",
        "detail_label",
        "advisory_text",
    )


def stream_advisory_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the observation history, handling scrapes that arrive late or span batches."""
    entry_stream = stream_source(spark, data_dir, "advisory_entries")
    live_table = advisories.maintain_observation_history(
        Warehouse(spark, warehouse_dir), entry_stream
    )
    return live_table.result().select(*advisories.OBSERVATION_HISTORY)
