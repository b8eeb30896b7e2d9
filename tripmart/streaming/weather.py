"""Streaming jobs that maintain the latest hourly weather readings and the weather demand report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit, when

from tripmart import schemas
from tripmart.functions.conditions import worst_condition
from tripmart.functions.wallclock import from_epoch_hours, to_epoch_hours
from tripmart.jobs.weather import prepare_for_write
from tripmart.operators.weather import drop_null_key_hours, get_latest_readings
from tripmart.sources.scratch import staged
from tripmart.sources.warehouse import LIVE, Warehouse
from tripmart.sources.weather_json import (
    parse_responses,
    rejected_responses,
    explode_hourly_readings,
)
from tripmart.streaming.runner import LiveTable, start_table_stream

LATEST_READINGS = schemas.WEATHER | schemas.WEATHER_FETCH
WEATHER_DEMAND = {
    "hour_start": "timestamp_ntz",
    "weather_condition": "string",
    "temperature_2m": "double",
    "total_trips": "bigint",
}


def upsert_readings(
    warehouse: Warehouse, responses: DataFrame, interval: str | None = None
) -> LiveTable:
    """Upsert the latest reading per location and hour, and quarantine invalid responses.

    Existing and incoming readings are compared by fetch time, so a late-arriving response never
    overwrites newer data.
    """
    schema = LATEST_READINGS | {"hour_no": "int", "week": "date"} | schemas.LINEAGE
    table = warehouse.table(LIVE, "newest_readings", schema, "week")
    rejected = warehouse.table(LIVE, "rejected_weather_responses")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(parse_responses(batch)) as parsed:
            rejected.append(rejected_responses(parsed), f"batch{batch_id}")
            readings = prepare_for_write(
                warehouse, drop_null_key_hours(explode_hourly_readings(parsed))
            )
            table.merge(
                readings,
                lambda existing, updates: get_latest_readings(
                    existing.unionByName(updates)
                ),
            )

    return start_table_stream(
        warehouse, table, responses, upsert_batch, "append", interval
    )


def weather_demand(
    warehouse: Warehouse,
    trips: DataFrame,
    weather: DataFrame,
    interval: str | None = None,
) -> LiveTable:
    """Maintain hourly trip counts with the matching weather, regardless of arrival order.

    A stream-stream join would have to buffer every trip in case its weather arrives later.
    Aggregating the union of the streams instead needs only one state row per hour.
    """
    table = warehouse.table(LIVE, "weather_demand", WEATHER_DEMAND)
    pickups = trips.select(
        col(schemas.PICKUP).alias("time"), lit(True).alias("is_trip")
    )
    readings = weather.withColumns(
        {"time": col("observation_time"), "is_trip": lit(False)}
    )
    hourly_stats = (
        pickups.unionByName(readings, allowMissingColumns=True)
        .filter(col("time").isNotNull())
        .groupBy(to_epoch_hours(col("time")).alias("hour"))
        .agg(
            when(~bool_and("is_trip"), worst_condition()).alias("weather_condition"),
            F.max("temperature_2m").alias("temperature_2m"),
            count_if("is_trip").alias("total_trips"),
        )
    )

    def write_report(batch: DataFrame, _: int) -> None:
        hours_with_trips = batch.filter(col("total_trips") > 0).hint("rebalance")
        table.replace(
            hours_with_trips.withColumn("hour_start", from_epoch_hours(col("hour")))
        )

    return start_table_stream(
        warehouse, table, hourly_stats, write_report, "complete", interval
    )
