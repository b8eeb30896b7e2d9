"""Weather load jobs: full refresh, upsert, and incremental append by high-water mark."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, to_date

from tripmart.errors import LoadRefused
from tripmart.functions.wallclock import week_start
from tripmart.operators.incremental import high_water_marks, upsert
from tripmart.operators.partitioning import broadcast_if_small
from tripmart.operators.relational import attach_totals, holds
from tripmart.operators.weather import drop_null_key_hours, get_latest_readings
from tripmart.schemas import WEATHER_KEY
from tripmart.sources.scratch import materialize, staged
from tripmart.sources.warehouse import WEATHER_SOURCE, Warehouse
from tripmart.sources.weather_json import (
    parse_responses,
    rejected_responses,
    explode_hourly_readings,
)

log = logging.getLogger(__name__)


def load_weather(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Overwrite the raw weather table with the hourly readings of all well-formed responses.

    Rejected responses go to a separate table. If all are rejected, raise without writing.
    """
    with staged(parse_responses(responses)) as parsed_df:
        _report_rejections(warehouse, parsed_df)
        readings = warehouse.stamp(explode_hourly_readings(parsed_df), WEATHER_SOURCE)
        return warehouse.raw_weather.replace(readings)


def merge_newest_readings(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Keep the most recently fetched reading per location and hour, and return the full table.

    Existing and incoming readings are deduplicated by fetch time, so load order does not matter.
    Rejected responses go to a separate table. If all are rejected, raise without writing.
    """
    table = warehouse.newest_readings
    with staged(parse_responses(responses)) as parsed_df:
        _report_rejections(warehouse, parsed_df)
        readings = prepare_for_write(
            warehouse, drop_null_key_hours(explode_hourly_readings(parsed_df))
        )
        table.merge(
            readings,
            lambda target, source: get_latest_readings(target.unionByName(source)),
        )
    return table.read_or_empty()


def _report_rejections(warehouse: Warehouse, parsed_df: DataFrame) -> None:
    rejection_counts = dict(parsed_df.groupBy("rejection").count().collect())
    accepted_count = rejection_counts.pop(None, 0)
    if not accepted_count:
        raise LoadRefused(f"no weather response could be parsed: {rejection_counts}")
    log.info(
        "raw weather: %d responses accepted, rejected: %s",
        accepted_count,
        rejection_counts,
    )
    warehouse.rejected_responses.replace(rejected_responses(parsed_df))


def prepare_for_write(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    """Add lineage columns and the ``week`` partition column of the incremental weather tables."""
    with_week = readings.withColumn("week", week_start(col("observation_time")))
    return warehouse.stamp(with_week, WEATHER_SOURCE)


def upsert_weather(
    warehouse: Warehouse, responses: DataFrame, load_name: str
) -> DataFrame:
    """Upsert a batch of readings and return the full table.

    Only the affected week partitions are rewritten. The ``inserted_by`` and ``written_by`` audit
    columns record which load inserted each row and which last wrote it.
    """
    table = warehouse.revised_readings
    readings = prepare_for_write(
        warehouse,
        drop_null_key_hours(explode_hourly_readings(parse_responses(responses))),
    )
    audit_columns = dict.fromkeys(["inserted_by", "written_by"], lit(load_name))

    def upsert_readings(target: DataFrame, source: DataFrame) -> DataFrame:
        latest_readings = get_latest_readings(source).withColumns(audit_columns)
        return upsert(target, latest_readings, WEATHER_KEY, keep=["inserted_by"])

    if not table.merge(readings, upsert_readings):
        log.warning("weather load %s has no rows, so nothing was written", load_name)
    return table.read_or_empty()


def load_after_high_water(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Append only readings after the high-water mark, treating each fetch date as one run.

    All runs share a single pass and a single write. Return one row per run with its high-water
    mark and row counts. This strategy is cheap but drops revised readings and late-arriving
    locations, which are counted in ``rows_skipped``.
    """
    table = warehouse.first_readings
    event_time = col("observation_time")
    fetch_date = to_date("fetched_at").alias("fetch_date")
    readings = drop_null_key_hours(explode_hourly_readings(parse_responses(responses)))
    readings = materialize(readings.select("*", fetch_date))

    incoming_df = readings.unionByName(
        responses.select(fetch_date), allowMissingColumns=True
    )
    table_stats = table.read_or_empty().agg(
        F.max(event_time).alias("newest"), count("*").alias("held")
    )
    watermarks = attach_totals(
        high_water_marks(incoming_df, "fetch_date", "observation_time"), table_stats
    )
    runs = broadcast_if_small(
        watermarks.withColumn("high_water", greatest("high_water", "newest"))
    )

    with_watermark = readings.join(runs, "fetch_date")
    is_skipped = holds(event_time <= col("high_water"))
    loaded_df = table.append(
        prepare_for_write(
            warehouse, get_latest_readings(with_watermark.filter(~is_skipped))
        )
    )

    input_counts = with_watermark.groupBy("fetch_date").agg(
        count("*").alias("rows_offered"), count_if(is_skipped).alias("rows_skipped")
    )
    loaded_counts = loaded_df.groupBy(fetch_date).agg(count("*").alias("rows_loaded"))
    run_stats = (
        runs.join(input_counts, "fetch_date", "left")
        .join(loaded_counts, "fetch_date", "left")
        .fillna(0)
    )
    cumulative_rows = col("held") + F.sum("rows_loaded").over(
        Window.orderBy("fetch_date")
    )
    return run_stats.withColumn("rows_held", cumulative_rows).drop("newest", "held")
