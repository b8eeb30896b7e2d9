"""Streaming jobs for raw trip ingestion, incremental reports and data quality metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, lit, to_date, try_sum

from tripmart import schemas
from tripmart.functions.exact import exact_sum, round2
from tripmart.functions.wallclock import from_epoch_hours, to_epoch_hours
from tripmart.operators.incremental import find_new_rows_null_safe, upsert
from tripmart.operators.mart import fact_trip, join_zone_roles
from tripmart.operators.partitioning import prepare_partitioned_write
from tripmart.operators.relational import any_of, dedupe_by_key
from tripmart.operators.reports import borough_flow_totals
from tripmart.operators.subtotals import compute_subtotals
from tripmart.operators.trips import (
    clean_trips,
    is_rejected,
    rejection_reasons,
    rows_per_month,
)
from tripmart.periods import Period
from tripmart.schemas import DROPOFF, PICKUP
from tripmart.sources.scratch import staged
from tripmart.sources.warehouse import LIVE, TRIP_SOURCE, Warehouse
from tripmart.streaming.runner import LiveTable, start_table_stream

HOURLY_DEMAND = {
    "hour_start": "timestamp_ntz",
    "pulocationid": "bigint",
    "total_trips": "bigint",
    "total_passengers": "bigint",
    "total_revenue": "double",
}
BOROUGH_FLOWS = {
    "pickup_borough": "string",
    "dropoff_borough": "string",
    "total_trips": "bigint",
    "total_distance_miles": "double",
    "total_revenue": "double",
}
_REQUIRED_COLUMNS = (PICKUP, DROPOFF, "pulocationid", "dolocationid", "total_amount")


def ingest_trips(
    warehouse: Warehouse, trips: DataFrame, interval: str | None = None
) -> LiveTable:
    """Append trips to the raw table, dropping duplicates regardless of how late they arrive.

    Each batch is deduplicated against the keys in the table's matching month partitions. This
    avoids a state store, which would have to retain every trip indefinitely.
    """
    table = warehouse.raw_trips
    dedupe_keys = ["source_month", *schemas.TRIP_KEY]

    def append_new_trips(batch: DataFrame, _: int) -> None:
        if table.exists():
            month_counts = rows_per_month(batch)
            existing = table.read().filter(col("source_month").isin(*month_counts))
            batch = find_new_rows_null_safe(
                existing, batch, dedupe_keys, sum(month_counts.values())
            )
        new_trips = dedupe_by_key(batch, dedupe_keys, [desc_nulls_last("total_amount")])
        table.append(warehouse.stamp(new_trips, TRIP_SOURCE))

    return start_table_stream(
        warehouse, table, trips, append_new_trips, "append", interval
    )


def hourly_demand(
    warehouse: Warehouse, trips: DataFrame, interval: str | None = None
) -> LiveTable:
    """Maintain trip, passenger and revenue totals per pickup zone and hour.

    Spark emits only the totals updated by each batch, so only their day partitions are rewritten.
    """
    table = warehouse.table(
        LIVE, "hourly_demand", HOURLY_DEMAND | {"day": "date"}, "day"
    )
    totals = (
        trips.filter(col(PICKUP).isNotNull())
        .groupBy(to_epoch_hours(col(PICKUP)).alias("hour"), "pulocationid")
        .agg(
            count("*").alias("total_trips"),
            try_sum("passenger_count").alias("total_passengers"),
            exact_sum(round2("total_amount")).alias("total_revenue"),
        )
        .withColumn("hour_start", from_epoch_hours(col("hour")))
        .withColumn("day", to_date("hour_start"))
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        with staged(batch) as updates:
            table.merge(updates, partial(upsert, keys=["hour_start", "pulocationid"]))

    return start_table_stream(
        warehouse, table, totals, upsert_batch, "update", interval
    )


def borough_flows(
    warehouse: Warehouse,
    trips: DataFrame,
    zones: DataFrame,
    window: Period,
    interval: str | None = None,
) -> LiveTable:
    """Maintain the borough flow report using the same rules as the batch report.

    The state holds subtotals per zone pair. Boroughs are joined only when the report is
    written, so lookup corrections also apply to past trips.
    """
    table = warehouse.table(LIVE, "borough_flows", BOROUGH_FLOWS)
    route_keys = ["pu_location_id", "do_location_id"]
    facts = fact_trip(clean_trips(trips, window)).select(
        *route_keys, "trip_distance", "total_amount"
    )

    def write_report(batch: DataFrame, _: int) -> None:
        # Staging reads every state partition, which a join with an empty side might skip.
        with staged(batch) as subtotals:
            table.replace(borough_flow_totals(join_zone_roles(subtotals, zones)))

    return start_table_stream(
        warehouse,
        table,
        compute_subtotals(facts, *route_keys),
        write_report,
        "complete",
        interval,
    )


def trip_quality(
    warehouse: Warehouse, trips: DataFrame, window: Period, interval: str | None = None
) -> LiveTable:
    """Route trips to the accepted or quarantine table, and count them per month and vendor."""
    is_incomplete = any_of(col(name).isNull() for name in _REQUIRED_COLUMNS)
    metrics = {
        "total_rows": lit(True),
        "outside_window": col("outside_window"),
        "reversed_times": col("dropoff_before_pickup"),
        "distance_too_large": col("distance_too_large"),
        "rejected_rows": is_rejected(),
        "accepted_rows": ~is_rejected(),
        "incomplete_rows": ~is_rejected() & is_incomplete,
    }
    group_keys = {"source_month": "string", "vendorid": "bigint"}
    accepted_schema = schemas.TRIPS | schemas.LINEAGE
    quarantine_schema = accepted_schema | schemas.REJECTION_REASONS
    accepted = warehouse.table(LIVE, "accepted_trips", accepted_schema, "source_month")
    quarantine = warehouse.table(
        LIVE, "quarantined_trips", quarantine_schema, "source_month"
    )
    counts = warehouse.table(
        LIVE, "trip_quality", group_keys | dict.fromkeys(metrics, "bigint")
    )

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        token = f"batch{batch_id}"
        flagged = warehouse.stamp(batch, TRIP_SOURCE).withColumns(
            rejection_reasons(window)
        )
        partitioned = prepare_partitioned_write(flagged, "source_month")
        accepted.append(partitioned.filter(~is_rejected()), token)
        quarantine.append(partitioned.filter(is_rejected()), token)
        increments = flagged.select(
            *group_keys, *(flag.cast("bigint").alias(n) for n, flag in metrics.items())
        )
        grouped = increments.unionByName(counts.read_or_empty()).groupBy(*group_keys)
        counts.replace(
            grouped.agg(*(F.sum(name).alias(name) for name in metrics)), token
        )

    return start_table_stream(warehouse, counts, trips, route_batch, "append", interval)
