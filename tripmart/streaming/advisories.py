"""Streaming jobs that ingest advisory pages and maintain the advisory observation history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, collect_set

from tripmart.jobs.advisories import load_pages
from tripmart.operators.history import (
    is_in_latest_scrape,
    stage_advisories,
    with_first_month,
)
from tripmart.operators.incremental import upsert
from tripmart.sources.scratch import staged
from tripmart.sources.warehouse import LIVE, Warehouse
from tripmart.streaming.runner import LiveTable, start_table_stream

OBSERVATION_HISTORY = {
    "closure_bk": "string",
    "first_seen_scrape": "date",
    "last_seen_scrape": "date",
    "times_seen": "int",
    "is_current": "boolean",
}


def ingest_pages(
    warehouse: Warehouse, pages: DataFrame, interval: str | None = None
) -> LiveTable:
    """Append new entries from incoming pages to the raw log using the batch load logic."""

    def load_batch(batch: DataFrame, _: int) -> None:
        load_pages(warehouse, batch)

    return start_table_stream(
        warehouse, warehouse.advisory_log, pages, load_batch, "append", interval
    )


def maintain_observation_history(
    warehouse: Warehouse, entries: DataFrame, interval: str | None = None
) -> LiveTable:
    """Track when and how often each advisory was seen, allowing split or out-of-order scrapes.

    The state for each advisory is its set of scrape dates, bounded to one entry per calendar
    day regardless of how many districts list it. A batch normally rewrites only the
    ``first_month`` partitions of the advisories it observes or expires.
    """
    schema = OBSERVATION_HISTORY | {"first_month": "date"}
    table = warehouse.table(LIVE, "advisory_sightings", schema, "first_month")
    observations = (
        stage_advisories(entries)
        .groupBy("closure_bk")
        .agg(
            F.min("seen_on").alias("first_seen_scrape"),
            F.max("seen_on").alias("last_seen_scrape"),
            array_size(collect_set("seen_on")).alias("times_seen"),
        )
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        existing = table.read_or_empty()
        with staged(with_first_month(batch)) as updates:
            combined = existing.unionByName(updates, allowMissingColumns=True)
            latest_scrape = combined.agg(F.max("last_seen_scrape")).first()[0]

            def apply_updates(df: DataFrame, _: DataFrame | None = None) -> DataFrame:
                merged = upsert(df.drop("is_current"), updates, ["closure_bk"])
                return merged.withColumn(
                    "is_current", is_in_latest_scrape(latest_scrape)
                )

            if _changes_partition(existing, updates):
                table.replace(apply_updates(existing))
            else:
                expired = existing.filter(
                    col("is_current") & ~is_in_latest_scrape(latest_scrape)
                ).drop("is_current")
                table.merge(updates.unionByName(expired), apply_updates)

    return start_table_stream(
        warehouse, table, observations, upsert_batch, "update", interval
    )


def _changes_partition(existing: DataFrame, updates: DataFrame) -> bool:
    """Check if a late scrape moves an advisory to an earlier partition, which may empty the old one."""
    new_months = updates.select("closure_bk", col("first_month").alias("new_month"))
    return (
        not existing.join(new_months, "closure_bk")
        .filter("first_month <> new_month")
        .isEmpty()
    )
