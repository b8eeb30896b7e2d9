"""Jobs that load and clean the zone lookup."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nullif

from tripmart.errors import LoadRefused
from tripmart.jobs.mart import build_dim_zone
from tripmart.jobs.validation import validate_zones
from tripmart.operators import reports
from tripmart.operators import zones as cleaning
from tripmart.operators.relational import dedupe_by_key, validate_load
from tripmart.schemas import ZONES
from tripmart.sources.scratch import materialize
from tripmart.sources.warehouse import ZONE_SOURCE, Warehouse
from tripmart.sources.zone_lookup import (
    LOADED,
    accepted_rows,
    validate_folders,
    parse_lookup_records,
    scan_lookup,
)

log = logging.getLogger(__name__)


class EditionLoadResult(NamedTuple):
    """Validation results per drop folder, and the folder loaded into the raw zone table, if any."""

    verdicts: DataFrame
    chosen: str | None


def load_zone_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """Overwrite the raw zone table from one drop folder. Raise if the folder is rejected."""
    return _replace_raw_zones(
        warehouse, _deduplicate_by_id(scan_lookup(warehouse.spark, folder))
    )


def load_zone_editions(
    warehouse: Warehouse, drop_files: DataFrame, folder: str | None = None
) -> EditionLoadResult:
    """Validate drop folders in bulk, store each valid edition, and load one as the raw zones.

    If ``folder`` is given, load its edition, raising before any write if it is missing or rejected.
    Otherwise load the valid folder whose name sorts last. Rejected folders are never written.
    """
    records = materialize(parse_lookup_records(drop_files))
    folder_results = materialize(validate_folders(drop_files, records))
    folder_filter = lit(True) if folder is None else col("folder") == folder
    selected_folder = (
        folder_results.filter((col("status") == LOADED) & folder_filter)
        .agg(F.max("folder"))
        .first()[0]
    )
    if selected_folder is None and folder is not None:
        raise LoadRefused(f"the drop folder {folder!r} is absent or was refused")

    accepted_df = materialize(
        _deduplicate_by_id(accepted_rows(records, folder_results), "folder")
    )
    if selected_folder is not None:
        table = warehouse.zone_editions
        other_editions = table.read_or_empty().join(accepted_df, "folder", "left_anti")
        table.replace(
            other_editions.unionByName(warehouse.stamp(accepted_df, ZONE_SOURCE))
        )
        _replace_raw_zones(
            warehouse, accepted_df.filter(col("folder") == selected_folder)
        )
    loaded_counts = accepted_df.groupBy("folder").agg(count("*").alias("rows_loaded"))
    return EditionLoadResult(
        folder_results.join(loaded_counts, "folder", "left"), selected_folder
    )


def publish_raw_zones(warehouse: Warehouse) -> DataFrame:
    """Rebuild the clean table, check results, zone dimension and reports from the raw zone table.

    Invalid rows are dropped, and the rest are deduplicated on the normalized location id.
    """
    raw_df = warehouse.raw_zones.read()
    valid_df = cleaning.clean_zones(cleaning.exclude_invalid_zones(raw_df))
    clean_df = warehouse.clean_zones.replace(
        dedupe_by_key(valid_df, ["location_id"], valid_df.columns)
    )
    validate_zones(warehouse, raw_df, clean_df)
    count_before = (
        warehouse.dim_zone.read().count() if warehouse.dim_zone.exists() else 0
    )
    dim_zone = build_dim_zone(warehouse, clean_df)
    fact_trip = warehouse.fact_trip.read()
    _log_row_count_change("zone dimension", count_before, dim_zone.count())
    warehouse.report("borough_flows").replace(
        reports.borough_flows(fact_trip, dim_zone)
    )
    warehouse.report("top_pickup_zones").replace(
        reports.top_pickup_zones(fact_trip, dim_zone)
    )
    return dim_zone


def screen_zone_editions(drop_files: DataFrame) -> DataFrame:
    """Return the cleaned, valid rows of every accepted drop folder, without deduplicating."""
    records = materialize(parse_lookup_records(drop_files))
    accepted_df = materialize(
        accepted_rows(records, validate_folders(drop_files, records))
    )
    valid_df = cleaning.exclude_invalid_zones(accepted_df)
    log.info(
        "zone editions: %d invalid rows excluded",
        accepted_df.count() - valid_df.count(),
    )
    return cleaning.clean_zones(valid_df, "folder")


def clean_zones(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Clean the raw zones and overwrite the clean zone table.

    The zone id is the join key of every report, so a null or duplicate id fails the job. The check
    runs before the write, so a failure leaves the existing table intact, and again after it.
    """
    expected_count = validate_load(raw_df, "the raw zone table", ZONES).count()

    def validate_ids(zones: DataFrame) -> DataFrame:
        row_count, id_count = zones.agg(
            count("*"), count_distinct("location_id")
        ).first()
        if not expected_count == row_count == id_count:
            raise LoadRefused(
                f"{expected_count} raw zones gave {row_count} rows with {id_count} distinct ids"
            )
        return zones

    return validate_ids(
        warehouse.clean_zones.replace(validate_ids(cleaning.clean_zones(raw_df)))
    )


def _deduplicate_by_id(df: DataFrame, *group_cols: str) -> DataFrame:
    """Keep one row per location id in each group, preferring rows with both names populated."""
    normalized_df = df.withColumn("locationid", nullif("locationid", lit("")))
    order_by = [cleaning.has_names().desc_nulls_last(), *ZONES]
    return dedupe_by_key(normalized_df, [*group_cols, "locationid"], order_by).select(
        *group_cols, *ZONES
    )


def _replace_raw_zones(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    table = warehouse.raw_zones
    count_before = table.read().count() if table.exists() else 0
    written_df = table.replace(warehouse.stamp(df.select(*ZONES), ZONE_SOURCE))
    _log_row_count_change("raw zones", count_before, written_df.count())
    return written_df


def _log_row_count_change(label: str, count_before: int, count_after: int) -> None:
    level = (
        logging.WARNING
        if count_before and count_before != count_after
        else logging.INFO
    )
    log.log(
        level,
        "%s: %d rows before this load, %d after",
        label,
        count_before,
        count_after,
    )
