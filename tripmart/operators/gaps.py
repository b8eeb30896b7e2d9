"""Gap detection for hourly and daily time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    date_from_unix_date,
    explode,
    inline,
    lag,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    unix_date,
)

from tripmart.functions.wallclock import (
    from_epoch_hours,
    to_epoch_hours,
    timestamp_ntz_literal,
)
from tripmart.operators.history import get_latest_scrape_date

_SLOTS_PER_BITMASK = 62


def find_gaps(df: DataFrame, series_keys: Sequence[str], slot: Column) -> DataFrame:
    """Find each maximal run of missing integer slots between two observed slots of a series.

    Slots are packed into bitmasks before the shuffle, which makes a dense series about sixty times
    smaller and removes duplicates. Only the slots at run boundaries are unpacked.
    """
    offset = pmod("slot", lit(_SLOTS_PER_BITMASK))
    bit = call_function("shiftleft", lit(1).cast("bigint"), offset.cast("int"))
    blocks = (
        df.select(*series_keys, slot.cast("bigint").alias("slot"))
        .groupBy(*series_keys, (col("slot") - offset).alias("block"))
        .agg(bit_or(bit).alias("mask"))
    )
    mask = col("mask")
    offsets = sequence(lit(0), lit(_SLOTS_PER_BITMASK - 1))

    def find_run_boundaries(shifted_mask: Column) -> Column:
        boundary_bits = mask.bitwiseAND(bitwise_not(shifted_mask))
        return F.filter(offsets, lambda position: bit_get(boundary_bits, position) == 1)

    runs = arrays_zip(
        find_run_boundaries(shiftleft(mask, 1)).alias("run_start"),
        find_run_boundaries(shiftright(mask, 1)).alias("run_end"),
    )
    run_window = Window.partitionBy(*series_keys).orderBy("block", "run_start")
    return (
        blocks.select(*series_keys, "block", inline(runs))
        .select(
            *series_keys,
            (lag(col("block") + col("run_end")).over(run_window) + 1).alias(
                "first_missing"
            ),
            (col("block") + col("run_start") - 1).alias("last_missing"),
        )
        .withColumn("missing", col("last_missing") - col("first_missing") + 1)
        .filter(col("missing") > 0)
    )


def weather_gaps(weather: DataFrame, now: datetime) -> DataFrame:
    """Find runs of missing hours per location, ignoring observations after ``now``."""
    location_cols = ["latitude", "longitude"]
    time = col("observation_time")
    has_location = col("latitude").isNotNull() & col("longitude").isNotNull()
    observations = weather.filter(has_location & (time <= timestamp_ntz_literal(now)))
    return find_gaps(observations, location_cols, to_epoch_hours(time)).select(
        *location_cols,
        from_epoch_hours(col("first_missing")).alias("gap_start"),
        from_epoch_hours(col("last_missing")).alias("gap_end"),
        col("missing").alias("hours_missing"),
    )


def scrape_gaps(pages: DataFrame) -> DataFrame:
    """Find runs of days without a page per source, up to the latest scrape of any source."""
    latest_day = unix_date(lit(get_latest_scrape_date(pages)).cast("date"))
    # Add a sentinel scrape one day after the latest to detect trailing gaps in stale sources.
    days = array(unix_date(col("scrape_date").cast("date")), latest_day + 1)
    scrape_days = pages.select("source_url", explode(days).alias("day"))
    return find_gaps(scrape_days, ["source_url"], col("day")).select(
        "source_url",
        date_from_unix_date(col("first_missing").cast("int")).alias("gap_start"),
        date_from_unix_date(col("last_missing").cast("int")).alias("gap_end"),
        col("missing").cast("int").alias("days_missed"),
        (col("last_missing") == latest_day).alias("is_open"),
    )
