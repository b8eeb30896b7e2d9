"""Load ledger for the daily advisory job, recording table state after each scrape date.

A backfill loads multiple dates in one pass, so intermediate states are never persisted. They are
reconstructed from the stored tables instead. A history row and any check failures it has are
counted from its first-seen date, and its end date is derived from the observations in the log.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    last,
    lit,
    max_by,
    when,
)

from tripmart.operators.history import history_summary, stage_advisories
from tripmart.operators.relational import holds, alias_columns, combine_totals
from tripmart.quality.advisory_checks import advisory_rules, history_failure_conditions
from tripmart.quality.checks import FAIL, WARN
from tripmart.schemas import to_ddl

LOADED, FAILED = "LOADED", "FAILED"
_HISTORY_COUNTS = ("rows_total", "rows_current", "scrapes_held")
_LEDGER_SCHEMA = {
    "scrape_date": "date",
    "status": "string",
    "rows_inserted": "bigint",
    **dict.fromkeys(_HISTORY_COUNTS, "bigint"),
    "fail_checks": "int",
    "warn_checks": "int",
    "log_rows": "bigint",
}


def build_ledger(
    spark: SparkSession,
    attempted_dates: Iterable[date],
    loaded_counts: Mapping[date, Mapping],
) -> DataFrame:
    """Build one ledger row per date. Failed loads carry forward the previous history counts."""
    rows = []
    for day in sorted({*attempted_dates, *loaded_counts}):
        if day in loaded_counts:
            rows.append({**loaded_counts[day], "scrape_date": day, "status": LOADED})
        else:
            previous_counts = {
                name: rows[-1][name] if rows else 0 for name in _HISTORY_COUNTS
            }
            rows.append(
                {
                    **previous_counts,
                    "scrape_date": day,
                    "status": FAILED,
                    "rows_inserted": 0,
                }
            )
    arrow_table = pa.table(
        {name: [row.get(name) for row in rows] for name in _LEDGER_SCHEMA}
    )
    return spark.createDataFrame(arrow_table, to_ddl(_LEDGER_SCHEMA)).coalesce(1)


def get_latest_counts(history_df: DataFrame, checks_df: DataFrame) -> DataFrame:
    """Return counts for the latest scrape date from the stored history and check results."""
    check_counts_df = checks_df.agg(
        F.max(when(col("check_id") == "V9", col("total_rows"))).alias("rows_inserted"),
        count_if(col("status") == FAIL).alias("fail_checks"),
        count_if(col("status") == WARN).alias("warn_checks"),
    )
    return combine_totals(history_summary(history_df), check_counts_df)


def compute_historical_counts(
    log_df: DataFrame, history_df: DataFrame, scrape_count: int, start_date: date
) -> DataFrame:
    """Reconstruct the ledger counts for each ``scrape_date`` on or after ``start_date``.

    ``scrape_count`` is the number of scrape dates in the log. Dates before ``start_date`` are
    aggregated into one baseline row, so the running totals process one row per calendar day.
    """
    baseline_date = lit(start_date - timedelta(days=1))
    conditions = history_failure_conditions(scrape_count)
    del conditions["reversed_ranges"]
    key_metrics_df = (
        history_df.select(
            "closure_bk",
            "first_seen_scrape",
            "effective_from",
            *alias_columns(conditions),
        )
        .groupBy("closure_bk")
        .agg(
            greatest(F.min("first_seen_scrape"), baseline_date).alias("held_from"),
            F.max("effective_from").alias("starts"),
            *(count_if(name).alias(name) for name in conditions),
        )
    )
    new_key_counts_df = key_metrics_df.groupBy(col("held_from").alias("day")).agg(
        *(F.sum(name).alias(name) for name in conditions),
        (F.sum("history_rows") - count("closure_bk")).alias("repeated_keys"),
    )
    scrape_counts_df = history_df.groupBy(
        greatest("first_seen_scrape", baseline_date).alias("day")
    ).agg(count_distinct("first_seen_scrape").alias("scrapes_held"))
    entries_df = stage_advisories(log_df).withColumn(
        "day", greatest("seen_on", baseline_date)
    )
    location_counts_df = (
        entries_df.filter(col("scrape_date") >= start_date.isoformat())
        .groupBy("day")
        .agg(count_distinct("location_name").alias("latest_locations"))
    )
    deltas_df = _compute_daily_deltas(entries_df, key_metrics_df)
    for counts_df in (new_key_counts_df, scrape_counts_df, location_counts_df):
        deltas_df = deltas_df.unionByName(counts_df, allowMissingColumns=True)
    daily_df = deltas_df.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in deltas_df.columns[1:])
    )

    cumulative_cols = (
        *conditions,
        "repeated_keys",
        "scrapes_held",
        "raw_repeats",
        "reversed_ranges",
    )
    cumulative_window = Window.orderBy("day")
    metrics_df = daily_df.fillna(0).withColumns(
        {
            "raw_rows": F.sum("latest_rows").over(cumulative_window),
            # Each run treats its scrape date as today, and later scrapes are not yet loaded.
            "future_rows": lit(0),
            **{name: F.sum(name).over(cumulative_window) for name in cumulative_cols},
        }
    )
    results_df = metrics_df.withColumn(
        "statuses", array(*(rule.status() for rule in advisory_rules()))
    )

    def count_checks_with_status(status: str) -> Column:
        return array_size(F.filter("statuses", lambda x: x == status))

    return results_df.filter(
        (col("day") >= start_date) & (col("latest_rows") > 0)
    ).select(
        col("day").alias("scrape_date"),
        col("latest_keys").alias("rows_inserted"),
        col("history_rows").alias("rows_total"),
        "rows_current",
        "scrapes_held",
        count_checks_with_status(FAIL).alias("fail_checks"),
        count_checks_with_status(WARN).alias("warn_checks"),
    )


def _compute_daily_deltas(
    entries_df: DataFrame, key_metrics_df: DataFrame
) -> DataFrame:
    """Compute scrape counts and the net change in reversed date ranges for each ``day``."""
    end_date_seen_on = when(col("effective_to").isNotNull(), col("seen_on"))
    observations_df = entries_df.groupBy("closure_bk", "day").agg(
        count("*").alias("rows"),
        max_by("effective_to", end_date_seen_on).alias("ends"),
        array_size(collect_set("seen_on")).alias("dates"),
    )
    key_window = Window.partitionBy("closure_bk").orderBy("day")
    history_row_count = when(
        col("held_from") <= col("day"), col("history_rows")
    ).otherwise(0)
    is_reversed = holds(col("starts") > last("ends", ignorenulls=True).over(key_window))
    return (
        observations_df.join(key_metrics_df, "closure_bk", "left")
        .withColumn("reversed", history_row_count * is_reversed.cast("int"))
        .withColumn("was_reversed", lag("reversed", default=0).over(key_window))
        .groupBy("day")
        .agg(
            F.sum("rows").alias("latest_rows"),
            count("*").alias("latest_keys"),
            F.sum(col("rows") - col("dates")).alias("raw_repeats"),
            F.sum(history_row_count).alias("rows_current"),
            count_if(history_row_count == 0).alias("lost_keys"),
            F.sum(col("reversed") - col("was_reversed")).alias("reversed_ranges"),
        )
    )
