"""Data quality checks and audits for the raw advisory log and its history table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    unhex,
    when,
)

from tripmart.operators.history import (
    CROSSINGS,
    filter_by_scrape_date,
    stage_advisories,
)
from tripmart.operators.relational import (
    holds,
    alias_columns,
    combine_totals,
    sum_or_zero,
)
from tripmart.quality.checks import (
    ACCURACY,
    COMPLETENESS,
    CONSISTENCY,
    TIMELINESS,
    UNIQUENESS,
    VALIDITY,
    Check,
    SeverityPolicy,
    evaluate_metrics,
)
from tripmart.quality.zone_checks import BOROUGHS

# A healthy scrape has more locations than this; otherwise extraction is considered broken.
MIN_LOCATIONS = 20
# The page is replaced daily, so a scraper that is further behind is losing data.
MAX_DAYS_BEHIND = 1


def history_failure_conditions(scrape_count: int) -> dict[str, Column]:
    """Map metric names to row predicates for a history built from ``scrape_count`` dates."""
    return {
        "history_rows": lit(True),
        "null_keys": col("closure_bk").isNull(),
        "reversed_ranges": col("effective_from") > col("effective_to"),
        "unknown_boroughs": ~col("borough").isin(*BOROUGHS, CROSSINGS),
        "overcounted": col("times_seen") > scrape_count,
    }


def advisory_rules() -> list[Check]:
    """Return the 10 advisory checks, defined on the columns of ``compute_advisory_metrics``.

    Invalid keys and missing rows always fail, since even a few corrupt later merges.
    """
    strict = SeverityPolicy.STRICT
    lenient = SeverityPolicy.UNDER_5_PERCENT
    is_empty = (col("latest_rows") == 0).cast("int")
    too_few_locations = (col("latest_locations") <= MIN_LOCATIONS).cast("int")
    date_columns = "effective_from, effective_to (clean)"
    rules = [
        (
            "V1",
            "ALL_COLUMNS (raw, latest scrape)",
            COMPLETENESS,
            strict,
            is_empty,
            "latest_rows",
        ),
        (
            "V2",
            "location_name (raw)",
            VALIDITY,
            lenient,
            too_few_locations,
            "latest_locations",
        ),
        ("V3", "advisory_sk (raw)", UNIQUENESS, strict, col("raw_repeats"), "raw_rows"),
        ("V4", "scrape_date (raw)", TIMELINESS, strict, col("future_rows"), "raw_rows"),
        (
            "V5",
            "closure_bk (clean)",
            UNIQUENESS,
            strict,
            col("repeated_keys"),
            "history_rows",
        ),
        (
            "V6",
            "closure_bk (clean)",
            COMPLETENESS,
            strict,
            col("null_keys"),
            "history_rows",
        ),
        ("V7", date_columns, VALIDITY, lenient, col("reversed_ranges"), "history_rows"),
        (
            "V8",
            "borough (clean)",
            VALIDITY,
            lenient,
            col("unknown_boroughs"),
            "history_rows",
        ),
        (
            "V9",
            "closure_bk (raw and clean)",
            ACCURACY,
            strict,
            col("lost_keys"),
            "latest_keys",
        ),
        (
            "V10",
            "times_seen (clean)",
            CONSISTENCY,
            strict,
            col("overcounted"),
            "history_rows",
        ),
    ]
    return [Check(*rule, col(total_col)) for *rule, total_col in rules]


def compute_history_metrics(
    history_df: DataFrame, latest_df: DataFrame, scrape_count: int
) -> DataFrame:
    """Compute one row of failure counts in a single pass over the history.

    The history should contain every key in ``latest_df`` and be built from ``scrape_count`` dates.
    """
    conditions = history_failure_conditions(scrape_count)
    key_counts_df = (
        history_df.select("closure_bk", *alias_columns(conditions))
        .unionByName(latest_df.select("closure_bk"), allowMissingColumns=True)
        .groupBy("closure_bk")
        .agg(*(count_if(name).alias(name) for name in conditions))
    )
    is_in_history = col("history_rows") > 0
    distinct_keys = count_if(is_in_history & col("closure_bk").isNotNull())
    return key_counts_df.agg(
        *(sum_or_zero(name).alias(name) for name in conditions),
        (sum_or_zero("history_rows") - distinct_keys).alias("repeated_keys"),
        count_if(~is_in_history).alias("lost_keys"),
    )


def get_scrape_count_and_latest_date(log_df: DataFrame) -> tuple[int, date | None]:
    """Return the number of distinct scrape dates in the log and the latest date."""
    dates_df = log_df.select(col("scrape_date").cast("date").alias("day")).distinct()
    return tuple(dates_df.agg(count("*"), F.max("day")).first())


def compute_advisory_metrics(
    log_df: DataFrame, history_df: DataFrame, today: date
) -> DataFrame:
    """Compute one row with all the metrics that ``advisory_rules`` checks."""
    scrape_count, latest_date = get_scrape_count_and_latest_date(log_df)
    entries_df = stage_advisories(log_df)
    latest_df = filter_by_scrape_date(entries_df, latest_date)
    seen_on = col("seen_on")
    row_count = col("count")
    # Use the stored surrogate key when available to avoid reading the text columns.
    key_col = "advisory_sk" if "advisory_sk" in log_df.columns else "closure_bk"
    observations_df = entries_df.groupBy("seen_on", unhex(key_col)).count()
    return combine_totals(
        observations_df.agg(
            sum_or_zero(row_count).alias("raw_rows"),
            sum_or_zero(row_count - 1).alias("raw_repeats"),
            sum_or_zero(when(seen_on > today, row_count)).alias("future_rows"),
            sum_or_zero(when(seen_on == latest_date, row_count)).alias("latest_rows"),
            count_if(seen_on == latest_date).alias("latest_keys"),
        ),
        latest_df.agg(count_distinct("location_name").alias("latest_locations")),
        compute_history_metrics(history_df, latest_df, scrape_count),
    )


def check_advisories(
    log_df: DataFrame, history_df: DataFrame, today: date
) -> DataFrame:
    """Evaluate ``advisory_rules`` and return one result row per check."""
    return evaluate_metrics(
        compute_advisory_metrics(log_df, history_df, today), advisory_rules()
    )


def snapshot_audit(log_df: DataFrame) -> DataFrame:
    """Count rows, distinct advisories and distinct locations per scrape date."""
    by_date = stage_advisories(log_df).groupBy(col("seen_on").alias("scrape_date"))
    return by_date.agg(
        count("*").alias("rows_landed"),
        count_distinct(unhex("closure_bk")).alias("distinct_keys"),
        count_distinct("location_name").alias("locations"),
    )


def idempotency_audit(log_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compare row and distinct key counts in both layers to detect duplicates from reruns."""

    def count_rows_and_keys(df: DataFrame, measure: str, group_col: str) -> DataFrame:
        labels = [
            lit(measure).alias("measure"),
            col(group_col).cast("string").alias("group_value"),
        ]
        return df.groupBy(*labels).agg(
            count("*").alias("rows_held"),
            count_distinct("closure_bk").alias("distinct_keys"),
        )

    raw_counts_df = count_rows_and_keys(
        stage_advisories(log_df), "raw rows per scrape date", "scrape_date"
    )
    return raw_counts_df.unionByName(
        count_rows_and_keys(history_df, "clean rows by times_seen", "times_seen")
    )


def measure_extraction_drift(
    page_stats_df: DataFrame, lookback: int = 7, min_ratio: float = 0.6
) -> DataFrame:
    """Compare the maximum ``locations`` per source and scrape date with its trailing average.

    ``MIN_LOCATIONS`` applies to all sources combined, so a large source can mask a broken small
    one. Here each source is compared with its own mean over the previous ``lookback`` scrapes, and
    ``has_dropped`` flags counts below ``min_ratio`` times that mean.
    """
    trailing_window = (
        Window.partitionBy("source_url")
        .orderBy("scrape_date")
        .rowsBetween(-lookback, -1)
    )
    trailing_avg = avg("locations").over(trailing_window)
    return (
        page_stats_df.groupBy(
            "source_url", col("scrape_date").cast("date").alias("scrape_date")
        )
        .agg(F.max("locations").alias("locations"))
        .withColumn("usual_locations", trailing_avg)
        .withColumn("has_dropped", holds(col("locations") < min_ratio * trailing_avg))
    )


def check_freshness(log_df: DataFrame, today: date) -> DataFrame:
    """Report the scrape lag and the latest published week for each source.

    Only scrape lag triggers the alarm, since late publication causes no data loss.
    """
    last_scrape = F.max(col("scrape_date").cast("date"))
    days_behind = datediff(lit(today), last_scrape)
    return log_df.groupBy("source_url").agg(
        last_scrape.alias("last_scrape_date"),
        days_behind.alias("days_behind"),
        (days_behind > MAX_DAYS_BEHIND).alias("alarm"),
        F.max(col("advisory_week_start").cast("date")).alias("latest_week_start"),
    )
