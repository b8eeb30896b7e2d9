"""Release-blocking rules, evaluated on the raw sources before anything is published."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr

from tripmart.operators.history import (
    build_history,
    filter_by_scrape_date,
    with_advisory_keys,
)
from tripmart.operators.relational import all_of, combine_totals, sum_or_zero
from tripmart.operators.weather import drop_null_key_hours
from tripmart.operators.zones import has_valid_id
from tripmart.quality.advisory_checks import (
    compute_history_metrics,
    get_scrape_count_and_latest_date,
)
from tripmart.quality.checks import sql_not_between
from tripmart.quality.weather_checks import ELEVATION_RANGE, TEMPERATURE_RANGE
from tripmart.schemas import DROPOFF, PICKUP, WEATHER_KEY

_PHYSICAL_RANGES = {
    "temperature_2m": TEMPERATURE_RANGE,
    "latitude": (-90, 90),
    "longitude": (-180, 180),
    "elevation": ELEVATION_RANGE,
}


def evaluate_release_gate(
    trips: DataFrame,
    weather: DataFrame,
    zones: DataFrame,
    entries: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return each rule's violation count. ``release_allowed`` is true only if all are zero."""
    trip_rules = {
        "pre2026_timestamp_corruption": f"least({PICKUP}, {DROPOFF}) < TIMESTAMP_NTZ '2026-01-01'",
        "dropoff_before_pickup": f"{DROPOFF} < {PICKUP}",
        "ehail_fee_present": "ehail_fee IS NOT NULL",
    }
    weather_rules = {
        "null_grain": " OR ".join(f"{name} IS NULL" for name in WEATHER_KEY),
        "physical_range": " OR ".join(
            sql_not_between(c, *bounds) for c, bounds in _PHYSICAL_RANGES.items()
        ),
        "future_observation": f"observation_time > TIMESTAMP_NTZ '{now}'",
    }
    weather_key_counts = drop_null_key_hours(weather).groupBy(*WEATHER_KEY).count()

    scrape_count, latest_date = get_scrape_count_and_latest_date(entries)
    latest_entries = with_advisory_keys(filter_by_scrape_date(entries, latest_date))
    history_metrics = compute_history_metrics(
        build_history(entries, "entry_id", latest_date), latest_entries, scrape_count
    )
    key_violations = col("repeated_keys") + col("null_keys") + col("overcounted")
    no_scrapes = int(scrape_count == 0)

    violations = combine_totals(
        trips.agg(*_violation_counts(trip_rules)),
        zones.agg(count_if(~has_valid_id()).alias("location_id_invalid")),
        weather.agg(*_violation_counts(weather_rules)),
        weather_key_counts.agg(sum_or_zero(col("count") - 1).alias("duplicate_grain")),
        history_metrics.select(
            (key_violations + no_scrapes).alias("advisory_history_broken")
        ),
    )
    rule_names = violations.columns
    return (
        violations.withColumn(
            "release_allowed", all_of(col(rule) == 0 for rule in rule_names)
        )
        .unpivot("release_allowed", rule_names, "rule_name", "violations")
        .selectExpr(
            "rule_name", "violations", "violations > 0 AS blocks", "release_allowed"
        )
    )


def _violation_counts(rules: dict[str, str]) -> list[Column]:
    return [count_if(expr(condition)).alias(name) for name, condition in rules.items()]
