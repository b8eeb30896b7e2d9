"""Raw trip audits: row count reconciliation, vendor reporting patterns and refund matching."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_get,
    col,
    count_if,
    expr,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tripmart.functions.exact import correlation
from tripmart.operators.mart import MAX_TRIP_SECONDS, MIN_TRIP_SECONDS
from tripmart.operators.partitioning import bloom_prefilter
from tripmart.operators.quantiles import exact_quantiles
from tripmart.operators.relational import sum_or_zero
from tripmart.operators.trips import rejection_reasons, trip_seconds
from tripmart.periods import Period
from tripmart.schemas import TRIP_KEY


def reconcile_trip_layers(trips: DataFrame, window: Period) -> DataFrame:
    """Return monthly row counts for each layer, and rejection counts by first failed rule."""
    reasons = rejection_reasons(window)
    seconds = col("seconds")
    outcome = (
        when(reasons["outside_window"], "outside_window")
        .when(reasons["dropoff_before_pickup"], "reversed_times")
        .when(reasons["distance_too_large"], "distance_too_large")
        .when(seconds.isNull(), "missing_time")
        .when(seconds < MIN_TRIP_SECONDS, "too_short")
        .when(seconds > MAX_TRIP_SECONDS, "too_long")
        .otherwise("fact_rows")
    )
    rejected_outcomes = ["outside_window", "reversed_times", "distance_too_large"]
    clean_outcomes = ["missing_time", "too_short", "too_long", "fact_rows"]
    outcomes_by_metric = {
        "raw_rows": rejected_outcomes + clean_outcomes,
        **{name: [name] for name in rejected_outcomes},
        "clean_rows": clean_outcomes,
        **{name: [name] for name in clean_outcomes},
    }
    with_duration = trips.withColumn("seconds", trip_seconds())
    outcome_counts = with_duration.groupBy(
        "source_month", outcome.alias("fate")
    ).count()
    return outcome_counts.groupBy("source_month").agg(
        *(
            sum_or_zero(when(col("fate").isin(outcomes), col("count"))).alias(name)
            for name, outcomes in outcomes_by_metric.items()
        )
    )


def summarize_fares_by_vendor(trips: DataFrame, max_miles: float = 100) -> DataFrame:
    """Summarize fares by vendor and payment type to reveal capped fares and missing tips."""
    group_keys = ["vendorid", "payment_type"]
    fare = col("fare_amount")
    miles = col("trip_distance")
    tip = col("tip_amount")
    valid_trips = trips.filter((fare > 0) & (miles > 0) & (miles <= max_miles))
    fare_stats = valid_trips.groupBy(*group_keys).agg(
        F.count("*").alias("trips"),
        F.max(fare).alias("max_fare"),
        (F.sum(fare) / F.sum(miles)).alias("fare_per_mile"),
        correlation("fare_amount", "trip_distance").alias("fare_distance_correlation"),
        try_divide(count_if(tip == 0), F.count(tip)).alias("zero_tip_share"),
    )
    medians = exact_quantiles(
        valid_trips, "fare_amount", {"median_fare": Fraction(1, 2)}, group_keys
    )
    # A struct key makes the join null-safe, because null struct fields compare equal.
    keyed_medians = medians.select(struct(*group_keys).alias("group"), "median_fare")
    return fare_stats.join(keyed_medians, struct(*group_keys) == col("group")).select(
        *group_keys,
        "trips",
        "max_fare",
        "median_fare",
        "fare_per_mile",
        "fare_distance_correlation",
        "zero_tip_share",
    )


def count_null_patterns_by_vendor(trips: DataFrame) -> DataFrame:
    """Count trips by vendor and by combination of null columns.

    Rows are grouped by a null bitmask, which is decoded to column names only after aggregation.
    """
    names = sorted(trips.columns)
    mask = " + ".join(
        f"if(`{name}` IS NULL, {1 << bit}L, 0L)" for bit, name in enumerate(names)
    )
    null_columns = F.filter(lit(names), lambda _, bit: bit_get("mask", bit) == 1)
    count = col("count")
    patterns = trips.groupBy("vendorid", expr(mask).alias("mask")).count()
    return patterns.select(
        "vendorid",
        array_join(null_columns, ",").alias("null_columns"),
        count.alias("trips"),
        (count / F.sum(count).over(Window.partitionBy("vendorid"))).alias(
            "share_of_vendor"
        ),
        (count / F.sum(count).over(Window.partitionBy("mask"))).alias(
            "share_of_pattern"
        ),
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Count refunds (negative fares) with and without a matching charge for each refunded trip.

    Conditional counts avoid a join, so duplicates cause no fan-out. Refunds are rare, so a Bloom
    filter on their keys drops unrelated trips before the shuffle.
    """
    fare = col("fare_amount")
    match_keys = [name for name in TRIP_KEY if name != "fare_amount"]
    return (
        bloom_prefilter(
            trips.filter(fare != 0), trips.filter(fare < 0), [*match_keys, F.abs(fare)]
        )
        .groupBy(*match_keys, F.abs(fare).alias("fare_size"))
        .agg(count_if(fare < 0).alias("refunds"), count_if(fare > 0).alias("charges"))
        .filter(col("refunds") > 0)
        .withColumn("matched", least("refunds", "charges"))
        .withColumn("unmatched_refunds", col("refunds") - col("matched"))
    )
